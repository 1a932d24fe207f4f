"""A weekly roster that allocates a fixed number of patrols by expected call volume."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    get,
    hour,
    lit,
    row_number,
    struct,
)

from civitally.functions.clock import Days, created_day, weekday
from civitally.functions.geo import has_valid_location, grid_cell
from civitally.operators.polygons import filter_within_districts
from civitally.schemas import POINT

POST_CELLS_PER_DEGREE = 256

_SHIFT_COLUMNS = ("weekday", "start_hour")
_SHIFT_DISTRICT_COLUMNS = (*_SHIFT_COLUMNS, "district_id", "district_name")


def plan_patrols(
    complaints: DataFrame,
    districts: DataFrame,
    history: Days,
    patrols_per_shift: int = 40,
    shift_hours: int = 8,
    half_life_days: float = 180,
) -> DataFrame:
    """Return one row per shift of the week and district that is allocated patrols.

    Complaints are deduplicated by location and hour into *calls*, so repeat reports do not add
    patrols. ``expected_calls`` is the district's exponentially weighted mean for that shift over
    ``history``, and each shift's patrols are allocated in proportion to it. The patrol post is the
    busiest point in the district's busiest grid cell, so it is always an actual call location.
    """
    if shift_hours < 1 or 24 % shift_hours:
        raise ValueError(f"shifts of {shift_hours} hours do not divide a day")
    calls = (
        complaints.filter(history.has_time() & has_valid_location())
        .select(*POINT, created_day().alias("day"), hour("created_date").alias("hour"))
        .distinct()
    )
    start_hour = col("hour") - col("hour") % shift_hours
    point_calls = calls.groupBy(
        *POINT, weekday("day").alias("weekday"), start_hour.alias("start_hour")
    ).agg(F.sum(_decay_weight(history, half_life_days)).alias("calls"))

    district_points = filter_within_districts(point_calls, districts).withColumn(
        "post", struct(*POINT)
    )
    cell_calls = _aggregate_with_busiest_post(
        district_points, *grid_cell(POST_CELLS_PER_DEGREE), *_SHIFT_DISTRICT_COLUMNS
    )
    district_calls = _aggregate_with_busiest_post(cell_calls, *_SHIFT_DISTRICT_COLUMNS)
    return _allocate_patrols(district_calls, patrols_per_shift).select(
        *_SHIFT_COLUMNS,
        (col("start_hour") + shift_hours).alias("end_hour"),
        "district_id",
        "district_name",
        "patrols",
        col("calls").cast("double").alias("expected_calls"),
        "shift_share",
        *(col("post")[name].alias(f"post_{name}") for name in POINT),
    )


def _decay_weight(history: Days, half_life_days: float) -> Column:
    """Return an exponential decay weight that sums to 1 per weekday over ``history``.

    The weight is a decimal so that sums, and therefore ties, do not depend on row order.
    """
    weekday_totals = [0.0] * 7
    for age_days in range(len(history)):
        day = history.last - timedelta(days=age_days)
        weekday_totals[day.isoweekday() % 7] += 0.5 ** (age_days / half_life_days)
    weight = F.pow(lit(0.5), datediff(lit(history.last), "day") / half_life_days)
    return (weight / get(lit(weekday_totals), weekday("day"))).cast("decimal(13,12)")


def _aggregate_with_busiest_post(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum("calls").alias("calls"),
        F.max(struct("calls", "post"))["post"].alias("post"),
    )


def _allocate_patrols(district_calls: DataFrame, patrols_per_shift: int) -> DataFrame:
    """Allocate patrols by largest remainder. Each shift's window has one row per district."""
    shift_window = Window.partitionBy(*_SHIFT_COLUMNS)
    share = col("calls").cast("double") / F.sum("calls").over(shift_window).cast(
        "double"
    )
    quota = col("shift_share") * patrols_per_shift
    unallocated = patrols_per_shift - F.sum(floor(quota)).over(shift_window)
    remainder_rank = row_number().over(
        shift_window.orderBy(floor(quota) - quota, "district_id")
    )
    return (
        district_calls.filter(col("calls") > 0)
        .withColumn("shift_share", share)
        .withColumn(
            "patrols",
            (floor(quota) + (remainder_rank <= unallocated).cast("int")).cast("int"),
        )
        .filter(col("patrols") > 0)
    )
