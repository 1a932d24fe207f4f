"""A seasonal forecast of daily complaints per type."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from civitally.functions.clock import Days
from civitally.functions.numbers import sum_columns
from civitally.models.marts import daily_counts

RECENT_DAYS = 28
SEASON_MARGIN = timedelta(days=14)
YEAR = timedelta(weeks=52)

# Pseudocount that shrinks the indices of rare types towards 1. At this expected count, the
# observed data and the prior have equal weight.
PRIOR_COMPLAINTS = 40


def _index(observed: Column, expected: Column) -> Column:
    return (observed + PRIOR_COMPLAINTS) / (expected + PRIOR_COMPLAINTS)


def _reference_periods(training: Days, horizon: Days) -> list[Days]:
    """Return the latest weeks and the horizon's prior-year season, clipped to ``training``."""
    bounds = [
        (Days.ending(training.last, RECENT_DAYS).first, training.last),
        (horizon.first - YEAR - SEASON_MARGIN, horizon.last - YEAR + SEASON_MARGIN),
    ]
    clipped = [
        (max(first, training.first), min(last, training.last)) for first, last in bounds
    ]
    return [Days(first, last) for first, last in clipped if first <= last]


def forecast_volume(
    staged: DataFrame, training: Days, horizon_days: int = 28
) -> DataFrame:
    """Return predicted and actual daily counts over the horizon for each type seen in training.

    A prediction is the type's daily mean multiplied by a seasonal index and a weekday index.
    One-day spikes are clipped first because they are not periodic. Predictions use only data
    from the ``training`` period.
    """
    horizon = Days.ending(training.last + timedelta(days=horizon_days), horizon_days)
    counts = daily_counts(staged.filter(Days(training.first, horizon.last).has_time()))
    day = col("complaint_day")
    count = col("complaint_count")
    training_count = when(training.has_day("complaint_day"), count).otherwise(0)
    mean = F.sum(training_count).over(Window.partitionBy("complaint_type")) / len(
        training
    )
    clipped_count = least(training_count, 3 * col("mean") + 3)

    def clipped_sum(condition: Column) -> Column:
        return F.sum(when(condition, clipped_count).otherwise(0))

    daily_baseline = F.sum(clipped_count) / len(training)
    periods = _reference_periods(training, horizon)
    seasonal_index = sum_columns(
        _index(
            clipped_sum(period.has_day("complaint_day")), daily_baseline * len(period)
        )
        for period in periods
    ) / len(periods)
    weekdays = [
        (training.first.weekday() + offset) % 7 for offset in range(len(training))
    ]
    weekday_indices = (
        _index(
            clipped_sum(F.weekday(day) == weekday),
            daily_baseline * weekdays.count(weekday),
        )
        for weekday in range(7)
    )
    actuals = collect_list(when(horizon.has_day("complaint_day"), struct(day, count)))
    models = (
        counts.withColumn("mean", mean)
        .filter(col("mean") > 0)
        .groupBy("complaint_type")
        .agg(
            (daily_baseline * seasonal_index).alias("level"),
            array(*weekday_indices).alias("by_weekday"),
            map_from_entries(actuals).alias("actual"),
        )
    )
    return models.withColumn("complaint_day", horizon.each()).select(
        "complaint_type",
        "complaint_day",
        coalesce(try_element_at("actual", day), lit(0)).alias("actual_count"),
        (col("level") * get("by_weekday", F.weekday(day))).alias("predicted_count"),
    )
