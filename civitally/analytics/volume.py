"""Daily and weekly complaint volume trends.

Complaints are pre-aggregated by type and calendar unit. Window functions run over those counts,
so a dominant complaint type does not cause partition skew.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    hour,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from civitally.functions.clock import Days, start_of_day, weekday
from civitally.functions.numbers import to_decimal, squared
from civitally.models.marts import daily_counts
from civitally.operators.frames import top_n_per_group

DAYS_PER_WEEK = 7


def top_types_per_day(staged: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each day's most frequent types, with their ``rank`` and share of the daily total."""
    day_total = F.sum("complaint_count").over(Window.partitionBy("complaint_day"))
    shares = daily_counts(staged).withColumn(
        "day_share", col("complaint_count") / day_total
    )
    order_by = [desc("complaint_count"), asc_nulls_last("complaint_type")]
    return top_n_per_group(shares, ["complaint_day"], order_by, top_n).select(
        "complaint_day", "rank", "complaint_type", "complaint_count", "day_share"
    )


def build_dashboard(staged: DataFrame, as_of: date) -> DataFrame:
    """Return day, trailing-week, previous-week and to-date counts per type, plus a total row."""
    week = Days.ending(as_of, DAYS_PER_WEEK)
    period_filters = {
        "today_count": Days(as_of, as_of).has_time(),
        "week_count": week.has_time(),
        "previous_week_count": week.preceding(DAYS_PER_WEEK).has_time(),
        "to_date_count": lit(True),
    }
    type_counts = (
        staged.filter(col("created_date") < start_of_day(week.until))
        .groupBy("complaint_type")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in period_filters.items()
            )
        )
    )
    exploded = type_counts.withColumn(
        "is_total", explode(lit([False, True]))
    ).withColumn("complaint_type", when(~col("is_total"), col("complaint_type")))
    # A rollup returns no total for empty input, so add a row of zeros to guarantee one.
    zero_row = staged.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("is_total"), *(lit(0).alias(name) for name in period_filters)
    )
    return (
        exploded.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("is_total", "complaint_type")
        .agg(*(F.sum(name).alias(name) for name in period_filters))
        .withColumn("week_ratio", try_divide("week_count", "previous_week_count"))
    )


def compute_rolling_week_counts(counts: DataFrame) -> DataFrame:
    """Compute daily and trailing 7-day counts per type and date from ``daily_counts`` output."""
    day = col("complaint_day")
    return (
        counts.withColumn(
            "as_of", explode(sequence(day, date_add(day, DAYS_PER_WEEK - 1)))
        )
        .groupBy("as_of", "complaint_type")
        .agg(
            F.sum(when(col("as_of") == day, col("complaint_count")).otherwise(0)).alias(
                "today_count"
            ),
            F.sum("complaint_count").alias("week_count"),
        )
    )


def build_weekly_profile(staged: DataFrame) -> DataFrame:
    """Return complaint counts per type, weekday and hour, with their share of the type's total."""
    hourly_counts = staged.groupBy(
        "complaint_type",
        weekday("created_date").alias("weekday"),
        hour("created_date").alias("hour"),
    ).agg(F.count("*").alias("complaint_count"))
    type_total = F.sum("complaint_count").over(Window.partitionBy("complaint_type"))
    return hourly_counts.withColumn("type_share", col("complaint_count") / type_total)


def detect_volume_anomalies(
    staged: DataFrame, period: Days, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Return days where a type's absolute z-score exceeds ``z_threshold``.

    The baseline is the preceding ``baseline_days``. Missing days count as 0, so drops are detected
    too. The standard deviation is floored at 1 so a rare type's single complaint is not a spike.
    """
    scan_period = Days(period.preceding(baseline_days).first, period.last)
    counts = daily_counts(staged.filter(scan_period.has_time())).select(
        "complaint_type", unix_date("complaint_day").alias("seen"), "complaint_count"
    )
    # Zero-fill only days with a non-empty baseline, as other empty days cannot be anomalies.
    next_active_day = lead("seen").over(
        Window.partitionBy("complaint_type").orderBy("seen")
    )
    count = when(col("day") == col("seen"), col("complaint_count")).otherwise(0)
    zero_filled = (
        counts.withColumn(
            "quiet_until", least(next_active_day - 1, col("seen") + baseline_days)
        )
        .withColumn("day", explode(sequence("seen", "quiet_until")))
        .withColumn("complaint_count", count)
    )

    def baseline_sum(value: Column) -> Column:
        # Spark updates cumulative sums incrementally but recomputes a sliding frame for each row.
        window = Window.partitionBy("complaint_type").orderBy("day")
        sum_before_day, sum_before_baseline = (
            zeroifnull(
                F.sum(value).over(
                    window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (1, baseline_days + 1)
        )
        return sum_before_day - sum_before_baseline

    with_baseline = zero_filled.select(
        "complaint_type",
        date_from_unix_date("day").alias("complaint_day"),
        "complaint_count",
        baseline_sum(col("complaint_count")).alias("total"),
        baseline_sum(squared(to_decimal(col("complaint_count")))).alias("squares"),
    )
    # Scale both terms to integers using the baseline length, so floating-point error cannot push
    # a score that equals the threshold over it.
    scaled_residual = col("complaint_count") * baseline_days - col("total")
    scaled_variance = greatest(
        col("squares") * baseline_days - squared(to_decimal(col("total"))),
        lit(baseline_days**2),
    )
    is_anomaly = squared(to_decimal(scaled_residual)) > scaled_variance * z_threshold**2
    return with_baseline.filter(period.has_day("complaint_day") & is_anomaly).select(
        "complaint_type",
        "complaint_day",
        "complaint_count",
        (col("total") / baseline_days).alias("baseline_mean"),
        (scaled_residual / sqrt(scaled_variance)).alias("score"),
    )
