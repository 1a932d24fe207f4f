"""Mart models built from staged complaints. The aggregations also support streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit

from civitally.functions.clock import created_day, prune_days_before, weekday
from civitally.schemas import POINT

TYPE_AND_DAY = ("complaint_type", "complaint_day")


def time_mart(staged: DataFrame) -> DataFrame:
    """Return the date, hour and weekday (Sunday = 0) of each complaint, without deduplicating."""
    return staged.select(
        "created_date",
        created_day().alias("complaint_date"),
        hour("created_date").alias("hour"),
        weekday("created_date").alias("weekday"),
    )


def type_mart(staged: DataFrame) -> DataFrame:
    """Return the count and the first and last timestamps for each complaint type."""
    return staged.groupBy("complaint_type").agg(
        count("*").alias("total_complaints"),
        F.min("created_date").alias("first_seen"),
        F.max("created_date").alias("last_seen"),
    )


def location_mart(staged: DataFrame) -> DataFrame:
    """Count complaints by exact coordinates."""
    return staged.groupBy(*POINT).agg(count("*").alias("complaint_count"))


def daily_counts(staged: DataFrame) -> DataFrame:
    """Count complaints by type and day. Days with no complaints are omitted."""
    return staged.groupBy("complaint_type", created_day().alias("complaint_day")).agg(
        count("*").alias("complaint_count")
    )


def filter_after_high_water_mark(df: DataFrame, mart: DataFrame) -> DataFrame:
    """Return rows created strictly after the mart's high-water mark, or all rows if it has none.

    The high-water mark is collected eagerly, so the scan can prune earlier days when the source
    table has its helper columns.
    """
    high_water_mark = mart.agg(F.max("created_date").cast("string")).first()[0]
    if high_water_mark is None:
        return df
    lower_bound = lit(high_water_mark).cast("timestamp_ntz")
    return prune_days_before(df, lower_bound).filter(col("created_date") > lower_bound)
