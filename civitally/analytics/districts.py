"""District-level analytics: complaint type concentration and peak hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hour, when

from civitally.functions.clock import weekday
from civitally.models.staging import lowercase_complaint_type
from civitally.operators.frames import top_n_per_group
from civitally.operators.polygons import filter_within_districts
from civitally.storage.scratch import materialize


def compute_type_concentration(
    complaints: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the count, rate per 1,000 residents and concentration for each district and type.

    Concentration is a location quotient: 2 means the type's share is twice that over all districts.
    """
    count = col("complaint_count")
    counts = materialize(
        filter_within_districts(lowercase_complaint_type(complaints), districts)
        .groupBy("district_id", "complaint_type")
        .agg(F.count("*").alias("complaint_count"))
    )
    local_share = count / F.sum(count).over(Window.partitionBy("district_id"))
    type_total = F.sum(count).over(Window.partitionBy("complaint_type"))
    overall_share = type_total / counts.agg(F.sum(count)).scalar()
    population = when(col("population") > 0, col("population"))
    return counts.join(
        districts.select("district_id", "population"), "district_id"
    ).select(
        "district_id",
        "complaint_type",
        count,
        (count * 1000.0 / population).alias("per_1000_residents"),
        (local_share / overall_share).alias("concentration"),
    )


def find_peak_hours(
    complaints: DataFrame, districts: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each district's busiest hours of the week, with ``rank`` and ``district_share``."""
    timestamped = complaints.filter(col("created_date").isNotNull())
    hour_of_week = weekday("created_date").alias("weekday"), hour("created_date").alias(
        "hour"
    )
    hourly_counts = (
        filter_within_districts(timestamped, districts)
        .groupBy("district_id", *hour_of_week)
        .agg(F.count("*").alias("complaint_count"))
    )
    district_total = F.sum("complaint_count").over(Window.partitionBy("district_id"))
    shares = hourly_counts.withColumn(
        "district_share", col("complaint_count") / district_total
    )
    order_by = [desc("complaint_count"), "weekday", "hour"]
    return top_n_per_group(shares, ["district_id"], order_by, top_n).select(
        "district_id", "rank", "weekday", "hour", "complaint_count", "district_share"
    )
