"""Aggregations that use fixed-size sketches to avoid shuffling most of the table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    trunc,
    xxhash64,
)

from civitally.functions.clock import (
    MICROS_PER_MINUTE,
    created_day,
    micros_between,
    start_of_day,
)
from civitally.functions.geo import has_valid_location
from civitally.functions.numbers import floor_div
from civitally.operators.joins import semi_join
from civitally.schemas import POINT
from civitally.storage.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_BUCKETS_PER_FREQUENT_POINT = 16


def distinct_locations(staged: DataFrame) -> DataFrame:
    """Estimate distinct locations per type and month, plus an all-time row with a null month."""
    month = trunc(created_day(), "month").alias("month")
    sketch = hll_sketch_agg(xxhash64(*POINT), _LOG_REGISTERS)
    monthly = (
        staged.filter(has_valid_location())
        .groupBy("complaint_type", month)
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )
    grouping_sets = [["complaint_type", "month"], ["complaint_type"]]
    return monthly.groupingSets(grouping_sets, "complaint_type", "month").agg(
        F.sum("rows").alias("complaint_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_locations"),
    )


def compute_load_lag_quantiles(
    staged: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-type quantiles of whole minutes from creation to the start of ``load_date``."""
    lag_micros = micros_between(col("created_date"), start_of_day(col("load_date")))
    probabilities = [percent / 100 for percent in percentiles]
    lag_quantiles = percentile_approx(
        floor_div(lag_micros, MICROS_PER_MINUTE), probabilities, _QUANTILE_ACCURACY
    )
    type_stats = staged.groupBy("complaint_type").agg(
        count("*").alias("row_count"), lag_quantiles.alias("lags")
    )
    return type_stats.select(
        "complaint_type",
        "row_count",
        *(
            col("lags")[i].alias(f"p{percent}_minutes")
            for i, percent in enumerate(percentiles)
        ),
    )


def find_frequent_locations(
    complaints: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return counts for locations with at least ``1 / inverse_support`` of geolocated complaints.

    This is a two-pass iceberg query (Fang et al., 1998). The first pass counts rows per hash
    bucket. A frequent location must be in a frequent bucket, of which there are at most
    ``inverse_support``, so the second pass groups only those buckets' rows. There are no false
    negatives and the counts are exact.
    """
    bucket = pmod(xxhash64(*POINT), lit(inverse_support * _BUCKETS_PER_FREQUENT_POINT))
    geolocated = complaints.filter(has_valid_location()).select(
        *POINT, bucket.alias("bucket")
    )
    bucket_counts = materialize(geolocated.groupBy("bucket").count())
    total = bucket_counts.agg(F.sum("count")).first()[0] or 0
    min_count = math.ceil(total / inverse_support)
    frequent_buckets = bucket_counts.filter(col("count") >= min_count).select("bucket")
    return (
        semi_join(geolocated, frequent_buckets, max_rows=inverse_support)
        .groupBy(*POINT)
        .agg(count("*").alias("estimated_count"))
        .filter(col("estimated_count") >= min_count)
        .withColumn("located_total", lit(total).cast("bigint"))
    )
