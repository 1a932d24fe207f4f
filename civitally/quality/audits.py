"""Load audits: records dropped by cleaning, missing data, and mismatches between tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    lit,
    lower,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from civitally.functions.clock import created_day
from civitally.functions.geo import in_range
from civitally.functions.labels import first_overlong_label
from civitally.functions.numbers import any_of
from civitally.functions.parsing import parse_key
from civitally.operators.cleaning import (
    clean,
    is_unparsable,
    has_null_field,
    filter_storable_rows,
    with_parsed_columns,
)
from civitally.operators.joins import join_lookup, salted_join
from civitally.operators.keys import distinct_keys
from civitally.schemas import ATTRIBUTES, KEY, POINT


def loss_report(records: DataFrame) -> DataFrame:
    """Count raw records dropped before loading, by lowercase type and first failed validation."""
    outcome = (
        when(has_null_field(), "missing_field")
        .when(is_unparsable(), "unparsable")
        .when(first_overlong_label().isNotNull(), "too_long")
        .otherwise("kept")
    )
    outcome_names = ("missing_field", "unparsable", "too_long", "kept")
    return (
        with_parsed_columns(records)
        .select(lower("complaint_type").alias("complaint_type"), outcome.alias("fate"))
        .groupBy("complaint_type")
        .agg(
            count("*").alias("total"),
            *(count_if(col("fate") == name).alias(name) for name in outcome_names),
        )
        .withColumn("lost_share", (col("total") - col("kept")) / col("total"))
    )


def feed_quality(records: DataFrame) -> DataFrame:
    """Count incomplete, unparsable, out-of-range, late and future-dated records per fetch date."""
    parsed_df = with_parsed_columns(records).select(
        "fetch_date",
        has_null_field().alias("incomplete"),
        is_unparsable().alias("malformed"),
        datediff("fetch_date", col("parsed_created_date").cast("date")).alias("delay"),
        *(col(f"parsed_{name}").alias(name) for name in POINT),
    )
    return parsed_df.groupBy("fetch_date").agg(
        count("*").alias("records"),
        count_if("incomplete").alias("missing_field"),
        count_if("malformed").alias("unparsable"),
        count_if(any_of(~in_range(name) for name in POINT)).alias("out_of_range"),
        count_if(col("delay") > 1).alias("late"),
        count_if(col("delay") < 0).alias("future_dated"),
    )


def reconcile(keyed_df: DataFrame, partitioned_df: DataFrame) -> DataFrame:
    """Return the keys that differ between the two target tables, with the type of mismatch.

    A key's rows match if they all have the same attribute values. Checking this takes two hash
    aggregates over both tables and no join, regardless of how many duplicates a key has.
    """

    def tag_source(df: DataFrame, is_partitioned: bool) -> DataFrame:
        tag = lit(is_partitioned).alias("is_partitioned")
        return df.filter(col(KEY).isNotNull()).select(KEY, *ATTRIBUTES, tag)

    key_counts_df = (
        tag_source(keyed_df, False)
        .unionByName(tag_source(partitioned_df, True))
        .groupBy(KEY, *ATTRIBUTES)
        .agg(
            count_if(~col("is_partitioned")).alias("keyed_rows"),
            count_if("is_partitioned").alias("partitioned_rows"),
        )
        .groupBy(KEY)
        .agg(
            F.sum("keyed_rows").alias("keyed_rows"),
            F.sum("partitioned_rows").alias("partitioned_rows"),
            (count("*") > 1).alias("differs"),
        )
    )
    status = (
        when(col("partitioned_rows") == 0, "only_keyed")
        .when(col("keyed_rows") == 0, "only_partitioned")
        .when(col("differs"), "differs")
        .when(col("partitioned_rows") > 1, "repeated")
    )
    status_df = key_counts_df.select(KEY, status.alias("status"), "partitioned_rows")
    return status_df.filter(col("status").isNotNull())


def find_ignored_updates(records: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Return valid raw records that differ from their stored row. Loads ignore these updates."""
    stored_df = keyed_df.select(KEY, struct(*ATTRIBUTES).alias("stored"))
    keys_df = records.select(parse_key(KEY).alias(KEY))
    changed = (
        when(~col(name).eqNullSafe(col("stored")[name]), name) for name in ATTRIBUTES
    )
    return (
        salted_join(
            filter_storable_rows(clean(records)), stored_df, [KEY], fact_keys=keys_df
        )
        .select("arrival", KEY, concat_ws(",", *changed).alias("changed_columns"))
        .filter(col("changed_columns") != "")
    )


def find_missing_date_ranges(
    records: DataFrame, keyed_df: DataFrame, max_missing_percent: int = 10
) -> DataFrame:
    """Return date ranges where each day lacks over ``max_missing_percent`` of its valid keys."""
    first_day = min_by(created_day(), "arrival").alias("day")
    source_keys_df = filter_storable_rows(clean(records)).groupBy(KEY).agg(first_day)
    stored_keys_df = distinct_keys(keyed_df).withColumn("stored", lit(True))
    incomplete_days_df = (
        source_keys_df.join(stored_keys_df, KEY, "left")
        .groupBy("day")
        .agg(
            count("*").alias("keys"), count_if(col("stored").isNull()).alias("missing")
        )
        .filter(col("missing") * 100 > col("keys") * max_missing_percent)
    )
    # An unpartitioned window is safe because there is at most one row per day. Gaps and islands:
    # consecutive days have the same offset from their row number.
    island_id = unix_date("day") - row_number().over(Window.orderBy("day"))
    return (
        incomplete_days_df.withColumn("run", island_id)
        .groupBy("run")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.sum("keys").alias("source_keys"),
            F.sum("missing").alias("missing_keys"),
        )
        .drop("run")
    )


def incremental_losses(loaded_df: DataFrame) -> DataFrame:
    """Count the rows a high-water-mark incremental mart appends and misses per load date."""
    created = col("created_date")
    high_water = col("high_water")
    timestamped_df = loaded_df.filter(created.isNotNull())
    # An unpartitioned window is safe because there is only one row per load date.
    prior_loads = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    high_water_df = (
        timestamped_df.groupBy("load_date")
        .agg(F.max(created).alias("latest"))
        .select("load_date", F.max("latest").over(prior_loads).alias("high_water"))
    )
    return (
        join_lookup(timestamped_df, high_water_df, ["load_date"])
        .groupBy("load_date", "high_water")
        .agg(
            count("*").alias("loaded"),
            count_if(high_water.isNull() | (created > high_water)).alias("appended"),
            count_if(created == high_water).alias("lost_equal"),
            count_if(created < high_water).alias("lost_late"),
        )
    )
