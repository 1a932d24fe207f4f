"""Tests for lookup, as-of and key joins, above and below their size thresholds."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from civitally import settings
from civitally.operators.asof import asof_join
from civitally.operators.frames import fingerprint
from civitally.operators.joins import join_lookup, salted_join
from civitally.operators.keys import KeyStats, deduplicate_by_key, get_new_rows
from tests.helpers import NOON, get_physical_plan, collect_sorted_rows


@pytest.fixture
def facts(spark):
    """Return 3,000 skewed rows, a third with key 7 and a third with a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(3000, numPartitions=12).select(key.alias("key"))


@pytest.fixture
def no_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(settings.BROADCAST_ROWS.key, 0)
    configure(settings.HOT_KEY_ROWS.key, 90)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, no_broadcasts, how):
    lookup_df = spark.createDataFrame(
        [(7, "a"), (7, "b"), (4, "c"), (None, "d")], "key int, v string"
    )

    assert collect_sorted_rows(
        salted_join(facts, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts.join(lookup_df, "key", how))


def test_hot_key_is_distributed_across_partitions(
    spark, facts, no_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", "false")

    joined_df = join_lookup(facts, spark.range(3000).toDF("key"), ["key"])

    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) >= 4


def test_many_hot_keys_from_one_partition_are_all_distributed(
    spark, no_broadcasts, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    facts_df = spark.range(300_000, numPartitions=1).selectExpr(
        "id % 300 AS key", "id", "map(1, 2)"
    )

    joined_df = salted_join(facts_df, spark.range(300).toDF("key"), ["key"])

    partition_counts_df = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partition_counts_df.selectExpr("count(*)", "min(count) > 1").first() == (
        300,
        True,
    )


def test_lookup_is_broadcast_only_within_row_threshold(
    spark, facts, no_broadcasts, configure
):
    configure(settings.BROADCAST_ROWS.key, 10)
    assert "SortMergeJoin" in get_physical_plan(
        join_lookup(facts, spark.range(11).toDF("key"), ["key"])
    )
    configure(settings.HOT_KEY_ROWS.key, 100_000)

    assert "Broadcast" in get_physical_plan(
        join_lookup(facts, spark.range(10).toDF("key"), ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(facts, spark.range(11).toDF("key"), ["key"])
    )


@pytest.mark.parametrize("span", [None, KeyStats(5, 1, 3), KeyStats(10**12, 1, 3)])
def test_get_new_rows_skips_existing_keys_and_keeps_first_arrival(spark, span):
    rows = [(9, 1), (4, 1), (5, 2), (1, 3), (2, 3)]
    batch_df = spark.createDataFrame(rows, "arrival bigint, unique_key bigint")
    existing_df = spark.createDataFrame(
        [(2,), (2,), (None,), (8,)], "unique_key bigint"
    )

    assert collect_sorted_rows(
        get_new_rows(batch_df, existing_df, span).select(*batch_df.columns)
    ) == [(1, 3), (4, 1)]


def test_keys_are_partially_deduplicated_before_shuffle(spark):
    batch_df = spark.range(10).selectExpr("id AS arrival", "id div 3 AS unique_key")

    assert "Partial" in get_physical_plan(deduplicate_by_key(batch_df))


@pytest.mark.parametrize(
    ("slot_minutes", "broadcast_rows"), [(60, 10_000), (7, 0), (600, 0)]
)
def test_asof_join_matches_brute_force(spark, configure, slot_minutes, broadcast_rows):
    configure(settings.BROADCAST_ROWS.key, broadcast_rows)
    configure(settings.HOT_KEY_ROWS.key, 50)
    rng = random.Random(4)
    max_age = timedelta(hours=3)
    microsecond = timedelta(microseconds=1)
    readings = [
        (n, NOON + timedelta(minutes=20 * rng.randrange(300))) for n in range(60)
    ]
    times = [
        ts + offset
        for _, ts in readings
        for offset in (-microsecond, microsecond * 0, max_age, max_age + microsecond)
    ]
    times += [None, *[times[1]] * 120]

    def get_latest_reading_id(time):
        candidates = [
            (time - ts, n) for n, ts in readings if time and ts <= time <= ts + max_age
        ]
        return min(candidates)[1] if candidates else None

    events_df = spark.createDataFrame([(time,) for time in times], "time timestamp_ntz")
    duplicated_readings_df = spark.createDataFrame(
        readings * 2, "id int, at timestamp_ntz"
    )
    joined_df = asof_join(
        events_df, "time", duplicated_readings_df, "at", "id", 180, slot_minutes
    )
    assert collect_sorted_rows(joined_df.select("time", "id")) == collect_sorted_rows(
        (time, get_latest_reading_id(time)) for time in times
    )


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def fingerprint_rows(*rows):
        return fingerprint(spark.createDataFrame(list(rows), "a string, b string"))

    row1, row2 = ("x", None), (None, "x")
    assert fingerprint_rows(row1, row2) == fingerprint_rows(row2, row1)
    assert (
        len(
            {
                fingerprint_rows(row1, row1),
                fingerprint_rows(row2, row2),
                fingerprint_rows(row1, row2),
                fingerprint_rows(),
            }
        )
        == 4
    )
