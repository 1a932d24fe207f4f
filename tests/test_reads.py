"""Tests for reads filtered by time and type on an incrementally loaded, clustered table."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from civitally.cli import main
from civitally.plans import layout, loading
from civitally.sources.datasets import read_dataset
from civitally.storage.warehouse import KEYED_TABLE
from tests.helpers import (
    NOON,
    assert_same_rows,
    complaint,
    complaints,
    collect_sorted_rows,
    count_scanned_rows,
)

MIDNIGHT = datetime(2025, 5, 6)
TICK = timedelta(microseconds=1)
ROWS = [
    complaint(1, NOON - TICK),
    complaint(2, NOON),
    complaint(3, MIDNIGHT - TICK, "noise"),
    complaint(4, MIDNIGHT, "Noise "),
    complaint(5, None),
    complaint(6, datetime(1, 1, 1), ""),
]


@pytest.mark.parametrize(
    "conditions, keys",
    [
        ((NOON, MIDNIGHT, None), [2, 3]),
        ((NOON, MIDNIGHT + TICK, "Noise"), [2]),
        ((NOON, None, None), [2, 3, 4]),
        ((None, NOON, None), [1, 6]),
        ((None, None, "Noise"), [1, 2, 5]),
        ((None, None, ""), [6]),
        ((None, None, None), [1, 2, 3, 4, 5, 6]),
    ],
)
def test_ranges_are_half_open_and_types_match_exactly(
    spark, warehouse, conditions, keys
):
    warehouse.keyed.replace(complaints(spark, ROWS))

    matched_df = layout.read_matching(warehouse.keyed, *conditions).select("unique_key")

    assert [key for (key,) in collect_sorted_rows(matched_df)] == keys


@pytest.mark.parametrize("bounds", [(NOON, NOON), (NOON.replace(tzinfo=UTC), None)])
def test_empty_and_timezone_aware_ranges_are_rejected(warehouse, bounds):
    with pytest.raises(ValueError):
        layout.read_matching(warehouse.keyed, *bounds)


def test_data_skipping_applies_to_rows_loaded_after_clustering(
    spark, warehouse, data_root
):
    df = read_dataset(spark, str(data_root / "sf0.1"), KEYED_TABLE)
    table = warehouse.keyed
    table.replace(df.filter("unique_key % 5 = 0"))
    original_files = set(layout.cluster_by_time_and_type(table).inputFiles())
    time_range = (NOON, NOON + timedelta(hours=6))
    complaint_type = "Blocked Driveway"

    def scan_ratio(*conditions):
        return (
            count_scanned_rows(spark, layout.read_matching(table, *conditions).toArrow)
            / df.count()
        )

    loading.insert_ignore(table, loading.Batch.stage(df.withColumn("arrival", lit(1))))

    assert original_files < set(table.read().inputFiles())
    assert (
        0
        < scan_ratio(*time_range, complaint_type)
        < min(scan_ratio(*time_range), scan_ratio(None, None, complaint_type))
    )
    assert max(scan_ratio(*time_range), scan_ratio(None, None, complaint_type)) < 0.45
    assert scan_ratio(datetime(2100, 1, 1)) == 0
    layout.compact(table)
    assert table.load_count == 1 and scan_ratio(None, None, complaint_type) < 0.45
    expected_df = df.filter(col("complaint_type") == complaint_type)
    assert_same_rows(
        layout.read_matching(table, complaint_type=complaint_type), expected_df
    )


def test_read_command_writes_full_result(spark, warehouse, tmp_path):
    warehouse.keyed.replace(complaints(spark, ROWS))
    output_path = str(tmp_path / "noise")
    command = f"read --warehouse {warehouse.root} --since 2025-05-05T12:00 --type Noise"

    assert main([*command.split(), "--output", output_path]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [ROWS[1]]
