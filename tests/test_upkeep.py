"""Tests that migrations and layout changes are atomic and never lose or duplicate rows."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from civitally.plans import layout, migration
from civitally.schemas import TEXT_COMPLAINT
from civitally.storage.tables import Table
from tests.helpers import (
    NOON,
    SimulatedCrash,
    complaint,
    complaints,
    loaded,
    raw_records,
    collect_sorted_rows,
    stop_before_commit,
    text,
)

GOOD_ROWS = [text(" 1"), text(2, None, "a" + " " * 120, None, lat=None)]
# Synthetic invalid rows: two have the same key after parsing, and one of those also has a bad date.
BAD_ROWS = [
    text(None),
    text("x"),
    text(3),
    text("03", "yesterday"),
    text(4, kind="x" * 101),
]
MIGRATED = [complaint(1), complaint(2, None, "a" + " " * 99, None, lat=None)]


def create_legacy_table(spark, warehouse, rows):
    table = warehouse.table("legacy")
    table.replace(spark.createDataFrame(rows, TEXT_COMPLAINT))
    migration.publish_pass_through_views(warehouse.views, warehouse.views.expose(table))
    return table


def snapshot_views(warehouse):
    names = (
        migration.PASS_THROUGH_VIEW,
        "summary_by_type",
        "trend_monthly",
        "top_type_descriptor",
    )
    return [collect_sorted_rows(warehouse.views.read(name)) for name in names]


def test_invalid_rows_abort_migration_without_changes(spark, warehouse):
    table = create_legacy_table(spark, warehouse, GOOD_ROWS + BAD_ROWS)
    old_location = table.location
    old_views = snapshot_views(warehouse)

    with pytest.raises(migration.MigrationAbortedError) as exc_info:
        migration.migrate(warehouse, table)

    assert list(exc_info.value.offences.values()) == [1, 1, 1, 0, 0, 1, 2]
    assert (table.location, snapshot_views(warehouse)) == (old_location, old_views)


def test_migration_quarantines_invalid_rows_with_reasons(spark, warehouse):
    table = create_legacy_table(spark, warehouse, GOOD_ROWS + BAD_ROWS)
    old_location = Path(table.location)

    with stop_before_commit("legacy"), pytest.raises(SimulatedCrash):
        migration.migrate(warehouse, table, set_aside=True)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        GOOD_ROWS + BAD_ROWS
    )
    for _ in range(2):
        migration.migrate(warehouse, table, set_aside=True)

    quarantine_df = migration.get_quarantine_table(warehouse, table).read()
    assert dict(quarantine_df.select("unique_key", "reason").collect()) == {
        None: "null_key",
        "x": "bad_key",
        "3": "repeated_key",
        "03": "bad_created_date,repeated_key",
        "4": "too_long",
    }
    assert collect_sorted_rows(quarantine_df.drop("reason")) == collect_sorted_rows(
        BAD_ROWS
    )
    assert collect_sorted_rows(table.read()) == MIGRATED
    assert not old_location.exists()


def test_strict_migration_of_valid_table_produces_typed_views(spark, warehouse):
    migration.migrate(warehouse, create_legacy_table(spark, warehouse, GOOD_ROWS))

    staging_rows, _, monthly_counts, _ = snapshot_views(warehouse)
    assert staging_rows == MIGRATED
    assert dict(monthly_counts) == {None: 1, datetime(2025, 5, 1): 1}


def test_migration_rejects_table_with_extra_columns(spark, warehouse):
    table = warehouse.table("wide")
    table.replace(raw_records(spark, GOOD_ROWS))

    with pytest.raises(ValueError, match="arrival"):
        migration.migrate(warehouse, table)


def test_clustering_enables_data_skipping_on_time_and_type(spark, warehouse):
    rng = random.Random(5)
    complaint_types = ["Noise"] * 20 + [None, *(f"Type {n}" for n in range(40))]
    rows = [
        complaint(
            key,
            NOON + timedelta(hours=rng.randrange(9000)),
            rng.choice(complaint_types),
        )
        for key in range(12_800)
    ] + [complaint(-1, None)]
    warehouse.keyed.replace(complaints(spark, rows))

    clustered_df = layout.cluster_by_time_and_type(warehouse.keyed, rows_per_file=200)

    files = list(Path(warehouse.keyed.location).rglob("*.parquet"))

    def find_candidate_files(column_index, value):
        file_stats = (
            (f, pq.read_metadata(f).row_group(0).column(column_index).statistics)
            for f in files
        )
        return {
            file for file, s in file_stats if s.has_min_max and s.min <= value <= s.max
        }

    time_candidates = find_candidate_files(1, NOON + timedelta(days=170))
    type_candidates = find_candidate_files(2, "Type 25")
    assert collect_sorted_rows(clustered_df) == collect_sorted_rows(rows)
    assert max(len(time_candidates), len(type_candidates)) <= len(files) / 4
    assert len(time_candidates & type_candidates) <= 3
    assert max(pq.read_metadata(file).num_rows for file in files) <= 400


def test_partition_mode_round_trip_restores_partitions(spark, warehouse):
    load_dates = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 1)]
    table = warehouse.partitioned
    weekly_rows = collect_sorted_rows(
        table.replace(
            loaded(spark, [(complaint(None), day) for day in load_dates]), "week"
        )
    )

    monthly_df = layout.change_partition_mode(table, "month")

    assert {row.period_start for row in monthly_df.collect()} == {
        date(2024, 12, 1),
        date(2025, 1, 1),
    }
    assert (
        collect_sorted_rows(layout.change_partition_mode(table, "week")) == weekly_rows
    )
    with pytest.raises(ValueError, match="year"):
        layout.change_partition_mode(table, "year")


def test_compaction_reduces_file_count_and_preserves_rows_and_properties(
    spark, warehouse
):
    table = warehouse.table("t")
    table.replace(
        complaints(spark, [complaint(0)]), properties={"merged_batches": ["a"]}
    )
    for key in range(3):
        table.append(complaints(spark, [complaint(key)]))

    compacted_df = layout.compact(table)

    assert collect_sorted_rows(compacted_df) == [complaint(key) for key in (0, 0, 1, 2)]
    assert (len(compacted_df.inputFiles()), table.properties) == (
        1,
        {"merged_batches": ["a"]},
    )


def test_rewrite_that_loses_rows_is_not_committed(spark, warehouse, monkeypatch):
    table = warehouse.partitioned
    original_rearrange = Table.rearrange
    table.replace(loaded(spark, [(complaint(1), date(2025, 1, 1))] * 2), "week")
    monkeypatch.setattr(
        Table,
        "rearrange",
        lambda self, df, *args: original_rearrange(self, df.distinct(), *args),
    )

    with pytest.raises(layout.RewriteMismatchError):
        layout.change_partition_mode(table, "month")

    assert (table.partition_mode, table.read().count()) == ("week", 2)


def test_partition_bounds_span_year_boundary(spark):
    df = loaded(spark, [(complaint(1), date(2024, 12, 31))])

    assert collect_sorted_rows(layout.partition_sizes(df, "t")) == [
        ("day", date(2024, 12, 31), date(2025, 1, 1), "t_day_20241231", 1),
        ("month", date(2024, 12, 1), date(2025, 1, 1), "t_month_202412", 1),
        ("week", date(2024, 12, 30), date(2025, 1, 6), "t_week_20241230", 1),
    ]
    with pytest.raises(ValueError, match="year"):
        layout.partition_sizes(df, "t", ["year"])
