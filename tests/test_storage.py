"""Tests for tables, views, merges and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from civitally import settings
from civitally.functions.clock import Days
from civitally.schemas import LOADED_COMPLAINT
from civitally.session import run_concurrently
from civitally.storage.merges import IncrementalAggregate, append_missing, upsert
from civitally.storage.scratch import materialize, scratch_folder, scratch_scope
from civitally.storage.views import Views
from civitally.storage.warehouse import Warehouse
from tests.helpers import (
    SimulatedCrash,
    complaint,
    create_dataframe,
    loaded,
    collect_sorted_rows,
    stop_before_commit,
)


def pairs(spark, *rows):
    return create_dataframe(spark, rows, "name string, n bigint")


def test_append_returns_written_rows_and_is_idempotent_when_named(spark, warehouse):
    table = warehouse.table("t")
    table.append(pairs(spark, ("a", 1)))

    assert table.append(pairs(spark, ("b", 2)), "second").collect() == [("b", 2)]
    assert table.append(pairs(spark, ("c", 3)), "second").collect() == [("b", 2)]
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(
        spark.read.parquet(table.location).select("name", "n")
    ) == collect_sorted_rows(table.read())


def test_append_rejects_mismatched_column_types(spark, warehouse):
    warehouse.table("t").append(pairs(spark, ("a", 1)))

    with pytest.raises(TypeError):
        warehouse.table("t").append(pairs(spark, ("b", 2)).withColumn("n", lit("two")))


@pytest.mark.parametrize(("column", "mode"), [("Load", None), ("period_start", "week")])
def test_replace_rejects_reserved_partition_column_names(
    spark, warehouse, column, mode
):
    with pytest.raises(ValueError, match=column.lower()):
        warehouse.table("t").replace(loaded(spark, []).withColumn(column, lit(1)), mode)

    assert not warehouse.table("t").exists()


@pytest.mark.parametrize("write", ["append", "replace"])
def test_crash_before_commit_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("t")
    table.replace(pairs(spark, ("a", 1)))

    with stop_before_commit("t"), pytest.raises(SimulatedCrash):
        getattr(table, write)(pairs(spark, ("b", 2)))

    assert table.read().collect() == [("a", 1)]
    assert ("b", 2) in getattr(table, write)(pairs(spark, ("b", 2))).collect()


def test_drop_superseded_only_removes_versions_from_current_run(spark, warehouse):
    warehouse.table("t").replace(pairs(spark, ("a", 1)))
    previous_run_location = warehouse.table("t").location
    table = Warehouse(spark, str(warehouse.root)).table("t")
    for _ in range(3):
        table.replace(table.read().withColumn("n", col("n") + 1))

    table.drop_superseded()

    assert table.superseded() == [previous_run_location]
    assert table.read().collect() == [("a", 4)]


def test_writes_from_another_table_instance_are_visible_on_next_read(spark, warehouse):
    table = warehouse.table("t")
    other_table = Warehouse(spark, str(warehouse.root)).table("t")
    snapshot_df = table.replace(pairs(spark, ("a", 1)))

    other_table.append(pairs(spark, ("b", 2)))

    assert (snapshot_df.count(), table.read().count()) == (1, 2)


@pytest.mark.parametrize("mode", ["day", "week", "month"])
def test_load_date_range_prunes_partitions(spark, warehouse, mode):
    load_dates = [
        date(2025, 3, 3),
        date(2025, 4, 30),
        date(2025, 5, 1),
        date(2025, 5, 31),
    ]
    table = warehouse.partitioned
    table.replace(
        loaded(spark, [(complaint(day.day), day) for day in load_dates]), mode
    )
    # Deliberately corrupt the March file so the read fails unless its partition is pruned.
    (march_file,) = Path(table.location).glob("*/period_start=2025-03-*/*.parquet")
    march_file.write_bytes(b"no longer Parquet")

    may_df = table.read_loaded(Days(date(2025, 5, 1), date(2025, 5, 31)))

    assert collect_sorted_rows(may_df.select("unique_key")) == [(1,), (31,)]


def test_permanent_views_reflect_table_writes_across_sessions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), Views(spark, database="city"))
    table = warehouse.partitioned
    load_date = date(2025, 5, 6)
    table.create_if_absent(LOADED_COMPLAINT, "week")
    warehouse.views.publish(
        "keys", f"SELECT unique_key FROM {warehouse.views.expose(table)}"
    )
    other_session = spark.newSession()

    assert other_session.table("city.keys").collect() == []
    table.append(loaded(spark, [(complaint(1), load_date)]))
    assert other_session.table("city.keys").collect() == [(1,)]
    table.replace(loaded(spark, [(complaint(2), load_date)]), "month")
    assert other_session.table("city.keys").collect() == [(2,)]


@pytest.mark.parametrize("loads", [1, 100])
def test_merges_are_null_safe_and_idempotent(spark, warehouse, configure, loads):
    configure(settings.MAX_LOADS_BEFORE_COMPACTION.key, loads)
    aggregate = IncrementalAggregate(("name",), ("sum(n) AS n",))
    append_table, upsert_table, aggregate_table = map(warehouse.table, "abc")
    first_df = pairs(spark, (None, 1), ("a", 1), ("b", 1))
    second_df = pairs(spark, (None, 5), ("b", None))

    for batch_id, batch_df in (
        ("first", first_df),
        ("second", second_df),
        ("second", second_df),
    ):
        append_missing(append_table, batch_df, ["name"])
        upsert(upsert_table, batch_df, ["name"])
        aggregate.merge(aggregate_table, batch_id, batch_df)

    assert dict(append_table.read().collect()) == {None: 1, "a": 1, "b": 1}
    assert dict(upsert_table.read().collect()) == {None: 5, "a": 1, "b": None}
    assert dict(aggregate.read(aggregate_table).collect()) == {None: 6, "a": 1, "b": 1}
    assert aggregate_table.load_count == min(loads, 2)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()

    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_only_deletes_directories_created_within_it(spark):
    outer_dir = scratch_folder(spark)

    with scratch_scope():
        inner_dirs = [
            scratch_folder(spark),
            *run_concurrently(spark, lambda: scratch_folder(spark)),
        ]
        retained_df = materialize(materialize(spark.range(3)), outer_dir)

    assert retained_df.count() == 3 and not any(
        folder.exists() for folder in inner_dirs
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
