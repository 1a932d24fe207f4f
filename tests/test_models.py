"""Tests for views, marts and their data quality checks."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civitally import settings
from civitally.models.marts import location_mart
from civitally.models.staging import stage
from civitally.plans import checking, layout, modelling
from civitally.quality import checks
from civitally.quality.checks import RowCheck, TableCheck, find_unaccepted_types
from civitally.queries import models, quality
from tests.helpers import (
    NAN,
    NOON,
    complaint,
    complaints,
    loaded,
    get_physical_plan,
    collect_sorted_rows,
)

HOUR = timedelta(hours=1)


def test_views_reflect_appends_while_marts_require_rebuild(spark, warehouse):
    def get_totals():
        model_rows = modelling.describe_models(warehouse).collect()
        return {(row.materialized, row.complaint_total) for row in model_rows}

    warehouse.keyed.append(complaints(spark, [complaint(1)]))
    modelling.build_models(warehouse)
    warehouse.keyed.append(complaints(spark, [complaint(2, NOON + HOUR)]))
    warehouse.keyed.append(
        complaints(spark, [complaint(3, NOON + HOUR), complaint(4, None)])
    )
    assert get_totals() == {("view", 3), ("table", 1)}

    for _ in range(2):
        modelling.build_models(warehouse)
        assert get_totals() == {("view", 3), ("table", 3)}


def test_full_refresh_recovers_late_arriving_rows(spark, warehouse):
    def build_and_count_rows(**options):
        modelling.build_models(warehouse, [modelling.INCREMENTAL_MART], **options)
        return warehouse.views.read(modelling.INCREMENTAL_MART).count()

    warehouse.keyed.append(complaints(spark, [complaint(1)]))
    assert build_and_count_rows() == 1
    warehouse.keyed.append(complaints(spark, [complaint(2, NOON - HOUR)]))
    assert (build_and_count_rows(), build_and_count_rows(full_refresh=True)) == (1, 2)


def test_selection_builds_only_matching_models(spark, warehouse):
    warehouse.keyed.append(complaints(spark, [complaint(1)]))

    built_models = modelling.build_models(warehouse, ["dim_time*", "top_types"])

    assert built_models == ["dim_time", "dim_time_incremental", "top_types"]
    assert not warehouse.table("dim_location").exists()
    assert not warehouse.views.exists("trend_daily")
    with pytest.raises(ValueError, match="dim_weather"):
        modelling.build_models(warehouse, ["dim_weather"])


def test_incremental_mart_appends_only_rows_above_high_water_mark(spark, warehouse):
    def extend_mart(*hour_offsets):
        df = complaints(
            spark, [complaint(1, NOON + offset * HOUR) for offset in hour_offsets]
        )
        appended_df = modelling.extend_time_mart(warehouse.table("mart"), stage(df))
        return sorted(row.hour for row in appended_df.collect())

    assert extend_mart() == []
    assert extend_mart(-2, 0) == [10, 12]
    assert extend_mart(-1, 0, 1, 1) == [13, 13]
    assert extend_mart(-1, 0, 1, 1) == []


@pytest.mark.parametrize("broadcast_rows", [0, 4, 100])
def test_location_mart_merge_is_idempotent(spark, warehouse, configure, broadcast_rows):
    configure(settings.BROADCAST_ROWS.key, broadcast_rows)
    mart = warehouse.table("mart")
    earlier_date = date(2025, 1, 1)
    later_date = date(2025, 2, 1)

    def merge(batch_id, load_date, *latitudes):
        df = loaded(
            spark, [(complaint(1, lat=latitude), load_date) for latitude in latitudes]
        )
        return modelling.merge_into_location_mart(mart, df, batch_id)

    assert merge("a", later_date, 0.0, NAN, None, 2.0, 3.0)
    assert merge("b", earlier_date, -0.0, NAN, None, 1.0)
    assert not merge("a", later_date, 0.0, NAN, None)
    actual = {
        str(row.latitude): row[2:]
        for row in modelling.POINT_TOTALS.read(mart).collect()
    }
    assert actual == {
        **dict.fromkeys(["0.0", "nan", "None"], (2, later_date)),
        **dict.fromkeys(["2.0", "3.0"], (1, later_date)),
        "1.0": (1, earlier_date),
    }


def test_merge_matches_rebuild_after_append_compaction_and_replace(spark, warehouse):
    table = warehouse.partitioned
    mart = warehouse.table(modelling.MERGED_MART)

    def make_points(*latitudes):
        return loaded(
            spark, [(complaint(1, lat=lat), date(2025, 1, 1)) for lat in latitudes]
        )

    def assert_merge_equals_rebuild():
        merged_df = modelling.merge_new_loads(warehouse)
        assert collect_sorted_rows(merged_df) == collect_sorted_rows(
            warehouse.views.read(modelling.MERGED_VIEW)
        )
        assert collect_sorted_rows(
            merged_df.drop("last_load_date")
        ) == collect_sorted_rows(location_mart(table.read()))

    table.replace(make_points(*map(float, range(50))), "week")
    assert_merge_equals_rebuild()
    original_files = set(mart.read().inputFiles())
    table.append(make_points(1.0))
    layout.compact(table)
    for _ in range(2):
        assert_merge_equals_rebuild()
    assert original_files < set(mart.read().inputFiles()) and mart.read().count() == 51

    layout.compact(mart)
    assert_merge_equals_rebuild()
    table.replace(make_points(2.0), "week")
    assert_merge_equals_rebuild()


def test_checks_scan_table_twice_and_shuffle_on_numeric_keys(spark, warehouse):
    staged_df = checks.stage_for_checks(
        warehouse.keyed.replace(complaints(spark, [complaint(1)]))
    )

    plan = get_physical_plan(
        checks.run_checks({"t": staged_df}, checks.standard_checks())
    )

    assert len(re.findall(r"\) Scan parquet", plan)) == 2
    assert re.findall(r"hashpartitioning\((\w*key)#\d+(L?)", plan) == [
        ("stored_key", "L")
    ]


def test_reconciliation_plan_has_no_sort(spark, data_root):
    assert "Sort" not in get_physical_plan(
        quality.table_reconcile(spark, str(data_root / "sf0.001"))
    )


def test_daily_trend_is_sorted_by_day(spark, data_root):
    days = [
        row.day
        for row in models.trend_daily(spark, str(data_root / "sf0.001")).collect()
    ]

    assert days == sorted(days)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            models.top_types,
            "ReadSchema: struct<created_date:timestamp_ntz,complaint_type:string>",
        ),
        (models.top_types, "TakeOrderedAndProject"),
        (models.top_types_loaded, "GreaterThanOrEqual(load_date,2025-05-01)"),
        (models.view_recent, "GreaterThanOrEqual(created_date,2025-05-24T00:00)"),
        (models.high_water_filter, "GreaterThan(created_date,"),
    ],
)
def test_queries_use_predicate_pushdown_and_column_pruning(
    spark, data_root, query, expected
):
    assert expected in get_physical_plan(query(spark, str(data_root / "sf0.001")))


def test_accepted_types_support_case_insensitive_matching(spark):
    staged_df = stage(
        complaints(spark, [complaint(1, kind=k) for k in ("Noise", "Noise ", None)])
    )

    assert collect_sorted_rows(find_unaccepted_types(staged_df)) == [
        ("noise ", 1, False),
        ("noise", 1, True),
    ]
    assert collect_sorted_rows(find_unaccepted_types(staged_df, ignore_case=True)) == [
        ("noise ", 1, False)
    ]


def test_retry_overwrites_own_check_history_and_preserves_earlier_runs(
    spark, warehouse
):
    custom_checks = [
        RowCheck("has_descriptor", col("descriptor") == "", severity="warn"),
        TableCheck("no_rats", lambda df: df.filter("complaint_type = 'rats'")),
    ]

    def run(day, *rows):
        sources = {"feed": complaints(spark, rows)}
        return checking.record_checks(
            warehouse, sources, NOON.replace(day=day), custom_checks
        ).count()

    assert run(1, complaint(1, kind="Rats", descriptor="")) == 2
    assert run(2, complaint(1, kind="Rats")) == 2
    assert run(2, complaint(1)) == 2

    history_df = warehouse.table(checking.HISTORY_TABLE).read()
    assert collect_sorted_rows(
        history_df.select(F.day("run_ts"), "check_name", "status")
    ) == [
        (1, "has_descriptor", "warn"),
        (1, "no_rats", "fail"),
        (2, "has_descriptor", "pass"),
        (2, "no_rats", "pass"),
    ]


def test_write_summary_stores_latest_run_and_skips_empty_log(spark, warehouse):
    # Synthetic log lines.
    lines = [(NOON, 10, "b FAIL"), (NOON, 9, "a WARN"), (NOON, 11, "WARN=1")]
    lines += [(NOON - HOUR, 1, "FAIL")]
    log_df = spark.createDataFrame(
        lines, "run_ts timestamp_ntz, line_no int, line_text string"
    )
    summary_table = warehouse.table(checking.SUMMARY_TABLE)

    assert checking.write_summary(warehouse, log_df.filter("false")).collect() == []
    assert not summary_table.exists()
    assert checking.write_summary(warehouse, log_df).count() == 2
    assert summary_table.read().collect() == [(NOON, 1, 1, "a WARN\nb FAIL")]
