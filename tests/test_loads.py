"""Tests for loads, daily runs and backfills: stored results, idempotency and crash recovery."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from civitally import settings
from civitally.operators.cleaning import clean
from civitally.operators.keys import KeyStats
from civitally.plans import backfill, checking, daily, loading, modelling
from civitally.storage.scratch import materialize
from civitally.storage.warehouse import KEYED_TABLE, PARTITIONED_TABLE, Warehouse
from tests.helpers import (
    SimulatedCrash,
    api_pages,
    body,
    complaint,
    complaints,
    loaded,
    get_physical_plan,
    raw_records,
    collect_sorted_rows,
    count_scanned_rows,
    stop_before_commit,
    text,
)

RUN_TS = datetime(2025, 5, 10, 1)
OVERLONG_LABEL = "x" * 101

DATA_TABLES = (
    KEYED_TABLE,
    PARTITIONED_TABLE,
    loading.QUARANTINE_TABLE,
    *modelling.MARTS,
)
ALL_TABLES = (
    *DATA_TABLES,
    daily.AUDIT_TABLE,
    checking.HISTORY_TABLE,
    checking.SUMMARY_TABLE,
)

# Mock responses for six days: two valid, an HTTP error, no data, schema drift and a truncated body.
PAGES = [
    (
        1,
        200,
        body(
            text(1, "2025-05-01", OVERLONG_LABEL),
            text(1, "2025-05-01", "Rats"),
            text("x"),
        ),
    ),
    (
        1,
        200,
        body(text("01", "2025-05-01", "Later"), text(2, "2025-05-01", "a" + " " * 120)),
    ),
    (2, 200, body(text(3, "2025-05-02"))),
    (2, 500, "[]"),
    (3, 200, "[]"),
    (4, 200, body(text(4, "2025-05-04", descriptor=None))),
    (5, 200, body(text(2, "2025-05-05"), text(3, "2025-05-05"))),
    (6, 200, body(text(6))[:-1]),
]


def snapshot_tables(warehouse, tables=ALL_TABLES):
    return {name: collect_sorted_rows(warehouse.table(name).read()) for name in tables}


@pytest.fixture(scope="module")
def caught_up(spark):
    """Return a warehouse populated by one uninterrupted catch-up run."""
    warehouse = Warehouse.scratch(spark)
    daily.catch_up(warehouse, api_pages(spark, PAGES), RUN_TS)
    return warehouse


def test_catch_up_audit_accounts_for_every_record(caught_up):
    audit_df = caught_up.table(daily.AUDIT_TABLE).read().orderBy("run_date")

    assert [row[1:9] for row in audit_df.collect()] == [
        ("loaded", 5, 1, 1, 1, 2, 2, None),
        ("fetch_failed", 0, 0, 0, 0, 0, 0, "page 4: HTTP status 500"),
        ("skipped", 0, 0, 0, 0, 0, 0, None),
        ("missing_columns", 0, 0, 0, 0, 0, 0, "descriptor"),
        ("loaded", 2, 0, 0, 1, 1, 1, None),
        (
            "fetch_failed",
            0,
            0,
            0,
            0,
            0,
            0,
            "page 8: body is not a JSON array of objects",
        ),
    ]


def test_catch_up_populates_tables_quarantine_views_and_summary(caught_up):
    stored_df = caught_up.partitioned.read().select(
        "unique_key", "complaint_type", "period_start"
    )
    quarantine_df = caught_up.table(loading.QUARANTINE_TABLE).read()
    summary_df = caught_up.table(checking.SUMMARY_TABLE).read()

    assert collect_sorted_rows(stored_df) == [
        (1, "Rats", date(2025, 4, 28)),
        (2, "a" + " " * 99, date(2025, 4, 28)),
        (3, "Noise", date(2025, 5, 5)),
    ]
    assert collect_sorted_rows(
        quarantine_df.select("unique_key", "complaint_type", "reject_reason")
    ) == [(1, OVERLONG_LABEL, "complaint_type is too long")]
    assert collect_sorted_rows(summary_df.select("run_ts", "warnings", "failures")) == [
        (RUN_TS, 2, 0)
    ]
    assert collect_sorted_rows(
        caught_up.views.read("view_recent").select("unique_key")
    ) == [(3,)]
    assert caught_up.views.read("top_types").count() == 3


@pytest.mark.parametrize(
    "table", [KEYED_TABLE, PARTITIONED_TABLE, "dim_time_incremental"]
)
def test_restart_after_crash_matches_uninterrupted_run(
    spark, warehouse, caught_up, table
):
    with stop_before_commit(table), pytest.raises(SimulatedCrash):
        daily.catch_up(warehouse, api_pages(spark, PAGES), RUN_TS)

    restarted = Warehouse(spark, str(warehouse.root), warehouse.views)
    daily.catch_up(restarted, api_pages(spark, PAGES), RUN_TS)

    assert snapshot_tables(restarted) == snapshot_tables(caught_up)


def test_daily_runs_are_idempotent_and_match_catch_up(spark, warehouse, caught_up):
    def run(day):
        dates = date(2025, 5, day), date(2025, 5, day + 1), datetime(2025, 5, day + 1)
        result = daily.run_day(warehouse, api_pages(spark, PAGES), *dates)
        return result.status, result.failed, result.inserted.keyed.count()

    assert run(2) == ("fetch_failed", True, 0)
    assert run(1) == ("loaded", False, 2)
    assert run(5) == ("loaded", False, 1)
    assert run(5) == ("loaded", False, 0)
    mart_location = warehouse.table("dim_time").location
    assert run(9) == ("skipped", False, 0)
    assert warehouse.table("dim_time").location == mart_location
    assert snapshot_tables(warehouse, DATA_TABLES) == snapshot_tables(
        caught_up, DATA_TABLES
    )
    check_counts_df = (
        warehouse.table(checking.HISTORY_TABLE).read().groupBy(F.day("run_ts")).count()
    )
    assert sorted(check_counts_df.collect()) == [(2, 18), (3, 18), (6, 18), (10, 18)]


def test_day_with_all_records_dropped_runs_checks_and_advances_view(spark, warehouse):
    pages_df = api_pages(
        spark, [(1, 200, body(text(1, "2025-05-01"))), (20, 200, body(text("x")))]
    )

    for day in (1, 20):
        run_ts = datetime(2025, 5, day + 1)
        result = daily.run_day(
            warehouse, pages_df, date(2025, 5, day), run_ts.date(), run_ts
        )
        assert (result.status, warehouse.views.read("view_recent").count()) == (
            "loaded",
            day == 1,
        )

    assert (
        warehouse.table(checking.HISTORY_TABLE)
        .read()
        .filter("day(run_ts) = 21")
        .count()
        == 18
    )
    assert warehouse.table(checking.SUMMARY_TABLE).read().first().run_ts == run_ts


def test_audit_records_corrected_refetch_with_same_row_count(spark, warehouse):
    for second_key in ("x", 2):
        pages_df = api_pages(spark, [(1, 200, body(text(1), text(second_key)))])
        daily.catch_up(warehouse, pages_df, RUN_TS)

    audit_df = warehouse.table(daily.AUDIT_TABLE).read()
    assert (
        audit_df.agg(F.sum("inserted")).first()[0]
        == warehouse.keyed.read().count()
        == 2
    )


def test_batch_with_invalid_row_writes_nothing(spark, warehouse):
    table = loading.create_keyed_table(warehouse)
    for invalid_row in (complaint(2, descriptor=OVERLONG_LABEL), complaint(None)):
        df = complaints(spark, [complaint(1), invalid_row]).withColumn(
            "arrival", lit(1)
        )

        with pytest.raises(loading.RejectedRowsError):
            loading.insert_ignore(table, loading.Batch.stage(df))

    assert table.read().collect() == []


def test_small_batch_pushes_down_key_range_and_avoids_shuffling_target(
    spark, warehouse, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse.keyed.append(complaints(spark, [complaint(1)]))
    batch = loading.Batch.stage(clean(raw_records(spark, [text(5), text(9)])))

    plan = get_physical_plan(batch.new_to(warehouse.keyed))

    assert "GreaterThanOrEqual(unique_key,5), LessThanOrEqual(unique_key,9)" in plan
    assert "SortMergeJoin" not in plan


def test_load_deduplicates_across_partitions_and_preserves_partition_mode(
    spark, warehouse
):
    warehouse.partitioned.replace(
        loaded(spark, [(complaint(1), date(2020, 1, 9))]), "month"
    )
    raw_df = raw_records(
        spark, [text(1), text(2), text(2), text(3, kind=OVERLONG_LABEL)]
    )
    batch = loading.Batch.stage(
        clean(raw_df).withColumn("load_date", lit(date(2025, 5, 6)))
    )

    first_run, rerun = (
        loading.load_partitions(warehouse, batch, "week").first() for _ in range(2)
    )

    assert (first_run[1:], rerun[1:]) == ((4, 1, 2, 1), (4, 0, 3, 1))
    stored_df = warehouse.partitioned.read().select("unique_key", "period_start")
    assert collect_sorted_rows(stored_df) == [
        (1, date(2020, 1, 1)),
        (2, date(2025, 5, 1)),
    ]
    assert warehouse.table(loading.QUARANTINE_TABLE).read().count() == 1


def test_only_first_run_backfills_past_year(spark, warehouse):
    timestamps = ["2025-05-05", "2024-05-05", "2024-05-04"]
    raw_df = raw_records(spark, [text(key, ts) for key, ts in enumerate(timestamps, 1)])

    def run(**options):
        day = date(2025, 5, 5)
        inserted = backfill.load_run_window(warehouse, raw_df, day, day, **options)
        return [row.unique_key for row in inserted.partitioned.collect()]

    assert (run(), run(first_run=True), run(first_run=True)) == ([1], [2], [])
    assert collect_sorted_rows(warehouse.keyed.read().select("unique_key")) == [
        (1,),
        (2,),
    ]


def test_backfill_inserts_missing_rows_into_each_table_once(spark, warehouse):
    warehouse.keyed.append(complaints(spark, [complaint(1, kind="Stored")]))
    timestamps = ["2025-05-01", "2025-05-03T23:59:59.999999", "2025-05-04"]
    raw_df = raw_records(spark, [text(key, ts) for key, ts in enumerate(timestamps, 1)])

    def run():
        report_df = backfill.backfill(
            warehouse, raw_df, date(2025, 5, 1), date(2025, 5, 3), RUN_TS
        )
        return [row[1:] for row in report_df.orderBy("day").collect()]

    assert run() == [(1, 0, 1), (0, 0, 0), (1, 1, 1)]
    assert run() == [(1, 0, 0), (0, 0, 0), (1, 0, 0)]
    types_df = warehouse.table("dim_complaint_type").read().select("complaint_type")
    assert collect_sorted_rows(types_df) == [("noise",), ("stored",)]
    with pytest.raises(ValueError, match="start and an end"):
        backfill.backfill(warehouse, raw_df, date(2025, 5, 1), None, RUN_TS)


def test_staging_collects_batch_stats_in_single_scan(spark):
    raw_df = materialize(raw_records(spark, [text(key) for key in range(100)]))

    assert count_scanned_rows(spark, lambda: loading.Batch.stage(clean(raw_df))) == 100


@pytest.mark.parametrize(
    ("rows", "span", "rejected"),
    [
        ([], KeyStats(0, None, None), 0),
        ([complaint(None)], KeyStats(1, None, None), 1),
        (
            [complaint(7), complaint(7, kind=None), complaint(2, kind=OVERLONG_LABEL)],
            KeyStats(3, 2, 7),
            1,
        ),
    ],
)
def test_staged_batch_reports_key_stats_and_rejected_count(spark, rows, span, rejected):
    batch = loading.Batch.stage(complaints(spark, rows).withColumn("arrival", lit(1)))

    assert (batch.span, batch.rejected) == (span, rejected)


def test_large_batch_is_scanned_once_for_both_tables(spark, warehouse, configure):
    configure(settings.BROADCAST_ROWS.key, 0)
    day = date(2025, 5, 6)
    existing_rows = [complaint(key) for key in range(98)]
    warehouse.keyed.append(complaints(spark, existing_rows))
    warehouse.partitioned.replace(
        loaded(spark, [(row, day) for row in existing_rows]), "week"
    )
    raw_df = raw_records(spark, [text(key) for key in range(100)])
    batch = loading.Batch.stage(clean(raw_df).withColumn("load_date", lit(day)))

    scanned_rows = count_scanned_rows(
        spark, lambda: loading.load_both_tables(warehouse, batch)
    )

    # One scan of the batch, plus each table's existing keys and its two inserted rows.
    assert scanned_rows == 100 + 2 * (98 + 2)
    assert warehouse.keyed.read().count() == warehouse.partitioned.read().count() == 100


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_backfill_handles_null_and_duplicate_keys_with_and_without_broadcast(
    spark, warehouse, configure, broadcast_rows
):
    configure(settings.BROADCAST_ROWS.key, broadcast_rows)
    days = date(2025, 5, 5), date(2025, 5, 6)
    warehouse.keyed.append(
        complaints(spark, [complaint(key, kind="Old") for key in (1, 2, None)])
    )
    existing_rows = [
        (complaint(key, kind="Old"), date(2020, 1, 1)) for key in (1, 3, 3, None)
    ]
    warehouse.partitioned.replace(loaded(spark, existing_rows), "week")
    invalid_records = [
        text(None),
        text(4, kind=OVERLONG_LABEL),
        text(4, descriptor=None),
    ]
    originals = [text(key, kind="First") for key in (1, 2, 3, 4)]
    duplicates = [text(key, "2025-05-06", "Later") for key in (1, 2, 3, 4)]
    raw_df = raw_records(spark, [*invalid_records, *originals, *duplicates])

    report_df = backfill.backfill(warehouse, raw_df, *days, RUN_TS)

    def collect_types(table):
        return collect_sorted_rows(table.read().select("unique_key", "complaint_type"))

    common_rows = [(1, "Old"), (4, "First"), (None, "Old")]
    assert collect_sorted_rows(report_df) == [(days[0], 4, 2, 2), (days[1], 0, 0, 0)]
    assert collect_types(warehouse.keyed) == collect_sorted_rows(
        [*common_rows, (2, "Old"), (3, "First")]
    )
    assert collect_types(warehouse.partitioned) == collect_sorted_rows(
        [*common_rows, (2, "First"), (3, "Old"), (3, "Old")]
    )


def test_large_load_raises_on_rejected_rows_and_resumes_after_crash(
    spark, warehouse, configure
):
    configure(settings.BROADCAST_ROWS.key, 0)
    raw_df = raw_records(
        spark, [text(1), text(2), text(2), text(3, kind=OVERLONG_LABEL)]
    )
    batch = loading.Batch.stage(
        clean(raw_df).withColumn("load_date", lit(date(2025, 5, 6)))
    )

    def run():
        inserted = loading.load_both_tables(warehouse, batch.accepted)
        return inserted.keyed.count(), inserted.partitioned.count()

    with pytest.raises(loading.RejectedRowsError):
        loading.load_both_tables(warehouse, batch)
    with stop_before_commit(PARTITIONED_TABLE), pytest.raises(SimulatedCrash):
        run()

    assert (run(), run()) == ((0, 2), (0, 0))
    assert collect_sorted_rows(warehouse.keyed.read()) == [complaint(1), complaint(2)]


def test_resume_appends_rows_missing_from_partitioned_table(spark, warehouse):
    keyed_rows = [complaint(1), complaint(2, kind=None), complaint(3, created=None)]
    warehouse.keyed.append(complaints(spark, keyed_rows))
    partitioned_rows = [
        (complaint(key, kind="Other"), date(2025, 1, 1)) for key in (1, 1, None)
    ]
    warehouse.partitioned.replace(loaded(spark, partitioned_rows), "week")

    with stop_before_commit(PARTITIONED_TABLE), pytest.raises(SimulatedCrash):
        loading.resume_partitioned_load(warehouse)

    monday = date(2025, 5, 5)
    assert loading.resume_partitioned_load(warehouse).collect() == [
        (*keyed_rows[1], monday, monday)
    ]
    assert loading.resume_partitioned_load(warehouse).collect() == []
    assert warehouse.partitioned.read().count() == 4
