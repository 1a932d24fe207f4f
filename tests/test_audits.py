"""Edge-case tests for load audits."""

from datetime import date, timedelta

from civitally.quality import audits
from tests.helpers import (
    NAN,
    NOON,
    complaint,
    complaints,
    loaded,
    raw_records,
    collect_sorted_rows,
    text,
)


def test_reconcile_reports_mismatches_and_handles_nan_null_and_signed_zero(spark):
    latitudes = {
        1: (NAN, NAN),
        2: (0.0, -0.0),
        3: (None, None),
        4: (None, NAN),
        5: (None, 0.0),
    }
    keyed_rows = [complaint(key, lat=pair[0]) for key, pair in latitudes.items()]
    partitioned_rows = [complaint(key, lat=pair[1]) for key, pair in latitudes.items()]
    keyed_rows += map(complaint, (6, 7, 8))
    partitioned_rows += [
        *map(complaint, (6, 6, 7, 9, 9, None)),
        complaint(7, kind="noise"),
    ]

    result_df = audits.reconcile(
        complaints(spark, keyed_rows), complaints(spark, partitioned_rows)
    )

    assert collect_sorted_rows(result_df) == [
        (4, "differs", 1),
        (5, "differs", 1),
        (6, "repeated", 2),
        (7, "differs", 2),
        (8, "only_keyed", 0),
        (9, "only_partitioned", 2),
    ]


def test_find_ignored_updates_compares_parsed_values_of_each_record(spark):
    keyed_df = complaints(spark, [complaint(1), complaint(2, descriptor=None, lon=NAN)])
    reformatted_row = text("01", "2025-05-05 12:00:00.000", lat="4.11e1")
    records_df = raw_records(
        spark, [reformatted_row, text(1, kind="noise"), text(2), text(3, kind="New")]
    )

    assert collect_sorted_rows(audits.find_ignored_updates(records_df, keyed_df)) == [
        (2, 1, "complaint_type"),
        (3, 2, "descriptor,longitude"),
    ]


def test_gap_requires_over_ten_percent_missing_and_ends_at_day_without_keys(spark):
    missing_counts = {
        "2024-12-31": 2,
        "2025-01-01": 10,
        "2025-01-03": 3,
        "2025-01-04": 1,
    }
    keys_by_day = {
        day: range(10 * index, 10 * index + 10)
        for index, day in enumerate(missing_counts)
    }
    records = [text(key, day) for day, keys in keys_by_day.items() for key in keys]
    records += [text(0, "2025-01-02")]
    existing_rows = [
        complaint(key)
        for day, keys in keys_by_day.items()
        for key in keys[missing_counts[day] :]
    ]

    gaps_df = audits.find_missing_date_ranges(
        raw_records(spark, records), complaints(spark, existing_rows)
    )

    assert collect_sorted_rows(gaps_df) == [
        (date(2024, 12, 31), date(2025, 1, 1), 2, 20, 12),
        (date(2025, 1, 3), date(2025, 1, 3), 1, 10, 3),
    ]


def test_high_water_mark_is_max_timestamp_of_previous_loads(spark):
    hours_by_day = {1: [0, 0], 2: [-1], 4: [-1, 0, 1]}
    rows = [
        (complaint(1, NOON + timedelta(hours=hour)), date(2025, 6, day))
        for day, hours in hours_by_day.items()
        for hour in hours
    ]

    losses_df = audits.incremental_losses(loaded(spark, rows)).orderBy("load_date")

    assert [row[1:] for row in losses_df.collect()] == [
        (None, 2, 2, 0, 0),
        (NOON, 1, 0, 0, 1),
        (NOON, 3, 1, 1, 1),
    ]
