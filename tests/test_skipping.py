"""Tests that time filters skip data in tables written by the library, using scan metrics."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from civitally import settings
from civitally.functions.clock import Days
from civitally.plans import layout, modelling
from civitally.plans.refresh import refresh_downstream
from civitally.queries.copies import create_scratch_warehouse
from civitally.storage.warehouse import KEYED_TABLE, PARTITIONED_TABLE
from civitally.streaming.bursts import LOCATION_BURSTS
from tests.helpers import (
    NOON,
    assert_same_rows,
    complaint,
    complaints,
    count_scanned_rows,
)

ONE_DAY = Days(date(2024, 9, 10), date(2024, 9, 10))


@pytest.fixture
def city(spark, data_root):
    return create_scratch_warehouse(
        spark, str(data_root / "sf0.1"), KEYED_TABLE, PARTITIONED_TABLE
    )


def test_clustered_table_skips_data_for_time_type_and_combined_filters(spark, city):
    table = city.keyed
    is_noise = col("complaint_type") == "Noise"
    layout.cluster_by_time_and_type(table)
    day_df = table.read_created(ONE_DAY)
    future_df = table.read_created(Days.ending(date(2100, 1, 1), 30))

    full_scan, time_scan, type_scan, combined_scan, future_scan = (
        count_scanned_rows(spark, df.toArrow)
        for df in (
            table.read(),
            day_df,
            table.read().filter(is_noise),
            day_df.filter(is_noise),
            future_df,
        )
    )

    assert full_scan == table.read().count()
    assert (
        0 == future_scan < combined_scan < min(time_scan, type_scan)
        and time_scan <= full_scan / 3
    )
    assert_same_rows(day_df, table.read().filter(ONE_DAY.has_time()))


def test_recent_view_and_noop_incremental_build_skip_historical_data(spark, city):
    refresh_downstream(city, datetime(2025, 5, 30))
    total_rows = city.keyed.read().count()
    recent_df = city.views.read("view_recent")

    def extend_mart():
        modelling.build_models(city, [modelling.INCREMENTAL_MART])

    assert (
        recent_df.count()
        <= count_scanned_rows(spark, recent_df.toArrow)
        < total_rows / 20
    )
    assert 0 < count_scanned_rows(spark, extend_mart) < total_rows / 20
    expected_df = city.partitioned.read().filter(
        Days.ending(date(2025, 5, 30), 7).has_time()
    )
    assert_same_rows(recent_df, expected_df.drop("period_start"))

    city.keyed.append(complaints(spark, [complaint(-1, datetime(2200, 1, 1))]))
    extend_mart()
    assert count_scanned_rows(spark, extend_mart) < 10


@pytest.mark.parametrize("limit", [0, 1000])
def test_burst_batch_scans_only_state_for_its_own_days(
    spark, warehouse, configure, limit
):
    configure(settings.BROADCAST_ROWS.key, limit)

    def write_batch(batch_number, timestamps):
        df = LOCATION_BURSTS.transform(
            complaints(spark, [complaint(1, ts) for ts in timestamps])
        )
        LOCATION_BURSTS.write_batch(warehouse, df, f"batch-{batch_number}")

    write_batch(0, [NOON - timedelta(days=days) for days in range(2, 2000)])
    write_batch(1, [NOON] * 2)

    assert 0 < count_scanned_rows(spark, lambda: write_batch(2, [NOON])) < 50
    assert LOCATION_BURSTS.read(warehouse).first().complaint_count == 3
