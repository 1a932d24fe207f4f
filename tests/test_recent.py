"""Tests that the rolling seven-day view tracks the current day without being redefined."""

from datetime import UTC, date, datetime, timedelta

from civitally.cli import main
from civitally.models import recent
from civitally.storage.views import Views
from civitally.storage.warehouse import Warehouse
from tests.helpers import NOON, complaint, loaded, collect_sorted_rows


def test_permanent_view_tracks_pinned_date_or_system_clock(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), Views(spark, database="moving"))
    table = warehouse.partitioned
    views = warehouse.views
    yesterday = datetime.now(UTC).replace(tzinfo=None) - timedelta(days=1)
    timestamps = [NOON, datetime(2025, 5, 12), None, yesterday]
    rows = [(complaint(key, ts), NOON.date()) for key, ts in enumerate(timestamps)]
    table.replace(loaded(spark, rows), "week")
    recent.set_current_day(views, date(2025, 5, 4))
    recent.publish_recent_view(
        views, views.expose_with_helpers(table), has_helpers=True
    )
    reader_session = spark.newSession()

    def get_visible_keys():
        return [
            key
            for (key,) in collect_sorted_rows(
                reader_session.table("moving.view_recent").select("unique_key")
            )
        ]

    for day, expected_keys in ((4, []), (5, [0]), (11, [0]), (12, [1]), (19, [])):
        recent.update_current_day_if_pinned(views, date(2025, 5, day))
        assert get_visible_keys() == expected_keys

    assert main(["current-day", "moving"]) == 0
    recent.update_current_day_if_pinned(views, date(2025, 5, 5))
    assert get_visible_keys() == [3]
    assert main(["current-day", "moving", "--as-of", "2025-05-05"]) == 0
    assert get_visible_keys() == [0]
