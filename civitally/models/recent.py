"""A rolling seven-day view that advances without being redefined.

The window's end date comes from the single-row view ``current_day``. Spark folds that date into
the filter at query time, so the scan prunes other days just as it would for date literals.
"""

from datetime import date

from civitally.functions.clock import day_column_name
from civitally.schemas import LOADED_COMPLAINT
from civitally.storage.views import Views

RECENT_VIEW = "view_recent"
CURRENT_DAY = "current_day"
RECENT_DAYS = 7

_UTC_TODAY = (
    "date_from_unix_date(CAST(unix_seconds(current_timestamp()) DIV 86400 AS INT))"
)


def set_current_day(views: Views, day: date | None) -> None:
    """Pin the current day to ``day``. If None, it follows the UTC clock even when no jobs run."""
    as_of = _UTC_TODAY if day is None else f"DATE '{day}'"
    views.publish(
        CURRENT_DAY, f"SELECT {as_of} AS as_of, {day is None} AS follows_clock"
    )


def update_current_day_if_pinned(views: Views, day: date) -> None:
    """Set the current day to the run date, unless it is configured to follow the clock."""
    if not (
        views.exists(CURRENT_DAY) and views.read(CURRENT_DAY).first().follows_clock
    ):
        set_current_day(views, day)


def publish_recent_view(views: Views, source: str, has_helpers: bool = False) -> None:
    """Publish a view of the ``source`` rows created in the seven days ending on the current day.

    The current day must already be set. Scans can only be pruned if the source has helper
    columns (``has_helpers``).
    """
    as_of = f"(SELECT as_of FROM {views.sql_name(CURRENT_DAY)})"
    *days, tomorrow = (
        f"date_add({as_of}, {offset})" for offset in range(1 - RECENT_DAYS, 2)
    )
    is_recent = (
        f"{day_column_name()} IN ({', '.join(days)})"
        if has_helpers
        else f"created_date >= CAST({days[0]} AS TIMESTAMP_NTZ) "
        f"AND created_date < CAST({tomorrow} AS TIMESTAMP_NTZ)"
    )
    columns = ", ".join(LOADED_COMPLAINT.names)
    views.publish(RECENT_VIEW, f"SELECT {columns} FROM {source} WHERE {is_recent}")
