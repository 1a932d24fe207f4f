"""Live tables maintained by streaming aggregations.

Arbitrarily late data must be counted, so there is no watermark. State still stays small: it has
one row per type, day, or type and day, never one per complaint. Update mode emits the full new
value of each changed group, so batch writes are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from civitally.analytics.volume import compute_rolling_week_counts
from civitally.models.marts import TYPE_AND_DAY, daily_counts, type_mart
from civitally.models.staging import stage
from civitally.quality.audits import feed_quality
from civitally.schemas import COMPLAINT, RAW_RECORD
from civitally.storage.merges import apply_changes, publish_rows, upsert
from civitally.storage.warehouse import Warehouse
from civitally.streaming.runner import StreamJob

_TYPE_TABLE = "live_complaint_type"
_QUALITY_TABLE = "live_feed_quality"
_DASHBOARD_TABLE = "live_week_counts"


def _upsert_types(warehouse: Warehouse, changed: DataFrame, batch_id: str) -> None:
    upsert(warehouse.table(_TYPE_TABLE), changed, ["complaint_type"])


def _upsert_quality(warehouse: Warehouse, changed: DataFrame, batch_id: str) -> None:
    upsert(warehouse.table(_QUALITY_TABLE), changed, ["fetch_date"])


def _update_dashboard(
    warehouse: Warehouse, changed_days: DataFrame, batch_id: str
) -> None:
    # Windowing over daily counts instead of raw rows makes the shuffle and state 7x smaller.
    dashboard = warehouse.table(_DASHBOARD_TABLE)
    daily_counts_df = changed_days
    if dashboard.exists():
        active_df = dashboard.read().filter(col("today_count") > 0)
        existing_counts_df = active_df.selectExpr(
            "complaint_type", "as_of AS complaint_day", "today_count AS complaint_count"
        )
        daily_counts_df = apply_changes(existing_counts_df, changed_days, TYPE_AND_DAY)
    publish_rows(dashboard, compute_rolling_week_counts(daily_counts_df))


TYPE_MART = StreamJob(
    "type_mart",
    _TYPE_TABLE,
    COMPLAINT,
    lambda complaints: type_mart(stage(complaints)),
    _upsert_types,
    is_aggregate=True,
)

QUALITY_MONITOR = StreamJob(
    "quality_monitor",
    _QUALITY_TABLE,
    RAW_RECORD,
    feed_quality,
    _upsert_quality,
    is_aggregate=True,
)

WEEK_COUNTS = StreamJob(
    "week_counts",
    _DASHBOARD_TABLE,
    COMPLAINT,
    lambda complaints: daily_counts(stage(complaints)),
    _update_dashboard,
    is_aggregate=True,
)
