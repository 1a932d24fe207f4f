"""Refresh models, report views, data quality checks and the check summary after each load."""

from datetime import datetime

from civitally.models.recent import update_current_day_if_pinned, publish_recent_view
from civitally.models.reports import PARTITIONED_REPORTS, publish_reports
from civitally.plans.checking import check_warehouse
from civitally.plans.modelling import MODELS, build_models, list_fresh_marts
from civitally.session import run_concurrently
from civitally.storage.warehouse import Warehouse


def refresh_downstream(warehouse: Warehouse, run_ts: datetime) -> None:
    """Refresh everything downstream of the keyed and partitioned tables.

    Reads only persisted tables, so it also repairs outputs left stale by an interrupted run.
    Checks and views are always refreshed; a mart is skipped only if its source is unchanged.
    """
    views = warehouse.views

    def publish_partitioned_reports() -> None:
        views.expose(warehouse.partitioned)
        source = views.expose_with_helpers(warehouse.partitioned)
        publish_reports(views, PARTITIONED_REPORTS, source)
        update_current_day_if_pinned(views, run_ts.date())
        publish_recent_view(views, source, has_helpers=True)

    def build_stale_models() -> None:
        fresh_marts = list_fresh_marts(warehouse)
        for name in fresh_marts:
            views.expose(warehouse.table(name))
        build_models(warehouse, [name for name in MODELS if name not in fresh_marts])

    run_concurrently(
        warehouse.spark,
        lambda: check_warehouse(warehouse, run_ts),
        build_stale_models,
        publish_partitioned_reports,
    )
