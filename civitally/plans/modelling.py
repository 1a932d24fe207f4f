"""Build models: publish views and update marts by full refresh, incremental append or merge."""

from collections.abc import Sequence
from fnmatch import fnmatchcase
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    lit,
    unix_date,
)

from civitally.functions.clock import created_day, day_column_name, prune_days_before
from civitally.models.marts import (
    location_mart,
    filter_after_high_water_mark,
    time_mart,
    type_mart,
)
from civitally.models.reports import STAGED_REPORTS, publish_reports
from civitally.models.staging import STAGING_VIEW, stage
from civitally.operators.frames import union_all
from civitally.schemas import POINT
from civitally.session import run_concurrently
from civitally.storage.merges import IncrementalAggregate
from civitally.storage.tables import Table
from civitally.storage.views import Views
from civitally.storage.warehouse import Warehouse

STAGING = "staging_view"
INCREMENTAL_MART = "dim_time_incremental"
MERGED_MART = "dim_location_increments"
MERGED_VIEW = "dim_location_merged"
MARTS = {
    "dim_time": time_mart,
    "dim_complaint_type": type_mart,
    "dim_location": location_mart,
    INCREMENTAL_MART: time_mart,
}
MODELS = (STAGING, *MARTS, *STAGED_REPORTS)
POINT_TOTALS = IncrementalAggregate(
    POINT,
    (
        "sum(complaint_count) AS complaint_count",
        "max(last_load_date) AS last_load_date",
    ),
)

# Load names encode the mart's high-water mark: either days since the Unix epoch or a source
# load number.
_TO_DAY, _TO_LOAD = "to-day_", "to-load_"
_SOURCE_LOAD = "source_load"
_COUNT_COLUMNS = ("total_complaints", "complaint_count", "total")


def select_models(patterns: Sequence[str]) -> list[str]:
    """Return models matching names or globs such as ``dim_*``. Each pattern must match a model."""
    for pattern in patterns:
        if not any(fnmatchcase(name, pattern) for name in MODELS):
            raise ValueError(f"{pattern!r} matches none of {', '.join(MODELS)}")
    return [
        name
        for name in MODELS
        if any(fnmatchcase(name, pattern) for pattern in patterns)
    ]


def publish_staging(views: Views, source: str) -> str:
    """Publish the staging view over the SQL relation ``source`` and return the view's SQL name."""
    return views.publish(STAGING, STAGING_VIEW.format(source=source))


def extend_time_mart(mart: Table, staged: DataFrame) -> DataFrame:
    """Append complaints newer than the mart's high-water mark and return the appended rows.

    Late-arriving rows at or before the mark are dropped by design; ``audits.incremental_losses``
    counts them. Only the mart's latest day is read, and earlier days are pruned from ``staged``
    if it has the day helper column.
    """
    latest_day = _get_high_water_mark(mart, _TO_DAY)
    if mart.exists():
        existing_df = mart.read(with_helpers=True)
        if latest_day is None:
            latest_day = _get_max_created_day(existing_df)
        staged = filter_after_high_water_mark(
            staged, prune_days_before(existing_df, date_from_unix_date(lit(latest_day)))
        )
    if (max_staged_day := _get_max_created_day(staged)) is None:
        staged = staged.limit(0)
    else:
        latest_day = max_staged_day
    load_name = None if latest_day is None else f"{_TO_DAY}{latest_day}_{uuid4().hex}"
    return mart.append(time_mart(staged), load_name)


def _get_max_created_day(df: DataFrame) -> int | None:
    return df.agg(unix_date(F.max(created_day()))).first()[0]


def _get_high_water_mark(mart: Table, prefix: str) -> int | None:
    high_water_marks = (
        int(name.split("_")[1]) for name in mart.load_names if name.startswith(prefix)
    )
    return max(high_water_marks, default=None)


def build_mart(
    warehouse: Warehouse,
    name: str,
    staged: DataFrame,
    full_refresh: bool = False,
    source_load: int | None = None,
) -> DataFrame:
    """Refresh a mart from the staged rows, expose it to SQL, and return its contents.

    ``source_load`` is the keyed table's latest load number, if ``staged`` comes from that table.
    """
    mart = warehouse.table(name)
    if name == INCREMENTAL_MART and not full_refresh:
        extend_time_mart(mart, staged)
    else:
        mart.replace(MARTS[name](staged), properties={_SOURCE_LOAD: source_load})
    warehouse.views.expose(mart)
    return mart.read()


def list_fresh_marts(warehouse: Warehouse) -> list[str]:
    """Return the names of fully refreshed marts that are still up to date with the keyed table."""
    keyed_table = warehouse.keyed
    marts = filter(Table.exists, map(warehouse.table, MARTS))
    source_load_by_mart = {
        mart.name: mart.properties.get(_SOURCE_LOAD) for mart in marts
    }
    fresh_loads = {
        load
        for load in set(source_load_by_mart.values()) - {None}
        if keyed_table.replaced_at <= load and keyed_table.read_since(load).isEmpty()
    }
    return [name for name, load in source_load_by_mart.items() if load in fresh_loads]


def build_models(
    warehouse: Warehouse,
    select: Sequence[str] = ("*",),
    source: str | None = None,
    full_refresh: bool = False,
) -> list[str]:
    """Build the selected models concurrently and return their names.

    ``source`` is the SQL name of the complaints relation and defaults to the keyed table.
    The staging view is always published because every other model depends on it. ``full_refresh``
    also rebuilds the incremental mart, recovering any late-arriving rows it dropped.
    """
    selected_models = select_models(select)
    views = warehouse.views
    staging_view = publish_staging(views, source or views.expose(warehouse.keyed))
    reports = {
        name: query for name, query in STAGED_REPORTS.items() if name in selected_models
    }
    publish_reports(views, reports, staging_view)
    staged_df, source_load = views.read(STAGING), None
    if source is None:
        keyed_df = warehouse.keyed.read(with_helpers=True)
        source_load = warehouse.keyed.last_load
        staged_df = stage(keyed_df, *{day_column_name()}.intersection(keyed_df.columns))
    build = partial(
        build_mart,
        warehouse,
        staged=staged_df,
        full_refresh=full_refresh,
        source_load=source_load,
    )
    run_concurrently(
        warehouse.spark,
        *(partial(build, name) for name in selected_models if name in MARTS),
    )
    return selected_models


def describe_models(
    warehouse: Warehouse, model_names: Sequence[str] = MODELS
) -> DataFrame:
    """Return the materialization type, row count and complaint total of each built model."""

    def describe_model(name: str) -> DataFrame:
        df = warehouse.views.read(name)
        count_column = next(
            (column for column in _COUNT_COLUMNS if column in df.columns), lit(1)
        )
        return df.agg(
            lit(name).alias("model"),
            lit("table" if name in MARTS else "view").alias("materialized"),
            count("*").alias("row_count"),
            coalesce(F.sum(count_column), lit(0)).alias("complaint_total"),
        )

    return union_all(map(describe_model, model_names))


def merge_into_location_mart(mart: Table, loaded_df: DataFrame, batch_id: str) -> bool:
    """Merge one load into the per-location counts without rescanning earlier complaints.

    Returns False and makes no changes if ``batch_id`` was already merged. Read the mart
    through ``POINT_TOTALS``.
    """
    return POINT_TOTALS.merge(mart, batch_id, _point_increments(loaded_df))


def merge_new_loads(warehouse: Warehouse) -> DataFrame:
    """Sync the location mart with the partitioned table, publish its view, and return the totals.

    Progress is tracked by load number rather than load date, because backfills add rows under
    past load dates. The mart is rebuilt if the source table has been overwritten.
    """
    source_table = warehouse.partitioned
    mart = warehouse.table(MERGED_MART)
    last_merged_load = _get_high_water_mark(mart, _TO_LOAD)
    load_name = f"{_TO_LOAD}{source_table.last_load}"
    if last_merged_load is None or last_merged_load < source_table.replaced_at:
        mart.replace(
            POINT_TOTALS.of(_point_increments(source_table.read())),
            load_names=[load_name],
        )
    else:
        merge_into_location_mart(
            mart, source_table.read_since(last_merged_load), load_name
        )
    warehouse.views.publish(MERGED_VIEW, POINT_TOTALS.sql(warehouse.views.expose(mart)))
    return POINT_TOTALS.read(mart)


def _point_increments(loaded_df: DataFrame) -> DataFrame:
    return stage(loaded_df, "load_date").select(
        *POINT,
        lit(1).alias("complaint_count"),
        col("load_date").alias("last_load_date"),
    )
