"""Queries that create a view or build a mart and return its contents."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from civitally.functions.clock import Days, start_of_day
from civitally.functions.periods import DEFAULT_PARTITION_MODE
from civitally.models import marts, recent, reports
from civitally.models.staging import stage
from civitally.operators.frames import union_all
from civitally.plans import modelling
from civitally.queries import defaults
from civitally.queries.copies import create_scratch_warehouse
from civitally.session import run_concurrently
from civitally.sources.datasets import read_dataset
from civitally.storage.scratch import materialize
from civitally.storage.views import Views
from civitally.storage.warehouse import KEYED_TABLE, PARTITIONED_TABLE, Warehouse


def _attach_dataset(
    views: Views, spark: SparkSession, data_dir: str, table: str
) -> str:
    return views.attach(table, read_dataset(spark, data_dir, table))


def _build_staged_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    views = Views.private(spark)
    staging = modelling.publish_staging(
        views, _attach_dataset(views, spark, data_dir, KEYED_TABLE)
    )
    reports.publish_reports(views, {name: reports.STAGED_REPORTS[name]}, staging)
    return views.read(name)


def _build_table_report(
    spark: SparkSession, data_dir: str, table: str, group: Mapping[str, str], name: str
) -> DataFrame:
    views = Views.private(spark)
    reports.publish_reports(
        views, {name: group[name]}, _attach_dataset(views, spark, data_dir, table)
    )
    return views.read(name)


def _build_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    staged_df = stage(read_dataset(spark, data_dir, KEYED_TABLE))
    return modelling.build_mart(Warehouse.scratch(spark), name, staged_df)


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view: timestamped complaints with string keys and lowercase types."""
    views = Views.private(spark)
    modelling.publish_staging(
        views, _attach_dataset(views, spark, data_dir, KEYED_TABLE)
    )
    return views.read(modelling.STAGING)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time mart with the date, hour and weekday of each complaint."""
    return _build_mart(spark, data_dir, "dim_time")


def dim_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the type mart with each type's count and first and last seen timestamps."""
    return _build_mart(spark, data_dir, "dim_complaint_type")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location mart with complaint counts per coordinate pair."""
    return _build_mart(spark, data_dir, "dim_location")


def summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint counts by lowercase type and day."""
    return _build_staged_report(spark, data_dir, "summary_daily")


def trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per lowercase type, ordered by day."""
    return _build_staged_report(spark, data_dir, "trend_daily")


def top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent lowercase complaint types."""
    return _build_staged_report(spark, data_dir, "top_types")


def summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by raw, unnormalised type."""
    group = reports.PASS_THROUGH_REPORTS
    return _build_table_report(spark, data_dir, KEYED_TABLE, group, "summary_by_type")


def trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by calendar month."""
    group = reports.PASS_THROUGH_REPORTS
    return _build_table_report(spark, data_dir, KEYED_TABLE, group, "trend_monthly")


def top_type_descriptor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent raw (type, descriptor) pairs."""
    group = reports.PASS_THROUGH_REPORTS
    return _build_table_report(
        spark, data_dir, KEYED_TABLE, group, "top_type_descriptor"
    )


def view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded rows by raw type and day."""
    group = reports.PARTITIONED_REPORTS
    return _build_table_report(
        spark, data_dir, PARTITIONED_TABLE, group, "view_summary"
    )


def view_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates and type of each loaded row, for mapping tools."""
    group = reports.PARTITIONED_REPORTS
    return _build_table_report(
        spark, data_dir, PARTITIONED_TABLE, group, "view_location"
    )


def view_recent(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return loaded rows created in the seven days through ``as_of``, for audits and dashboards."""
    views = Views.private(spark)
    recent.set_current_day(views, as_of)
    recent.publish_recent_view(
        views, _attach_dataset(views, spark, data_dir, PARTITIONED_TABLE)
    )
    return views.read(recent.RECENT_VIEW)


def recent_view_rollover(
    spark: SparkSession, data_dir: str, days: Days = defaults.ROLLOVER_DAYS
) -> DataFrame:
    """Replay ``days`` and return each day's loaded row count and seven-day view statistics.

    The view is created once, over the earlier loads. Its window also advances on days with no load.
    """
    history_df = read_dataset(spark, data_dir, PARTITIONED_TABLE)
    warehouse = Warehouse.scratch(spark)
    table = warehouse.partitioned
    views = warehouse.views
    table.replace(
        history_df.filter(col("load_date") < days.first), DEFAULT_PARTITION_MODE
    )
    recent.set_current_day(views, days.first)
    recent.publish_recent_view(
        views, views.expose_with_helpers(table), has_helpers=True
    )

    replay_df = materialize(history_df.filter(days.has_day("load_date")))
    daily_stats = []
    for day in days:
        recent.set_current_day(views, day)
        batch_df = replay_df.filter(col("load_date") == day)
        loaded_count = 0 if batch_df.isEmpty() else table.append(batch_df).count()
        stats_df = views.read(recent.RECENT_VIEW).agg(
            lit(day).alias("as_of"),
            lit(loaded_count).cast("long").alias("loaded"),
            count("*").alias("row_count"),
            F.min("created_date").alias("first_created"),
            F.max("created_date").alias("last_created"),
        )
        daily_stats.append(spark.createDataFrame(stats_df.toArrow(), stats_df.schema))
    return union_all(daily_stats)


def top_types_loaded(
    spark: SparkSession, data_dir: str, days: Days = defaults.REPORT_MONTH
) -> DataFrame:
    """Return the top ten types loaded in a date range, reading the source table directly."""
    return reports.top_types_loaded(
        read_dataset(spark, data_dir, PARTITIONED_TABLE), days
    )


def top_types_in_load_range(
    spark: SparkSession,
    data_dir: str,
    days: Days = defaults.REPORT_MONTH,
    mode: str = "month",
) -> DataFrame:
    """Compute ``top_types_loaded`` with partition pruning on a copy partitioned by load date.

    Also queries the unpartitioned table to verify that partitioning does not change the result.
    """
    expected_rows, warehouse = run_concurrently(
        spark,
        top_types_loaded(spark, data_dir, days).toArrow,
        lambda: create_scratch_warehouse(
            spark, data_dir, PARTITIONED_TABLE, partition_mode=mode
        ),
    )
    result_df = reports.top_types_loaded(warehouse.partitioned.read_loaded(days), days)
    actual_rows = result_df.toArrow()
    if not actual_rows.equals(expected_rows):
        raise RuntimeError(
            "the partitioned copy and the flat table give different answers"
        )
    return spark.createDataFrame(actual_rows, result_df.schema)


def model_build(
    spark: SparkSession, data_dir: str, select: tuple[str, ...] = ("*",)
) -> DataFrame:
    """Build the models and return each one's materialization, row count and complaint total."""
    warehouse = Warehouse.scratch(spark)
    source = _attach_dataset(warehouse.views, spark, data_dir, KEYED_TABLE)
    return modelling.describe_models(
        warehouse, modelling.build_models(warehouse, select, source)
    )


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize only the marts as tables and return their ``model_build`` summary."""
    return model_build(spark, data_dir, select=("dim_*",))


def materialize_views(
    spark: SparkSession, data_dir: str, built_on: date = defaults.REPORT_MONTH.first
) -> DataFrame:
    """Measure mart staleness: compare its counts per type to a view's, before and after a refresh.

    Models are built from complaints created before ``built_on``; the rest are then appended.
    """
    complaints_df = read_dataset(spark, data_dir, KEYED_TABLE)
    is_before_build = coalesce(col("created_date") < start_of_day(built_on), lit(False))
    warehouse = Warehouse.scratch(spark)
    mart_name = "dim_complaint_type"
    warehouse.keyed.append(complaints_df.filter(is_before_build))
    modelling.build_models(warehouse, [mart_name, *reports.STAGED_REPORTS])
    warehouse.keyed.append(complaints_df.filter(~is_before_build))

    view_df = warehouse.views.read("summary_daily")
    stale_df = warehouse.table(mart_name).read()
    rebuilt_df = modelling.build_mart(
        warehouse, mart_name, warehouse.views.read(modelling.STAGING)
    )
    count_sources = {
        "view_total": view_df.withColumnRenamed("complaint_count", "total_complaints"),
        "mart_before_refresh": stale_df,
        "mart_after_refresh": rebuilt_df,
    }
    totals_df = union_all(
        df.select("complaint_type", "total_complaints", lit(name).alias("reading"))
        for name, df in count_sources.items()
    )
    return (
        totals_df.groupBy("complaint_type")
        .pivot("reading", list(count_sources))
        .sum()
        .fillna(0)
    )


def high_water_filter(
    spark: SparkSession, data_dir: str, last_run: date = defaults.LOAD_CUTOFFS[-1]
) -> DataFrame:
    """Return the next incremental batch: rows after the high-water mark as of ``last_run``."""
    loaded_df = read_dataset(spark, data_dir, PARTITIONED_TABLE)
    return marts.filter_after_high_water_mark(
        loaded_df, loaded_df.filter(col("load_date") <= last_run)
    )


def dim_time_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[date, ...] = defaults.LOAD_CUTOFFS,
) -> DataFrame:
    """Build the time mart incrementally, with one run per load date cutoff and a final run."""
    loaded_df = read_dataset(spark, data_dir, PARTITIONED_TABLE)
    mart = Warehouse.scratch(spark).table(modelling.INCREMENTAL_MART)
    for cutoff in cutoffs:
        modelling.extend_time_mart(
            mart, stage(loaded_df.filter(col("load_date") <= cutoff))
        )
    modelling.extend_time_mart(mart, stage(loaded_df))
    return mart.read()


def dim_location_merge(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[date, ...] = defaults.LOAD_CUTOFFS,
) -> DataFrame:
    """Build the location mart by merging one batch per load date cutoff, then the remainder."""
    pending_df = read_dataset(spark, data_dir, PARTITIONED_TABLE)
    mart = Warehouse.scratch(spark).table(modelling.MERGED_MART)
    for cutoff in cutoffs:
        is_in_batch = col("load_date") <= cutoff
        modelling.merge_into_location_mart(
            mart, pending_df.filter(is_in_batch), f"through-{cutoff}"
        )
        pending_df = pending_df.filter(~is_in_batch)
    modelling.merge_into_location_mart(mart, pending_df, "rest")
    return modelling.POINT_TOTALS.read(mart)
