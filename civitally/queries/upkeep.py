"""Maintenance queries that migrate, cluster, repartition or vacuum a copy of a stored table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, map_from_arrays

from civitally.functions.clock import start_of_day
from civitally.functions.periods import PARTITION_MODES
from civitally.plans import layout, migration, modelling, retention
from civitally.queries import defaults
from civitally.queries.copies import create_scratch_warehouse
from civitally.sources.datasets import read_dataset
from civitally.storage.warehouse import KEYED_TABLE, PARTITIONED_TABLE

LEGACY_TABLE = "legacy_complaints"


def schema_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the all-string legacy table, quarantining invalid rows; return the typed table."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEGACY_TABLE)
    table = warehouse.table(LEGACY_TABLE)
    migration.migrate(warehouse, table, set_aside=True)
    return table.read()


def schema_rebuild_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the migration quarantines, unchanged, with violation reasons for repair."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEGACY_TABLE)
    table = warehouse.table(LEGACY_TABLE)
    migration.migrate(warehouse, table, set_aside=True)
    return migration.get_quarantine_table(warehouse, table).read()


def schema_rebuild_abort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict migration and return violation counts by reason and the final row count."""
    warehouse = create_scratch_warehouse(spark, data_dir, LEGACY_TABLE)
    table = warehouse.table(LEGACY_TABLE)
    migration.publish_pass_through_views(warehouse.views, warehouse.views.expose(table))
    try:
        migration.migrate(warehouse, table)
        violations = dict.fromkeys(migration.list_violation_reasons(), 0)
    except migration.MigrationAbortedError as error:
        violations = error.offences

    counts = lit(list(violations.values())).cast("array<bigint>")
    row_count_df = warehouse.views.read(migration.PASS_THROUGH_VIEW).agg(
        count("*").alias("rows_after")
    )
    return row_count_df.select(
        explode(map_from_arrays(lit(list(violations)), counts)).alias(
            "reason", "offending_rows"
        ),
        lit(not any(violations.values())).alias("migrated"),
        "rows_after",
    )


def free_replaced_tables(
    spark: SparkSession,
    data_dir: str,
    built_on: tuple[date, ...] = defaults.MART_BUILDS,
    keep: int = 0,
) -> DataFrame:
    """Rebuild the marts and migrate the legacy table, then vacuum the superseded versions.

    The marts are built from the complaints created before each date in ``built_on``, then from all
    complaints. Returns each table's current row count, rows freed and rows remaining in storage.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, LEGACY_TABLE)
    complaints_df = read_dataset(spark, data_dir, KEYED_TABLE)
    marts = [name for name in modelling.MARTS if name != modelling.INCREMENTAL_MART]
    snapshots = (
        complaints_df.filter(col("created_date") < start_of_day(day))
        for day in built_on
    )
    for snapshot_df in (*snapshots, complaints_df):
        modelling.build_models(
            warehouse, marts, warehouse.views.attach(KEYED_TABLE, snapshot_df)
        )
    migration.migrate(warehouse, warehouse.table(LEGACY_TABLE), set_aside=True, keep=1)
    return retention.vacuum_old_versions(warehouse, [*marts, LEGACY_TABLE], keep)


def layout_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed table, clustered for data skipping on time, complaint type or both."""
    return layout.cluster_by_time_and_type(
        create_scratch_warehouse(spark, data_dir, KEYED_TABLE).keyed
    )


def partition_mode_change(
    spark: SparkSession, data_dir: str, mode: str = "month"
) -> DataFrame:
    """Repartition the weekly partitioned table by ``mode`` and return its rows."""
    weekly_table = create_scratch_warehouse(
        spark, data_dir, PARTITIONED_TABLE, partition_mode="week"
    ).partitioned
    return layout.change_partition_mode(weekly_table, mode)


def partition_bounds(
    spark: SparkSession, data_dir: str, modes: tuple[str, ...] = PARTITION_MODES
) -> DataFrame:
    """Return the name, bounds and row count of each partition the loaded rows need, per mode."""
    loaded_df = read_dataset(spark, data_dir, PARTITIONED_TABLE)
    return layout.partition_sizes(loaded_df, KEYED_TABLE, modes)
