"""Queries that run a load on copies of the stored tables and return the result."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from civitally.functions.periods import DEFAULT_PARTITION_MODE
from civitally.models.staging import stage
from civitally.operators.cleaning import clean, with_reject_reason, filter_storable_rows
from civitally.operators.frames import union_all
from civitally.operators.keys import get_new_rows
from civitally.plans import backfill, daily, layout, loading
from civitally.queries import defaults
from civitally.queries.copies import create_scratch_warehouse
from civitally.schemas import FIELDS
from civitally.session import run_concurrently
from civitally.sources.datasets import read_dataset
from civitally.storage.warehouse import KEYED_TABLE, PARTITIONED_TABLE, Warehouse


def _prepare_warehouse_and_batch(
    spark: SparkSession, data_dir: str, table: str, mode: str = DEFAULT_PARTITION_MODE
) -> tuple[Warehouse, loading.Batch]:
    """Copy ``table`` to a scratch warehouse and stage a batch using fetch dates as load dates."""
    clean_df = clean(
        read_dataset(spark, data_dir, "raw_records"), keep=("arrival", "fetch_date")
    )
    warehouse, batch = run_concurrently(
        spark,
        lambda: create_scratch_warehouse(spark, data_dir, table, partition_mode=mode),
        lambda: loading.Batch.stage(
            clean_df.withColumnRenamed("fetch_date", "load_date")
        ),
    )
    return warehouse, batch


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.RUN_DATE,
    load_date: date = defaults.LOAD_DATE,
    run_ts: datetime = defaults.RUN_TS,
) -> DataFrame:
    """Run the daily pipeline and return the complaint type mart with inserted row counts."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, KEYED_TABLE, PARTITIONED_TABLE
    )
    pages_df = read_dataset(spark, data_dir, "api_pages")
    run = daily.run_day(warehouse, pages_df, run_date, load_date, run_ts)
    added_df = (
        stage(run.inserted.keyed)
        .groupBy("complaint_type")
        .agg(count("*").alias("added"))
    )
    mart_df = warehouse.table("dim_complaint_type").read()
    return mart_df.join(added_df, "complaint_type", "left").fillna({"added": 0})


def daily_catchup_runs(
    spark: SparkSession, data_dir: str, run_ts: datetime = defaults.CATCH_UP_TS
) -> DataFrame:
    """Catch up on all fetched days and return one audit row per run, with counts by outcome."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, KEYED_TABLE, PARTITIONED_TABLE
    )
    pages_df = read_dataset(spark, data_dir, "api_pages")
    return daily.catch_up(warehouse, pages_df, run_ts).audit.drop("cause")


def first_run_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.FIRST_RUN_DATE,
    load_date: date = defaults.FIRST_LOAD_DATE,
    first_run: bool = True,
) -> DataFrame:
    """Create both tables, load the past year of records, and return the partitioned table."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_dataset(spark, data_dir, "raw_records")
    backfill.load_run_window(warehouse, raw_df, run_date, load_date, first_run)
    return warehouse.partitioned.read()


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.HISTORY.first,
    end: date = defaults.HISTORY.last,
    run_ts: datetime = defaults.RUN_TS,
) -> DataFrame:
    """Backfill a date range and return daily counts of candidate rows and inserts per table."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, KEYED_TABLE, PARTITIONED_TABLE
    )
    raw_df = read_dataset(spark, data_dir, "raw_records")
    return backfill.backfill(warehouse, raw_df, start, end, run_ts)


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the keyed table rows missing from the partitioned table and return them."""
    warehouse = create_scratch_warehouse(spark, data_dir, PARTITIONED_TABLE)
    return loading.resume_partitioned_load(
        warehouse, read_dataset(spark, data_dir, KEYED_TABLE)
    )


def new_keys_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the keyed load and return the records it would insert."""
    df = filter_storable_rows(clean(read_dataset(spark, data_dir, "raw_records")))
    return get_new_rows(df, read_dataset(spark, data_dir, KEYED_TABLE)).select(
        "arrival", *FIELDS
    )


def load_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert records with new keys into the keyed table and return the updated table."""
    warehouse, batch = _prepare_warehouse_and_batch(spark, data_dir, KEYED_TABLE)
    table = loading.create_keyed_table(warehouse)
    loading.insert_ignore(table, loading.quarantine_rejects(warehouse, batch))
    return table.read()


def time_range_reads(
    spark: SparkSession,
    data_dir: str,
    reads: Mapping[str, tuple] = defaults.READ_FILTERS,
) -> DataFrame:
    """Cluster the keyed table, load the raw records into it, and query it by time and type.

    ``reads`` maps names to (start, end, type) filters. Returns one row per filter and match.
    """
    warehouse, batch = _prepare_warehouse_and_batch(spark, data_dir, KEYED_TABLE)
    table = warehouse.keyed
    layout.cluster_by_time_and_type(table)
    loading.insert_ignore(table, loading.quarantine_rejects(warehouse, batch))
    return union_all(
        layout.read_matching(table, *conditions).select(
            lit(name).alias("read_name"), *FIELDS
        )
        for name, conditions in reads.items()
    )


def load_partitioned(
    spark: SparkSession, data_dir: str, mode: str = DEFAULT_PARTITION_MODE
) -> DataFrame:
    """Append records with new keys to their partitions and return the full updated table."""
    warehouse, batch = _prepare_warehouse_and_batch(
        spark, data_dir, PARTITIONED_TABLE, mode
    )
    loading.load_partitions(warehouse, batch, mode)
    return warehouse.partitioned.read()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the partitioned table and count inserted, duplicate and rejected rows per load date."""
    warehouse, batch = _prepare_warehouse_and_batch(spark, data_dir, PARTITIONED_TABLE)
    return loading.load_partitions(warehouse, batch)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quarantine step and return the cleaned records it would reject, with reasons."""
    flagged_df = with_reject_reason(clean(read_dataset(spark, data_dir, "raw_records")))
    return flagged_df.filter(col("reject_reason").isNotNull())
