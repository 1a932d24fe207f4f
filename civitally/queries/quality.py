"""Queries that run data quality checks on the stored tables and audit the loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from civitally.models.staging import stage
from civitally.plans import checking
from civitally.quality import audits, checks
from civitally.quality.summaries import as_log_lines
from civitally.queries import defaults
from civitally.sources.datasets import read_dataset
from civitally.storage.warehouse import KEYED_TABLE, PARTITIONED_TABLE, Warehouse


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null keys, types and coordinates in the staged rows of the partitioned table."""
    return checks.find_null_violations(
        stage(read_dataset(spark, data_dir, PARTITIONED_TABLE))
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the staged rows of the partitioned table."""
    loaded_df = read_dataset(spark, data_dir, PARTITIONED_TABLE)
    return checks.repeated_keys(checks.stage_for_checks(loaded_df))


def dq_accepted_values(
    spark: SparkSession, data_dir: str, ignore_case: bool = False
) -> DataFrame:
    """Find staged types that are not in the accepted list. These are warnings, never errors."""
    staged_df = stage(read_dataset(spark, data_dir, KEYED_TABLE))
    return checks.find_unaccepted_types(staged_df, ignore_case=ignore_case)


def dq_latitude_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged complaints whose latitude is missing or out of range."""
    staged_df = stage(read_dataset(spark, data_dir, KEYED_TABLE))
    return staged_df.filter(checks.is_invalid_coordinate("latitude"))


def dq_longitude_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged complaints whose longitude is missing or out of range."""
    staged_df = stage(read_dataset(spark, data_dir, KEYED_TABLE))
    return staged_df.filter(checks.is_invalid_coordinate("longitude"))


def dq_key_castable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten non-digit keys and the total violations, as a pre-migration check."""
    return checks.find_non_digit_keys(
        read_dataset(spark, data_dir, "legacy_complaints")
    )


def dq_suite(
    spark: SparkSession, data_dir: str, run_ts: datetime = defaults.RUN_TS
) -> DataFrame:
    """Run the nine checks on both stored tables and return the results appended to the history."""
    table_names = (KEYED_TABLE, PARTITIONED_TABLE)
    tables = {name: read_dataset(spark, data_dir, name) for name in table_names}
    return checking.record_checks(Warehouse.scratch(spark), tables, run_ts)


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise warnings, failures and their log lines per check run, and store the latest."""
    log_lines_df = read_dataset(spark, data_dir, "check_logs")
    return checking.write_summary(Warehouse.scratch(spark), log_lines_df)


def dq_suite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks and summarise the results in the ``dq_summary`` format."""
    log_lines_df = as_log_lines(dq_suite(spark, data_dir))
    return checking.write_summary(Warehouse.scratch(spark), log_lines_df)


def table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the keyed and partitioned tables and return the keys with mismatches."""
    keyed_df = read_dataset(spark, data_dir, KEYED_TABLE)
    return audits.reconcile(keyed_df, read_dataset(spark, data_dir, PARTITIONED_TABLE))


def ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records that would update a stored complaint, and list the changed columns."""
    raw_df = read_dataset(spark, data_dir, "raw_records")
    return audits.find_ignored_updates(
        raw_df, read_dataset(spark, data_dir, KEYED_TABLE)
    )


def backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where the keyed table is missing more than 10% of the source keys."""
    raw_df = read_dataset(spark, data_dir, "raw_records")
    return audits.find_missing_date_ranges(
        raw_df, read_dataset(spark, data_dir, KEYED_TABLE)
    )


def high_water_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows that the incremental time mart would drop, per load date."""
    return audits.incremental_losses(read_dataset(spark, data_dir, PARTITIONED_TABLE))
