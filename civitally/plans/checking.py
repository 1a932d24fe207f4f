"""Run data quality checks and persist the results. Failed checks never fail the job."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from civitally.functions.clock import timestamp_ntz_literal
from civitally.quality.checks import (
    Check,
    run_checks,
    stage_for_checks,
    standard_checks,
)
from civitally.quality.summaries import as_log_lines, summarise_runs
from civitally.storage.warehouse import Warehouse

HISTORY_TABLE = "check_history"
SUMMARY_TABLE = "check_summary"


def record_checks(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    run_ts: datetime,
    checks: Sequence[Check] | None = None,
) -> DataFrame:
    """Stage and check each source, append the results to the history table, and return them.

    Earlier runs are preserved. A retry with the same ``run_ts`` overwrites its previous results.
    """
    staged_sources = {name: stage_for_checks(df) for name, df in sources.items()}
    results_df = run_checks(staged_sources, checks or standard_checks())
    results_df = results_df.select(timestamp_ntz_literal(run_ts).alias("run_ts"), "*")
    history_table = warehouse.table(HISTORY_TABLE)
    is_current_run = (col("run_ts") == timestamp_ntz_literal(run_ts)) & col(
        "source"
    ).isin(*sources)
    if (
        not history_table.exists()
        or history_table.read().filter(is_current_run).isEmpty()
    ):
        return history_table.append(results_df)
    other_results_df = history_table.read().filter(~is_current_run)
    return history_table.replace(other_results_df.unionByName(results_df)).filter(
        is_current_run
    )


def write_summary(warehouse: Warehouse, log_lines_df: DataFrame) -> DataFrame:
    """Write the latest run's summary, if any, and return the summaries of all runs."""
    summaries_df = summarise_runs(log_lines_df)
    if not log_lines_df.isEmpty():
        warehouse.table(SUMMARY_TABLE).replace(
            summaries_df.filter("is_latest").drop("is_latest")
        )
    return summaries_df


def check_warehouse(warehouse: Warehouse, run_ts: datetime) -> DataFrame:
    """Check the existing target tables, persist the results and summary, and return the results."""
    tables = [
        table for table in (warehouse.keyed, warehouse.partitioned) if table.exists()
    ]
    if not tables:
        raise FileNotFoundError(f"nothing has been loaded into {warehouse.root}")
    results_df = record_checks(
        warehouse, {table.name: table.read() for table in tables}, run_ts
    )
    write_summary(warehouse, as_log_lines(results_df))
    return results_df
