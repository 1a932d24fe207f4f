"""Load a date range of raw records in a single job, for initial loads and backfills."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by

from civitally.functions.clock import Days, created_day, timestamp_ntz_literal
from civitally.functions.periods import DEFAULT_PARTITION_MODE
from civitally.operators.cleaning import clean_days
from civitally.plans.loading import (
    Batch,
    InsertedRows,
    count_by,
    load_both_tables,
    quarantine_rejects,
)
from civitally.plans.refresh import refresh_downstream
from civitally.schemas import KEY
from civitally.storage.warehouse import Warehouse

REPORT_TABLE = "backfill_report"


def load_run_window(
    warehouse: Warehouse,
    records: DataFrame,
    run_date: date,
    load_date: date,
    first_run: bool = False,
    partition_mode: str = DEFAULT_PARTITION_MODE,
) -> InsertedRows:
    """Load complaints created on ``run_date``, plus the preceding year if ``first_run`` is set.

    Creates the keyed and partitioned tables if they do not exist.
    """
    cleaned_df = clean_days(records, Days.of_run(run_date, first_run))
    batch = Batch.stage(cleaned_df.withColumn("load_date", lit(load_date)))
    return load_both_tables(
        warehouse, quarantine_rejects(warehouse, batch), partition_mode
    )


def backfill(
    warehouse: Warehouse,
    records: DataFrame,
    start_date: date,
    end_date: date,
    run_ts: datetime,
    partition_mode: str = DEFAULT_PARTITION_MODE,
) -> DataFrame:
    """Backfill both tables over an inclusive date range, then refresh marts and checks.

    Only missing rows are inserted. Each row's creation date is used as its load date, so it is
    written to the matching historical partition. Returns a daily report of distinct keys offered
    and rows inserted per table, which is also appended to ``backfill_report`` with ``run_ts``.
    """
    date_range = Days(start_date, end_date)
    batch = Batch.stage(
        clean_days(records, date_range).withColumn("load_date", created_day())
    )
    accepted_batch = quarantine_rejects(warehouse, batch)
    inserted = load_both_tables(warehouse, accepted_batch, partition_mode)

    first_created_date = min_by("created_date", "arrival").alias("created_date")
    counts_df = count_by(
        created_day().alias("day"),
        offered=accepted_batch.rows.groupBy(KEY).agg(first_created_date),
        keyed_inserted=inserted.keyed,
        partitioned_inserted=inserted.partitioned,
    )
    calendar_df = warehouse.spark.range(1, numPartitions=1).select(
        date_range.each().alias("day")
    )
    report_df = (
        calendar_df.join(counts_df, "day", "left")
        .fillna(0)
        .withColumn("run_ts", timestamp_ntz_literal(run_ts))
    )
    written_df = warehouse.table(REPORT_TABLE).append(report_df)
    refresh_downstream(warehouse, run_ts)
    return written_df.drop("run_ts")
