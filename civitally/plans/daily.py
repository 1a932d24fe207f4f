"""Daily pipeline: load fetched pages into both tables, audit the run, refresh marts and checks.

Multiple run dates are processed in a single pass. Ordering records by run date, page and position
produces the same tables as running each day sequentially.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when, xxhash64

from civitally.functions.clock import timestamp_ntz_literal
from civitally.functions.periods import DEFAULT_PARTITION_MODE
from civitally.operators.cleaning import clean
from civitally.operators.joins import semi_join
from civitally.plans import loading
from civitally.plans.loading import Batch, InsertedRows
from civitally.plans.refresh import refresh_downstream
from civitally.schemas import FIELDS
from civitally.session import run_concurrently
from civitally.sources.pages import decode_pages, validate_batches
from civitally.storage.merges import append_missing
from civitally.storage.scratch import materialize
from civitally.storage.warehouse import Warehouse

AUDIT_TABLE = "run_audit"
STARTED_TABLE = "runs_started"
FAILED_STATUSES = ("fetch_failed", "missing_columns")

# Refetching a date counts as a separate run if the status or the records differ.
_RUN_KEY_COLUMNS = ["run_date", "status", "fetched", "checksum"]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatchUpResult:
    """Result of a catch-up: one ``audit`` row per run date, and the inserted rows."""

    audit: DataFrame
    inserted: InsertedRows


@dataclass(frozen=True)
class DailyRunResult:
    """Result of a daily run. ``cause`` holds the failure reason, if any."""

    status: str
    cause: str | None
    inserted: InsertedRows

    @property
    def failed(self) -> bool:
        """Whether the run failed and its date must be refetched."""
        return self.status in FAILED_STATUSES


def catch_up(
    warehouse: Warehouse,
    pages_df: DataFrame,
    run_ts: datetime,
    load_date: date | None = None,
    partition_mode: str = DEFAULT_PARTITION_MODE,
) -> CatchUpResult:
    """Load every run date in ``pages_df``, then refresh marts and checks as of ``run_ts``.

    Failed or empty runs load nothing and do not block other runs. Rows are tagged with
    ``load_date``, which defaults to the fetch date of their page.
    """
    keyed_table = loading.create_keyed_table(warehouse)
    partitioned_table = loading.create_partitioned_table(warehouse, partition_mode)
    decoded_df = materialize(decode_pages(pages_df))
    runs_df = materialize(_classify_runs(decoded_df))
    batch = Batch.stage(_clean_loadable(decoded_df, runs_df, load_date))
    _, new_keyed_df, new_partitioned_df = run_concurrently(
        warehouse.spark,
        lambda: loading.quarantine_rejects(warehouse, batch),
        lambda: materialize(batch.accepted.new_to(keyed_table)),
        lambda: materialize(batch.accepted.new_to(partitioned_table)),
    )

    # Persist the counts before writing to the target tables. Otherwise, retrying an interrupted
    # run would report the rows it had already inserted as duplicates.
    audit_df = materialize(_audit(runs_df, batch, new_keyed_df, new_partitioned_df))
    started_table = warehouse.table(STARTED_TABLE)
    append_missing(
        started_table,
        audit_df.withColumn("run_ts", timestamp_ntz_literal(run_ts)),
        _RUN_KEY_COLUMNS,
    )
    inserted = InsertedRows(
        keyed_table.append(new_keyed_df), partitioned_table.append(new_partitioned_df)
    )
    finished_df = started_table.read().join(audit_df, _RUN_KEY_COLUMNS, "left_semi")
    finished_df = finished_df.select(*audit_df.columns, "run_ts")
    append_missing(warehouse.table(AUDIT_TABLE), finished_df, _RUN_KEY_COLUMNS)
    refresh_downstream(warehouse, run_ts)
    return CatchUpResult(audit_df.drop("checksum"), inserted)


def run_day(
    warehouse: Warehouse,
    pages_df: DataFrame,
    run_date: date,
    load_date: date,
    run_ts: datetime,
    partition_mode: str = DEFAULT_PARTITION_MODE,
) -> DailyRunResult:
    """Run the pipeline for one date. A date with no pages or no records is marked as skipped."""
    daily_pages_df = pages_df.filter(col("run_date") == run_date)
    result = catch_up(warehouse, daily_pages_df, run_ts, load_date, partition_mode)
    status, cause = result.audit.select("status", "cause").first() or ("skipped", None)
    daily_result = DailyRunResult(status, cause, result.inserted)
    if daily_result.failed:
        _log.error("the run of %s ended as %s: %s", run_date, status, cause)
    return daily_result


def _classify_runs(decoded_df: DataFrame) -> DataFrame:
    status = (
        when(col("failure").isNotNull(), "fetch_failed")
        .when(col("status") == "ok", "loaded")
        .otherwise(col("status"))
    )
    # xxhash64 skips null inputs, so also hash a null indicator for each column.
    record_hash = xxhash64(*FIELDS, *(col(name).isNull() for name in FIELDS))
    checksum = F.sum(record_hash.cast("decimal(28,0)")).alias("checksum")
    runs_df = validate_batches(decoded_df).join(
        decoded_df.groupBy("run_date").agg(checksum), "run_date"
    )
    return runs_df.select(
        "run_date",
        status.alias("status"),
        when(status == "loaded", col("records")).otherwise(0).alias("fetched"),
        coalesce("failure", nullif("missing", lit(""))).alias("cause"),
        "checksum",
    )


def _clean_loadable(
    decoded_df: DataFrame, runs_df: DataFrame, load_date: date | None
) -> DataFrame:
    loadable_dates_df = runs_df.filter(col("status") == "loaded").select("run_date")
    records_df = semi_join(decoded_df, loadable_dates_df, max_rows=runs_df.count())
    with_metadata_df = records_df.withColumns(
        {
            "arrival": struct("run_date", "page_id", "position"),
            "load_date": (
                lit(load_date) if load_date else col("fetched_at").cast("date")
            ),
        }
    )
    return clean(with_metadata_df, keep=("arrival", "run_date", "load_date"))


def _audit(
    runs_df: DataFrame,
    batch: Batch,
    new_keyed_df: DataFrame,
    new_partitioned_df: DataFrame,
) -> DataFrame:
    counts_df = loading.count_by(
        col("run_date"),
        accepted=batch.accepted.rows,
        rejected=batch.rejects,
        inserted=new_keyed_df,
        partitioned_inserted=new_partitioned_df,
    )
    return (
        runs_df.join(counts_df, "run_date", "left")
        .fillna(0)
        .select(
            "run_date",
            "status",
            "fetched",
            (col("fetched") - col("accepted") - col("rejected")).alias("dropped"),
            "rejected",
            (col("accepted") - col("inserted")).alias("duplicate"),
            "inserted",
            "partitioned_inserted",
            "cause",
            "checksum",
        )
    )
