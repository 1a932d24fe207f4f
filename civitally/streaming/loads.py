"""Streaming loads that deduplicate the raw feed, no matter how late a duplicate arrives.

Keys must stay unique indefinitely, so no watermark could evict them from Spark's state store.
Seen keys are stored in a table instead, and each micro-batch is joined against it like any other
load.

Every input line is accounted for. Corrupt lines are quarantined in ``JOB_corrupt_lines``.
``JOB_audit`` records, per file, how many records cleaning dropped or rejected and which fields
were missing from every record.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from civitally.functions.labels import first_overlong_label
from civitally.functions.parsing import PARSERS
from civitally.models.marts import TYPE_AND_DAY, daily_counts
from civitally.models.staging import lowercase_complaint_type
from civitally.operators.cleaning import (
    clean,
    is_unparsable,
    has_null_field,
    with_reject_reason,
    require_fields,
    with_parsed_columns,
)
from civitally.plans.loading import (
    Batch,
    create_keyed_table,
    insert_ignore,
    quarantine_rejects,
)
from civitally.schemas import COMPLAINT, FIELDS, KEY, RAW_RECORD
from civitally.session import run_concurrently
from civitally.sources.landing import CORRUPT_LINE, SOURCE_FILE
from civitally.storage.merges import IncrementalAggregate
from civitally.storage.tables import Table
from civitally.storage.warehouse import KEYED_TABLE, Warehouse
from civitally.streaming.runner import StreamJob

_SUMMARY_TABLE = "live_daily_summary"
_SUMMARY = IncrementalAggregate(
    TYPE_AND_DAY, ("sum(complaint_count) AS complaint_count",)
)
_COUNTED_KEYS_TABLE = "live_daily_summary_keys"
_COUNTED_KEYS_SCHEMA = StructType(
    [COMPLAINT[name] for name in (KEY, "created_date", "complaint_type")]
)

_log = logging.getLogger(__name__)


def _classify_lines(landed: DataFrame) -> DataFrame:
    """Add a validation status and field presence flags, and replace raw text with parsed values."""
    is_corrupt = col(CORRUPT_LINE).isNotNull()
    status = (
        when(is_corrupt, "corrupt")
        .when(has_null_field() | is_unparsable(), "dropped")
        .when(first_overlong_label().isNotNull(), "rejected")
        .otherwise("accepted")
    )
    presence_flags = {
        f"fills_{name}": ~is_corrupt & col(name).isNotNull() for name in FIELDS
    }
    records_df = require_fields(landed, keep=("arrival", SOURCE_FILE, CORRUPT_LINE))
    return (
        with_parsed_columns(records_df)
        .withColumns({"fate": status, **presence_flags})
        .drop(*PARSERS)
    )


def _error_count_columns() -> list[Column]:
    """Return audit aggregates that count corrupt lines and files with missing fields."""
    incomplete_count = count_if(col("missing") != "")
    return [F.sum("corrupt").alias("corrupt"), incomplete_count.alias("incomplete")]


def _audit(lines_df: DataFrame, observation: Observation) -> DataFrame:
    """Return per-file record counts by status and the fields null in every non-corrupt record.

    Writing the result also populates ``observation`` with the batch's error counts and the metrics
    required by ``Batch.measure``.
    """
    statuses = ("corrupt", "dropped", "rejected", "accepted")
    clean_key = when(col("fate").isin("rejected", "accepted"), col(f"parsed_{KEY}"))
    counts_df = lines_df.groupBy(SOURCE_FILE).agg(
        count("*").alias("records"),
        *(count_if(col("fate") == status).alias(status) for status in statuses),
        *(count_if(f"fills_{name}").alias(name) for name in FIELDS),
        F.min(clean_key).alias("lowest"),
        F.max(clean_key).alias("highest"),
    )
    missing_fields = (
        when((col(name) == 0) & expr("records > corrupt"), name) for name in FIELDS
    )
    file_stats_df = counts_df.withColumn(
        "missing", concat_ws(",", *missing_fields)
    ).observe(
        observation,
        coalesce(F.sum(col("rejected") + col("accepted")), lit(0)).alias("total"),
        coalesce(F.sum("rejected"), lit(0)).alias("rejected"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        *_error_count_columns(),
    )
    return file_stats_df.select(SOURCE_FILE, "records", *statuses, "missing")


def _job_table(warehouse: Warehouse, batch_id: str, suffix: str) -> Table:
    job_name = batch_id.rpartition("-")[0]
    return warehouse.table(f"{job_name}_{suffix}")


def _report_batch_errors(
    warehouse: Warehouse,
    lines_df: DataFrame,
    audit_df: DataFrame,
    batch_id: str,
    observation: Observation | None,
) -> None:
    """Quarantine corrupt lines and log the errors recorded in the batch's audit."""
    metrics = (
        observation.get
        if observation
        else audit_df.agg(*_error_count_columns()).first()
    )
    corrupt_count = metrics["corrupt"]
    incomplete_count = metrics["incomplete"]
    if corrupt_count:
        quarantine_table = _job_table(warehouse, batch_id, "corrupt_lines")
        batch_col = lit(batch_id)
        raw_lines_df = lines_df.select(
            batch_col.alias("batch"), SOURCE_FILE, CORRUPT_LINE
        )
        quarantine_table.append(
            raw_lines_df.filter(col(CORRUPT_LINE).isNotNull()).hint("rebalance"),
            batch_id,
        )
        _log.warning(
            "%s: %d corrupt lines are kept in %s",
            batch_id,
            corrupt_count,
            quarantine_table.name,
        )
    if incomplete_count:
        audit_table = _job_table(warehouse, batch_id, "audit")
        _log.error(
            "%s: %d files wholly lack a field; see %s",
            batch_id,
            incomplete_count,
            audit_table.name,
        )


@contextmanager
def _clean_batch(
    warehouse: Warehouse, landed: DataFrame, batch_id: str
) -> Iterator[Batch]:
    """Yield the cleaned batch, parsed once. Avoids scratch files, as streams run indefinitely."""
    audit_table = _job_table(warehouse, batch_id, "audit")
    observation = Observation()
    # A retried batch skips the audit write, so its metrics must be queried rather than observed.
    active_observation = None if batch_id in audit_table.load_names else observation
    lines_df = _classify_lines(landed).persist()
    try:
        file_stats_df = _audit(lines_df, observation).select(
            lit(batch_id).alias("batch"), "*"
        )
        # Write the audit first to populate the cache; otherwise concurrent jobs would each
        # scan the source files.
        audit_df = audit_table.append(file_stats_df, batch_id)
        flagged_df = with_reject_reason(
            clean(lines_df.filter(col(CORRUPT_LINE).isNull()), parsed=True)
        )
        batch, _ = run_concurrently(
            warehouse.spark,
            lambda: Batch.measure(flagged_df, active_observation),
            lambda: _report_batch_errors(
                warehouse, lines_df, audit_df, batch_id, active_observation
            ),
        )
        yield batch
    finally:
        lines_df.unpersist()


def _load_keyed_batch(warehouse: Warehouse, landed: DataFrame, batch_id: str) -> None:
    # Joining against existing keys makes the load idempotent, even if the checkpoint is lost.
    with _clean_batch(warehouse, landed, batch_id) as batch:
        insert_ignore(
            create_keyed_table(warehouse), quarantine_rejects(warehouse, batch)
        )


def _update_daily_summary(
    warehouse: Warehouse, landed: DataFrame, batch_id: str
) -> None:
    keys_table = warehouse.table(_COUNTED_KEYS_TABLE)
    keys_table.create_if_absent(_COUNTED_KEYS_SCHEMA)
    # The load ID ensures a retry gets the same rows after a failure between the two writes.
    with _clean_batch(warehouse, landed, batch_id) as batch:
        inserted_df = insert_ignore(keys_table, batch.accepted, load_id=batch_id)
    counts_df = daily_counts(lowercase_complaint_type(inserted_df))
    _SUMMARY.merge(
        warehouse.table(_SUMMARY_TABLE), batch_id, counts_df, only_latest_repeats=True
    )


def _passthrough(feed: DataFrame) -> DataFrame:
    return feed


KEYED_LOAD = StreamJob(
    "keyed_load",
    KEYED_TABLE,
    RAW_RECORD,
    _passthrough,
    _load_keyed_batch,
    keeps_corrupt_lines=True,
)

DAILY_SUMMARY = StreamJob(
    "daily_summary",
    _SUMMARY_TABLE,
    RAW_RECORD,
    _passthrough,
    _update_daily_summary,
    totals=_SUMMARY,
    keeps_corrupt_lines=True,
)
