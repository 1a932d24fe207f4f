"""Detect complaint bursts per location by incrementally sessionizing out-of-order events.

A *session* is a sequence of complaints at identical coordinates, each within the session gap of
the previous one; a burst is a session of at least ``MIN_BURST_SIZE`` complaints. Spark's session
windows require a watermark, which would drop a late event that bridges two sessions, so sessions
are stored in an append-only ledger instead. Each micro-batch reads only the sessions at its
locations and near its time range, then appends new sessions (``change`` +1) and retracts the ones
they replace (-1).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from civitally.functions.clock import (
    day_column_name,
    minutes,
    prune_days_before,
    time_slot,
)
from civitally.functions.geo import has_valid_location
from civitally.operators.joins import fits_broadcast
from civitally.schemas import COMPLAINT, POINT
from civitally.storage.merges import IncrementalAggregate
from civitally.storage.warehouse import Warehouse
from civitally.streaming.runner import StreamJob

GAP_MINUTES = 60
MIN_BURST_SIZE = 3

_BURSTS_TABLE = "live_location_bursts"
_LEDGER_TABLE = "live_location_spells"
_SESSION_KEY = (*POINT, "started_at", "ended_at")
_SESSION_COLUMNS = (*_SESSION_KEY, "complaint_count")
_BURSTS = IncrementalAggregate(
    _SESSION_KEY, ("sum(complaint_count) AS complaint_count",), "complaint_count > 0"
)


def _select_valid_events(complaints: DataFrame) -> DataFrame:
    valid_df = complaints.filter(col("created_date").isNotNull() & has_valid_location())
    return valid_df.select(*POINT, "created_date")


def _preaggregate_sessions(complaints: DataFrame) -> DataFrame:
    """Pre-aggregate complaints into partial sessions by location and gap-sized time bucket.

    Complaints in one bucket always share a session, so they can be combined before the shuffle.
    Even a heavily skewed location produces at most one row per bucket.
    """
    time_bucket = time_slot(col("created_date"), GAP_MINUTES)
    sessions_df = complaints.groupBy(*POINT, time_bucket).agg(
        F.min("created_date").alias("started_at"),
        F.max("created_date").alias("ended_at"),
        count("*").alias("complaint_count"),
    )
    return sessions_df.select(*_SESSION_COLUMNS)


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge sessions at the same location that overlap or fall within the session gap."""
    window = Window.partitionBy(*POINT).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("started_at") > prev_max_end + minutes(GAP_MINUTES)
    return (
        sessions_df.withColumn("breaks", is_new_session)
        .withColumn("spell", count_if("breaks").over(window))
        .groupBy(*POINT, "spell")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("complaint_count").alias("complaint_count"),
        )
        .drop("spell")
    )


def _net_ledger_entries(df: DataFrame) -> DataFrame:
    """Sum the ledger changes for each session and drop those that net to zero."""
    return (
        df.groupBy(*_SESSION_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def find_candidate_sessions(ledger_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return current sessions that may merge with ``new_df``. The scan skips other dates."""
    row_count, lower_bound, upper_bound = new_df.agg(
        count("*"),
        (F.min("started_at") - minutes(GAP_MINUTES)).cast("string"),
        (F.max("ended_at") + minutes(GAP_MINUTES)).cast("string"),
    ).first()
    lower_bound, upper_bound = (
        lit(ts).cast("timestamp_ntz") for ts in (lower_bound, upper_bound)
    )
    in_range_df = prune_days_before(ledger_df, lower_bound, "ended_at").filter(
        (col(day_column_name("started_at")) <= upper_bound.cast("date"))
        & (col("ended_at") >= lower_bound)
        & (col("started_at") <= upper_bound)
    )
    points_df = new_df.select(*POINT)
    if fits_broadcast(ledger_df.sparkSession, row_count):
        points_df = broadcast(points_df)
    return _net_ledger_entries(
        in_range_df.join(points_df, list(POINT), "left_semi")
    ).drop("change")


def _with_change_sign(sessions_df: DataFrame, sign: int) -> DataFrame:
    return sessions_df.withColumn("change", lit(sign).cast("bigint"))


def _update_bursts(warehouse: Warehouse, complaints: DataFrame, batch_id: str) -> None:
    ledger = warehouse.table(_LEDGER_TABLE)
    new_df = _preaggregate_sessions(complaints).persist()
    try:
        existing_df = new_df.filter(lit(False))
        if ledger.exists():
            existing_df = find_candidate_sessions(
                ledger.read(with_helpers=True), new_df
            )
        entries_df = _with_change_sign(
            _merge_sessions(existing_df.unionByName(new_df)), 1
        ).unionByName(_with_change_sign(existing_df, -1))
        # The load ID ensures a retry gets the same entries after a failure between the two writes.
        changes_df = ledger.append(_net_ledger_entries(entries_df), load_id=batch_id)
    finally:
        new_df.unpersist()
    deltas_df = (
        changes_df.filter(col("complaint_count") >= MIN_BURST_SIZE)
        .withColumn("complaint_count", col("complaint_count") * col("change"))
        .drop("change")
    )
    _BURSTS.merge(
        warehouse.table(_BURSTS_TABLE), batch_id, deltas_df, only_latest_repeats=True
    )


LOCATION_BURSTS = StreamJob(
    "location_bursts",
    _BURSTS_TABLE,
    COMPLAINT,
    _select_valid_events,
    _update_bursts,
    totals=_BURSTS,
)
