"""Cluster, repartition and compact tables without changing their contents.

Parquet has no indexes, so scans use min/max statistics for data skipping. Filters are fast when
matching rows are co-located in a few files and row groups. ``read_matching`` relies on this.
"""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
    xxhash64,
)

from civitally.functions.clock import Days, day_column_name, timestamp_ntz_literal
from civitally.functions.periods import (
    PARTITION_MODES,
    partition_name,
    period_end,
    period_start,
)
from civitally.operators.frames import fingerprint
from civitally.schemas import KEY
from civitally.storage.scratch import materialize
from civitally.storage.tables import PERIOD, Table

ROWS_PER_FILE = 5_000_000
MIN_CLUSTERED_FILES = 16
# Avoid splitting small loads into files with fewer rows than this.
MIN_ROWS_PER_FILE = 500

_CLUSTERED = "clustered"


class RewriteMismatchError(RuntimeError):
    """Raised when a rewrite changes a table's contents. The original version stays active."""


def cluster_by_time_and_type(
    table: Table, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Cluster the keyed table to speed up filters on time range, complaint type, or both.

    Sorting by one column alone would prevent data skipping on the other. For n files, rows are
    split into sqrt(n) time buckets, each sorted by type and time and written to sqrt(n) files.
    A selective filter reads about sqrt(n) files on one column, or about one file on both.
    High-volume types span several files.

    The layout is saved as a table property, so later loads and compactions preserve it.
    """
    if table.partition_mode:
        raise ValueError(
            f"{table.name} is laid out by its partitions; change their mode instead"
        )
    df = table.read(with_helpers=True)
    before = _fingerprint_table(table)
    num_files = max(MIN_CLUSTERED_FILES, math.ceil(before[0] / rows_per_file))
    return _replace_and_verify(
        table, _cluster_rows(df, num_files), None, before, **{_CLUSTERED: True}
    )


def is_clustered(table: Table) -> bool:
    """Return whether the table was clustered by ``cluster_by_time_and_type``."""
    return (
        table.exists() and not table.partition_mode and _CLUSTERED in table.properties
    )


def cluster_new_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Cluster incoming rows if ``table`` is clustered.

    This keeps data skipping equally effective on the new files without rewriting existing ones.
    """
    if not is_clustered(table):
        return rows
    rows = materialize(rows)
    row_count = rows.count()
    min_files = min(MIN_CLUSTERED_FILES, row_count // MIN_ROWS_PER_FILE)
    return _cluster_rows(rows, max(1, min_files, math.ceil(row_count / ROWS_PER_FILE)))


def read_matching(
    table: Table,
    start: datetime | None = None,
    end: datetime | None = None,
    complaint_type: str | None = None,
) -> DataFrame:
    """Read complaints created in ``[start, end)`` that exactly match ``complaint_type``.

    Each filter is optional. Setting either bound excludes rows with a null ``created_date``.
    The scan uses data skipping on both date and type.
    """
    if any(bound and bound.tzinfo for bound in (start, end)):
        raise ValueError("times are wall-clock times; give the range without a zone")
    if start and end and start >= end:
        raise ValueError(f"the range starts at {start}, not before its end at {end}")
    if start or end:
        last_date = (end - timedelta.resolution if end else datetime.max).date()
        df = table.read_created(Days((start or datetime.min).date(), last_date))
    else:
        df = table.read()
    if start:
        df = df.filter(col("created_date") >= timestamp_ntz_literal(start))
    if end:
        df = df.filter(col("created_date") < timestamp_ntz_literal(end))
    return (
        df
        if complaint_type is None
        else df.filter(col("complaint_type") == complaint_type)
    )


def change_partition_mode(table: Table, mode: str) -> DataFrame:
    """Repartition a table by load date at the granularity given by ``mode``."""
    return _replace_and_verify(
        table, table.read(with_helpers=True), mode, _fingerprint_table(table)
    )


def compact(table: Table) -> DataFrame:
    """Compact a table's small files into larger ones, with complaints ordered by date.

    Clustered tables are reclustered. Any stream writing to the table must have finished its
    last micro-batch.
    """
    if is_clustered(table):
        return cluster_by_time_and_type(table)
    if table.partition_mode:
        return change_partition_mode(table, table.partition_mode)
    df = table.read(with_helpers=True)
    day_column = day_column_name()
    if day_column in df.columns:
        df = df.repartitionByRange(
            day_column, xxhash64(*df.columns)
        ).sortWithinPartitions(day_column)
    else:
        df = df.hint("rebalance")
    return _replace_and_verify(table, df, None, _fingerprint_table(table))


def partition_sizes(
    loaded_df: DataFrame, table_name: str, modes: Sequence[str] = PARTITION_MODES
) -> DataFrame:
    """Return the bounds, name and row count of the partitions each mode would produce."""

    def build_period_struct(mode: str) -> Column:
        start = period_start(col("load_date"), mode)
        return struct(
            lit(mode).alias("mode"),
            start.alias(PERIOD),
            period_end(start, mode).alias("period_end"),
            partition_name(table_name, start, mode).alias("partition_name"),
        )

    daily_counts_df = loaded_df.groupBy("load_date").count()
    periods_df = daily_counts_df.select(
        inline(array(*map(build_period_struct, modes))), "count"
    )
    return periods_df.groupBy("mode", PERIOD, "period_end", "partition_name").agg(
        F.sum("count").alias("row_count")
    )


def _cluster_rows(rows: DataFrame, num_files: int) -> DataFrame:
    sort_columns = ("slab", "complaint_type", "created_date", KEY)
    num_buckets = math.isqrt(num_files)
    bucketed_df = rows.withColumn(
        "slab", _time_bucket(rows, num_buckets) if num_buckets > 1 else lit(0)
    )
    return (
        bucketed_df.repartitionByRange(num_files, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("slab")
    )


def _time_bucket(rows: DataFrame, num_buckets: int) -> Column:
    """Return each row's quantile bucket by creation date, or null if the date is null."""
    epoch_day = unix_date(col("created_date").cast("date"))
    quantiles = [index / num_buckets for index in range(1, num_buckets)]
    boundaries = sorted(
        set(rows.agg(percentile_approx(epoch_day, quantiles)).first()[0] or [])
    )

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        return when(epoch_day <= boundaries[mid], binary_search(low, mid)).otherwise(
            binary_search(mid + 1, high)
        )

    return when(epoch_day.isNotNull(), binary_search(0, len(boundaries)))


def _fingerprint_table(table: Table) -> tuple[int, int]:
    return fingerprint(table.read().drop(PERIOD))


def _replace_and_verify(
    table: Table,
    rows: DataFrame,
    mode: str | None,
    before: tuple[int, int],
    **properties: bool,
) -> DataFrame:
    def verify_fingerprint(written_df: DataFrame) -> None:
        if (after := fingerprint(written_df.drop(PERIOD))) != before:
            raise RewriteMismatchError(
                f"rows and checksum of {table.name}: {before} became {after}"
            )

    rewritten_df = table.rearrange(rows, mode, verify_fingerprint, **properties)
    table.drop_superseded()
    return rewritten_df
