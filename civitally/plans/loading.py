"""Idempotent loads into the keyed and partitioned tables.

Loads insert only the cleaned rows whose keys are not already in the target. Existing rows are
never updated, so rerunning a completed or interrupted load adds only the missing rows.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from civitally.functions.clock import created_day
from civitally.functions.periods import DEFAULT_PARTITION_MODE, validate_partition_mode
from civitally.operators.cleaning import with_reject_reason
from civitally.operators.frames import union_all
from civitally.operators.joins import fits_broadcast
from civitally.operators.keys import KeyStats, distinct_keys, get_new_rows
from civitally.plans.layout import cluster_new_rows
from civitally.schemas import COMPLAINT, FIELDS, KEY, LOADED_COMPLAINT
from civitally.storage.merges import append_missing
from civitally.storage.scratch import materialize, scratch_scope
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse

QUARANTINE_TABLE = "quarantine"

_log = logging.getLogger(__name__)


class RejectedRowsError(ValueError):
    """Raised when loading a batch whose rejected rows have not been quarantined."""


def _batch_metrics() -> list[Column]:
    return [
        count("*").alias("total"),
        F.min(KEY).alias("lowest"),
        F.max(KEY).alias("highest"),
        count("reject_reason").alias("rejected"),
    ]


def _exists_flag_name(table: Table) -> str:
    return f"held_by_{table.name}"


@dataclass(frozen=True)
class Batch:
    """Cleaned rows ready to load: the six complaint fields, ``arrival`` and ``reject_reason``."""

    rows: DataFrame
    span: KeyStats
    rejected: int

    @classmethod
    def measure(
        cls, validated_df: DataFrame, observation: Observation | None = None
    ) -> "Batch":
        """Build a batch from the output of ``with_reject_reason``, which should be cheap to reread.

        Uses the metrics ``observation`` collected on write, if given; otherwise scans the rows.
        """
        metrics = (
            observation.get
            if observation
            else validated_df.agg(*_batch_metrics()).first()
        )
        key_stats = KeyStats(metrics["total"], metrics["lowest"], metrics["highest"])
        return cls(validated_df, key_stats, metrics["rejected"])

    @classmethod
    def stage(cls, cleaned_df: DataFrame) -> "Batch":
        """Materialize the rows so the source is read and parsed only once for all targets."""
        observation = Observation()
        staged_df = materialize(
            with_reject_reason(cleaned_df).observe(observation, *_batch_metrics())
        )
        return cls.measure(staged_df, observation)

    @property
    def rejects(self) -> DataFrame:
        """The rows that failed validation."""
        return self.rows.filter(col("reject_reason").isNotNull())

    @property
    def accepted(self) -> "Batch":
        """The batch with rejected rows filtered out."""
        return replace(
            self, rows=self.rows.filter(col("reject_reason").isNull()), rejected=0
        )

    def new_to(self, table: Table) -> DataFrame:
        """Return the deduplicated rows whose keys are not yet in ``table``."""
        return get_new_rows(self.rows, table.read(), self.span)


class _ComparedBatch(Batch):
    """The first row per key missing from at least one target, with an existence flag per table.

    The flags are computed once, so the batch is valid for only one load into each table.
    """

    @classmethod
    def of(cls, batch: Batch, *tables: Table) -> "_ComparedBatch":
        flag_columns = [_exists_flag_name(table) for table in tables]
        existing_keys_df = union_all(
            table.read().select(
                KEY,
                *(
                    lit(flag == _exists_flag_name(table)).alias(flag)
                    for flag in flag_columns
                ),
            )
            for table in tables
        )
        new_rows_df = materialize(
            get_new_rows(batch.rows, existing_keys_df, batch.span, flag_columns)
        )
        return cls(new_rows_df, batch.span, batch.rejected)

    def new_to(self, table: Table) -> DataFrame:
        return self.rows.filter(~col(_exists_flag_name(table)))


@dataclass(frozen=True)
class InsertedRows:
    """The rows inserted into each table, read back from storage."""

    keyed: DataFrame
    partitioned: DataFrame


def create_keyed_table(warehouse: Warehouse) -> Table:
    """Return the keyed table, creating it if needed."""
    warehouse.keyed.create_if_absent(COMPLAINT)
    return warehouse.keyed


def create_partitioned_table(
    warehouse: Warehouse, mode: str = DEFAULT_PARTITION_MODE
) -> Table:
    """Return the partitioned table, creating it in ``mode`` if needed. Loads add the partitions."""
    warehouse.partitioned.create_if_absent(
        LOADED_COMPLAINT, validate_partition_mode(mode)
    )
    return warehouse.partitioned


def quarantine_rejects(warehouse: Warehouse, batch: Batch) -> Batch:
    """Idempotently quarantine rejected rows with their reasons and return the accepted batch."""
    _log.info("%d rows offered, %d rejected", batch.span.rows, batch.rejected)
    if batch.rejected:
        rejected_df = batch.rejects.select(
            col("arrival").cast("string"), *FIELDS, "reject_reason"
        )
        append_missing(
            warehouse.table(QUARANTINE_TABLE), rejected_df, identity=rejected_df.columns
        )
    return batch.accepted


def insert_ignore(table: Table, batch: Batch, load_id: str | None = None) -> DataFrame:
    """Atomically append the rows with new keys and return them."""
    if batch.rejected:
        raise RejectedRowsError(
            f"{batch.rejected} rows do not fit {table.name}; none were loaded"
        )
    with scratch_scope():
        return table.append(cluster_new_rows(table, batch.new_to(table)), load_id)


def load_both_tables(
    warehouse: Warehouse, batch: Batch, partition_mode: str = DEFAULT_PARTITION_MODE
) -> InsertedRows:
    """Load a batch with a ``load_date`` column into the keyed table, then the partitioned table.

    A batch too large to broadcast requires a full shuffle, which runs once for both tables.
    """
    partitioned_table = create_partitioned_table(warehouse, partition_mode)
    keyed_table = create_keyed_table(warehouse)
    with scratch_scope():
        if not fits_broadcast(warehouse.spark, batch.span.rows):
            batch = _ComparedBatch.of(batch, keyed_table, partitioned_table)
        return InsertedRows(
            insert_ignore(keyed_table, batch), insert_ignore(partitioned_table, batch)
        )


def resume_partitioned_load(
    warehouse: Warehouse, keyed_df: DataFrame | None = None
) -> DataFrame:
    """Recover loads interrupted between the two table writes, without the original batches.

    Appends and returns keyed rows missing from the partitioned table, using their creation date
    as the load date. Rows with a null ``created_date`` have no partition and are skipped.
    ``keyed_df`` defaults to the warehouse's keyed table.
    """
    keyed_df = warehouse.keyed.read() if keyed_df is None else keyed_df
    table = create_partitioned_table(warehouse)
    dated_df = keyed_df.filter(col("created_date").isNotNull())
    missing_df = dated_df.join(distinct_keys(table.read()), KEY, "left_anti")
    return table.append(missing_df.withColumn("load_date", created_day()))


def count_by(group_column: Column, **named_dfs: DataFrame) -> DataFrame:
    """Count rows by ``group_column``, with one count column per named DataFrame (0 if no rows)."""
    tagged_df = union_all(
        df.select(group_column, lit(name).alias("row_set"))
        for name, df in named_dfs.items()
    )
    count_exprs = (count_if(col("row_set") == name).alias(name) for name in named_dfs)
    return tagged_df.groupBy(tagged_df.columns[0]).agg(*count_exprs)


def load_partitions(
    warehouse: Warehouse, batch: Batch, mode: str = DEFAULT_PARTITION_MODE
) -> DataFrame:
    """Load a batch with a ``load_date`` column into the partitioned table, quarantining rejects.

    Returns the total, inserted, duplicate and rejected row counts for each load date.
    """
    table = create_partitioned_table(warehouse, mode)
    inserted_df = insert_ignore(table, quarantine_rejects(warehouse, batch))
    counts_df = count_by(
        col("load_date"), total=batch.rows, inserted=inserted_df, rejected=batch.rejects
    )
    duplicate_count = col("total") - col("inserted") - col("rejected")
    return counts_df.select(
        "load_date", "total", "inserted", duplicate_count.alias("duplicate"), "rejected"
    )
