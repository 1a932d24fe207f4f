"""Run streaming jobs and replay historical data through them."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from civitally import settings
from civitally.sources.landing import (
    CORRUPT_LINE,
    SOURCE_FILE,
    LandingZone,
    split_into_batches,
    fail_on_corrupt_records,
)
from civitally.storage.merges import IncrementalAggregate
from civitally.storage.warehouse import Warehouse

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that transforms ``schema`` rows and updates one warehouse table.

    Spark retries the in-flight micro-batch after a restart, so ``write_batch`` must be idempotent.
    It receives the warehouse, the batch and a batch ID. If ``is_aggregate`` is set, each batch
    contains the updated values of the changed groups. A table that stores deltas is aggregated on
    read using ``totals``. A corrupt line fails the query unless ``keeps_corrupt_lines`` is set, in
    which case the job handles it.
    """

    name: str
    table: str
    schema: StructType
    transform: Callable[[DataFrame], DataFrame]
    write_batch: Callable[[Warehouse, DataFrame, str], None]
    is_aggregate: bool = False
    totals: IncrementalAggregate | None = None
    keeps_corrupt_lines: bool = False

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the job's current output."""
        table = warehouse.table(self.table)
        return self.totals.read(table) if self.totals else table.read()

    def start(
        self, warehouse: Warehouse, df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if there is one.

        ``every`` is a trigger interval such as '1 minute'; without it, the query processes all
        available data and stops. The checkpoint is stored in the warehouse because it is only
        valid together with the tables.
        """

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            self.write_batch(warehouse, batch_df, f"{self.name}-{batch_number}")

        missing_cols = (
            name for name in (SOURCE_FILE, CORRUPT_LINE) if name not in df.columns
        )
        df = df.select(
            "*", *(lit(None).cast("string").alias(name) for name in missing_cols)
        )
        df = df if self.keeps_corrupt_lines else fail_on_corrupt_records(df)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(df)
            .writeStream.outputMode("update" if self.is_aggregate else "append")
            .option(
                "checkpointLocation",
                str(warehouse.root / "stream_progress" / self.name),
            )
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return (
            _start_with_state_partitions(writer, df)
            if self.is_aggregate
            else writer.start()
        )

    def catch_up(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Process everything that has landed since the last run, then stop."""
        self.start(warehouse, df).awaitTermination()


def _start_with_state_partitions(
    writer: DataStreamWriter, df: DataFrame
) -> StreamingQuery:
    """Start an aggregation with capped state partitions, as each writes files in every batch.

    The query reads its partition count from a session cloned at startup, so the original setting
    can be restored immediately.
    """
    spark = df.sparkSession
    with _START_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        max_partitions = settings.STATE_PARTITIONS.get(spark)
        if int(original_partitions) <= max_partitions:
            return writer.start()
        spark.conf.set(_SHUFFLE_PARTITIONS, max_partitions)
        try:
            return writer.start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def replay(
    job: StreamJob,
    history_df: DataFrame,
    order: str,
    file_format: str = "parquet",
    num_runs: int = 2,
) -> DataFrame:
    """Replay historical rows through a job in a temporary warehouse and return its output.

    The rows land in ``num_runs`` batches by ascending ``order``. The job stops after each batch and
    restarts from its checkpoint, simulating scheduled runs.
    """
    warehouse = Warehouse.scratch(history_df.sparkSession)
    landing_zone = LandingZone(
        warehouse.spark, str(warehouse.root / "landing"), job.schema, file_format
    )
    for batch_df in split_into_batches(history_df, order, num_runs):
        landing_zone.land(batch_df)
        job.catch_up(warehouse, landing_zone.stream())
    return job.read(warehouse)
