"""A landing zone that receives batches of files and exposes them as a streaming source."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, lit, percentile_approx
from pyspark.sql.types import StringType, StructField, StructType

from civitally.storage.paths import SharedPath

SOURCE_FILE = "source_file"
CORRUPT_LINE = "corrupt_line"


class LandingZone:
    """A directory tree of files that share one format and a fixed schema."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, file_format: str
    ):
        self._folder = SharedPath(spark, path)
        self._schema = schema
        self._format = file_format

    def land(self, df: DataFrame) -> None:
        """Write a batch atomically by staging it in a hidden directory, which streams ignore."""
        batch_name = f"delivery-{uuid4().hex}"
        staging_dir = self._folder / f"_{batch_name}"
        df.select(*self._schema.names).write.format(self._format).save(str(staging_dir))
        staging_dir.rename_to(self._folder / batch_name)

    def stream(self) -> DataFrame:
        """Read the landing zone as a stream, adding a ``source_file`` column.

        A line that is malformed JSON or does not match the schema yields a row with its raw text in
        ``corrupt_line``. Each micro-batch reads all unprocessed files: a rate limit would select
        files by modification time, which could process the records for a key out of order.
        """
        schema = StructType([*self._schema, StructField(CORRUPT_LINE, StringType())])
        reader = self._folder.spark.readStream.schema(schema).format(self._format)
        reader = reader.options(
            recursiveFileLookup=True, columnNameOfCorruptRecord=CORRUPT_LINE
        )
        return reader.load(str(self._folder)).withColumn(
            SOURCE_FILE, col("_metadata.file_path")
        )


def fail_on_corrupt_records(stream_df: DataFrame) -> DataFrame:
    """Add an assertion that fails the stream on a corrupt record and reports its source file."""
    error_message = concat(lit("a corrupt line in "), SOURCE_FILE)
    return stream_df.filter(
        assert_true(col(CORRUPT_LINE).isNull(), error_message).isNull()
    )


def split_into_batches(
    df: DataFrame, order_col: str, max_batches: int
) -> Iterator[DataFrame]:
    """Split stored rows into up to ``max_batches`` similarly sized batches by ascending ``order_col``.

    Each row appears in exactly one batch; rows with a null ``order_col`` go in the last one.
    """
    if max_batches > 1:
        quantiles = [index / max_batches for index in range(1, max_batches)]
        boundaries = df.agg(
            percentile_approx(order_col, quantiles, accuracy=100)
        ).first()[0]
        for boundary in sorted(set(boundaries or [])):
            yield df.filter(col(order_col) <= boundary)
            df = df.filter((col(order_col) > boundary) | col(order_col).isNull())
    yield df
