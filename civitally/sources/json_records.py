"""JSON Lines interchange format for cleaned rows, with timestamps in epoch milliseconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civitally.functions.clock import from_epoch_millis, to_epoch_millis
from civitally.schemas import KEY, LABELS, POINT

COORDINATE_DECIMALS = 10

JSON_RECORD = (
    "arrival bigint, unique_key bigint, created_date bigint, complaint_type string, "
    "descriptor string, latitude double, longitude double"
)


def write_json_records(clean_df: DataFrame, path: str) -> None:
    """Write cleaned rows to a new directory, truncating timestamps to millisecond precision."""
    clean_df.select(
        "arrival",
        KEY,
        to_epoch_millis(col("created_date")).alias("created_date"),
        *LABELS,
        *(F.round(name, COORDINATE_DECIMALS).alias(name) for name in POINT),
    ).write.json(path)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON records, returning the creation time as both epoch milliseconds and a timestamp.

    A malformed line fails the read.
    """
    return spark.read.json(path, schema=JSON_RECORD, mode="FAILFAST").select(
        "arrival",
        KEY,
        col("created_date").alias("created_ms"),
        from_epoch_millis(col("created_date")).alias("created_date"),
        *LABELS,
        *POINT,
    )
