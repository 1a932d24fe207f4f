"""Queries that replay a stored table through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from civitally.schemas import KEY
from civitally.sources.datasets import read_dataset
from civitally.storage.warehouse import KEYED_TABLE, PARTITIONED_TABLE
from civitally.streaming.aggregates import QUALITY_MONITOR, TYPE_MART, WEEK_COUNTS
from civitally.streaming.bursts import LOCATION_BURSTS
from civitally.streaming.loads import DAILY_SUMMARY, KEYED_LOAD
from civitally.streaming.runner import replay


def stream_catchup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records as JSON files and return the resulting keyed table."""
    raw_df = read_dataset(spark, data_dir, "raw_records")
    return replay(KEYED_LOAD, raw_df, order="arrival", file_format="json")


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw stream and count complaints by type and day."""
    return replay(
        DAILY_SUMMARY, read_dataset(spark, data_dir, "raw_records"), order="arrival"
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, unparsable, out-of-range and late raw records per fetch date."""
    return replay(
        QUALITY_MONITOR, read_dataset(spark, data_dir, "raw_records"), order="arrival"
    )


def stream_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling seven-day counts by type and date, for a live dashboard."""
    return replay(
        WEEK_COUNTS, read_dataset(spark, data_dir, PARTITIONED_TABLE), order="load_date"
    )


def stream_type_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type mart, upserted as complaints are stored."""
    return replay(TYPE_MART, read_dataset(spark, data_dir, KEYED_TABLE), order=KEY)


def stream_location_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more complaints at one location, with gaps of at most an hour."""
    return replay(
        LOCATION_BURSTS, read_dataset(spark, data_dir, KEYED_TABLE), order=KEY
    )
