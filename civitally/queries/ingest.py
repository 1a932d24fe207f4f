"""Queries for ingesting and cleaning source data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from civitally.functions.clock import Days
from civitally.operators import cleaning
from civitally.operators.frames import union_all
from civitally.quality.audits import loss_report
from civitally.queries import defaults
from civitally.schemas import FIELDS, KEY, LABELS, POINT
from civitally.sources import pages
from civitally.sources.datasets import dataset_path, read_dataset
from civitally.sources.json_records import read_json_records, write_json_records
from civitally.sources.profile import profile_columns
from civitally.storage.scratch import scratch_folder

PROFILED_TABLES = (
    "raw_records",
    "legacy_complaints",
    "complaints",
    "partitioned_complaints",
)


def source_api_scan(
    spark: SparkSession, data_dir: str, days: Days = defaults.FETCHED_DAYS
) -> DataFrame:
    """Return the raw records for each run date in ``days`` that has no failed pages."""
    return pages.scan_pages(read_dataset(spark, data_dir, "api_pages"), days)


def source_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed pages with the failure reason. Their run dates must be fetched again."""
    return pages.get_failed_pages(read_dataset(spark, data_dir, "api_pages"))


def source_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records from every readable page, including those of failed run dates."""
    decoded_df = pages.decode_pages(read_dataset(spark, data_dir, "api_pages"))
    return decoded_df.filter(col("position").isNotNull()).select(
        "page_id", "position", *FIELDS
    )


def source_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often and since when each source field appears, to detect schema drift."""
    return pages.profile_fields(read_dataset(spark, data_dir, "api_pages"))


def source_window(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.FIRST_RUN_DATE,
    first_run: bool = True,
) -> DataFrame:
    """Return the raw records created on ``run_date``, plus the preceding year on a first run."""
    raw_df = read_dataset(spark, data_dir, "raw_records")
    return cleaning.filter_by_created_date(raw_df, Days.of_run(run_date, first_run))


def source_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keyed table, the source of all models, with its declared schema."""
    return read_dataset(spark, data_dir, "complaints")


def source_parquet_profile(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = PROFILED_TABLES
) -> DataFrame:
    """Return the type, row count and non-null count of each column in the Parquet file schemas."""
    return union_all(
        profile_columns(spark.read.parquet(dataset_path(data_dir, name))).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )


def clean_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily batch is valid, empty, or missing a required column entirely."""
    decoded_df = pages.decode_pages(read_dataset(spark, data_dir, "api_pages"))
    return pages.validate_batches(decoded_df).drop("failure")


def clean_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records in which all six fields are non-null."""
    raw_df = read_dataset(spark, data_dir, "raw_records")
    return cleaning.drop_incomplete(cleaning.require_fields(raw_df, keep=["arrival"]))


def clean_coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's key, timestamp and coordinates. Unparsable values become null."""
    typed_df = cleaning.coerce_types(read_dataset(spark, data_dir, "raw_records"))
    return typed_df.select("arrival", KEY, "created_date", *POINT)


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records that have no missing or unparsable values."""
    # Use the file's own schema, as a declared schema would fill a missing column with nulls.
    return cleaning.clean(spark.read.parquet(dataset_path(data_dir, "raw_records")))


def clean_length_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each record's labels fit the length limit, are truncated, or are rejected."""
    validated_df = cleaning.validate_label_lengths(
        read_dataset(spark, data_dir, "raw_records")
    )
    return validated_df.select("arrival", "outcome", "refused_column", *LABELS)


def clean_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source records dropped before loading, by complaint type and reason."""
    return loss_report(read_dataset(spark, data_dir, "raw_records"))


def sink_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned rows as JSON records and read them back."""
    path = str(scratch_folder(spark) / "records")
    write_json_records(
        cleaning.clean(read_dataset(spark, data_dir, "raw_records")), path
    )
    return read_json_records(spark, path)
