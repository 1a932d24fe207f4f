"""Input table definitions: one Parquet file or directory per table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from civitally import schemas

DATASETS = {
    "raw_records": schemas.RAW_RECORD,
    "api_pages": schemas.API_PAGE,
    "complaints": schemas.COMPLAINT,
    "partitioned_complaints": schemas.LOADED_COMPLAINT,
    "legacy_complaints": schemas.TEXT_COMPLAINT,
    "check_logs": "run_ts timestamp_ntz, line_no int, line_text string",
    "districts": (
        "district_id bigint, district_name string, population bigint, "
        "boundary array<struct<latitude: double, longitude: double>>"
    ),
    "weather_readings": (
        "reading_id bigint, station_id bigint, observed_at timestamp_ntz, "
        "temperature_c double, rain_mm double"
    ),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding an inference job and ignoring extra columns."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))
