"""Staging model that normalizes stored complaints for all marts, reports and checks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

_STAGING_FILTER = "created_date IS NOT NULL"
_STAGED_COLUMNS = (
    "CAST(unique_key AS STRING) AS unique_key",
    "created_date",
    "lower(complaint_type) AS complaint_type",
    "descriptor",
    "latitude",
    "longitude",
)

STAGING_VIEW = (
    f"SELECT {', '.join(_STAGED_COLUMNS)} FROM {{source}} WHERE {_STAGING_FILTER}"
)


def stage(complaints: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop rows with a null timestamp, cast keys to strings and lowercase complaint types.

    Columns in ``extra_cols`` are passed through.
    """
    return complaints.filter(_STAGING_FILTER).selectExpr(*_STAGED_COLUMNS, *extra_cols)


def lowercase_complaint_type(complaints: DataFrame) -> DataFrame:
    """Lowercase complaint types as staging does, but keep all rows and the numeric key."""
    return complaints.withColumn("complaint_type", lower("complaint_type"))
