"""Complaint schemas for each pipeline stage, from the source API to the stored tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COMPLAINT = StructType(
    [
        StructField("unique_key", LongType()),
        StructField("created_date", TimestampNTZType()),
        StructField("complaint_type", StringType()),
        StructField("descriptor", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

FIELDS = tuple(COMPLAINT.names)
KEY = "unique_key"
ATTRIBUTES = tuple(name for name in FIELDS if name != KEY)
LABELS = ("complaint_type", "descriptor")
POINT = ("latitude", "longitude")

LOADED_COMPLAINT = StructType([*COMPLAINT, StructField("load_date", DateType())])

TEXT_COMPLAINT = StructType([StructField(name, StringType()) for name in FIELDS])

RAW_RECORD = StructType(
    [
        StructField("arrival", LongType()),
        StructField("fetch_date", DateType()),
        *TEXT_COMPLAINT,
    ]
)

API_PAGE = StructType(
    [
        StructField("page_id", LongType()),
        StructField("run_date", DateType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)
