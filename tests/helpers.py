"""Helpers for building test data and comparing results."""

import json
import math
from collections.abc import Callable, Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from functools import cache
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civitally import schemas
from civitally.storage.paths import SharedPath

NAN, INF = float("nan"), float("inf")
NOON = datetime(2025, 5, 5, 12)


def to_arrow_table(rows: Iterable[tuple], schema: StructType | str) -> pa.Table:
    """Build an Arrow table from rows and a Spark schema."""
    schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_dataframe(
    spark, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow so that actions on it don't start Python workers."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def complaint(
    key, created=NOON, kind="Noise", descriptor="Music", lat=41.1, lon=-38.2
) -> tuple:
    """Build a typed complaint row."""
    return key, created, kind, descriptor, lat, lon


def text(
    key, created="2025-05-05T12:00:00", kind="Noise", descriptor="Music", **coords
) -> tuple:
    """Build a raw complaint row with string fields, as sent by the source."""
    key = None if key is None else str(key)
    return (
        key,
        created,
        kind,
        descriptor,
        coords.get("lat", "41.1"),
        coords.get("lon", "-38.2"),
    )


def complaints(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of typed complaints."""
    return create_dataframe(spark, rows, schemas.COMPLAINT)


def loaded(spark, rows: Iterable[tuple[tuple, date]]) -> DataFrame:
    """Create a DataFrame from (typed complaint, load date) pairs."""
    return create_dataframe(
        spark, [(*row, load_date) for row, load_date in rows], schemas.LOADED_COMPLAINT
    )


def raw_records(spark, rows: Iterable[tuple], first_arrival: int = 1) -> DataFrame:
    """Create a DataFrame of raw complaints, using the input order as the arrival order."""
    numbered_rows = [
        (n, date(2025, 5, 6), *row) for n, row in enumerate(rows, first_arrival)
    ]
    return create_dataframe(spark, numbered_rows, schemas.RAW_RECORD)


def body(*rows: tuple) -> str:
    """Serialize raw complaints as the JSON body of an API page, omitting null fields."""
    return json.dumps(
        [{k: v for k, v in zip(schemas.FIELDS, row) if v is not None} for row in rows]
    )


def api_pages(spark, pages: Iterable[tuple[int, int, str]]) -> DataFrame:
    """Create API pages from (day of May 2025, HTTP status, body), each fetched the next day."""
    rows = [
        (
            page_id,
            date(2025, 5, day),
            datetime(2025, 5, day + 1, 0, 30),
            status,
            content,
        )
        for page_id, (day, status, content) in enumerate(pages, 1)
    ]
    return create_dataframe(spark, rows, schemas.API_PAGE)


def _sort_key(row: tuple) -> tuple:
    exact_values = tuple(repr(value) for value in row if not isinstance(value, float))
    rounded_floats = tuple(
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    )
    return exact_values, rounded_floats, repr(row)


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-13, abs_tol=1e-11)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point error."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(expected)


@cache
def duckdb_over(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan with untruncated pushed filters and read schema."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(spark, job: Callable[[], object]) -> int:
    """Run ``job`` and count the rows its Parquet scans output after data skipping."""
    context = spark.sparkContext._jsc.sc()

    def count_input_records(stage_id: int) -> int:
        try:
            return context.statusStore().lastStageAttempt(stage_id).inputRecords()
        except Py4JJavaError as error:
            # Spark evicts skipped stages first when the status store is full. They read no rows.
            if "No stage with id" not in str(error):
                raise
            return 0

    tag = uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        job()
    finally:
        spark.sparkContext.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
    return sum(
        map(
            count_input_records,
            {stage_id for info in jobs for stage_id in info.stageIds},
        )
    )


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing the library's exception handlers and their cleanup."""


@contextmanager
def stop_before_commit(table: str, error: type[BaseException] = SimulatedCrash):
    """Raise ``error`` just before a write to ``table`` is committed."""
    original_rename = SharedPath.rename_to

    def rename_or_raise(source: SharedPath, target: SharedPath) -> None:
        if f"/{table}/" in str(target) and source.child_names() != ["_table.json"]:
            raise error(f"stopped before {target}")
        original_rename(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "rename_to", rename_or_raise)
        yield
