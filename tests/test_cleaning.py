"""Tests for parsing, cleaning and label length validation. All malformed values are synthetic."""

import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civitally.functions.clock import Days
from civitally.functions.parsing import parse_coordinate, parse_key, parse_time
from civitally.operators import cleaning
from civitally.storage.scratch import materialize
from tests.helpers import get_physical_plan, raw_records, collect_sorted_rows, text

KEYS = {
    " +007 ": 7,
    "-9223372036854775808": -(2**63),
    "9007199254740993": 2**53 + 1,
    "0" * 40 + "1": 1,
    "9223372036854775808": None,
    **dict.fromkeys(["12.0", "1e3", "７", "7\n", "\t7", "1 2", "+", "", None]),
}

TIMES = {
    "2024-02-29": datetime(2024, 2, 29),
    " 0001-01-01 00:00:00 ": datetime(1, 1, 1),
    "1582-10-10T01:02:03.4": datetime(1582, 10, 10, 1, 2, 3, 400_000),
    "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    "9999-12-31T23:59:59.999999": datetime.max,
    **dict.fromkeys(
        ["2025-02-29", "0000-01-01", "2025-1-1", "05/01/2025", "2025-05-05T", "now"]
    ),
    **dict.fromkeys(
        ["2025-13-01", "2025-00-01", "2025-01-00", "２025-01-01", "2025-01-01\n"]
    ),
    **dict.fromkeys(
        f"2025-05-05 {time}" for time in ("24:00:00", "10:60:00", "23:59:60")
    ),
    **dict.fromkeys(
        f"2025-05-05T{time}"
        for time in (
            "10:00",
            "10:00:00.",
            "10:00:00.1234567",
            "10:00:00Z",
            "10:00:00+01:00",
        )
    ),
}

COORDINATES = {
    ".5": 0.5,
    "5.": 5.0,
    " -4.1E+1 ": -41.0,
    "1e-999": 0.0,
    **dict.fromkeys(
        ["NaN", "Infinity", "-1e999", "1.5d", "41,5", "0x1p3", ".", "1e", "e1", ""]
    ),
    **dict.fromkeys(["1.2.3", "--1", "1-", "-", "1e1.5", "４"]),
    "1" * 50_000 + "x": None,
}


def parse_all(spark, parser, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return dict(df.select("text", parser("text")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parser", "cases"),
    [(parse_key, KEYS), (parse_time, TIMES), (parse_coordinate, COORDINATES)],
)
def test_parsers_accept_only_well_formed_input(spark, configure, ansi, parser, cases):
    configure("spark.sql.ansi.enabled", ansi)

    assert parse_all(spark, parser, cases) == cases


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789+-.eE ", max_size=8), min_size=60, max_size=100))
def test_numeric_parsing_matches_python(spark, texts):
    def as_float(value):
        try:
            return float(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    def as_int(value):
        return int(value) if re.fullmatch(" *[+-]?[0-9]+ *", value) else None

    assert parse_all(spark, parse_key, texts) == {
        value: as_int(value) for value in texts
    }
    assert parse_all(spark, parse_coordinate, texts) == {
        value: as_float(value) for value in texts
    }


def test_cleaning_drops_only_missing_and_unparsable_values(spark):
    valid_rows = [
        text(1),
        text(1, kind=" x" * 80),
        text(2, descriptor=""),
        text(3, lat="95"),
    ]
    invalid_rows = [
        text("abc"),
        text(5, "2025-02-30"),
        text(6, descriptor=None),
        text(7, lat="NaN"),
    ]

    cleaned_df = cleaning.clean(raw_records(spark, valid_rows + invalid_rows))

    assert collect_sorted_rows(cleaned_df.select("arrival", "unique_key")) == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 3),
    ]


def test_cleaning_parses_each_value_once_and_does_not_shuffle(spark):
    plan = get_physical_plan(cleaning.clean(materialize(raw_records(spark, [text(1)]))))

    assert plan.count("RLIKE") == 4
    assert "Exchange" not in plan


def test_cleaning_raises_on_missing_columns_unless_input_is_empty(spark):
    records_df = raw_records(spark, [text(1)]).drop("descriptor", "latitude")

    with pytest.raises(cleaning.MissingColumnsError, match="descriptor, latitude"):
        cleaning.clean(records_df)
    assert cleaning.clean(records_df.filter("false").drop("arrival")).collect() == []


def test_label_validation_counts_code_points_and_truncates_only_spaces(spark):
    max_label = "🚧" * 100
    labels = [
        (max_label, None),
        (max_label + "  ", ""),
        ("a", max_label + "\t"),
        (max_label + "x", max_label + "x"),
    ]
    records_df = raw_records(
        spark,
        [text(1, kind=kind, descriptor=descriptor) for kind, descriptor in labels],
    )

    validated_df = cleaning.validate_label_lengths(records_df).orderBy("arrival")

    assert validated_df.select(
        "outcome", "refused_column", "complaint_type"
    ).collect() == [
        ("ok", None, max_label),
        ("cut", None, max_label),
        ("rejected", "descriptor", None),
        ("rejected", "complaint_type", None),
    ]


def test_run_covers_run_date_and_first_run_includes_preceding_year(spark):
    times = [
        "2024-05-09T23:59:59.999999",
        "2024-05-10",
        " 2025-05-10 23:59:59",
        "2025-05-11",
    ]
    records_df = raw_records(
        spark, [text(1, time) for time in [*times, "2025-05-10 noon", None]]
    )

    def get_arrivals(first_run):
        date_range = Days.of_run(date(2025, 5, 10), first_run)
        raw_df = cleaning.filter_by_created_date(records_df, date_range)
        cleaned_df = cleaning.clean_days(records_df, date_range)
        assert collect_sorted_rows(raw_df.select("arrival")) == collect_sorted_rows(
            cleaned_df.select("arrival")
        )
        return collect_sorted_rows(cleaned_df.select("arrival"))

    assert get_arrivals(first_run=False) == [(3,)]
    assert get_arrivals(first_run=True) == [(2,), (3,)]


@pytest.mark.parametrize(
    "bounds", [(None, date(2025, 1, 1)), (date(2025, 1, 1), None), (date.max, date.min)]
)
def test_date_range_rejects_missing_or_reversed_bounds(bounds):
    with pytest.raises(ValueError):
        Days(*bounds)
