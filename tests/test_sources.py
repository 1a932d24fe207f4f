"""Tests for fetching and decoding API pages and for file formats. All responses are synthetic."""

import json
import re
from datetime import date, datetime
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import AnalysisException

from civitally.functions.clock import Days
from civitally.operators.cleaning import clean
from civitally.sources import pages
from civitally.sources.api import NO_RESPONSE_STATUS, PagedApiSource, fetch_pages
from civitally.sources.json_records import read_json_records, write_json_records
from civitally.sources.landing import split_into_batches
from civitally.sources.profile import profile_columns
from tests.helpers import NAN, api_pages, body, raw_records, collect_sorted_rows, text

MAY = Days(date(2025, 5, 1), date(2025, 5, 31))

NOT_ARRAYS_OF_OBJECTS = [
    "",
    "null",
    '"[]"',
    '{"a": 1}',
    "[null]",
    "[1]",
    '[""]',
    "[[]]",
    '[{"a": 1}, 2]',
    '[{"a": 1},]',
    '[{"a": 1}',
    '[{"a": 1}] x',
    "[][]",
    "[],[]",
    "[]]",
    "[],[{}]]",
    "[{'a': 1}]",
    '[{"a": NaN}]',
    '[{"a": 01.5}]',
    '[{"a": 1.5, 2.5: 1}]',
    "[1.5]",
    '[{"unique_key":"1"}],[{"civitally end of page":""}]] junk',
]


def test_page_body_must_be_well_formed_json_array_of_objects(spark):
    bodies = [*NOT_ARRAYS_OF_OBJECTS, "[]", " [ {} ]\n"]

    failed_df = pages.get_failed_pages(
        api_pages(spark, [(1, 200, content) for content in bodies])
    )

    assert {bodies[row.page_id - 1] for row in failed_df.collect()} == set(
        NOT_ARRAYS_OF_OBJECTS
    )


def test_fields_are_top_level_case_sensitive_and_keep_last_duplicate(spark):
    content = """[{"unique_key": "1", "unique_key": 12345678901234567890, "Latitude": "1",
                   "descriptor": "gone", "descriptor": null, "complaint_type": {"a": [1, true]},
                   "location": {"longitude": "2"}, "created_date": " \\u00e9\\n"}]"""
    pages_df = api_pages(spark, [(1, 200, content)])

    (record,) = pages.scan_pages(pages_df, MAY).collect()
    field_profile = {
        row[0]: row[1:3] for row in pages.profile_fields(pages_df).collect()
    }
    (batch,) = pages.validate_batches(pages.decode_pages(pages_df)).collect()

    assert record[3:] == (
        "12345678901234567890",
        " é\n",
        '{"a":[1,true]}',
        None,
        None,
        None,
    )
    assert (field_profile["unique_key"], field_profile["descriptor"]) == (
        (1, 0),
        (1, 1),
    )
    assert "longitude" not in field_profile
    assert (batch.status, batch.missing) == ("missing_columns", "latitude,longitude")


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = [
        "1e999",
        "-1E-999",
        "9007199254740993.0",
        '{"a":[0.10000000000000000001,"2.5",-0]}',
    ]
    escaped_text = r"a\\\":1.5," * 20_000
    records = (
        f'{{"descriptor": "{escaped_text}", "latitude" : {number} }}'
        for number in numbers
    )

    parsed_df = pages.scan_pages(
        api_pages(spark, [(1, 200, f"[{','.join(records)}]")]), MAY
    )

    expected = [(number, json.loads(f'"{escaped_text}"')) for number in numbers]
    assert (
        parsed_df.orderBy("position").select("latitude", "descriptor").collect()
        == expected
    )


def test_only_pages_with_unquoted_floats_are_rewritten(spark):
    strings_and_ints = ['"2025-03-03T01:26:13.000"', '"-38.32"', "12"]
    unquoted_floats = ["1.5", " -1.5E+3\n", "1e-9 ", "[0,2.50]", '0.1,"b":1']
    bodies = [
        (200, f'[{{"a":{value}}}]') for value in strings_and_ints + unquoted_floats
    ]

    parsed_df = pages._parse_page_records(
        spark.createDataFrame(bodies, "http_status int, body string")
    )

    expected = [(False, None)] * len(strings_and_ints) + [(True, None)] * len(
        unquoted_floats
    )
    assert parsed_df.select("has_fractions", "failure").collect() == expected


def test_failed_page_drops_entire_day_and_is_logged(spark, caplog):
    pages_df = api_pages(
        spark, [(1, 200, body(text(1))), (1, 500, "[]"), (2, 399, body(text(2)))]
    )

    assert collect_sorted_rows(
        pages.scan_pages(pages_df, MAY).select("unique_key")
    ) == [("2",)]
    assert "2025-05-01 failed: HTTP status 500" in caplog.text


class FakeApi(PagedApiSource):
    """Fake API with one complaint per hour, a five-record page limit and HTTP 503 for 3 May."""

    @staticmethod
    def get(url):
        query = dict(parse_qsl(urlsplit(url).query))
        since, until = re.findall("'([^']+)'", query["$where"])
        if since.startswith("2025-05-03"):
            return 503, "busy"
        timestamps = [
            f"2025-05-0{day}T{hour:02d}:00:00"
            for day in (1, 2, 5)
            for hour in range(24)
        ]
        records = [
            text(key, ts) for key, ts in enumerate(timestamps) if since <= ts < until
        ]
        return 200, body(
            *records[int(query["$offset"]) :][: min(5, int(query["$limit"]))]
        )


@pytest.mark.parametrize("slices_per_day", [1, 7])
def test_pagination_fetches_all_records_for_each_day(spark, slices_per_day):
    days = Days(date(2025, 5, 1), date(2025, 5, 4))
    pages_df = fetch_pages(
        spark, "https://example.invalid/a", days, 10, slices_per_day, FakeApi
    )

    records = pages.scan_pages(pages_df, days).orderBy("page_id", "position").collect()

    assert [int(record.unique_key) for record in records] == list(range(48))
    assert {row.run_date for row in pages.get_failed_pages(pages_df).collect()} == {
        date(2025, 5, 3)
    }


def test_unreachable_url_returns_no_response_status(tmp_path):
    status, _ = PagedApiSource.get((tmp_path / "absent.json").as_uri())

    assert status == NO_RESPONSE_STATUS


def test_json_round_trip_preserves_keys_and_labels_and_floors_timestamps(
    spark, tmp_path
):
    label = 'a "b"\\\r\n \x00🚧'
    records = [
        text(
            2**63 - 1,
            "1969-12-31T23:59:59.9995",
            label,
            "",
            lat="41.12345678906",
            lon="1e300",
        ),
        text(-1, "2025-03-09T02:30:00.0019"),
        text(0, "0001-01-01"),
    ]
    df = clean(raw_records(spark, records))
    path = tmp_path / "records"

    write_json_records(df, str(path))

    first, second, third = (
        read_json_records(spark, str(path)).orderBy("arrival").collect()
    )
    floored_ts = datetime(1969, 12, 31, 23, 59, 59, 999_000)
    assert first == (1, 2**63 - 1, -1, floored_ts, label, "", 41.1234567891, 1e300)
    assert second[2:4] == (1_741_487_400_001, datetime(2025, 3, 9, 2, 30, 0, 1000))
    assert third.created_date == datetime.min
    lines = [
        line for file in path.glob("*.json") for line in file.read_bytes().splitlines()
    ]
    assert -1 in {json.loads(line)["created_date"] for line in lines}
    with pytest.raises(AnalysisException):
        write_json_records(df, str(path))


def test_profile_counts_nan_as_missing_only_in_numeric_columns(spark):
    rows = [("NaN", NAN, [1]), ("", 1.0, None), (None, None, [])]
    df = spark.createDataFrame(rows, "`a.b` string, `c``d` float, e array<int>")

    assert profile_columns(df).collect() == [
        ("a.b", 1, "string", 3, 2),
        ("c`d", 2, "float", 3, 1),
        ("e", 3, "array<int>", 3, 2),
    ]


def test_batches_contain_every_row_once_and_in_order(spark):
    values = [*range(30), *[7] * 20, None]
    df = spark.createDataFrame([(value,) for value in values], "n int")

    batches = [
        [row.n for row in batch.collect()] for batch in split_into_batches(df, "n", 4)
    ]

    def nulls_last(value):
        return value is None, value

    assert len(batches) > 1
    ordered_values = [
        value for batch in batches for value in sorted(batch, key=nulls_last)
    ]
    assert ordered_values == sorted(values, key=nulls_last)
