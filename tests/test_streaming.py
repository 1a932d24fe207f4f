"""Tests that streaming jobs produce the same table regardless of batch boundaries or restarts."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, udf

from civitally import settings
from civitally.functions.parsing import PARSERS, parse_key
from civitally.plans.loading import QUARANTINE_TABLE
from civitally.queries import streams_sql
from civitally.schemas import KEY, RAW_RECORD
from civitally.sources.datasets import read_dataset
from civitally.sources.landing import (
    CORRUPT_LINE,
    SOURCE_FILE,
    LandingZone,
    split_into_batches,
)
from civitally.storage.scratch import materialize
from civitally.streaming.aggregates import QUALITY_MONITOR, TYPE_MART, WEEK_COUNTS
from civitally.streaming.bursts import LOCATION_BURSTS
from civitally.streaming.loads import DAILY_SUMMARY, KEYED_LOAD
from tests.helpers import (
    NOON,
    assert_same_rows,
    body,
    complaint,
    complaints,
    duckdb_over,
    raw_records,
    collect_sorted_rows,
    count_scanned_rows,
    stop_before_commit,
    text,
)
from tests.odd_tables import make_edge_case_rows, write_tables

CASES = [
    (KEYED_LOAD, "raw_records", "arrival", streams_sql.STREAM_CATCHUP_LOAD),
    (DAILY_SUMMARY, "raw_records", "arrival", streams_sql.STREAM_DAILY_SUMMARY),
    (QUALITY_MONITOR, "raw_records", "any_order", streams_sql.STREAM_QUALITY_MONITOR),
    (
        WEEK_COUNTS,
        "partitioned_complaints",
        "any_order",
        streams_sql.STREAM_WEEK_COUNTS,
    ),
    (TYPE_MART, "complaints", "any_order", streams_sql.STREAM_TYPE_MART),
    (LOCATION_BURSTS, "complaints", "any_order", streams_sql.STREAM_LOCATION_BURSTS),
]


def make_landing_zone(job, warehouse, file_format="parquet"):
    return LandingZone(
        warehouse.spark, str(warehouse.root / "landing"), job.schema, file_format
    )


@pytest.mark.parametrize(
    ("job", "source", "order", "sql"), CASES, ids=[c[0].name for c in CASES]
)
def test_rows_are_counted_exactly_once_across_failures_and_replays(
    spark, warehouse, tmp_path, job, source, order, sql
):
    data_dir = write_tables(tmp_path, make_edge_case_rows())
    source_df = read_dataset(spark, str(data_dir), source).withColumn(
        "any_order", F.hash("*")
    )
    first_batch, second_batch, third_batch = split_into_batches(source_df, order, 3)
    zone = make_landing_zone(job, warehouse)

    def write_then_fail(*args):
        job.write_batch(*args)
        raise OSError("stopped after the write, before the progress was saved")

    zone.land(first_batch)
    job.catch_up(warehouse, zone.stream())
    zone.land(second_batch)
    with stop_before_commit(job.table, OSError), pytest.raises(StreamingQueryException):
        job.catch_up(warehouse, zone.stream())
    with pytest.raises(StreamingQueryException, match="after the write"):
        replace(job, write_batch=write_then_fail).catch_up(warehouse, zone.stream())
    zone.land(third_batch)
    job.catch_up(warehouse, zone.stream())

    assert_same_rows(job.read(warehouse), duckdb_over(data_dir).sql(sql).fetchall())


def test_keyed_load_reads_only_new_files_and_audits_every_line(
    spark, warehouse, tmp_path
):
    zone = make_landing_zone(KEYED_LOAD, warehouse, "json")
    zone.land(raw_records(spark, [text(1), text(2, kind="x" * 101)]).coalesce(1))
    # Synthetic lines: one with a renamed field and one truncated in transit.
    renamed = body(text(3))[1:-1].replace("descriptor", "detail")
    truncated = '{"arrival": 3, "unique_'
    (tmp_path / "warehouse" / "landing" / "odd.json").write_text(
        f"{renamed}\n{truncated}"
    )
    KEYED_LOAD.catch_up(warehouse, zone.stream())

    restarted_query = KEYED_LOAD.start(warehouse, zone.stream())
    restarted_query.awaitTermination()

    assert (
        sum(progress.numInputRows for progress in restarted_query.recentProgress) == 0
    )
    assert collect_sorted_rows(warehouse.keyed.read()) == [complaint(1)]
    assert collect_sorted_rows(
        warehouse.table(QUARANTINE_TABLE).read().select("unique_key")
    ) == [(2,)]
    (corrupt_row,) = warehouse.table("keyed_load_corrupt_lines").read().collect()
    assert corrupt_row.corrupt_line == truncated and corrupt_row.source_file.endswith(
        "odd.json"
    )
    audit_df = warehouse.table("keyed_load_audit").read().drop("batch", "source_file")
    assert collect_sorted_rows(audit_df) == [
        (2, 0, 0, 1, 1, ""),
        (2, 1, 1, 0, 0, "descriptor"),
    ]


@pytest.mark.parametrize("job", [KEYED_LOAD, DAILY_SUMMARY], ids=lambda job: job.name)
def test_batch_is_read_and_parsed_once_then_unpersisted(
    spark, warehouse, monkeypatch, job
):
    parse_count = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_parse_calls(key):
        parse_count.add(1)
        return key

    monkeypatch.setitem(PARSERS, KEY, lambda name: count_parse_calls(parse_key(name)))
    zone = make_landing_zone(job, warehouse, "json")
    zone.land(raw_records(spark, [text(key) for key in range(20)]).coalesce(2))
    cached_rdds_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    query = job.start(warehouse, zone.stream())
    query.awaitTermination()

    assert sum(progress.numInputRows for progress in query.recentProgress) == 20
    assert parse_count.value == 20
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdds_before


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (KEYED_LOAD, [complaint(1, kind=""), complaint(2, kind="A" + " " * 99)]),
        (DAILY_SUMMARY, [("", NOON.date(), 1), ("a" + " " * 99, NOON.date(), 1)]),
    ],
    ids=["keyed_load", "daily_summary"],
)
def test_invalid_lines_are_audited_and_dropped_before_deduplication(
    spark, warehouse, tmp_path, job, expected
):
    def to_json(arrival, row, fetch_date="2025-05-06"):
        return json.dumps(dict(zip(RAW_RECORD.names, (arrival, fetch_date, *row))))

    # Synthetic input files. In the first line only the fetch date, which no load uses, is corrupt.
    files = [
        [to_json(1, text(1), fetch_date="soon"), '{"arrival": 2, "unique_'],
        [
            to_json(3, text(None, lat="north")),
            to_json(4, text(1, lat="1e999", descriptor=None)),
        ],
        [to_json(5, text(1, created=None)), to_json(6, text("x", created=None))],
        [""],
        [
            to_json(7, text(1, descriptor="x" * 101)),
            to_json(8, text(1, kind="")),
            to_json(9, text("01")),
        ],
        [to_json(10, text(1)), to_json(11, text(2, kind="A" + " " * 120))],
    ]
    zone = make_landing_zone(job, warehouse, "json")
    landing_dir = tmp_path / "warehouse" / "landing"
    landing_dir.mkdir(parents=True)
    for file_index, lines in enumerate(files):
        (landing_dir / f"{file_index}.json").write_text("\n".join(lines) + "\n")
        job.catch_up(warehouse, zone.stream())

    audit_df = warehouse.table(f"{job.name}_audit").read().orderBy("batch")
    assert collect_sorted_rows(job.read(warehouse)) == expected
    assert audit_df.drop("batch", "source_file").collect() == [
        (2, 2, 0, 0, 0, ""),
        (2, 0, 2, 0, 0, ""),
        (2, 0, 2, 0, 0, "created_date"),
        (3, 0, 0, 1, 2, ""),
        (2, 0, 0, 0, 2, ""),
    ]
    assert warehouse.table(f"{job.name}_corrupt_lines").read().count() == 2


def test_batch_totals_and_audit_share_a_single_scan(spark, warehouse):
    raw_df = raw_records(spark, [text(key) for key in range(50)]).coalesce(1)
    metadata_columns = {SOURCE_FILE: col(KEY), CORRUPT_LINE: lit(None).cast("string")}
    batch_df = materialize(raw_df.withColumns(metadata_columns))

    rows_scanned = count_scanned_rows(
        spark, lambda: DAILY_SUMMARY.write_batch(warehouse, batch_df, "job-0")
    )

    # Input rows + new keys + one cached block read each for the audit, the lookup and the load.
    assert rows_scanned <= 50 + 50 + 3
    assert collect_sorted_rows(DAILY_SUMMARY.read(warehouse)) == [
        ("noise", NOON.date(), 50)
    ]


def test_deduplicates_min_and_max_keys_of_batch(spark, warehouse):
    zone = make_landing_zone(DAILY_SUMMARY, warehouse)
    zone.land(raw_records(spark, [text(-5), text(100)]))
    DAILY_SUMMARY.catch_up(warehouse, zone.stream())
    zone.land(raw_records(spark, [text(-5), text(9), text(None)], first_arrival=3))
    zone.land(raw_records(spark, [text(9), text(100), text("x")], first_arrival=6))

    DAILY_SUMMARY.catch_up(warehouse, zone.stream())

    assert collect_sorted_rows(DAILY_SUMMARY.read(warehouse)) == [
        ("noise", NOON.date(), 3)
    ]


def test_batch_that_fails_after_audit_quarantines_bad_lines_on_retry(
    spark, warehouse, tmp_path
):
    zone = make_landing_zone(KEYED_LOAD, warehouse, "json")
    zone.land(raw_records(spark, [text(1), text(2, kind="x" * 101)]).coalesce(1))
    # Simulate a line truncated in transit.
    (tmp_path / "warehouse" / "landing" / "cut.json").write_text('{"unique_')
    corrupt_table_name = "keyed_load_corrupt_lines"

    with stop_before_commit(corrupt_table_name, OSError), pytest.raises(
        StreamingQueryException
    ):
        KEYED_LOAD.catch_up(warehouse, zone.stream())
    KEYED_LOAD.catch_up(warehouse, zone.stream())

    tables = map(
        warehouse.table, ("keyed_load_audit", corrupt_table_name, QUARANTINE_TABLE)
    )
    assert [table.read().count() for table in tables] == [2, 1, 1]
    assert collect_sorted_rows(warehouse.keyed.read()) == [complaint(1)]


def test_job_without_quarantine_fails_on_corrupt_line(spark, warehouse, tmp_path):
    zone = make_landing_zone(TYPE_MART, warehouse, "json")
    zone.land(complaints(spark, [complaint(1)]))
    # Simulate a line truncated in transit.
    (tmp_path / "warehouse" / "landing" / "cut.json").write_text('{"unique_')

    with pytest.raises(StreamingQueryException, match="a corrupt line in .*cut.json"):
        TYPE_MART.catch_up(warehouse, zone.stream())


def test_deduplication_keeps_earliest_arrival_regardless_of_file_order(
    spark, warehouse
):
    zone = make_landing_zone(KEYED_LOAD, warehouse, "json")
    zone.land(raw_records(spark, [text(1, kind="Amended")], first_arrival=2))
    zone.land(raw_records(spark, [text(1, kind="First")]))

    KEYED_LOAD.catch_up(warehouse, zone.stream())

    assert collect_sorted_rows(warehouse.keyed.read()) == [complaint(1, kind="First")]


def test_late_arriving_complaint_merges_two_bursts_in_running_stream(spark, warehouse):
    zone = make_landing_zone(LOCATION_BURSTS, warehouse)
    zone.land(complaints(spark, []))
    query = LOCATION_BURSTS.start(warehouse, zone.stream(), every="100 milliseconds")

    def ingest_and_get_burst_sizes(latitude, *minute_offsets):
        event_times = [NOON + timedelta(minutes=offset) for offset in minute_offsets]
        zone.land(
            complaints(
                spark, [complaint(1, time, lat=latitude) for time in event_times]
            )
        )
        query.processAllAvailable()
        bursts_df = LOCATION_BURSTS.read(warehouse).orderBy("started_at")
        return [row.complaint_count for row in bursts_df.collect()]

    try:
        assert ingest_and_get_burst_sizes(0.0, 0, 0, 60, 180, 240) == [3]
        assert ingest_and_get_burst_sizes(-0.0, 300, 360.001) == [3, 3]
        assert ingest_and_get_burst_sizes(0.0, 120) == [7]
        files_before = set(warehouse.table(LOCATION_BURSTS.table).read().inputFiles())
        assert ingest_and_get_burst_sizes(0.0, 30) == [8]
        assert files_before < set(
            warehouse.table(LOCATION_BURSTS.table).read().inputFiles()
        )
    finally:
        query.stop()


def test_aggregate_limits_state_partitions_without_changing_session_config(
    spark, warehouse, configure
):
    configure(settings.STATE_PARTITIONS.key, 2)
    zone = make_landing_zone(TYPE_MART, warehouse)
    zone.land(complaints(spark, [complaint(1)]))

    query = TYPE_MART.start(warehouse, zone.stream())
    query.awaitTermination()

    assert query.lastProgress.stateOperators[0].numStateStoreInstances == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
