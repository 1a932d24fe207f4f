"""Tests for the built-in corpus queries and the pipeline on sample, edge-case and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from civitally.llm import queries, queries_sql
from civitally.llm.__main__ import main
from civitally.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from civitally.storage.scratch import materialize
from tests.helpers import to_arrow_table, assert_same_rows, duckdb_over
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, make_edge_case_rows

EXPECTED_COLUMNS = {
    queries.packed_sequences: "doc_id start length ids_crc32 doc_tokens sequence_id offset padding",
    queries.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    queries.repeated_substrings: "doc_id n_words n_removed kept_sha256:string",
    queries.quality_scores: "doc_id held_out:boolean score:double predicted:int",
    queries.toxicity_scores: "doc_id score:double toxic:boolean categories:struct",
    queries.archived_pages: (
        "page_id payload_bytes payload_digest:string record_type:string refers_to"
    ),
    queries.near_copy_components: "doc_id n_shingles component_id",
    queries.rule_verdicts: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words "
        "base_failed:boolean kept:boolean"
    ),
    queries.benchmark_overlap: "doc_id contaminated:boolean item_id edits",
    queries.language_model_scores: (
        "doc_id held_out:boolean n_tokens n_known train_tokens base_score:double score:double"
    ),
}


def write_tables(data_dir, docs=(), labels=(), items=()):
    extra_columns = [f"`{name}` int" for name in (*CONFLICTING_COLUMN_NAMES, "n_chars")]
    docs = [(*row, *[None] * len(extra_columns)) for row in docs]
    tables = {
        "documents": to_arrow_table(
            docs, ", ".join(["doc_id long, text string", *extra_columns])
        ),
        "labels": to_arrow_table(labels, "doc_id long, quality int, toxic int"),
        "benchmark": to_arrow_table(items, "item_id long, text string"),
        "pages": to_arrow_table([], "page_id long, url string, html string"),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    """Map each query to a future of its result and row count on empty tables.

    The queries run concurrently because a single one leaves Spark mostly idle.
    """
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df, result_df.count()

    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in (corpus_pipeline.run, *EXPECTED_COLUMNS)
        }


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(on_empty_tables, query):
    result_df, row_count = on_empty_tables[query].result()

    columns = (f"{name}:{dtype.partition('<')[0]}" for name, dtype in result_df.dtypes)
    assert (" ".join(columns).replace(":bigint", ""), row_count) == (
        EXPECTED_COLUMNS[query],
        0,
    )


def test_pipeline_returns_no_rows_for_empty_input(on_empty_tables):
    assert on_empty_tables[corpus_pipeline.run].result()[1] == 0


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_substrings, queries_sql.REPEATED_SUBSTRINGS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.near_copy_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["substrings", "archives", "components"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    data_dir = data_root / "sf0.01"

    assert_same_rows(
        query(spark, str(data_dir)), duckdb_over(data_dir).sql(sql).fetchall()
    )


def test_personal_data_reports_identifier_counts_and_spans(spark, data_root):
    data_dir = data_root / "sf0.01"
    connection = duckdb_over(data_dir)
    texts = dict(connection.sql("SELECT doc_id, text FROM documents").fetchall())

    actual = queries.personal_data(spark, str(data_dir)).collect()

    assert len(actual) == len(texts)
    for row in actual:
        spans = find_identifiers(texts[row.doc_id])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in spans) for kind in IDENTIFIER_KINDS
        )
        assert (row.base_sha256,) == connection.execute(
            "SELECT sha256(?)", [formatted_spans]
        ).fetchone()
        assert row.spans.startswith(formatted_spans)


def test_quality_is_predicted_for_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels")

    rows = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id").collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.95
    )


def test_cli_writes_rule_verdicts(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    output_path = str(tmp_path / "verdicts")

    main(["rule_verdicts", "--data-dir", data_dir, "--output", output_path])

    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = spark.read.parquet(output_path).join(labels_df, "doc_id").collect()
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        np.mean([row.kept == row.quality for row in rows if not row.base_failed]) > 0.98
    )


def test_each_pipeline_stage_transforms_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_table(spark, data_dir)
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))

    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    texts = (dict(output.select("doc_id", "text").collect()) for output in outputs[:-1])
    raw, non_toxic, deduplicated, decontaminated, sanitised = texts
    labels = queries.read_table(spark, data_dir, "labels").collect()
    assert np.mean([row.doc_id in non_toxic for row in labels if not row.toxic]) > 0.99
    assert np.mean([row.doc_id in non_toxic for row in labels if row.toxic]) < 0.4
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        < len(set(non_toxic.values()))
    )
    items = [
        row.text for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in text for item in items)
    }
    assert (
        contaminated_ids
        and not contaminated_ids & set(decontaminated)
        and len(decontaminated) > 0.7 * len(raw)
    )
    assert any(map(find_identifiers, decontaminated.values()))
    assert set(sanitised) == set(decontaminated) and not any(
        map(find_identifiers, sanitised.values())
    )
    assert outputs[-2].filter("n_chars != length(text)").isEmpty()
    assert {row.doc_id for row in outputs[-1].select("doc_id").collect()} == set(
        sanitised
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows()
    labels = [(None, None, 1), (-4, 1, None), (-6, 0, 0), (-6, 0, 0)]
    data_dir = write_tables(tmp_path, rows, labels, [(None, None), (1, "echo " * 6)])

    packed_df = (
        corpus_pipeline.run(spark, data_dir).filter("start = 0").select("doc_id")
    )

    expected = [doc_id for doc_id, _ in rows]
    for duplicate_or_contaminated_id in (-3, 2**62, -9):
        expected.remove(duplicate_or_contaminated_id)
    assert_same_rows(packed_df, [(doc_id,) for doc_id in expected])
