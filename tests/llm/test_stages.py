"""Tests for checkpointing and resuming a multi-stage pipeline."""

import pytest
from pyspark.errors import SparkRuntimeException

from civitally.llm.stages import run_stages
from tests.helpers import collect_sorted_rows


def keep_even(spark, docs, data_dir):
    return docs.filter("doc_id % 2 = 0")


def keep_small(spark, docs, data_dir):
    return docs.filter("doc_id < 3")


def keep_none(spark, docs, data_dir):
    return docs.filter("false")


def stop(spark, docs, data_dir):
    return docs.filter("assert_true(doc_id < 4, 'stopped') IS NULL")


@pytest.fixture
def folders(spark, tmp_path):
    """Return a data directory with six documents and a work directory that does not exist yet."""
    docs = spark.range(6, numPartitions=1).selectExpr("id AS doc_id", "'word' AS text")
    docs.write.parquet(str(tmp_path / "data" / "documents.parquet"))
    return str(tmp_path / "data"), str(tmp_path / "work")


def test_resume_after_failed_write_skips_completed_stages(spark, folders):
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_stages(spark, [("even", keep_even), ("small", stop)], *folders)

    results = run_stages(spark, [("even", stop), ("small", keep_small)], *folders)

    assert {
        name: collect_sorted_rows(df.select("doc_id")) for name, df in results.items()
    } == {
        "even": [(0,), (2,), (4,)],
        "small": [(0,), (2,)],
    }


def test_rejects_checkpoints_from_different_input_and_duplicate_stage_names(
    spark, folders, tmp_path
):
    other_data_dir = tmp_path / "other"
    results = run_stages(spark, [("even", keep_even), ("small", keep_small)], *folders)
    results["small"].write.parquet(str(other_data_dir / "documents.parquet"))

    with pytest.raises(ValueError, match="not made from this input"):
        run_stages(spark, [("small", keep_small)], *folders)
    with pytest.raises(ValueError, match="not made from this input"):
        run_stages(spark, [("even", keep_even)], str(other_data_dir), folders[1])
    with pytest.raises(ValueError, match="name of its own"):
        run_stages(spark, [("even", keep_even)] * 2, *folders)


def test_handles_empty_stage_output(spark, folders):
    result_df = run_stages(spark, [("none", keep_none), ("even", keep_even)], *folders)[
        "even"
    ]

    assert (result_df.columns, result_df.count()) == (["doc_id", "text"], 0)
