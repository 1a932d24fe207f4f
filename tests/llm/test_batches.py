"""Tests for limiting the size of the Arrow batches sent to Python workers."""

import pyarrow as pa

from civitally.llm import batches


def test_limits_batch_size_for_long_documents(spark):
    docs = spark.newSession().range(0, 2000, 1, 1)
    docs = docs.selectExpr("id AS doc_id", "repeat('word ', 2000) AS text")

    def get_batch_sizes(record_batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in record_batches)

    sizes_df = batches.select_id_and_text(docs).mapInArrow(get_batch_sizes, "size long")
    sizes = [size for (size,) in sizes_df.collect()]

    assert max(sizes) < 1.1 * batches.ARROW_BATCH_BYTES and sum(sizes) >= 20_000_000


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(batches.ARROW_BATCH_SETTING, "9m")

    batches.limit_arrow_batch_size(session)

    assert session.conf.get(batches.ARROW_BATCH_SETTING) == "9m"
