"""Tests for tokenization, word hashing and corpus-wide word counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from civitally.llm.batches import select_id_and_text
from civitally.llm.blocks import count_keys, map_blocks, materialize_blocks
from civitally.llm.words import TokenizedBatch
from tests.llm.corpus import documents, make_edge_case_rows, split_words

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x00", " ", "a", "b", "é", "😀", "abcdefgh" * 5]
)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join)))
def test_tokenization_produces_correct_words_spans_and_hashes(texts):
    words = TokenizedBatch(pa.array(["cut off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]

    assert words.take(np.arange(len(words))).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    spans = zip(words.owners, *words.character_spans())
    assert [texts[doc_index][start:end] for doc_index, start, end in spans] == expected
    stems = [word[:2] for word in expected]
    for strings, hashes in ((expected, words.hashes), (stems, words.stem_hashes(2))):
        assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_each_block_receives_corpus_wide_key_counts(spark, small_limits):
    def with_counts(block):
        words = TokenizedBatch(block.rows["text"])
        columns = words.take(np.arange(len(words))), block.totals(words.hashes)
        return pa.record_batch(list(columns), ["word", "count"])

    blocks_df = materialize_blocks(
        select_id_and_text(documents(spark, make_edge_case_rows()))
    )
    totals_df = count_keys(
        blocks_df, lambda texts: TokenizedBatch(texts).hashes, bytes_per_key=7
    )
    result_df = map_blocks(
        blocks_df.join(totals_df, "block", "left"),
        with_counts,
        "word string, count long",
    )

    expected = Counter(
        word for _, text in make_edge_case_rows() for word in split_words(text)
    )
    assert blocks_df.count() > 3
    assert sorted(result_df.distinct().collect()) == sorted(expected.items())
    assert totals_df.groupBy().sum("distinct_keys").first()[0] == len(expected)
