"""Tests for sequence packing: optimal split points and lossless token round trips."""

import os
import random
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civitally.llm import packing
from civitally.llm.encoding import Encoder
from civitally.llm.queries import read_tokenizer
from civitally.llm.words import TokenizedBatch
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1))
def test_split_point_cost_matches_naive_dynamic_programming(steps):
    positions = list(accumulate(gap for gap, _ in steps))
    penalties = dict(zip(positions, (penalty for _, penalty in steps)))

    def compute_cost(start, end):
        return (
            10 - (end - start) + penalties[end] if end - start <= 10 else float("inf")
        )

    min_costs = {0: 0}
    for end in positions:
        min_costs[end] = min(
            prefix_cost + compute_cost(start, end)
            for start, prefix_cost in min_costs.items()
        )

    splits = packing.choose_split_points(positions, list(penalties.values()), 10)
    assert (splits[-1], sum(map(compute_cost, [0, *splits], splits))) == (
        positions[-1],
        min_costs[positions[-1]],
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_token_ids_match_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    rng = random.Random(5)
    fragments = [*"  \n\x0b\x1c\x85 'sΣİßA1.\x00😀̣́̈́가क़Å"]
    fragments += ["<|endoftext|>", "word"]

    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1000)
        ]
        token_ids, offsets, _ = encoder.encode(
            pa.array(texts), TokenizedBatch(pa.array(texts))
        )

        actual = [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_every_token_is_packed_once_and_in_order(spark, configure):
    configure(packing.SPAN_BYTES.key, 150_000)
    configure(packing.HORIZON_BYTES.key, 30_000)
    rng = random.Random(6)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    rows = make_edge_case_rows() + [
        (n * 7 % 300, generate_text(rng, rng.randrange(400))) for n in range(300)
    ]
    docs = documents(spark, rows)

    packed_df = packing.pack_documents(docs, read_tokenizer(), packing.Packing(2, 512))
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    unpacked, last_token_ids = [], []
    for chunk in chunks:
        unpacked += [(chunk.doc_id, chunk.doc_tokens, [])] * (chunk.start == 0)
        assert (chunk.doc_id, chunk.start) == (unpacked[-1][0], len(unpacked[-1][2]))
        assert len(chunk.ids) == 4 * chunk.length > 0
        unpacked[-1][2].extend(np.frombuffer(chunk.ids, "<u4").tolist())
    encoded = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    assert collect_sorted_rows(unpacked) == collect_sorted_rows(
        (row[0], len(ids), ids) for row, ids in zip(rows, encoded)
    )
    sort_keys = [(doc_id is not None, doc_id or 0) for doc_id, *_ in unpacked]
    assert sort_keys == sorted(sort_keys)

    for _, sequence in groupby(chunks, lambda chunk: chunk.sequence_id):
        sequence = list(sequence)
        *offsets, size = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and size <= 512
        assert sum(c.padding for c in sequence) == (
            0 if size.bit_count() == 1 else 512 - size
        )
        if (sequence[-1].doc_id or 0) > 0:
            last_token_ids.append(int.from_bytes(sequence[-1].ids[-4:], "little"))
    assert sum(c.padding for c in chunks) < 0.06 * sum(c.length for c in chunks)
    assert np.isin(last_token_ids, [2, tokenizer.token_to_id(".</w>")]).mean() > 0.9
    assert len({chunk.sequence_id >> 36 for chunk in chunks}) > 2
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(chunks)


def test_distributes_duplicate_rows_across_tasks(spark, configure):
    configure(packing.SPAN_BYTES.key, 2000)
    docs = documents(spark, [(1, "the same again")] * 900)

    chunks = packing.pack_documents(
        docs, read_tokenizer(), packing.Packing(2)
    ).collect()

    assert len(chunks) == 900 and len({chunk.sequence_id for chunk in chunks}) == 3
