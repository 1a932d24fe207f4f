"""Tests for the FM-index and substring deduplication against brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civitally.llm import substrings
from civitally.llm.arrays import lengths_to_offsets
from civitally.llm.fm_index import FMIndex
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_deduplicate(rows, width):
    tokenized_docs = [split_words(text) for _, text in rows]
    windows = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
        for w in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(rows, tokenized_docs, windows):
        removed = {
            i + n
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(width)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), deduplicated_text, sorted(removed)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 4), min_size=1), min_size=1), st.integers(1, 3))
def test_backward_search_computes_matching_statistics(sequences, min_count):
    symbols = np.unique(np.concatenate(sequences), return_inverse=True)[1]
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    substring_counts = Counter(
        tuple(seq[start:end])
        for seq in sequences
        for end in range(len(seq) + 1)
        for start in range(end)
    )
    expected = [
        sum(
            substring_counts[tuple(seq[start:end])] >= min_count for start in range(end)
        )
        for seq in sequences
        for end in range(1, len(seq) + 1)
    ]

    starts = np.repeat(offsets[:-1], np.diff(offsets))
    ends = np.arange(len(symbols)) + 1
    index = FMIndex(symbols, offsets)
    actual = index.matching_statistics(
        symbols, starts, ends, np.full(len(ends), min_count)
    )

    assert actual.tolist() == expected


def test_wavelet_tree_size_is_within_one_bit_per_symbol_of_entropy():
    samples = np.random.default_rng(0).zipf(1.3, 50_000)
    _, symbols, counts = np.unique(samples, return_inverse=True, return_counts=True)

    index = FMIndex(symbols, np.array([0, len(symbols)]))

    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert (
        index.tree.bits
        < entropy + len(symbols)
        < 0.7 * len(symbols) * np.log2(len(counts))
    )


@pytest.mark.parametrize(
    ("width", "per_anchor"), [(35, 5000), (35, 3), (3, 40), (1, 5000)]
)
def test_substring_deduplication_matches_brute_force(
    spark, small_limits, configure, width, per_anchor
):
    configure(substrings.PASSAGES_PER_ANCHOR.key, per_anchor)
    configure(substrings.SHARD_BYTES.key, 30_000)
    rng = random.Random(2)
    base_words = split_words(generate_text(rng, 300))
    passages = [generate_text(rng, n) for n in (34, 35, 36, 80)]
    texts = [
        f"{generate_text(rng, n)} u{n} {rng.choice(passages)}\tv{n} and so on"
        for n in range(40)
    ]
    texts += [" ".join(apply_random_edits(rng, base_words, 6)) for _ in range(5)]
    texts += [
        f"{(repeated_text := generate_text(rng, 40))} and {repeated_text}",
        "a b " * 18,
        "a b " * 19,
        "c " * 35,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]

    actual = substrings.remove_repeated_substrings(
        documents(spark, rows), width
    ).collect()

    expanded = [
        (*row[:4], [i for span in row.removed for i in range(*span)]) for row in actual
    ]
    assert collect_sorted_rows(expanded) == collect_sorted_rows(
        brute_force_deduplicate(rows, width)
    )
