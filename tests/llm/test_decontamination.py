"""Tests for benchmark decontamination: edit distance, fuzzy match recall and filtering."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civitally.llm import decontamination
from civitally.llm.arrays import lengths_to_offsets
from civitally.llm.edit_search import ItemIndex, CGKEmbeddings, infix_distance
from tests.helpers import create_dataframe, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)

STRINGS = st.lists(st.integers(0, 3), max_size=80)


@settings(deadline=None, database=None)
@given(STRINGS.filter(bool), STRINGS)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (symbol != text_symbol),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )

    assert infix_distance(pattern, text) == min(row)


def test_embeddings_of_shifted_strings_have_small_hamming_distance():
    original, unrelated = np.random.default_rng(3).integers(
        1, 2**64, (2, 200), np.uint64
    )
    strings = np.array([original, np.roll(original, 1), unrelated])

    embeddings = np.array(list(CGKEmbeddings(200, range(50)).embed(strings)))

    assert (embeddings[..., 0] != embeddings[..., 1]).mean() < 0.25
    assert (embeddings[..., 0] != embeddings[..., 2]).mean() > 0.9


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_search_meets_target_recall_without_false_positives(recall):
    rng = random.Random(13)
    symbols = [rng.getrandbits(64) for _ in range(60)]
    items = [rng.choices(symbols, k=length) for length in (5, 9, 15, 15, 30, 55, 79)]
    texts = []
    for item in items * 100:
        edited_item = apply_random_edits(
            rng, item, len(item) // 5 + rng.randrange(2), fresh=lambda n: 2 * n + 1
        )
        prefix, suffix = (
            rng.choices(symbols, k=rng.choice([0, 1, 40])) for _ in range(2)
        )
        texts.append(prefix + edited_item + suffix)

    index = ItemIndex([np.array(item, np.uint64) for item in items], 0.2, recall)
    flat_symbols = np.array([symbol for text in texts for symbol in text], np.uint64)
    actual = index.search(
        flat_symbols, lengths_to_offsets([len(text) for text in texts])
    )

    expected = {
        (row_idx, item_idx): distance
        for row_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (distance := infix_distance(item, text)) <= len(item) // 5
    }
    assert actual.items() <= expected.items()
    assert len(actual) >= recall * len(expected) > 300


@pytest.mark.parametrize("is_huge", [False, True])
def test_flags_and_drops_contaminated_documents(spark, request, configure, is_huge):
    if is_huge:
        request.getfixturevalue("small_limits")
        configure(decontamination.BENCHMARK_BYTES.key, 200)
    rng = random.Random(14)
    first_text = generate_text(rng, 19) + " Straße"
    second_words = split_words(generate_text(rng, 40))
    items = [
        (1, first_text),
        (1, first_text),
        (None, " ".join(second_words)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    texts = [
        f"{generate_text(rng, 50)} {first_text.upper()}!! {generate_text(rng, 5)}",
        first_text,
        "\n".join(
            [*second_words[:10], "added", *second_words[10:30], *second_words[32:]]
        ),
        " ".join(second_words[:20]),
        " ".join(second_words[20:]),
        " ".join(rng.sample(second_words, len(second_words))),
    ]
    docs = documents(
        spark, [*make_edge_case_rows(), *enumerate(texts), (1, first_text)]
    )
    benchmark_df = create_dataframe(spark, items, "item_id long, text string")

    flagged_df = decontamination.flag_contaminated(docs, benchmark_df)
    clean_df = decontamination.decontaminate(docs, benchmark_df)

    expected_matches = {0: (True, 1, 0), 1: (True, 1, 0), 2: (True, None, 3)}
    rows = docs.collect()
    assert collect_sorted_rows(flagged_df) == collect_sorted_rows(
        (r[0], *expected_matches.get(r[0], (False, None, None))) for r in rows
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        row for row in rows if row.doc_id not in expected_matches
    )
    assert ("Join" in get_physical_plan(clean_df)) == is_huge


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_selects_closest_item_and_breaks_ties_by_lowest_id(
    spark, configure, block_bytes
):
    configure(decontamination.BENCHMARK_BYTES.key, block_bytes)
    text_a, text_b = (
        " ".join(f"{prefix}{n}" for n in range(12)) for prefix in ("a", "b")
    )
    items = [(1, f"{text_a} more"), (3, text_a), (2, text_a)]
    items += [(None, text_b), (None, text_b.upper()), (0, text_b)]
    benchmark_df = create_dataframe(spark, items, "item_id long, text string")
    docs = documents(spark, [(1, text_a), (2, text_b)])

    flagged_df = decontamination.flag_contaminated(docs, benchmark_df)
    matches_df = (
        decontamination.find_benchmark_matches(docs, benchmark_df)
        .filter("doc_id = 1")
        .drop("digest")
    )

    assert collect_sorted_rows(flagged_df) == [(1, True, 2, 0), (2, True, None, 0)]
    assert collect_sorted_rows(matches_df) == [(1, 1, 1), (1, 2, 0), (1, 3, 0)]
