"""Tests for near-duplicate pairs and connected components against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from civitally.llm import jaccard
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def build_shingle_sets(rows, width):
    tokenized_texts = [split_words(text, lower=True) for _, text in rows]
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_texts
    ]


def brute_force_components(rows, width, threshold_pct):
    """Return each row's shingle count and the row indices in its connected component."""
    shingle_sets = build_shingle_sets(rows, width)
    components = [{row_idx} for row_idx in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for row_idx in (merged := components[i] | components[j]):
                components[row_idx] = merged
    return [
        (len(shingles), component)
        for shingles, component in zip(shingle_sets, components)
    ]


def make_near_duplicate_clusters():
    """Build star clusters with and without a centre, a chain, and pairs around the thresholds."""
    rng, texts = random.Random(3), []
    for size in (25, 60, 150, 400):
        base_words = split_words(generate_text(rng, size))
        texts += [base_words] * (size > 100)
        texts += [
            apply_random_edits(rng, base_words, rng.randint(1, size // 25))
            for _ in range(40)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 5))
    for width, overlap in ((4, 17), (4, 16), (5, 16), (5, 15)):
        words = split_words(generate_text(rng, 19 + width))
        texts += [words, words[: overlap + width - 1]]
    rng.shuffle(texts)
    return [
        *make_edge_case_rows(),
        *enumerate(map(" ".join, texts)),
        (None, " ".join(texts[0])),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "is_huge"), [(4, 85, True), (1, 60, False)]
)
def test_components_match_brute_force(spark, request, width, percent, is_huge):
    if is_huge:
        request.getfixturevalue("small_limits")
    rows = make_near_duplicate_clusters()

    components_df = jaccard.cluster_similar_documents(
        documents(spark, rows), width, percent / 100
    )

    assert collect_sorted_rows(components_df) == collect_sorted_rows(
        (
            doc_id,
            num_shingles,
            min({rows[i][0] for i in component} - {None}, default=None),
            len(component),
        )
        for (doc_id, _), (num_shingles, component) in zip(
            rows, brute_force_components(rows, width, percent)
        )
    )


def make_shared_prefix_pair():
    """Build rows where two equal-sized sets share a prefix: only their commonest shingle differs."""
    body = generate_text(random.Random(5), 80)
    suffixes = ["and that is all", "and that is it"]
    texts = [f"{body} {suffix}" for suffix in suffixes] + suffixes * 3
    return list(enumerate(texts, 1000))


@pytest.mark.parametrize("is_huge", [False, True])
def test_similar_pairs_and_link_counts_match_brute_force(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("small_limits")
    rows = make_near_duplicate_clusters() + make_shared_prefix_pair()

    result = jaccard.find_similar_pairs(documents(spark, rows), 4, 0.85)

    def score_match(left, right):
        overlap = len(left & right)
        union = len(left | right)
        return overlap / union if overlap and 100 * overlap >= 85 * union else None

    shingle_sets = list(map(frozenset, build_shingle_sets(rows, 4)))
    ids_by_set = {
        shingles: [
            row[0] for row, other in zip(rows, shingle_sets) if shingles == other
        ]
        for shingles in shingle_sets
    }
    vertices = {
        shingles: (min(set(doc_ids) - {None}, default=None), len(doc_ids))
        for shingles, doc_ids in ids_by_set.items()
    }
    expected = Counter(
        (frozenset([vertices[left], vertices[right]]), similarity)
        for left, right in combinations(vertices, 2)
        if (similarity := score_match(left, right))
    )
    pairs = result.pairs.collect()
    assert expected == Counter(
        (
            frozenset([(p.doc_id, p.copies), (p.other_doc_id, p.other_copies)]),
            p.similarity,
        )
        for p in pairs
    )
    assert collect_sorted_rows(
        result.documents.select("doc_id", "n_links")
    ) == collect_sorted_rows(
        (
            row[0],
            sum(bool(score_match(shingles, other)) for other in shingle_sets)
            - bool(shingles),
        )
        for row, shingles in zip(rows, shingle_sets)
    )
    docs_per_set = Counter(row.set_id for row in result.documents.collect())
    assert all(docs_per_set[p.set_id] == p.copies for p in pairs)
    assert all(docs_per_set[p.other_set_id] == p.other_copies for p in pairs)


def test_empty_input_has_no_similar_pairs(spark):
    assert [df.count() for df in jaccard.find_similar_pairs(documents(spark, []))] == [
        0,
        0,
    ]


def test_deduplication_keeps_lowest_id_per_component_and_preserves_columns(spark):
    rows = make_near_duplicate_clusters()
    docs = documents(spark, rows)

    deduplicated_df = jaccard.drop_near_duplicates(docs)

    expected_indices = {
        min(component, key=lambda i: (rows[i][0] is None, rows[i][0] or 0, i))
        for _, component in brute_force_components(rows, 5, 80)
    }
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        row for i, row in enumerate(docs.collect()) if i in expected_indices
    )


def test_large_cluster_verifies_few_candidate_pairs_per_document(spark, monkeypatch):
    rng = random.Random(4)
    original_verify = jaccard._verified
    pair_counts = []
    base_words = split_words(generate_text(rng, 120))
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randrange(4)))
        for _ in range(1500)
    ]

    def count_and_verify(sets, threshold, pairs):
        pair_counts.append(pairs.count())
        return original_verify(sets, threshold, pairs)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    components_df = jaccard.cluster_similar_documents(
        documents(spark, enumerate(texts))
    )

    assert components_df.groupBy().max("component_size").first()[0] > 1000
    assert sum(pair_counts) < 4 * len(texts)
