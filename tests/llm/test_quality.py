"""Tests for the rule cascade and the quality classifier."""

import random
from collections import Counter

import numpy as np
import pytest

from civitally.llm.arrays import matrix_to_list_array
from civitally.llm.quality_model import (
    FourierFeatures,
    fit_isotonic_curve,
    score_quality,
)
from civitally.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    evaluate_documents,
    filter_by_rules,
    order_rules,
    plan_cascade,
)
from tests.helpers import create_dataframe, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: (text[:60] + "\n") * 12,
)


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[n:] for n in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_mixed_quality_rows(num_rows):
    """Generate (id, text) rows, corrupting the text when the id is divisible by three."""
    rng = random.Random(10)
    texts = [generate_text(rng, rng.randrange(30, 200)) for _ in range(num_rows)]
    return [
        (n, text if n % 3 else rng.choice(TEXT_CORRUPTIONS)(text))
        for n, text in enumerate(texts)
    ]


def test_counts_match_reference_and_low_quality_texts_are_dropped(spark):
    rows = [
        *make_edge_case_rows(),
        *make_mixed_quality_rows(90),
        (-11, "a\n \na\r\na\n\n \na"),
    ]
    docs = documents(spark, rows)

    evaluated_df = evaluate_documents(docs, report=COUNT_COLUMNS)

    def should_pass(doc_id, text, *_):
        return bool(text) if doc_id in (None, -10) else doc_id > 0 and doc_id % 3 > 0

    expected = [
        (row[0], *compute_reference_counts(row[1]), should_pass(*row)) for row in rows
    ]
    assert collect_sorted_rows(evaluated_df.drop("rejected_by")) == collect_sorted_rows(
        expected
    )
    filtered_df = filter_by_rules(docs, DEFAULT_RULES[::-1])
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        row for row in docs.collect() if should_pass(*row)
    )


def test_selectivity_excludes_rows_rejected_by_earlier_rules():
    rules = [Rule(name, bool) for name in ("broad", "narrow", "twin", "cheap_idle")]

    plan = order_rules(rules, [1, 2, 1.1, 0.1], Counter({0b101: 50, 0b010: 10, 0: 40}))

    actual = [(step.rule.name, step.selectivity) for step in plan]
    assert actual == [("broad", 0.5), ("narrow", 0.2), ("cheap_idle", 0), ("twin", 0)]


def test_cascade_runs_cheaper_rule_first_and_short_circuits(spark):
    def cheap_predicate(text):
        text.was_rejected = text.data == b"junk"
        return text.was_rejected

    def costly_predicate(text):
        assert not getattr(text, "was_rejected", False)
        return sum(range(100_000)) and text.data == b"junk"

    docs = documents(spark, enumerate(["junk", "fine"] * 20))
    rules = [Rule("costly", costly_predicate), Rule("cheap", cheap_predicate)]

    first_step, second_step = plan_cascade(docs, rules)

    assert (first_step.rule.name, first_step.selectivity) == (
        "cheap",
        0.5,
    ) and first_step.cost < second_step.cost
    rejection_counts = Counter(
        row.rejected_by for row in evaluate_documents(docs, rules).collect()
    )
    assert rejection_counts == {"cheap": 20, None: 20}


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 5))

    features = FourierFeatures.draw(np.zeros(5), np.ones(5), 20_000, 2.0).of(
        matrix_to_list_array(points)
    )

    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_violators_by_weight():
    scores, means = fit_isotonic_curve(
        *np.array([[0, 1, 2, 3], [0, 0.8, 0.4, 1], [1, 1, 3, 2]])
    )

    assert (scores, means) == (pytest.approx([0, 1.75, 3]), pytest.approx([0, 0.5, 1]))


def test_scores_of_unlabelled_texts_are_accurate_and_calibrated(spark):
    rng = random.Random(11)
    rows = [*make_edge_case_rows(), *make_mixed_quality_rows(1500)]
    noisy_labels = [(n, int((n % 3 > 0) == (rng.random() < 0.9))) for n in range(1000)]
    labels_df = create_dataframe(
        spark,
        [*noisy_labels, *noisy_labels[:9], (None, 1), (1001, None)],
        "doc_id long, quality int",
    )

    scored_rows = score_quality(documents(spark, rows), labels_df).collect()

    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    ids, scores = np.array(
        [row for row in scored_rows if 1000 <= (row.doc_id or 0) < 1500]
    ).T
    assert np.mean((scores > 0.5) == (ids % 3 > 0)) > 0.97
    assert scores[ids % 3 > 0].mean() == pytest.approx(0.9, abs=0.04)
    assert scores[ids % 3 == 0].mean() == pytest.approx(0.1, abs=0.05)
