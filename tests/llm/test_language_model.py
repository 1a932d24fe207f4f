"""Tests for the deleted interpolation language model against a Counter-based reference."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from civitally.llm.language_model import fit_weights, score_documents
from tests.llm.corpus import VOCABULARY, documents, make_edge_case_rows, split_words

START, END = 0, 1


def ngrams(text, order):
    tokens = [*[START] * (order - 1), *split_words(text, lower=True), END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.grams = Counter(
            g[n:] for t in texts for g in ngrams(t, order) for n in range(order)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.grams.elements())

    def event(self, ngram, vocab_size):
        """Return an n-gram's bucket and probability estimates, from uniform to highest order."""
        suffixes = [ngram[-length:] for length in range(1, len(ngram) + 1)]
        context_counts = [
            self.contexts[suffix[:-1]]
            for suffix in suffixes
            if self.contexts[suffix[:-1]]
        ]
        estimates = [
            self.grams[suffix] / (self.contexts[suffix[:-1]] or 1)
            for suffix in suffixes
        ]
        return 64 * len(context_counts) + context_counts[-1].bit_length(), [
            1 / (vocab_size + 1),
            *estimates,
        ]


def generate_markov_text(rng):
    """Generate text from a Markov chain in which each word has two possible successors."""
    word_ids = [rng.randrange(len(VOCABULARY))]
    for _ in range(rng.randrange(80)):
        word_ids.append((word_ids[-1] * 11 + rng.randrange(2)) % len(VOCABULARY))
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, small_limits, order
):
    rng = random.Random(7)
    rows = make_edge_case_rows() + [(i, generate_markov_text(rng)) for i in range(300)]
    held_out_mask = [doc_id is not None and doc_id % 5 == 0 for doc_id, _ in rows]
    train_texts = [
        text or ""
        for (_, text), is_held_out in zip(rows, held_out_mask)
        if not is_held_out
    ]
    validation_texts = [
        text for text in train_texts if zlib.crc32(text.encode()) % 10 == 0
    ]
    full_model = ReferenceNgramModel(train_texts, order)
    retained_model = ReferenceNgramModel(
        [text for text in train_texts if text not in validation_texts], order
    )
    total_tokens = full_model.contexts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in full_model.grams)
    events = [
        retained_model.event(ngram, vocab_size)
        for text in validation_texts
        for ngram in ngrams(text, order)
    ]
    buckets, estimates = map(np.array, zip(*events))
    weights = fit_weights(buckets, np.ones(len(events)), estimates)

    def build_expected_row(doc_id, text, is_held_out):
        doc_ngrams = ngrams(text, order)
        unigram_counts = [full_model.grams[ngram[-1:]] for ngram in doc_ngrams]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        doc_events = (full_model.event(ngram, vocab_size) for ngram in doc_ngrams)
        score = sum(
            math.log10(weights[bucket] @ estimates) for bucket, estimates in doc_events
        )
        return (
            doc_id,
            is_held_out,
            len(doc_ngrams),
            sum(map(bool, unigram_counts)),
            total_tokens,
            base_score,
            score,
        )

    actual = score_documents(
        documents(spark, rows), col("doc_id") % 5 == 0, order
    ).collect()

    expected = [
        build_expected_row(*row, is_held_out)
        for row, is_held_out in zip(rows, held_out_mask)
    ]
    sorted_results = (
        sorted(result, key=lambda row: repr(row[:5])) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row.base_score == pytest.approx(expected_row[5], rel=1e-10)
        assert actual_row.score == pytest.approx(expected_row[6], rel=0.03)
    held_out_rows = [row for row in actual if row.held_out and row.doc_id >= 0]
    assert sum(row.score for row in held_out_rows) > 0.3 * sum(
        row.base_score for row in held_out_rows
    )


def test_expectation_maximisation_recovers_bucket_weights():
    rng = np.random.default_rng(0)
    models = rng.dirichlet(np.full(40, 0.2), 3).T
    true_weights = {130: [0.1, 0.6, 0.3], 140: [0.05, 0.15, 0.8]}
    token_counts = np.concatenate(
        [1e6 * models @ mixture for mixture in true_weights.values()]
    )

    weights = fit_weights(
        np.repeat([130, 140], 40), token_counts, np.vstack([models, models])
    )

    for bucket, fitted_bucket in ((130, 130), (140, 140), (131, 130), (150, 140)):
        assert weights[bucket] == pytest.approx(true_weights[fitted_bucket], abs=0.002)
    assert weights.sum(axis=1) == pytest.approx(1) and not weights[:128, 2].any()


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(True), order=1
    )

    assert sorted(scored_df.collect()) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
