"""Tests for the toxicity classifier chain. All abusive text is synthetic."""

import random

import numpy as np
import pytest

from civitally.llm import toxicity
from civitally.llm.logistic import Design, fit_logistic, sigmoid
from tests.helpers import create_dataframe, collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TOXIC_WORDS = {0: "IDIOT!", 1: "scum,", 2: "grümpf"}


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(2)
    true_weights = np.array([2.0, -1.0, 0.0, -0.5])
    design = Design(*np.nonzero(rng.random((40_000, 3)) < 0.3), 3, np.ones((40_000, 1)))
    labels = rng.random(40_000) < sigmoid(design.dot(true_weights))

    weights = fit_logistic(design, labels, np.ones(40_000), ridge=0.1)

    assert weights == pytest.approx(true_weights, abs=0.1)


def test_downstream_models_train_on_out_of_fold_probabilities():
    # Each feature marks the positives of a single fold, so it has no predictive value out of fold.
    folds = np.arange(400) % 4
    labels = np.arange(400) < 80
    design = Design(np.arange(80), folds[:80], 4, np.ones((400, 1)))

    chain, out_of_fold_probs = toxicity.fit_chain_weights(
        design, np.column_stack([labels] * 2), folds, 0.1
    )

    assert sigmoid(design.dot(chain[0]))[labels].min() > 0.9
    assert out_of_fold_probs[labels, 0].max() < 0.1
    assert [len(weights) for weights in chain] == [5, 6]


def test_predicts_toxicity_and_category_for_unseen_texts(spark):
    rng = random.Random(12)
    rows = [
        (
            n,
            f"{generate_text(rng, 40)} {TOXIC_WORDS.get(n % 20, '')} {generate_text(rng, 9)}",
        )
        for n in range(1200)
    ]
    labels = [(n, int(n % 20 in TOXIC_WORDS)) for n in range(800)] + [
        (None, 1),
        (900, None),
        (0, 0),
    ]
    docs_df = documents(spark, make_edge_case_rows() + rows)

    chain = toxicity.train_on_binary_labels(
        docs_df, create_dataframe(spark, labels, "doc_id long, toxic int")
    )

    def get_category(doc_id):
        return (
            doc_id % 20
            if doc_id in range(1200) and doc_id % 20 in TOXIC_WORDS
            else None
        )

    scored_rows = toxicity.score_toxicity(docs_df, chain).collect()
    assert len(scored_rows) == docs_df.count()
    for row in scored_rows:
        predicted = [
            name
            for name, probability in row.categories.asDict().items()
            if probability > 0.5
        ]
        category = {0: "insult", 1: "contempt", 2: "other_abuse"}.get(
            get_category(row.doc_id)
        )
        assert (row.toxic, predicted) == (
            (True, [category, "toxic"]) if category else (False, [])
        )
    insult, contempt, _, other_abuse = chain.weights[-1][-4:]
    assert min(insult, contempt, other_abuse) > 1
    non_toxic_rows = [
        row for row in docs_df.collect() if get_category(row.doc_id) is None
    ]
    assert collect_sorted_rows(
        toxicity.drop_toxic(docs_df, chain)
    ) == collect_sorted_rows(non_toxic_rows)


def test_training_sample_is_capped_at_max_examples(spark):
    labels_df = create_dataframe(
        spark, [(n, n % 2) for n in range(50)], "doc_id long, toxic int"
    )
    docs_df = documents(spark, [(n % 50, f"text {n}") for n in range(200)])

    assert (
        toxicity.sample_labelled_examples(
            docs_df, labels_df, ["toxic"], max_examples=7
        ).count()
        == 7
    )
