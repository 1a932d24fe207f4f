"""Toxicity scoring with a classifier chain (Read et al.): one logistic model per category.

Each model uses binary word and stem features, plus the predicted probabilities of all earlier
categories. Training uses out-of-fold probabilities, so later models learn how reliable those
predictions are on unseen texts.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    xxhash64,
)

from civitally.llm.arrays import to_list_array, list_array_to_matrix
from civitally.llm.batches import select_id_and_text, apply_text_udf
from civitally.llm.blocks import materialize_wide_rows
from civitally.llm.logistic import Design, fit_logistic, sigmoid
from civitally.llm.words import (
    ALPHANUMERIC,
    TokenizedBatch,
    deduplicate_keys_per_text,
    fold_case,
)
from civitally.storage.scratch import scratch_scope

# Common English keywords used to assign abuse categories to texts already labelled as toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("destroy", "hurt", "kill", "murder", "shoot", "stab", "strangle"),
}
OTHER_ABUSE, TOXIC = "other_abuse", "toxic"

_STEM_CHARACTERS = 5
# Minimum odds ratio of a feature over the base rate. Weaker features reflect language or topic.
_MIN_LIFT = 4
_SCREEN_BITS = 20


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word and stem hashes, and each text's offset into it."""
    words = TokenizedBatch(fold_case(texts), ALPHANUMERIC)
    hash_pairs = np.column_stack([words.hashes, words.stem_hashes(_STEM_CHARACTERS)])
    return hash_pairs.ravel().view(np.int64), 2 * words.offsets


def _build_design_matrix(
    vocabulary: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> Design:
    """Build a binary document-term matrix with an intercept. ``vocabulary`` must be sorted."""
    hash_mask = (1 << _SCREEN_BITS) - 1
    prefilter = np.zeros(hash_mask + 1, bool)
    prefilter[vocabulary & hash_mask] = True
    candidate_indices = np.flatnonzero(prefilter[features & hash_mask])
    columns = np.searchsorted(vocabulary[:-1], features[candidate_indices])
    in_vocabulary = vocabulary[columns] == features[candidate_indices]
    rows = np.searchsorted(offsets, candidate_indices[in_vocabulary], "right") - 1
    coords = np.unique(rows << 32 | columns[in_vocabulary])
    return Design(
        coords >> 32,
        coords & 0xFFFFFFFF,
        len(vocabulary),
        np.ones((len(offsets) - 1, 1)),
    )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: ordered categories, feature vocabulary and per-category weights."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: tuple[np.ndarray, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the probability of each category for each text."""
        design = _build_design_matrix(self.vocabulary, *_extract_features(texts))
        for weights in self.weights:
            design = design.with_dense(sigmoid(design.dot(weights)))
        return pa.StructArray.from_arrays(
            list(design.dense.T[1:]), list(self.categories)
        )

    def probabilities(self) -> Column:
        """Apply ``predict`` to the ``text`` column and return a struct column."""
        return apply_text_udf(
            self.predict, ", ".join(f"`{name}` double" for name in self.categories)
        )


def sample_labelled_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_cols: Sequence[str],
    max_examples: int = 50_000,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash; return ``text`` and 0/1 ``label_cols``.

    Duplicate ids are resolved to the maximum label and a single text. Null ids, and ids missing a
    label in any of the columns, are dropped.
    """
    max_labels = [
        (F.max(col(name).cast("int")) > 0).cast("int").alias(name)
        for name in label_cols
    ]
    sample_df = (
        labels_df.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(*max_labels)
        .dropna()
    )
    sample_df = sample_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples_df = select_id_and_text(docs_df).join(broadcast(sample_df), "doc_id")
    return (
        examples_df.groupBy("doc_id", *label_cols)
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def with_categories(
    examples_df: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> DataFrame:
    """Derive category labels from the binary ``toxic`` label, for corpora without finer labels.

    A toxic example gets every category with a matching keyword, or ``other_abuse`` if none match.
    A keyword match alone never makes an example toxic.
    """

    def label_if_toxic(condition: Column) -> Column:
        return ((col(TOXIC) == 1) & condition).cast("int")

    def contains_any(words: Sequence[str]) -> Column:
        return col("text").rlike(rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b")

    labelled_df = examples_df.withColumns(
        {name: label_if_toxic(contains_any(words)) for name, words in keywords.items()}
    )
    return labelled_df.withColumn(
        OTHER_ABUSE, label_if_toxic(sum(map(col, keywords), lit(0)) == 0)
    )


def _log_likelihood_ratio(
    doc_counts: np.ndarray, positives: np.ndarray, base_rates: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood ratio of each feature's positive rate against the base rate.

    Features with an odds ratio below ``_MIN_LIFT`` score zero.
    """
    base_rates = np.clip(base_rates, 1e-9, 1 - 1e-9)
    rates = np.clip(positives / np.maximum(doc_counts, 1), 1e-9, 1 - 1e-9)
    llr = positives * np.log(rates / base_rates) + (doc_counts - positives) * np.log(
        (1 - rates) / (1 - base_rates)
    )
    return np.where(
        rates * (1 - base_rates) >= _MIN_LIFT * base_rates * (1 - rates), llr, 0.0
    )


def _select_candidate_features(
    examples_df: DataFrame, n_examples: int, base_rates: np.ndarray, max_features: int
) -> np.ndarray:
    """Return the top features across categories, sorted by hash. Each fit selects a subset."""

    @arrow_udf("double")
    def compute_max_llr(doc_counts: pa.Array, positives: pa.Array) -> pa.Array:
        matrix = list_array_to_matrix(positives, len(base_rates))
        return pa.array(
            _log_likelihood_ratio(
                doc_counts.to_numpy()[:, None], matrix, base_rates
            ).max(axis=1)
        )

    positives = array(
        *(F.sum(col("labels")[index]) for index in range(len(base_rates)))
    )
    counts = examples_df.select(explode("features").alias("feature"), "labels").groupBy(
        "feature"
    )
    counts = counts.agg(count("*").alias("texts"), positives.alias("positives"))
    scored_df = counts.filter(array_max("positives") > 1).select(
        "feature", compute_max_llr("texts", "positives").alias("evidence")
    )
    top_features = (
        scored_df.orderBy(desc("evidence"), "feature").limit(max_features).toArrow()
    )
    return np.sort(
        top_features["feature"].to_numpy()[
            top_features["evidence"].to_numpy() > math.log1p(n_examples) / 2
        ]
    )


def _fit_category(
    design: Design, labels: np.ndarray, train_mask: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Select features by Bayesian information criterion and fit, using the ``train_mask`` rows."""
    train_mask = train_mask.astype(np.float64)
    if not (labels * train_mask).any():
        # No positive examples: use an intercept-only model whose probability never exceeds 0.5.
        weights = np.zeros(design.width + design.dense.shape[1])
        weights[design.width] = -math.log(2 + train_mask.sum())
        return weights
    doc_counts = design.column_sums(train_mask)
    positives = design.column_sums(labels * train_mask)
    llr = _log_likelihood_ratio(
        doc_counts, positives, np.average(labels, weights=train_mask)
    )
    return fit_logistic(
        design.with_only(llr > math.log(train_mask.sum())),
        labels,
        train_mask,
        l2_penalty,
    )


def fit_chain_weights(
    design: Design, labels: np.ndarray, fold_ids: np.ndarray, l2_penalty: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Fit each column of ``labels`` in order; return the weights and out-of-fold probabilities."""
    chain_weights = []
    for targets in labels.T:
        oof_probs = np.zeros(len(targets))
        for fold in np.unique(fold_ids):
            weights = _fit_category(design, targets, fold_ids != fold, l2_penalty)
            oof_probs[fold_ids == fold] = sigmoid(design.dot(weights))[fold_ids == fold]
        chain_weights.append(
            _fit_category(design, targets, np.ones(len(targets), bool), l2_penalty)
        )
        design = design.with_dense(oof_probs)
    return chain_weights, design.dense[:, 1:]


def train_chain(
    examples_df: DataFrame,
    categories: Sequence[str],
    n_folds: int = 4,
    max_features: int = 4096,
    l2_penalty: float = 0.1,
) -> ClassifierChain:
    """Train a chain on a bounded set of examples, such as from ``sample_labelled_examples``.

    The top ``max_features`` features are selected in Spark, and only those are collected to the
    driver for fitting. Identical texts are assigned to the same fold. A category with no positive
    examples gets a low probability for every text.
    """

    def extract_distinct_features(texts: pa.Array) -> pa.Array:
        return to_list_array(*deduplicate_keys_per_text(*_extract_features(texts)))

    with scratch_scope():
        examples_df = materialize_wide_rows(
            examples_df.select(
                xxhash64("text").alias("key"),
                array(*categories).cast("array<int>").alias("labels"),
                apply_text_udf(extract_distinct_features, "array<long>").alias(
                    "features"
                ),
            )
        )
        label_means = array(
            *(avg(col("labels")[index]) for index in range(len(categories)))
        )
        n_examples, base_rates = examples_df.agg(count("*"), label_means).first()
        vocabulary = _select_candidate_features(
            examples_df, n_examples, np.array(base_rates, np.float64), max_features
        )

        @arrow_udf("array<int>")
        def to_column_indices(features: pa.Array) -> pa.Array:
            offsets = features.offsets.to_numpy()
            design = _build_design_matrix(
                vocabulary, features.flatten().to_numpy(), offsets - offsets[0]
            )
            offsets = np.searchsorted(design.rows, np.arange(len(features) + 1))
            return to_list_array(design.columns.astype(np.int32), offsets)

        table = examples_df.select(
            "key", "labels", to_column_indices("features").alias("columns")
        ).toArrow()

    keys, labels, columns = (
        column.combine_chunks() for column in table.sort_by("key").columns
    )
    rows = np.repeat(np.arange(n_examples), columns.value_lengths())
    design = Design(
        rows, columns.flatten().to_numpy(), len(vocabulary), np.ones((n_examples, 1))
    )
    labels = list_array_to_matrix(labels, len(categories))
    weights, _ = fit_chain_weights(
        design, labels, keys.to_numpy() % n_folds, l2_penalty
    )
    return ClassifierChain(tuple(categories), vocabulary, tuple(weights))


def train_on_binary_labels(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 50_000
) -> ClassifierChain:
    """Train a chain for the keyword categories, ``other_abuse`` and ``toxic``.

    Uses only the ``toxic`` column of ``labels_df``, and at most ``max_examples`` labelled documents.
    """
    examples_df = with_categories(
        sample_labelled_examples(docs_df, labels_df, [TOXIC], max_examples)
    )
    return train_chain(examples_df, [*CATEGORY_KEYWORDS, OTHER_ABUSE, TOXIC])


def score_toxicity(
    docs_df: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``toxic`` and a ``categories`` struct for each input row.

    The score is the probability of the chain's last category, and ``toxic`` is true when it is at
    least ``threshold``. Null and empty texts score the same as texts with no vocabulary features.
    """
    score = col("categories")[chain.categories[-1]]
    scored_df = docs_df.select(
        col("doc_id").cast("long"), chain.probabilities().alias("categories")
    )
    return scored_df.select(
        "doc_id", score.alias("score"), (score >= threshold).alias(TOXIC), "categories"
    )


def drop_toxic(
    docs_df: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag as toxic, keeping all columns."""
    return docs_df.filter(chain.probabilities()[chain.categories[-1]] < threshold)
