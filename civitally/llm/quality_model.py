"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht) turn the Gaussian kernel into a linear problem of fixed
size. Each partition accumulates partial sums of the normal equations, so training uses all labelled
rows and only the sums leave the executors. Sums are kept per fold, which yields out-of-fold scores
at no extra cost; isotonic regression on those maps scores to probabilities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from civitally.llm.arrays import list_array_to_matrix, matrix_to_list_array
from civitally.llm.batches import apply_text_udf
from civitally.llm.measures import TextMetrics
from civitally.operators.joins import join_lookup
from civitally.storage.scratch import materialize, scratch_scope

STATISTICS = {
    "log_words": lambda text: math.log1p(text.n_words),
    "log_words_per_line": lambda text: math.log1p(
        text.n_words / (len(text.lines) or 1)
    ),
    "log_word_length": lambda text: math.log1p(text.word_chars / (text.n_words or 1)),
    "short_words": lambda text: text.n_short_words / (text.n_words or 1),
    "distinct_words": lambda text: len(set(text.words)) / (text.n_words or 1),
    "letterless_words": lambda text: text.n_letterless_words / (text.n_words or 1),
    "repeated_words": lambda text: text.n_repeat_words / (text.n_words or 1),
    "repeated_lines": lambda text: text.n_dup_lines / (len(text.lines) or 1),
    "symbols": lambda text: text.n_symbols / (text.word_chars or 1),
    "capitals": lambda text: text.n_capitals / (text.word_chars or 1),
    "digits": lambda text: text.n_digits / (text.word_chars or 1),
    "stops": lambda text: text.count(b".,;:") / (text.word_chars or 1),
    "outcries": lambda text: text.count(b"!?") / (text.word_chars or 1),
}

_FOLDS = 4
_ROWS_PER_TASK = 25_000
# Clip standardised statistics so that outliers stay within the kernel's effective range.
_MAX_Z_SCORE = 5
# Scores are rounded to this many bins per unit to bound the size of the calibration input.
_SCORE_BINS = 500


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose dot products approximate a Gaussian kernel on standardised statistics."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        means: np.ndarray,
        deviations: np.ndarray,
        n_features: int,
        bandwidth: float,
    ) -> "FourierFeatures":
        """Sample about ``n_features`` features for the kernel ``exp(-distance^2 / (2 * bandwidth^2))``."""
        frequencies = np.random.default_rng(0).normal(
            0, 1 / bandwidth, (len(means), n_features // 2)
        )
        return cls(means, np.where(deviations > 1e-9, deviations, 1.0), frequencies)

    @property
    def width(self) -> int:
        """The number of features, including the trailing intercept term."""
        return 2 * self.frequencies.shape[1] + 1

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Return the feature matrix, with one row per list of statistics."""
        z_scores = (
            list_array_to_matrix(statistics, len(self.means)) - self.means
        ) / self.deviations
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, statistics: Column | str = "statistics") -> Column:
        """Predict the probability of label 1 from a ``document_statistics`` column."""

        @arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(self.features.of(batch) @ self.weights, *self.curve)
            )

        return predict_probability(statistics)


def document_statistics() -> Column:
    """Compute ``STATISTICS`` for the ``text`` column as an array; all zeros for null or empty text."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        rows = [
            [stat_fn(text) for stat_fn in STATISTICS.values()]
            for text in TextMetrics.of_texts(texts)
        ]
        return matrix_to_list_array(np.array(rows, np.float64))

    return apply_text_udf(compute_statistics, "array<double>").alias("statistics")


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.05,
) -> QualityModel:
    """Fit a model on all rows, using the ``statistics`` column and a ``label`` between 0 and 1.

    If the input is empty, the model always predicts 0.5.
    """
    with scratch_scope():
        # Rows with identical statistics share a fold, so duplicates cannot leak across folds.
        fold = pmod(xxhash64("statistics"), lit(_FOLDS)).alias("fold")
        examples = materialize(
            examples.select("statistics", col("label").cast("double"), fold)
        )
        columns = [col("statistics")[index] for index in range(len(STATISTICS))]
        row_count, *moments = examples.agg(
            count("*"), array(*map(avg, columns)), array(*map(stddev_pop, columns))
        ).first()
        means, deviations = np.nan_to_num(np.array(moments, np.float64))
        features = FourierFeatures.draw(means, deviations, n_features, bandwidth)
        if not row_count:
            return QualityModel(
                features, np.zeros(features.width), (np.zeros(1), np.full(1, 0.5))
            )

        examples = examples.repartition(math.ceil(row_count / _ROWS_PER_TASK))
        per_fold = _normal_equations(examples, features)
        total = per_fold.sum(axis=0)
        out_of_fold_weights = np.array(
            [_solve_ridge(total - fold_sums, l2_penalty) for fold_sums in per_fold]
        )
        curve = _calibrate(examples, features, out_of_fold_weights)
        return QualityModel(features, _solve_ridge(total, l2_penalty), curve)


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute ``X.T @ X`` for each fold, with ``X.T @ y`` appended as the last column."""
    shape = (_FOLDS, features.width, features.width + 1)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack(
                [features.of(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(accumulate, "cell long, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.sort_by("cell")["value"].to_numpy().reshape(shape)


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    @arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (features.of(statistics) * out_of_fold_weights[folds.to_numpy()]).sum(
            axis=1
        )
        return pa.array(np.rint(scores.clip(-1, 2) * _SCORE_BINS) / _SCORE_BINS)

    bins = examples.groupBy(score_out_of_fold("statistics", "fold")).agg(
        avg("label"), count("*")
    )
    return fit_isotonic_curve(*np.array(sorted(bins.collect())).T)


def fit_isotonic_curve(
    scores: np.ndarray, mean_labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    Takes ascending scores with their mean labels and row counts. Returns the mean score and mean
    label of each pool, both in ascending order.
    """
    pools = []
    for pool in np.column_stack([scores * counts, mean_labels * counts, counts]):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.array(pools).T
    return score_sums / sizes, (label_sums / sizes).clip(0, 1)


def score_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Train on the 0/1 column ``label_col`` of ``labels`` and return ``doc_id`` and ``score`` per row.

    The score depends only on the text and is between 0 and 1, even for empty texts. Training
    ignores null labels and ids, and averages multiple labels for the same id.
    """
    doc_stats = materialize(
        docs.select(col("doc_id").cast("long"), document_statistics())
    )
    mean_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    mean_labels = mean_labels.agg(
        avg(col(label_col).cast("double")).alias("label")
    ).filter("label IS NOT NULL")
    model = fit_quality_model(join_lookup(doc_stats, mean_labels, ["doc_id"]))
    return doc_stats.select("doc_id", model.score().alias("score"))
