"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood
estimates of each order. The weights depend on the context bucket, defined by the length of the
longest context seen in training and the log2 of its count. They are fitted by
expectation-maximisation on the "deleted" split: a subset of the training documents that is
excluded from the counts only while fitting the weights.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, lit, when

from civitally.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    combine,
    lengths_to_offsets,
    run_totals,
)
from civitally.llm.batches import select_id_and_text, to_valid_text
from civitally.llm.blocks import (
    Block,
    count_keys,
    join_to_blocks,
    map_blocks,
    materialize_wide_rows,
    materialize_blocks,
)
from civitally.llm.words import TokenizedBatch
from civitally.storage.scratch import scratch_folder, scratch_scope

_RETAINED = "retained"
_DELETED = "deleted"
_HELD_OUT = "held_out"
_START, _END = np.uint64(1), np.uint64(2)
_COUNT_LEVELS = 64
# Tokens in the deleted split are pooled by the ratios between their estimates. A log2 range of
# _OCTAVES is quantised so that each bucket has at most about _POOLS pools per estimate.
_OCTAVES, _POOLS = 16, 4096
_EM_STEPS, _EM_TOLERANCE = 500, 1e-5
_SIZES_SCHEMA = "part string, documents long, tokens long"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class _Tokens:
    """Hashes of the lowercased words in a batch of texts, with an end token after each text."""

    def __init__(self, texts: pa.Array):
        words = TokenizedBatch(pc.ascii_lower(texts))
        self.hashes = np.insert(words.hashes, words.offsets[1:], _END)
        self.offsets = lengths_to_offsets(words.counts + 1)

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        keys = self.hashes
        for _ in range(length - 1):
            keys = combine(self.previous(keys, _START), self.hashes)
        return keys


def _ngrams(length: int, texts: pa.Array) -> np.ndarray:
    return _Tokens(texts).ngrams(length)


@dataclass(frozen=True)
class _TrainingCounts:
    """Size statistics for a training set, and the prefix of its n-gram count columns."""

    column: str
    order: int
    documents: int
    tokens: int
    vocabulary: int

    def estimates(self, block: Block, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and probability estimates, from uniform to highest order."""
        estimates = np.empty((self.order + 1, len(tokens.hashes)))
        estimates[0] = 1 / (self.vocabulary + 1)
        buckets = np.zeros(len(tokens.hashes), np.int64)
        context_counts = np.full(len(tokens.hashes), self.tokens)
        for length in range(1, self.order + 1):
            counts = block.totals(tokens.ngrams(length), f"{self.column}_{length}")
            estimates[length] = counts / np.maximum(context_counts, 1)
            buckets = np.where(
                context_counts,
                length * _COUNT_LEVELS + np.frexp(context_counts)[1],
                buckets,
            )
            # Every non-final n-gram is followed by a token, so its count is also its context count.
            context_counts = tokens.previous(counts, self.documents)
        return buckets, estimates


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    delete_one_in: int = 10,
) -> DataFrame:
    """Train on the documents where ``held_out`` is not true, then score every document.

    Tokens are the ASCII-lowercased words plus an end token, so an empty text has one token.
    Every n-gram in every training row is counted by its 64-bit hash. The weights are fitted on
    texts whose CRC-32 is divisible by ``delete_one_in``, which keeps duplicates in the same split.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two base-10 log probabilities: ``base_score`` from an add-one unigram
    model, and ``score``. With no training rows, every token is unknown and all scores are 0.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be between 1 and 6")
    split = (
        when(lit(False) if held_out is None else held_out, _HELD_OUT)
        .when(crc32(to_valid_text()) % delete_one_in == 0, _DELETED)
        .otherwise(_RETAINED)
    )
    output_dir = scratch_folder(docs.sparkSession)
    with scratch_scope():
        blocks = materialize_blocks(
            select_id_and_text(docs, split.alias("part")), by="part"
        )
        blocks_with_counts, vocab_size = _with_ngram_counts(blocks, order)
        split_sizes = map_blocks(
            blocks.filter(col("part") != _HELD_OUT), _size, _SIZES_SCHEMA
        )
        split_sizes = split_sizes.groupBy("part").sum("documents", "tokens").collect()

        def get_training_counts(column: str, *splits: str) -> _TrainingCounts:
            n_documents = sum(row[1] for row in split_sizes if row.part in splits)
            n_tokens = sum(row[2] for row in split_sizes if row.part in splits)
            return _TrainingCounts(column, order, n_documents, n_tokens, vocab_size)

        deleted_blocks = blocks_with_counts.filter(col("part") == _DELETED)
        weights = _learn_weights(
            deleted_blocks, get_training_counts("other_totals", _RETAINED)
        )
        score_block = partial(
            _score_block, get_training_counts("totals", _RETAINED, _DELETED), weights
        )
        return materialize_wide_rows(
            map_blocks(blocks_with_counts, score_block, _SCORES_SCHEMA), output_dir
        )


def _with_ngram_counts(blocks: DataFrame, order: int) -> tuple[DataFrame, int]:
    """Return the blocks joined with their n-gram counts of every order, and the vocabulary size."""
    blocks_with_counts, vocab_size = blocks, 0
    # Process one order at a time so that only one order's shuffle data is on disk.
    for length in range(order, 0, -1):
        bytes_per_key = 40 if length == 1 else 7
        totals = count_keys(
            blocks, partial(_ngrams, length), bytes_per_key, _HELD_OUT, _DELETED
        )
        count_columns = [
            col(name).alias(f"{name}_{length}") for name in ("totals", "other_totals")
        ]
        blocks_with_counts = join_to_blocks(
            blocks_with_counts, totals.select("block", *count_columns)
        )
        if length == 1:
            vocab_size = totals.agg(F.sum("distinct_keys")).first()[0] or 0
    return blocks_with_counts, vocab_size


def _size(block: Block) -> pa.RecordBatch:
    n_documents = len(block.rows)
    n_tokens = len(TokenizedBatch(block.rows["text"])) + n_documents
    return pa.record_batch(
        {
            "part": block.rows["part"][:1],
            "documents": [n_documents],
            "tokens": [n_tokens],
        }
    )


def _learn_weights(deleted_blocks: DataFrame, retained: _TrainingCounts) -> np.ndarray:
    """Aggregate the deleted split's tokens into a bounded-size table and fit the weights to it."""
    n_estimates = retained.order + 1
    schema = "bucket long, pool long, tokens long, sums array<double>"
    sums = array(*(F.sum(col("sums")[index]) for index in range(n_estimates)))
    pools = map_blocks(deleted_blocks, partial(_pool_tokens, retained), schema).groupBy(
        "bucket", "pool"
    )
    pools = materialize_wide_rows(
        pools.agg(F.sum("tokens").alias("tokens"), sums.alias("sums"))
    )
    table = pools.toArrow().sort_by("pool")
    estimates = list_array_to_matrix(table["sums"].combine_chunks(), n_estimates)
    return fit_weights(
        table["bucket"].to_numpy(), table["tokens"].to_numpy(), estimates
    )


def _pool_tokens(retained: _TrainingCounts, block: Block) -> pa.RecordBatch:
    buckets, estimates = retained.estimates(block, _Tokens(block.rows["text"]))
    ratios = estimates / estimates.max(axis=0)
    n_levels = round(_POOLS ** (1 / retained.order))
    neg_log_ratios = -np.log2(np.maximum(ratios, 2.0**-_OCTAVES))
    pool_keys = buckets
    for level in np.minimum(
        neg_log_ratios * (n_levels / _OCTAVES), n_levels - 1
    ).astype(np.int64):
        pool_keys = pool_keys * n_levels + level
    pools, first_indices, pool_indices = np.unique(
        pool_keys, return_index=True, return_inverse=True
    )
    return pa.record_batch(
        {
            "bucket": buckets[first_indices],
            "pool": pools,
            "tokens": np.bincount(pool_indices),
            "sums": matrix_to_list_array(
                np.column_stack([np.bincount(pool_indices, row) for row in ratios])
            ),
        }
    )


def fit_weights(
    buckets: np.ndarray, token_counts: np.ndarray, estimates: np.ndarray
) -> np.ndarray:
    """Fit per-bucket mixture weights that maximise the likelihood of the held-out tokens.

    Row ``i`` represents ``token_counts[i]`` tokens in ``buckets[i]`` whose estimates are
    proportional to ``estimates[i]``. Orders with an unseen context get zero weight so that
    probabilities sum to one; the others get a pseudocount of one to keep their weights nonzero.
    An empty bucket uses the weights of the nearest fitted bucket with the same context length.
    """
    n_estimates = estimates.shape[1]
    all_buckets = np.arange(n_estimates * _COUNT_LEVELS)
    lengths = all_buckets // _COUNT_LEVELS
    order_mask = np.arange(n_estimates) <= lengths[:, None]
    weights = order_mask / order_mask.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS):
        responsibilities = weights[buckets] * estimates
        responsibilities *= (token_counts / responsibilities.sum(axis=1))[:, None]
        expected_counts = order_mask + np.column_stack(
            [np.bincount(buckets, r, len(order_mask)) for r in responsibilities.T]
        )
        weights, prev_weights = (
            expected_counts / expected_counts.sum(axis=1, keepdims=True),
            weights,
        )
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break

    fitted_buckets = np.unique(buckets)
    for bucket in np.setdiff1d(all_buckets, fitted_buckets):
        candidates = fitted_buckets[lengths[fitted_buckets] == lengths[bucket]]
        if len(candidates):
            weights[bucket] = weights[candidates[np.abs(candidates - bucket).argmin()]]
    return weights


def _score_block(
    training: _TrainingCounts, weights: np.ndarray, block: Block
) -> pa.RecordBatch:
    tokens = _Tokens(block.rows["text"])
    buckets, estimates = training.estimates(block, tokens)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    unigram_counts = np.rint(estimates[1] * training.tokens)
    add_one_probs = (unigram_counts + 1) / (training.tokens + training.vocabulary + 1)
    return pa.record_batch(
        {
            "doc_id": block.rows["doc_id"],
            "held_out": pc.equal(block.rows["part"], _HELD_OUT),
            "n_tokens": np.diff(tokens.offsets),
            "n_known": run_totals(unigram_counts > 0, tokens.offsets),
            "train_tokens": np.full(len(block.rows), training.tokens),
            "base_score": run_totals(
                np.log10(add_one_probs), tokens.offsets, np.float64
            ),
            "score": run_totals(
                np.log10(interpolated_probs), tokens.offsets, np.float64
            ),
        }
    )
