"""Filter documents with a cascade of rules that short-circuits on the first rejection.

Rules are profiled on a sample and ordered greedily by how many remaining documents they reject per
second. The order affects the cost and which rule is reported, but never which documents are kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from civitally.llm.arrays import matrix_to_list_array
from civitally.llm.batches import select_id_and_text, apply_text_udf, split_batches
from civitally.llm.measures import TextMetrics

_MAX_RULES = 63


class Rule(NamedTuple):
    """A named predicate for rejecting a document."""

    name: str
    rejects: Callable[[TextMetrics], bool]


class RuleEstimate(NamedTuple):
    """A rule's cost in seconds per document and its rejection rate on the documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


# Thresholds modelled on the published Gopher rules (Rae et al., 2021), as integer percentages.
DEFAULT_RULES = (
    Rule("too_short", lambda text: text.n_words < 10),
    Rule(
        "repeated_phrases", lambda text: 100 * text.n_repeat_words > 20 * text.n_words
    ),
    Rule(
        "repeated_lines",
        lambda text: 100 * text.n_dup_lines > 30 * max(len(text.lines), 10),
    ),
    Rule("stutter", lambda text: 100 * text.n_echoed_words > 30 * text.n_words),
    Rule("symbols", lambda text: 100 * text.n_symbols > 10 * text.n_words),
    Rule("capitals", lambda text: 100 * text.n_capitals > 40 * text.word_chars),
    Rule("digits", lambda text: 100 * text.n_digits > 50 * text.word_chars),
    Rule(
        "letterless_words",
        lambda text: 100 * text.n_letterless_words > 30 * text.n_words,
    ),
    Rule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 12 * text.n_words,
    ),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2000
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_rows`` documents and return them in evaluation order.

    Rules that reject no additional documents in the sample come last, cheapest first. If the
    input is empty, the original order is preserved.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"a cascade takes 1 to {_MAX_RULES} rules")

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            masks = np.zeros(len(batch), np.int64)
            seconds = np.zeros((len(batch), len(rules)))
            for bit, rule in enumerate(rules):
                start_time = time.thread_time()
                is_rejected = [
                    bool(rule.rejects(text))
                    for text in TextMetrics.of_texts(batch["text"])
                ]
                seconds[0, bit] = time.thread_time() - start_time
                masks |= np.array(is_rejected, np.int64) << bit
            yield pa.record_batch(
                {"pattern": masks, "seconds": matrix_to_list_array(seconds)}
            )

    sample = docs.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
    profiled = select_id_and_text(sample).mapInArrow(
        profile_rules, "pattern long, seconds array<double>"
    )
    seconds = array(*(F.sum(col("seconds")[bit]) for bit in range(len(rules))))
    mask_stats = profiled.groupBy("pattern").agg(F.count("*"), seconds).collect()
    mask_counts = Counter({mask: count for mask, count, _ in mask_stats})
    costs = sum((np.array(elapsed) for *_, elapsed in mask_stats), np.zeros(len(rules)))
    return order_rules(
        rules, (costs / max(mask_counts.total(), 1)).tolist(), mask_counts
    )


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], mask_counts: Counter[int]
) -> list[RuleEstimate]:
    """Order rules greedily by rejections per unit cost. ``mask_counts`` counts documents by the
    bitmask of rules that reject them, so each rejection counts only towards the earliest rule.
    """
    plan, remaining = [], list(range(len(rules)))
    while remaining:
        rejections = {
            bit: sum(count for mask, count in mask_counts.items() if mask >> bit & 1)
            for bit in remaining
        }
        best = max(
            remaining,
            key=lambda bit: (rejections[bit] / max(costs[bit], 1e-12), -costs[bit]),
        )
        selectivity = rejections[best] / (mask_counts.total() or 1)
        plan.append(RuleEstimate(rules[best], costs[best], selectivity))
        mask_counts = Counter(
            {mask: mask_counts[mask] for mask in mask_counts if not mask >> best & 1}
        )
        remaining.remove(best)
    return plan


def _rule_result(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str]
) -> Column:
    """Build a struct column of ``rejected_by`` and the metrics named in ``report``."""
    ordered_rules = [estimate.rule for estimate in plan_cascade(docs, rules)]
    result_type = pa.struct(
        [("rejected_by", pa.string()), *((name, pa.int64()) for name in report)]
    )

    def evaluate_text(text: TextMetrics) -> tuple:
        rejected_by = next(
            (rule.name for rule in ordered_rules if rule.rejects(text)), None
        )
        return rejected_by, *(getattr(text, name) for name in report)

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(text) for text in TextMetrics.of_texts(texts)], result_type
        )

    return apply_text_udf(
        evaluate_batch,
        ", ".join(["rejected_by string", *(f"{n} long" for n in report)]),
    )


def evaluate_documents(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``rejected_by``, the ``report`` counts and ``kept`` for each input row.

    ``rejected_by`` is the first rule in the cascade that rejects the text, or null. ``report``
    names the ``TextMetrics`` counts to include for every text, rejected or not. The default rules
    reject null and empty texts as too short.
    """
    evaluated = docs.select(
        col("doc_id").cast("long"), _rule_result(docs, rules, report).alias("found")
    )
    return evaluated.select("doc_id", "found.*").withColumn(
        "kept", col("rejected_by").isNull()
    )


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns."""
    return docs.filter(_rule_result(docs, rules, ())["rejected_by"].isNull())
