"""Predefined queries that apply each operator to a directory of ``NAME.parquet`` tables.

They return digests instead of texts and token ids, so that two runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    transform,
)

from civitally.llm import identifiers
from civitally.llm.decontamination import flag_contaminated
from civitally.llm.jaccard import cluster_similar_documents
from civitally.llm.language_model import score_documents
from civitally.llm.packing import Packing, pack_documents
from civitally.llm.quality_model import score_quality
from civitally.llm.quality_rules import evaluate_documents
from civitally.llm.sanitisation import find_personal_data
from civitally.llm.substrings import remove_repeated_substrings
from civitally.llm.toxicity import (
    ClassifierChain,
    score_toxicity,
    train_on_binary_labels,
)
from civitally.llm.warc import read_archives, write_archives
from civitally.sources.datasets import dataset_path
from civitally.storage.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
PACKING = Packing(end_id=2, max_tokens=4096)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Read the tokenizer definition from a local directory, defaulting to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the labelled documents in ``data_dir``."""
    return train_on_binary_labels(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` is in the fold held out from training; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each chunk."""
    chunks = pack_documents(
        read_table(spark, data_dir), read_tokenizer(tokenizer_dir), PACKING
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padding",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the personal data in each document.

    Returns identifier counts by kind, a digest of their spans, and all spans as ``kind:start:end``.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    counts = {
        f"n_{kind}": array_size(filter_spans(kind)).cast("long")
        for kind in identifiers.IDENTIFIER_KINDS
    }
    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(count.alias(name) for name, count in counts.items()),
        sha2(format_spans(filter_spans(*identifiers.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word substrings and return word counts and a digest per document."""
    cleaned = remove_repeated_substrings(read_table(spark, data_dir), min_words=35)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 75% of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    return score_quality(read_table(spark, data_dir), labels).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and per-category probabilities."""
    return score_toxicity(
        read_table(spark, data_dir), train_toxicity_chain(spark, data_dir)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in scratch space and return the records read back intact."""
    archive_dir = str(scratch_folder(spark) / "archives")
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    return read_archives(spark, archive_dir, strict=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.85 on four-word shingles)."""
    docs = read_table(spark, data_dir)
    return cluster_similar_documents(docs, shingle_words=4, threshold=0.85).drop(
        "component_size"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and if it is kept."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words").alias(
        "base_failed"
    )
    evaluated = evaluate_documents(read_table(spark, data_dir), report=count_cols)
    return evaluated.select("doc_id", *count_cols, failed, "kept")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    return score_documents(read_table(spark, data_dir), _is_held_out(7), order=3)


QUERIES = {
    query.__name__: query
    for query in (
        packed_sequences,
        personal_data,
        repeated_substrings,
        quality_scores,
        toxicity_scores,
        archived_pages,
        near_copy_components,
        rule_verdicts,
        benchmark_overlap,
        language_model_scores,
    )
}
