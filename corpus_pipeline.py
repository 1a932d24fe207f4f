"""From raw documents to training sequences.

The pipeline runs toxicity filtering, near-duplicate removal, benchmark decontamination, PII
redaction and sequence packing. Each stage is a function of ``(spark, docs, sf_dir)``, where
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
Every stage except the last preserves its input columns.

Null and empty texts pass through every stage and are packed as a single EOS token. IDs may be null
or duplicated. Duplicate rows that contain words are deduplicated. Empty input gives empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from civitally.llm import queries
from civitally.llm.blocks import materialize_wide_rows
from civitally.llm.decontamination import decontaminate
from civitally.llm.jaccard import drop_near_duplicates
from civitally.llm.packing import pack_documents
from civitally.llm.sanitisation import sanitise
from civitally.llm.stages import run_stages
from civitally.llm.toxicity import drop_toxic
from civitally.session import build_session
from civitally.storage.scratch import scratch_folder, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using the toxicity chain trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, queries.train_toxicity_chain(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and terms that reveal them, and update ``n_chars`` to match."""
    sanitised_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return sanitised_df
    char_count = when(col("n_chars").isNotNull(), coalesce(length("text"), "n_chars"))
    return sanitised_df.withColumn("n_chars", char_count)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning one row per chunk with its token IDs."""
    chunks_df = pack_documents(docs, queries.read_tokenizer(), queries.PACKING)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    result_dir = scratch_folder(spark)
    with scratch_scope():
        output_dirs = [*(scratch_folder(spark) for _ in STAGES[1:]), result_dir]
        for (_, stage), output_dir in zip(STAGES, output_dirs):
            with scratch_scope():
                docs = materialize_wide_rows(stage(spark, docs, sf_dir), output_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the packed chunks, or save every stage's output and print its row count."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder with one NAME.parquet per table"
    )
    output_group = parser.add_mutually_exclusive_group(required=True)
    output_group.add_argument("--output", help="new folder for the packed pieces")
    output_group.add_argument(
        "--work-dir", help="folder for every stage's result; a rerun goes on there"
    )
    args = parser.parse_args(argv)
    if args.work_dir is None:
        run(build_session(), args.data_dir).write.parquet(args.output)
        return
    for name, df in run_stages(
        build_session(), STAGES, args.data_dir, args.work_dir
    ).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
