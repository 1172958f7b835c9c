"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory.
All stages except the last preserve the input columns.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit

from triplake.llm import jaccard, mixing, packing, quality_rules, repeats
from triplake.llm.queries import TOKENIZER_FILE, sample_balanced_mix, read_table
from triplake.llm.rows import unpack_row, pack_row
from triplake.llm.tokenizer import read_tokenizer
from triplake.session import create_session_builder
from triplake.sources import files
from triplake.sources.scratch import IterativeCheckpointer
from triplake.sources.staging import StagingArea

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    quality_df = quality_rules.assess_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.drop_rejected(docs, quality_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 35 words and drop documents left empty as a result.

    If the `n_chars` column is present, it is recomputed for modified documents.
    """
    packed_df = docs.select(
        "doc_id", "text", pack_row().withField("text", lit("")).alias("row")
    )
    deduped_df = repeats.remove_repeats(packed_df, window=35).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = expr(
            "if(n_removed = 0, row.n_chars, length(text))"
        )
    return unpack_row(deduped_df, **updated_columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    return mixing.selected_rows(sample_balanced_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of packed 1024-token sequences, with token IDs and their checksum."""
    segments_df = packing.pack(
        docs, read_tokenizer(TOKENIZER_FILE), end_id=0, length=1024
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each stage's output is written to the shared checkpoint directory and read back, so executor
    loss never recomputes an earlier stage. Each checkpoint is deleted once the next is complete.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterativeCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.keep(stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Like `run`, but persist each stage's output in `work_folder` under the stage name.

    Outputs are committed atomically and completed stages are skipped, so a restarted application
    resumes at the interrupted stage. Each corpus needs its own work folder.
    """
    corpus_uri = files.to_absolute_uri(spark, sf_dir)
    metadata_path = f"{work_folder}/_corpus.json"
    if not files.exists(spark, metadata_path):
        files.create_json(spark, metadata_path, corpus_uri)
    if files.read_json(spark, metadata_path) != corpus_uri:
        raise ValueError(f"{work_folder} holds the stages of another corpus")

    docs = read_table(spark, sf_dir, "documents")
    staging = StagingArea(spark, work_folder)
    staging.finish()
    for name, stage in STAGES:
        output_path = f"{work_folder}/{name}"
        if not files.exists(spark, output_path):
            with staging.change() as transaction:
                staging_path = f"{transaction.new_folder(work_folder).location}/rows"
                stage(spark, docs, sf_dir).write.parquet(staging_path)
                transaction.move(staging_path, output_path)
        log.info("the result of %s is in %s", name, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder")
    parser.add_argument(
        "--work", help="keep each stage's result in this folder, and resume there"
    )
    parser.add_argument(
        "--pad-id", type=int, help="write whole sequences, padded with this id"
    )
    args = parser.parse_args()
    spark = create_session_builder().getOrCreate()
    result = (
        run_resumably(spark, args.corpus, args.work)
        if args.work
        else run(spark, args.corpus)
    )
    if args.pad_id is not None:
        result = packing.padded_sequences(result, args.pad_id)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
