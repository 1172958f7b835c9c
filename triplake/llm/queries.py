"""Queries that run the operators over the full tables of a corpus, with production parameters.

A corpus folder contains `documents`, `labels`, `pages` and `embeddings`, each as `NAME.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, expr, sha2

from triplake.llm import mixing, quality_rules
from triplake.llm.embedding_dedup import near_duplicate_vectors
from triplake.llm.extraction import extract_articles
from triplake.llm.jaccard import similar_groups
from triplake.llm.licences import fit_licence_model, scan_licences
from triplake.llm.packing import pack
from triplake.llm.quality_model import fit_quality_model, score_quality
from triplake.llm.repeats import remove_repeats
from triplake.llm.token_store import read_tokens, write_tokens
from triplake.llm.tokenizer import read_tokenizer
from triplake.llm.words import split_words
from triplake.sources.scratch import ScratchFolder

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sample_balanced_mix(docs: DataFrame) -> DataFrame:
    """Sample 60% of the words, rebalancing sources, languages and topics towards equal shares."""
    dimensions = {
        "source": "source",
        "lang": "lang",
        "topic": mixing.vocabulary_topic("text"),
    }
    margins = {
        name: mixing.Margin(column, exponent=0.7) for name, column in dimensions.items()
    }
    return mixing.draw(docs, margins, token_share=0.6)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model and score each document. A third of the labels is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = expr("nvl(crc32(string(doc_id)) % 3 = 1, false)")
    size_bucket = [
        expr("floor(log2(1 + greatest(coalesce(n_chars, length(text)), 0)))")
    ]
    labels = read_table(spark, folder, "labels").filter(~held_out)
    scores = score_quality(
        docs, fit_quality_model(docs, labels, size_bucket), size_bucket
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and the neighbouring page it was compared with."""
    return extract_articles(read_table(spark, folder, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "partner_id",
        "n_shared_lines",
    )


def balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated sampling probability and training mix selection flag."""
    return sample_balanced_mix(read_table(spark, folder, "documents")).selectExpr(
        "row.doc_id", "cell.*", "tokens AS n_tokens", "probability", "selected"
    )


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document and the paragraphs that declare them."""
    docs = read_table(spark, folder, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word windows and return word counts and a hash of each remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    digest = sha2(array_join(split_words("text"), " "), 256)
    return remove_repeats(docs, window=35).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return similar_groups(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token store, read each document back and return a checksum of its token ids."""
    store_path = ScratchFolder(spark).location
    docs = read_table(spark, folder, "documents")
    write_tokens(docs, store_path, read_tokenizer(TOKENIZER_FILE), end_id=2)
    return read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and verdict under the cutoff certified for its language."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return quality_rules.assess_quality(docs, labels).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "severity", "worst_rule", "cutoff"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, folder, "documents")
    pieces = pack(docs, read_tokenizer(TOKENIZER_FILE), end_id=0, length=1024)
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
