"""Detect licence notices in a corpus at the paragraph level."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from triplake.llm.arrays import sorted_unique
from triplake.llm.batches import (
    Batches,
    rows_to_batches,
    blocks,
    buffer_to_array,
    texts_to_buffer,
)
from triplake.llm.licence_model import Finding, LicenceModel
from triplake.llm.rows import sample_rows

_FINDING_TYPE = pa.struct(
    zip(
        Finding._fields,
        [pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.bool_()],
    )
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)
# Matching paragraphs may be licence notices, so they are excluded from the negative examples.
_NOTICE_CANDIDATE_PATTERN = (
    r"(?i)licen[sc]|copyright|rights|rechte|droits|derechos|permission|public domain|redistribut"
    r"|(released|available) under|\b(cc|[al]?gpl)\b"
)
# Typical length range of hard-wrapped lines, in bytes, including the line terminator.
_SHORTEST_WRAPPED, _LONGEST_WRAPPED = 40, 104


def fit_licence_model(
    docs: DataFrame, max_paragraphs: int = 4000, max_paragraph_bytes: int = 8000
) -> LicenceModel:
    """Train the licence classifier, using paragraphs from `docs` as negative examples.

    Samples up to `max_paragraphs` documents and takes one paragraph of at most
    `max_paragraph_bytes` from each. Both are selected by hash. The positive examples are built in,
    so `docs` may be empty.
    """
    paragraphs_expr = f"""filter(split(text, '\\n'),
                            line -> octet_length(line) BETWEEN 1 AND {max_paragraph_bytes})"""
    hashed_expr = (
        f"transform({paragraphs_expr}, line -> struct(xxhash64(doc_id, line), line))"
    )
    sample_df = (
        sample_rows(docs, max_paragraphs, "doc_id")
        .selectExpr(f"array_min({hashed_expr}).line AS paragraph")
        .where(~col("paragraph").rlike(_NOTICE_CANDIDATE_PATTERN))
    )
    return LicenceModel.fit(sorted({row.paragraph for row in sample_df.collect()}))


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_overlap: float = 0.85,
) -> DataFrame:
    """Return `doc_id`, `licences`, `needs_review` and `findings` for each row, without a shuffle.

    Each line ends a paragraph unless it appears hard-wrapped, i.e. it has a typical wrap width and
    ends mid-sentence. Paragraphs are identified by the zero-based number of their first line.

    A paragraph classified as a licence notice produces a finding for the most probable licence
    family. The finding is confirmed if the paragraph contains at least the fraction `min_overlap`
    of the unigrams and bigrams in one of that family's templates. The family is reported as
    "unknown" if its probability (summed over all families for a confirmed finding) is below
    `min_probability`. A paragraph with a confirmed finding gets an additional finding for each
    family confirmed by its remaining words. Related families with shared wording, such as GPL and
    LGPL, produce only one.

    `licences` lists the confirmed families in sorted order, and `needs_review` is true if any
    finding is unconfirmed. Null and empty texts have no findings.
    """

    def scan_partition(batches: Batches) -> Iterator[tuple]:
        for block in blocks(batches, "text"):
            paragraphs, row_indices, line_numbers = _split_paragraphs(block["text"])
            findings: list[list[Finding]] = [[] for _ in range(len(block))]
            for finding in model.scan(paragraphs, min_probability, min_overlap):
                idx = finding.paragraph
                findings[row_indices[idx]].append(
                    finding._replace(paragraph=line_numbers[idx])
                )
            yield from zip(block["doc_id"].to_pylist(), findings)

    return (
        docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
        .mapInArrow(
            lambda batches: rows_to_batches(
                scan_partition(batches), _SCAN_RESULT_SCHEMA
            ),
            from_arrow_schema(_SCAN_RESULT_SCHEMA),
        )
        .selectExpr(
            "doc_id",
            "array_sort(array_distinct(filter(findings, one -> one.confirmed).family)) AS licences",
            "exists(findings, one -> NOT one.confirmed) AS needs_review",
            "findings",
        )
    )


def _split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the paragraphs of all texts, with their row indices and starting line numbers."""
    data, text_offsets = texts_to_buffer(texts)
    byte_values = np.frombuffer(data, np.uint8)
    offsets = sorted_unique(
        np.append(text_offsets, np.flatnonzero(byte_values == ord("\n")) + 1)
    )
    lengths = np.diff(offsets)
    wrap_candidates = (
        np.flatnonzero((lengths >= _SHORTEST_WRAPPED) & (lengths <= _LONGEST_WRAPPED))
        + 1
    )
    last_byte_offsets = offsets[wrap_candidates] - 2
    last_byte_offsets -= byte_values[last_byte_offsets] == ord("\r")

    starts_paragraph = np.ones(len(offsets), bool)
    starts_paragraph[wrap_candidates] = np.isin(
        byte_values[last_byte_offsets], list(b".!?")
    )
    text_start_lines = np.searchsorted(offsets, text_offsets)
    starts_paragraph[text_start_lines] = True
    start_lines = np.flatnonzero(starts_paragraph)[:-1]
    rows = np.searchsorted(text_start_lines, start_lines, side="right") - 1
    return (
        buffer_to_array(data, offsets[starts_paragraph]),
        rows,
        start_lines - text_start_lines[rows],
    )
