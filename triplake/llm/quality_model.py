"""Score text quality with a factorisation machine.

The model learns pairwise interactions across three feature groups: hashed words, structural text
statistics, and hashed metadata supplied by the caller.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from triplake.llm.arrays import run_start_mask, sorted_unique
from triplake.llm.batches import Batches, rows_to_batches, blocks, batches_to_rows
from triplake.llm.factorisation import FactorisationMachine, SparseRow
from triplake.llm.labels import get_consistent_labels
from triplake.llm.rows import sample_rows
from triplake.llm.words import WordOffsets, ngram_hashes

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_KINDS = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b"#*$%&|<>{}[]=_~^\\",
    b".,;:",
    b"!?",
    b"\n",
)
_NUM_STATISTICS = len(_BYTE_KINDS) + 6
_METADATA_BUCKETS = 1 << 12
# Word features are high-dimensional and sparse, so they are regularised more strongly.
_WORD_PENALTY, _OTHER_PENALTY = 3e-3, 1e-4


class _Features(NamedTuple):
    words: np.ndarray
    counts: np.ndarray
    statistics: np.ndarray
    metadata: np.ndarray


_EXAMPLE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "quality": pa.int32(),
        "words": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "statistics": pa.list_(pa.float64()),
        "metadata": pa.list_(pa.int64()),
    }
)


class _FeatureSpace(NamedTuple):
    word_buckets: int
    # Mean and standard deviation of each statistic over the training set.
    centre: np.ndarray
    spread: np.ndarray

    def penalties(self) -> np.ndarray:
        sizes = [self.word_buckets, _METADATA_BUCKETS + _NUM_STATISTICS + 1]
        return np.repeat([_WORD_PENALTY, _OTHER_PENALTY], sizes)

    def encode(self, features: _Features) -> SparseRow:
        """Build a sparse row of L2-normalised words, metadata, statistics and a bias, in order."""
        statistics_offset = self.word_buckets + _METADATA_BUCKETS
        indices = (
            features.words,
            self.word_buckets + features.metadata,
            statistics_offset + np.arange(_NUM_STATISTICS + 1),
        )
        values = (
            np.sqrt(features.counts / max(features.counts.sum(), 1)),
            np.ones(len(features.metadata)),
            np.clip((features.statistics - self.centre) / self.spread, -5, 5),
            [1.0],
        )
        return SparseRow(
            np.concatenate(indices, dtype=np.int32),
            np.concatenate(values, dtype=np.float32),
        )


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    space: _FeatureSpace

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, self.machine.weights, *self.space)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        weights, word_buckets, mean, std = np.load(io.BytesIO(data)).values()
        return cls(
            FactorisationMachine(weights), _FeatureSpace(int(word_buckets), mean, std)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = 12_000,
    word_buckets: int = 1 << 16,
    rank: int = 8,
) -> QualityModel:
    """Train on up to `max_examples` documents using `labels` (`doc_id`, `quality` 0 or 1).

    Examples are sampled by a hash of their id, and each has at most `word_buckets` word features.
    Null labels, conflicting labels and labels with no matching document are dropped. Documents are
    deduplicated by id. With no training examples, every text scores 0.5.
    """
    valid_labels = get_consistent_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = sample_rows(valid_labels, max_examples, "doc_id")
    examples = (
        _select_model_inputs(docs, metadata)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min(struct("text", "metadata")).alias("input"))
        .select("doc_id", "quality", "input.*")
        .mapInArrow(
            partial(_build_training_examples, word_buckets=word_buckets),
            from_arrow_schema(_EXAMPLE_SCHEMA),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = list(
        map(_Features, *(examples[name].to_numpy() for name in _Features._fields))
    )
    statistics = np.array(
        [row.statistics for row in features] or [np.zeros(_NUM_STATISTICS)]
    )
    space = _FeatureSpace(word_buckets, statistics.mean(0), statistics.std(0) + 0.01)
    rows = list(map(space.encode, features))
    targets = examples["quality"].to_numpy()
    return QualityModel(
        FactorisationMachine.fit(rows, targets, space.penalties(), rank), space
    )


def score_quality(
    docs: DataFrame, model: QualityModel, metadata: Sequence[Column] = ()
) -> DataFrame:
    """Return `doc_id` and `score` (probability of good quality) for each row, without a shuffle.

    The score depends only on the full text and `metadata`, which must match the columns used in
    training. Null text is treated as empty, and null metadata is treated as a separate category.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.to_bytes())

    def score_partition(batches: Batches) -> Batches:
        model = None
        for block in blocks(batches, "text"):
            model = model or QualityModel.from_bytes(broadcast_model.value)
            rows = map(
                model.space.encode, _extract_features(block, model.space.word_buckets)
            )
            scores = pa.array(map(model.machine.probability, rows), pa.float64())
            yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

    return _select_model_inputs(docs, metadata).mapInArrow(
        score_partition, "doc_id long, score double"
    )


def _select_model_inputs(docs: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    buckets = [
        pmod(xxhash64(lit(idx), column), lit(_METADATA_BUCKETS))
        for idx, column in enumerate(metadata)
    ]
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        "text",
        array_distinct(array(*buckets).cast("array<long>")).alias("metadata"),
    )


def _build_training_examples(batches: Batches, word_buckets: int) -> Batches:
    for block in blocks(batches, "text"):
        labels = batches_to_rows([block.select(["doc_id", "quality"])])
        examples = zip(labels, _extract_features(block, word_buckets))
        yield from rows_to_batches(
            ((*label, *features) for label, features in examples), _EXAMPLE_SCHEMA
        )


def _extract_features(block: pa.RecordBatch, word_buckets: int) -> Iterator[_Features]:
    words = WordOffsets(block["text"], bytes.lower)
    hashes = words.hashes()
    buckets = (hashes % word_buckets).astype(np.int32)
    trigrams = ngram_hashes(hashes, 3)
    byte_masks = np.array(
        [np.isin(np.arange(256), list(kind)) for kind in _BYTE_KINDS], np.float64
    )
    texts = block["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()

    for text, start, num_words, metadata in zip(
        texts,
        words.first,
        words.counts,
        block["metadata"].to_numpy(zero_copy_only=False),
    ):
        sorted_buckets = np.sort(buckets[start : start + num_words])
        run_starts = np.flatnonzero(run_start_mask(sorted_buckets))
        counts = np.diff(run_starts, append=num_words).astype(np.int32)
        doc_trigrams = trigrams[start : start + max(num_words - 2, 0)]
        lines = [line for line in text.split(b"\n") if line.strip()]
        byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        ratios = [
            *(byte_masks @ byte_counts / max(len(text), 1)),
            (num_words - len(run_starts)) / max(num_words, 1),
            (counts.max(initial=1) - 1) / max(num_words, 1),
            (len(doc_trigrams) - len(sorted_unique(doc_trigrams))) / max(num_words, 1),
            (len(lines) - len(set(lines))) / max(len(lines), 1),
        ]
        log_lengths = np.log1p([num_words, len(text) / max(num_words, 1)])
        yield _Features(
            sorted_buckets[run_starts],
            counts,
            np.append(np.sqrt(ratios), log_lengths),
            metadata,
        )
