"""Exact removal of repeated passages using super-k-mer partitioning.

A window's minimiser is its short n-gram with the lowest hash, so equal windows have equal
minimisers. Consecutive windows with the same minimiser form a run (a super-k-mer), which is
shuffled to the minimiser's bucket as one packed string. There the windows are sorted by their words
and counted. Hashes are used only to partition windows, never to test them for equality.

The approach comes from k-mer counting; see Deorowicz et al., "KMC 2" (2015).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from triplake.llm.arrays import lengths_to_offsets, run_start_mask
from triplake.llm.batches import Batches, rows_to_batches, blocks, batches_to_rows
from triplake.llm.rows import (
    ROW_KEY,
    join_aggregates,
    row_key_columns,
    unpack_row,
    pack_row,
)
from triplake.llm.words import (
    WordOffsets,
    ngram_hashes,
    ngram_ranks,
    find_ngram_starts,
    assign_word_ids,
)

_MAX_RUN_WINDOWS = 256
_COMBINE_BUFFER_SIZE = 100_000
_SORT_BUFFER_SIZE = 5_000


class _RunRecord(NamedTuple):
    """A run of `windows` consecutive windows, beginning at word `start` of its document.

    If `packed` is None, all its windows are known duplicates. If `windows` is 0, the record is a
    marker: it belongs to no document and only records that the packed words occur in the corpus.
    """

    row_id: int
    text_hash: int
    start: int
    windows: int
    bucket: int | None
    packed: bytes | None


_SPAN_SCHEMA = pa.schema(dict.fromkeys(_RunRecord._fields[:4], pa.int64()))
_RUN_SCHEMA = pa.schema(
    [*_SPAN_SCHEMA, ("bucket", pa.int64()), ("sightings", pa.int64())]
)
_RUN_RECORD_SCHEMA = pa.schema(
    [*_SPAN_SCHEMA, ("bucket", pa.int64()), ("packed", pa.binary())]
)


def remove_repeats(
    docs: DataFrame,
    window: int = 35,
    minimiser_words: int = 10,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Remove repeated passages from `text` and add `n_words` and `n_removed` to each row.

    A word is removed if it is part of `window` consecutive words that also occur at any other
    position, in the same document or another. All occurrences are removed, including the first. A
    removed span is replaced by a line break if it contained one, otherwise by a space, and the text
    is trimmed. Null texts and texts without repeats are unchanged. Every row counts as a document,
    so duplicate rows are all emptied; ids may be null.

    Minimisers are counted first. A run whose minimiser occurs once cannot repeat and is not
    shuffled. A minimiser that occurs more than `bucket_limit` times is a hot key: its windows are
    bucketed individually to avoid skew. Neither that limit nor `minimiser_words` affects the result.
    """
    if min(window, minimiser_words, bucket_limit) < 1:
        raise ValueError("window, minimiser_words and bucket_limit must be positive")
    rows = docs.select(
        *row_key_columns(),
        col("text").cast("binary").alias("text"),
        pack_row().withField("text", lit("")).alias("row"),
    )
    runs = rows.drop("row").mapInArrow(
        partial(_find_runs, window=window, n=min(minimiser_words, window)),
        from_arrow_schema(_RUN_SCHEMA),
    )
    repeated_minimisers = (
        runs.groupBy("bucket").agg(F.sum("sightings").alias("total")).where("total > 1")
    )
    run_expr = (
        f"struct(start, windows, if(total > {bucket_limit}, NULL, bucket) AS bucket)"
    )
    candidate_runs = (
        join_aggregates(runs, repeated_minimisers, "bucket")
        .groupBy(ROW_KEY)
        .agg(expr(f"sort_array(collect_set({run_expr})) AS runs"))
    )
    # Both joins with `rows` keep all its rows and columns, so they share one shuffle of the texts.
    repeated_spans = (
        join_aggregates(rows, candidate_runs, *ROW_KEY, how="left")
        # The map-side combine is order-dependent, so sort to keep task retries deterministic.
        .sortWithinPartitions(*ROW_KEY)
        .mapInArrow(
            partial(_emit_run_records, window=window),
            from_arrow_schema(_RUN_RECORD_SCHEMA),
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_repeated_windows, window=window),
            from_arrow_schema(_SPAN_SCHEMA),
        )
        .groupBy(ROW_KEY)
        .agg(expr(f"collect_set(array(start, start + windows + {window - 1})) AS cuts"))
    )
    output_schema = StructType([rows.schema["row"]])
    output_schema.add("text", "binary").add("n_words", "long").add("n_removed", "long")
    return unpack_row(
        join_aggregates(rows, repeated_spans, *ROW_KEY, how="left").mapInArrow(
            _remove_spans_from_batches, output_schema
        ),
        text=col("text").cast("string"),
        n_words=col("n_words"),
        n_removed=col("n_removed"),
    )


def _find_minimiser_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of `width` hashes, first on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _find_runs(batches: Batches, window: int, n: int) -> Batches:
    """Yield batches of runs, each run with its count of minimiser occurrences (`sightings`)."""
    for block in blocks(batches, "text"):
        words = WordOffsets(block["text"])
        row_indices, starts = find_ngram_starts(words.counts, window)
        if not len(starts):
            continue
        hashes = ngram_hashes(words.hashes(), n)
        minimiser_positions = _find_minimiser_positions(hashes, window - n + 1)[starts]
        is_run_start = run_start_mask(row_indices) | run_start_mask(
            hashes[minimiser_positions]
        )
        window_indices = np.arange(len(starts))
        offsets_in_run = window_indices - np.maximum.accumulate(
            window_indices * is_run_start
        )
        run_starts = np.flatnonzero(offsets_in_run % _MAX_RUN_WINDOWS == 0)
        columns = [
            *block.select(ROW_KEY).take(row_indices[run_starts]).columns,
            starts[run_starts] - words.first[row_indices[run_starts]],
            np.diff(run_starts, append=len(starts)),
            hashes[minimiser_positions[run_starts]].view(np.int64),
            np.add.reduceat(
                run_start_mask(minimiser_positions), run_starts, dtype=np.int64
            ),
        ]
        yield pa.record_batch(columns, schema=_RUN_SCHEMA)


def _emit_run_records(batches: Batches, window: int) -> Batches:
    def iter_packed_runs() -> Iterator[_RunRecord]:
        candidates = (
            batch.select([*ROW_KEY, "text", "runs"]).drop_null() for batch in batches
        )
        for row_id, text_hash, text, runs in batches_to_rows(
            blocks(candidates, "text")
        ):
            words = text.split()
            for start, n_windows, bucket in map(dict.values, runs):
                packed = b" ".join(words[start : start + n_windows + window - 1])
                yield _RunRecord(row_id, text_hash, start, n_windows, bucket, packed)

    return rows_to_batches(
        _combine_duplicate_runs(
            _split_hot_runs(_combine_duplicate_runs(iter_packed_runs()), window)
        ),
        _RUN_RECORD_SCHEMA,
    )


def _split_hot_runs(records: Iterable[_RunRecord], window: int) -> Iterator[_RunRecord]:
    """Split hot runs (those with no bucket) into single-window records bucketed by window hash."""
    for record in records:
        row_id, text_hash, start, n_windows, bucket, packed = record
        if bucket is not None:
            yield record
            continue
        words = packed.split()
        for offset in range(len(words) - window + 1):
            window_text = b" ".join(words[offset : offset + window])
            bucket = xxh3_64_intdigest(window_text) >> 1
            yield _RunRecord(
                row_id,
                text_hash,
                start + offset,
                min(n_windows, 1),
                bucket,
                window_text,
            )


def _buffer_or_deduplicate(
    record: _RunRecord, buffer: dict[bytes, _RunRecord]
) -> Iterator[_RunRecord]:
    """Buffer a record, keyed by its packed words.

    If the key is already present, emit both runs as known duplicates and buffer only a marker.
    """
    existing = buffer.setdefault(record.packed, record)
    if existing is not record:
        buffer[record.packed] = _RunRecord(0, 0, 0, 0, existing.bucket, existing.packed)
        for row_id, text_hash, start, n_windows, _, _ in (existing, record):
            if n_windows:
                yield _RunRecord(row_id, text_hash, start, n_windows, row_id, None)


def _combine_duplicate_runs(records: Iterable[_RunRecord]) -> Iterator[_RunRecord]:
    """Combine identical runs map-side, so that a task shuffles a frequent run's text only once."""
    buffer: dict[bytes, _RunRecord] = {}
    for record in records:
        yield from _buffer_or_deduplicate(record, buffer) if record.packed else [record]
        if len(buffer) >= _COMBINE_BUFFER_SIZE:
            yield from buffer.values()
            buffer.clear()
    yield from buffer.values()


def _find_repeated_windows(batches: Batches, window: int) -> Batches:
    """Find the repeated windows in run records that are sorted by bucket."""

    def iter_repeated_spans() -> Iterator[tuple]:
        buffer: dict[bytes, _RunRecord] = {}
        current_bucket = None
        for record in map(_RunRecord._make, batches_to_rows(batches)):
            if record.bucket != current_bucket and len(buffer) >= _SORT_BUFFER_SIZE:
                yield from _find_repeated_spans(list(buffer.values()), window)
                buffer.clear()
            current_bucket = record.bucket
            for duplicate in (
                _buffer_or_deduplicate(record, buffer) if record.packed else [record]
            ):
                yield duplicate[: len(_SPAN_SCHEMA)]
        yield from _find_repeated_spans(list(buffer.values()), window)

    return rows_to_batches(iter_repeated_spans(), _SPAN_SCHEMA)


def _find_repeated_spans(records: list[_RunRecord], window: int) -> Iterator[tuple]:
    """Yield spans of windows that occur more than once. `records` must hold complete buckets."""
    word_ids, word_counts = assign_word_ids(
        pa.array([record.packed for record in records], pa.binary())
    )
    record_indices, starts = find_ngram_starts(word_counts, window)
    ranks = ngram_ranks(word_ids, window)[starts]
    is_repeated = np.bincount(ranks)[ranks] > 1
    record_indices = record_indices[is_repeated]
    starts = starts[is_repeated]
    span_starts = np.flatnonzero(
        run_start_mask(record_indices) | run_start_mask(starts - np.arange(len(starts)))
    )
    offsets = (
        starts[span_starts]
        - lengths_to_offsets(word_counts)[record_indices[span_starts]]
    )
    lengths = np.diff(span_starts, append=len(starts))
    for record_index, offset, length in zip(
        record_indices[span_starts].tolist(), offsets.tolist(), lengths.tolist()
    ):
        record = records[record_index]
        if record.windows:
            yield record.row_id, record.text_hash, record.start + offset, length


def _remove_spans_from_batches(batches: Batches) -> Batches:
    for block in blocks(batches, "text"):
        words = WordOffsets(block["text"])
        texts = block["text"].to_pylist()
        removed_counts = np.zeros(len(block), np.int64)
        for row_index, spans in enumerate(block["cuts"].to_pylist()):
            if spans:
                texts[row_index], removed_counts[row_index] = _remove_word_spans(
                    words, row_index, spans
                )
        yield pa.record_batch(
            [block["row"], pa.array(texts, pa.binary()), words.counts, removed_counts],
            names=["row", "text", "n_words", "n_removed"],
        )


def _remove_word_spans(
    words: WordOffsets, row_index: int, spans: list[list[int]]
) -> tuple[bytes, int]:
    """Remove possibly overlapping word spans and return the text and the removed word count."""
    starts = words.starts[words.first[row_index] :]
    ends = words.ends[words.first[row_index] :]
    n_words = words.counts[row_index]
    pieces, n_kept, next_word, last_byte = [], 0, 0, 0
    for start, stop in [*sorted(spans), (n_words, n_words)]:
        if start > next_word:
            if pieces:
                gap = words.data[last_byte : starts[next_word]]
                pieces.append(b"\n" if b"\n" in gap else b" ")
            last_byte = ends[start - 1]
            pieces.append(words.data[starts[next_word] : last_byte])
            n_kept += start - next_word
        next_word = max(next_word, stop)
    return b"".join(pieces), n_words - n_kept
