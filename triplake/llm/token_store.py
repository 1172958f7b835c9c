"""Write a corpus as raw token ids with a minimal perfect hash index, and read it back by key.

See `token_files` for the file format. A perfect hash function does not store its keys, so they are
listed in the Parquet table `catalog` alongside those files.
"""

from dataclasses import replace
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, max_by, struct

from triplake.llm.arrays import lengths_to_offsets, run_start_mask, concat_ranges
from triplake.llm.batches import Batches, blocks
from triplake.llm.ranges import range_partition_by_id
from triplake.llm.token_files import SLOT_DTYPE, TokenFiles, build_index_keys
from triplake.llm.tokenizer import Encoder, pack_token_ids
from triplake.sources import files

_LOCATION_SCHEMA = "doc_id long, copy long, shard long, offset long, n_tokens long"
_LOCATION_FIELDS = ["shard", "offset", "n_tokens"]
_ENCODE_BATCH_BYTES = 4 << 20
_READ_BATCH_TOKENS = 1 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    shard_bytes: int = 32 << 20,
    index_part_keys: int = 50_000,
) -> TokenFiles:
    """Encode each row with the `tokenizer` definition, append `end_id`, and write to a new folder.

    Documents are sorted by `doc_id` ascending, nulls first, into shards covering about
    `shard_bytes` of text each. Token ids use two bytes if the vocabulary fits, otherwise four. Null
    or empty text is stored as just `end_id`. Rows with a duplicate `doc_id`, including null, are
    all stored, as copies 0, 1, ... of that id. A task's output depends only on its input rows, so
    task retries are idempotent.
    """
    spark = docs.sparkSession
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    token_dtype = (
        "<u2" if max(Encoder(tokenizer).id_limit - 1, end_id) < 1 << 16 else "<u4"
    )
    store = TokenFiles(_resolve_uri(spark, folder), token_dtype, index_parts=0)

    # The Parquet writer creates the output folder before any task runs.
    range_partition_by_id(docs, shard_bytes).mapInArrow(
        partial(_write_shard, store=store, tokenizer=tokenizer, end_id=end_id),
        "doc_id long, copy_in_shard long, shard long, offset long, n_tokens long",
    ).write.parquet(f"{folder}/catalog")

    catalog_df = catalog(spark, folder)
    store = replace(store, index_parts=catalog_df.count() // index_part_keys + 1)
    all_partitions = spark.range(store.index_parts).toDF("part").groupBy("part")
    _with_index_partition(catalog_df, store).groupBy("part").cogroup(
        all_partitions
    ).applyInArrow(
        lambda entries, partition: _write_index(entries, partition, store), "part long"
    ).write.format(
        "noop"
    ).mode(
        "append"
    ).save()
    store.create_manifest()
    return store


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored key (`doc_id`, `copy`) with its `shard`, `offset` and `n_tokens`."""
    catalog_df = spark.read.parquet(f"{folder}/catalog")
    # Copies of a doc_id can span shards, but only a shard's last doc_id can continue into the next.
    shard_tails = _compute_shard_totals(catalog_df).selectExpr(
        "shard + 1 AS next_shard",
        "last.doc_id AS last_id",
        "sum(last.copy_in_shard + 1) OVER (PARTITION BY last.doc_id ORDER BY shard) AS earlier",
    )
    join_condition = expr("shard = next_shard AND doc_id <=> last_id")
    return catalog_df.join(broadcast(shard_tails), join_condition, "left").selectExpr(
        "doc_id", "copy_in_shard + nvl(earlier, 0) AS copy", *_LOCATION_FIELDS
    )


def read_tokens(
    spark: SparkSession, folder: str, keys: DataFrame | None = None
) -> DataFrame:
    """Look up `keys` (`doc_id`, `copy`) in the index, all by default, and read their token ids.

    Returns `doc_id`, `copy`, `start` (the total token count of all preceding documents),
    `n_tokens`, and `ids` as little-endian 32-bit integers. Missing keys are skipped and repeated
    keys are deduplicated.
    """
    store = TokenFiles.open(_resolve_uri(spark, folder))
    keys = (
        catalog(spark, folder)
        if keys is None
        else keys.select("doc_id", "copy").distinct()
    )
    keys = keys.selectExpr("bigint(doc_id) AS doc_id", "bigint(copy) AS copy").filter(
        "copy >= 0"
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_starts = _compute_shard_totals(
        spark.read.parquet(f"{folder}/catalog")
    ).select(
        "shard",
        coalesce(F.sum("tokens").over(preceding_shards), lit(0)).alias("shard_start"),
    )
    return (
        _with_index_partition(keys, store)
        .groupBy("part")
        .applyInArrow(
            lambda lookup_keys: _lookup_locations(lookup_keys, store), _LOCATION_SCHEMA
        )
        .join(broadcast(shard_starts), "shard")
        .repartitionById(max(shard_starts.count(), 1), col("shard").cast("int"))
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(
            partial(_read_token_ids, store=store),
            "doc_id long, copy long, start long, n_tokens long, ids binary",
        )
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    return quote(files.to_absolute_uri(spark, folder), safe=":/@")


def _compute_shard_totals(catalog_df: DataFrame) -> DataFrame:
    """Aggregate the catalog to one row per shard, at most `ranges.MAX_RANGES` rows."""
    return catalog_df.groupBy("shard").agg(
        F.sum("n_tokens").alias("tokens"),
        max_by(struct("doc_id", "copy_in_shard"), "offset").alias("last"),
    )


def _extract_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return build_index_keys(rows["doc_id"], rows["copy"].to_numpy())


def _with_index_partition(df: DataFrame, store: TokenFiles) -> DataFrame:
    def add_partition_column(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "part", pa.array(store.parts_of(_extract_keys(batch)))
            )

    return df.mapInArrow(
        add_partition_column, f"{df.schema.toNullable().toDDL()}, part long"
    )


def _write_shard(
    batches: Batches, store: TokenFiles, tokenizer: str, end_id: int
) -> Batches:
    text_blocks = blocks(batches, "text", _ENCODE_BATCH_BYTES)
    if (first_block := next(text_blocks, None)) is None:
        return
    shard = first_block["range_no"][0].as_py()
    encoder = Encoder(tokenizer)
    tokens_written = 0
    prev_doc_id = None
    copy_index = -1
    with store.create_shard(shard) as append:
        for block in chain([first_block], text_blocks):
            ids, offsets = encoder.encode(block["text"], end_id)
            append(ids)
            copy_indices = []
            for doc_id in block["doc_id"].to_pylist():
                prev_doc_id, copy_index = doc_id, (
                    copy_index + 1 if doc_id == prev_doc_id else 0
                )
                copy_indices.append(copy_index)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "copy_in_shard": copy_indices,
                    "shard": np.full(len(block), shard),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            tokens_written += len(ids)


def _write_index(entries: pa.Table, partition: pa.Table, store: TokenFiles) -> pa.Table:
    slots = np.zeros(len(entries), SLOT_DTYPE)
    for field in _LOCATION_FIELDS:
        slots[field] = entries[field].to_numpy()
    store.create_index(partition["part"][0].as_py(), _extract_keys(entries), slots)
    return partition


def _lookup_locations(keys: pa.Table, store: TokenFiles) -> pa.Table:
    slots = store.locate(keys["part"][0].as_py(), _extract_keys(keys))
    location_columns = {
        field: slots[field].astype(np.int64) for field in _LOCATION_FIELDS
    }
    locations = pa.table(
        {"doc_id": keys["doc_id"], "copy": keys["copy"], **location_columns}
    )
    return locations.filter(slots["n_tokens"] > 0)


def _read_token_ids(batches: Batches, store: TokenFiles) -> Batches:
    """Read token ids, coalescing nearby documents in a shard into a single range request."""
    for batch in batches:
        shards, offsets, counts = (
            batch[field].to_numpy() for field in _LOCATION_FIELDS
        )
        run_starts = np.flatnonzero(
            run_start_mask(shards) | run_start_mask(offsets // _READ_BATCH_TOKENS)
        )
        for start, stop in pairwise([*run_starts, len(batch)]):
            doc_offsets = offsets[start:stop] - offsets[start]
            lengths = counts[start:stop]
            chunk = store.read_ids(
                shards[start], offsets[start], doc_offsets[-1] + lengths[-1]
            )
            rows = batch.slice(start, stop - start)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "copy": rows["copy"],
                    "start": rows["shard_start"].to_numpy() + offsets[start:stop],
                    "n_tokens": lengths,
                    "ids": pack_token_ids(
                        chunk[concat_ranges(doc_offsets, lengths)],
                        lengths_to_offsets(lengths),
                    ),
                }
            )
