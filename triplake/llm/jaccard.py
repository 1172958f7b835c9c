"""Group near-duplicate texts using an exact Jaccard similarity join on parity sketches.

1. Prefilter. By the pigeonhole principle, similar texts share several sketch blocks. A text with
   too few blocks that occur elsewhere cannot have a match, which rules out most of a corpus.
2. Join. The remaining texts are deduplicated and joined on their rarest blocks per size band.
   Blocks with the same minimum node id form one candidate group, so each text is in few groups.
3. Verify. Within bounded tiles of a group, pairs that are not yet connected are filtered by Hamming
   distance, then their shingles are compared exactly. Each tile emits only a spanning forest.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
)
from xxhash import xxh32_intdigest

from triplake.llm.arrays import run_start_mask, duplicate_mask
from triplake.llm.batches import (
    Batches,
    rows_to_batches,
    blocks,
    buffer_to_array,
    texts_to_buffer,
)
from triplake.llm.components import component_roots
from triplake.llm.parity import (
    BandSketch,
    JaccardThreshold,
    folded_sketches,
    shingle_sets,
)
from triplake.llm.rows import (
    ROW_KEY,
    join_aggregates,
    row_key_columns,
    unpack_row,
    pack_row,
)
from triplake.llm.tiles import TILE_KEY, replicate_to_tiles
from triplake.llm.words import WordOffsets, ngram_hashes, ngram_ranks, assign_word_ids
from triplake.session import get_shuffle_partitions, unless_configured
from triplake.sources.scratch import ScratchFolder

_TEXT_BYTES_PER_PART = 8 << 20
_SHINGLES_PER_CHUNK = 400_000
# Each step is materialised, so its shuffle files can be deleted before garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Shuffle record for the prefilter. The block fingerprint is truncated to 32 bits; the target
# partition implicitly encodes more of it.
_ENTRY_DTYPE = np.dtype([("block", "<u4"), ("row_id", "<i8")])


def similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_texts: int = 128,
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `group_size` for every row of `docs`.

    Each text is represented as a set of shingles of `shingle_words` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Two texts are linked if their Jaccard similarity
    is at least `threshold`, with no false negatives. `component_id` is the smallest id in the
    connected component, or null if all its ids are null. Null texts and texts without words have no
    shingles and no links. Repeated rows are treated as exact duplicates. `chunk_texts` only limits
    the work per task.

    `count_links` adds `n_links`, the number of other rows each row is linked to. This requires
    verifying every candidate pair, which takes quadratic time for a large group of near duplicates.
    """
    groups = _build_similarity_groups(
        docs, _JaccardTasks(shingle_words, threshold), chunk_texts, count_links
    )
    return groups.drop(*ROW_KEY, "is_first")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_texts: int = 128,
) -> DataFrame:
    """Keep exactly one row from each group in `similar_groups`: the one with the smallest id.

    Rows with the same id and text are deduplicated even if they have no words.
    """
    representatives = _build_similarity_groups(
        docs, _JaccardTasks(shingle_words, threshold), chunk_texts
    ).filter("is_first")
    representatives = representatives.select(ROW_KEY).distinct()
    packed_rows = docs.select(*row_key_columns(), pack_row()).dropDuplicates(ROW_KEY)
    return unpack_row(packed_rows.join(representatives, ROW_KEY, "left_semi"))


class _PairVerifier:
    """Verifies candidate pairs with a Hamming distance filter and an exact shingle comparison."""

    def __init__(
        self, texts: pa.ChunkedArray, n: int, similarity: JaccardThreshold
    ) -> None:
        self._sets = shingle_sets(
            *assign_word_ids(texts.combine_chunks()), n, ngram_ranks
        )
        self._sketches = folded_sketches(self._sets)
        sizes = np.array(list(map(len, self._sets)))
        self._allowed = similarity.max_difference(sizes[:, None] + sizes)

    def near(self, i: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the candidate indices after `i` whose sketches are within its Hamming bound."""
        indices = i + 1 + np.flatnonzero(candidate_mask[i + 1 :])
        distances = np.bitwise_count(self._sketches[indices] ^ self._sketches[i]).sum(
            1, np.int64
        )
        return indices[distances <= self._allowed[i, indices]]

    def are_similar(self, i: int, j: int) -> bool:
        difference = np.setxor1d(self._sets[i], self._sets[j], assume_unique=True)
        return len(difference) <= self._allowed[i, j]


class _JaccardTasks:
    """Executor-side steps of the join, for a given shingle length and threshold."""

    def __init__(self, shingle_words: int, threshold: float) -> None:
        if shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        self.n = shingle_words
        self.similarity = JaccardThreshold(threshold)

    def _sets(self, words: WordOffsets) -> list[np.ndarray]:
        return shingle_sets(words.hashes(), words.counts, self.n, ngram_hashes)

    def _sketches(
        self, batch: pa.RecordBatch, id_column: str
    ) -> Iterator[tuple[int, BandSketch]]:
        sets = self._sets(WordOffsets(batch["text"], bytes.lower))
        for text_id, hashes in zip(batch[id_column].to_pylist(), sets):
            if len(hashes):
                yield from (
                    (text_id, sketch) for sketch in self.similarity.sketches(hashes)
                )

    def deal_blocks(self, batches: Batches, num_partitions: int) -> Batches:
        """Partition sketch blocks by fingerprint, yielding packed `entries` for each `part`.

        A block that is already duplicated within a batch needs only one marker entry in its own
        partition. Its entries are sent together to a salted partition, so even the most frequent
        block does not cause skew.
        """
        for batch in blocks(batches, "text", _TEXT_BYTES_PER_PART):
            sketches = [
                (row_id, sketch.blocks)
                for row_id, sketch in self._sketches(batch, "row_id")
            ]
            if not sketches:
                continue
            row_ids, hashes = zip(*sketches)
            row_ids = np.repeat(row_ids, list(map(len, hashes)))
            hashes = np.concatenate(hashes)
            order = np.argsort(hashes)
            is_duplicate = duplicate_mask(hashes[order])
            marker_indices = order[is_duplicate & run_start_mask(hashes[order])]
            indices = np.concatenate(
                [order[is_duplicate], order[~is_duplicate], marker_indices]
            )
            partition_ids = (hashes[indices] >> 32).astype(np.int64)
            partition_ids[: is_duplicate.sum()] += xxh32_intdigest(row_ids)
            partition_ids %= num_partitions

            partition_order = np.argsort(partition_ids)
            partition_ids = partition_ids[partition_order]
            indices = indices[partition_order]
            entries = np.empty(len(indices), _ENTRY_DTYPE)
            entries["block"], entries["row_id"] = hashes[indices], row_ids[indices]
            starts = np.flatnonzero(run_start_mask(partition_ids))
            packed = buffer_to_array(
                entries.tobytes(),
                np.append(starts, len(indices)) * _ENTRY_DTYPE.itemsize,
            )
            yield pa.record_batch({"part": partition_ids[starts], "entries": packed})

    def screen(self, batches: Batches) -> Batches:
        """Yield shingle counts, plus normalised text and digest for rows sharing enough blocks."""
        for batch in blocks(batches, "text"):
            words = WordOffsets(batch["text"], bytes.lower)
            sets = self._sets(words)
            texts: list[bytes | None] = [None] * len(batch)
            for i, num_shared in enumerate(batch["shared"].to_pylist()):
                sketches = (
                    self.similarity.sketches(sets[i])
                    if num_shared and len(sets[i])
                    else ()
                )
                if any(sketch.needed <= num_shared for sketch in sketches):
                    texts[i] = b" ".join(words.text(i).split())
            digests = [
                text and blake2b(text, digest_size=16).digest() for text in texts
            ]
            yield (
                batch.select(["doc_id", *ROW_KEY])
                .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("text", pa.array(texts, pa.binary()))
            )

    def list_blocks(self, batches: Batches) -> Batches:
        long = pa.int64()
        schema = pa.schema(
            {"node": long, "band": long, "blocks": pa.list_(long), "needed": long}
        )
        for batch in blocks(batches, "text"):
            rows = (
                (node, band, hashes.view(np.int64), min_shared)
                for node, (band, hashes, min_shared) in self._sketches(batch, "node")
            )
            yield from rows_to_batches(rows, schema)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest over the tile's cliques that connects all similar texts."""
        verifier = _PairVerifier(tile["text"], self.n, self.similarity)
        labels = tile["clique"].to_numpy().copy()
        edges = []
        for i in range(len(tile)):
            for j in verifier.near(i, labels != labels[i]):
                if labels[j] != labels[i] and verifier.are_similar(i, j):
                    edges.append((labels[i], labels[j]))
                    labels[labels == labels[j]] = labels[i]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    def count(self, tile: pa.Table) -> pa.Table:
        """Count the rows linked to each text in a tile.

        To avoid double counting, a pair is counted only in the lowest group it shares.
        """
        verifier = _PairVerifier(tile["text"], self.n, self.similarity)
        group, low_chunk, high_chunk = (tile[column][0].as_py() for column in TILE_KEY)
        chunks = tile["chunk"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        lower_groups = [
            {g for g in groups if g < group} for groups in tile["groups"].to_pylist()
        ]
        link_counts = np.zeros(len(tile), np.int64)
        for i in range(len(tile)):
            for j in verifier.near(
                i, (chunks != chunks[i]) | (low_chunk == high_chunk)
            ):
                if lower_groups[i].isdisjoint(lower_groups[j]) and verifier.are_similar(
                    i, j
                ):
                    link_counts[[i, j]] += copy_counts[[j, i]]
        return pa.table({"digest": tile["digest"], "links": link_counts})


def _build_similarity_groups(
    docs: DataFrame, tasks: _JaccardTasks, chunk_texts: int, count_links: bool = False
) -> DataFrame:
    spark = docs.sparkSession
    with ScratchFolder(spark) as scratch, unless_configured(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        rows = scratch.keep(_prefilter_documents(docs, tasks))
        sort_key = expr("struct(doc_id IS NULL AS is_last, doc_id, text_hash)")
        nodes = scratch.keep(
            rows.filter("digest IS NOT NULL")
            .groupBy("digest", "n_shingles")
            .agg(
                first("text").alias("text"),
                F.min(sort_key).alias("first"),
                F.count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        members = scratch.keep(_candidate_groups(nodes, tasks, chunk_texts))
        nodes_with_roots = (
            nodes.drop("text", "n_shingles")
            .join(_find_components(members, nodes, tasks, scratch), "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
        groups = nodes_with_roots.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("copies").alias("size")
        )
        digest_stats = join_aggregates(
            nodes_with_roots.select("digest", "root"), groups, "root"
        )
        if count_links:
            digest_stats = digest_stats.join(
                _count_links(members, nodes, tasks), "digest"
            )
        grouped_rows = rows.join(digest_stats, "digest")
        singletons = rows.filter("digest IS NULL").withColumns(
            {"first": sort_key, "size": lit(1)}
        )
        return ScratchFolder(spark).keep(
            grouped_rows.unionByName(singletons, allowMissingColumns=True).select(
                "doc_id",
                *ROW_KEY,
                "n_shingles",
                col("first.doc_id").alias("component_id"),
                col("size").alias("group_size"),
                (col("first") == sort_key).alias("is_first"),
                *([expr("nvl(n_links, 0) AS n_links")] if count_links else []),
            )
        )


def _prefilter_documents(docs: DataFrame, tasks: _JaccardTasks) -> DataFrame:
    """Return every row, with `digest` and `text` set only if it may have a near duplicate.

    Truncated fingerprints and duplicate ids can only inflate the shared block count, so there are
    no false negatives.
    """
    rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"), *row_key_columns(), "text"
    )
    text_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = text_bytes // _TEXT_BYTES_PER_PART + 4 * get_shuffle_partitions(
        docs.sparkSession
    )
    shared_counts = (
        rows.select(*ROW_KEY, "text")
        # The salt for duplicate blocks depends on the batch's rows, so retries need the same order.
        .sortWithinPartitions(*ROW_KEY)
        .mapInArrow(
            lambda batches: tasks.deal_blocks(batches, num_partitions),
            "part long, entries binary",
        )
        .groupBy("part")
        .applyInArrow(_count_shared, "row_id long, shared long")
        .groupBy("row_id")
        .agg(F.sum("shared").alias("shared"))
    )
    return join_aggregates(rows, shared_counts, "row_id", how="left").mapInArrow(
        tasks.screen,
        "doc_id long, row_id long, text_hash long, n_shingles long, digest binary, text binary",
    )


def _count_shared(part: pa.Table) -> pa.Table:
    entries = np.frombuffer(
        texts_to_buffer(part["entries"].combine_chunks())[0], _ENTRY_DTYPE
    )
    order = np.argsort(entries["block"])
    matched_row_ids = entries["row_id"][order[duplicate_mask(entries["block"][order])]]
    row_ids, counts = np.unique(matched_row_ids, return_counts=True)
    return pa.table({"row_id": row_ids, "shared": counts})


def _candidate_groups(
    nodes: DataFrame, tasks: _JaccardTasks, chunk_texts: int
) -> DataFrame:
    """Assign nodes to candidate groups so that every similar pair shares a group.

    Returns `group`, `node`, the node's `weight` and the group's number of `chunks`. A match shares
    at least `needed` of a node's blocks, so the `needed - 1` most frequent can be skipped (prefix
    filtering).
    """
    node_blocks = (
        nodes.select("node", "text")
        .mapInArrow(
            tasks.list_blocks, "node long, band long, blocks array<long>, needed long"
        )
        .select("node", "band", "needed", explode("blocks").alias("block"))
    )
    block_stats = node_blocks.groupBy("block").agg(
        F.count("*").alias("holders"), F.min("node").alias("group")
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("holders"), "block"
    )
    weight_expr = (
        f"greatest(1 / {chunk_texts}, least(n_shingles / {_SHINGLES_PER_CHUNK}, 0.5))"
    )
    members = (
        join_aggregates(node_blocks, block_stats.filter("holders > 1"), "block")
        .repartition("node")
        .withColumn("place", row_number().over(frequency_window))
        .filter("place >= needed")
        .select("group", "node")
        .distinct()
        .join(nodes.selectExpr("node", f"{weight_expr} AS weight"), "node")
    )
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("texts"), ceil(F.sum("weight")).alias("chunks")
    )
    return join_aggregates(
        members, group_sizes.filter("texts > 1").drop("texts"), "group"
    )


def _find_components(
    members: DataFrame, nodes: DataFrame, tasks: _JaccardTasks, scratch: ScratchFolder
) -> DataFrame:
    """Return `node` and `root` for the connected components formed by verified links.

    The first pass hashes each member to up to two chunks of its group. This fully resolves
    single-chunk groups and connects large groups of near duplicates at linear cost. The second pass
    exhaustively compares the members of large groups that are still disconnected.
    """

    def find_edges(assignments: DataFrame, keys: list[str]) -> DataFrame:
        texts = assignments.join(nodes.select("node", "text"), "node").select(
            *keys, "clique", "text"
        )
        return scratch.keep(
            texts.groupBy(keys).applyInArrow(
                lambda tile: tasks.verify(tile), "a long, b long"
            )
        )

    chunks_expr = "transform(array(1, 2), draw -> pmod(xxhash64(node, group, draw), 2 * chunks - 1))"
    chunked = members.selectExpr(
        "*", "node AS clique", f"explode(array_distinct({chunks_expr})) AS chunk"
    )
    roots = component_roots(find_edges(chunked, ["group", "chunk"]), scratch)

    large_groups = members.filter("chunks > 1").join(roots, "node", "left")
    new_edges = find_edges(
        replicate_to_tiles(large_groups.withColumn("clique", coalesce("root", "node"))),
        TILE_KEY,
    )
    if new_edges.isEmpty():
        return roots
    return component_roots(new_edges.union(roots.select("node", "root")), scratch)


def _count_links(
    members: DataFrame, nodes: DataFrame, tasks: _JaccardTasks
) -> DataFrame:
    """Return `n_links` per `digest`, counting its other copies and all copies of similar texts."""
    texts = nodes.join(
        members.groupBy("node").agg(collect_set("group").alias("groups")), "node"
    )
    return (
        replicate_to_tiles(members.withColumn("clique", lit(None).cast("long")))
        .join(texts.select("node", "digest", "text", "copies", "groups"), "node")
        .groupBy(TILE_KEY)
        .applyInArrow(lambda tile: tasks.count(tile), "digest binary, links long")
        .union(nodes.selectExpr("digest", "copies - 1"))
        .groupBy("digest")
        .agg(F.sum("links").alias("n_links"))
    )
