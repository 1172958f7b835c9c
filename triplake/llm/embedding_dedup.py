"""Cluster near-duplicate embeddings with a forest of random-projection trees.

1. Route each distinct vector through every tree, following both branches when it is near a split.
2. Find candidates by comparing sign sketches within each leaf. A vector belongs to many leaves,
   and only its 32-byte sketch is shuffled to all of them.
3. Verify candidates. Full vectors are shuffled only to the leaves where their sketch had a match.
4. Merge the verified links into connected components.
"""

import math
from collections.abc import Iterator
from functools import partial
from statistics import mode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    first,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from triplake.llm.arrays import label_components
from triplake.llm.batches import Batches, rows_to_batches, texts_to_buffer
from triplake.llm.components import component_roots
from triplake.llm.forest import Forest
from triplake.llm.rows import join_aggregates, sample_rows
from triplake.llm.sign_sketch import (
    hamming_threshold,
    hamming_distances,
    compute_sign_sketches,
)
from triplake.llm.tiles import TILE_KEY, replicate_to_tiles
from triplake.sources.scratch import ScratchFolder

_ROUTED_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "clique": pa.int64(),
        "leaves": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)
_VALID_EMBEDDING_SQL = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)
_MIN_CLIQUE_SIZE = 8


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    leaf_size: int = 256,
    sample_size: int = 4096,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`) row.

    Vectors that share a leaf of the forest are linked if their cosine similarity, in double
    precision, is at least `threshold`. `component_id` is the smallest id in the connected
    component, and `kept` is true for rows with that id. Vectors that are null, empty or zero, or
    that contain a null or non-finite value, have no links. Vectors of different dimensions are
    never linked. Duplicate rows are linked to each other.

    The forest is fitted on at most `sample_size` distinct vectors and then indexes the full input.
    It uses enough trees to reach the target `recall` for pairs exactly at the threshold; recall is
    higher for more similar pairs. The sketch prefilter adds a false-negative rate of at most one in
    a billion. Oversized leaves are compared in tiles. Exact duplicates are compared once, and links
    within a clique (a cluster so tight that every pair must match) are counted without comparison.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    spark = vectors.sparkSession
    digest = f"if({_VALID_EMBEDDING_SQL}, struct(xxhash64(embedding), xxhash64(1, embedding)), NULL) AS digest"
    hashed_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding", digest)
    valid_df = hashed_df.where("digest IS NOT NULL")
    with ScratchFolder(spark) as scratch:
        nodes = scratch.keep(
            valid_df.groupBy("digest")
            .agg(
                first("embedding").alias("embedding"),
                F.min("vec_id").alias("first_id"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        centres, sample = _find_cliques(_sample_vectors(nodes, sample_size), threshold)
        depth = math.ceil(math.log2(max(nodes.count() / leaf_size, 1)))
        forest = Forest.fit(sample, depth, threshold, recall)
        routes = scratch.keep(
            nodes.select("node", "embedding").mapInArrow(
                partial(
                    _route_to_leaves,
                    forest=forest,
                    centres=centres,
                    threshold=threshold,
                ),
                from_arrow_schema(_ROUTED_SCHEMA),
            )
        )
        verified_links = (
            scratch.keep(_find_candidates(routes, threshold, leaf_size))
            .join(routes.drop("sketch"), "node")
            .join(nodes.select("node", "embedding", "copies"), "node")
            .groupBy(TILE_KEY)
            .applyInArrow(
                lambda tile: _compare_tile(tile, threshold),
                "node long, links long, hub long",
            )
        )
        links = scratch.keep(
            verified_links.unionByName(_links_in_cliques(routes, nodes))
        )
        roots = component_roots(
            links.where("node != hub").selectExpr("node AS a", "hub AS b"), scratch
        )

        labelled_nodes = (
            nodes.drop("embedding")
            .join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(roots, "node", "left")
            .selectExpr(
                "digest",
                "first_id",
                "nvl(root, node) AS root",
                "nvl(links, 0) + copies - 1 AS n_links",
            )
        )
        components = labelled_nodes.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        clustered_df = valid_df.join(
            join_aggregates(labelled_nodes, components, "root"), "digest"
        )
        invalid_df = hashed_df.where("digest IS NULL").selectExpr(
            "vec_id", "0L", "vec_id"
        )
        return ScratchFolder(spark).keep(
            clustered_df.select("vec_id", "n_links", "component_id")
            .union(invalid_df)
            .withColumn("kept", expr("vec_id <=> component_id"))
        )


def _normalise_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid vectors of the same dimension to a matrix with L2-normalised rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_vectors(nodes: DataFrame, size: int) -> np.ndarray:
    """Sample vectors by digest and return those of the most common dimension, normalised."""
    sample = (
        sample_rows(nodes, size, "digest").select("embedding").toArrow()["embedding"]
    )
    if not len(sample):
        return np.ones((1, 1))
    dims = pc.list_value_length(sample).to_numpy()
    return _normalise_vectors(sample.filter(dims == mode(dims)))


def _clique_cosine(threshold: float) -> float:
    """Return the minimum cosine similarity to a centre required for clique membership.

    Two vectors within half the threshold angle of the same centre are guaranteed to be linked.
    """
    return math.cos(math.acos(threshold) / 2) + 1e-9


def _find_cliques(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of dense clusters, and the sample with each cluster reduced to its centre.

    Left in the sample, a dense cluster would contain the split medians and spill into both
    branches at every level.
    """
    centres = [np.empty((0, sample.shape[1]))]
    unassigned = np.ones(len(sample), bool)
    for neighbours in sample @ sample.T >= threshold:
        members = neighbours & unassigned
        if members.sum() >= _MIN_CLIQUE_SIZE:
            total = sample[members].sum(axis=0, keepdims=True)
            centres.append(total / np.linalg.norm(total))
            unassigned &= ~members
    return np.vstack(centres), np.vstack([sample[unassigned], *centres])


def _route_to_leaves(
    batches: Batches, forest: Forest, centres: np.ndarray, threshold: float
) -> Batches:
    def route_rows() -> Iterator[tuple]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                vectors = _normalise_vectors(dim_batch["embedding"])
                cliques = [None] * len(vectors)
                if centres.shape[1] == dim:
                    in_clique = vectors @ centres.T >= _clique_cosine(threshold)
                    cliques = [row.argmax() if row.any() else None for row in in_clique]
                leaves = forest.leaves(vectors)
                sketches = map(bytes, compute_sign_sketches(vectors))
                yield from zip(dim_batch["node"].to_pylist(), cliques, leaves, sketches)

    return rows_to_batches(route_rows(), _ROUTED_SCHEMA)


def _find_candidates(routes: DataFrame, threshold: float, leaf_size: int) -> DataFrame:
    """Return the tile key, `chunk` and `node` of leaf members with a sketch match in that tile."""
    max_distance = hamming_threshold(threshold)
    members = routes.selectExpr(
        "explode(leaves) AS group", "node", "clique", f"1 / {2 * leaf_size} AS weight"
    )
    tiled_df = replicate_to_tiles(members).drop("clique")
    columns = tiled_df.columns

    def filter_by_sketch(tile: pa.Table) -> pa.Table:
        sketches, _ = texts_to_buffer(tile["sketch"].combine_chunks())
        is_candidate = (hamming_distances(sketches) <= max_distance) & _tile_pair_mask(
            tile
        )
        return tile.select(columns).filter(is_candidate.any(axis=1))

    sketches_df = tiled_df.join(routes.drop("leaves"), "node")
    return sketches_df.groupBy(TILE_KEY).applyInArrow(filter_by_sketch, tiled_df.schema)


def _tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of the row pairs to compare in a tile.

    Excludes pairs in the same clique and, if the tile spans two chunks, pairs in the same chunk.
    """
    nodes = tile["node"].to_numpy()
    chunks = tile["chunk"].to_numpy()
    cliques = pc.coalesce(tile["clique"], pa.array(~nodes)).to_numpy()
    mask = cliques[:, None] != cliques
    if tile["low"][0] != tile["high"][0]:
        mask &= chunks[:, None] != chunks
    return mask


def _links_in_cliques(routes: DataFrame, nodes: DataFrame) -> DataFrame:
    members = routes.where("clique IS NOT NULL").join(
        nodes.select("node", "copies"), "node"
    )
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("hub")
    )
    # Safe to broadcast: there is one row per centre, and fewer centres than sample vectors.
    return members.join(broadcast(cliques), "clique").selectExpr(
        "node", "rows - copies AS links", "hub"
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's count of matching rows and component root (`hub`) within a tile.

    A pair is counted only in its lowest shared leaf, so pairs never need to be materialised.
    """
    leaf = tile["group"][0].as_py()
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _normalise_vectors(tile["embedding"])
    adjacency = np.triu(vectors @ vectors.T >= threshold) & _tile_pair_mask(tile)
    adjacency |= adjacency.T

    active = np.flatnonzero(adjacency.any(axis=1))
    leaves = tile["leaves"].take(active).combine_chunks()
    row_indices = leaves.value_parent_indices().to_numpy()
    leaf_ids = leaves.flatten().to_numpy()
    lower_leaves, col_indices = np.unique(
        leaf_ids[leaf_ids < leaf], return_inverse=True
    )
    membership = np.zeros((len(active), len(lower_leaves)), np.float32)
    membership[row_indices[leaf_ids < leaf], col_indices] = 1
    adjacency = adjacency[np.ix_(active, active)] & (membership @ membership.T == 0)

    roots = label_components(len(active), *np.nonzero(adjacency))
    link_counts = adjacency @ copies[active]
    result = pa.table(
        {"node": nodes[active], "links": link_counts, "hub": nodes[active][roots]}
    )
    return result.filter(link_counts > 0)
