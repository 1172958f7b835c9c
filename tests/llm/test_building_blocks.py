import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.llm import plain
from triplake.llm.components import component_roots
from triplake.llm.ranges import range_partition_by_id, compute_range_ids
from triplake.llm.tiles import replicate_to_tiles
from triplake.llm.words import WordOffsets
from triplake.sources.scratch import ScratchFolder

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x00", "a", "é", " ", "abcdefgh", "x" * 31]
)


@settings(deadline=None)
@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join)))
def test_word_offsets_match_reference_and_hashes_are_one_to_one(texts):
    words = WordOffsets(pa.array(["skipped", *texts], pa.string()).slice(1))
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in plain.split(text)]
    assert list(words.counts) == [len(plain.split(text)) for text in texts]
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_components_of_chain_star_and_random_graphs_across_blocks(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)] + [
        (400, node) for node in range(401, 700)
    ]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(170)]
    with ScratchFolder(spark) as scratch:
        edges_df = scratch.keep(spark.createDataFrame(edges, "a long, b long"))
        nodes_by_root = defaultdict(set)
        for node, root in component_roots(edges_df, scratch, block_links=100).collect():
            nodes_by_root[root].add(node)
    expected = plain.connected_components(1000, edges)
    assert set(map(frozenset, nodes_by_root.values())) == {
        frozenset(expected[a]) for a, _ in edges
    }


def test_tiles_cover_all_non_clique_pairs_and_scale_linearly_with_clique_size(spark):
    members_df = spark.range(430).selectExpr(
        "1 AS group", "id AS node", "0.1 AS weight", "if(id < 400, 7, NULL) AS clique"
    )
    nodes_by_tile = defaultdict(list)
    for row in replicate_to_tiles(members_df).collect():
        nodes_by_tile[row.low, row.high].append(row.node)
    covered_pairs = {
        pair
        for nodes in nodes_by_tile.values()
        for pair in combinations(sorted(nodes), 2)
    }
    assert covered_pairs >= {(a, b) for b in range(400, 430) for a in range(b)}
    assert max(map(len, nodes_by_tile.values())) < 50
    assert len(nodes_by_tile) <= 3 * 43


def test_ranges_are_ordered_and_balanced_with_skewed_key_prefix(spark):
    keys_df = spark.range(6000).selectExpr(
        "struct(if(id % 3 = 0, NULL, id % 50) AS hot, id) AS key"
    )
    range_id_col, num_ranges = compute_range_ids(keys_df, 6)
    range_ids = [
        row[0] for row in keys_df.orderBy("key").select(range_id_col).collect()
    ]
    assert range_ids == sorted(range_ids)
    assert set(range_ids) == set(range(num_ranges))
    assert max(Counter(range_ids).values()) < 1600
    assert compute_range_ids(keys_df.filter(lit(False)), 6)[1] == 1


def test_id_ranges_are_balanced_by_bytes_when_long_texts_are_adjacent(spark):
    text_expr = "repeat('x', if(id < 400, 2000, 20)) AS text"
    docs = spark.range(10_000).selectExpr("id AS doc_id", text_expr)
    ranges = range_partition_by_id(docs, range_bytes=100_000).groupBy("range_no")
    sizes = [size for _, size in ranges.agg(F.sum(length("text"))).collect()]
    assert sum(sizes) == 400 * 2000 + 9600 * 20
    assert max(sizes) < 160_000
