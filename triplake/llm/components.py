"""Connected components for near-duplicate graphs with many small clusters and a few huge ones."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from triplake.llm.arrays import mix64, label_components
from triplake.sources.scratch import ScratchFolder


def component_roots(
    links: DataFrame, scratch: ScratchFolder, block_links: int = 200_000
) -> DataFrame:
    """Map each `node` to the `root` of its component, given materialised edges (`a`, `b`).

    Each iteration hash-partitions the edges into blocks of about `block_links` and contracts every
    block with union-find. If a node gets different roots in different blocks, those roots are
    linked in the next iteration, so a high-degree node is spread across all blocks and then costs
    one row per block. Roots are chosen by hash, so even a long chain shrinks geometrically.
    """
    root_mappings: list[DataFrame] = []
    num_links, keys = links.count(), ("a", "b")
    while num_links or not root_mappings:
        block = pmod(
            xxhash64(*keys, lit(len(root_mappings))), lit(num_links // block_links + 1)
        )
        mapping, metrics = scratch.keep_and_measure(
            links.select("a", "b", block.alias("block"))
            .groupBy("block")
            .applyInArrow(_contract_edges, "node long, rank long, root long")
            .groupBy("node")
            .agg(expr("sort_array(collect_set(struct(rank, root))).root AS roots")),
            links=expr("nvl(sum(size(roots) - 1), 0)"),
        )
        root_mappings.append(mapping.selectExpr("node", "roots[0] AS root"))
        links = mapping.selectExpr(
            "explode(slice(roots, 2, size(roots))) AS a", "roots[0] AS b"
        )
        links = links.distinct()
        num_links = metrics["links"]
        keys = ("a",)

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_roots = roots.selectExpr("node AS root", "root AS top")
        roots = scratch.keep(
            mapping.join(final_roots, "root", "left").selectExpr(
                "node", "nvl(top, root) AS root"
            )
        )
    return roots


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    ranks, index, inverse = np.unique(
        mix64(nodes).view(np.int64), return_index=True, return_inverse=True
    )
    roots = label_components(len(ranks), *np.split(inverse, 2))
    return pa.table(
        {"node": nodes[index], "rank": ranks[roots], "root": nodes[index][roots]}
    )
