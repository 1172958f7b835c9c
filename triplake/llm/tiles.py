"""Split the pairwise comparisons in a candidate group of any size into bounded-size tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from triplake.llm.rows import join_aggregates

TILE_KEY = ["group", "low", "high"]


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (`TILE_KEY`) that needs it, adding its `chunk` index.

    `members` has `group`, `node`, `weight` (as a fraction of a full chunk) and a nullable `clique`.
    Each group is hash-partitioned into chunks, and a tile pairs the chunks `low` and `high`. Nodes
    in the same clique need not be compared, so chunks of a group's largest clique are never paired
    with each other. This keeps the tile count linear rather than quadratic for a large set of
    near-duplicates. Every other pair of members is covered by the tile of their two chunks.
    """
    chunk_plans = (
        members.groupBy("group", "clique")
        .agg(F.sum(col("weight").cast("decimal(20, 9)")).alias("weight"))
        .groupBy("group")
        .agg(
            expr("sum(weight) AS total"),
            expr(
                "max(struct(weight, clique)) FILTER (WHERE clique IS NOT NULL) AS core"
            ),
        )
        .selectExpr(
            "group",
            "core.clique AS core",
            "int(ceil(nvl(core.weight, 0))) AS core_chunks",
            "int(ceil(total - nvl(core.weight, 0))) AS loose_chunks",
        )
        .filter("loose_chunks > 0")
    )
    chunk_expr = (
        "if(clique = core, loose_chunks + pmod(xxhash64(node), core_chunks),"
        " pmod(xxhash64(node), loose_chunks))"
    )
    paired_chunks_expr = (
        "sequence(0, loose_chunks - 1 + if(clique = core, 0, core_chunks))"
    )
    return (
        join_aggregates(members, chunk_plans, "group")
        .selectExpr(
            "group",
            "node",
            "clique",
            f"{chunk_expr} AS chunk",
            f"explode({paired_chunks_expr}) AS other",
        )
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        .drop("other")
    )
