"""Helpers to pass input rows through an operator, join results back to them, and sample them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from triplake.operators.frames import with_pushdown_barrier

# Results are joined to rows on both id and text hash, so ids may be null or duplicated.
ROW_KEY = ["row_id", "text_hash"]


def row_key_columns() -> list[Column]:
    """Return the non-null `ROW_KEY` columns, derived from `doc_id` and `text`."""
    text_hash = xxhash64("text")
    row_id = coalesce(col("doc_id").cast("long"), text_hash)
    return [row_id.alias("row_id"), text_hash.alias("text_hash")]


def pack_row() -> Column:
    """Pack all columns into the struct `row` to avoid name collisions with operator columns."""
    return struct("*").alias("row")


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Expand the struct `row` into top-level columns, adding or replacing `columns` by name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, allowing hot keys to be split across tasks.

    Adaptive execution splits a skewed join only if both sides are shuffled for it. Passing the keys
    through a generator keeps Spark from reusing the aggregate's own partitioning.
    """
    return rows.join(with_pushdown_barrier(aggregates, keys), list(keys), how)


def sample_rows(rows: DataFrame, size: int, *key_columns: str) -> DataFrame:
    """Sample at most `size` rows deterministically, taking the lowest hashes of `key_columns`.

    Rows are prefiltered by hash. Otherwise, every task would send `size` rows to a single node.
    """
    key_hash = xxhash64(*key_columns)
    fraction = min((2 * size + 100) / max(rows.count(), 1), 1.0)
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(size)
    )
