"""Deterministic range partitioning. Unlike `repartitionByRange`, bounds are stable across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    expr,
    from_json,
    get,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from triplake.sources.scratch import ScratchFolder

MAX_RANGES = 100_000
_SAMPLE_PER_RANGE = 32
# Per-row overhead added to the text size, so that large numbers of empty texts are also split.
_KEY_BYTES = 16


def compute_range_ids(df: DataFrame, n_ranges: int) -> tuple[Column, int]:
    """Return a range id expression over the struct column `key`, and the number of ranges.

    Ranges have roughly equal row counts. Their bounds are evenly spaced keys from a sorted,
    hash-based sample. Only the bounds, at most `MAX_RANGES`, are collected to the driver.
    """
    n_ranges = max(1, min(n_ranges, MAX_RANGES))
    stride = max(1, df.count() // (n_ranges * _SAMPLE_PER_RANGE))
    sample = df.filter(pmod(xxhash64("key"), lit(stride)) == 0)
    n_bounds, bounds_json = (
        sample.agg(sort_array(collect_set("key")).alias("keys"))
        .selectExpr(
            f"filter(keys, (key, i) -> i > 0 AND i % ceil(size(keys) / {n_ranges}) = 0) AS bounds"
        )
        .selectExpr("size(bounds)", "to_json(bounds)")
        .first()
    )
    bounds = from_json(
        lit(bounds_json), f"array<{df.schema['key'].dataType.simpleString()}>"
    )

    def bisect(range_id: Column, step: Column) -> Column:
        reaches_bound = get(bounds, range_id + step - 1) <= col("key")
        return when(reaches_bound, range_id + step).otherwise(range_id)

    steps = lit([1 << bit for bit in range(n_bounds.bit_length(), -1, -1)])
    return aggregate(steps, lit(0), bisect), n_bounds + 1


def range_partition_by_id(docs: DataFrame, range_bytes: int) -> DataFrame:
    """Range-partition documents by id into sorted partitions of about `range_bytes` each.

    Returns `range_no`, `doc_id` and `text`. Null ids sort first, and rows with the same id are
    ordered by text hash. Null text becomes empty, and invalid UTF-8 bytes become replacement
    characters.

    The bounds come from a single scan that samples each row with probability proportional to its
    size, so ranges are narrower where long texts have neighbouring ids.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    key = struct(doc_id, xxhash64("text").alias("text_hash"))
    text = make_valid_utf8(coalesce("text", lit("")))
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _KEY_BYTES
    stride = lit(max(1, range_bytes // _SAMPLE_PER_RANGE))
    sampled_docs = docs.filter(pmod(xxhash64(lit("draw"), key), stride) < row_bytes)
    with ScratchFolder(docs.sparkSession) as scratch:
        sample, totals = scratch.keep_and_measure(
            sampled_docs.select(
                key.alias("key"), greatest(row_bytes, stride).alias("stands_for")
            ),
            bytes=expr("nvl(sum(stands_for), 0)"),
        )
        range_id, n_ranges = compute_range_ids(
            sample, totals["bytes"] // range_bytes + 1
        )
    return (
        docs.select(key.alias("key"), text.alias("text"))
        .withColumn("range_no", range_id)
        .repartitionById(n_ranges, "range_no")
        .sortWithinPartitions("key")
        .select("range_no", "key.doc_id", "text")
    )
