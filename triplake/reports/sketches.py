"""Approximate traffic metrics computed from sketches of Bronze events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from triplake.operators.frames import alias_columns
from triplake.sources.tables import DatePartitionedTable

# 2^13 registers: at most 4 KB per sketch, with a standard error of about 1.2%.
_REGISTER_BITS = 13
# This many counters keep the frequent-items sketch's error below 0.1% of the row count.
_MAX_TRACKED_ITEMS = 4096
HOT_KEY_FIELDS = ("trip_id", "train_number", "current_station_id")


def store_trip_sketches(raw_events: DataFrame, table: DatePartitionedTable) -> None:
    """Write daily HyperLogLog trip sketches per station, overwriting whole date partitions."""
    # Hash the IDs first because the sketch ignores empty strings.
    trip_sketch = hll_sketch_agg(xxhash64("trip_id"), _REGISTER_BITS)
    daily_sketches = raw_events.groupBy("current_station_id", "ingest_date").agg(
        *alias_columns(reports=count("*"), trips=trip_sketch)
    )
    table.prepare()
    table.overwrite_days(daily_sketches)


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips per station and day, per station and overall, using only sketches.

    Filter the sketches by `ingest_date` first to get totals for a date range.
    """
    return sketches.rollup("current_station_id", "ingest_date").agg(
        F.sum("reports").alias("reports"),
        hll_sketch_estimate(hll_union_agg("trips")).alias("approx_trips"),
    )


def find_hot_keys(
    raw_events: DataFrame, fields: Sequence[str] = HOT_KEY_FIELDS
) -> DataFrame:
    """Find the values that each account for over 1% of events, in a single pass.

    The cutoff is an estimated share of 0.75%, to allow for the sketch's error.
    """
    min_share = 0.0075
    num_candidates = 2 * round(1 / min_share)
    top_k_entries = ", ".join(
        f"'{name}', approx_top_k({name}, {num_candidates}, {_MAX_TRACKED_ITEMS})"
        for name in fields
    )
    return (
        raw_events.selectExpr(
            "count(*) AS total_rows", f"map({top_k_entries}) AS frequent"
        )
        .selectExpr("total_rows", "explode(frequent) AS (field_name, items)")
        .selectExpr(
            "field_name", "inline(items) AS (field_value, approx_rows)", "total_rows"
        )
        .filter(f"field_value IS NOT NULL AND approx_rows > {min_share} * total_rows")
    )
