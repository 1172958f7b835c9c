"""Transform stored events into trips: parse and validate timestamps, deduplicate, apply rules."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    greatest,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from triplake.functions import rules
from triplake.functions.times import format_audit_timestamp, parse_timestamp, utc_date
from triplake.operators.frames import (
    with_pushdown_barrier,
    alias_columns,
    union_by_name,
)
from triplake.operators.ordered import SlicedOrder
from triplake.schema import EVENT_FIELDS, RECENCY_ORDER, SILVER_COLUMNS, TIME_FIELDS

TEMPORAL_VIOLATION = "TEMPORAL_LOGIC_VIOLATION"
_REPEATS_PER_BLOCK = 10_000

# Orders each trip's events by event time.
TRIP_TIMELINE = SlicedOrder(["trip_id"], ["event_timestamp"])


def parse_timestamps(
    raw_events: DataFrame, columns: Sequence[str] = TIME_FIELDS
) -> DataFrame:
    """Parse string columns as timestamps; unparseable values become null."""
    events = raw_events.withColumns({name: parse_timestamp(name) for name in columns})
    return with_pushdown_barrier(events, columns)


def coherent_events(raw_events: DataFrame) -> DataFrame:
    """Parse timestamps and return the events that pass temporal validation."""
    return parse_timestamps(raw_events).filter(rules.has_valid_time_order())


def deduplicate_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate events, including copies that differ only in their UTC offsets."""
    return (
        parse_timestamps(raw_events)
        .groupBy(*EVENT_FIELDS)
        .agg(
            *alias_columns(
                first_ingested_at=F.min("ingested_at"),
                last_ingested_at=F.max("ingested_at"),
                copies=count("*"),
            )
        )
    )


def event_digest() -> Column:
    """Return the 32-byte SHA-256 digest of all 15 event fields. Requires parsed timestamps."""
    fields = (
        unix_micros(name).alias(name) if name in TIME_FIELDS else name
        for name in EVENT_FIELDS
    )
    return unhex(sha2(to_json(struct(*fields)), 256))


def recency_key() -> Column:
    """Return a struct of all event fields except `trip_id` that sorts older events first."""
    return expr(f"struct({', '.join(RECENCY_ORDER)})")


def get_latest_events(
    events: DataFrame, per: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Return the latest event for each trip, or for each finer group that includes `trip_id`.

    Uses an aggregate rather than a window, so each task shuffles only one row per trip, even when
    a misbehaving producer causes heavy skew.
    """
    value_cols = [f"latest.{name}" for name in RECENCY_ORDER if name not in per]
    return (
        events.groupBy(*per)
        .agg(F.max(recency_key()).alias("latest"))
        .selectExpr(*per, *value_cols)
    )


def deduplicate_by_timestamp(events: DataFrame) -> DataFrame:
    """Keep one event per trip and non-null timestamp, breaking ties by `recency_key`."""
    timestamped_events = events.filter("event_timestamp IS NOT NULL")
    return get_latest_events(timestamped_events, per=("trip_id", "event_timestamp"))


def preaggregate_events(
    events: DataFrame, *preaggregated: DataFrame, suspect: date | None = None
) -> DataFrame:
    """Aggregate events that have an `ingest_date` into the rows a load needs, in a single pass.

    Temporally valid events are reduced to the latest per trip, with a null `reason_human`. Invalid
    events are grouped only with exact duplicates from the same `ingest_date`. The `events` column
    counts the input rows behind each output row. Pass results for other events as `preaggregated`
    to merge them in.

    Passing a `suspect` ingest date, which `preaggregated` must not cover, adds a `fallback` struct.
    For trips with a valid event on that date, it holds the latest valid event from any other date.
    Otherwise it is null.
    """
    is_invalid = isnotnull("reason_human")
    grouped = (
        union_by_name(events.withColumn("events", lit(1)), *preaggregated)
        .withColumn("reason_human", rules.inversion_reason())
        .groupBy(
            "trip_id",
            "reason_human",
            *alias_columns(
                ingest_date=when(is_invalid, col("ingest_date")),
                rejected=when(is_invalid, recency_key()),
            ),
        )
    )
    output_cols = ("trip_id", "latest.*", "reason_human", "ingest_date", "events")
    if suspect is None:
        return grouped.agg(
            *alias_columns(latest=F.max(recency_key()), events=F.sum("events"))
        ).select(*output_cols)

    # Each event feeds only one of the two max aggregates, so none is shuffled twice.
    is_suspect = col("ingest_date").eqNullSafe(lit(suspect))
    return (
        grouped.agg(
            *alias_columns(
                of_suspect=F.max(when(is_suspect, recency_key())),
                of_others=F.max(when(~is_suspect, recency_key())),
                events=F.sum("events"),
            )
        )
        .withColumn("latest", greatest("of_suspect", "of_others"))
        .withColumn("fallback", when(isnotnull("of_suspect"), col("of_others")))
        .select(*output_cols, "fallback")
    )


def expand_incoherent_events(preaggregated: DataFrame) -> DataFrame:
    """Expand the invalid events in `preaggregate_events` output back to one row per occurrence.

    Duplicates are split into blocks and repartitioned before the final explode, so large counts
    are expanded in parallel.
    """
    block_expr = f"explode(sequence(0, events - 1, {_REPEATS_PER_BLOCK})) AS done"
    repeat_expr = (
        f"explode(sequence(1, least(events - done, {_REPEATS_PER_BLOCK}))) AS repeat_no"
    )
    return (
        preaggregated.filter("reason_human IS NOT NULL")
        .selectExpr("*", block_expr)
        .repartition(
            preaggregated.sparkSession.sparkContext.defaultParallelism,
            *EVENT_FIELDS,
            "done",
        )
        .selectExpr("*", repeat_expr)
        .drop("events", "done", "repeat_no")
    )


def build_audit_records(events: DataFrame) -> DataFrame:
    """Return temporally invalid events with their reason, ingest date and UTC timestamp strings."""
    return (
        events.withColumn("reason_human", rules.inversion_reason())
        .filter("reason_human IS NOT NULL")
        .withColumns({name: format_audit_timestamp(name) for name in TIME_FIELDS})
        .withColumn("reason_code", lit(TEMPORAL_VIOLATION))
        .selectExpr(*EVENT_FIELDS, "reason_code", "reason_human", "ingest_date")
    )


def classify_delay(
    trips: DataFrame, threshold: float = rules.DELAY_THRESHOLD
) -> DataFrame:
    """Set `is_delayed` and `delay_status` from `delay_minutes`."""
    return trips.withColumns(
        {
            "is_delayed": rules.is_delayed(threshold),
            "delay_status": rules.delay_status(threshold),
        }
    )


def with_delay(
    events: DataFrame, threshold: float = rules.DELAY_THRESHOLD
) -> DataFrame:
    """Add `delay_minutes`, `is_delayed` and `delay_status`."""
    return classify_delay(
        events.withColumn("delay_minutes", rules.delay_minutes()), threshold
    )


def to_silver(
    events: DataFrame,
    threshold: float = rules.DELAY_THRESHOLD,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Project events onto the 20 Silver columns. `processed_at` defaults to the current time."""
    load_time = current_timestamp() if processed_at is None else lit(processed_at)
    return (
        with_delay(events, threshold)
        .withColumns(
            {"trip_date": utc_date("event_timestamp"), "processed_at": load_time}
        )
        .selectExpr(*SILVER_COLUMNS)
    )
