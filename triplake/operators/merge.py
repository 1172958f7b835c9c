"""Merge incoming trips into stored ones. Both sides hold at most one row per trip."""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit, struct

from triplake.operators.events import recency_key
from triplake.schema import RECENCY_ORDER


class Precedence(Enum):
    """Policy for when an incoming row replaces the stored row for the same trip."""

    ALWAYS = "always"
    """Even if it is older. Right for a load that has read all of Bronze."""

    LATER_EVENT = "later_event"
    """If it ranks higher by time and all tie-breaks. Right for loads of a part of Bronze."""

    LATER_TIME = "later_time"
    """If it was sent strictly later. Right for repaired events, which must not win a tie."""


def join_stored_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add a `stored` struct to each incoming row: the stored row for its trip, or null."""
    return incoming.join(
        stored.selectExpr("trip_id", "struct(*) AS stored"), "trip_id", "left"
    )


def stored_recency_key() -> Column:
    """Return the equivalent of `recency_key` for the `stored` struct."""
    return expr(f"struct({', '.join(f'stored.{name}' for name in RECENCY_ORDER)})")


def compute_merge_changes(
    incoming: DataFrame, stored: DataFrame, precedence: Precedence
) -> DataFrame:
    """Return the incoming rows to insert or update, with `change_type` and `previous_date`."""
    should_update = {
        Precedence.ALWAYS: lit(True),
        Precedence.LATER_EVENT: recency_key() > stored_recency_key(),
        Precedence.LATER_TIME: struct("event_timestamp")
        > struct("stored.event_timestamp"),
    }[precedence]
    # The outer join cannot broadcast `incoming`, its preserved side, but this semi join can. A
    # small batch filters the table during the scan; a large one reuses one shuffle for both joins.
    matched = stored.join(incoming.select("trip_id"), "trip_id", "left_semi")
    return (
        join_stored_rows(incoming, matched)
        .filter(isnull("stored.trip_id") | should_update)
        .selectExpr(
            *incoming.columns,
            "if(stored.trip_id IS NULL, 'insert', 'update') AS change_type",
            "stored.trip_date AS previous_date",
        )
    )


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return `stored` with the incoming rows inserted or replaced by `trip_id`."""
    return stored.join(incoming.select("trip_id"), "trip_id", "left_anti").unionByName(
        incoming
    )
