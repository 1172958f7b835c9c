"""Reprocess rejected events that can be repaired unambiguously."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    is_variant_null,
    isnull,
    try_variant_get,
    when,
)

from triplake.functions.text import is_blank
from triplake.functions.times import utc_date
from triplake.operators.events import get_latest_events, parse_timestamps, to_silver
from triplake.operators.frames import alias_columns, union_by_name
from triplake.operators.gate import validate_elements
from triplake.operators.merge import Precedence, compute_merge_changes
from triplake.operators.payloads import get_string_field, with_parsed_json
from triplake.plans.ingest import split_by_destination
from triplake.plans.load import DEFAULT_SETTINGS, LoadSettings
from triplake.schema import SILVER_COLUMNS
from triplake.session import run_concurrently
from triplake.sources.lake import Lake
from triplake.sources.scratch import ScratchFolder
from triplake.sources.tables import collect_days, build_date_filter, to_day_set


def revalidate_with_stations(dead_letters: DataFrame, stations: DataFrame) -> DataFrame:
    """Backfill missing station ids by station name, then revalidate the dead letters.

    An id is backfilled if it is absent, null or blank and exactly one station has that exact name.
    """
    station_lookup = (
        stations.groupBy("station_name")
        .agg(*alias_columns(station_id=F.min("station_id"), namesakes=count("*")))
        .filter("namesakes = 1")
    )
    payloads = dead_letters.selectExpr(
        "reject_id", "rejected_at AS received_at", "original_payload AS own_text"
    )
    elements = with_parsed_json(payloads, "element", "own_text").withColumns(
        {
            "station_name": get_string_field("element", "current_station_name"),
            "sent_id": get_string_field("element", "current_station_id"),
        }
    )
    raw_station_id = try_variant_get("element", "$.current_station_id", "variant")
    is_id_missing = (
        isnull(raw_station_id) | is_variant_null(raw_station_id) | is_blank("sent_id")
    )
    return validate_elements(
        elements.join(station_lookup, "station_name", "left"),
        repairs={"current_station_id": when(is_id_missing, col("station_id"))},
    ).drop("sent_id", *station_lookup.columns)


def replay_schema_rejects(
    dead_letters: DataFrame, stations: DataFrame, lake: Lake
) -> None:
    """Replay recoverable dead letters into Bronze and store the rest with their remaining errors.

    Both outputs are partitioned by rejection date. Replay is idempotent for any set of dead
    letters: a recovered record is never added twice, and is removed from `lake.unrecovered`.
    """
    with ScratchFolder(lake.spark) as scratch, lake.bronze.staging.change() as change:
        pending = dead_letters.join(lake.recovered.read(), "reject_id", "left_anti")
        revalidated, metrics = scratch.keep_and_measure(
            revalidate_with_stations(pending, stations).withColumn(
                "day", utc_date("received_at")
            ),
            days=collect_days("day"),
        )
        days = to_day_set(metrics["days"])
        batch_id = f"replay-{uuid4().hex}"
        events, rejects = split_by_destination(revalidated)
        existing_rejects = lake.unrecovered.read().filter(
            build_date_filter("ingest_date", days)
        )
        unrecovered = union_by_name(
            rejects, existing_rejects.join(revalidated, "reject_id", "left_anti")
        )
        run_concurrently(
            lake.spark,
            lambda: lake.bronze.add(change, events, batch_id),
            lambda: lake.recovered.add(change, events, batch_id),
            lambda: lake.unrecovered.replace_days(change, unrecovered, days, batch_id),
        )


def swap_inverted_times(events: DataFrame) -> DataFrame:
    """Swap departure and arrival in each scheduled or actual pair where arrival is earlier."""
    swapped_columns = {}
    for prefix in ("scheduled", "actual"):
        departure = f"{prefix}_departure"
        arrival = f"{prefix}_arrival"
        swapped_columns[departure] = expr(
            f"if({arrival} < {departure}, {arrival}, {departure})"
        )
        swapped_columns[arrival] = expr(
            f"if({arrival} < {departure}, {departure}, {arrival})"
        )
    return events.withColumns(swapped_columns)


def repair_temporal_rejects(
    rejects: DataFrame, lake: Lake, settings: LoadSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Repair temporal rejects, upsert new or more recent trips into Silver and return the changes."""
    latest_events = get_latest_events(swap_inverted_times(parse_timestamps(rejects)))
    scratch = ScratchFolder(lake.spark)
    repaired_trips = scratch.keep(
        to_silver(latest_events, settings.threshold, settings.processed_at)
    )
    lake.silver.prepare()
    stored_trips = lake.silver.read_pinned(lake.silver.days_concerned(repaired_trips))
    changes = scratch.keep(
        compute_merge_changes(repaired_trips, stored_trips, Precedence.LATER_TIME)
    )
    lake.silver.merge(changes.selectExpr(*SILVER_COLUMNS))
    return changes
