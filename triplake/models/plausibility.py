"""Detect anomalous events that pass both validation stages.

A few signals are extracted from each event. The normal range of each signal is fitted on all events
using percentiles, which are robust to the outliers being detected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide

from triplake.functions.geo import distance_km
from triplake.functions.rules import has_valid_time_order
from triplake.functions.times import HOUR, MINUTE, seconds_between
from triplake.network.routes import with_station
from triplake.operators.events import deduplicate_events, event_digest
from triplake.operators.frames import alias_columns
from triplake.operators.ordered import SlicedOrder
from triplake.operators.quantiles import percentile, with_cumulative_counts
from triplake.sources import files
from triplake.sources.scratch import ScratchFolder

# An event is implausible if a signal is at least this many range widths outside its normal range.
IMPLAUSIBILITY_THRESHOLD = 1.0
_NORMAL_PERCENTILES = (5, 95)
# Minimum width of a normal range, on the signal's transformed scale.
_MIN_RANGE = 1.0

_ID_COLUMNS = (
    "event_key",
    "trip_id",
    "event_id",
    "event_timestamp",
    "current_station_id",
)

# The transform applied to each signal: roughly linear near typical values, logarithmic beyond.
SIGNALS = {
    "minutes_ahead": "asinh(minutes_ahead / 2)",
    "hours_off_schedule": "asinh(hours_off_schedule)",
    "passengers": "asinh(passengers / 50)",
    "running_time_ratio": "asinh(2 * ln(running_time_ratio + 0.01))",
    "jump_kmh": "asinh(jump_kmh / 100)",
}


def extract_signals(raw_events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the `SIGNALS` for each deduplicated event with a valid time order.

    Signals that cannot be computed are null. `event_id` is not unique, so events are identified by
    `event_key`, a digest of all 15 fields.
    """
    scheduled_duration = seconds_between("scheduled_departure", "scheduled_arrival")
    actual_duration = seconds_between("actual_departure", "actual_arrival")
    schedule_offset = seconds_between("scheduled_departure", "event_timestamp")
    valid_events = deduplicate_events(raw_events).filter(has_valid_time_order())
    events = valid_events.withColumn("event_key", F.hex(event_digest())).select(
        *_ID_COLUMNS,
        *alias_columns(
            moment=coalesce("event_timestamp", "first_ingested_at"),
            lead=seconds_between("first_ingested_at", "event_timestamp"),
            hours_off_schedule=F.abs(schedule_offset) / HOUR,
            passengers=col("passengers_count"),
            running_time_ratio=try_divide(actual_duration, scheduled_duration),
        ),
    )
    station_coords = stations.select("station_id", "lat", "lon")
    event_order = SlicedOrder(["trip_id"], ["moment", "event_id", "event_key"])
    lagged_df = event_order.neighbours(
        with_station(events, station_coords, "current_station_id", "place"),
        ["moment", "place"],
    )
    elapsed_hours = (
        greatest(seconds_between("previous.moment", "moment"), lit(MINUTE)) / HOUR
    )
    return lagged_df.withColumns(
        {
            "minutes_ahead": F.expr(f"if(lead < 0, 0, lead) / {MINUTE}"),
            "jump_kmh": distance_km("previous.place", "place") / elapsed_hours,
        }
    ).select(*_ID_COLUMNS, *SIGNALS)


def fit_normal_ranges(signals_df: DataFrame) -> dict[str, tuple[float, float]]:
    """Return the lower and upper percentile of each transformed signal that has non-null values."""
    stack_args = ", ".join(
        f"'{name}', rint(100 * {expr}) / 100" for name, expr in SIGNALS.items()
    )
    histogram = (
        signals_df.selectExpr(f"stack({len(SIGNALS)}, {stack_args}) AS (signal, value)")
        .filter("value IS NOT NULL")
        .groupBy("signal", "value")
        .agg(count("*").alias("events"))
    )
    ranges = (
        with_cumulative_counts(histogram, ["signal"], "value", "events", slice_width=1)
        .groupBy("signal")
        .agg(*(percentile("value", percent) for percent in _NORMAL_PERCENTILES))
    )
    return {signal: (low, high) for signal, low, high in ranges.collect()}


def score(
    signals_df: DataFrame, normal_ranges: dict[str, tuple[float, float]]
) -> DataFrame:
    """Add the anomaly `score`, the top-scoring signal as `reason`, and the `implausible` flag."""
    candidates = ["struct(0D AS score, NULL::STRING AS reason)"]
    for name, (low, high) in normal_ranges.items():
        value = SIGNALS[name]
        width = max(high - low, _MIN_RANGE)
        excess = f"greatest({low} - {value}, {value} - {high}) / {width}"
        candidates.append(
            f"if({excess} > 0, struct({excess} AS score, '{name}' AS reason), NULL)"
        )
    top_signal = F.expr(f"array_max(array({', '.join(candidates)}))")
    return signals_df.withColumn("worst", top_signal).selectExpr(
        *signals_df.columns,
        "worst.*",
        f"worst.score >= {IMPLAUSIBILITY_THRESHOLD} AS implausible",
    )


def score_events(raw_events: DataFrame, stations: DataFrame, folder: str) -> DataFrame:
    """Score each event against the normal ranges saved in `folder`.

    If no ranges have been saved yet, fit them on these events and save them first.
    """
    spark = raw_events.sparkSession
    ranges_path = f"{folder}/normal_ranges.json"
    signals_df = extract_signals(raw_events, stations)
    if not files.exists(spark, ranges_path):
        signals_df = ScratchFolder(spark).keep(signals_df)
        files.create_json(spark, ranges_path, fit_normal_ranges(signals_df))
    return score(signals_df, files.read_json(spark, ranges_path))
