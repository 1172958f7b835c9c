"""Analyses of concurrent trips: network load, disruptions and connections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from triplake.functions.measures import sum_if
from triplake.functions.rules import DELAYED
from triplake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    period_start,
)
from triplake.operators.dominance import count_dominated
from triplake.operators.frames import alias_columns
from triplake.operators.joins import join_groups
from triplake.operators.ordered import SlicedOrder, sessionize_spans


def compute_hourly_peaks(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trains, and how many were delayed, for each hour with a departure.

    Uses a sweep line where departures count +1 and arrivals -1. The time of an hour's peak does not
    depend on the count at the start of the hour, so hours are processed independently and then
    combined with a running total.
    """
    deltas_expr = "stack(2, actual_departure, 1, actual_arrival, -1) AS (moment, step)"
    deltas = (
        trips.filter("actual_arrival > actual_departure")
        .selectExpr(deltas_expr, "delay_status")
        .groupBy("moment")
        .agg(
            *alias_columns(
                departures=expr("count_if(step > 0)"),
                change=F.sum("step"),
                delayed_change=sum_if(f"delay_status = '{DELAYED}'", "step"),
            )
        )
    )
    running_window = Window.partitionBy("hour_start").orderBy("moment")
    peak_sort_key = "struct(-rise, moment, rise, delayed_rise)"
    hourly_stats = (
        deltas.withColumn("hour_start", period_start("moment", HOUR))
        .withColumn("rise", F.sum("change").over(running_window))
        .withColumn("delayed_rise", F.sum("delayed_change").over(running_window))
        .groupBy("hour_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("departures", "change", "delayed_change")
            ),
            expr(f"min(if(departures > 0, {peak_sort_key}, NULL)) AS peak"),
        )
    )
    hourly_order = SlicedOrder([], ["hour_start"], period_index("hour_start", 30 * DAY))
    return hourly_order.running(
        hourly_stats,
        sums={"at_end": "change", "delayed_at_end": "delayed_change"},
        keep="departures > 0",
    ).selectExpr(
        "hour_start",
        "departures",
        "at_end - change + peak.rise AS peak_underway",
        "peak.moment AS peak_at",
        "delayed_at_end - delayed_change + peak.delayed_rise AS delayed_at_peak",
    )


def find_disruption_episodes(trips: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize each station's delayed trips, splitting on gaps longer than `gap_minutes`."""
    gap_seconds = gap_minutes * MINUTE
    spans = (
        trips.filter(f"delay_status = '{DELAYED}' AND event_timestamp IS NOT NULL")
        .withColumn("period", period_index("event_timestamp", gap_seconds))
        .groupBy("current_station_id", "period", "operator")
        .agg(
            *alias_columns(
                started_at=F.min("event_timestamp"),
                ended_at=F.max("event_timestamp"),
                trips=count("*"),
                worst=F.max("delay_minutes"),
            )
        )
    )
    return sessionize_spans(
        spans,
        ["current_station_id"],
        gap_seconds,
        trips=F.sum("trips"),
        operators=count_distinct("operator"),
        max_delay_minutes=F.max("worst"),
    )


def count_connections(
    trips: DataFrame, min_minutes: int = 5, max_minutes: int = 30
) -> DataFrame:
    """Count the planned and missed onward connections for each arriving trip.

    A connection is another trip scheduled to leave the same station `min_minutes` to `max_minutes`
    after the scheduled arrival. It is missed if its actual departure is less than `min_minutes`
    after the actual arrival.

    Arrivals and departures are never joined pairwise, and those with equal times are aggregated
    first. Scheduled times are bucketed into periods as long as the connection window, so each
    window covers the end of one period and the start of the next. Reversing time in the first
    period turns both parts into prefix counts.
    """
    transfer_micros = min_minutes * MINUTE * MICROS_PER_SECOND
    period_micros = (max_minutes - min_minutes) * MINUTE * MICROS_PER_SECOND
    if period_micros <= 0:
        raise ValueError("max_minutes must be greater than min_minutes")

    departures = trips.dropna(
        subset=["origin_station_id", "scheduled_departure", "actual_departure"]
    ).selectExpr(
        "origin_station_id AS station",
        "unix_micros(scheduled_departure) AS planned",
        "unix_micros(actual_departure) AS actual",
    )
    wait_expr = "unix_micros(scheduled_departure) - unix_micros(scheduled_arrival)"
    is_self_match = f"""origin_station_id = destination_station_id AND actual_departure IS NOT NULL
                       AND {wait_expr} BETWEEN {transfer_micros} AND {transfer_micros + period_micros}"""
    earliest_transfer = f"unix_micros(actual_arrival) + {transfer_micros}"
    arrivals = trips.dropna(
        subset=["destination_station_id", "scheduled_arrival", "actual_arrival"]
    ).selectExpr(
        "trip_id",
        "destination_station_id AS station",
        f"unix_micros(scheduled_arrival) + {transfer_micros} AS planned",
        f"{earliest_transfer} AS actual",
        f"if({is_self_match}, 1, 0) AS itself",
        f"if({is_self_match} AND unix_micros(actual_departure) < {earliest_transfer}, 1, 0) AS itself_missed",
    )

    join_keys = ["station", "planned", "actual"]
    counts = count_dominated(
        _mirror_across_periods(
            departures.groupBy(*join_keys).agg(count("*").alias("weight")),
            period_micros,
            0,
        ),
        _mirror_across_periods(
            arrivals.select(*join_keys).distinct(), period_micros, 1
        ),
        cell=["station", "period", "mirrored"],
        probe_key=join_keys,
    )
    return join_groups(arrivals, counts, join_keys).selectExpr(
        "trip_id",
        "station AS destination_station_id",
        "reached - itself AS connections",
        "dominated - itself_missed AS missed",
    )


def _mirror_across_periods(
    stops: DataFrame, period_micros: int, periods_ahead: int
) -> DataFrame:
    """Emit each stop time-reversed in its period, and unreversed `periods_ahead` periods later."""
    offset = f"pmod(planned, {period_micros})"
    period = f"(planned - {offset}) div {period_micros}"
    stack_expr = f"stack(2, true, {period}, -{offset}, false, {period} + {periods_ahead}, {offset})"
    return stops.selectExpr(
        "*", f"{stack_expr} AS (mirrored, period, x)", "actual AS y"
    )
