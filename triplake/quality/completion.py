"""Forward-fill nulls in each trip's latest event, which would overwrite known values on load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from triplake.operators.events import coherent_events, recency_key, with_delay
from triplake.schema import JOURNEY_TIMES, RECENCY_ORDER

# Trip-level attributes. The other fields are point-in-time values of a single event.
FORWARD_FILL_FIELDS = (
    "train_number",
    "operator",
    "origin_station_id",
    "destination_station_id",
    *JOURNEY_TIMES,
    "passengers_count",
)


def forward_fill_trips(raw_events: DataFrame) -> DataFrame:
    """Return each trip's latest valid event, with nulls filled from the last non-null value.

    A departure/arrival pair is left unchanged if filling it would put arrival before departure.
    `filled_fields` counts the filled nulls, the delay is recomputed from the filled times, and
    `previous_status` is the status a regular load assigns. Uses a single aggregation by trip.
    """
    trips = (
        coherent_events(raw_events)
        .groupBy("trip_id")
        .agg(
            F.max(recency_key()).alias("latest"),
            struct(*map(_last_non_null, FORWARD_FILL_FIELDS)),
        )
        .toDF("trip_id", "latest", "known")
    )
    filled_columns = {name: col(f"known.{name}") for name in FORWARD_FILL_FIELDS}
    for name in JOURNEY_TIMES:
        prefix = name.partition("_")[0]
        is_inverted = expr(f"known.{prefix}_arrival < known.{prefix}_departure")
        filled_columns[name] = when(is_inverted, col(name)).otherwise(
            filled_columns[name]
        )
    filled_flags = (
        f"int(latest.{name} IS NULL AND {name} IS NOT NULL)"
        for name in FORWARD_FILL_FIELDS
    )

    unfilled_trips = with_delay(trips.select("*", "latest.*"))
    return with_delay(
        unfilled_trips.withColumnRenamed("delay_status", "previous_status").withColumns(
            filled_columns
        )
    ).selectExpr(
        "trip_id",
        "current_station_id",
        "event_timestamp",
        *FORWARD_FILL_FIELDS,
        f"{' + '.join(filled_flags)} AS filled_fields",
        "delay_minutes",
        "delay_status",
        "previous_status",
    )


def _last_non_null(name: str) -> Column:
    """Build an aggregate that returns a field's most recent non-null value."""
    # Tie-breakers that sort after this field cannot affect its value, so they are omitted.
    sort_key = struct(*RECENCY_ORDER[: RECENCY_ORDER.index(name) + 1])
    return F.max(when(isnotnull(name), sort_key))[name].alias(name)
