"""Metrics for the operations dashboard."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit

from triplake.functions.measures import sum_if
from triplake.operators.frames import alias_columns, union_by_name
from triplake.reports import punctuality
from triplake.sources.reader import SilverSource
from triplake.sources.scratch import ScratchFolder

KPI_ITEMS = (
    "total_trips",
    "delayed_trips",
    "on_time_pct",
    "avg_delay_minutes",
    "max_delay_minutes",
)
WORST_MIN_DELAY, WORST_LIMIT = 10, 100


class Layer(Protocol):
    """A readable data layer backed by a lake directory or a snapshot export."""

    def exists(self) -> bool: ...

    def refresh(self) -> None: ...

    def read(self) -> DataFrame: ...


def build_panels(silver: SilverSource) -> DataFrame:
    """Return all four panels as `panel`, `item` and `amount`, from one fresh Silver file listing.

    The result is materialized eagerly, so later loads cannot affect it.
    """
    silver.refresh()
    # No panel shows station names, so avoid reading that column.
    trips = silver.read_pinned().withColumn("current_station_name", lit(""))
    panels = {
        "kpi": punctuality.kpis(trips).unpivot([], list(KPI_ITEMS), "item", "amount"),
        "bands": punctuality.delay_bands(trips),
        "stations": punctuality.build_station_chart(trips).select(
            "current_station_id", "avg_delay_minutes"
        ),
        "worst": punctuality.late_trips(trips, WORST_MIN_DELAY, WORST_LIMIT).select(
            "trip_id", "delay_minutes"
        ),
    }
    metrics = union_by_name(
        *(
            df.toDF("item", "amount").selectExpr(
                f"'{panel}' AS panel", "item", "CAST(amount AS DOUBLE) AS amount"
            )
            for panel, df in panels.items()
        )
    )
    return ScratchFolder(silver.spark).keep(metrics)


def get_layer_status(
    bronze: Layer, silver: SilverSource, schema_rejects: Layer, temporal_rejects: Layer
) -> DataFrame:
    """Return a single row with the current row count of each layer.

    A missing layer is not an error, and an interrupted merge is counted as if it had completed.
    """
    layers = {"bronze": bronze, "schema": schema_rejects, "temporal": temporal_rejects}
    counts = []
    for name, layer in layers.items():
        if layer.exists():
            layer.refresh()
            counts.append(
                layer.read().selectExpr(f"'{name}' AS layer", "count(*) AS rows")
            )
    if silver.exists():
        trips = silver.read_committed()
        silver_stats = trips.selectExpr(
            "count(*) AS rows", "max(processed_at) AS loaded"
        )
    else:
        silver_stats = silver.spark.sql(
            "SELECT NULL::BIGINT AS rows, NULL::TIMESTAMP_LTZ AS loaded"
        )

    silver_rows = expr("sum(if(layer = 'silver', rows, NULL))")
    return union_by_name(silver_stats.withColumn("layer", lit("silver")), *counts).agg(
        *alias_columns(
            raw_events=sum_if("layer = 'bronze'", "rows"),
            silver_ready=isnotnull(silver_rows),
            silver_rows=silver_rows,
            latest_load=F.max("loaded"),
            schema_rejected=sum_if("layer = 'schema'", "rows"),
            temporal_rejected=sum_if("layer = 'temporal'", "rows"),
        )
    )
