"""Entry points that train each model on a snapshot and return its results."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from triplake.models import (
    arrival_delay,
    delay_risk,
    forecast,
    passengers,
    plausibility,
    station_types,
)
from triplake.sources.scratch import ScratchFolder
from triplake.sources.snapshot import Snapshot, silver_trips

# Default train/test cutoffs. Trips at or after the cutoff are held out.
HOLDOUT_START = datetime(2026, 3, 9, tzinfo=UTC)
FORECAST_START = date(2026, 3, 16)


def arrival_delay_model(
    spark: SparkSession, snapshot_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the predicted and actual arrival delay for each holdout trip."""
    trips = silver_trips(spark, snapshot_dir)
    return arrival_delay.backtest(trips, cutoff, ScratchFolder(spark).location)


def delay_risk_model(
    spark: SparkSession, snapshot_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return the predicted risk of an official delay and the outcome for each holdout trip."""
    return delay_risk.backtest(
        silver_trips(spark, snapshot_dir), cutoff, ScratchFolder(spark).location
    )


def passenger_count_imputation(
    spark: SparkSession, snapshot_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Estimate passenger counts for holdout trips and trips without a usable count."""
    return passengers.backtest(
        silver_trips(spark, snapshot_dir), cutoff, ScratchFolder(spark).location
    )


def station_profile_clusters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group stations into four clusters by their delay distribution."""
    return station_types.cluster_stations(silver_trips(spark, snapshot_dir))


def punctuality_forecast(
    spark: SparkSession, snapshot_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Forecast each operator's trip count and on-time rate for seven days."""
    return forecast.forecast_daily_punctuality(
        silver_trips(spark, snapshot_dir), start_date
    )


def implausible_event_scores(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Score each accepted, coherent event for telemetry anomalies and report what deviates."""
    snapshot = Snapshot(spark, snapshot_dir)
    events = snapshot.bronze.events()
    stations = snapshot.stations.read()
    return plausibility.score_events(events, stations, ScratchFolder(spark).location)
