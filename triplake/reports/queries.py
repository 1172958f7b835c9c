"""Report queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from triplake.reports import (
    breakdowns,
    dashboard,
    history,
    lookup,
    punctuality,
    sketches,
    statistics,
    trends,
)
from triplake.sources.lake import Lake
from triplake.sources.reader import SilverReader
from triplake.sources.snapshot import Snapshot, bronze_events, silver_trips

OPERATOR_DAYS_STATEMENT = """
    SELECT trip_date,
           count(*) AS trips,
           count_if(operator = :operator_name) AS operator_trips,
           count_if(operator = :operator_name AND delay_minutes > :min_delay) AS operator_late
    FROM train_events
    GROUP BY trip_date
"""


def punctuality_kpis(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return on-time, delayed and unknown trip counts, with the mean and maximum delay."""
    return punctuality.kpis(silver_trips(spark, snapshot_dir))


def delayed_trips(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the 50 most delayed trips among those more than 5 minutes late."""
    return punctuality.late_trips(silver_trips(spark, snapshot_dir))


def worst_delays(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ten trips with the largest delays."""
    return punctuality.worst_trips(silver_trips(spark, snapshot_dir))


def worst_delays_per_station(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top three late trips by delay per station and date."""
    return punctuality.rank_worst_trips_per_station(silver_trips(spark, snapshot_dir))


def station_delay_ranking(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the 20 stations with the highest mean delay."""
    return punctuality.stations_by_delay(silver_trips(spark, snapshot_dir))


def station_chart_labels(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the labels and values for the station chart."""
    return punctuality.build_station_chart(silver_trips(spark, snapshot_dir))


def operator_punctuality(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rank operators by trip count, with their mean delay and on-time percentage."""
    return punctuality.operators_by_volume(silver_trips(spark, snapshot_dir))


def operator_delay_ranking(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Rank non-null operators by mean delay."""
    return punctuality.operators_by_delay(silver_trips(spark, snapshot_dir))


def delay_distribution(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count trips per official delay band."""
    return punctuality.delay_bands(silver_trips(spark, snapshot_dir))


def dashboard_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the metrics for all four dashboard panels."""
    return dashboard.build_panels(Snapshot(spark, snapshot_dir).silver)


def layer_status_board(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each layer's row count and whether Silver is ready."""
    snapshot = Snapshot(spark, snapshot_dir)
    return dashboard.get_layer_status(
        snapshot.bronze,
        snapshot.silver,
        snapshot.schema_rejects,
        snapshot.temporal_rejects,
    )


def adhoc_sql(
    spark: SparkSession,
    snapshot_dir: str,
    operator_name: str = "O'Drummel Link",
    min_delay: float = 10,
) -> DataFrame:
    """Count one operator's total and late trips per day using a parameterized SQL query."""
    reader = SilverReader(Snapshot(spark, snapshot_dir).silver)
    parameters = {"operator_name": operator_name, "min_delay": min_delay}
    return reader.sql(OPERATOR_DAYS_STATEMENT, parameters)


def trip_lookup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return a `found` flag and the matching Silver row, if any, for each lookup."""
    snapshot = Snapshot(spark, snapshot_dir)
    return lookup.find_trips(snapshot.silver.read(), snapshot.lookups.read())


def trip_state_as_of(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the trip's state in Bronze as of each lookup's request time."""
    snapshot = Snapshot(spark, snapshot_dir)
    return lookup.get_states_as_of(snapshot.bronze.events(), snapshot.lookups.read())


def trip_state_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each trip's delay status history with validity intervals."""
    return history.build_status_history(bronze_events(spark, snapshot_dir))


def punctuality_as_reported(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconstruct the counts that each nightly load would have published."""
    return history.reconstruct_nightly_counts(bronze_events(spark, snapshot_dir))


def punctuality_cube(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate punctuality by operator, station and week, with all subtotals."""
    return breakdowns.cube(silver_trips(spark, snapshot_dir))


def departure_hour_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Aggregate punctuality by weekday and hour of departure."""
    return breakdowns.summarize_by_departure_hour(silver_trips(spark, snapshot_dir))


def threshold_sensitivity(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each operator's punctuality at every threshold from 0 to 60 minutes."""
    return breakdowns.summarize_by_threshold(silver_trips(spark, snapshot_dir))


def refund_exposure(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Sum delayed passengers and passenger delay minutes."""
    return breakdowns.compute_refund_exposure(silver_trips(spark, snapshot_dir))


def delay_recovery_matrix(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure the change in delay between departure and arrival for each operator."""
    return breakdowns.build_recovery_matrix(silver_trips(spark, snapshot_dir))


def punctuality_rolling_week(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each operator's daily, rolling 7-day and prior 7-day punctuality."""
    return trends.compute_rolling_weekly_metrics(silver_trips(spark, snapshot_dir))


def station_delay_anomalies(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Score each station's daily delayed trip count against its previous four weeks."""
    return trends.detect_station_anomalies(silver_trips(spark, snapshot_dir))


def chronic_delay_streaks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find services that were delayed on three or more consecutive days."""
    return trends.find_delay_streaks(silver_trips(spark, snapshot_dir))


def delay_percentiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute exact delay percentiles per operator and overall."""
    return statistics.compute_exact_percentiles(silver_trips(spark, snapshot_dir))


def approx_delay_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate delay percentiles per station and overall."""
    return statistics.compute_approx_percentiles(silver_trips(spark, snapshot_dir))


def audit_sample(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return a reproducible sample of up to 20 trips per operator and status."""
    return statistics.stratified_sample(silver_trips(spark, snapshot_dir))


def approx_distinct_trips(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Store daily sketches per station, and estimate distinct trips from them."""
    table = Lake.sandbox(spark).trip_sketches
    sketches.store_trip_sketches(bronze_events(spark, snapshot_dir), table)
    return sketches.estimate_distinct_trips(table.read())


def approx_hot_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the trips, trains and stations that each account for over 1% of Bronze rows."""
    return sketches.find_hot_keys(Snapshot(spark, snapshot_dir).bronze.read())
