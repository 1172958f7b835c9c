"""Entry points that run each network analysis on a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from triplake.network import propagation, routes, timetable, traffic
from triplake.sources.snapshot import Snapshot, bronze_events, silver_trips


def route_punctuality(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return punctuality and distance for each origin-destination pair."""
    snapshot = Snapshot(spark, snapshot_dir)
    return routes.summarize_by_route(snapshot.silver.read(), snapshot.stations.read())


def segment_delay_gain(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the delay gained on each segment between two stations."""
    return routes.compute_segment_delay_gains(bronze_events(spark, snapshot_dir))


def trains_underway_peak(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the peak number of concurrently running trains per hour."""
    return traffic.compute_hourly_peaks(silver_trips(spark, snapshot_dir))


def station_disruption_episodes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group each station's delayed trips into disruption episodes."""
    return traffic.find_disruption_episodes(silver_trips(spark, snapshot_dir))


def missed_connections(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the planned and missed connections for each arriving trip."""
    return traffic.count_connections(silver_trips(spark, snapshot_dir))


def knock_on_delay_chains(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Trace each delayed trip back to the trip where the delay originated."""
    return propagation.trace_knock_on_chains(silver_trips(spark, snapshot_dir))


def journey_delay_from_hub(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each day's earliest planned and actual arrivals from the busiest hub."""
    return propagation.find_journeys_from_hub(silver_trips(spark, snapshot_dir))


def service_run_calendar(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the run dates expected from each service's weekly pattern, and whether it ran."""
    return timetable.build_run_calendar(silver_trips(spark, snapshot_dir))
