"""Live views over a stream of Bronze events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, spark_partition_id

from triplake.functions.rules import BAND_LIMITS, has_valid_time_order
from triplake.functions.times import HOUR, MINUTE, period_index, period_start
from triplake.operators.events import (
    coherent_events,
    event_digest,
    parse_timestamps,
    with_delay,
)
from triplake.operators.frames import alias_columns, union_by_name
from triplake.operators.ordered import sessionize_spans
from triplake.schema import EVENT_FIELDS, JOURNEY_TIMES
from triplake.sources.changelog import Changelog
from triplake.sources.scratch import ScratchFolder
from triplake.streaming.outputs import BatchFolder
from triplake.streaming.view import KeyedView, LiveView


class DistinctEvents(LiveView):
    """Deduplicated events, each appended in the batch where it first appears."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.output = BatchFolder(spark, f"{folder}/events")

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        # The state stores only digests. Deduplicate first with the input partition ID as a salt,
        # so that the copies of a heavily duplicated event are not all shuffled to one task.
        return (
            parse_timestamps(stream_df)
            .select(
                *EVENT_FIELDS,
                *alias_columns(digest=event_digest(), salt=spark_partition_id()),
            )
            .dropDuplicates(["digest", "salt"])
            .dropDuplicates(["digest"])
            .select(*EVENT_FIELDS)
        )

    def _publish(self, updates_df: DataFrame, batch_no: int) -> None:
        self.output.write(updates_df, batch_no)

    def _published(self, batch_no: int) -> DataFrame:
        return self.output.read_up_to(batch_no)


class StationBoard(KeyedView):
    """Report counts and delays per station and event-time hour, updated as late data arrives."""

    KEYS = ("current_station_id", "window_start")

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_delay(coherent_events(stream_df).filter("event_timestamp IS NOT NULL"))
            .withColumn("window_start", period_start("event_timestamp", HOUR))
            .groupBy(*self.KEYS)
            .agg(
                *alias_columns(
                    reports=count("*"),
                    delayed_reports=count_if("is_delayed"),
                    unknown_reports=count_if(isnull("delay_minutes")),
                    max_delay_minutes=F.max("delay_minutes"),
                )
            )
        )


class DelayAlerts(KeyedView):
    """One alert per trip and exceeded delay threshold, cleared when the trip recovers."""

    KEYS = ("trip_id", "level_minutes")

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        def build_alert_expr(threshold: int) -> str:
            exceeded_at = f"if(delay_minutes > {threshold}, event_timestamp, NULL)"
            return f"""struct({threshold} AS level_minutes,
                              min({exceeded_at}) AS raised_at,
                              max({exceeded_at}) AS last_exceeded_at,
                              max(event_timestamp) > max({exceeded_at}) AS cleared)"""

        return (
            with_delay(coherent_events(stream_df))
            .filter("event_timestamp IS NOT NULL AND delay_minutes IS NOT NULL")
            .groupBy("trip_id")
            .agg(
                expr(
                    f"array({', '.join(map(build_alert_expr, BAND_LIMITS))}) AS alerts"
                )
            )
            .selectExpr("trip_id", "inline(alerts)")
            .filter("raised_at IS NOT NULL")
        )

    def _publish(self, updates_df: DataFrame, batch_no: int) -> None:
        """Publish only new or changed alerts for the trips in this batch."""
        with ScratchFolder(self.spark) as scratch:
            alerts = scratch.keep(updates_df)
            if batch_no:
                previous_alerts = self.changelog.look_up(alerts, batch_no - 1)
                alerts = alerts.join(previous_alerts, alerts.columns, "left_anti")
            self.changelog.publish(alerts, batch_no)


class ReportingSessions(KeyedView):
    """Each trip's reporting sessions, split by gaps of inactivity.

    The state stores one span of reports per trip and 30-minute bucket, which is too short to contain
    a session gap. Each batch re-sessionizes the spans of only the trips in that batch.
    """

    KEYS = ("trip_id", "period")
    GAP = 30 * MINUTE

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.sessions = Changelog(spark, f"{folder}/sessions", ["trip_id"])

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_timestamps(stream_df, ["event_timestamp"])
            .filter("event_timestamp IS NOT NULL")
            .withColumn("period", period_index("event_timestamp", self.GAP))
            .groupBy(*self.KEYS)
            .agg(
                *alias_columns(
                    started_at=F.min("event_timestamp"),
                    ended_at=F.max("event_timestamp"),
                    reports=count("*"),
                )
            )
        )

    def _publish(self, updates_df: DataFrame, batch_no: int) -> None:
        updated_trip_ids = (
            self.changelog.publish(updates_df, batch_no).select("trip_id").distinct()
        )
        spans = self.changelog.look_up(updated_trip_ids, batch_no)
        sessions = sessionize_spans(
            spans, ["trip_id"], self.GAP, reports=F.sum("reports")
        )
        # The list is bounded: at most one session per trip per 30 minutes, at any event volume.
        sessions_agg = expr(
            "collect_list(struct(started_at, ended_at, reports)) AS sessions"
        )
        self.sessions.publish(sessions.groupBy("trip_id").agg(sessions_agg), batch_no)

    def _published(self, batch_no: int) -> DataFrame:
        return self.sessions.read(batch_no).selectExpr("trip_id", "inline(sessions)")


class OverdueTrips(KeyedView):
    """Departed trips that are over an hour past due with no arrival report from their destination.

    The clock is the latest `ingested_at` seen. A trip can become overdue without new events, so
    each batch publishes only the updated trips and the clock, and they are compared at read time.
    """

    KEYS = ("trip_id",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.clocks = BatchFolder(spark, f"{folder}/clock")

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        has_arrived = "actual_arrival IS NOT NULL AND current_station_id <=> destination_station_id"
        return (
            parse_timestamps(stream_df, JOURNEY_TIMES)
            .withColumn("coherent", has_valid_time_order())
            .groupBy("trip_id")
            .agg(
                *alias_columns(
                    departed_at=expr("min(if(coherent, actual_departure, NULL))"),
                    due_at=expr("max(if(coherent, scheduled_arrival, NULL))"),
                    last_heard_at=expr("max(if(coherent, ingested_at, NULL))"),
                    arrived=expr(f"bool_or(coherent AND {has_arrived})"),
                    clock=F.max("ingested_at"),
                )
            )
        )

    def _publish(self, updates_df: DataFrame, batch_no: int) -> None:
        clock_dfs = [self.changelog.publish(updates_df, batch_no).select("clock")]
        if batch_no:
            clock_dfs.append(self.clocks.read(batch_no - 1))
        self.clocks.write(
            union_by_name(*clock_dfs).agg(F.max("clock").alias("clock")), batch_no
        )

    def _published(self, batch_no: int) -> DataFrame:
        overdue_cutoff = (
            self.clocks.read(batch_no).selectExpr("clock - INTERVAL 1 HOUR").scalar()
        )
        active_trips = self.changelog.read(batch_no).filter(
            "departed_at IS NOT NULL AND NOT arrived"
        )
        return active_trips.filter(col("due_at") < overdue_cutoff).drop(
            "arrived", "clock"
        )
