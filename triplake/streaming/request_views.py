"""Live views over a stream of raw requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window

from triplake.functions.measures import STATUS_COLUMNS, percentage
from triplake.functions.rules import has_valid_time_order
from triplake.operators.events import get_latest_events, with_delay
from triplake.operators.frames import alias_columns, union_by_name
from triplake.operators.gate import select_accepted_events, validate_requests
from triplake.operators.payloads import IS_FIRST_ELEMENT
from triplake.streaming.outputs import BatchFolder
from triplake.streaming.view import KeyedView


class RejectRate(KeyedView):
    """Percentage of elements failing validation, in one-hour windows sliding every 15 minutes."""

    KEYS = ("window_start",)

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        count_exprs = {
            "requests": expr(f"count_if({IS_FIRST_ELEMENT})"),
            "received": count("element_no"),
            "rejected": expr(
                "count_if(element_no IS NOT NULL AND reason_code IS NOT NULL)"
            ),
        }
        return (
            validate_requests(stream_df, keep_empty_lists=True)
            .groupBy(window("received_at", "1 hour", "15 minutes"))
            .agg(*alias_columns(**count_exprs))
            .selectExpr("window.start AS window_start", *count_exprs)
            .withColumn("reject_pct", percentage("rejected", "received"))
        )


class LivePunctuality(KeyedView):
    """Trip counts per operator and delay status, using each trip's latest valid event."""

    KEYS = ("trip_id",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = BatchFolder(spark, f"{folder}/counts")

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        events = select_accepted_events(validate_requests(stream_df)).filter(
            has_valid_time_order()
        )
        return with_delay(get_latest_events(events)).select(
            "trip_id", "operator", "delay_status"
        )

    def _publish(self, updates_df: DataFrame, batch_no: int) -> None:
        """Update counts incrementally: add the updated trips and retract their previous values."""
        trips = self.changelog.publish(updates_df, batch_no)
        count_dfs = [_to_weighted_status_counts(trips, 1)]
        if batch_no:
            previous_trips = self.changelog.look_up(trips, batch_no - 1)
            count_dfs += [
                _to_weighted_status_counts(previous_trips, -1),
                self.counts.read(batch_no - 1),
            ]
        sum_exprs = (F.sum(name).alias(name) for name in ("trips", *STATUS_COLUMNS))
        self.counts.write(
            union_by_name(*count_dfs)
            .groupBy("operator")
            .agg(*sum_exprs)
            .filter("trips > 0"),
            batch_no,
        )

    def _published(self, batch_no: int) -> DataFrame:
        return self.counts.read(batch_no)


def _to_weighted_status_counts(trips: DataFrame, weight: int) -> DataFrame:
    status_exprs = (
        f"if(delay_status = '{status}', {weight}, 0) AS {name}"
        for name, status in STATUS_COLUMNS.items()
    )
    return trips.selectExpr("operator", f"{weight} AS trips", *status_exprs)
