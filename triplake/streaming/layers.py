"""Streaming jobs that keep the Bronze and Silver layers up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.times import utc_date
from triplake.operators.merge import Precedence
from triplake.plans.ingest import ingest
from triplake.plans.load import DEFAULT_SETTINGS, LoadSettings, load
from triplake.sources.lake import Lake
from triplake.streaming.runner import start_stream, get_stream_batch_id


def start_ingest_stream(
    requests: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Route each element of incoming requests exactly once to Bronze or the error folder."""
    folder = lake.stream_folder("ingest")

    def ingest_batch(batch_df: DataFrame, batch_no: int) -> None:
        ingest(batch_df, lake, get_stream_batch_id(lake.spark, folder, batch_no))

    return start_stream(requests, folder, ingest_batch, interval)


def start_load_stream(
    raw_events: DataFrame,
    lake: Lake,
    settings: LoadSettings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming Bronze events into Silver. The table itself is the stream's only state."""
    folder = lake.stream_folder("load")
    if "ingest_date" not in raw_events.columns:
        raw_events = raw_events.withColumn("ingest_date", utc_date("ingested_at"))

    def load_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_id = get_stream_batch_id(lake.spark, folder, batch_no)
        load(batch_df, lake, settings, Precedence.LATER_EVENT, batch_id)

    return start_stream(raw_events, folder, load_batch, interval)
