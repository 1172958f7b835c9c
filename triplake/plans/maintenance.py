"""Lake maintenance jobs: delay reclassification, compaction and snapshot export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from triplake.functions import rules
from triplake.functions.times import utc_date
from triplake.operators.events import classify_delay, deduplicate_events
from triplake.operators.frames import alias_columns
from triplake.schema import BIGINT, TEMPORAL_REJECT_SCHEMA, record
from triplake.sources.files import Day
from triplake.sources.lake import Lake
from triplake.sources.silver import SilverTable
from triplake.sources.snapshot import Snapshot
from triplake.sources.tables import DatePartitionedTable, collect_days, to_day_set


def reclassify(silver: SilverTable, threshold: float) -> set[Day]:
    """Apply a new delay threshold to all Silver trips and return the rewritten partition dates.

    Only `is_delayed` and `delay_status` are updated. Partitions where neither changes are skipped.
    """
    silver.prepare()
    trips = silver.read_pinned()
    current_status = struct("is_delayed", "delay_status")
    new_status = struct(
        *alias_columns(
            is_delayed=rules.is_delayed(threshold),
            delay_status=rules.delay_status(threshold),
        )
    )
    changed_days = to_day_set(
        *trips.filter(current_status != new_status)
        .agg(collect_days("trip_date"))
        .first()
    )
    if changed_days:
        reclassified = classify_delay(silver.read_pinned(changed_days), threshold)
        silver.overwrite_days(
            reclassified, changed_days, arrivals=reclassified.limit(0)
        )
    return changed_days


def compact_bronze(raw_events: DataFrame, archive: DatePartitionedTable) -> None:
    """Overwrite the archive with typed, deduplicated events, partitioned by first ingest date."""
    events = deduplicate_events(raw_events)
    archive.prepare()
    archive.overwrite_days(
        events.withColumn(archive.date_column, utc_date("first_ingested_at")),
        archive.stored_days(),
    )


def compact_temporal_rejects(rejects: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated rejects with a `copies` count and read the output back.

    `output_dir` must not exist yet. Removing the source directory is left to its owner.
    """
    deduplicated = rejects.groupBy(*TEMPORAL_REJECT_SCHEMA.names).agg(
        count("*").alias("copies")
    )
    deduplicated.write.json(output_dir, ignoreNullFields=False)
    reader = rejects.sparkSession.read.schema(
        record(TEMPORAL_REJECT_SCHEMA, copies=BIGINT)
    )
    return reader.json(output_dir, mode="FAILFAST")


def export_snapshot(lake: Lake, output_dir: str) -> None:
    """Export Bronze, Silver and both reject datasets to a snapshot for testing queries and loads."""
    snapshot = Snapshot(lake.spark, output_dir)
    for df, target in (
        (lake.bronze.events(), snapshot.bronze),
        (lake.silver.read_pinned(), snapshot.silver),
        (lake.schema_rejects.read(), snapshot.schema_rejects),
        (lake.temporal_rejects.read(), snapshot.temporal_rejects),
    ):
        df.select(*target.schema.names).write.parquet(target.location)
