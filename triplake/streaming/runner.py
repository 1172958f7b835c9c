"""Helpers for starting streaming queries and replaying stored tables as streams."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from triplake.session import unless_configured
from triplake.sources import files
from triplake.sources.scratch import ScratchFolder
from triplake.sources.snapshot import Export

BatchHandler = Callable[[DataFrame, int], None]

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    folder: str,
    handle_batch: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls `handle_batch` per batch and checkpoints in `folder`.

    With a trigger `interval` such as "1 minute", the query runs until stopped. Otherwise it
    processes the available data and terminates. The last batch may be reprocessed after a restart.
    The first run fixes the number of state partitions at `spark.sql.shuffle.partitions`.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A streaming query copies the session config when it starts.
    with unless_configured(stream_df.sparkSession, _STATE_STORE_CONF):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(handle_batch)
            .start()
        )


def get_stream_batch_id(spark: SparkSession, folder: str, batch_no: int) -> str:
    """Return a batch ID that is stable across restarts but differs for a new checkpoint."""
    stream_id = files.read_json(spark, f"{folder}/checkpoint/metadata")["id"]
    return f"stream-{stream_id}-{batch_no}"


def get_last_committed_batch_no(spark: SparkSession, folder: str) -> int | None:
    """Return the last committed batch number, if any. Spark retains only recent commit files."""
    commit_files = files.list_folder(spark, f"{folder}/checkpoint/commits")
    return max((int(name) for name in commit_files if name.isdigit()), default=None)


def replay(export: Export, num_batches: int = 3) -> DataFrame:
    """Stream an export in roughly `num_batches` micro-batches, for backfills and test runs.

    Files are read in place. An export with too few files is first split into a scratch folder.
    """
    spark = export.spark
    location = export.location
    source_df = export.read()
    counts_df = source_df.agg(count_distinct("_metadata.file_path"), count("*"))
    file_count, row_count = counts_df.first()
    if file_count < num_batches:
        location = f"{ScratchFolder(spark).location}/feed"
        rows_per_file = math.ceil(
            row_count / num_batches / spark.sparkContext.defaultParallelism
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(location)
        file_count = len(files.glob_paths(spark, f"{location}/*.parquet"))
    files_per_batch = math.ceil(file_count / num_batches)
    reader = spark.readStream.schema(export.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(location)
