"""Ingestion: route each request element to either Bronze or the dead-letter folder."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    sort_array,
    when,
    xxhash64,
)

from triplake.functions.times import utc_date
from triplake.operators.frames import alias_columns, union_by_name
from triplake.operators.gate import (
    select_accepted_events,
    build_dead_letters,
    validate_requests,
)
from triplake.schema import RECEIPT_ARRAY_COLUMNS, REQUEST_SCHEMA
from triplake.session import run_concurrently
from triplake.sources.lake import Lake
from triplake.sources.scratch import ScratchFolder
from triplake.sources.staging import StagedChange


def ingest(requests: DataFrame, lake: Lake, batch_id: str | None = None) -> None:
    """Validate requests and append the results to the lake. Bad input never fails the job.

    Writes are append-only and idempotent, so rerunning an interrupted job creates no duplicates.
    With a `batch_id`, that batch is ingested exactly once. Without one, the requests must come from
    `read_requests`, and each source file is ingested exactly once.
    """
    if batch_id is None and "file_id" not in requests.columns:
        raise ValueError(
            "requests that do not come from files need an explicit batch id"
        )
    with ScratchFolder(lake.spark) as scratch, lake.bronze.staging.change() as change:
        if batch_id is None:
            new_files = scratch.keep(
                requests.select("file_id")
                .distinct()
                .join(lake.ingested_files.read(), "file_id", "left_anti")
            )
            if new_files.isEmpty():
                return
            batch_id = f"files-{uuid4().hex}"
            requests = requests.join(new_files, "file_id", "left_semi")
            lake.ingested_files.add(change, new_files, batch_id)
        _route_requests(requests, lake, batch_id, change, scratch)


def split_by_destination(validation_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the Bronze rows and dead-letter rows, deriving `ingest_date` from `received_at`."""
    dated_results = validation_results.withColumn(
        "ingest_date", utc_date("received_at")
    )
    return (
        select_accepted_events(dated_results).withColumnRenamed(
            "received_at", "ingested_at"
        ),
        build_dead_letters(dated_results).withColumnRenamed(
            "received_at", "rejected_at"
        ),
    )


def _route_requests(
    requests: DataFrame,
    lake: Lake,
    batch_id: str,
    change: StagedChange,
    scratch: ScratchFolder,
) -> None:
    reject_id = xxhash64(lit(batch_id), "request_id", "element_no")
    # Repartition: validation costs far more than a shuffle, and a log may be a few unsplittable files.
    num_partitions = lake.spark.sparkContext.defaultParallelism
    repartitioned = requests.select(*REQUEST_SCHEMA.names).repartition(
        num_partitions, "request_id"
    )
    validation_results = validate_requests(repartitioned).withColumn(
        "reject_id", when(isnotnull("reason_code"), reject_id)
    )
    events, dead_letters = split_by_destination(scratch.keep(validation_results))
    run_concurrently(
        lake.spark,
        lambda: lake.bronze.add(change, events, batch_id),
        lambda: lake.schema_rejects.add(change, dead_letters, batch_id),
    )


def issue_receipts(
    requests: DataFrame, lake: Lake, batch_id: str | None = None
) -> DataFrame:
    """Store and return a receipt for each request. Call with the same arguments as `ingest`.

    A receipt counts the request's `received`, `accepted` and `rejected` elements. Its `bronze_keys`
    and `dlq_keys` arrays list, in order, each element's file in Bronze or the dead-letter folder.
    Each receipt is created only once, from the data that was actually written.
    """
    if batch_id is not None:
        _store_receipts(requests, lake, batch_id)
        return lake.receipts.read(batch_id).select(*lake.receipts.RECORD.names)

    file_batches = lake.ingested_files.read().select("file_id", "batch_id")
    ingested_requests = ScratchFolder(lake.spark).keep(
        requests.drop("body").join(file_batches, "file_id")
    )
    pending_requests = ingested_requests.join(
        lake.receipts.read(), ["batch_id", "request_id"], "left_anti"
    )
    for (pending_batch_id,) in pending_requests.select("batch_id").distinct().collect():
        _store_receipts(
            ingested_requests.filter(col("batch_id") == pending_batch_id),
            lake,
            pending_batch_id,
        )
    receipts = lake.receipts.read().join(
        ingested_requests, ["batch_id", "request_id"], "left_semi"
    )
    return receipts.select(*lake.receipts.RECORD.names)


def explode_receipts(receipts: DataFrame) -> DataFrame:
    """Explode both receipt arrays to one row per entry; an empty receipt yields a row of nulls."""
    entry_arrays = ", ".join(
        f"transform({name}, (entry, entry_no) -> struct('{name}' AS list_name, entry_no, entry))"
        for name in RECEIPT_ARRAY_COLUMNS
    )
    return receipts.selectExpr(
        "request_id", f"inline_outer(concat({entry_arrays}))"
    ).selectExpr(
        "request_id",
        "entry.element_no",
        "list_name",
        "entry_no",
        "substring_index(entry.location, '/batch_id=', 1) AS folder",
        "entry.location",
    )


def _store_receipts(requests: DataFrame, lake: Lake, batch_id: str) -> None:
    entry_dfs = (
        folder.read(batch_id).selectExpr(
            "request_id", "ingest_date", f"struct(element_no, location) AS {name}"
        )
        for folder, name in zip(
            (lake.bronze, lake.schema_rejects), RECEIPT_ARRAY_COLUMNS
        )
    )
    request_dates = requests.select(
        "request_id", utc_date("received_at").alias("ingest_date")
    )
    accepted_count, rejected_count = map(count, RECEIPT_ARRAY_COLUMNS)
    # collect_list is bounded by the size of the request body, which already fit in a single row.
    receipts = (
        union_by_name(request_dates, *entry_dfs)
        .groupBy("request_id")
        .agg(
            F.min("ingest_date").alias("ingest_date"),
            *alias_columns(
                received=accepted_count + rejected_count,
                accepted=accepted_count,
                rejected=rejected_count,
            ),
            *(
                sort_array(collect_list(name)).alias(name)
                for name in RECEIPT_ARRAY_COLUMNS
            ),
        )
    )
    lake.receipts.write(receipts, batch_id)
