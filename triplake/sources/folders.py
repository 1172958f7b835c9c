"""The JSON layers: Bronze, the error folders and their associated metadata.

Each stores JSON Lines with explicit nulls under `ingest_date=.../batch_id=...`. Batches are
immutable, so their files can be referenced by receipts and consumed by streams.

JSON repeats every field name in every row, so batches that cover entire dates are written
`compressed`, as gzip. Readers handle both plain and compressed files.
"""

import logging
import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    regexp_extract,
)
from pyspark.sql.types import StructType

from triplake import schema
from triplake.functions.times import format_iso_timestamp
from triplake.schema import BIGINT, DATE, INT, STRING, TIMESTAMP, record
from triplake.sources import files
from triplake.sources.files import Day
from triplake.sources.staging import StagedChange, StagingArea

log = logging.getLogger(__name__)

_ELEMENT_KEY_SCHEMA = record(request_id=BIGINT, element_no=INT)
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 250_000}
# Both single-line and multiline events begin with a brace at the start of a line.
_EVENT_TEXT_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n{"}


class StagedBatch(NamedTuple):
    """A batch staged by `JsonFolder.draft` but not yet committed to a folder."""

    location: str


class JsonFolder:
    """A JSON dataset with schema `RECORD`, partitioned by `PARTITIONS` and then by batch."""

    RECORD: StructType
    PARTITIONS = record(ingest_date=DATE)

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location
        self.staging = StagingArea(spark, location)

    def exists(self) -> bool:
        """Return whether anything has been written yet."""
        return files.exists(self.spark, self.location)

    def refresh(self) -> None:
        """Invalidate the session's cache for this folder."""
        self.spark.catalog.refreshByPath(self.location)

    def stored_days(self) -> set[Day]:
        """Return the dates that have a partition."""
        return files.list_partition_days(self.spark, self.location, "ingest_date")

    def write(self, df: DataFrame, batch_id: str, compressed: bool = False) -> None:
        """Append a batch idempotently, skipping it if `batch_id` is already committed."""
        with self.staging.change() as change:
            self.add(change, df, batch_id, compressed)

    def draft(
        self, change: StagedChange, df: DataFrame, batch_ids: Sequence[str]
    ) -> list[StagedBatch]:
        """Stage several compressed batches in one pass. A row's `batch_no` indexes `batch_ids`.

        Within the same change, any folder of this type accepts a staged batch in place of a
        DataFrame.
        """
        location = f"{change.new_folder(self.location).location}/drafts"
        batch_id = get(
            lit([_validate_batch_id(name) for name in batch_ids]), "batch_no"
        )
        self._write_files(df, location, batch_id, compressed=True, apart=["batch_no"])
        batches = [
            StagedBatch(f"{location}/batch_no={batch_no}")
            for batch_no in range(len(batch_ids))
        ]
        for batch in batches:
            files.create_folder(self.spark, batch.location)
        return batches

    def add(
        self,
        change: StagedChange,
        data: DataFrame | StagedBatch,
        batch_id: str,
        compressed: bool = False,
    ) -> None:
        """Append a batch like `write`, as part of an existing staged change."""
        marker = f"{self.location}/_batches/{_validate_batch_id(batch_id)}"
        if files.exists(self.spark, marker):
            log.warning(
                "%s already has the batch %s, and keeps it", self.location, batch_id
            )
            return
        staged = self._stage(change, data, batch_id, compressed)
        for name in files.list_leaf_partitions(
            self.spark, staged, len(self.PARTITIONS) + 1
        ):
            change.move(f"{staged}/{name}", f"{self.location}/{name}")
        change.move(staged, marker)

    def replace_batch(self, df: DataFrame, batch_id: str) -> None:
        """Overwrite a batch in the partitions present in `df`. Use only for reproducible data."""
        with self.staging.change() as change:
            staged = self._stage(change, df, batch_id)
            for name in files.list_leaf_partitions(
                self.spark, staged, len(self.PARTITIONS) + 1
            ):
                change.retire(self.location, name)
                change.move(f"{staged}/{name}", f"{self.location}/{name}")

    def replace_days(
        self,
        change: StagedChange,
        data: DataFrame | StagedBatch,
        days: Collection[Day],
        batch_id: str,
    ) -> None:
        """Overwrite the given date partitions with one batch, which may be derived from them."""
        staged = self._stage(change, data, batch_id, compressed=True)
        self.remove_days(change, days)
        for name in files.list_leaf_partitions(self.spark, staged, 1):
            change.move(f"{staged}/{name}", f"{self.location}/{name}")

    def remove_days(self, change: StagedChange, days: Collection[Day]) -> None:
        for day in days:
            change.retire(
                self.location, files.format_partition_name("ingest_date", day)
            )

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read all rows or a single batch, adding each row's source file as `location`."""
        folders = self._folders_of(batch_id)
        df = (
            self.spark.read.schema(
                record(self.RECORD, self.PARTITIONS, batch_id=STRING)
            )
            .options(
                **_JSON_OPTIONS, **({"basePath": self.location} if folders else {})
            )
            .json(folders, mode="FAILFAST")
        )
        return _with_location(df)

    def _folders_of(self, batch_id: str | None) -> list[str]:
        if batch_id is None:
            return [self.location] if self.exists() else []
        partition_glob = "".join(f"/{name}=*" for name in self.PARTITIONS.names)
        return files.glob_paths(
            self.spark, f"{self.location}{partition_glob}/batch_id={batch_id}"
        )

    def _stage(
        self,
        change: StagedChange,
        data: DataFrame | StagedBatch,
        batch_id: str,
        compressed: bool = False,
    ) -> str:
        """Write a batch to staging and return its path. Missing columns read back as null.

        A `StagedBatch` is moved rather than rewritten, unless it is on another file system.
        """
        staged = f"{change.new_folder(self.location).location}/rows"
        if isinstance(data, StagedBatch):
            if files.try_move(self.spark, data.location, staged):
                return staged
            data = type(self)(self.spark, data.location).read()
        self._write_files(data, staged, lit(_validate_batch_id(batch_id)), compressed)
        return staged

    def _write_files(
        self,
        df: DataFrame,
        location: str,
        batch_id: Column,
        compressed: bool,
        apart: Sequence[str] = (),
    ) -> None:
        columns = [name for name in self.RECORD.names if name in df.columns]
        partition_columns = [*apart, *self.PARTITIONS.names]
        (
            self._encode(df)
            .selectExpr(*columns, *partition_columns)
            # Avoid small files for low-volume dates and split skewed dates across tasks.
            .hint("rebalance", *partition_columns)
            .withColumn("batch_id", batch_id)
            .write.options(ignoreNullFields=False, **_JSON_OPTIONS)
            .options(**(_GZIP_OPTIONS if compressed else {}))
            .partitionBy(*partition_columns, "batch_id")
            .json(location)
        )

    def _encode(self, df: DataFrame) -> DataFrame:
        return df


class BronzeFolder(JsonFolder):
    """Accepted, normalized events, each linked to its source request or dead-letter record.

    External writers may add files anywhere in the folder, as JSON Lines or as a single multiline
    event. All read methods include these files: `ingested_at` defaults to the file modification
    time, and `ingest_date` is null outside a date partition. Malformed JSON fails the read.
    """

    RECORD = record(schema.BRONZE_EVENT_SCHEMA, _ELEMENT_KEY_SCHEMA, reject_id=BIGINT)

    def read(self, batch_id: str | None = None) -> DataFrame:
        return self._parse(self._texts(self._folders_of(batch_id)), self.RECORD)

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read like `read`, listing only the given date partitions."""
        by_day = self._names_by_day()
        names = (name for day in days for name in by_day.get(day, ()))
        return self._parse(
            self._texts([f"{self.location}/{name}" for name in names]), self.RECORD
        )

    def events(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read events for the given dates, or for all dates by default.

        Returns the 15 event fields (timestamps as strings), `ingested_at` and `ingest_date`.
        """
        df = self.read() if days is None else self.read_days(days)
        return df.select(*schema.BRONZE_EVENT_SCHEMA.names, "ingest_date")

    def stream(self) -> DataFrame:
        """Stream the same rows as `events` as files arrive. A missing file fails the stream."""
        reader = self.spark.readStream.options(
            **_EVENT_TEXT_OPTIONS, **files.STREAM_ALL_FILES_OPTIONS
        )
        return self._parse(reader.text(self.location), schema.BRONZE_EVENT_SCHEMA).drop(
            "location"
        )

    def versions(self) -> dict[Day, str]:
        """Return a fingerprint per ingest date that changes whenever files are added to it."""
        return {
            day: files.compute_fingerprint(
                self.spark, *(f"{self.location}/{name}" for name in names)
            )
            for day, names in self._names_by_day().items()
        }

    def _names_by_day(self) -> dict[Day, list[str]]:
        names: dict[Day, list[str]] = {}
        for name in files.list_folder(self.spark, self.location):
            if not name.startswith(("_", ".")):
                names.setdefault(
                    files.parse_partition_day(name, "ingest_date"), []
                ).append(name)
        return names

    def _texts(self, locations: list[str]) -> DataFrame:
        return self.spark.read.options(**_EVENT_TEXT_OPTIONS).text(locations)

    def _parse(self, text_df: DataFrame, event_schema: StructType) -> DataFrame:
        # `lineSep` consumes the opening brace of every event but the first in a file, so restore
        # it. It also misses indented events, which need a separate split.
        json_sql = r"if(value RLIKE r'^\s*\{', value, '{' || value)"
        split_sql = rf"split({json_sql}, r'(?<=\}})\s*\n\s*(?=\{{)')"
        day = regexp_extract("location", "^ingest_date=([^/]*)", 1)
        return (
            _with_location(text_df.filter(r"value RLIKE r'\S'"))
            .selectExpr(
                "location",
                "_metadata.file_modification_time AS written_at",
                rf"explode(if(contains(value, '\n'), {split_sql}, array({json_sql}))) AS text",
            )
            .withColumn("event", from_json("text", event_schema, {"mode": "FAILFAST"}))
            .select(
                "event.*",
                day.try_cast(DATE).alias("ingest_date"),
                "location",
                "written_at",
            )
            .withColumn("ingested_at", coalesce("ingested_at", "written_at"))
            .drop("written_at")
        )

    def _encode(self, df: DataFrame) -> DataFrame:
        """Format timestamp columns as ISO strings, leaving string-typed time fields unchanged."""
        ts_columns = [
            name for name in schema.TIME_FIELDS if df.schema[name].dataType == TIMESTAMP
        ]
        return df.withColumns({name: format_iso_timestamp(name) for name in ts_columns})


class SchemaRejectFolder(JsonFolder):
    """One dead-letter record per element failing contract validation, partitioned by reason too."""

    RECORD = record(schema.SCHEMA_REJECT_SCHEMA, _ELEMENT_KEY_SCHEMA)
    PARTITIONS = record(ingest_date=DATE, reason=STRING)

    def _encode(self, df: DataFrame) -> DataFrame:
        return df.withColumn("reason", col("reason_code"))


class TemporalRejectFolder(JsonFolder):
    """Events whose arrival time precedes their departure time, with the rejection reason."""

    RECORD = schema.TEMPORAL_REJECT_SCHEMA


class ReceiptFolder(JsonFolder):
    """One receipt per ingest request, with its element counts and output files."""

    RECORD = schema.RECEIPT_SCHEMA


class IngestedFileFolder(JsonFolder):
    """The input files ingested by each batch."""

    RECORD = record(file_id=STRING)
    PARTITIONS = record()


class RecoveredRejectFolder(JsonFolder):
    """The IDs of dead-letter records that have been replayed into Bronze."""

    RECORD = record(reject_id=BIGINT)


def _validate_batch_id(batch_id: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", batch_id):
        raise ValueError(
            f"a batch id must be usable as a folder name, unlike {batch_id!r}"
        )
    return batch_id


def _with_location(df: DataFrame) -> DataFrame:
    path = "_metadata.file_path"
    prefix = "ingest_date="
    relative_path = f"'{prefix}' || substring_index({path}, '/{prefix}', -1)"
    is_partitioned = f"contains({path}, '/{prefix}')"
    return df.withColumn(
        "location", expr(f"if({is_partitioned}, {relative_path}, {path})")
    )
