"""Snapshots: folders containing a read-only Parquet export of each layer."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from triplake import schema
from triplake.errors import TableNotReady
from triplake.functions.times import utc_date
from triplake.sources import files
from triplake.sources.files import Day
from triplake.sources.tables import collect_days, to_day_set


class Export:
    """A Parquet file or folder with a known schema."""

    def __init__(
        self, spark: SparkSession, location: str, record_schema: StructType
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = record_schema

    def exists(self) -> bool:
        return files.exists(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read the export, listing its current files once."""
        if not self.exists():
            raise TableNotReady(f"{self.location} is not ready: it does not exist")
        return self.spark.read.schema(self.schema).parquet(self.location)

    read_pinned = read

    def read_committed(self) -> DataFrame:
        """Like `read`, but invalidate the session's cache for this path first."""
        self.refresh()
        return self.read()

    def refresh(self) -> None:
        self.spark.catalog.refreshByPath(self.location)


class BronzeExport(Export):
    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, schema.BRONZE_EVENT_SCHEMA)

    def events(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read events, optionally filtered by ingest date.

        Rows have the 15 event fields (timestamps as strings), `ingested_at` and `ingest_date`.
        """
        df = self.read().withColumn("ingest_date", utc_date("ingested_at"))
        if days is None:
            return df
        # Filter on the stored column, not the derived date, so pushdown skips files and row groups.
        range_predicates = (
            f"ingested_at BETWEEN '{day} 00:00:00Z' AND '{day} 23:59:59.999999Z'"
            for day in days
        )
        return df.filter(expr(" OR ".join(["false", *sorted(range_predicates)])))

    def versions(self) -> dict[Day, str]:
        """Map every ingest date to the same version, since exports are immutable."""
        return dict.fromkeys(self._days, "export")

    @cached_property
    def _days(self) -> set[Day]:
        ingest_dates = self.read().select(utc_date("ingested_at").alias("ingest_date"))
        return to_day_set(*ingest_dates.agg(collect_days("ingest_date")).first())


class Snapshot:
    def __init__(self, spark: SparkSession, snapshot_dir: str) -> None:
        self.ingest = Export(
            spark, f"{snapshot_dir}/ingest_requests.parquet", schema.REQUEST_SCHEMA
        )
        self.bronze = BronzeExport(spark, f"{snapshot_dir}/bronze_events.parquet")
        self.silver = Export(
            spark, f"{snapshot_dir}/silver_trips.parquet", schema.SILVER_SCHEMA
        )
        self.schema_rejects = Export(
            spark, f"{snapshot_dir}/schema_rejects.parquet", schema.SCHEMA_REJECT_SCHEMA
        )
        self.temporal_rejects = Export(
            spark,
            f"{snapshot_dir}/temporal_rejects.parquet",
            schema.TEMPORAL_REJECT_SCHEMA,
        )
        self.lookups = Export(
            spark, f"{snapshot_dir}/trip_lookups.parquet", schema.LOOKUP_SCHEMA
        )
        self.stations = Export(
            spark, f"{snapshot_dir}/stations.parquet", schema.STATION_SCHEMA
        )


def silver_trips(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the Silver trips from the snapshot in `snapshot_dir`."""
    return Snapshot(spark, snapshot_dir).silver.read()


def bronze_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the Bronze events from the snapshot in `snapshot_dir`."""
    return Snapshot(spark, snapshot_dir).bronze.events()
