"""A single definition of the lake layout, shared by readers and writers to keep them consistent."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from triplake import schema
from triplake.sources.folders import (
    BronzeFolder,
    IngestedFileFolder,
    ReceiptFolder,
    RecoveredRejectFolder,
    SchemaRejectFolder,
    TemporalRejectFolder,
)
from triplake.sources.ledger import MetadataLog
from triplake.sources.scratch import ScratchFolder
from triplake.sources.silver import SilverTable
from triplake.sources.tables import DatePartitionedTable

DEFAULT_TABLE = "telemetry.train_events"


class Lake:
    """The storage layers under `root`. Keyword arguments override individual layer locations.

    `table` is Silver's catalog name and the prefix for the other table names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        table: str = DEFAULT_TABLE,
        bronze: str | None = None,
        schema_rejects: str | None = None,
        temporal_rejects: str | None = None,
        silver: str | None = None,
        expired: str | None = None,
        withdrawn: str | None = None,
    ) -> None:
        self.spark, self.root = spark, root
        self.bronze = BronzeFolder(spark, bronze or f"{root}/bronze")
        self.schema_rejects = SchemaRejectFolder(
            spark, schema_rejects or f"{root}/errors/schema"
        )
        self.temporal_rejects = TemporalRejectFolder(
            spark, temporal_rejects or f"{root}/errors/temporal"
        )
        self.unrecovered = SchemaRejectFolder(spark, f"{root}/errors/unrecovered")
        self.recovered = RecoveredRejectFolder(spark, f"{root}/ledgers/recovered")
        self.ingested_files = IngestedFileFolder(spark, f"{root}/ledgers/ingested")
        self.expired = BronzeFolder(spark, expired or f"{root}/expired")
        self.withdrawn = BronzeFolder(spark, withdrawn or f"{root}/withdrawn")
        self.receipts = ReceiptFolder(spark, f"{root}/receipts")
        self.silver = SilverTable(spark, table, silver or f"{root}/silver")
        self.gold = DatePartitionedTable(
            spark,
            f"{table}_daily",
            f"{root}/gold",
            schema.DAILY_SUMMARY_SCHEMA,
            "trip_date",
        )
        self.archive = DatePartitionedTable(
            spark,
            f"{table}_archive",
            f"{root}/archive",
            schema.ARCHIVED_EVENT_SCHEMA,
            "first_ingest_date",
        )
        self.trip_sketches = DatePartitionedTable(
            spark,
            f"{table}_sketches",
            f"{root}/sketches",
            schema.TRIP_SKETCH_SCHEMA,
            "ingest_date",
        )
        self.loaded_dates = MetadataLog(spark, f"{root}/ledgers/loaded")
        self.summarized_dates = MetadataLog(spark, f"{root}/ledgers/summarized")

    @classmethod
    def sandbox(cls, spark: SparkSession, trips_df: DataFrame | None = None) -> Self:
        """Create a temporary lake in the shared scratch folder, optionally seeding Silver."""
        scratch = ScratchFolder(spark)
        lake = cls(
            spark, scratch.location, table=f"sandbox_{scratch.name}.train_events"
        )
        if trips_df is not None:
            lake.silver.prepare()
            lake.silver.overwrite_days(trips_df)
        return lake

    def stream_folder(self, name: str) -> str:
        """Return the folder for the named stream's checkpoint and output."""
        return f"{self.root}/streams/{name}"
