"""Date-partitioned Parquet catalog tables with partition-level overwrites."""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from triplake.errors import TableNotReady
from triplake.sources import files
from triplake.sources.files import Day, Move
from triplake.sources.staging import StagedChange, StagingArea


def collect_days(date_expr: str) -> Column:
    """Build an aggregate that collects distinct dates, including null, for `to_day_set`."""
    return expr(f"collect_set(nvl(CAST({date_expr} AS STRING), ''))")


def collect_days_where(condition: str, date_expr: str) -> Column:
    """Like `collect_days`, but only over rows that match `condition`."""
    return expr(
        f"collect_set(if({condition}, nvl(CAST({date_expr} AS STRING), ''), NULL))"
    )


def to_day_set(*day_lists: list[str]) -> set[Day]:
    """Union `collect_days` results. The set stays small, with one entry per calendar date."""
    return {day or None for days in day_lists for day in days}


def build_date_filter(date_column: str, days: Collection[Day]) -> Column:
    """Build a predicate that matches any of `days` and allows partition pruning."""
    predicates = [f"{date_column} IS NULL"] if None in days else ["false"]
    if non_null_days := sorted(filter(None, days)):
        predicates.append(
            f"{date_column} IN ({', '.join(map(_date_literal, non_null_days))})"
        )
    return expr(" OR ".join(predicates))


def _date_literal(day: Day) -> str:
    return "NULL" if day is None else f"DATE'{day}'"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class DatePartitionedTable:
    """An external table `namespace.name` that supports concurrent readers and a single writer."""

    # Sort order within each file.
    SORTED_BY: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        date_column: str,
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = location
        self.schema = schema
        self.date_column = date_column
        self.staging = StagingArea(spark, location, self._announce)

    def exists(self) -> bool:
        """Return whether the table has been created, by this application or another."""
        return files.exists(self.spark, self.location)

    def stored_days(self) -> set[Day]:
        """Return the dates that have a partition folder."""
        return files.list_partition_days(self.spark, self.location, self.date_column)

    def read(self) -> DataFrame:
        """Read the table through the catalog. Call `refresh` to see other sessions' writes."""
        self._check_ready()
        self._register()
        return self.spark.table(self.name).selectExpr(*self.schema.names)

    def read_or_empty(self) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist yet."""
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], self.schema)
        )

    def read_pinned(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read all or selected partitions from a fresh file listing that every action reuses."""
        self._check_ready()
        self.spark.catalog.refreshByPath(self.location)
        paths = [self.location]
        if days is not None:
            paths = [
                self._folder(self.location, day)
                for day in self.stored_days() & set(days)
            ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def read_committed(self) -> DataFrame:
        """Read the table as it will be once any in-progress or interrupted commit completes.

        The partition column is null in the result.
        """
        location = files.to_absolute_uri(self.spark, self.location)
        paths = {self._folder(location, day) for day in self.stored_days()}
        for source, target in self.staging.pending_moves():
            if target.rpartition("/")[0] == location and files.exists(
                self.spark, source
            ):
                paths = paths - {target} | {source}
        return self.spark.read.schema(self.schema).parquet(*paths)

    def refresh(self) -> None:
        """Refresh metadata to pick up partitions that another session added, changed or emptied."""
        self._check_ready()
        if not self._register():
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def prepare(self) -> None:
        """Prepare for writing: create the table if missing and recover any interrupted commit."""
        if not self.exists():
            files.create_json(
                self.spark, f"{self.location}/_schema.json", self.schema.jsonValue()
            )
        self._register()
        self.staging.finish()

    def overwrite_days(self, df: DataFrame, days: Collection[Day] = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `days`.

        `df` may be derived from this table. It is written once to staging, and the completed
        partition folders are moved into place. See the `staging` module for crash recovery.
        """
        with self.staging.change() as change:
            self._stage(change, df, days)

    def _stage(
        self, change: StagedChange, df: DataFrame, days: Collection[Day]
    ) -> set[Day]:
        staging_dir = f"{change.new_folder(self.location).location}/rows"
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        (
            df.selectExpr(*cast_exprs)
            # Rebalance to write few files for small partitions and split large ones across tasks.
            .hint("rebalance", self.date_column)
            .sortWithinPartitions(self.date_column, *self.SORTED_BY)
            .write.partitionBy(self.date_column)
            .parquet(staging_dir)
        )
        non_empty_days = files.list_partition_days(
            self.spark, staging_dir, self.date_column
        )
        for day in set(days) - non_empty_days:
            files.create_folder(self.spark, self._folder(staging_dir, day))
        for day in non_empty_days.union(days):
            change.retire(
                self.location, files.format_partition_name(self.date_column, day)
            )
            change.move(
                self._folder(staging_dir, day), self._folder(self.location, day)
            )
        return non_empty_days.union(days)

    def _announce(self, moves: list[Move]) -> None:
        """Register the newly published partitions in the catalog."""
        names = {move.target.rpartition("/")[2] for move in moves}
        days = (
            files.parse_partition_day(name, self.date_column)
            for name in names
            if "=" in name
        )
        if partitions := [
            f"PARTITION ({self.date_column} = {_date_literal(day)})" for day in days
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        self.spark.catalog.refreshTable(self.name)

    def _folder(self, parent: str, day: Day) -> str:
        return f"{parent}/{files.format_partition_name(self.date_column, day)}"

    def _check_ready(self) -> None:
        if not self.exists():
            raise TableNotReady(
                f"{self.name} is not ready: nothing has been loaded yet"
            )
        if self.staging.pending_moves():
            raise TableNotReady(
                f"{self.name} is not ready: a rewrite is running or was stopped"
            )

    def _register(self) -> bool:
        """Add the table and its partitions to the catalog. Return False if already registered."""
        location = files.to_absolute_uri(self.spark, self.location)
        if self.spark.catalog.tableExists(self.name):
            self._check_catalog_entry(location)
            return False
        if namespace := self.name.rpartition(".")[0]:
            parent = _string_literal(location.rpartition("/")[0])
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {parent}"
            )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()})
                USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                PARTITIONED BY ({self.date_column}) LOCATION {_string_literal(location)}"""
        )
        self.spark.catalog.recoverPartitions(self.name)
        return True

    def _check_catalog_entry(self, location: str) -> None:
        """Raise ValueError if the catalog entry points to a different location."""
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} AS JSON"
        ).first()
        entry = json.loads(metadata_json)
        if entry.get("location") != location:
            raise ValueError(
                f"{self.name} is stored in {entry.get('location')}, not in {location}"
            )
