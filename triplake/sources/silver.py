"""The Silver table: exactly one row per trip, partitioned by `trip_date`."""

from collections.abc import Collection
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from triplake.operators.frames import union_by_name
from triplake.operators.merge import Precedence, upsert, compute_merge_changes
from triplake.schema import SILVER_SCHEMA, SILVER_COLUMNS
from triplake.session import run_concurrently
from triplake.sources import files
from triplake.sources.changelog import Changelog
from triplake.sources.files import Day
from triplake.sources.ledger import MetadataLog
from triplake.sources.scratch import ScratchFolder
from triplake.sources.tables import DatePartitionedTable, collect_days, to_day_set

# Placeholder version for partitions added by an external writer.
_FOREIGN = "foreign"


class BatchSummary(NamedTuple):
    """The trip count and distinct trip dates of a batch."""

    trips: int
    days: set[Day]


class SilverTable(DatePartitionedTable):
    """The trips table, with a `trip_id` to `trip_date` index updated in the same commit.

    Merges use the index to avoid listing or reading unaffected partitions.
    """

    # Sorting lets lookups skip most of each file using the Parquet page index.
    SORTED_BY = ("trip_id",)

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        super().__init__(spark, name, location, SILVER_SCHEMA, "trip_date")
        self._trip_dates = Changelog(spark, f"{location}/_trip_dates", ["trip_id"])
        # Log entry n + 1 commits version n of the index and records every partition's version.
        self._ledger = MetadataLog(spark, f"{location}/_versions")

    def prepare(self) -> None:
        """Prepare the table for writing and index any partitions added by an external writer."""
        super().prepare()
        versions = self._ledger.read()
        if unindexed_days := self.stored_days() - versions.keys():
            self._list_trips(self.read_pinned(unindexed_days))
            self._ledger.write(versions | dict.fromkeys(unindexed_days, _FOREIGN))

    def overwrite_days(
        self,
        df: DataFrame,
        days: Collection[Day] = (),
        arrivals: DataFrame | None = None,
    ) -> None:
        """Overwrite date partitions and update the trip index in the same commit.

        If only some rows can be new to their partition, pass them as `arrivals` to index just those.
        """
        with self.staging.change() as change:
            written_days, _ = run_concurrently(
                self.spark,
                lambda: self._stage(change, df, days),
                lambda: self._list_trips(df if arrivals is None else arrivals),
            )
            entry_path = f"{change.new_folder(self.location).location}/entry.json"
            versions = self._ledger.read() | dict.fromkeys(written_days, uuid4().hex)
            files.create_json(self.spark, entry_path, list(versions.items()))
            change.move(entry_path, self._ledger.next_entry())

    def versions(self) -> dict[Day, str]:
        """Return each partition's version, which changes whenever the partition is written."""
        self._check_ready()
        logged_versions = self._ledger.read()
        return {day: logged_versions.get(day, _FOREIGN) for day in self.stored_days()}

    def days_concerned(
        self, trips: DataFrame, summary: BatchSummary | None = None
    ) -> set[Day]:
        """Return the affected partitions: the incoming and currently stored dates of `trips`."""
        trip_count, days = summary or (0, set())
        date_dfs = [] if summary else [trips.select("trip_date")]
        if entry_count := self._ledger.size():
            date_dfs.append(
                self._trip_dates.look_up(trips, entry_count - 1, trip_count)
            )
        days_row = (
            union_by_name(*date_dfs).agg(collect_days("trip_date")).first()
            if date_dfs
            else ()
        )
        return days | to_day_set(*days_row)

    def merge(
        self,
        trips: DataFrame,
        precedence: Precedence = Precedence.ALWAYS,
        summary: BatchSummary | None = None,
    ) -> None:
        """Upsert `trips`, which must have one Silver row per trip and is evaluated more than once.

        Only partitions that gain, lose or update a trip are rewritten. The merge is idempotent and
        never deletes a trip. Pass a precomputed `summary` to avoid the extra scans needed to
        derive it.
        """
        self.prepare()
        if not self.stored_days():
            self.overwrite_days(trips)
            return

        days = self.days_concerned(trips, summary)
        with ScratchFolder(self.spark) as scratch:
            if precedence is not Precedence.ALWAYS:
                changes, changed_days = scratch.keep_and_measure(
                    compute_merge_changes(trips, self.read_pinned(days), precedence),
                    entered=collect_days("trip_date"),
                    left=collect_days(
                        "if(change_type = 'update', previous_date, trip_date)"
                    ),
                )
                trips, days = changes.selectExpr(*SILVER_COLUMNS), to_day_set(
                    *changed_days.values()
                )
            if days:
                self.overwrite_days(
                    upsert(self.read_pinned(days), trips), days, arrivals=trips
                )

    def _list_trips(self, df: DataFrame) -> None:
        self._trip_dates.publish(df.select("trip_id", "trip_date"), self._ledger.size())
