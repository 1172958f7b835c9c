"""A durable log of the date partitions a job has processed and their versions."""

from bisect import bisect_left
from collections.abc import Mapping

from pyspark.sql import SparkSession

from triplake.sources import files
from triplake.sources.files import Day


class MetadataLog:
    """A log of JSON files numbered from 1. Each is a full snapshot; the latest is current."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location

    def read(self) -> dict[Day, str]:
        latest = self.size()
        return dict(files.read_json(self.spark, self._entry(latest))) if latest else {}

    def write(self, versions: Mapping[Day, str]) -> None:
        files.create_json(self.spark, self.next_entry(), list(versions.items()))

    def next_entry(self) -> str:
        return self._entry(self.size() + 1)

    def size(self) -> int:
        """Return the number of entries, using binary search to avoid listing a long history."""

        def is_missing(entry_no: int) -> bool:
            return not files.exists(self.spark, self._entry(entry_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _entry(self, entry_no: int) -> str:
        return f"{self.location}/{entry_no:010}.json"
