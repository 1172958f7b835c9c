"""Base classes for live views."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from triplake.errors import TableNotReady
from triplake.sources.changelog import Changelog
from triplake.streaming.runner import get_last_committed_batch_no, start_stream


class LiveView(ABC):
    """A queryable streaming aggregation that publishes its updates after every micro-batch.

    Spark partially aggregates within each task before the shuffle, so a hot key reaches the state
    store as only one row per task.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the view's streaming query, or resume it from its checkpoint."""
        return start_stream(
            self._aggregate(stream_df), self.folder, self._publish, interval
        )

    def read(self) -> DataFrame:
        """Read the view as of the last committed batch. Safe from any session at any time."""
        batch_no = get_last_committed_batch_no(self.spark, self.folder)
        if batch_no is None:
            raise TableNotReady(
                f"{self.folder} is not ready: no batch has been published"
            )
        return self._published(batch_no)

    @abstractmethod
    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation that holds the view's state."""

    @abstractmethod
    def _publish(self, updates_df: DataFrame, batch_no: int) -> None:
        """Write a batch's updated rows. Must be idempotent and evaluate `updates_df` only once."""

    @abstractmethod
    def _published(self, batch_no: int) -> DataFrame:
        """Read the view as of the given batch."""


class KeyedView(LiveView):
    """A live view whose rows are unique on `KEYS` and published as a changelog."""

    KEYS: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.changelog = Changelog(spark, folder, self.KEYS)

    def _publish(self, updates_df: DataFrame, batch_no: int) -> None:
        self.changelog.publish(updates_df, batch_no)

    def _published(self, batch_no: int) -> DataFrame:
        return self.changelog.read(batch_no)
