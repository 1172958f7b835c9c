"""Read access to Silver for long-lived sessions."""

import threading
from collections.abc import Mapping
from typing import Any, Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from triplake.errors import StatementFailed

VIEW = "train_events"

# Readers of different tables may share a session, and therefore the same temp view name.
_view_lock = threading.RLock()


class SilverSource(Protocol):
    """A source of Silver data: either a lake table or a Parquet export."""

    spark: SparkSession

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def read_pinned(self) -> DataFrame: ...

    def read_committed(self) -> DataFrame: ...

    def refresh(self) -> None: ...


class SilverReader:
    """Exposes Silver as the view `train_events`. A missing table raises `TableNotReady`."""

    def __init__(self, silver: SilverSource) -> None:
        self.silver = silver

    def trips(self, refresh: bool = False) -> DataFrame:
        """Register and return the view. Set `refresh` to see data loaded by other sessions."""
        if refresh:
            self.silver.refresh()
        with _view_lock:
            self.silver.read().createOrReplaceTempView(VIEW)
            return self.silver.spark.table(VIEW)

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | None = None,
        refresh: bool = False,
    ) -> DataFrame:
        """Run a Spark SQL statement, binding `parameters` as values to its `:name` markers."""
        with _view_lock:
            self.trips(refresh)
            try:
                return self.silver.spark.sql(statement, args=dict(parameters or {}))
            except AnalysisException as error:
                raise StatementFailed(error.getMessage()) from error
