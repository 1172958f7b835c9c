"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from triplake.operators.frames import alias_columns
from triplake.session import is_local
from triplake.sources.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="triplake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class ScratchFolder:
    """A private temporary folder in the shared checkpoint directory.

    Use it as a context manager to delete it on exit. If lazy DataFrames still depend on it, leave
    it to be deleted when the application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark))
        self._folder.remove_on_exit()
        self._table_nos = count()
        self.name, self.location = self._folder.name, self._folder.location

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as Parquet and read them back, truncating their lineage.

        Unlike a checkpoint, Parquet is compressed, supports column pruning and gives the optimizer
        accurate size statistics.
        """
        location = f"{self.location}/table-{next(self._table_nos)}"
        rows.write.parquet(location)
        return rows.sparkSession.read.schema(rows.schema).parquet(location)

    def keep_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `rows` like `keep`, collecting aggregate `metrics` during the write."""
        observation = Observation()
        return (
            self.keep(rows.observe(observation, *alias_columns(**metrics))),
            observation.get,
        )


class IterativeCheckpointer:
    """Checkpoints an iterative computation, retaining only the latest result."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._held: ScratchFolder | None = None

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` like `ScratchFolder.keep`, then delete the previous result."""
        with self._next() as scratch:
            return scratch.keep(rows)

    def keep_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        with self._next() as scratch:
            return scratch.keep_and_measure(rows, **metrics)

    @contextmanager
    def _next(self) -> Iterator[ScratchFolder]:
        previous, self._held = self._held, ScratchFolder(self._spark)
        yield self._held
        if previous:
            previous.remove()
