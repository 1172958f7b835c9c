"""Idempotent streaming sinks: a retried batch replaces its own output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from triplake.sources.staging import archive_previous_attempt


class BatchFolder:
    """A Parquet sink partitioned by batch number."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark, self.location = spark, location

    def write(self, df: DataFrame, batch_no: int) -> None:
        archive_previous_attempt(self.spark, self.location, f"batch_no={batch_no}")
        df.write.parquet(self._of(batch_no))

    def read(self, batch_no: int) -> DataFrame:
        return self.spark.read.parquet(self._of(batch_no))

    def read_up_to(self, batch_no: int) -> DataFrame:
        """Read all batches up to and including `batch_no`."""
        df = self.spark.read.schema(self.read(batch_no).schema).parquet(self.location)
        return df.filter(col("batch_no") <= batch_no).drop("batch_no")

    def _of(self, batch_no: int) -> str:
        return f"{self.location}/batch_no={batch_no}"
