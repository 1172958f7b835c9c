"""Document quality labels, with columns `doc_id` and `quality` (1 for good, 0 for bad)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled document, dropping null, invalid and conflicting labels."""
    return (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter("quality = highest")
        .drop("highest")
    )
