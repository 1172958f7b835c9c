"""Cluster stations by the shape of their delay distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from triplake.functions.rules import BAND_LIMITS, delay_band_number
from triplake.sources.scratch import ScratchFolder

_SHARE_COLUMNS = {band: f"share_{band}" for band in range(1, len(BAND_LIMITS) + 2)}


def build_delay_profiles(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Compute each delay band's share for stations with at least `min_trips` non-null delays."""
    shares = (
        expr(f"count_if(band = {band}) / count(*) AS {name}")
        for band, name in _SHARE_COLUMNS.items()
    )
    return (
        trips.filter("delay_minutes IS NOT NULL")
        .withColumn("band", delay_band_number())
        .groupBy("current_station_id")
        .agg(count("*").alias("trips"), *shares)
        .filter(col("trips") >= min_trips)
    )


def cluster_stations(
    trips: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each station's profile and k-means `cluster_no`. Stations are weighted equally."""
    profile = struct(*_SHARE_COLUMNS.values())
    profiles, metrics = ScratchFolder(trips.sparkSession).keep_and_measure(
        build_delay_profiles(trips).sortWithinPartitions("current_station_id"),
        differences=F.min(profile) != F.max(profile),
    )
    if not metrics["differences"]:
        return profiles.withColumn("cluster_no", lit(0))
    assembler = VectorAssembler(
        inputCols=list(_SHARE_COLUMNS.values()), outputCol="features"
    )
    features = assembler.transform(profiles)
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no").fit(features)
    return model.transform(features).drop("features")
