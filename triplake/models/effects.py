"""Linear models with an additive effect for each operator, service, route and time of day.

Features are hashed, so unseen values need no special handling. Each feature has its own bucket
range, sized by its cardinality, and these widths are saved with the model. Trips with identical
features are aggregated before fitting, so the solver iterates over the timetable rather than the
full history.

The cardinality of services, routes and operators can grow with the number of trips. Effects are
therefore stored as tables and joined to trips at scoring time; only the effects of low-cardinality
features are broadcast.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from triplake.functions.times import utc_hour, utc_weekday
from triplake.models.regression import ABSENT, fit_effects
from triplake.operators.frames import alias_columns, union_by_name
from triplake.sources import files
from triplake.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

TIMETABLE_FEATURES = ("operator", "service", "train_class", "route", "hour", "weekday")
_MIN_HASH_BUCKETS = 1 << 12
_MOST_VALUES_BROADCAST = 100_000
_GROUP_FEATURE = "service"


def with_timetable_features(trips: DataFrame) -> DataFrame:
    """Add the categorical features available before departure, as string columns."""
    return trips.withColumns(
        {
            "service": expr("nvl(operator, '') || '|' || train_number"),
            "train_class": expr(r"regexp_extract(train_number, r'^\p{L}*', 0)"),
            "route": expr("origin_station_id || '|' || destination_station_id"),
            "hour": utc_hour("scheduled_departure").cast("string"),
            "weekday": utc_weekday("scheduled_departure").cast("string"),
        }
    )


class EffectsModel:
    """A linear regression of `label`, or a logistic regression if `binary`, stored in `folder`.

    `shrinkage` is the regularization strength: the higher it is, the more examples a feature value
    needs to have an effect. `buckets_per_value` keeps the hash collision rate constant at any
    cardinality.
    """

    def __init__(
        self,
        folder: str,
        features: Sequence[str],
        shrinkage: float,
        binary: bool = False,
        buckets_per_value: int = 16,
    ) -> None:
        self.location = f"{folder}/model"
        self.features = list(features)
        self.shrinkage = shrinkage
        self.binary = binary
        self.buckets_per_value = buckets_per_value
        self._saved_widths = f"{folder}/hash_widths.json"
        self._saved_intercept = f"{self.location}/intercept.json"

    def fit(self, train_df: DataFrame) -> None:
        """Fit the model on labelled examples and save it. An existing model is never overwritten."""
        spark = train_df.sparkSession
        if self.binary:
            agg_df = train_df.groupBy(*self.features, "label").agg(
                count("*").alias("weight")
            )
        else:
            agg_df = train_df.groupBy(*self.features).agg(
                *alias_columns(label=avg("label"), weight=count("*"))
            )
        # A weak neutral prior keeps the problem solvable for empty or single-class training data.
        labels = spark.range(2 if self.binary else 1, numPartitions=1)
        prior_df = labels.selectExpr("id AS label", "1e-3 AS weight")

        with ScratchFolder(spark) as scratch:
            cardinalities = {
                name: approx_count_distinct(name) for name in self.features
            }
            materialized_df, stats = scratch.keep_and_measure(
                union_by_name(agg_df.filter("label IS NOT NULL"), prior_df),
                weight=F.sum("weight"),
                labels=expr("sum(weight * label)"),
                squares=expr("sum(weight * label * label)"),
                **cardinalities,
            )
            widths = {name: self._width(stats[name]) for name in cardinalities}
            buckets = _hash_features(widths)
            hashed_columns = alias_columns(
                group=buckets.pop(_GROUP_FEATURE), shared=array(*buckets.values())
            )
            intercept = fit_effects(
                materialized_df.select("label", "weight", *hashed_columns),
                (
                    self.shrinkage
                    if self.binary
                    else self.shrinkage / _label_stddev(stats)
                ),
                self.binary,
                self.location,
            )
        files.create_json(spark, self._saved_intercept, intercept)
        files.create_json(spark, self._saved_widths, widths)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add an `estimate` column with the saved model's prediction."""
        spark = rows.sparkSession
        shared_effects = spark.read.parquet(f"{self.location}/shared")
        group_effects = spark.read.parquet(f"{self.location}/groups")
        widths = files.read_json(spark, self._saved_widths)
        buckets = _hash_features(widths)
        scored_df = rows.withColumn(
            "_total", lit(files.read_json(spark, self._saved_intercept))
        )
        for name, offset in _bucket_offsets(widths).items():
            in_range = col("bucket").between(offset, offset + widths[name] - 1)
            effects = (
                (group_effects if name == _GROUP_FEATURE else shared_effects)
                .filter(in_range)
                .toDF("_bucket", "_effect")
            )
            should_broadcast = widths[name] <= self._width(_MOST_VALUES_BROADCAST)
            scored_df = (
                scored_df.withColumn("_bucket", buckets[name])
                .join(
                    effects.hint("broadcast" if should_broadcast else "merge"),
                    "_bucket",
                    "left",
                )
                .withColumn("_total", expr("_total + nvl(_effect, 0)"))
                .drop("_bucket", "_effect")
            )
        estimate = expr("1 / (1 + exp(-_total))" if self.binary else "_total")
        return scored_df.select(*rows.columns, estimate.alias("estimate"))

    def _width(self, cardinality: int) -> int:
        return _MIN_HASH_BUCKETS + self.buckets_per_value * cardinality


def _bucket_offsets(widths: Mapping[str, int]) -> dict[str, int]:
    """Return the index of each feature's first hash bucket."""
    return dict(zip(widths, accumulate(widths.values(), initial=0)))


def _hash_features(widths: Mapping[str, int]) -> dict[str, Column]:
    """Return a hash bucket expression for each feature, using disjoint bucket ranges."""
    buckets = {}
    for name, offset in _bucket_offsets(widths).items():
        bucket = offset + pmod(xxhash64(name), lit(widths[name]))
        buckets[name] = when(isnotnull(name), bucket).otherwise(ABSENT)
    return buckets


def _label_stddev(stats: Mapping[str, float]) -> float:
    """Return the label standard deviation (1 if zero), used to scale a linear model's shrinkage."""
    mean = stats["labels"] / stats["weight"]
    return math.sqrt(max(stats["squares"] / stats["weight"] - mean**2, 0)) or 1


def evaluate_mae(
    train_df: DataFrame, test_df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a training-median baseline."""
    median = train_df.agg(percentile_approx(label_col, 0.5)).scalar()
    metrics_df = test_df.withColumn("baseline", median).agg(
        *alias_columns(
            trips=count(label_col),
            model_error=expr(f"avg(abs({label_col} - {prediction_col}))"),
            baseline_error=expr(f"avg(abs({label_col} - baseline))"),
        )
    )
    return metrics_df.first().asDict()


def report_quality(
    spark: SparkSession, folder: str, quality: Mapping[str, float | None]
) -> None:
    """Log a model's evaluation metrics on held-out trips and save them alongside the model."""
    files.create_json(spark, f"{folder}/quality.json", quality)
    log.info("quality of the model in %s on held-out trips: %s", folder, quality)
