"""Impute missing or invalid passenger counts from similar trips.

Counts are modelled on a log scale, so rush hours and weekends have a multiplicative effect on a
service's typical load.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, ifnull, lit, log1p

from triplake.models import effects
from triplake.sources.scratch import ScratchFolder

# Upper bound on train capacity; a higher count indicates a faulty counter.
MAX_PASSENGERS = 5000
_USABLE_COUNT_CONDITION = f"nvl(passengers_count <= {MAX_PASSENGERS}, false)"


def _build_model(folder: str) -> effects.EffectsModel:
    return effects.EffectsModel(folder, effects.TIMETABLE_FEATURES, shrinkage=3)


def learn(trips: DataFrame, folder: str) -> None:
    """Train on trips with a valid passenger count and save the model to `folder`."""
    train_df = effects.with_timetable_features(trips.filter(_USABLE_COUNT_CONDITION))
    _build_model(folder).fit(train_df.withColumn("label", log1p("passengers_count")))


def score(trips: DataFrame, folder: str) -> DataFrame:
    """Return `estimated_passengers` per trip; `kind` is `imputed` for missing or invalid counts."""
    predictions = _build_model(folder).predict(effects.with_timetable_features(trips))
    return predictions.selectExpr(
        "trip_id",
        f"if({_USABLE_COUNT_CONDITION}, 'held_out', 'imputed') AS kind",
        "passengers_count",
        f"round(least(greatest(expm1(estimate), 0), {MAX_PASSENGERS}), 1) AS estimated_passengers",
    )


def backtest(trips: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on valid counts before `cutoff`, score all other trips and report the metrics."""
    before_cutoff = ifnull(col("scheduled_departure") < lit(cutoff), lit(False))
    in_train_set = expr(_USABLE_COUNT_CONDITION) & before_cutoff
    learn(trips.filter(in_train_set), folder)
    scored_df = ScratchFolder(trips.sparkSession).keep(
        score(trips.filter(~in_train_set), folder)
    )
    metrics = effects.evaluate_mae(
        trips.filter(in_train_set),
        scored_df.filter(_USABLE_COUNT_CONDITION),
        "passengers_count",
        "estimated_passengers",
    )
    effects.report_quality(trips.sparkSession, folder, metrics)
    return scored_df
