"""Predict a trip's arrival delay at the time it departs from its origin.

The target is the change in delay between departure and arrival. A few trips are delayed by hours en
route, so the target is asinh-transformed to fit typical trips rather than those outliers.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from triplake.functions.rules import arrival_delay_seconds, departure_delay_seconds
from triplake.models import effects
from triplake.sources.scratch import ScratchFolder


def _build_model(folder: str) -> effects.EffectsModel:
    features = [*effects.TIMETABLE_FEATURES, "departure_step"]
    return effects.EffectsModel(folder, features, shrinkage=20)


def _prepare_features(trips: DataFrame) -> DataFrame:
    departed = trips.dropna(
        subset=["scheduled_departure", "actual_departure", "scheduled_arrival"]
    )
    return (
        effects.with_timetable_features(departed)
        .withColumn("arrival_delay", arrival_delay_seconds() / 60)
        .withColumn("departure_delay", departure_delay_seconds() / 60)
        .withColumn(
            "departure_step", expr("string(floor(2 * asinh(departure_delay / 2)))")
        )
    )


def learn(trips: DataFrame, folder: str) -> None:
    """Train on trips that have arrived and save the model to `folder`."""
    label = expr("asinh(arrival_delay - departure_delay)")
    _build_model(folder).fit(
        _prepare_features(trips).withColumn("label", label).filter("label IS NOT NULL")
    )


def score(trips: DataFrame, folder: str) -> DataFrame:
    """Return each departed trip's `predicted_delay` in minutes, with its actual delay if known."""
    prediction_expr = "round(departure_delay + sinh(estimate), 2) AS predicted_delay"
    predictions = _build_model(folder).predict(_prepare_features(trips))
    return predictions.selectExpr("trip_id", "arrival_delay", prediction_expr)


def backtest(trips: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on trips scheduled before `cutoff`, score the rest and report the metrics."""
    before_cutoff = col("scheduled_departure") < lit(cutoff)
    learn(trips.filter(before_cutoff), folder)
    scored_df = ScratchFolder(trips.sparkSession).keep(
        score(trips.filter(~before_cutoff), folder)
    )
    train_df = _prepare_features(trips.filter(before_cutoff))
    metrics = effects.evaluate_mae(
        train_df, scored_df, "arrival_delay", "predicted_delay"
    )
    effects.report_quality(trips.sparkSession, folder, metrics)
    return scored_df
