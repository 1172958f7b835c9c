"""Predict the probability that a trip is officially delayed, using only timetable features."""

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from triplake.functions.rules import is_delayed
from triplake.models import effects
from triplake.operators.frames import alias_columns
from triplake.sources.scratch import ScratchFolder


def _build_model(folder: str) -> effects.EffectsModel:
    return effects.EffectsModel(
        folder, effects.TIMETABLE_FEATURES, shrinkage=6, binary=True
    )


def _prepare_features(trips: DataFrame) -> DataFrame:
    scheduled = trips.filter("scheduled_departure IS NOT NULL")
    return effects.with_timetable_features(scheduled).withColumn(
        "was_delayed", is_delayed()
    )


def _select_labelled(trips: DataFrame) -> DataFrame:
    return trips.filter("was_delayed IS NOT NULL").withColumn(
        "label", expr("double(was_delayed)")
    )


def learn(trips: DataFrame, folder: str) -> None:
    """Train on trips with a known delay and save the model to `folder`."""
    _build_model(folder).fit(_select_labelled(_prepare_features(trips)))


def score(trips: DataFrame, folder: str) -> DataFrame:
    """Return each scheduled trip's `risk`, with its actual outcome if known."""
    predictions = _build_model(folder).predict(_prepare_features(trips))
    return predictions.selectExpr(
        "trip_id", "was_delayed", "round(estimate, 4) AS risk"
    )


def evaluate(train_df: DataFrame, scored_df: DataFrame) -> dict[str, float | None]:
    """Return the model's ROC AUC and MSE, and the MSE of predicting the training delay rate."""
    labelled_df = _select_labelled(scored_df)
    base_rate = _select_labelled(_prepare_features(train_df)).agg(avg("label")).scalar()
    metrics_df = labelled_df.withColumn("baseline", base_rate).agg(
        *alias_columns(
            trips=count("*"),
            model_error=expr("avg(pow(label - risk, 2))"),
            baseline_error=expr("avg(pow(label - baseline, 2))"),
        )
    )
    metrics = metrics_df.first().asDict()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return metrics | {
        "area_under_roc": evaluator.evaluate(labelled_df) if metrics["trips"] else None
    }


def backtest(trips: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on trips scheduled before `cutoff`, score the rest and report the metrics."""
    before_cutoff = col("scheduled_departure") < lit(cutoff)
    train_df = trips.filter(before_cutoff)
    learn(train_df, folder)
    scored_df = ScratchFolder(trips.sparkSession).keep(
        score(trips.filter(~before_cutoff), folder)
    )
    effects.report_quality(trips.sparkSession, folder, evaluate(train_df, scored_df))
    return scored_df
