"""Tests that the models outperform their baselines on held-out trips without target leakage."""

import json
import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, count, date_sub, expr, lit, when

from tests.builders import at, bronze, event, make_dataframe, rows, silver, trip
from triplake.models import arrival_delay, delay_risk, passengers, queries
from triplake.models.forecast import forecast_daily_punctuality
from triplake.models.plausibility import score_events
from triplake.models.queries import FORECAST_START, HOLDOUT_START
from triplake.models.station_types import cluster_stations
from triplake.schema import JOURNEY_TIMES, STATION_SCHEMA
from triplake.sources.snapshot import silver_trips

# (model, maximum error relative to the baseline, target column, SQL that perturbs the target)
MODELS = [
    (arrival_delay, 0.7, "actual_arrival", "actual_arrival + INTERVAL 1 HOUR"),
    (delay_risk, 0.99, "delay_minutes", "10 - delay_minutes"),
    (passengers, 0.85, "passengers_count", "passengers_count div 2"),
]


@pytest.fixture
def trips(spark, data_dir):
    return silver_trips(spark, str(data_dir / "sf0.01"))


@pytest.mark.parametrize(("model", "share", "outcome", "changed"), MODELS)
def test_model_beats_baseline_without_target_leakage(
    trips, tmp_path, model, share, outcome, changed
):
    scored = model.backtest(trips, HOLDOUT_START, str(tmp_path / "real"))
    labeled = scored.toPandas().iloc[:, -2:].dropna().astype(float).to_numpy()
    actual, predicted = labeled[labeled[:, 0] <= passengers.MAX_PASSENGERS].T
    if model is delay_risk:
        error = np.mean((actual - predicted) ** 2)
        baseline = actual.var()
        assert np.mean(predicted[actual == 1][:, None] > predicted[actual == 0]) >= 0.58
    else:
        error = np.mean(abs(actual - predicted))
        baseline = np.mean(abs(actual - np.median(actual)))
    assert error <= share * baseline
    metrics = json.loads((tmp_path / "real" / "quality.json").read_text())
    assert metrics["model_error"] == pytest.approx(error)

    is_holdout = col("scheduled_departure") >= lit(HOLDOUT_START)
    perturbed = trips.withColumn(
        outcome, when(is_holdout, expr(changed)).otherwise(col(outcome))
    )
    rescored = model.backtest(perturbed, HOLDOUT_START, str(tmp_path / "altered"))
    prediction_columns = "trip_id", scored.columns[-1]
    assert rows(rescored, *prediction_columns) == rows(scored, *prediction_columns)


@pytest.mark.parametrize(
    ("model", "low", "high"),
    [(arrival_delay, -60, 60), (delay_risk, 0, 1), (passengers, 0, 5000)],
)
def test_saved_model_scores_unseen_categories(
    spark, rough_snapshot, tmp_path, model, low, high
):
    model.learn(silver_trips(spark, rough_snapshot), str(tmp_path))
    times = dict.fromkeys(JOURNEY_TIMES, at("08:00"))
    unseen = trip(
        "unseen", operator="New", train_number="7", origin_station_id="X", **times
    )
    scored = model.score(silver(spark, trip("bare", **times), unseen), str(tmp_path))

    (minimal_prediction,), (unseen_prediction,) = rows(scored, scored.columns[-1])
    assert low <= minimal_prediction <= high and low <= unseen_prediction <= high


def test_station_clusters_explain_at_least_half_the_variance(spark, data_dir):
    stations = queries.station_profile_clusters(
        spark, str(data_dir / "sf0.01")
    ).toPandas()
    shares = stations.filter(like="share_")
    squared_residuals = (
        shares - shares.groupby(stations.cluster_no).transform("mean")
    ) ** 2

    assert set(stations.cluster_no) == {0, 1, 2, 3}
    assert (
        squared_residuals.to_numpy().sum()
        <= ((shares - shares.mean()) ** 2).to_numpy().sum() / 2
    )


def test_clustering_groups_identical_profiles_and_excludes_low_volume_stations(spark):
    delays = {
        "A": [-1, 5, 15, 30, 30.02],
        "B": [0, 0, 6, 16, 99, None],
        "C": [0, 0, 0, 0, None],
    }
    trip_rows = [
        trip(delay=d, current_station_id=name) for name in delays for d in delays[name]
    ]
    first, second = rows(cluster_stations(silver(spark, *trip_rows)))
    assert first[1:6] == (5, 0.4, 0.2, 0.2, 0.2)
    assert first[1:] == second[1:]


def test_forecast_is_accurate_and_ignores_future_data(spark, data_dir):
    trips = silver_trips(spark, str(data_dir / "sf0.1")).where("operator IS NOT NULL")
    history = trips.where(col("trip_date") < lit(FORECAST_START))
    forecast = forecast_daily_punctuality(trips, FORECAST_START)
    assert rows(forecast) == rows(forecast_daily_punctuality(history, FORECAST_START))

    on_time_pct = expr("100 * count_if(delay_status = 'ON_TIME') / count(*)")
    baseline = history.groupBy("operator").agg(on_time_pct.alias("usual"))
    actuals = trips.groupBy("operator", col("trip_date").alias("forecast_date")).agg(
        count("*").alias("trips"), on_time_pct.alias("pct")
    )
    comparison = forecast.join(baseline, "operator").join(
        actuals, ["operator", "forecast_date"], "left"
    )
    ((row_count, trips_error, pct_error),) = rows(
        comparison.fillna(0),
        "count(*)",
        "sum(abs(forecast_trips - trips)) / sum(trips)",
        "sum(trips * abs(forecast_on_time_pct - pct)) / sum(trips * abs(usual - pct))",
    )
    assert row_count == 7 * baseline.count()
    assert trips_error <= 0.15 and pct_error <= 1.1


def test_forecast_is_unchanged_when_history_shifts_back_by_whole_weeks(trips):
    history = trips.where(col("trip_date") < lit(FORECAST_START))
    shifted = history.withColumn("trip_date", date_sub("trip_date", 42))
    assert rows(forecast_daily_punctuality(shifted, FORECAST_START)) == rows(
        forecast_daily_punctuality(history, FORECAST_START)
    )


def test_forecast_includes_operators_with_only_old_trips(spark):
    days = {
        "Old": FORECAST_START - timedelta(days=119),
        "New": FORECAST_START - timedelta(days=7),
    }
    history = silver(
        spark, *(trip(operator=name, trip_date=day) for name, day in days.items())
    )
    forecast = forecast_daily_punctuality(
        history, FORECAST_START, days=1, half_life_days=56
    )
    assert rows(forecast, "operator", "forecast_trips") == [("New", 0.8), ("Old", 0.2)]


def test_only_injected_anomalies_are_flagged_as_implausible(spark, tmp_path):
    def make_event(trip_id, minutes=0, **overrides):
        event_time = at("10:00") + timedelta(minutes=minutes)
        defaults = {
            "event_timestamp": event_time,
            "ingested_at": event_time,
            "passengers_count": 80 + minutes,
        }
        return event(trip_id, **defaults | overrides)

    normal_events = [make_event(f"T{n}") for n in range(60)]
    normal_events += [
        make_event(f"T{n}", 10 + n, current_station_id="near") for n in range(60)
    ]
    anomaly_by_reason = {
        "minutes_ahead": make_event("clock", ingested_at=at("08:00")),
        "hours_off_schedule": make_event("reset", event_timestamp="2000-01-01"),
        "passengers": make_event("counter", passengers_count=2**32 - 1),
        "running_time_ratio": make_event("instant", actual_arrival=at("08:04")),
        "jump_kmh": make_event("T0", 12, current_station_id="far"),
    }
    anomalies = [
        fields | {"event_id": reason} for reason, fields in anomaly_by_reason.items()
    ]
    latitudes = {"S1": 47.0, "near": 47.1, "far": 51.0}
    station_rows = (
        {"station_id": name, "lat": lat, "lon": 0.0} for name, lat in latitudes.items()
    )
    stations = make_dataframe(spark, STATION_SCHEMA, station_rows)

    # The second run has too few normal events to fit a baseline, so it must use the saved ranges.
    for baseline_events in (normal_events, normal_events[::60]):
        scores = score_events(
            bronze(spark, *baseline_events, *anomalies), stations, str(tmp_path)
        )
        flagged = rows(scores.where("implausible"), "event_id", "reason")
        assert flagged == [(reason, reason) for reason in sorted(anomaly_by_reason)]


def test_dirty_events_get_unique_keys_and_finite_scores(spark, rough_snapshot):
    scores = rows(
        queries.implausible_event_scores(spark, rough_snapshot), "event_key", "score"
    )
    assert len(dict(scores)) == len(scores) > 0
    assert all(math.isfinite(score) and score >= 0 for _, score in scores)
