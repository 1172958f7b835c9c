"""Test that fitting reaches the global optimum without holding all service effects on one node."""

import math
import re
from unittest import mock

import numpy as np
import pytest

from tests.builders import rows
from triplake.models import arrival_delay, delay_risk, effects, passengers, regression

NUM_SERVICES = 3000
NUM_ROUTES = NUM_SERVICES // 2


def _make_synthetic_trips(spark):
    """Generate 12 trips per service. Only odd-numbered services are crowded and delayed."""
    return spark.range(12 * NUM_SERVICES).selectExpr(
        "string(id) AS trip_id",
        "'Marlow Rail' AS operator",
        f"'R ' || id % {NUM_SERVICES} AS train_number",
        "'S1' AS origin_station_id",
        "'S2' AS destination_station_id",
        "timestamp_seconds(0) AS scheduled_departure",
        "timestamp_seconds(0) AS actual_departure",
        "timestamp_seconds(3600) AS scheduled_arrival",
        "timestamp_seconds(3600 + id % 2 * 600) AS actual_arrival",
        "double(id % 2 * 10) AS delay_minutes",
        "if(id % 2 = 1, 399, 99) AS passengers_count",
    )


def _estimates_for_many_services(spark, model, model_dir):
    """Fit the model and return its median predictions for even- and odd-numbered services.

    Also assert that the solver's parameter vector excludes the per-service effects.
    """
    with mock.patch.object(
        regression, "_minimise", wraps=regression._minimise
    ) as solver:
        model.learn(_make_synthetic_trips(spark), str(model_dir))
    assert len(solver.call_args.args[1]) < 10
    scored = model.score(_make_synthetic_trips(spark), str(model_dir))
    estimates = np.array(rows(scored, "int(trip_id)", scored.columns[-1]))[:, 1]
    assert len(estimates) == 12 * NUM_SERVICES
    return [np.median(estimates[::2]), np.median(estimates[1::2])]


@pytest.mark.parametrize("binary", [False, True])
def test_blockwise_fit_converges_to_global_optimum(spark, tmp_path, binary):
    rng, penalty = np.random.default_rng(3), 2.0
    buckets = rng.integers([0, 30, 34], [30, 34, 40], size=(400, 3))
    buckets[rng.random(buckets.shape) < 0.1] = regression.ABSENT
    design = np.column_stack(
        [(buckets[:, :, None] == np.arange(40)).any(axis=1), np.ones(400)]
    )
    label = design @ rng.normal(size=41) + rng.normal(size=400)
    label = 1.0 * (label > 0) if binary else label
    weight = rng.uniform(1, 9, 400)
    training_df = spark.createDataFrame(
        zip(
            label.tolist(),
            weight.tolist(),
            buckets[:, 0].tolist(),
            buckets[:, 1:].tolist(),
        ),
        "label double, weight double, group long, shared array<long>",
    )
    with mock.patch.object(regression, "_CELLS_PER_BLOCK", 150):
        intercept = regression.fit_effects(training_df, penalty, binary, str(tmp_path))
    saved_effects = dict(
        rows(spark.read.parquet(f"{tmp_path}/shared", f"{tmp_path}/groups"))
    )

    coefficients = np.zeros(41)
    ridge = np.diag([penalty] * 40 + [0])
    for _ in range(30):
        fitted = (
            1 / (1 + np.exp(-design @ coefficients))
            if binary
            else design @ coefficients
        )
        hessian_weights = weight * fitted * (1 - fitted) if binary else weight
        gradient = design.T @ (weight * (fitted - label)) + ridge @ coefficients
        coefficients -= np.linalg.solve(
            design.T * hessian_weights @ design + ridge, gradient
        )
    assert [*map(saved_effects.get, range(40)), intercept] == pytest.approx(
        coefficients, abs=0.01
    )
    assert saved_effects[regression.ABSENT] == 0


def test_passenger_model_fits_service_effects_outside_solver(spark, tmp_path):
    expected = [200 * 2 ** (sign * 12 / (12 + 3 / math.log(2))) - 1 for sign in (-1, 1)]
    estimates = _estimates_for_many_services(spark, passengers, tmp_path)
    assert estimates == pytest.approx(expected, rel=0.005)


def test_arrival_delay_model_fits_service_effects_outside_solver(spark, tmp_path):
    mean = stddev = math.asinh(10) / 2
    expected = [
        math.sinh(mean + sign * stddev * 12 / (12 + 20 / stddev)) for sign in (-1, 1)
    ]
    estimates = _estimates_for_many_services(spark, arrival_delay, tmp_path)
    assert estimates == pytest.approx(expected, abs=0.02)


def test_delay_risk_model_fits_service_effects_outside_solver(spark, tmp_path):
    low_risk, high_risk = _estimates_for_many_services(spark, delay_risk, tmp_path)
    assert low_risk == pytest.approx(1 - high_risk, abs=0.005)
    # At the optimum, the loss gradient of a service's 12 delayed trips cancels the L2 gradient.
    assert 12 * (1 - high_risk) == pytest.approx(
        6 * math.log(high_risk / (1 - high_risk)), rel=0.01
    )


def _make_trips_with_routes(spark):
    """Generate synthetic trips with two services per route and some null routes and services."""
    return _make_synthetic_trips(spark).selectExpr(
        "* EXCEPT (train_number, origin_station_id)",
        "if(int(trip_id) % 31 = 0, NULL, train_number) AS train_number",
        f"if(int(trip_id) % 37 = 0, NULL, 'S' || int(trip_id) % {NUM_ROUTES}) AS origin_station_id",
    )


def _assert_route_effects_not_collected(spark, model, model_dir, precision):
    """Assert that a sharded fit collects no effects to the driver and matches an unsharded fit."""
    trips = _make_trips_with_routes(spark)
    with (
        mock.patch.object(
            regression, "_EFFECTS_PER_SLICE", NUM_ROUTES // 3, create=True
        ),
        mock.patch.object(regression, "_CELLS_PER_BLOCK", NUM_SERVICES),
        mock.patch.object(
            type(trips), "toArrow", side_effect=AssertionError("collected")
        ),
        mock.patch.object(
            regression, "_minimise", side_effect=AssertionError("held whole")
        ),
    ):
        model.learn(trips, f"{model_dir}/sliced")
    model.learn(trips, f"{model_dir}/whole")

    sharded_df, unsharded_df = (
        model.score(trips, f"{model_dir}/{name}") for name in ("sliced", "whole")
    )
    columns = "int(trip_id)", unsharded_df.columns[-1]
    assert np.array(rows(sharded_df, *columns)) == pytest.approx(
        np.array(rows(unsharded_df, *columns)), abs=precision
    )


def test_arrival_delay_model_fits_many_routes_on_executors(spark, tmp_path):
    _assert_route_effects_not_collected(spark, arrival_delay, tmp_path, precision=0.011)


def test_delay_risk_model_fits_many_routes_on_executors(spark, tmp_path):
    _assert_route_effects_not_collected(spark, delay_risk, tmp_path, precision=0.00011)


def test_delay_risk_scoring_does_not_broadcast_large_route_table(spark, tmp_path):
    trips = _make_trips_with_routes(spark)
    model_dir = str(tmp_path)
    delay_risk.learn(trips, model_dir)
    with mock.patch.object(
        effects, "_MOST_VALUES_BROADCAST", NUM_ROUTES // 3, create=True
    ):
        scored = delay_risk.score(trips, model_dir)

    plan = scored._jdf.queryExecution().sparkPlan().toString()
    assert (
        plan.count("SortMergeJoin"),
        len(re.findall(r"Broadcast\w+Join", plan)),
    ) == (2, 4)
    assert rows(scored) == rows(delay_risk.score(trips, model_dir))


def test_trip_with_null_service_is_scored_once_with_multiple_blocks(spark, tmp_path):
    with mock.patch.object(regression, "_CELLS_PER_BLOCK", NUM_SERVICES):
        arrival_delay.learn(_make_trips_with_routes(spark), str(tmp_path))
    scored = arrival_delay.score(_make_trips_with_routes(spark), str(tmp_path))
    assert rows(scored, "count(*)", "count(DISTINCT trip_id)") == [
        (12 * NUM_SERVICES, 12 * NUM_SERVICES)
    ]


@pytest.mark.parametrize("binary", [False, True])
def test_sharded_fit_matches_unsharded_fit_across_checkpoints(spark, tmp_path, binary):
    training_df = spark.range(400).selectExpr(
        f"double({'id % 7 + id % 4 > 6' if binary else 'id % 7 + id % 4 + sin(id)'}) AS label",
        "double(1 + id % 9) AS weight",
        "id % 31 - 1 AS group",
        "array(30 + id % 4, if(id % 11 = 0, -1, 34 + id % 7)) AS shared",
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    expected = regression.fit_effects(training_df, 2.0, binary, f"{tmp_path}/whole")
    with (
        mock.patch.multiple(regression, _EFFECTS_PER_SLICE=4, _CELLS_PER_BLOCK=200),
        mock.patch("triplake.models.slices._STEPS_PER_SAVE", 3),
    ):
        intercept = regression.fit_effects(
            training_df, 2.0, binary, f"{tmp_path}/sliced"
        )

    assert intercept == pytest.approx(expected, abs=1e-8)
    for table in ("shared", "groups"):
        sharded_df, unsharded_df = (
            spark.read.parquet(f"{tmp_path}/{x}/{table}") for x in ("sliced", "whole")
        )
        assert np.array(rows(sharded_df)) == pytest.approx(
            np.array(rows(unsharded_df)), abs=1e-8
        )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
