"""Test that the approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.builders import rows
from tests.comparison import run_sql
from triplake.reports import queries, sketches


@pytest.fixture(params=["rough", "sf0.1"])
def snapshot_dir(request, rough_snapshot, data_dir):
    return rough_snapshot if request.param == "rough" else str(data_dir / request.param)


def _query_exact_rows(statement, snapshot_dir):
    return [tuple(row.values()) for row in run_sql(statement, snapshot_dir).to_pylist()]


def test_delay_quantile_rank_error_is_within_half_percent(spark, snapshot_dir):
    statement = """SELECT current_station_id, list(delay_minutes ORDER BY delay_minutes)
                   FROM silver_trips WHERE delay_minutes IS NOT NULL GROUP BY ROLLUP (1)"""
    delays = dict(_query_exact_rows(statement, snapshot_dir))
    estimates = rows(queries.approx_delay_quantiles(spark, snapshot_dir))

    assert len(estimates) == len(delays)
    for station, trip_count, *quantiles in estimates:
        assert trip_count == len(delays[station])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(delays[station], estimate)
                <= (probability + 0.005) * trip_count + 1
            )
            assert (
                bisect_right(delays[station], estimate)
                >= (probability - 0.005) * trip_count - 1
            )


def test_distinct_trip_counts_are_within_five_percent(spark, snapshot_dir):
    statement = """SELECT current_station_id, make_timestamp(epoch_us(ingested_at))::DATE,
                          count(*), count(DISTINCT trip_id)
                   FROM bronze_events GROUP BY ROLLUP (1, 2)"""
    exact_counts = {
        row[:2]: row[2:] for row in _query_exact_rows(statement, snapshot_dir)
    }
    estimates = rows(queries.approx_distinct_trips(spark, snapshot_dir))

    assert len(estimates) == len(exact_counts)
    for station, day, event_count, approx_trips in estimates:
        assert event_count == exact_counts[station, day][0]
        assert (
            1 <= approx_trips == pytest.approx(exact_counts[station, day][1], rel=0.05)
        )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, snapshot_dir
):
    statement = """SELECT name, value, count(*)
                   FROM (UNPIVOT bronze_events ON trip_id, train_number, current_station_id)
                   GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2] for row in _query_exact_rows(statement, snapshot_dir)
    }
    ((total,),) = _query_exact_rows("SELECT count(*) FROM bronze_events", snapshot_dir)
    hot_keys = rows(queries.approx_hot_keys(spark, snapshot_dir))

    assert {key for key, count in exact_counts.items() if count > total / 100} <= {
        r[:2] for r in hot_keys
    }
    for field, value, approx_rows, total_rows in hot_keys:
        assert total_rows == total
        assert (
            exact_counts[field, value]
            >= total / 200
            >= abs(approx_rows - exact_counts[field, value])
        )


def test_finds_hot_key_just_above_threshold_among_unique_keys(spark):
    ids = spark.range(200_000, numPartitions=8)
    events = ids.selectExpr("if(id % 99 = 0, 'hot', string(id)) AS trip_id")
    assert rows(sketches.find_hot_keys(events, ["trip_id"]), "field_value") == [
        ("hot",)
    ]
