"""Tests for the physical plan properties that determine whether jobs scale."""

import contextlib
import io
import re
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from tests.builders import at, bronze, event, make_dataframe, rows
from triplake.operators.events import TRIP_TIMELINE, coherent_events, get_latest_events
from triplake.operators.gate import select_accepted_events, validate_requests
from triplake.operators.joins import look_up
from triplake.queries import discover_snapshot_queries
from triplake.reports import lookup
from triplake.schema import LOOKUP_SCHEMA
from triplake.sources.scratch import (
    ScratchFolder,
    IterativeCheckpointer,
    get_checkpoint_dir,
)
from triplake.sources.snapshot import Snapshot, bronze_events

QUERIES = discover_snapshot_queries()
BATCH_QUERIES = [
    name for name, query in QUERIES.items() if "streaming" not in query.__module__
]
# Each has one unpartitioned window over a small input: a top-N result, or one row per operator or calendar day.
GLOBAL_WINDOWS = {
    "delayed_trips",
    "worst_delays",
    "station_delay_ranking",
    "station_chart_labels",
    "operator_punctuality",
    "operator_delay_ranking",
    "punctuality_as_reported",
}


def _explain_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


@pytest.fixture(scope="module")
def plain_spark(spark):
    """Return a session with AQE and automatic broadcast joins disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _capture_query_plans(spark, snapshot_dir, query_name):
    """Return the physical plans of a query's result and all of its intermediate writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        return "\n".join(
            [_explain_plan(QUERIES[query_name](spark, snapshot_dir)), *plans]
        )


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plans_avoid_python_udfs_cross_joins_and_single_partition_sorts(
    spark, rough_snapshot, name
):
    plan = _capture_query_plans(spark, rough_snapshot, name)
    assert not re.search(
        r"Python(?! \[read_odd_json)|InPandas|CartesianProduct|NestedLoop", plan
    )
    assert name in GLOBAL_WINDOWS or not re.search(
        r"Sort .*\n.*Exchange SinglePartition", plan
    )


def test_request_validation_parses_json_once_without_shuffle(spark, rough_snapshot):
    plan = _explain_plan(
        select_accepted_events(
            validate_requests(Snapshot(spark, rough_snapshot).ingest.read())
        )
    )
    assert "Exchange" not in plan
    assert len(re.findall(r"parseJson\((?!lambda)", plan)) == 1


def test_get_latest_events_shuffles_once_and_fits_jit_method_limit(
    plain_spark, rough_snapshot
):
    latest_events = get_latest_events(
        coherent_events(bronze_events(plain_spark, rough_snapshot))
    )
    plan = _explain_plan(latest_events)
    assert plan.count("Exchange") == 1 and "partial_max" in plan
    assert plan.count("regexp_replace") == 5

    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", _explain_plan(latest_events, "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_top_n_query_uses_predicate_pushdown_and_column_pruning(spark, rough_snapshot):
    plan = _explain_plan(QUERIES["delayed_trips"](spark, rough_snapshot), "formatted")
    assert "GreaterThan(delay_minutes,5.0)" in plan and "TakeOrderedAndProject" in plan
    assert "passengers_count" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("name", ["worst_delays_per_station", "audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, rough_snapshot, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        _explain_plan(QUERIES[name](spark, rough_snapshot)),
    )


def test_missed_connections_repartitions_skewed_stations(plain_spark, rough_snapshot):
    plan = _explain_plan(QUERIES["missed_connections"](plain_spark, rough_snapshot))
    assert re.search(r"Exchange hashpartitioning\(.*higher_bits", plan)


def test_lookups_read_silver_once(spark, rough_snapshot):
    assert (
        _capture_query_plans(spark, rough_snapshot, "trip_lookup").count(
            "FileScan parquet [trip_id#"
        )
        == 2
    )


def test_ingest_date_filter_is_pushed_down(spark, rough_snapshot):
    plan = _explain_plan(
        Snapshot(spark, rough_snapshot).bronze.events(["2026-03-08"]), "formatted"
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ingested_at", plan)


@pytest.mark.parametrize("operation", ["neighbours", "running", "look_up"])
def test_hot_key_rows_are_distributed_across_partitions(plain_spark, operation):
    events = plain_spark.range(40_000).selectExpr(
        "id",
        "if(id < 0, '', 'hot') AS trip_id",
        "timestamp_seconds(60 * id) AS event_timestamp",
    )
    result = {
        "neighbours": TRIP_TIMELINE.neighbours(events, ["id"]),
        "running": TRIP_TIMELINE.running(events, sums={"sum": "id"}),
        "look_up": look_up(events, events.where("id = 0"), "trip_id", "id")[0],
    }[operation]
    partition_ids = result.withColumn("task", spark_partition_id()).toPandas()["task"]
    assert len(partition_ids) == 40_000
    assert partition_ids.value_counts().max() < 40_000 / 5


def test_as_of_lookup_distributes_skewed_trip_history_across_partitions(plain_spark):
    events = bronze(plain_spark, event("busy"), event("not asked for")).withColumn(
        "ingested_at",
        expr("explode(transform(sequence(1, 8000), n -> timestamp_seconds(n)))"),
    )
    lookup_request = {
        "lookup_id": 1,
        "trip_id": "busy",
        "requested_at": at("1970-01-01T01:00"),
    }
    with mock.patch.object(
        lookup, "coherent_events", wraps=coherent_events
    ) as validation_spy:
        states = lookup.get_states_as_of(
            events, make_dataframe(plain_spark, LOOKUP_SCHEMA, [lookup_request])
        )
    assert rows(states, "known_events", "delay_minutes") == [(3600, 11.0)]

    partition_ids = (
        validation_spy.call_args.args[0]
        .select(spark_partition_id().alias("task"))
        .toPandas()["task"]
    )
    assert len(partition_ids) == 8000
    assert partition_ids.value_counts().max() < 8000 / 4


def test_scratch_folder_uses_checkpoint_dir_and_deletes_only_its_subdirectory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchFolder(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.location).parent == checkpoint_dir
    assert checkpoint_dir.exists() and not Path(scratch.location).exists()


def test_iterative_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer, df, checkpoint_files = (
        IterativeCheckpointer(spark),
        spark.range(3, numPartitions=1),
        [],
    )
    for _ in range(3):
        df = checkpointer.keep(df.selectExpr("id + 1 AS id"))
        checkpoint_files += df.inputFiles()
    assert [Path(uri.removeprefix("file:")).exists() for uri in checkpoint_files] == [
        False,
        False,
        True,
    ]


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
