"""Run the jobs and reports from the command line. Results are printed as JSON Lines."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from triplake import schema
from triplake.errors import StatementFailed, TableNotReady, TripNotFound
from triplake.functions.rules import DELAY_THRESHOLD
from triplake.plans import maintenance, recovery, retention
from triplake.plans.end_to_end import run_end_to_end
from triplake.plans.gold import refresh_gold
from triplake.plans.ingest import ingest, issue_receipts
from triplake.plans.load import LoadSettings, run_full_load, load_new_dates
from triplake.queries import discover_snapshot_queries
from triplake.reports import dashboard, punctuality
from triplake.reports.lookup import find_trip
from triplake.session import create_session_builder
from triplake.sources.lake import DEFAULT_TABLE, Lake
from triplake.sources.reader import SilverReader
from triplake.sources.requests import REQUEST_FORMATS, read_requests
from triplake.sources.snapshot import Export
from triplake.streaming import event_views, request_views
from triplake.streaming.layers import start_ingest_stream, start_load_stream

log = logging.getLogger(__name__)

EXIT_CODES = {ValueError: 2, TableNotReady: 3, TripNotFound: 4, StatementFailed: 5}
_LOCATIONS = (
    "bronze",
    "schema_rejects",
    "temporal_rejects",
    "silver",
    "expired",
    "withdrawn",
)

# Maps each predefined report to its function and supported options.
_REPORTS = {
    "punctuality": (punctuality.kpis, ()),
    "bands": (punctuality.delay_bands, ()),
    "operators": (punctuality.operators_by_volume, ()),
    "operator-delays": (punctuality.operators_by_delay, ()),
    "stations": (punctuality.stations_by_delay, ("limit",)),
    "worst": (punctuality.worst_trips, ("limit",)),
    "delayed": (punctuality.late_trips, ("limit", "min_delay")),
}
_REQUEST_VIEWS = {
    "punctuality": request_views.LivePunctuality,
    "reject-rate": request_views.RejectRate,
}
_EVENT_VIEWS = {
    "events": event_views.DistinctEvents,
    "stations": event_views.StationBoard,
    "alerts": event_views.DelayAlerts,
    "sessions": event_views.ReportingSessions,
    "overdue": event_views.OverdueTrips,
}

Result = DataFrame | dict[str, Any] | None


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    locations = {name: getattr(args, name) for name in _LOCATIONS}
    return Lake(spark, args.lake, table=args.table, **locations)


def _trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return SilverReader(_lake(spark, args).silver).trips(refresh=True)


def _ingest(spark: SparkSession, args: Namespace) -> Result:
    """Validate requests, write them to Bronze or the error folder, and return a receipt each."""
    lake = _lake(spark, args)
    requests = read_requests(spark.read, args.requests, args.format)
    ingest(requests, lake, args.batch_id)
    return issue_receipts(requests, lake, args.batch_id)


def _stream_ingest(spark: SparkSession, args: Namespace) -> Result:
    """Ingest files from a folder as they arrive, each exactly once."""
    requests = read_requests(spark.readStream, args.requests, args.format)
    start_ingest_stream(requests, _lake(spark, args), args.interval).awaitTermination()
    return None


def _load(spark: SparkSession, args: Namespace) -> Result:
    """Load Bronze into Silver."""
    lake = _lake(spark, args)
    settings = LoadSettings(args.threshold, dates_per_scan=args.dates_per_scan)
    if args.incremental:
        return {"loaded_dates": load_new_dates(lake.bronze, lake, settings)}
    return vars(run_full_load(lake, settings))


def _stream_load(spark: SparkSession, args: Namespace) -> Result:
    """Merge Bronze events into Silver as they arrive."""
    lake = _lake(spark, args)
    settings = LoadSettings(args.threshold)
    start_load_stream(
        lake.bronze.stream(), lake, settings, args.interval
    ).awaitTermination()
    return None


def _watch(spark: SparkSession, args: Namespace) -> Result:
    """Run a streaming view over Bronze or incoming requests, and show it once it has caught up."""
    lake = _lake(spark, args)
    view = (_EVENT_VIEWS | _REQUEST_VIEWS)[args.view](
        spark, lake.stream_folder(args.view)
    )
    if args.only_query:
        return view.read()
    if args.view in _EVENT_VIEWS:
        stream_df = lake.bronze.stream()
    elif args.requests:
        stream_df = read_requests(spark.readStream, args.requests, args.format)
    else:
        raise ValueError(f"the view {args.view} needs a folder of requests")
    view.start(stream_df, args.interval).awaitTermination()
    return view.read()


def _run(spark: SparkSession, args: Namespace) -> Result:
    """Ingest requests if provided, load Silver, and report the KPIs."""
    requests = (
        read_requests(spark.read, args.requests, args.format) if args.requests else None
    )
    settings = LoadSettings(args.threshold)
    return run_end_to_end(
        _lake(spark, args), requests, only_query=args.only_query, settings=settings
    )


def _gold(spark: SparkSession, args: Namespace) -> Result:
    """Refresh the Gold daily summary."""
    return {"refreshed_dates": sorted(refresh_gold(_lake(spark, args)), key=str)}


def _reclassify(spark: SparkSession, args: Namespace) -> Result:
    """Apply a delay threshold to all stored trips."""
    rewritten_dates = maintenance.reclassify(_lake(spark, args).silver, args.threshold)
    return {"rewritten_dates": sorted(rewritten_dates, key=str)}


def _archive(spark: SparkSession, args: Namespace) -> Result:
    """Rebuild the Parquet archive of deduplicated Bronze events."""
    lake = _lake(spark, args)
    maintenance.compact_bronze(lake.bronze.events(), lake.archive)
    return None


def _expire(spark: SparkSession, args: Namespace) -> Result:
    """Move old events out of Bronze, except those that a full load still needs."""
    return {
        "rewritten_dates": sorted(
            retention.expire_events(_lake(spark, args), args.cutoff)
        )
    }


def _withdraw(spark: SparkSession, args: Namespace) -> Result:
    """Remove a faulty ingest date from Bronze and roll back its trips in Silver."""
    baseline = spark.createDataFrame([], schema.SILVER_SCHEMA)
    if args.baseline:
        baseline = Export(spark, args.baseline, schema.SILVER_SCHEMA).read()
    settings = LoadSettings(args.threshold)
    return retention.retract_ingest_date(
        _lake(spark, args), args.day, baseline, settings
    )


def _export(spark: SparkSession, args: Namespace) -> Result:
    """Copy the lake's layers into a new snapshot folder."""
    maintenance.export_snapshot(_lake(spark, args), args.snapshot)
    return None


def _replay(spark: SparkSession, args: Namespace) -> Result:
    """Replay dead-letter records into Bronze if their station id can be resolved by name."""
    lake = _lake(spark, args)
    stations = Export(spark, args.stations, schema.STATION_SCHEMA).read()
    recovery.replay_schema_rejects(lake.schema_rejects.read(), stations, lake)
    return None


def _repair(spark: SparkSession, args: Namespace) -> Result:
    """Correct swapped timestamps in quarantined events and merge the events into Silver."""
    lake = _lake(spark, args)
    settings = LoadSettings(args.threshold)
    return recovery.repair_temporal_rejects(
        lake.temporal_rejects.read(), lake, settings
    )


def _status(spark: SparkSession, args: Namespace) -> Result:
    """Count the rows in each layer."""
    lake = _lake(spark, args)
    return dashboard.get_layer_status(
        lake.bronze, lake.silver, lake.schema_rejects, lake.temporal_rejects
    )


def _dashboard(spark: SparkSession, args: Namespace) -> Result:
    """Compute the metrics for all dashboard panels."""
    return dashboard.build_panels(_lake(spark, args).silver)


def _report(spark: SparkSession, args: Namespace) -> Result:
    """Run one of the predefined punctuality reports."""
    report, options = _REPORTS[args.name]
    kwargs = {
        name: value for name in options if (value := getattr(args, name)) is not None
    }
    return report(_trips(spark, args), **kwargs)


def _trip(spark: SparkSession, args: Namespace) -> Result:
    """Show the stored state of one trip."""
    trip_df = find_trip(_trips(spark, args), args.trip_id)
    if trip_df.isEmpty():
        raise TripNotFound(f"trip {args.trip_id!r} not found")
    return trip_df


def _sql(spark: SparkSession, args: Namespace) -> Result:
    """Run a Spark SQL statement against the train_events view."""
    return SilverReader(_lake(spark, args).silver).sql(
        args.statement, args.params, refresh=True
    )


def _query(spark: SparkSession, args: Namespace) -> Result:
    """Run a named query on a snapshot folder."""
    return discover_snapshot_queries()[args.name](spark, args.snapshot)


def _parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--table", default=DEFAULT_TABLE, help="catalog name of the Silver table"
    )
    for name in _LOCATIONS:
        lake.add_argument(
            f"--{name.replace('_', '-')}", help="location, if not under the root"
        )
    rule = argparse.ArgumentParser(add_help=False)
    rule.add_argument(
        "--threshold", type=float, default=DELAY_THRESHOLD, help="in minutes"
    )
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--format", choices=REQUEST_FORMATS, default="parquet")
    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and end"
    )

    parser = argparse.ArgumentParser(prog="triplake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable[[SparkSession, Namespace], Result], *parents: Any
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        sub.add_argument(
            "--output", help="write result rows to this new Parquet folder instead"
        )
        sub.set_defaults(run=run)
        return sub

    sub = add_command("ingest", _ingest, lake, source)
    sub.add_argument("requests")
    sub.add_argument(
        "--batch-id", help="take all files as this batch, instead of the new ones"
    )
    add_command("stream-ingest", _stream_ingest, lake, source, stream).add_argument(
        "requests"
    )
    add_command("stream-load", _stream_load, lake, rule, stream)
    sub = add_command("watch", _watch, lake, source, stream)
    sub.add_argument("view", choices=_EVENT_VIEWS | _REQUEST_VIEWS)
    sub.add_argument("requests", nargs="?")
    sub.add_argument(
        "--only-query", action="store_true", help="show a view that runs elsewhere"
    )
    sub = add_command("load", _load, lake, rule)
    sub.add_argument("--incremental", action="store_true", help="only new ingest dates")
    sub.add_argument(
        "--dates-per-scan",
        type=int,
        default=LoadSettings.dates_per_scan,
        help="how many ingest dates are listed at a time",
    )
    sub = add_command("run", _run, lake, rule, source)
    sub.add_argument("requests", nargs="?")
    sub.add_argument(
        "--only-query", action="store_true", help="skip both ingest and load"
    )
    add_command("gold", _gold, lake)
    add_command("reclassify", _reclassify, lake, rule)
    add_command("archive", _archive, lake)
    sub = add_command("expire", _expire, lake)
    sub.add_argument(
        "cutoff", type=date.fromisoformat, help="the first ingest date to leave whole"
    )
    sub = add_command("withdraw", _withdraw, lake, rule)
    sub.add_argument("day", type=date.fromisoformat)
    sub.add_argument(
        "--baseline", help="Parquet export of what Silver held before any load"
    )
    add_command("export", _export, lake).add_argument("snapshot")
    add_command("replay", _replay, lake).add_argument(
        "stations", help="Parquet station catalogue"
    )
    add_command("repair", _repair, lake, rule)
    add_command("status", _status, lake)
    add_command("dashboard", _dashboard, lake)
    sub = add_command("report", _report, lake)
    sub.add_argument("name", choices=_REPORTS)
    sub.add_argument("--limit", type=int)
    sub.add_argument("--min-delay", type=float)
    add_command("trip", _trip, lake).add_argument("trip_id")
    sub = add_command("sql", _sql, lake)
    sub.add_argument("statement")
    sub.add_argument(
        "--params", type=json.loads, help="JSON object of values for :name markers"
    )
    sub = add_command("query", _query)
    sub.add_argument(
        "name", choices=sorted(discover_snapshot_queries()), metavar="NAME"
    )
    sub.add_argument("snapshot")
    return parser


def _write_result(result: Result, output: str | None) -> None:
    if isinstance(result, dict):
        print(json.dumps(result))
    elif result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        lines = result.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
        for (line,) in lines.toLocalIterator():
            print(line)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code: 0, or one of `EXIT_CODES`."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("triplake").setLevel(logging.INFO)
    try:
        _write_result(
            args.run(spark or create_session_builder().getOrCreate(), args), args.output
        )
    except tuple(EXIT_CODES) as error:
        log.error("%s", error)
        return next(
            code for exc_type, code in EXIT_CODES.items() if isinstance(error, exc_type)
        )
    return 0
