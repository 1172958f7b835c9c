"""Test queries against pure-Python references that share no code or SQL with them."""

import inspect

import pytest

from tests.builders import rows, silver, trip
from tests.expected import audits, network, reports
from tests.expected.tables import SnapshotTables
from triplake.queries import discover_snapshot_queries
from triplake.reports.breakdowns import compute_refund_exposure

QUERIES = discover_snapshot_queries()
EXPECTED = {
    name: function
    for module in (audits, network, reports)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@pytest.fixture(scope="module")
def snapshots(rough_snapshot, data_dir):
    return {
        path: SnapshotTables(path)
        for path in (rough_snapshot, str(data_dir / "sf0.001"))
    }


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def test_passenger_sum_is_exact_beyond_int64_range(spark):
    max_trip = trip(delay=6.0, passengers_count=2**63 - 1)
    assert rows(
        compute_refund_exposure(silver(spark, max_trip, max_trip, max_trip)),
        "passengers",
    ) == [(3 * (2**63 - 1),)]
