"""Compare a Spark result with a DuckDB query over the same snapshot."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, snapshot_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(snapshot_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return pa.table(connection.sql(query))


def _type_name(arrow_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(
        zip(*columns), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right


def assert_matches_sql(df: DataFrame, query: str, snapshot_dir: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(query, snapshot_dir)
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {snapshot_dir}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}: {snapshot_dir}"
