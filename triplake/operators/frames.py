"""General-purpose DataFrame helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `groupBy` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, expensive_cols: Sequence[str]) -> DataFrame:
    """Block predicate pushdown so `expensive_cols` are evaluated once. The data is unchanged.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse the same text several times. Filters on a generator's output cannot be pushed below it,
    so the columns are passed through a single-row generator.
    """
    passthrough_cols = [
        f"`{name}`" for name in df.columns if name not in expensive_cols
    ]
    barrier_df = df.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(expensive_cols)})))"
    )
    return barrier_df.selectExpr(*(f"`{name}`" for name in df.columns))


def create_single_row_df(
    spark: SparkSession, schema: StructType, values: Mapping[str, Any]
) -> DataFrame:
    """Create a single-row DataFrame for reporting totals that a job has already computed."""
    columns = {
        field.name: lit(values[field.name]).cast(field.dataType) for field in schema
    }
    return spark.range(1, numPartitions=1).select(*alias_columns(**columns))
