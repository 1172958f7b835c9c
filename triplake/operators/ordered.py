"""Ordered window computations that stay parallel under key skew.

A standard window sends all rows for a key to one task. Here each key's rows are split into slices
that are processed independently. Only the slice boundary rows are shuffled to one task per key, to
propagate state between slices. The results match those of a standard window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    first,
    greatest,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    unix_micros,
    when,
)

from triplake.functions.times import DAY, HOUR, MICROS_PER_SECOND, MINUTE, period_index
from triplake.operators.frames import alias_columns
from triplake.session import get_shuffle_partitions

_WORKING_COLUMNS = ("_slice", "_place", "_lane", "_is_last")


@dataclass(frozen=True)
class SlicedOrder:
    """A sliced window, partitioned by `keys` and sorted ascending by `order`.

    Distinct rows must not tie on `order`, or a recomputed task could pick different boundary rows.

    `slice_no` must be non-null and non-decreasing in sort order. If it is omitted, the first order
    column must be a timestamp. Each day is then split into roughly one slice per shuffle partition,
    each between a minute and an hour long, so a single hot key can use the whole cluster.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_no: Column | None = None

    def neighbours(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add `previous` and `next` structs holding `columns` from the adjacent rows, or null."""
        value = struct(*columns)
        slice_window = self._within_slice()
        boundary_window = self._across_slices()
        return (
            self._sliced(df)
            .withColumns(
                {
                    "previous": lag(value).over(slice_window),
                    "next": lead(value).over(slice_window),
                    "_place": row_number().over(slice_window),
                }
            )
            .withColumn("_lane", _lane("previous IS NULL OR next IS NULL"))
            .withColumns(
                {
                    "previous": coalesce("previous", lag(value).over(boundary_window)),
                    "next": coalesce("next", lead(value).over(boundary_window)),
                }
            )
            .drop(*_WORKING_COLUMNS)
        )

    def running(
        self,
        df: DataFrame,
        sums: Mapping[str, str] | None = None,
        maxima: Mapping[str, str] | None = None,
        keep: str = "true",
    ) -> DataFrame:
        """Add running sums and maxima, up to and including the current row.

        `sums` and `maxima` map output column names to the SQL expressions to aggregate. Each sum
        also adds `<name>_total`, the total for the key. Rows that fail the `keep` predicate still
        contribute to the aggregates, but are filtered out as early as possible.
        """
        sums, maxima = sums or {}, maxima or {}
        slice_window = self._within_slice()
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_df = self._sliced(df).withColumns(
            {
                name: F.sum(F.expr(f"nvl({expr}, 0)")).over(running_window)
                for name, expr in sums.items()
            }
            | {
                name: F.max(F.expr(expr)).over(running_window)
                for name, expr in maxima.items()
            }
            | {"_place": row_number().over(slice_window)}
            | {"_is_last": isnull(lead("_slice").over(slice_window))}
        )

        # On each slice's last row, compute the aggregates of preceding slices and the key totals.
        boundary_window = self._across_slices()
        preceding_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)
        total_window = boundary_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        boundary_aggs = (
            {f"_{name}_before": F.sum(name).over(preceding_window) for name in sums}
            | {f"{name}_total": F.sum(name).over(total_window) for name in sums}
            | {f"_{name}_before": F.max(name).over(preceding_window) for name in maxima}
        )
        # Propagate those values to the other rows in the slice.
        full_slice_window = Window.partitionBy(*self.keys, "_slice")
        propagated_aggs = {
            name: F.expr(f"max(if(_is_last, {name}, NULL))").over(full_slice_window)
            for name in boundary_aggs
        }

        return (
            partial_df.filter(f"_is_last OR ({keep})")
            .withColumn("_lane", _lane("_is_last"))
            .withColumns(boundary_aggs)
            .withColumns(propagated_aggs)
            .filter(keep)
            .withColumns(
                {name: F.expr(f"{name} + nvl(_{name}_before, 0)") for name in sums}
                | {name: greatest(name, f"_{name}_before") for name in maxima}
            )
            .drop(*_WORKING_COLUMNS, *(f"_{name}_before" for name in sums | maxima))
        )

    def runs(self, df: DataFrame, value_col: str, **aggs: Column) -> DataFrame:
        """Aggregate each run of consecutive equal `value_col` values into one segment per slice.

        A segment has the keys, `value_col`, `aggs`, a 1-based `run_no` and `start`, its minimum in
        the first order column. A run's last segment also has `next_start`, the next run's start.
        """
        slice_window = self._within_slice()
        slice_keys = [*self.keys, "_slice"]
        value_changed = ~equal_null(
            struct(value_col), lag(struct(value_col)).over(slice_window)
        )
        segment_window = Window.partitionBy(*slice_keys).orderBy("_place")
        segments = (
            self._sliced(df)
            .withColumn("_changed", value_changed)
            .withColumn("_place", count_if("_changed").over(slice_window))
            .groupBy(*slice_keys, "_place", value_col)
            .agg(*alias_columns(start=F.min(self.order[0]), **aggs))
            .withColumn("next_start", lead("start").over(segment_window))
        )

        # Only a slice's first segment can continue a run; the rest are numbered relative to it.
        boundary_window = self._across_slices()
        is_run_start = ~equal_null(
            struct(value_col), lag(struct(value_col)).over(boundary_window)
        )
        is_run_end = ~equal_null(value_col, lead(value_col).over(boundary_window))
        return (
            segments.withColumn("_lane", _lane("_place = 1 OR next_start IS NULL"))
            .withColumns(
                {
                    "_opens": is_run_start,
                    "_beyond": when(is_run_end, lead("start").over(boundary_window)),
                }
            )
            .withColumn(
                "_no",
                F.expr("sum(if(_place = 1, int(_opens), _place - 1))").over(
                    boundary_window
                ),
            )
            .withColumn("run_no", first("_no").over(segment_window) + col("_place") - 1)
            .withColumn("next_start", coalesce("next_start", "_beyond"))
            .select(*self.keys, value_col, "run_no", "start", "next_start", *aggs)
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        if self.slice_no is not None:
            return df.withColumn("_slice", self.slice_no)
        slice_seconds = min(
            max(DAY // get_shuffle_partitions(df.sparkSession), MINUTE), HOUR
        )
        return df.withColumn("_slice", period_index(self.order[0], slice_seconds))

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_lane").orderBy("_slice", "_place")


def _lane(is_boundary: str) -> Column:
    """Return a partition key that groups boundary rows together and other rows by slice."""
    return F.expr(f"if({is_boundary}, NULL, _slice)")


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, **aggs: Column
) -> DataFrame:
    """Merge spans from `started_at` to `ended_at` into sessions and compute `aggs` for each.

    A gap longer than `gap_seconds` starts a new session. Callers pre-aggregate their rows into one
    span per time bucket of `gap_seconds`, within which no session break can occur. Window partition
    size is therefore bounded by the time range rather than by the key's row count.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("started_at") - unix_micros(max_previous_end)
    return (
        spans.withColumn("_after_pause", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("_session", count_if("_after_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(
            *alias_columns(
                started_at=F.min("started_at"), ended_at=F.max("ended_at"), **aggs
            )
        )
        .drop("_session")
    )
