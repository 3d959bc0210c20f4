"""Skew-resistant window functions over each key's ordered rows.

A standard window sorts all rows of a key in one task. Here the rows of a skewed key are first split
into consecutive slices. The window runs within each slice, and the contribution of the other slices
comes from one summary row per slice. The result is identical to that of the standard window.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from crewledger.operators.joins import lookup_join
from crewledger.operators.ranges import Ranges

ROWS_PER_SLICE_SETTING = "spark.crewledger.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 50_000
MAX_SLICES = 8192

_SLICE = "_slice"


class SlicedWindowFunction(NamedTuple):
    """A window function over ``value`` that can be computed per slice and then merged."""

    value: Column
    # Applies the function to a named column, over a slice's rows or over the slice summaries.
    along: Callable[[str, WindowSpec], Column]
    # Aggregates a slice into its summary, given its values and the sort keys of the non-null ones.
    summarise: Callable[[Column, Column], Column]
    # Combines the within-slice result (``near``) with the cross-slice result (``far``).
    merge: Callable[[Column, Column], Column]


def previous(value: Column) -> SlicedWindowFunction:
    """Return the nearest non-null value before the current row."""
    return SlicedWindowFunction(
        value, _over_preceding_rows(partial(last, ignorenulls=True)), max_by, coalesce
    )


def following(value: Column) -> SlicedWindowFunction:
    """Return the nearest non-null value after the current row."""

    def apply_window(name: str, window: WindowSpec) -> Column:
        return expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    return SlicedWindowFunction(value, apply_window, min_by, coalesce)


def first_before(value: Column) -> SlicedWindowFunction:
    """Return the key's first non-null value, if it precedes the current row."""
    return SlicedWindowFunction(
        value,
        _over_preceding_rows(partial(first, ignorenulls=True)),
        min_by,
        _coalesce_far_first,
    )


def sum_before(value: Column) -> SlicedWindowFunction:
    """Return the sum of the values before the current row, or 0 if there are none."""
    return SlicedWindowFunction(
        value,
        _over_preceding_rows(F.sum),
        _sum,
        lambda near, far: zeroifnull(near) + zeroifnull(far),
    )


def sum_of_key(value: Column) -> SlicedWindowFunction:
    """Return the sum of all values for the key."""

    def apply_window(name: str, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(name).over(unbounded_window)

    return SlicedWindowFunction(value, apply_window, _sum, _coalesce_far_first)


@dataclass(frozen=True)
class Sequences:
    """A window partitioned by ``keys`` and sorted by ``order``, which must be unique within a key.

    Construct it directly when the number of rows per key is already bounded, such as one row per
    calendar day. Otherwise use ``sliced``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ranges: Ranges | None = None
    long_keys: Sequence[int] = ()

    @classmethod
    def sliced(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Sequences":
        """Detect skewed keys and estimate their slice boundaries. Scans ``df`` twice."""
        rows_per_slice = df.sparkSession.conf.get(ROWS_PER_SLICE_SETTING, None)
        row_count = df.count()
        slice_count = min(
            row_count // int(rows_per_slice or DEFAULT_ROWS_PER_SLICE), MAX_SLICES
        )
        if slice_count < 3:
            return cls(keys, order_by)
        ranges = Ranges.estimate(df, _sort_key(keys, order_by), slice_count, row_count)
        boundaries_per_key = Counter(boundary["_key"] for boundary in ranges.cuts)
        return cls(
            keys,
            order_by,
            ranges,
            [key for key, count in boundaries_per_key.items() if count > 1],
        )

    def fold(self, df: DataFrame, **functions: SlicedWindowFunction) -> DataFrame:
        """Add a column for each window function, named after its keyword.

        The slice index may remain in the output, so that a later call avoids another shuffle.
        """
        df = df.withColumns({name: func.value for name, func in functions.items()})
        partition_columns, cross_slice = self.keys, dict.fromkeys(functions, lit(None))
        if self.long_keys:
            df = self._with_other_slices(df, functions)
            partition_columns, cross_slice = [*self.keys, _SLICE], {
                name: col("_far")[name] for name in functions
            }
        window = Window.partitionBy(*partition_columns).orderBy(*self.order)
        return df.withColumns(
            {
                name: func.merge(func.along(name, window), cross_slice[name])
                for name, func in functions.items()
            }
        ).drop("_far")

    def _with_other_slices(
        self, df: DataFrame, functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        is_skewed = xxhash64(*self.keys).isin(*self.long_keys)
        if _SLICE not in df.columns:
            sort_key = when(is_skewed, _sort_key(self.keys, self.order))
            df = self.ranges.number(df, sort_key, _SLICE)

        def summarise_slice(name: str) -> Column:
            ordering = when(col(name).isNotNull(), struct(*self.order))
            return functions[name].summarise(col(name), ordering).alias(name)

        summaries_df = (
            df.filter(is_skewed)
            .groupBy(*self.keys, _SLICE)
            .agg(*map(summarise_slice, functions))
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        cross_slice = (
            func.along(name, slice_window).alias(name)
            for name, func in functions.items()
        )
        cross_slice_df = summaries_df.select(
            *self.keys, _SLICE, struct(*cross_slice).alias("_far")
        )
        # Safe to broadcast: one row per slice of a skewed key, always fewer than 2 * MAX_SLICES.
        return lookup_join(
            df, broadcast(cross_slice_df), [*self.keys, _SLICE], nulls_match=True
        )


def _sort_key(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return struct(xxhash64(*keys).alias("_key"), *order_by)


def _over_preceding_rows(
    agg_func: Callable[[str], Column],
) -> Callable[[str, WindowSpec], Column]:
    def apply_window(name: str, window: WindowSpec) -> Column:
        return agg_func(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return apply_window


def _sum(value: Column, place: Column) -> Column:
    return F.sum(value)


def _coalesce_far_first(near: Column, far: Column) -> Column:
    return coalesce(far, near)
