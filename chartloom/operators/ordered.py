"""Ordered computations per key: first rows, row numbers, running totals and as-of lookups.

A window sends all rows of a key to one task, and adaptive query execution (AQE) cannot split it. Hot keys are
therefore range-partitioned by their sort order. Each range is windowed independently and then combined with the
aggregate of the preceding ranges (the carry), which is exact for sums, minima and maxima.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartloom.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    get_split_count,
)
from chartloom.schema import LINE_NO
from chartloom.session import shuffle_partitions, get_task_count
from chartloom.sources.storage import materialize

_RANGE_COLUMN = "_range"
_UNSPLIT_RANGE_ID = -1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    with_current: bool


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def running_sum(value: Column, with_current: bool = True) -> RunningAggregate:
    """Define a running sum of ``value``. The sum is null until the first non-null value."""
    return RunningAggregate(value, F.sum, _null_safe_add, with_current)


def running_max(value: Column, with_current: bool = True) -> RunningAggregate:
    """Define a running maximum of ``value``. For a struct that starts with the sort key, this is the latest value."""
    return RunningAggregate(value, F.max, F.greatest, with_current)


def running_min(value: Column, with_current: bool = True) -> RunningAggregate:
    """Define a running minimum of ``value``."""
    return RunningAggregate(value, F.min, F.least, with_current)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *steps: Mapping[str, RunningAggregate],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregates per key, ordered by ``order_by``. If ``keys`` is empty, they span the whole table.

    Each step maps new column names to aggregates and may use the columns of earlier steps. All steps share
    one shuffle. Pass ``hot`` if the hot keys can be detected from a cheaper table than ``df``; they may be
    detected on a subset of ``keys``.
    """
    if hot is None:
        hot = find_hot_keys(df, keys) if keys else NO_HOT_KEYS
    split_df = _split_hot_keys(df, keys, order_by, hot)
    partition_keys = keys if split_df is None else [*keys, _RANGE_COLUMN]
    num_tasks = max(
        shuffle_partitions(df.sparkSession), get_task_count(df.sparkSession, hot.total)
    )
    # Set the partition count explicitly: hot-key rows compress so well that AQE would otherwise coalesce the ranges.
    result = (
        df if split_df is None else split_df.repartition(num_tasks, *partition_keys)
    )
    window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    frames = {True: window.rowsBetween(Window.unboundedPreceding, Window.currentRow)}
    frames[False] = window.rowsBetween(Window.unboundedPreceding, -1)
    for step in steps:
        window_exprs = {
            name: agg.aggregate(agg.value).over(frames[agg.with_current])
            for name, agg in step.items()
        }
        windowed = result.withColumns(window_exprs)
        result = (
            windowed
            if split_df is None
            else _add_carry(windowed, _compute_carry(result, keys, step), keys, step)
        )
    return result.drop(_RANGE_COLUMN)


def _split_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], hot: HotKeys
) -> DataFrame | None:
    """Split hot keys into numbered ranges, or return ``None`` if every key fits in one task."""
    if not keys:
        return _assign_range_ids(df, order_by)
    if not hot:
        return None
    regular_df, hot_df = hot.split(df)
    ranges = _assign_range_ids(
        hot_df, [*keys, *order_by], get_split_count(df, sum(hot.rows.values()))
    )
    return regular_df.withColumn(_RANGE_COLUMN, F.lit(_UNSPLIT_RANGE_ID)).unionByName(
        ranges
    )


def _assign_range_ids(
    df: DataFrame, order_by: Sequence[Column | str], num_ranges: int | None = None
) -> DataFrame:
    ranges = (
        df.repartitionByRange(num_ranges, *order_by)
        if num_ranges
        else df.repartitionByRange(*order_by)
    )
    # Range boundaries are sampled, so materialize the IDs to keep them consistent across both downstream branches.
    return materialize(ranges.withColumn(_RANGE_COLUMN, F.spark_partition_id()))


def _compute_carry(
    df: DataFrame, keys: Sequence[str], step: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each range after a key's first, aggregate that key's preceding ranges."""
    range_totals = (
        df.where(F.col(_RANGE_COLUMN) != _UNSPLIT_RANGE_ID)
        .groupBy(*keys, _RANGE_COLUMN)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in step.items()))
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_exprs = (
        agg.aggregate(name).over(preceding).alias(name) for name, agg in step.items()
    )
    return (
        range_totals.select(
            F.struct(*keys, _RANGE_COLUMN).alias("_into"),
            F.struct(*carry_exprs).alias("_carried"),
            F.count("*").over(preceding).alias("earlier_ranges"),
        )
        .where("earlier_ranges > 0")
        .drop("earlier_ranges")
    )


def _add_carry(
    df: DataFrame,
    carry: DataFrame,
    keys: Sequence[str],
    step: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Safe to broadcast: each range boundary splits at most one key, so the carry has fewer rows than there are ranges.
    joined = df.join(
        F.broadcast(carry), F.struct(*keys, _RANGE_COLUMN) == F.col("_into"), "left"
    )
    combined = {
        name: agg.combine(F.col(name), F.col(f"_carried.{name}"))
        for name, agg in step.items()
    }
    return joined.withColumns(combined).drop("_into", "_carried")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``output_col``, a zero-based 64-bit row number within each key, ordered by ``order_by``."""
    numbered = with_running_aggregates(
        df, keys, order_by, {output_col: running_sum(F.lit(1))}, hot=hot
    )
    return numbered.withColumn(output_col, F.col(output_col) - 1)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Column | str = LINE_NO,
) -> DataFrame:
    """Return ``columns`` from each key's first row by ``order_by``, using partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, F.min_by(F.struct(*columns), order_by))


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Column | str = LINE_NO,
) -> DataFrame:
    """Return ``columns`` from each key's last row by ``order_by``."""
    return _select_row_per_key(df, keys, F.max_by(F.struct(*columns), order_by))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1 in ``rank_col``. Spark also applies the limit pre-shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)
