"""Interval merging and point-in-interval range joins.

Times are bigints in any consistent unit. Intervals are half-open, ``[start, end)``; an ongoing interval
ends at :data:`OPEN_END`.

An equi-join on the key compares each of a key's points with all of its intervals. That is the fastest plan for
regular keys but quadratic for hot keys, which are matched on a hierarchical binary grid instead. Each interval is
split at the coarsest grid boundary it crosses. Its two halves lie in adjacent cells and both touch that
boundary, so within a cell a half covers exactly the points between its outer endpoint and the boundary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.operators.columns import union_all
from chartloom.operators.ordered import (
    RunningAggregate,
    running_max,
    with_running_aggregates,
)
from chartloom.operators.skew import EVERY_KEY, HotKeys, find_hot_keys, lookup_join
from chartloom.session import max_group_rows, run_concurrently
from chartloom.sources.storage import materialize

OPEN_END = 2**60

# Approximate upper bound on the number of intervals each point is compared with in the equi-join.
MAX_INTERVALS_PER_KEY = 256

# Offset added to times so that pre-1970 values are also positive.
_GRID_ORIGIN = 2**60


def end_micros(column: str) -> Column:
    """Convert an interval's end timestamp to epoch microseconds, mapping null to :data:`OPEN_END`."""
    return F.coalesce(F.unix_micros(column), F.lit(OPEN_END))


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int = 0,
    measures: Sequence[Column] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart.

    Returns ``keys``, ``start``, ``end`` and the aggregates in ``measures`` for each merged interval.
    """
    starts_new_group = F.expr(f"_reach IS NULL OR start - _reach > {max_gap}")
    labelled = with_running_aggregates(
        intervals,
        keys,
        ["start", "end", F.xxhash64(*intervals.columns)],
        {"_reach": running_max(F.col("end"), with_current=False)},
        {"_opened": running_max(F.when(starts_new_group, F.col("start")))},
        hot=hot,
    )
    merged = labelled.groupBy(*keys, "_opened").agg(
        F.max("end").alias("end"), *measures
    )
    return merged.withColumnRenamed("_opened", "start")


def aggregate_covering(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add ``measures`` to each point, aggregated over the same-key intervals containing it, or null if none do.

    Points must be distinct rows with their time in ``at``. The inputs must not share column names other than
    ``keys``. Hot keys use a sweep line, so they generate no point-interval pairs even if all intervals overlap.
    """
    hot = _find_hot_interval_keys(points, intervals, keys)
    regular_points, hot_points = hot.split(points)
    regular_intervals, hot_intervals = hot.split(intervals)

    values = [agg.value.alias(name) for name, agg in measures.items()]
    agg_exprs = [agg.aggregate(name).alias(name) for name, agg in measures.items()]
    pairs = _join_on_key(
        regular_points,
        regular_intervals.select(*keys, "start", "end", *values),
        keys,
        "left",
    )
    result = pairs.groupBy(*points.columns).agg(*agg_exprs)
    if not hot:
        return result

    probes, halves = _assign_grid_cells(
        hot_points, hot_intervals.select(*keys, "start", "end", *values), keys
    )
    events = union_all(
        [
            halves.withColumn("_is_point", F.lit(False)),
            probes.withColumn("_is_point", F.lit(True)),
        ]
    )
    cumulative = with_running_aggregates(
        events,
        [*keys, "_level", "_cell"],
        ["_depth", "_is_point", F.xxhash64(*events.columns)],
        {
            name: RunningAggregate(F.col(name), agg.aggregate, agg.combine, True)
            for name, agg in measures.items()
        },
    )
    return result.unionByName(
        cumulative.where("_is_point").groupBy(*points.columns).agg(*agg_exprs)
    )


def join_covering(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each point to the same-key intervals containing it. Inputs are as for :func:`aggregate_covering`."""
    hot = _find_hot_interval_keys(points, intervals, keys)
    regular_points, hot_points = hot.split(points)
    regular_intervals, hot_intervals = hot.split(intervals)
    pairs = _join_on_key(regular_points, regular_intervals, keys, "inner")
    if not hot:
        return pairs

    probes, halves = _assign_grid_cells(hot_points, hot_intervals, keys)
    halves = halves.withColumnRenamed("_depth", "_outer_end")
    candidates = lookup_join(
        probes, halves, [*keys, "_level", "_cell"], spread_by=points.columns
    )
    return pairs.unionByName(
        candidates.where("_outer_end <= _depth").select(*pairs.columns)
    )


def _find_hot_interval_keys(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> HotKeys:
    spark = points.sparkSession
    max_intervals = min(MAX_INTERVALS_PER_KEY, max_group_rows(spark))
    hot_point_keys, hot_interval_keys = run_concurrently(
        spark,
        [
            lambda: find_hot_keys(points, keys),
            lambda: find_hot_keys(intervals, keys, max_intervals),
        ],
    )
    return (
        EVERY_KEY
        if hot_point_keys.is_full or hot_interval_keys.is_full
        else hot_point_keys | hot_interval_keys
    )


def _join_on_key(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_interval_{key}" for key in keys}
    condition = " AND ".join(
        [
            *(f"{key} = {alias}" for key, alias in aliases.items()),
            "start <= at",
            "at < end",
        ]
    )
    return points.join(
        intervals.withColumnsRenamed(aliases), F.expr(condition), how
    ).drop(*aliases.values())


def _assign_grid_cells(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign grid cells, returning each point once per grid level in use and each interval once per half."""
    first = f"(start + {_GRID_ORIGIN})"
    last = f"(end - 1 + {_GRID_ORIGIN})"
    halves = materialize(
        intervals.dropna(subset=list(keys))
        .where("start < end")
        .selectExpr(
            "*",
            f"length(bin({first} ^ {last})) - 1 AS _level",
            f"explode(array_distinct(array({first}, {last}))) AS _time",
        )
    )
    # Safe to collect: a level is a bit position, so there are at most 64.
    levels = [row._level for row in halves.select("_level").distinct().collect()] or [0]
    probes = points.withColumn("_time", F.col("at") + _GRID_ORIGIN).withColumn(
        "_level", F.explode(F.lit(levels))
    )

    # Even cells end at the split boundary and odd cells start at it; in both, depth increases towards the boundary.
    cell_sql = "shiftright(_time, _level)"
    grid_exprs = [
        "*",
        f"{cell_sql} AS _cell",
        f"IF({cell_sql} % 2 = 0, _time, -_time) AS _depth",
    ]
    return probes.selectExpr(*grid_exprs).drop("_time"), halves.selectExpr(
        *grid_exprs
    ).drop("_time")
