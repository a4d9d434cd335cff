"""Link 64-bit fingerprints within a small Hamming distance, using a grid range join on their segment popcounts.

**Embedding.** A fingerprint maps to a point with 32 axes: the popcount of each of its two-bit segments. Flipping one
bit moves the point by one step, so the Manhattan distance between points is a lower bound on the Hamming distance.
Wider segments would loosen the bound so much that most of a large corpus would be in range of every point. Each count
is stored in unary in its segment's two bits, so a point fits in a long and the Manhattan distance is the popcount of
an XOR.

**Range join.** Points within distance ``r`` differ on at most ``r`` axes. The axes are assigned round-robin to
``r + 1`` unit grids, so such points share a cell in at least one grid. An oversized cell is subdivided in the same way,
on the axes along which its points still vary: by Spark until it fits in a task, then within the task for as long as
that saves comparisons. Pairs in a cell are filtered by Manhattan distance and then verified by Hamming distance. Cells
are never truncated, so no edge is lost.

**Output.** Each task emits a spanning forest of the edges it finds, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartloom.llm.batches import find_run_offsets
from chartloom.llm.frames import join_lookup_table
from chartloom.operators.graphs import connected_components
from chartloom.session import max_group_rows, shuffle_partitions
from chartloom.sources.storage import materialize

AXES = 32

_LOW_BITS = 0x5555555555555555
_EDGE_SCHEMA = "source long, target long"

# Cells with at most this many points are compared pairwise, vectorized across the batch.
_SMALL_CELL = 96


def embed(fingerprint: Column) -> Column:
    """Map a fingerprint to its point, encoding each segment as ``00``, ``01`` or ``11`` for 0, 1 or 2 set bits."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    any_set, both_set = (
        bits.bitwiseAND(_LOW_BITS)
        for bits in (fingerprint.bitwiseOR(shifted), fingerprint.bitwiseAND(shifted))
    )
    return any_set.bitwiseOR(F.shiftleft(both_set, 1))


def fingerprint_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find connected components of distinct ``fingerprint`` values, linking those at most ``max_distance`` bits apart.

    Returns ``node`` and ``component``, the smallest fingerprint connected to it. Component roots have no row.
    """
    if not 0 <= max_distance < AXES:
        raise ValueError(f"max_distance must lie between 0 and {AXES - 1}.")
    spark = fingerprints.sparkSession
    cells_df = _partition_into_cells(fingerprints, max_distance)
    sorted_df = cells_df.repartition(
        shuffle_partitions(spark), "cell"
    ).sortWithinPartitions("cell")
    embedded_df = sorted_df.withColumn("point", embed(F.col("fingerprint")))
    edges_df = materialize(
        embedded_df.mapInArrow(partial(_find_cell_edges, max_distance), _EDGE_SCHEMA)
    )
    # An edge can appear in several grids. Merge forests in bounded partitions to reduce the connected components work.
    num_partitions = max(1, math.ceil(edges_df.count() / max_group_rows(spark)))
    return connected_components(
        edges_df.repartition(num_partitions).mapInArrow(_contract_edges, _EDGE_SCHEMA)
    )


def _partition_into_cells(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``cell`` and ``fingerprint`` rows such that any two fingerprints within ``radius`` share a cell."""
    max_rows = max_group_rows(fingerprints.sparkSession)
    point = embed(F.col("fingerprint"))
    masks = F.array(
        *(
            F.lit(int(mask)).cast("long")
            for mask in _assign_axes_to_grids(-1, radius).view(np.int64)
        )
    )
    pending_df = fingerprints.select(
        "fingerprint", F.lit(0).alias("cell"), masks.alias("masks")
    )
    completed_dfs = []
    while True:
        cell = F.xxhash64("cell", "mask", point.bitwiseAND(F.col("mask")))
        cells_df = pending_df.withColumn("mask", F.explode("masks")).select(
            cell.alias("cell"), "fingerprint"
        )
        varying_bits = F.bit_or(point).bitwiseXOR(F.bit_and(point))
        oversized_df = materialize(
            cells_df.groupBy("cell")
            .agg(F.count("*").alias("points"), varying_bits.alias("varying"))
            .where(
                f"points > {max_rows} AND bit_count((varying | varying >>> 1) & {_LOW_BITS}L) > {radius}"
            )
            .select("cell", _grid_masks("varying", radius).alias("masks"))
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, [*completed_dfs, cells_df])
        flagged_df = materialize(
            join_lookup_table(
                cells_df, oversized_df, "cell", "left", spread_by=["fingerprint"]
            )
        )
        completed_dfs.append(flagged_df.where("masks IS NULL").drop("masks"))
        pending_df = flagged_df.where("masks IS NOT NULL")


def _assign_axes_to_grids(varying_bits: int, radius: int) -> np.ndarray:
    """Assign the axes set in ``varying_bits`` round-robin to ``radius + 1`` grids, and return each grid's bit mask."""
    axes = [axis for axis in (3 << 2 * i for i in range(AXES)) if axis & varying_bits]
    return np.array(
        [sum(axes[grid :: radius + 1]) for grid in range(radius + 1)], np.uint64
    )


def _grid_masks(varying_column: str, radius: int) -> Column:
    """Build the column expression equivalent of :func:`_assign_axes_to_grids`."""
    axes = f"filter(transform(sequence(0, {AXES - 1}), n -> shiftleft(3L, 2 * n)), axis -> (axis & {varying_column}) != 0)"
    grid_axes = f"filter({axes}, (axis, n) -> n % {radius + 1} = grid)"
    return F.expr(
        f"transform(sequence(0, {radius}), grid -> aggregate({grid_axes}, 0L, (mask, axis) -> mask | axis))"
    )


def _find_cell_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each cell of a partition sorted by cell.

    The last cell of a batch is buffered because it may continue in the next batch.
    """
    buffered = np.empty((3, 0), np.uint64)
    for batch in batches:
        columns = [
            batch[name].to_numpy().view(np.uint64)
            for name in ("cell", "point", "fingerprint")
        ]
        combined = np.hstack([buffered, columns])
        complete, buffered = np.hsplit(combined, [find_run_offsets(combined[0])[-2]])
        yield _spanning_forest(_range_join(*complete, radius))
    yield _spanning_forest(_range_join(*buffered, radius))


def _range_join(
    cells: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield ``(2, n)`` edge arrays that connect all fingerprints in the same cell and within ``radius``."""
    offsets = find_run_offsets(cells)
    sizes = np.diff(offsets)
    remaining_in_cell = (
        np.repeat(np.where(sizes <= _SMALL_CELL, offsets[1:], 0), sizes)
        - np.arange(len(cells))
        - 1
    )
    left = np.flatnonzero(remaining_in_cell > 0)
    step = 1
    while len(left):
        matches = left[np.bitwise_count(points[left] ^ points[left + step]) <= radius]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + step])
            <= radius
        ]
        yield np.stack([fingerprints[matches], fingerprints[matches + step]])
        left = left[remaining_in_cell[left] > step]
        step = step + 1
    for start, stop in zip(
        offsets[:-1][sizes > _SMALL_CELL], offsets[1:][sizes > _SMALL_CELL]
    ):
        yield from _join_dense_cell(
            points[start:stop], fingerprints[start:stop], radius
        )


def _join_dense_cell(
    points: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    varying_bits = int(np.bitwise_or.reduce(points) ^ np.bitwise_and.reduce(points))
    grids = [points & mask for mask in _assign_axes_to_grids(varying_bits, radius)]
    orders = [np.argsort(cells) for cells in grids]
    num_pairs = sum(
        np.square(np.diff(find_run_offsets(cells[order]))).sum()
        for cells, order in zip(grids, orders)
    )
    if 2 * num_pairs < len(points) ** 2:
        for cells, order in zip(grids, orders):
            yield from _range_join(
                cells[order], points[order], fingerprints[order], radius
            )
    else:
        yield _flood_fill(points, fingerprints, radius)


def _flood_fill(
    points: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Link a cluster of near-duplicates too dense to subdivide. Each point is compared only with unvisited points."""
    edges = [np.empty((2, 0), np.uint64)]
    frontier = []
    while len(points):
        if not frontier:
            frontier = [(points[0], fingerprints[0])]
            points = points[1:]
            fingerprints = fingerprints[1:]
        point, fingerprint = frontier.pop()
        matches = np.flatnonzero(np.bitwise_count(points ^ point) <= radius)
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprint) <= radius
        ]
        if len(matches):
            edges.append(
                np.stack([fingerprints[matches], np.full(len(matches), fingerprint)])
            )
            frontier += zip(points[matches], fingerprints[matches])
            points = np.delete(points, matches)
            fingerprints = np.delete(fingerprints, matches)
    return np.hstack(edges)


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _spanning_forest(
        np.stack([column.to_numpy().view(np.uint64) for column in b.columns])
        for b in batches
    )


def _spanning_forest(edges: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Reduce ``edges`` to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.uint64), *edges]).view(np.int64),
        return_inverse=True,
    )
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((compressed := root[root]) != root).any():
            root = compressed
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"source": nodes[is_leaf], "target": nodes[root[is_leaf]]})
