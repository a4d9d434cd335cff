"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Centroids are fitted on a bounded sample. Every row is then rotated, split into column blocks and assigned to the
inverted list of its nearest centroid. The number of lists a query probes is calibrated against a brute-force search,
and each list is scanned by :mod:`chartloom.llm.dimension_scan`.

For a search, the lists are concatenated and split into shards of bounded size (the ``shelf`` column), so a very long
list spans many shards. Queries are shuffled, in batches of bounded size, to each shard that holds a list they probe.
Nothing that grows with either table is collected or broadcast.

A query first scans only its nearest list. The k-th distance found there becomes the threshold for its other lists, so
their hypothesis tests start from a tight bound and each shard returns only the candidates that beat it.

Rows are ignored if their id or vector is null, or if the vector is zero, has a null or non-finite component, or does
not have the most common length. Rows are deduplicated by id and vector.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.batches import offsets_of, find_run_offsets
from chartloom.llm.dimension_scan import (
    AdaptiveScan,
    Vectors,
    as_matrix,
    normalize_rows,
)
from chartloom.llm.frames import join_lookup_table
from chartloom.llm.task_files import require_empty
from chartloom.operators.ordered import top_per_key
from chartloom.session import shuffle_partitions
from chartloom.sources.storage import materialize, read_json, write_json

# The paper's epsilon: a larger value prunes candidates later and misses fewer neighbours.
SIGNIFICANCE = 2.1

# Approximate number of vector components per task, applied separately to candidates and queries.
TASK_COMPONENTS = 4_000_000

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_MIN_SHARD_ROWS = 256
_BATCH_ROWS = 1024
_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. At most ``sample_rows`` are collected; ``trial_queries`` are held out to measure recall."""

    sample_rows: int = 20_000
    trial_queries: int = 256
    trial_neighbours: int = 5
    target_recall: float = 0.98
    block_dimensions: int = 16
    seed: int = 0


@dataclass(frozen=True)
class Quantizer:
    """A random rotation, the lists' unrotated unit centroids, and the start offsets of all blocks but the first."""

    rotation: np.ndarray
    centroids: np.ndarray
    block_starts: np.ndarray

    def affinities(self, vectors: pa.Array) -> np.ndarray:
        """Return the cosine similarity of each vector to each centroid."""
        return normalize_rows(as_matrix(vectors)).astype(np.float32) @ self.centroids.T

    def with_blocks(
        self, batch: pa.RecordBatch | pa.Table
    ) -> pa.RecordBatch | pa.Table:
        """Append the normalized, rotated ``vector`` as the columns ``block_0``, ``block_1`` and so on."""
        rotated = (normalize_rows(as_matrix(batch["vector"])) @ self.rotation).astype(
            np.float32
        )
        for i, block in enumerate(np.hsplit(rotated, self.block_starts)):
            offsets = np.arange(len(block) + 1) * block.shape[1]
            batch = batch.append_column(
                f"block_{i}", pa.ListArray.from_arrays(offsets, block.ravel())
            )
        return batch


@dataclass(frozen=True)
class VectorIndex:
    """The indexed ``rows``, and the number of ``probes`` at which the held-out queries reached ``list_recall``."""

    rows: DataFrame
    quantizer: Quantizer | None = None
    probes: int = 0
    list_recall: float = 1.0


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: IndexSettings = IndexSettings(),
) -> VectorIndex:
    """Index the valid rows of ``vectors``. Ids must be integers. If no row is valid, searches return no results."""
    valid_df = materialize(_filter_valid_vectors(vectors, id_column, vector_column))
    size_mode = (
        valid_df.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if size_mode is None:
        return VectorIndex(valid_df)
    dimensions, count = size_mode
    valid_df = valid_df.where(F.size("vector") == dimensions)
    sample_df = valid_df.orderBy(
        F.xxhash64(F.lit(settings.seed), "vec_id", "vector")
    ).limit(settings.sample_rows)
    sample = normalize_rows(as_matrix(sample_df.select("vector").toArrow()["vector"]))
    holdout, training = np.vsplit(
        sample, [min(settings.trial_queries, len(sample) // 2)]
    )

    rng = np.random.default_rng(settings.seed)
    quantizer = Quantizer(
        rotation=np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q,
        centroids=_spherical_k_means(
            training.astype(np.float32),
            max(1, min(math.isqrt(count), len(training) // 8)),
        ),
        block_starts=np.arange(
            settings.block_dimensions, dimensions, settings.block_dimensions
        ),
    )
    block_ddl = ", ".join(
        f"block_{i} array<float>" for i in range(len(quantizer.block_starts) + 1)
    )
    index_df = materialize(
        valid_df.mapInArrow(
            partial(_assign_to_lists, quantizer),
            f"{valid_df.schema.toDDL()}, list_id int, {block_ddl}",
        )
    )
    return VectorIndex(
        index_df, quantizer, *_calibrate_probes(index_df, quantizer, holdout, settings)
    )


def save_index(index: VectorIndex, folder: str) -> None:
    """Write an index to a new ``folder`` so that later applications can search it."""
    spark = index.rows.sparkSession
    require_empty(spark, folder)
    index.rows.write.parquet(f"{folder}/rows")
    quantizer = index.quantizer and {
        name: values.tolist() for name, values in vars(index.quantizer).items()
    }
    metadata = {"probes": index.probes, "list_recall": index.list_recall}
    write_json(spark, f"{folder}/index.json", {**metadata, "quantizer": quantizer})


def load_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load an index written by :func:`save_index`."""
    metadata = read_json(spark, f"{folder}/index.json")
    if metadata["quantizer"]:
        metadata["quantizer"] = Quantizer(
            **{name: np.array(values) for name, values in metadata["quantizer"].items()}
        )
    return VectorIndex(spark.read.parquet(f"{folder}/rows"), **metadata)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    significance: float = SIGNIFICANCE,
    task_components: int = TASK_COMPONENTS,
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours, or all rows if there are fewer.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the cosine similarity of the original vectors in
    double precision. Ties go to the smaller id. Queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    if index.quantizer is None:
        matches_df = queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    else:
        dimensions = len(index.quantizer.rotation)
        query_df = _filter_valid_vectors(queries, id_column, vector_column).where(
            F.size("vector") == dimensions
        )
        shards = _IndexShards.of(index, k, max(1, task_components // dimensions))
        scan = partial(_scan_shard, index.quantizer, k, significance, skip_own_id)
        route = partial(
            _route_queries,
            index.quantizer,
            index.probes,
            k + 1,
            shards.starts,
            shards.shelf_rows,
        )

        first_pass_df = shards.visit(
            query_df.withColumn("to_beat", F.lit(None).cast("double")),
            partial(route, True),
            scan,
        )
        top_k_df = materialize(_rank_top_k(first_pass_df, k))
        thresholds_df = top_k_df.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS to_beat"
        )
        second_pass_df = shards.visit(
            join_lookup_table(query_df, thresholds_df, "vec_id", "left", ["vector"]),
            partial(route, False),
            scan,
        )
        matches_df = top_k_df.drop("rank").unionByName(second_pass_df)
    return _rank_top_k(matches_df, k)


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    ranked_df = top_per_key(
        matches_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).alias("vector"),
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    # Spark orders NaN above all other doubles, so the min and max suffice to check that a vector is finite and non-zero.
    max_abs = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    has_no_null = F.array_contains("vector", F.lit(math.inf)).isNotNull()
    return df.where(
        F.col("vec_id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_null
    ).distinct()


def _spherical_k_means(sample: np.ndarray, num_lists: int) -> np.ndarray:
    centroids = np.unique(sample[:num_lists], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in np.vsplit(sample, range(_BATCH_ROWS, len(sample), _BATCH_ROWS)):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[i : i + _BATCH_ROWS]
        for batch in batches
        for i in range(0, len(batch), _BATCH_ROWS)
    )


def _assign_to_lists(
    quantizer: Quantizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        list_ids = quantizer.affinities(batch["vector"]).argmax(axis=1)
        yield quantizer.with_blocks(
            batch.append_column("list_id", pa.array(list_ids, pa.int32()))
        )


def _calibrate_probes(
    index_df: DataFrame,
    quantizer: Quantizer,
    trial: np.ndarray,
    settings: IndexSettings,
) -> tuple[int, float]:
    """Return the smallest probe count that meets the target recall on the ``trial`` queries, and its list recall."""
    # Each trial query is also indexed and is its own nearest neighbour, so fetch one extra.
    num_neighbours = settings.trial_neighbours + 1
    scored_df = index_df.select("vector", "list_id").mapInArrow(
        partial(_brute_force, trial, num_neighbours),
        "query long, list_id long, score double",
    )
    ranked_df = top_per_key(
        scored_df, ["query"], [F.desc("score"), "list_id"], num_neighbours, "rank"
    )
    ground_truth = ranked_df.where("rank > 1").toArrow()
    if not len(ground_truth):
        return len(quantizer.centroids), 1.0
    list_ranks = np.argsort(np.argsort(-trial @ quantizer.centroids.T, axis=1), axis=1)
    required_probes = (
        list_ranks[ground_truth["query"].to_numpy(), ground_truth["list_id"].to_numpy()]
        + 1
    )
    probes = int(np.quantile(required_probes, settings.target_recall, method="higher"))
    return probes, float(np.mean(required_probes <= probes))


def _brute_force(
    trial: np.ndarray, wanted: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scores = np.empty((len(trial), 0))
    list_ids = np.empty((len(trial), 0), np.int64)
    for batch in _split_batches(batches):
        scores = np.hstack(
            [scores, trial @ normalize_rows(as_matrix(batch["vector"])).T]
        )
        list_ids = np.hstack(
            [list_ids, np.tile(batch["list_id"].to_numpy(), (len(trial), 1))]
        )
        top_indices = np.argpartition(
            -scores, min(wanted, scores.shape[1]) - 1, axis=1
        )[:, :wanted]
        scores = np.take_along_axis(scores, top_indices, 1)
        list_ids = np.take_along_axis(list_ids, top_indices, 1)
    query_indices = np.repeat(np.arange(len(trial)), scores.shape[1])
    yield pa.record_batch(
        {"query": query_indices, "list_id": list_ids.ravel(), "score": scores.ravel()}
    )


@dataclass(frozen=True)
class _IndexShards:
    """The ``candidates`` with their shard id (``shelf``). ``starts`` holds the offsets of the concatenated lists."""

    candidates: DataFrame
    starts: np.ndarray
    shelf_rows: int
    task_rows: int

    @classmethod
    def of(cls, index: VectorIndex, k: int, task_rows: int) -> _IndexShards:
        # Only the k + 1 smallest ids of identical vectors can appear in a result, so skip the remaining duplicates.
        candidates_df = materialize(_limit_duplicate_vectors(index.rows, k + 1))
        list_sizes = np.zeros(len(index.quantizer.centroids), np.int64)
        for list_id, size in candidates_df.groupBy("list_id").count().collect():
            list_sizes[list_id] = size
        starts = offsets_of(list_sizes)
        num_partitions = shuffle_partitions(candidates_df.sparkSession)
        shard_rows = min(
            task_rows, max(_MIN_SHARD_ROWS, math.ceil(starts[-1] / num_partitions))
        )
        starts_array = F.from_json(F.lit(str(starts.tolist())), "array<long>")
        start, stop = (F.get(starts_array, F.col("list_id") + i) for i in (0, 1))
        position = start + F.pmod(F.xxhash64("vec_id"), stop - start)
        return cls(
            candidates_df.withColumn("shelf", F.floor(position / shard_rows)),
            starts,
            shard_rows,
            task_rows,
        )

    def visit(
        self,
        queries: DataFrame,
        route: Callable,
        scan: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Run ``scan`` on each shard with the queries ``route`` assigns to it, salted by ``turn`` to bound group size."""
        routed_df = materialize(
            queries.mapInArrow(
                route, f"{queries.schema.toDDL()}, shelf long, lists array<int>"
            )
        )
        salt_counts_df = routed_df.groupBy("shelf").agg(
            F.ceil(F.count("*") / self.task_rows).alias("turns")
        )
        routed_df, shards_df = (
            join_lookup_table(df, salt_counts_df, "shelf", "inner", ["vec_id"])
            for df in (routed_df, self.candidates)
        )
        salted_dfs = (
            routed_df.withColumn(
                "turn", F.pmod(F.xxhash64("vec_id", "vector"), F.col("turns"))
            ),
            shards_df.withColumn(
                "turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
            ),
        )
        num_partitions = shuffle_partitions(queries.sparkSession)
        left, right = (
            df.repartition(num_partitions, "shelf", "turn").groupBy("shelf", "turn")
            for df in salted_dfs
        )
        return left.cogroup(right).applyInArrow(
            lambda visitors, shelf: scan(visitors, shelf), _RESULT_SCHEMA
        )


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per vector. Hashes are counted first so only frequent vectors are ranked."""
    hashed_df = df.withColumn("digest", F.xxhash64("vector"))
    frequent_df = hashed_df.groupBy("digest").count().where(F.col("count") > max_copies)
    flagged_df = join_lookup_table(hashed_df, frequent_df, "digest", "left", ["vec_id"])
    capped_df = top_per_key(
        flagged_df.where("count IS NOT NULL"),
        ["digest", "vector"],
        ["vec_id"],
        max_copies,
        "copy",
    )
    return (
        flagged_df.where("count IS NULL")
        .select(df.columns)
        .unionByName(capped_df.select(df.columns))
    )


def _route_queries(
    quantizer: Quantizer,
    probes: int,
    least_rows: int,
    starts: np.ndarray,
    shelf_rows: int,
    at_home: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and shard, with the ``lists`` to probe in that shard.

    The first pass (``at_home``) probes just enough of the nearest lists to cover ``least_rows`` rows. The second pass
    probes the rest of the ``probes`` nearest lists.
    """
    list_sizes = np.diff(starts)
    first_shard = starts[:-1] // shelf_rows
    shards_spanned = np.where(
        list_sizes > 0, (starts[1:] - 1) // shelf_rows - first_shard + 1, 0
    )
    for batch in _split_batches(batches):
        for i, order in enumerate(
            np.argsort(-quantizer.affinities(batch["vector"]), axis=1)
        ):
            initial_probes = (
                np.searchsorted(np.cumsum(list_sizes[order]), least_rows) + 1
            )
            probed = np.sort(
                order[:initial_probes] if at_home else order[initial_probes:probes]
            ).astype(np.int32)
            spans = shards_spanned[probed]
            list_ids = np.repeat(probed, spans)
            shard_ids = (
                first_shard[list_ids]
                + np.arange(len(list_ids))
                - np.repeat(offsets_of(spans)[:-1], spans)
            )
            offsets = find_run_offsets(shard_ids)
            routed = batch.take(np.full(len(offsets) - 1, i)).append_column(
                "shelf", pa.array(shard_ids[offsets[:-1]])
            )
            yield routed.append_column(
                "lists", pa.ListArray.from_arrays(offsets, list_ids)
            )


def _scan_shard(
    quantizer: Quantizer,
    k: int,
    significance: float,
    skip_own_id: bool,
    visitors: pa.Table,
    shelf: pa.Table,
) -> pa.Table:
    if not len(visitors) or not len(shelf):
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    # Sort so that every run of the task prunes the same candidates.
    shelf = shelf.sort_by([("list_id", "ascending"), ("vec_id", "ascending")])
    queries = Vectors.of(quantizer.with_blocks(visitors))
    candidates = Vectors.of(shelf)
    scanner = AdaptiveScan(
        queries,
        k,
        significance,
        skip_own_id,
        visitors["to_beat"].fill_null(-math.inf).to_numpy(),
    )
    probe_lists = visitors["lists"].combine_chunks()
    probe_list_ids = probe_lists.flatten().to_numpy()
    probe_queries = pc.list_parent_indices(probe_lists).to_numpy()
    list_ids = shelf["list_id"].to_numpy()
    for candidate_indices in np.split(
        np.arange(len(shelf)), find_run_offsets(list_ids)[1:-1]
    ):
        if len(
            query_indices := probe_queries[
                probe_list_ids == list_ids[candidate_indices[0]]
            ]
        ):
            scanner.scan(query_indices, candidates, candidate_indices)
    matches = scanner.matches()
    return pa.table(
        {
            "query_id": queries.ids[matches.queries],
            "vec_id": matches.ids,
            "score": matches.scores,
        }
    )
