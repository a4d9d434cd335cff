"""Operators on sets of codes, such as each patient's diagnoses.

``baskets`` is a DataFrame with one row per ``owner`` and a sorted array of that owner's distinct codes in ``items``.
Basket size is bounded by the number of distinct codes, regardless of the owner's row count.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartloom.operators.ordered import number_rows, top_per_key
from chartloom.operators.skew import lookup_join
from chartloom.session import shuffle_partitions
from chartloom.sources.storage import materialize

# Item pairs are generated in tiles of at most TILE_SIZE x TILE_SIZE codes.
TILE_SIZE = 64

# Up to this many of the largest baskets are excluded from pair generation and counted by lookup instead.
MAX_SET_ASIDE = 100

# Sets are sorted by MinHash signature once per band, and each is compared with the next CANDIDATE_WINDOW_SIZE sets.
BANDS = 24
HASHES_PER_BAND = 6
CANDIDATE_WINDOW_SIZE = 6

# Buckets are windowed in chunks of this many sets, so that a very common code does not overload one task.
_CHUNK_SIZE = 4096


def to_baskets(df: DataFrame, owner_col: str, item_col: str) -> DataFrame:
    """Collect each owner's distinct non-null items, deduplicating before the shuffle."""
    non_null = df.dropna(subset=[owner_col, item_col])
    return non_null.groupBy(F.col(owner_col).alias("owner")).agg(
        F.sort_array(F.collect_set(item_col)).alias("items")
    )


def count_co_occurrences(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return pair and per-item basket counts for item pairs that co-occur in at least ``min_baskets`` baskets.

    Returns ``item_a``, ``item_b``, ``together``, ``holders_a`` and ``holders_b``. Every qualifying pair occurs in a
    basket outside the ``min_baskets - 1`` largest. Those baskets, which may be oversized outliers, can therefore be
    excluded from pair generation and counted by lookup afterwards.
    """
    by_size = baskets.select("owner", F.size("items").alias("size")).orderBy(
        F.desc("size"), "owner"
    )
    is_largest = F.col("owner").isin(
        [row.owner for row in by_size.take(min(min_baskets - 1, MAX_SET_ASIDE))]
    )
    item_stats = (
        baskets.select(
            F.explode("items").alias("item"),
            F.when(is_largest, F.col("owner")).alias("fullest"),
        )
        .groupBy("item")
        .agg(F.count("*"), F.collect_list("fullest"))
    )
    return (
        _count_combinations(baskets.where(~is_largest))
        .join(item_stats.toDF("item_a", "holders_a", "fullest_a"), "item_a")
        .join(item_stats.toDF("item_b", "holders_b", "fullest_b"), "item_b")
        .withColumn(
            "together", F.expr("together + size(array_intersect(fullest_a, fullest_b))")
        )
        .where(f"together >= {min_baskets}")
        .select("item_a", "item_b", "together", "holders_a", "holders_b")
    )


def _count_combinations(baskets: DataFrame) -> DataFrame:
    """Count item pairs, collapsing identical baskets into weighted rows and tiling large baskets across tasks."""
    weighted = baskets.groupBy("items").count()
    small = weighted.where(f"size(items) <= {TILE_SIZE}").selectExpr(
        "items AS left", "items AS right", "count"
    )
    tiles = (
        weighted.where(f"size(items) > {TILE_SIZE}")
        .selectExpr("*", f"explode(sequence(1, size(items), {TILE_SIZE})) AS i")
        .selectExpr("*", f"explode(sequence(i, size(items), {TILE_SIZE})) AS j")
        .selectExpr(
            f"slice(items, i, {TILE_SIZE}) AS left",
            f"slice(items, j, {TILE_SIZE}) AS right",
            "count",
        )
        .repartition(
            baskets.sparkSession.sparkContext.defaultParallelism, "left", "right"
        )
    )
    return (
        small.unionByName(tiles)
        .selectExpr("explode(left) AS item_a", "right", "count")
        .selectExpr("item_a", "explode(right) AS item_b", "count")
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("together"))
    )


def mine_frequent_itemsets(
    baskets: DataFrame, basket_count: int, min_baskets: int
) -> DataFrame:
    """Run FP-growth and return sorted ``items`` and ``freq`` for each itemset in at least ``min_baskets`` baskets."""
    if min_baskets > basket_count:
        return baskets.selectExpr("items", "0L AS freq").limit(0)
    # Subtract 0.5 so that floating-point rounding cannot shift the support threshold.
    model = FPGrowth(
        itemsCol="items", minSupport=(min_baskets - 0.5) / basket_count
    ).fit(baskets)
    return model.freqItemsets.withColumn("items", F.sort_array("items"))


def find_nearest_baskets(
    baskets: DataFrame, k: int, min_similarity: float
) -> DataFrame:
    """Find up to ``k`` nearest neighbours per owner with a Jaccard similarity of at least ``min_similarity``.

    Returns ``owner``, ``neighbour``, ``shared`` and ``similarity``. The values are exact, but
    :func:`find_candidate_pairs` is approximate and may miss a neighbour. The search runs on deduplicated sets.
    Owners of identical sets are interchangeable as neighbours, so ``k + 1`` representatives per set are enough.
    """
    baskets = materialize(baskets.withColumn("set", F.expr(_fingerprint_sql("items"))))
    representatives = top_per_key(baskets, ["set"], ["owner"], k + 1, "rank")
    sets = materialize(
        representatives.groupBy("set", "items").agg(
            F.collect_list("owner").alias("owners")
        )
    )

    scored = find_candidate_pairs(sets).where(f"shared / either >= {min_similarity}D")
    overlaps = scored.selectExpr(
        "stack(2, set, other, other, set) AS (set, other)", "shared", "either"
    ).distinct()
    overlaps = overlaps.union(
        sets.selectExpr("set", "set", "size(items)", "size(items)")
    )
    similarities = overlaps.withColumn("similarity", F.expr("shared / either"))
    nearest = top_per_key(
        similarities, ["set"], [F.desc("similarity"), "other"], k + 1, "rank"
    )

    owners = lookup_join(
        materialize(nearest),
        sets.selectExpr("set AS other", "owners"),
        ["other"],
        spread_by=["set"],
    )
    neighbours = (
        owners.withColumn("neighbour", F.explode("owners"))
        .groupBy("set")
        .agg(
            F.expr(
                f"slice(sort_array(collect_list((rank, neighbour, shared, similarity))), 1, {k + 1}) AS best"
            )
        )
    )
    top_k_sql = f"inline(slice(filter(best, b -> b.neighbour != owner), 1, {k}))"
    return (
        lookup_join(baskets, neighbours, ["set"], spread_by=["owner"])
        .selectExpr("owner", top_k_sql)
        .drop("rank")
    )


def _fingerprint_sql(items_col: str) -> str:
    return f"unhex(md5(to_json({items_col})))"


def find_candidate_pairs(sets: DataFrame) -> DataFrame:
    """Find MinHash candidate pairs (``set``, ``other``) with intersection size ``shared`` and union size ``either``.

    In each band, sets are bucketed by their first hash and sorted by the remaining hashes, so similar sets tend to
    be adjacent. The number of comparisons per set is bounded, regardless of set size or item frequency.
    """
    signature_sql = f"""transform(sequence(1, {HASHES_PER_BAND}),
        n -> array_min(transform(codes, code -> xxhash64(band, n, code))))"""
    signatures = materialize(
        sets.repartition(shuffle_partitions(sets.sparkSession), "set")
        .selectExpr("set", "transform(items, item -> xxhash64(item)) AS codes")
        .selectExpr("*", f"explode(sequence(1, {BANDS})) AS band")
        .selectExpr("set", "codes", f"{signature_sql} AS signature")
        .withColumn("bucket", F.col("signature")[0])
    )
    numbered = number_rows(signatures, ["bucket"], ["signature", "set"], "place")
    window = Window.partitionBy("bucket", F.expr(f"place DIV {_CHUNK_SIZE}")).orderBy(
        "place"
    )
    following = F.collect_list(F.expr("struct(set AS other, codes AS other_codes)"))
    return (
        numbered.select(
            "set",
            "codes",
            following.over(window.rowsBetween(1, CANDIDATE_WINDOW_SIZE)).alias(
                "following"
            ),
        )
        .selectExpr("set", "codes", "inline(following)")
        .withColumn("shared", F.size(F.array_intersect("codes", "other_codes")))
        .selectExpr(
            "set",
            "other",
            "shared",
            "size(codes) + size(other_codes) - shared AS either",
        )
    )
