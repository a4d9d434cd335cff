"""Test operators against brute-force results on synthetic data, with and without skew handling."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from chartloom.errors import InputError
from chartloom.operators import (
    columns,
    graphs,
    intervals,
    itemsets,
    ordered,
    profiling,
    skew,
)
from chartloom.session import session_settings
from tests.support.compare import (
    assert_nearest_neighbours,
    assert_same_rows,
    collect_rows,
)


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_plan(request):
    if request.param == "hot keys":
        request.getfixturevalue("tiny_groups")


def test_prefix_columns_is_idempotent(spark):
    df = spark.createDataFrame(
        [],
        "Id int, PATIENT int, CODE int, claims_claims_X int, claims_transactions_Y int",
    )
    prefixed_df = columns.prefix_columns(df, "claims")
    assert prefixed_df.columns == [
        "Id",
        "PATIENT",
        "claims_CODE",
        "claims_X",
        "claims_transactions_Y",
    ]
    assert columns.prefix_columns(prefixed_df, "claims").columns == prefixed_df.columns


def test_patient_key_defaults_to_id_only_for_patients_table(spark):
    df = spark.createDataFrame([(1, 2)], "Id int, PATIENT int")
    assert columns.with_patient_key(df, "encounters").first().asDict() == {
        "Id": 1,
        "patient_id": "2",
    }
    assert (
        columns.with_patient_key(df, "encounters", key="Id").first().patient_id == "1"
    )
    assert columns.with_patient_key(df.select("Id"), "patients").columns == [
        "patient_id"
    ]
    with pytest.raises(InputError, match="no patient key"):
        columns.with_patient_key(df.select("Id"), "providers")


def test_sanitize_columns_rejects_name_collisions(spark):
    assert columns.sanitize_columns(
        spark.createDataFrame([], "`a-b c.d` int")
    ).columns == ["a_b_c_d"]
    with pytest.raises(InputError, match="same SQL name"):
        columns.sanitize_columns(spark.createDataFrame([], "`a-b` int, `A.b` int"))


def test_types_are_profiled_per_group(spark):
    rows = [("a", "1", None, 1e9), ("a", None, None, 2.0), ("b", "1.5", "8302-2", None)]
    df = spark.createDataFrame(
        rows, "patient_id string, `x.y` string, code string, amount double"
    )
    expected = {"a": ["INTEGER", "TEXT", "REAL"], "b": ["REAL", "TEXT", "TEXT"]}
    assert_same_rows(
        profiling.profile_types(df, ["patient_id"]),
        [
            (key, *field)
            for key, types in expected.items()
            for field in zip(df.columns[1:], types)
        ],
    )


def test_hot_keys_are_detected_and_spread_across_partitions(spark, tiny_groups):
    df = spark.range(3000).selectExpr(
        "id AS line_no", "IF(id % 3 = 0, -1, id DIV 3) AS key"
    )
    hot_keys = skew.find_hot_keys(df, ["key"])
    assert list(hot_keys.rows.values()) == [1000]

    lookup_df = df.select("key").distinct()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = skew.lookup_join(df, lookup_df, ["key"]).where(
            "key + line_no * 0 = -1"
        )
        numbered_df = ordered.number_rows(df, ["key"], ["line_no"], "n").where(
            "key + n * 0 = -1"
        )
        for result_df in (joined_df, numbered_df):
            partition_sizes = Counter(
                pid
                for pid, _ in result_df.select(
                    F.spark_partition_id(), "line_no"
                ).collect()
            )
            assert (
                partition_sizes.total() == 1000 and max(partition_sizes.values()) < 250
            )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_groups, how):
    df = spark.range(400).selectExpr(
        "id AS line_no", "IF(id < 300, nullif(id % 3, 2), id % 50) AS key"
    )
    lookup_df = spark.range(1, 30).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(
        skew.lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_ranges(spark, either_plan, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, "hot", "hot", f"k{n % 40}"]),
            n,
            rng.choice([None, rng.randrange(-9, 9)]),
        )
        for n in range(300)
    ]
    result_df = ordered.with_running_aggregates(
        spark.createDataFrame(rows, "key string, n int, x int"),
        keys,
        [F.desc("n")],
        {
            "total": ordered.running_sum(F.col("x")),
            "lowest": ordered.running_min(F.col("x"), with_current=False),
        },
        {"peak": ordered.running_max(F.col("total"))},
    )

    def compute_expected_row(key, n, x):
        preceding = [
            v
            for k, m, v in reversed(rows)
            if (k == key or not keys) and m > n and v is not None
        ]
        totals = list(accumulate(preceding + [x] * (x is not None)))
        return (
            key,
            n,
            x,
            totals[-1] if totals else None,
            min(preceding, default=None),
            max(totals, default=None),
        )

    assert_same_rows(result_df, [compute_expected_row(*row) for row in rows])


def test_first_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2, "later"), ("a", 1, None)], "key string, line_no int, x string"
    )
    assert collect_rows(ordered.first_per_key(df, ["key"], ["x"])) == [("a", None)]
    assert collect_rows(ordered.last_per_key(df, ["key"], ["x"])) == [("a", "later")]


def test_point_in_interval_join_and_aggregation_match_brute_force(spark, either_plan):
    rng = random.Random(2)
    keys = [None, "hot", "hot", "hot", *"abcdefgh"]
    points = [(rng.choice(keys), n, rng.randrange(-70, 70)) for n in range(200)]
    starts = [(rng.choice(keys), n, rng.randrange(-70, 70)) for n in range(120)]
    spans = [
        (
            *row,
            rng.choice(
                [
                    intervals.OPEN_END,
                    *(row[2] + size for size in (-1, 0, 1, 1, 2, 3, 9, 40)),
                ]
            ),
        )
        for row in starts
    ]
    inputs = (
        spark.createDataFrame(points, "key string, point int, at long"),
        spark.createDataFrame(spans, "key string, span int, start long, end long"),
        ["key"],
    )
    covering = {
        p: [s[1] for s in spans if p[0] and s[0] == p[0] and s[2] <= p[2] < s[3]]
        for p in points
    }

    aggregates = {
        "spans": ordered.running_sum(F.lit(1)),
        "newest": ordered.running_max(F.col("span")),
    }
    totals = [
        (*point, len(span_ids) or None, max(span_ids, default=None))
        for point, span_ids in covering.items()
    ]
    assert_same_rows(intervals.aggregate_covering(*inputs, aggregates), totals)
    pairs = [
        (point[1], span_id)
        for point, span_ids in covering.items()
        for span_id in span_ids
    ]
    assert_same_rows(intervals.join_covering(*inputs).select("point", "span"), pairs)


def test_merges_nested_duplicate_and_nearby_intervals(spark, either_plan):
    spans = [
        (0, 100),
        *[(10, 20)] * 30,
        (105, 110),
        (116, 120),
        (200, intervals.OPEN_END),
        (300, 301),
    ]
    df = spark.createDataFrame(
        [("k", *span) for span in spans], "key string, start long, end long"
    )
    merged_df = intervals.merge_intervals(df, ["key"], 5, [F.count("*")])
    assert_same_rows(
        merged_df,
        [("k", 0, 110, 32), ("k", 116, 120, 1), ("k", 200, intervals.OPEN_END, 2)],
    )


def test_connected_components_on_chain_and_star_graphs(spark, either_plan):
    chain = random.Random(3).sample(range(150), 150)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 600)), (700, 700)]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert_same_rows(
        components_df,
        [(n, 0) for n in range(1, 150)] + [(n, 500) for n in (*range(501, 600), 999)],
    )


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(4)
    sizes = [*[3] * 40, *[4, 5, 6, 8] * 10, 12, 14, 15, 16, 16, 17, 20, 22]
    item_lists = [rng.sample(range(max(6, size + 4)), size) for size in sizes] + [
        range(200),
        range(100, 210),
    ]
    return {
        f"o{index}": sorted(map(str, items)) for index, items in enumerate(item_lists)
    }


@pytest.mark.parametrize("min_together", [1, 2, 3])
def test_co_occurrence_counts_are_exact_for_large_baskets(spark, baskets, min_together):
    df = spark.createDataFrame(baskets.items(), "owner string, items array<string>")
    support = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(items, 2)
    )
    expected = [
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count >= min_together
    ]
    assert_same_rows(itemsets.count_co_occurrences(df, min_together), expected)


def test_nearest_baskets_match_brute_force(spark, either_plan, baskets):
    df = spark.createDataFrame(baskets.items(), "owner string, items array<string>")
    assert_nearest_neighbours(
        collect_rows(itemsets.find_nearest_baskets(df, 5, 0.4)),
        {owner: set(items) for owner, items in baskets.items()},
    )


def test_candidate_pairs_scale_linearly_for_twenty_item_baskets(spark):
    rng = random.Random(1)
    rows = [(str(n), sorted(map(str, rng.sample(range(240), 20)))) for n in range(4000)]
    df = spark.createDataFrame(rows, "set string, items array<string>")
    half_count, full_count = (
        itemsets.find_candidate_pairs(df.where(f"int(set) < {n}")).count()
        for n in (2000, 4000)
    )
    assert (
        full_count < 2.4 * half_count
        and full_count <= 4000 * itemsets.BANDS * itemsets.CANDIDATE_WINDOW_SIZE
    )


def test_interval_join_uses_grid_for_all_keys_above_hot_key_limit(
    spark, tiny_groups, monkeypatch, caplog
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    points_df = spark.range(15).selectExpr("id % 5 AS key", "id AS at")
    intervals_df = spark.range(100).selectExpr(
        "id % 5 AS key", "id - 50 AS start", "id AS end"
    )
    joined_df = intervals.join_covering(points_df, intervals_df, ["key"])
    assert_same_rows(
        joined_df, points_df.join(intervals_df, "key").where("start <= at AND at < end")
    )
    assert (
        "_interval_key"
        not in joined_df._jdf.queryExecution().optimizedPlan().toString()
        and "At least 2" in caplog.text
    )
