"""Tests for skew-resistant operators: lookup joins, top-k and connected components."""

import random

import pytest
from pyspark.sql.functions import concat, lit, spark_partition_id

from pagesift.operators.components import connected_components
from pagesift.operators.joins import BROADCAST_SETTING, SizedLookup
from pagesift.operators.partitioning import shard_by_hash
from pagesift.operators.top_k import top_k, top_k_with_total
from tests.brute_force.archive import find_components, group_by
from tests.rows import assert_same_rows, get_physical_plan, collect_rows


def make_skewed_df(session, n_rows, value_col="left"):
    """Build a DataFrame where half the rows are identical hot-key rows and some keys are null."""
    key = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 301) END AS key"
    return session.range(n_rows, numPartitions=8).selectExpr(
        key, f"id % 2 * id AS {value_col}"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session_fixture", ["spark", "large_spark"])
def test_lookup_join_matches_native_join(request, session_fixture, how):
    session = request.getfixturevalue(session_fixture)
    left_df = make_skewed_df(session, 900)
    right_df = make_skewed_df(session, 60, "right")
    assert_same_rows(
        SizedLookup.measure(right_df).join(left_df, "key", how),
        left_df.join(right_df, "key", how),
    )


def test_int_and_long_join_keys_match(spark, large_spark):
    for session in (spark, large_spark):
        int_lookup = SizedLookup.measure(session.range(50).selectExpr("int(id) AS id"))
        assert int_lookup.join(session.range(100), "id").count() == 50
        assert int_lookup.select_from(session.range(100), "id").count() == 50


@pytest.mark.parametrize("n_keys", [0, 5, 500])
@pytest.mark.parametrize("session_fixture", ["spark", "large_spark"])
def test_prefilter_splits_rows_without_false_negatives(
    request, session_fixture, n_keys
):
    session = request.getfixturevalue(session_fixture)
    key = concat(lit("it's ${a} \\u0041"), "id").alias("key")
    lookup = SizedLookup.measure(session.range(n_keys).select(key))
    df = session.range(5000).select("id", key)
    candidate_ids, excluded_ids = (
        {row.id for row in lookup.sift(df, "key", p).collect()} for p in (True, False)
    )
    assert set(range(n_keys)) <= candidate_ids and len(candidate_ids) <= n_keys + 5
    assert excluded_ids == set(range(5000)) - candidate_ids


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "100000")
    wide_df = session.range(10).selectExpr("id", "repeat('x', 20000) AS text")
    assert "BroadcastHashJoin" in get_physical_plan(
        SizedLookup.measure(wide_df.limit(1)).join(session.range(9), "id")
    )
    assert "SortMergeJoin" in get_physical_plan(
        SizedLookup.measure(wide_df).join(session.range(9), "id")
    )


def test_hot_key_is_distributed_across_partitions(large_spark):
    df = make_skewed_df(large_spark, 40_000)
    joined_df = SizedLookup.measure(df.select("key").distinct()).join(df, "key")
    partition_counts = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task", "key")
        .count()
    )
    assert max(row["count"] for row in collect_rows(partition_counts)) < 20_000 * 0.5


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(top_k(make_skewed_df(spark, 100), ["key"], ["left"], 3))
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize("k", [1, 1500])
def test_top_k_handles_small_and_large_k(spark, k):
    df = spark.range(6000).selectExpr("id % 2 AS key", "id")
    expected = [{"key": n % 2, "id": n, "rank": n // 2 + 1} for n in range(2 * k)]
    assert_same_rows(top_k(df, ["key"], ["id"], k), expected)
    with_total_df = top_k_with_total(shard_by_hash(df, "id"), ["key"], ["id"], k)
    assert_same_rows(with_total_df, [row | {"total": 3000} for row in expected])


def test_connected_components_with_chain_star_and_random_edges(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "4000")
    edges = [(n, n + 1) for n in range(600)] + [(1000, 1000 + n) for n in range(300)]
    edges += [
        (random.Random(n).randrange(2000, 2400), 2000 + n) for n in range(150)
    ] * 2
    actual = collect_rows(
        connected_components(session.createDataFrame(edges, "a long, b long"))
    )

    components = group_by(actual, lambda row: row["component"]).values()
    expected = find_components({node for edge in edges for node in edge}, edges)
    assert len(actual) == len(expected)
    assert {frozenset(row["node"] for row in rows) for rows in components} == set(
        map(frozenset, expected.values())
    )
