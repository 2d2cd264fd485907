"""Test exact and approximate vector search against a brute-force reference."""

import math
from itertools import product
from operator import mul

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from pagesift.llm.jobs import approximate_neighbours, exact_top_products
from pagesift.llm.multiprobe import (
    LshConfig,
    HashTables,
    exact_neighbours,
    nearest_neighbours,
    generate_perturbations,
    recall,
)
from pagesift.llm.sql import EXACT_TOP_PRODUCTS
from pagesift.llm.threshold_search import SortedLists, quantize, top_inner_products
from pagesift.llm.vector_blocks import BlockLimits, select_top_k, search_blocks
from tests.llm.corpus import run_duckdb_query, read_table_rows
from tests.rows import assert_same_rows, collect_rows

VALID_VECTORS = dict(
    enumerate(np.random.default_rng(1).integers(-8, 9, (90, 3)).astype(float).tolist())
)
VALID_VECTORS |= dict.fromkeys(range(90, 140), [1.0, 2.0, -0.5])
VALID_VECTORS |= {
    -10: [0.0, 0.0, 0.0],
    -20: [],
    -30: [4.0],
    -1: [2.0**30, 0.0, 0.0, 0.0],
}
INVALID_VECTORS = [
    (200, None),
    (210, [1.0, None]),
    (220, [math.nan]),
    (230, [math.inf]),
    (None, [9.0]),
]


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.selectExpr("*", "0 AS score", "1 AS block", "2 AS query_id")


def edge_case_vectors(spark):
    return make_vectors_df(
        spark,
        [
            *VALID_VECTORS.items(),
            *INVALID_VECTORS,
            (0, VALID_VECTORS[0]),
            (1, VALID_VECTORS[1]),
        ],
    )


def brute_force_top_k(vectors_by_id, query_step, k, score_fn):
    for query_id in (n for n in vectors_by_id if n % query_step == 0):
        candidates = [
            (-score_fn(vectors_by_id[query_id], v), n)
            for n, v in vectors_by_id.items()
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -negated_score,
            }


def cosine(a, b):
    return sum(map(mul, a, b)) / (
        math.sqrt(sum(map(mul, a, a))) * math.sqrt(sum(map(mul, b, b)))
    )


@settings(deadline=None, max_examples=300)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 60), st.integers(1, 4)),
        elements=st.integers(-3, 3) | st.sampled_from([2**62, -(2**63)]),
    ),
    st.integers(1, 5),
)
def test_threshold_algorithm_handles_ties_and_overflow(matrix, k):
    rows = matrix.tolist()
    scores = [
        min(max(sum(map(mul, rows[0], row)), -(2**63)), 2**63 - 1) for row in rows
    ]
    expected = sorted(range(1, len(rows)), key=lambda i: -scores[i])[:k]
    top_indices, top_scores = SortedLists(matrix).top(
        matrix[0], k, seen=np.arange(len(rows)) == 0
    )
    assert (top_indices.tolist(), top_scores.tolist()) == (
        expected,
        [scores[i] for i in expected],
    )


def test_threshold_algorithm_stops_early():
    matrix = np.random.default_rng(1).integers(-1000, 1000, (50_000, 3))
    seen = np.zeros(len(matrix), bool)
    SortedLists(matrix).top(np.array([900, -300, 0]), 10, seen)
    assert seen.mean() < 0.05


def test_score_bound_from_earlier_blocks_prunes_search_without_losing_better_rows():
    matrix = np.random.default_rng(1).integers(-1000, 1000, (50_000, 4))
    query = np.array([900, -300, 500, 700])
    sorted_lists = SortedLists(matrix)
    seen_baseline, seen_pruned = np.zeros((2, len(matrix)), bool)
    baseline_indices, scores = sorted_lists.top(query, 50, seen_baseline)
    pruned_indices, _ = sorted_lists.top(query, 50, seen_pruned, to_beat=scores[2])
    assert pruned_indices[:2].tolist() == baseline_indices[:2].tolist()
    assert seen_pruned.sum() < seen_baseline.sum()


@pytest.mark.parametrize(
    "k, blocking",
    [
        (7, BlockLimits(block_rows=10)),
        (3, BlockLimits(block_rows=4, batch_bytes=320)),
        (500, BlockLimits()),
    ],
)
def test_top_inner_products_handles_edge_cases_across_blocks(spark, k, blocking):
    quantized_df = quantize(edge_case_vectors(spark))
    actual = top_inner_products(
        quantized_df.filter("vec_id % 10 = 0"), quantized_df, k, blocking
    )
    assert_same_rows(
        actual,
        brute_force_top_k(
            VALID_VECTORS, 10, k, lambda a, b: int(sum(map(mul, a, b)) * 2**20)
        ),
    )


def test_large_shard_is_fully_searched_in_size_limited_blocks(spark):
    corpus = spark.range(100_000).selectExpr(
        "id AS vec_id", "array_repeat(id, 16) AS embedding"
    )
    blocking = BlockLimits(block_bytes=400_000)

    def select_multiples_of_seven(queries, block):
        assert block.values.nbytes <= blocking.block_bytes
        indices = np.flatnonzero(block.ids % 7 == 0)
        yield select_top_k(indices, -block.values[indices, 0], 20_000)

    query = corpus.filter("vec_id = 0")
    actual = search_blocks(
        query, corpus, select_multiples_of_seven, 20_000, np.int64, blocking
    )
    assert [row.vec_id for row in actual.orderBy("rank").collect()] == list(
        range(0, 100_000, 7)
    )


def test_exact_top_products_matches_duckdb_on_sample_data(spark, large_sample):
    embeddings = pq.read_table(f"{large_sample.folder}/embeddings.parquet")
    expected = run_duckdb_query(EXACT_TOP_PRODUCTS, embeddings=embeddings)
    assert_same_rows(exact_top_products(spark, large_sample.folder), expected)


def test_top_inner_products_rejects_unquantized_vectors(spark):
    with pytest.raises(TypeError, match="quantize"):
        top_inner_products(edge_case_vectors(spark), edge_case_vectors(spark))


def test_probes_cover_all_neighbouring_buckets_nearest_first():
    perturbations = generate_perturbations(3, 1000)
    offsets = perturbations[:, :3] - perturbations[:, :2:-1]
    assert sorted(map(tuple, offsets)) == sorted(product((-1, 0, 1), repeat=3))
    assert offsets[:3].tolist() == [[0, 0, 0], [1, 0, 0], [0, 1, 0]]


def test_more_probes_improve_recall_with_few_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 32))
    queries = vectors[:200] + rng.normal(size=(200, 32)) / 4
    vectors, queries = (
        m / np.linalg.norm(m, axis=1, keepdims=True) for m in (vectors, queries)
    )

    def get_candidate_mask(n_probes):
        tables = HashTables(
            LshConfig(n_tables=6, n_probes=n_probes, width=1.0), vectors
        )
        return np.array([tables.visit(query) for query in queries])

    assert (
        get_candidate_mask(1).diagonal().mean()
        < 0.5
        < 0.9
        < get_candidate_mask(64).diagonal().mean()
    )
    assert get_candidate_mask(64).mean() < 0.01


def test_recall_on_sample_data(spark, large_sample):
    vectors_by_id = {
        r["vec_id"]: r["embedding"]
        for r in read_table_rows(large_sample.folder, "embeddings")
    }
    exact_pairs = {
        (row["query_id"], row["vec_id"])
        for row in brute_force_top_k(vectors_by_id, 50, 5, cosine)
    }
    actual = collect_rows(approximate_neighbours(spark, large_sample.folder))
    assert len(actual) == len(exact_pairs)
    assert sum(
        (row["query_id"], row["vec_id"]) in exact_pairs for row in actual
    ) >= 0.93 * len(exact_pairs)
    for row in actual:
        expected_score = cosine(
            vectors_by_id[row["query_id"]], vectors_by_id[row["vec_id"]]
        )
        assert row["score"] == pytest.approx(expected_score, abs=1e-14)


@pytest.mark.parametrize(
    "blocking", [BlockLimits(block_rows=40), BlockLimits(20, batch_bytes=400)]
)
def test_neighbour_search_handles_edge_cases_across_blocks(spark, blocking):
    corpus = edge_case_vectors(spark)
    queries = corpus.filter("vec_id % 10 = 0")
    exact_df = exact_neighbours(queries, corpus, blocking=blocking)
    assert_same_rows(
        exact_df,
        brute_force_top_k(
            {n: v for n, v in VALID_VECTORS.items() if any(v)}, 10, 5, cosine
        ),
    )
    assert (
        recall(nearest_neighbours(queries, corpus, blocking=blocking), exact_df) >= 0.9
    )


def test_query_without_candidates_falls_back_to_exact_search(spark):
    vectors_by_id = {0: [1.0, 0.0], 1: [-1.0, 0.0], 2: [0.0, 1.0]}
    corpus = make_vectors_df(spark, list(vectors_by_id.items()))
    actual = nearest_neighbours(corpus, corpus, hashing=LshConfig(width=0.01))
    assert_same_rows(actual, brute_force_top_k(vectors_by_id, 1, 5, cosine))


@pytest.mark.parametrize("n_copies", [0, 2])
def test_outlier_query_gets_exact_neighbours_across_blocks(spark, n_copies):
    vectors = (
        np.random.default_rng(1).integers(-99, 100, (200, 8)).astype(float).tolist()
    )
    vectors_by_id = dict(enumerate(vectors))
    # Only duplicates collide at this bucket width: query 100 has enough candidates, query 0 too few.
    vectors_by_id |= dict.fromkeys(range(201, 206), vectors[100])
    vectors_by_id |= dict.fromkeys(range(206, 206 + n_copies), vectors[0])
    corpus = make_vectors_df(spark, list(vectors_by_id.items()))
    queries = corpus.filter("vec_id % 100 = 0")
    actual = nearest_neighbours(
        queries, corpus, hashing=LshConfig(width=0.01), blocking=BlockLimits(10)
    )
    assert_same_rows(actual, brute_force_top_k(vectors_by_id, 100, 5, cosine))
