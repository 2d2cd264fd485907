"""Find terms that occur in similar contexts, for related searches and query expansion."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType

from pagesift.index.inversion import analyze_pages
from pagesift.index.settings import BODY
from pagesift.index.term_totals import compute_range_bounds, sum_by_term
from pagesift.operators.joins import SizedLookup
from pagesift.operators.top_k import top_k
from pagesift.schemas import LONG, TEXT, build_schema
from pagesift.scratch import materialize

TOP_RELATED = 10
# Number of context terms on each side of a term.
WINDOW_SIZE = 4
# Association thresholds: co-occurrence count, and standard deviations above the expected count.
MIN_COOCCURRENCES = 5
MIN_DEVIATIONS = 4.0

_ENTRIES_PER_BLOCK = 2_000_000
_PAIR_SCHEMA = build_schema(
    term=TEXT, related=TEXT, similarity=DoubleType(), n_shared=LONG
)


def find_related_terms(pages: DataFrame, size: int = TOP_RELATED) -> DataFrame:
    """Return each term's top ``size`` neighbours as ``term, rank, related, similarity, n_shared``.

    ``similarity`` is the cosine similarity of two ``profiles`` that share ``n_shared`` contexts;
    the terms themselves need not co-occur. The search is exact, with ties broken lexicographically.

    Profiles are hash-partitioned into blocks, and each task multiplies one pair of blocks. Tasks
    emit only each term's top matches, which avoids shuffling every pair that shares a context.
    """
    entries = profiles(pages).select("term", struct("context", "weight").alias("entry"))
    vector = sort_array(collect_list("entry")).alias("entries")
    vectors = materialize(entries.groupBy("term").agg(vector))
    n_entries = vectors.agg(F.sum(F.size("entries"))).first()[0] or 0
    min_blocks = math.sqrt(2 * pages.sparkSession.sparkContext.defaultParallelism)
    n_blocks = math.ceil(max(min_blocks, n_entries / _ENTRIES_PER_BLOCK))

    block = pmod(F.hash("term"), lit(n_blocks))
    other_block = col("other")
    tile_id = when(col("asks"), block * n_blocks + other_block).otherwise(
        other_block * n_blocks + block
    )
    tiles = (
        vectors.withColumn("asks", explode(lit([True, False])))
        .withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
        .select(tile_id.alias("tile"), "asks", "term", "entries")
        .repartitionById(n_blocks**2, "tile")
    )
    pairs = tiles.groupBy("tile").applyInArrow(
        lambda tile: _top_similar_in_tile(tile, size), _PAIR_SCHEMA
    )
    top_pairs = top_k(pairs, ["term"], [desc("similarity"), "related"], size)
    return top_pairs.select("term", "rank", "related", "similarity", "n_shared")


def profiles(pages: DataFrame) -> DataFrame:
    """Build a unit vector per term over its associated terms: ``term, context, weight, n_contexts``.

    Weights are pointwise mutual information (Church and Hanks, 1990). Duplicate pages count once.
    """
    pmi_scores = materialize(_compute_pmi(pages))
    norm = sqrt(F.sum(col("pmi") ** 2)).alias("length")
    norms = SizedLookup.store(
        pmi_scores.groupBy("term").agg(norm, count("*").alias("n_contexts"))
    )
    with_norms = norms.join(pmi_scores, "term", "left")
    return with_norms.selectExpr(
        "term", "context", "pmi / length AS weight", "n_contexts"
    )


def _compute_pmi(pages: DataFrame) -> DataFrame:
    """Return ``term, context, pmi`` for each pair of associated terms, in both directions."""
    texts = materialize(
        analyze_pages(pages, [BODY], keep=[]).select("words").distinct()
    )
    counts = texts.select(explode("words").alias("term")).groupBy("term").count()
    counts = SizedLookup.store(
        counts.where(col("count") >= MIN_COOCCURRENCES / (2 * WINDOW_SIZE))
    )
    n_tokens = counts.frame.agg(F.sum("count")).first()[0] or 1

    def sample_cooccurrences(fraction: float) -> DataFrame:
        return _extract_cooccurrences(texts.sample(math.sqrt(fraction), seed=0)).sample(
            math.sqrt(fraction), seed=1
        )

    bounds = compute_range_bounds(
        pages.sparkSession, n_tokens * WINDOW_SIZE, sample_cooccurrences
    )
    cooccurrences = sum_by_term(_extract_cooccurrences(texts), bounds).where(
        col("n_together") >= MIN_COOCCURRENCES
    )
    term_exprs = (
        "substring_index(term, ' ', 1) AS a",
        "substring_index(term, ' ', -1) AS b",
    )
    frequent_pairs = materialize(cooccurrences.selectExpr(*term_exprs, "n_together"))
    for side in "ab":
        side_counts = counts.derive(lambda df, side=side: df.toDF(side, f"n_{side}"))
        frequent_pairs = side_counts.join(frequent_pairs, side, "left")

    expected = col("n_a") / n_tokens * col("n_b") * 2 * WINDOW_SIZE
    is_associated = col("n_together") >= expected + MIN_DEVIATIONS * sqrt(expected)
    pmi = log(col("n_together") / expected).alias("pmi")
    return frequent_pairs.where(is_associated).select(
        _explode_symmetric_pairs().alias("term", "context"), pmi
    )


def _extract_cooccurrences(texts: DataFrame) -> DataFrame:
    """Return one row per co-occurrence, with the sorted pair concatenated into a ``term`` key."""
    shifted = F.slice("words", col("distance") + 1, F.size("words"))
    return (
        texts.withColumn("distance", explode(sequence(lit(1), lit(WINDOW_SIZE))))
        .select(inline(arrays_zip("words", shifted)).alias("a", "b"))
        .where("a != b")
        .selectExpr("least(a, b) || ' ' || greatest(a, b) AS term", "1L AS n_together")
    )


def _top_similar_in_tile(tile: pa.Table, size: int) -> pa.Table:
    """Find the most similar candidates (``asks`` false) for each query profile (``asks`` true)."""
    tile = tile.sort_by([("asks", "ascending"), ("term", "ascending")])
    terms = tile["term"].to_pylist()
    vectors = tile["entries"].combine_chunks()
    contexts = vectors.flatten().field("context").dictionary_encode()
    context_ids = contexts.indices.to_numpy()
    weights = vectors.flatten().field("weight").to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    row_offsets = np.append(0, np.cumsum(lengths))
    n_candidates = tile["asks"].to_pylist().count(False)

    # Inverted index of candidates: context c spans context_offsets[c] to context_offsets[c + 1].
    order = np.argsort(context_ids[: row_offsets[n_candidates]], kind="stable")
    posting_rows = np.repeat(np.arange(n_candidates), lengths[:n_candidates])[order]
    posting_weights = weights[order]
    context_offsets = np.searchsorted(
        context_ids[order], np.arange(len(contexts.dictionary) + 1)
    )

    columns = [[] for _ in _PAIR_SCHEMA]
    for row in range(n_candidates, len(terms)):
        query_slice = slice(row_offsets[row], row_offsets[row + 1])
        stops = context_offsets[context_ids[query_slice] + 1]
        n_postings = stops - context_offsets[context_ids[query_slice]]
        indices = np.repeat(stops - np.cumsum(n_postings), n_postings) + np.arange(
            n_postings.sum()
        )
        matched_rows = posting_rows[indices]
        n_shared = np.bincount(matched_rows)
        candidates = np.flatnonzero(n_shared)
        dot_products = np.bincount(
            matched_rows,
            posting_weights[indices] * np.repeat(weights[query_slice], n_postings),
        )
        similarities = np.rint(dot_products[candidates] * 1e6) / 1e6
        for i in _largest(similarities, size + 1):
            if terms[candidates[i]] != terms[row]:
                pair = (
                    terms[row],
                    terms[candidates[i]],
                    similarities[i],
                    n_shared[candidates[i]],
                )
                for column, value in zip(columns, pair):
                    column.append(value)
    return pa.table(columns, schema=to_arrow_schema(_PAIR_SCHEMA))


def _largest(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` largest values, breaking ties by lowest index."""
    threshold = np.partition(values, -n)[-n] if len(values) > n else -np.inf
    indices = np.flatnonzero(values >= threshold)
    return indices[np.argsort(-values[indices], kind="stable")[:n]]


def _explode_symmetric_pairs() -> Column:
    return expr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
