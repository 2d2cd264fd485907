"""Ranked full-text search. Each function takes an index and a query string or requests DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline_outer,
    sort_array,
    when,
)

from pagesift.functions.addresses import DEFAULT_THUMBNAILS, Thumbnails
from pagesift.functions.values import empty_string_array
from pagesift.index.base import Index
from pagesift.index.settings import BODY
from pagesift.operators.field_values import extract_field_values
from pagesift.operators.filters import build_conditions_struct, matches_all_conditions
from pagesift.operators.highlight import with_highlights, with_pages
from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.operators.partitioning import shard_by_hash
from pagesift.operators.questions import Requests
from pagesift.operators.ranking import TOP_HITS, BM25Ranker, build_full_text_queries
from pagesift.operators.top_k import collect_in_rank_order, top_k, top_k_with_total
from pagesift.schemas import PAGE_COLUMNS
from pagesift.scratch import materialize

FACETS = ("tag", "user_id", "filename", "language")


def search(
    index: Index,
    requests: Requests,
    *,
    fields: Sequence[str] = (BODY,),
    size: int = TOP_HITS,
    exclude: Sequence[str] = ("language", "body"),
    highlight: bool = True,
    thumbnails: Thumbnails = DEFAULT_THUMBNAILS,
) -> DataFrame:
    """Return the top search results for each request. Requests with no hits produce no rows.

    The columns are ``request_id, rank, id, score, total_hits``, the page columns not in ``exclude``,
    ``n_matches`` and ``fragments`` if ``highlight`` is set, and ``thumbnails``.
    """
    queries = build_full_text_queries(index, requests)
    top_hits = BM25Ranker(index, queries.distinct, fields).best(size).drop("best_field")
    if highlight:
        enriched_hits = with_highlights(index, top_hits, queries.distinct)
    else:
        enriched_hits = with_pages(index, top_hits)
    results = enriched_hits.select(
        *("query", "rank", "id", "score", "total_hits"),
        *(name for name in PAGE_COLUMNS if name not in ("id", *exclude)),
        *(("n_matches", "fragments") if highlight else ()),
        thumbnails.urls(col("uri"), col("page")).alias("thumbnails"),
    )
    return queries.reply(results)


def score_all(
    index: Index, requests: Requests, fields: Sequence[str] = (BODY,)
) -> DataFrame:
    """Return all hits for each request: ``request_id, id, score``."""
    queries = build_full_text_queries(index, requests)
    hits = BM25Ranker(index, queries.distinct, fields).hits()
    return queries.reply_in_bulk(hits.select("query", "id", "score"))


def rank_pages(
    index: Index,
    requests: Requests,
    fields: Sequence[str] = (BODY,),
    size: int = TOP_HITS,
) -> DataFrame:
    """Return the top hits per request: ``request_id, rank, id, score, best_field, total_hits``."""
    queries = build_full_text_queries(index, requests)
    top_hits = BM25Ranker(index, queries.distinct, fields).best(size)
    return queries.reply(
        top_hits.select("query", "rank", "id", "score", "best_field", "total_hits")
    )


def summarize_hits(index: Index, requests: Requests, size: int = TOP_HITS) -> DataFrame:
    """Return one row per request, even with no hits: ``request_id, total_hits, max_score, ids``."""
    queries = build_full_text_queries(index, requests)
    top_hits = BM25Ranker(index, queries.distinct).best(size)
    summaries = top_hits.groupBy("query", "total_hits").agg(
        F.max("score").alias("max_score"), collect_in_rank_order("id").alias("ids")
    )
    results = queries.reply(summaries, "left").fillna({"total_hits": 0})
    return results.withColumn("ids", coalesce("ids", empty_string_array()))


def search_with_filters(
    index: Index, requests: DataFrame, size: int = TOP_HITS
) -> DataFrame:
    """Find the top hits among the pages that match each request's conditions (see ``filters``).

    Returns ``request_id, rank, id, uri, page, score, total_hits``. Filters do not affect scores.
    """
    queries = build_full_text_queries(index, requests, wanted=build_conditions_struct())
    matches_filters = matches_all_conditions(col("wanted"))
    ranker = BM25Ranker(
        index, queries.distinct, page_columns=("uri", "page"), condition=matches_filters
    )
    top_hits = ranker.best(size).select(
        "query", "rank", "id", "uri", "page", "score", "total_hits"
    )
    return queries.reply(top_hits)


def search_as_owner(
    index: Index, requests: DataFrame, size: int = TOP_HITS
) -> DataFrame:
    """Search only the pages owned by each request's ``user_id``. Anonymous requests get no hits.

    Returns ``request_id, rank, id, score, total_hits``.
    """
    queries = build_full_text_queries(index, requests, user_id=col("user_id"))
    top_hits = BM25Ranker(index, queries.distinct, same=("user_id",)).best(size)
    return queries.reply(top_hits.select("query", "rank", "id", "score", "total_hits"))


def rank_documents(index: Index, requests: Requests, size: int = TOP_HITS) -> DataFrame:
    """Find the top scanned documents, ranked by their highest-scoring page.

    Returns ``request_id, rank, uri, score, best_page, hit_pages, total_documents``. Page numbers
    are collected only for the returned documents.
    """
    queries = build_full_text_queries(index, requests)
    scored_pages = BM25Ranker(
        index, queries.distinct, page_columns=("uri", "page")
    ).hits()
    hits = materialize(scored_pages.select("query", "uri", "page", "score"))
    documents = hits.groupBy("query", "uri").agg(F.max("score").alias("best_score"))
    order = [desc("best_score"), "uri"]
    top_documents = SizedLookup.store(
        top_k_with_total(shard_by_hash(documents, "uri"), ["query"], order, size)
    )
    results = (
        top_documents.join(hits, ["query", "uri"])
        .groupBy("query", "rank", "uri")
        .agg(
            F.max("score").alias("score"),
            F.min(when(col("score") == col("best_score"), col("page"))).alias(
                "best_page"
            ),
            sort_array(collect_list("page")).alias("hit_pages"),
            F.max("total").alias("total_documents"),
        )
    )
    return queries.reply(results)


def count_facets(
    index: Index,
    requests: Requests,
    facets: Sequence[str] = FACETS,
    size: int = TOP_HITS,
) -> DataFrame:
    """Return the top facet counts over all hits: ``request_id, facet, rank, facet_value, doc_count``."""
    queries = build_full_text_queries(index, requests)
    hits = BM25Ranker(index, queries.distinct).hits().select("query", "id")
    facet_values = index.searchable_pages().select(
        "id", extract_field_values(facets).alias("values")
    )
    counts = (
        shuffle_join(hits, facet_values, "id")
        .select("query", inline_outer("values").alias("facet", "facet_value"))
        .filter(col("facet").isNotNull())
        .groupBy("query", "facet", "facet_value")
        .agg(count("*").alias("doc_count"))
    )
    top_values = top_k(
        counts, ["query", "facet"], [desc("doc_count"), "facet_value"], size
    )
    return queries.reply(
        top_values.select("query", "facet", "rank", "facet_value", "doc_count")
    )
