"""Full-text and filter search jobs for logged requests and saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagesift.functions.addresses import DEFAULT_THUMBNAILS
from pagesift.index.settings import RANKED_FIELDS
from pagesift.operators import filters, search, word_search
from pagesift.plans.inputs import (
    restore_search_id,
    requests_of,
    saved_searches,
    create_scan_index,
    read_text_pages,
)
from pagesift.sources.tables import read_table


def search_with_highlights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 pages per full-text request, with highlighted fragments and thumbnails."""
    results = search.search(
        create_scan_index(spark, sf_dir), requests_of(spark, sf_dir, "match")
    )
    return results.drop("n_matches")


def top_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hit count and top 10 ids per full-text request, including those with no hits."""
    return search.summarize_hits(
        create_scan_index(spark, sf_dir), requests_of(spark, sf_dir, "match")
    )


def search_own_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 hits per full-text request, restricted to pages the requester owns."""
    return search.search_as_owner(
        create_scan_index(spark, sf_dir), requests_of(spark, sf_dir, "match")
    )


def match_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the BM25 score of every page that contains any term of a saved search."""
    return restore_search_id(
        search.score_all(
            create_scan_index(spark, sf_dir), saved_searches(spark, sf_dir)
        )
    )


def multi_match_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 pages per saved search, ranked by the higher of body and title score."""
    searches = saved_searches(spark, sf_dir)
    return restore_search_id(
        search.rank_pages(create_scan_index(spark, sf_dir), searches, RANKED_FIELDS)
    )


def highlight_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return short fragments of each saved search's top 10 pages, with matches highlighted."""
    results = search.search(
        create_scan_index(spark, sf_dir), saved_searches(spark, sf_dir)
    )
    return restore_search_id(results).select(
        "search_id", "id", "n_matches", "fragments"
    )


def filtered_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 pages per saved search among those that pass its filters."""
    searches = saved_searches(spark, sf_dir)
    return restore_search_id(
        search.search_with_filters(create_scan_index(spark, sf_dir), searches)
    )


def search_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 documents per saved search, grouping pages so no long document dominates."""
    searches = saved_searches(spark, sf_dir)
    return restore_search_id(
        search.rank_documents(create_scan_index(spark, sf_dir), searches)
    )


def search_facets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each saved search's hits by tag, owner, filename and language for faceted filtering."""
    return restore_search_id(
        search.count_facets(
            create_scan_index(spark, sf_dir), saved_searches(spark, sf_dir)
        )
    )


def phrase_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pages that contain a saved search's words as an exact phrase."""
    searches = saved_searches(spark, sf_dir)
    return restore_search_id(
        word_search.find_phrases(create_scan_index(spark, sf_dir), searches)
    )


def fuzzy_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pages that contain every word of a saved search, tolerating OCR errors and typos."""
    searches = saved_searches(spark, sf_dir)
    return restore_search_id(
        word_search.find_pages_with_fuzzy_matches(
            create_scan_index(spark, sf_dir), searches
        )
    )


def filter_exact_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter pages by each saved search's owner, URI, filename, tag, page range and time range."""
    searches = saved_searches(spark, sf_dir)
    return restore_search_id(
        filters.filter_by_fields(read_text_pages(spark, sf_dir), searches)
    )


def filter_nested_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pages where a single language entry meets a saved search's code and minimum confidence."""
    searches = saved_searches(spark, sf_dir)
    return restore_search_id(
        filters.filter_by_language(read_text_pages(spark, sf_dir), searches)
    )


def thumbnail_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three thumbnail URLs for each page."""
    urls = DEFAULT_THUMBNAILS.urls(col("uri"), col("page"))
    return read_table(spark, sf_dir, "indexed_pages").select(
        "id", urls.alias("thumbnails")
    )
