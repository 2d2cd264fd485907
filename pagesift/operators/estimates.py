"""Approximate aggregations using mergeable sketches: one pass over the text, minimal shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    sort_array,
    substring_index,
)

from pagesift.functions.values import utc_day
from pagesift.functions.words import count_words, words_of
from pagesift.index.base import Index
from pagesift.index.inversion import analyze_pages, explode_occurrences
from pagesift.index.phrase_counts import count_phrases_per_row
from pagesift.index.settings import BODY, DEFAULT_SETTINGS, Settings
from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.operators.questions import DistinctQueries, Requests

# HyperLogLog sketches of 2^14 registers: a standard error of 0.8 % in at most 16 KiB.
SKETCH_BITS = 14
PERCENTILES = (5, 25, 50, 75, 95, 99)
UNDETERMINED_LANGUAGE = "und"
ALL_PERIODS = "all"


def estimate_vocabulary_sizes(
    pages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct terms per field, by UTC month and overall.

    Returns ``field, period, n_tokens, approx_terms``.
    """
    month = substring_index(utc_day(col("created_date")).cast("string"), "-", 2)
    analyzed = analyze_pages(
        pages.withColumn("month", month), settings.fields, settings, keep=["month"]
    )
    monthly_sketches = (
        explode_occurrences(analyzed, settings)
        .groupBy("field", "month")
        .agg(count("*").alias("n"), hll_sketch_agg("term", SKETCH_BITS).alias("sketch"))
    )
    return (
        monthly_sketches.withColumn("period", explode(array("month", lit(ALL_PERIODS))))
        .groupBy("field", "period")
        .agg(
            F.sum("n").alias("n_tokens"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_terms"),
        )
    )


def find_frequent_phrases(
    pages: DataFrame, support: float = 0.005, error: float = 0.001, max_words: int = 5
) -> DataFrame:
    """Find phrases that occur on at least a ``support`` fraction of the pages.

    Uses lossy counting (Manku and Motwani, 2002). Each batch prunes phrases found on at most an
    ``error`` fraction of its pages, so the undercount is bounded by that fraction of all pages
    and the long tail is never shuffled. Phrases down to ``support - error`` may be reported.

    Returns ``phrase, n_words, approx_pages``.
    """

    def count_batch_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            min_pages = int(error * batch.num_rows) + 1
            for phrases, _, _ in count_phrases_per_row(
                batch["words"], range(2, max_words + 1), min_pages
            ):
                yield pa.record_batch(
                    phrases.value_counts().flatten(), names=["phrase", "pages"]
                )

    return (
        pages.select(words_of(col("body")).alias("words"))
        .mapInArrow(count_batch_phrases, "phrase string, pages long")
        .groupBy("phrase")
        .agg(F.sum("pages").alias("approx_pages"))
        .filter(col("approx_pages") >= (support - error) * pages.count())
        .select("phrase", count_words(col("phrase")).alias("n_words"), "approx_pages")
    )


def estimate_hit_counts(index: Index, requests: Requests) -> DataFrame:
    """Estimate how many pages each request matches: ``request_id, n_terms, approx_hits``.

    Builds one sketch of page IDs per term and unions the sketches for each request, so the cost
    of a request does not grow with its hit count.
    """
    terms = index.settings.stems(index.settings.content_words(col("text")))
    queries = DistinctQueries(
        index.spark, requests, terms=sort_array(array_distinct(terms))
    )
    query_terms = SizedLookup.store(
        queries.distinct.select("query", explode("terms").alias("term"))
    )
    postings = query_terms.sift(index.postings(BODY), "term")
    sketches = postings.groupBy("term").agg(
        hll_sketch_agg("id", SKETCH_BITS).alias("sketch")
    )
    approx_hits = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_hits")
    estimates = query_terms.join(sketches, "term").groupBy("query").agg(approx_hits)
    term_counts = query_terms.frame.groupBy("query").agg(
        count("*").cast("int").alias("n_terms")
    )
    return queries.reply(
        shuffle_join(term_counts, estimates, "query", "left"), "left"
    ).fillna(0)


def estimate_page_length_quantiles(
    pages: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate percentiles of body length in terms, grouped by first detected language.

    Returns ``code, pct, n_pages, approx_length``.
    """
    lengths = pages.select(
        coalesce(get("language", 0)["code"], lit(UNDETERMINED_LANGUAGE)).alias("code"),
        size(settings.content_words(col("body"))).alias("length"),
    )
    quantiles = percentile_approx(
        col("length").cast("long"), [p / 100 for p in percentiles]
    )
    pairs = arrays_zip(lit(list(percentiles)), "quantiles")
    return (
        lengths.groupBy("code")
        .agg(count("*").alias("n_pages"), quantiles.alias("quantiles"))
        .select("code", "n_pages", inline(pairs).alias("pct", "approx_length"))
        .select("code", "pct", "n_pages", "approx_length")
    )
