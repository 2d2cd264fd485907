"""Unranked phrase and fuzzy search over unstemmed words."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from pagesift.index.base import Index
from pagesift.index.inversion import phrase_positions
from pagesift.operators.joins import SizedLookup
from pagesift.operators.near_words import find_fuzzy_matches
from pagesift.operators.questions import DistinctQueries, Requests
from pagesift.scratch import materialize

_MAX_WORDS_PER_BLOCK = 3


def find_phrases(index: Index, requests: Requests) -> DataFrame:
    """Return exact phrase matches as ``request_id, id, occurrences, first_pos``.

    A phrase of any length is split into shingles of up to three words, which are far more
    selective than single words. It matches where all its shingles occur at their offsets from
    the same start position.
    """
    queries = DistinctQueries(
        index.spark, requests, words=index.settings.words(col("text"))
    )
    n_words = size("words")
    shingle_size = least(n_words, lit(_MAX_WORDS_PER_BLOCK))

    def build_shingle(start: Column) -> Column:
        offset = least(start, n_words - shingle_size)
        text = concat_ws(" ", F.slice("words", offset + 1, shingle_size))
        return struct(offset.alias("offset"), text.alias("term"))

    shingle_starts = sequence(lit(0), n_words - 1, lit(_MAX_WORDS_PER_BLOCK))
    query_shingles = queries.distinct.filter(n_words > 0).select(
        "query",
        size(shingle_starts).alias("n_blocks"),
        inline(transform(shingle_starts, build_shingle)),
    )
    shingle_settings = replace(index.settings, max_phrase_words=_MAX_WORDS_PER_BLOCK)
    page_shingles = phrase_positions(index.searchable_pages(), shingle_settings)
    phrase_matches = (
        SizedLookup.store(query_shingles)
        .join_once(page_shingles, "term")
        .groupBy("query", "id", "n_blocks", (col("pos") - col("offset")).alias("start"))
        .count()
        .filter(col("count") == col("n_blocks"))
    )
    return queries.reply_in_bulk(
        phrase_matches.groupBy("query", "id").agg(
            count("*").alias("occurrences"), F.min("start").alias("first_pos")
        )
    )


def find_pages_with_fuzzy_matches(index: Index, requests: Requests) -> DataFrame:
    """Find pages with an exact or fuzzy match for every query word (see ``find_fuzzy_matches``).

    Returns ``request_id, id, edits``, where ``edits`` sums each word's minimum edit distance.
    Stop words in the query are ignored, and no stemming is applied.
    """
    words = index.settings.content_words(col("text"))
    queries = DistinctQueries(
        index.spark, requests, words=sort_array(array_distinct(words))
    )
    query_words = SizedLookup.store(
        queries.distinct.select(
            "query", size("words").alias("n_words"), explode("words").alias("word")
        )
    )
    distinct_words = query_words.frame.select("word").distinct()
    fuzzy_matches = find_fuzzy_matches(
        distinct_words, materialize(index.word_pages().select("term").distinct())
    )
    candidate_terms = SizedLookup.store(
        fuzzy_matches.select("word", "term", "edits").union(
            distinct_words.select("word", "word", lit(0))
        )
    )
    min_distances = (
        candidate_terms.join_once(index.word_pages(), "term")
        .groupBy("id", "word")
        .agg(F.min("edits").alias("edits"))
    )
    match_totals = (
        query_words.join(min_distances, "word")
        .groupBy("query", "id", "n_words")
        .agg(count("*").alias("n_found"), F.sum("edits").alias("edits"))
    )
    full_matches = match_totals.filter(col("n_found") == col("n_words"))
    return queries.reply_in_bulk(full_matches.select("query", "id", "edits"))
