"""Prefix autocomplete over the words and phrases of indexed pages.

Prefixes are matched literally, with no trimming, lowercasing or wildcards. A prefix with n spaces
spans n + 1 words; matching terms with exactly that many words are its *shortest completions*, and
they determine which pages match. A phrase never has a higher document frequency than its leading
words, so the top completions of any length are the top shortest completions or their extensions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    least,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    substring,
    when,
    xxhash64,
)

from pagesift.index.base import Index, count_pages
from pagesift.index.scan import ScanIndex
from pagesift.index.settings import AUTOCOMPLETE
from pagesift.operators.joins import SizedLookup
from pagesift.operators.partitioning import shard_by_hash
from pagesift.operators.questions import DistinctQueries, Requests
from pagesift.operators.top_k import top_k, top_k_with_total
from pagesift.scratch import materialize
from pagesift.session import run_concurrently

TOP_COMPLETIONS = 10
MAX_SHORT_PREFIX_LENGTH = 5

# Sample one in this many pages to get an upper bound on the smallest matching ids.
_SAMPLE_PAGES = 32


def autocomplete(
    index: Index, requests: Requests, size: int = TOP_COMPLETIONS
) -> DataFrame:
    """For each prefix, find the matching pages with the smallest ids and the top terms by page count.

    Returns ``request_id, section, rank, id, term, doc_count, total_hits``, where ``section`` is
    "hit" or "term". A prefix that matches no term returns no rows.
    """
    queries = DistinctQueries(index.spark, requests, prefix=col("text"))
    matcher = _PrefixMatcher(index, queries.distinct)
    hits, terms = run_concurrently(
        index.spark,
        lambda: materialize(matcher.first_pages(size)),
        lambda: matcher.best(size),
    )
    return queries.reply(
        hits.unionByName(terms, allowMissingColumns=True).selectExpr(
            "query",
            "IF(id IS NULL, 'term', 'hit') AS section",
            *("rank", "id", "term", "doc_count"),
            "max(total) OVER (PARTITION BY query) AS total_hits",
        )
    )


def find_pages_with_prefix(index: Index, requests: Requests) -> DataFrame:
    """Return ``request_id, id`` for every page with a term that starts with a request's text."""
    queries = DistinctQueries(index.spark, requests, prefix=col("text"))
    pages = _PrefixMatcher(index, queries.distinct).pages()
    return queries.reply_in_bulk(pages.drop("shard"))


def get_owner_completions(
    index: Index, requests: DataFrame, size: int = TOP_COMPLETIONS
) -> DataFrame:
    """Compute completions using only the pages owned by each request's ``user_id``.

    Returns ``request_id, rank, term, doc_count``. Re-analysing the requesting users' pages is
    cheaper than joining every phrase in the index to its owner.
    """
    queries = DistinctQueries(
        index.spark, requests, prefix=col("text"), user_id=col("user_id")
    )
    user_ids = SizedLookup.measure(requests.select("user_id").distinct())
    owned_pages = user_ids.filter(index.searchable_pages(), "user_id")
    owner_index = ScanIndex(owned_pages, index.settings, phrase_scope=["user_id"])
    completions = _PrefixMatcher(owner_index, queries.distinct).best(size)
    return queries.reply(completions.select("query", "rank", "term", "doc_count"))


def get_top_terms_on_matching_pages(
    index: Index, prefix: str, patterns: Sequence[str], size: int = TOP_COMPLETIONS
) -> DataFrame:
    """Find the most frequent terms matching each regex, across the pages that match ``prefix``.

    Returns ``pattern, rank, term, doc_count, other_count``, where ``other_count`` is the total
    ``doc_count`` of the terms outside the top ``size``.
    """
    prefixes = DistinctQueries(index.spark, prefix, prefix=col("text")).distinct
    page_ids = SizedLookup.store(_PrefixMatcher(index, prefixes).pages().select("id"))
    filtered_index = ScanIndex(
        page_ids.select_from(index.searchable_pages(page_ids), "id"), index.settings
    )
    conditions = {
        pattern: col("term").rlike(rf"^(?:{pattern})\z") for pattern in patterns
    }
    matched_terms = filtered_index.term_stats(AUTOCOMPLETE).filter(
        reduce(or_, conditions.values())
    )
    counts = matched_terms.select("term", col("df").alias("doc_count"))

    matched_patterns = array_compact(
        array(*(when(cond, pattern) for pattern, cond in conditions.items()))
    )
    by_pattern = shard_by_hash(counts, "term").withColumn(
        "pattern", explode(matched_patterns)
    )
    ranked = top_k_with_total(
        by_pattern, ["pattern"], _order_by_doc_count(), size, "doc_count"
    )
    other_count = "total - sum(doc_count) OVER (PARTITION BY pattern) AS other_count"
    return ranked.selectExpr("pattern", "rank", "term", "doc_count", other_count)


def build_short_prefix_completions(
    index: Index, max_length: int = MAX_SHORT_PREFIX_LENGTH, size: int = TOP_COMPLETIONS
) -> DataFrame:
    """Compute the top completions for every short prefix: ``prefix, rank, term, doc_count``.

    A term outside the top ``size`` for its longest prefix cannot rank for a shorter one, so terms
    are pruned before being exploded to their shorter prefixes.
    """
    terms = index.term_stats(AUTOCOMPLETE).select(
        substring("term", 1, max_length).alias("prefix"),
        "term",
        col("df").alias("doc_count"),
    )
    candidates = top_k(terms, ["prefix"], _order_by_doc_count(), size)
    exploded = candidates.withColumn(
        "length", explode(sequence(lit(1), length("prefix")))
    )
    term_prefixes = exploded.select(
        left("term", "length").alias("prefix"), "term", "doc_count"
    )
    ranked = top_k(term_prefixes, ["prefix"], _order_by_doc_count(), size)
    return ranked.select("prefix", "rank", "term", "doc_count")


def _order_by_doc_count() -> list[Column]:
    return [desc("doc_count"), asc("term")]


class _PrefixMatcher:
    """Matches queries with a ``prefix`` to the autocomplete terms of an index."""

    def __init__(self, index: Index, queries: DataFrame):
        self._index = index
        self._scope = index.phrase_scope
        leading_words = regexp_extract("prefix", "(?s)^.* ", 0)
        self._prefixes = SizedLookup.store(
            queries.dropna().withColumn("lead", leading_words)
        )

        may_match = self._prefixes.may_start(col("term"), "prefix")
        multiword_prefixes = self._prefixes.derive(
            lambda df: df.filter(col("lead") != "")
        )
        phrases = materialize(
            index.continuations(multiword_prefixes, 1).filter(may_match)
        )
        words, word_counts = (
            df.filter(may_match).withColumn("lead", lit(""))
            for df in (index.word_pages(), index.word_counts())
        )
        self._shortest = words.unionByName(phrases)
        self._shortest_counts = word_counts.unionByName(count_pages(phrases))

    def pages(self) -> DataFrame:
        """Return ``query, id`` for all matching pages, sharded by page (see ``shard_by_hash``)."""
        return self._pages_among(self._shortest)

    def first_pages(self, size: int) -> DataFrame:
        """Return ``query, id, rank`` for the smallest matching ids, plus the ``total`` hit count.

        The id at rank ``size`` in any sample is an upper bound on the ids in the result. Matches
        above it are counted but never sorted, which for a short prefix is nearly all of them.
        """
        sample_hits = self._pages_among(
            self._shortest.filter(xxhash64("id") % _SAMPLE_PAGES == 0)
        )
        kth_hits = top_k(sample_hits, ["query"], ["id"], size).filter(
            col("rank") == size
        )
        upper_bounds = SizedLookup.store(kth_hits.selectExpr("query", "id AS ceiling"))
        exceeds_bound = coalesce(col("id") > col("ceiling"), lit(False))
        counts = (
            upper_bounds.join(self.pages(), "query", "left")
            .groupBy(
                "query",
                exceeds_bound.alias("is_late"),
                when(~exceeds_bound, col("id")).alias("id"),
            )
            .count()
        )
        top_hits = top_k_with_total(
            shard_by_hash(counts, "id"), ["query"], ["is_late", "id"], size, "count"
        )
        return top_hits.select("query", "id", "rank", "total")

    def best(self, size: int) -> DataFrame:
        """Return ``query, term, doc_count, rank`` for the top completions of any length."""
        columns = ("query", *self._scope, "term", "doc_count")
        new_flag, old_flag = (lit(is_new).alias("is_new") for is_new in (True, False))
        min_doc_count = expr(
            f"max(IF(rank = {size}, doc_count, 0)) OVER (PARTITION BY query)"
        )

        candidates = self._with_queries(self._shortest_counts).select(
            *columns, new_flag
        )
        for max_extra_words in self._index.growth_steps():
            ranked = top_k(candidates, ["query"], _order_by_doc_count(), size)
            top_terms = SizedLookup.store(ranked.withColumn("to_beat", min_doc_count))
            seeds = top_terms.derive(
                lambda df: df.filter("is_new").selectExpr(
                    "query", *self._scope, "term || ' ' AS lead", "to_beat"
                )
            )
            counts = self._index.continuation_counts(seeds, max_extra_words)
            extensions = seeds.join(counts, ["lead", *self._scope]).filter(
                "doc_count >= to_beat"
            )
            candidates = extensions.select(*columns, new_flag).union(
                top_terms.frame.select(*columns, old_flag)
            )
        return top_k(
            candidates.select(*columns), ["query"], _order_by_doc_count(), size
        )

    def _pages_among(self, terms: DataFrame) -> DataFrame:
        """Return the pages matched through ``terms``, deduplicated per query.

        Terms sharing a prefix are adjacent when sorted within a page, so only the first is kept.
        """
        page_window = Window.partitionBy("id", "shard", "lead", *self._scope).orderBy(
            "term"
        )
        by_page = self._index.sharded_by_page(terms)
        with_previous = by_page.withColumn("previous", lag("term").over(page_window))
        is_first_match = "previous IS NULL OR NOT startswith(previous, prefix)"
        return (
            self._with_queries(with_previous)
            .filter(is_first_match)
            .select("shard", "query", "id")
        )

    def _with_queries(self, terms: DataFrame) -> DataFrame:
        """Join terms to queries on each term prefix that ends within the term's last word."""
        lengths = sequence(length("lead"), least(length("term"), lit(self._longest)))
        term_prefixes = terms.withColumn("length", explode(lengths)).select(
            *terms.drop("lead").columns, left("term", "length").alias("prefix")
        )
        return self._prefixes.join(term_prefixes, ["prefix", *self._scope])

    @cached_property
    def _longest(self) -> int:
        return self._prefixes.frame.agg(F.max(length("prefix"))).first()[0] or 0
