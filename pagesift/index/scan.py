"""An index implementation that scans the pages at query time."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    size,
    when,
)

from pagesift.functions.words import count_words
from pagesift.index.base import TermLookupResult, Index, find_continuations
from pagesift.index.inversion import analyze_pages, count_terms, build_postings
from pagesift.index.settings import AUTOCOMPLETE, DEFAULT_SETTINGS, Settings
from pagesift.index.term_totals import compute_phrase_bounds, sum_by_term
from pagesift.operators.joins import SizedLookup
from pagesift.operators.partitioning import repartition_by_row_count
from pagesift.scratch import materialize

# Sentinel term added to every page so that its length survives filtering. Words are never empty.
_ALL_PAGES = ""
_SMALL_TERM_SET_LIMIT = 256
_PAGES_PER_TASK = 20_000


class ScanIndex(Index):
    """Searches a DataFrame of pages without storing an index; ids must be unique.

    Only the requested fields are analysed, which suits a single large batch of queries. Use
    ``StoredIndex`` for repeated searches.
    """

    def __init__(
        self,
        pages: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        phrase_scope: Sequence[str] = (),
    ):
        self.spark = pages.sparkSession
        self.settings = settings
        self.phrase_scope = tuple(phrase_scope)
        self._pages = pages
        self._shared: dict[str, DataFrame] = {}

    def searchable_pages(self, ids: SizedLookup | None = None) -> DataFrame:
        return self._pages

    def postings(self, *fields: str) -> DataFrame:
        return build_postings(self._analyze(fields), self.settings)

    def term_stats(self, *fields: str) -> DataFrame:
        if AUTOCOMPLETE not in fields:
            return count_terms(
                build_postings(self._analyze(fields, keep=()), self.settings)
            )
        self._check_indexed(fields)
        pages = self._words.select("field", "words")
        postings = build_postings(pages, self.settings).selectExpr(
            "term", "1L AS df", "tf AS ttf"
        )
        totals = sum_by_term(
            postings, compute_phrase_bounds(pages, self.settings.max_phrase_words)
        )
        phrase_stats = totals.select(lit(AUTOCOMPLETE).alias("field"), "*")
        other_fields = [field for field in fields if field != AUTOCOMPLETE]
        return (
            phrase_stats.union(self.term_stats(*other_fields))
            if other_fields
            else phrase_stats
        )

    def excerpt(self, terms: SizedLookup, *fields: str) -> TermLookupResult:
        """Look up ``terms`` in a single pass over the text, keeping only their occurrences.

        For larger term sets, shuffling the pages is cheaper than shuffling their postings. The
        postings then stay in page order, so the repeated ids compress well in later shuffles.
        """
        analyzed_pages = self._analyze(fields)
        if terms.n_rows > _SMALL_TERM_SET_LIMIT:
            analyzed_pages = repartition_by_row_count(
                analyzed_pages, "id", self._pages.count(), _PAGES_PER_TASK
            )
        words_with_sentinel = array_append("words", _ALL_PAGES)
        occurrences = analyzed_pages.select(
            "field",
            "id",
            size("words").alias("dl"),
            explode(words_with_sentinel).alias("term"),
        )
        sentinel_df = self.spark.range(1, numPartitions=1).select(lit(_ALL_PAGES))
        term_lookup = terms.derive(lambda df: df.select("term").union(sentinel_df))
        grouped = term_lookup.sift(occurrences, "term").groupBy(
            "field", "term", "id", "dl"
        )
        term_frequencies = materialize(grouped.agg(count("*").alias("tf")))

        is_sentinel = col("term") == _ALL_PAGES
        postings = term_frequencies.filter(~is_sentinel)
        field_stats = (
            term_frequencies.filter(is_sentinel)
            .groupBy("field")
            .agg(count_if(col("dl") > 0).alias("n_docs"), F.sum("dl").alias("n_tokens"))
        )
        return TermLookupResult(
            postings, count_terms(postings).drop("ttf"), field_stats
        )

    def word_pages(self) -> DataFrame:
        distinct_words = explode(array_distinct("words")).alias("term")
        return self._words.select(distinct_words, "id", *self.phrase_scope)

    def continuations(self, leads: SizedLookup, max_more_words: int) -> DataFrame:
        """Find phrases that extend ``leads``, pruning early if these fit in every task."""
        max_prefix_words = self.settings.max_phrase_words - 1
        n_prefix_words = count_words(col("lead")) - 1
        extension_limits = leads.derive(
            lambda df: df.filter(n_prefix_words <= max_prefix_words)
            .withColumn("n", explode(sequence(lit(1), n_prefix_words)))
            .groupBy(expr("substring_index(lead, ' ', n) AS phrase"))
            .agg(F.max(when(col("n") < n_prefix_words, 1).otherwise(max_more_words)))
            .toDF("phrase", "more_words"),
            growth=max_prefix_words,
        )
        limits_table = (
            extension_limits.frame.toArrow() if extension_limits.is_small else None
        )
        phrases = build_postings(self._words, self.settings, limits_table)
        return find_continuations(phrases, leads, max_more_words, self.phrase_scope)

    def growth_steps(self) -> tuple[int, ...]:
        """Extend by one word first: counting phrases is costly and few extensions rank highly."""
        return (1, self.settings.max_phrase_words - 2)[
            : self.settings.max_phrase_words - 1
        ]

    def for_several_uses(self, *fields: str) -> Index:
        cached_index = copy(self)
        cached_index._shared = dict.fromkeys(fields, materialize(self._analyze(fields)))
        return cached_index

    @cached_property
    def _words(self) -> DataFrame:
        return materialize(
            self._analyze((AUTOCOMPLETE,), keep=("id", *self.phrase_scope))
        )

    def _analyze(
        self, fields: tuple[str, ...], keep: Sequence[str] = ("id",)
    ) -> DataFrame:
        self._check_indexed(fields)
        if self._shared.keys() >= set(fields):
            cached_df = self._shared[fields[0]].filter(col("field").isin(*fields))
            return cached_df.select(*keep, "field", "words")
        return analyze_pages(self._pages, fields, self.settings, keep)
