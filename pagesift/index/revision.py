"""Compute incremental updates to an index's postings and statistics from page writes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    split,
    substring_index,
    when,
)

from pagesift.index.inversion import (
    compute_field_stats,
    build_postings,
    stack_fields,
    words_by_field,
    words_column,
)
from pagesift.index.settings import AUTOCOMPLETE, DID_YOU_MEAN, Settings
from pagesift.index.term_totals import compute_phrase_bounds, sum_by_term
from pagesift.operators.partitioning import range_partition_and_sort
from pagesift.scratch import materialize
from pagesift.session import run_concurrently

_MAX_CLUSTERED_TOKENS = 2**19
# Safe as a delimiter because words never contain a newline.
_SEPARATOR = "\n"


def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


class AnalyzedPages:
    """Tokenized pages, materialized once in little more space than the original text.

    An array takes at least 16 bytes per word, so each field is stored as one delimited string.
    Did-you-mean and autocomplete have the same words, so they share a stored column.
    """

    def __init__(self, pages: DataFrame, settings: Settings):
        column_by_field = {
            f: AUTOCOMPLETE if f == DID_YOU_MEAN else f for f in settings.fields
        }
        stored_fields = sorted(set(column_by_field.values()))
        packed_columns = (
            array_join(words_column(field), _SEPARATOR).alias(field)
            for field in stored_fields
        )
        packed_df = materialize(
            words_by_field(pages, stored_fields, settings).select("id", *packed_columns)
        )
        word_columns = {
            words_column(field): array_remove(split(column, _SEPARATOR), "")
            for field, column in column_by_field.items()
        }
        self._by_field = packed_df.withColumns(word_columns)

    def rows(self, *fields: str) -> DataFrame:
        """Return the same rows as ``analyze_pages`` for the given fields."""
        return stack_fields(self._by_field, fields)


@dataclass(frozen=True)
class Revision:
    """The current analysed pages and their previously indexed versions, if any.

    Old counts are subtracted by re-analysing the old text. The cost is proportional to the changed
    pages, whereas looking up their old postings would require a full scan of the postings.
    """

    fresh: AnalyzedPages
    stale: AnalyzedPages | None
    settings: Settings

    @classmethod
    def of(
        cls, pages: DataFrame, old_pages: DataFrame | None, settings: Settings
    ) -> Revision:
        def analyze_records(records: DataFrame | None) -> AnalyzedPages | None:
            return None if records is None else AnalyzedPages(records, settings)

        tasks = (partial(analyze_records, records) for records in (pages, old_pages))
        return cls(*run_concurrently(pages.sparkSession, *tasks), settings)

    def postings(self, field: str) -> DataFrame:
        """Build the new postings in runs sorted by term, so that scans can skip most of each run.

        Runs are written without a shuffle. Each references only a few thousand pages, so ids take
        two bytes per posting. A small field would produce runs too short for data skipping, so it
        is range-partitioned and sorted as a whole.
        """
        pages = self.fresh.rows(field)
        if self._n_tokens.get(field, 0) <= _MAX_CLUSTERED_TOKENS:
            return _with_first_word(
                range_partition_and_sort(
                    build_postings(pages, self.settings), "term", "id"
                )
            )
        return _with_first_word(
            build_postings(pages, self.settings, in_sorted_runs=True)
        )

    def term_changes(self, new_postings: DataFrame, field: str) -> DataFrame:
        """Return the ``df`` and ``ttf`` deltas of each changed ``term``, clustered by term."""
        pages = self.fresh.rows(field)
        deltas = _filter_by_field(new_postings, field).selectExpr(
            "term", "1L df", "tf ttf"
        )
        if self.stale is not None:
            old_pages = self.stale.rows(field)
            pages = pages.union(old_pages)
            deltas = deltas.union(
                build_postings(old_pages, self.settings).selectExpr(
                    "term", "-1L", "-tf"
                )
            )
        net_deltas = sum_by_term(
            deltas, compute_phrase_bounds(pages, self.settings.max_words(field))
        )
        return _with_first_word(net_deltas.filter("df != 0 OR ttf != 0"))

    def field_changes(self, term_changes: DataFrame) -> DataFrame:
        """Return per-field ``n_docs, n_tokens, n_postings`` deltas and the ``n_terms`` changed."""
        length_deltas = self._lengths(self.fresh)
        if self.stale is not None:
            old_lengths = self._lengths(self.stale)
            length_deltas = length_deltas.union(
                old_lengths.selectExpr("field", "-n_docs", "-n_tokens")
            )
        term_deltas = term_changes.selectExpr("field", "1L n_terms", "df n_postings")
        return sum_by_keys(
            length_deltas.unionByName(term_deltas, allowMissingColumns=True), "field"
        )

    def _lengths(self, analyzed_pages: AnalyzedPages) -> DataFrame:
        return compute_field_stats(
            analyzed_pages.rows(*self.settings.fields), self.settings
        )

    @cached_property
    def _n_tokens(self) -> dict[str, int]:
        return dict(self._lengths(self.fresh).drop("n_docs").collect())


def _filter_by_field(df: DataFrame, field: str) -> DataFrame:
    return df.filter(col("field") == field)


def _with_first_word(df: DataFrame) -> DataFrame:
    """Add each phrase's first word as ``head``, so that one scan can look up many prefixes."""
    is_phrase = col("term").contains(" ")
    return df.withColumn("head", when(is_phrase, substring_index("term", " ", 1)))
