"""The index interface used by all search operators."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from pagesift.index.settings import Settings
from pagesift.operators.joins import SizedLookup
from pagesift.operators.partitioning import shard_by_hash


class TermLookupResult(NamedTuple):
    """Ranking inputs for a set of terms. Very large lookups may include unrequested terms."""

    postings: DataFrame  # field, term, id, tf, dl
    page_counts: DataFrame  # field, term, df
    field_lengths: DataFrame  # field, n_docs, n_tokens


class Index(ABC):
    """Base class for an index of pages, their postings and statistics."""

    spark: SparkSession
    settings: Settings
    # Page columns stored with phrases. A page only completes a prefix that matches it on these.
    phrase_scope: tuple[str, ...] = ()

    @abstractmethod
    def searchable_pages(self, ids: SizedLookup | None = None) -> DataFrame:
        """Return the page records covered by the postings. Pages not in ``ids`` may be omitted."""

    @abstractmethod
    def postings(self, *fields: str) -> DataFrame:
        """Return ``field, term, id, tf, dl``: the term frequency and field length per page."""

    @abstractmethod
    def term_stats(self, *fields: str) -> DataFrame:
        """Return ``field, term, df, ttf``: the document frequency and total term frequency."""

    @abstractmethod
    def excerpt(self, terms: SizedLookup, *fields: str) -> TermLookupResult:
        """Look up the values of the ``term`` column of ``terms`` in the given ranked fields."""

    @abstractmethod
    def word_pages(self) -> DataFrame:
        """Return the distinct ``term, id`` pairs of single-word autocomplete terms."""

    @abstractmethod
    def continuations(self, prefixes: SizedLookup, max_extra_words: int) -> DataFrame:
        """Return the distinct ``lead, term, id`` rows of autocomplete terms that extend a prefix.

        ``lead`` holds the prefix: one or more words, each followed by a space.
        """

    def word_counts(self) -> DataFrame:
        """Aggregate ``word_pages`` into a ``doc_count`` per term."""
        return count_pages(self.word_pages())

    def continuation_counts(
        self, prefixes: SizedLookup, max_extra_words: int
    ) -> DataFrame:
        """Aggregate ``continuations`` into a ``doc_count`` per prefix and term."""
        return count_pages(self.continuations(prefixes, max_extra_words))

    def sharded_by_page(self, term_pages: DataFrame) -> DataFrame:
        """Shard the rows of ``word_pages`` or ``continuations`` by a hash of ``id``."""
        return shard_by_hash(term_pages, "id")

    @abstractmethod
    def growth_steps(self) -> tuple[int, ...]:
        """Return the preferred step sizes, in words, for extending completions to full length."""

    def for_several_uses(self, *fields: str) -> Index:
        """Return an equivalent index prepared for repeated reads of these fields."""
        return self

    def _check_indexed(self, fields: tuple[str, ...]) -> None:
        if not fields or not set(fields) <= set(self.settings.fields):
            raise ValueError(
                f"This index holds the fields {self.settings.fields}, not {fields}"
            )


def count_pages(term_pages: DataFrame) -> DataFrame:
    """Group by every column except ``id`` and count the rows as ``doc_count``."""
    return term_pages.groupBy(*term_pages.drop("id").columns).agg(
        count("*").alias("doc_count")
    )


def find_continuations(
    postings: DataFrame,
    prefixes: SizedLookup,
    max_extra_words: int,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Compute ``Index.continuations`` from phrase postings or phrase counts."""
    suffixes_sql = ", ".join(
        f"substring_index(term, ' ', -{n + 1})" for n in range(max_extra_words)
    )
    # Slicing by bytes is much faster than by characters.
    prefix_sql = (
        "string(substring(binary(term), 1, octet_length(term) - octet_length(ending)))"
    )
    with_suffix = postings.withColumn("ending", expr(f"explode(array({suffixes_sql}))"))
    with_prefix = with_suffix.withColumn("lead", expr(prefix_sql)).drop(
        "ending", "field", "tf", "dl", "ttf"
    )
    return prefixes.filter(with_prefix, ["lead", *scope])
