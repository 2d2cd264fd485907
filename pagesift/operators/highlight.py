"""Highlight query matches in page text. Only the returned top hits are highlighted."""

from collections import defaultdict
from collections.abc import Callable
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type

from pagesift.functions.fragments import extract_fragments, word_offsets
from pagesift.functions.markup import strip_markup
from pagesift.functions.stemming import stem
from pagesift.functions.words import lower_case
from pagesift.index.base import Index
from pagesift.index.settings import Settings
from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.schemas import LONG, TEXT_ARRAY, build_schema

_HIGHLIGHT_SCHEMA = build_schema(n_matches=LONG, fragments=TEXT_ARRAY)


def with_pages(index: Index, hits: DataFrame) -> DataFrame:
    """Join page records to hits that have already been limited to the top results."""
    top_hits = SizedLookup.store(hits)
    return top_hits.join(index.searchable_pages(top_hits), "id")


def with_highlights(index: Index, hits: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the page record, the body's ``n_matches`` and highlighted ``fragments`` to each hit.

    A word is highlighted if it has the same term as one of the query's ``words``. Each page is
    analyzed once, however many queries match it. Fragments are plain text apart from the
    highlight markers; escape them before rendering as HTML.
    """
    query_hits = SizedLookup.store(
        shuffle_join(hits, queries.select("query", "words"), "query")
    )
    analyzed = (
        query_hits.sift(index.searchable_pages(query_hits), "id")
        .withColumn("_text", strip_markup(col("body")))
        .withColumn("_lowered", lower_case(col("_text")))
        .withColumn("_split", array_join(index.settings.split(col("_lowered")), " "))
    )
    temp_columns = ("_text", "_lowered", "_split", "words")
    highlights = _make_highlighter(index.settings)("id", *temp_columns)
    highlighted = query_hits.join(analyzed, "id").withColumn("_marks", highlights)
    return highlighted.select("*", "_marks.*").drop("_marks", *temp_columns)


def _make_highlighter(settings: Settings) -> Callable[..., Column]:
    stop_words = frozenset(settings.stop_words)
    use_stemming = settings.stem
    result_type = to_arrow_type(_HIGHLIGHT_SCHEMA)

    @arrow_udf(_HIGHLIGHT_SCHEMA)
    def highlight(
        ids: pa.Array,
        texts: pa.Array,
        lowercased: pa.Array,
        tokenized: pa.Array,
        queries: pa.Array,
    ) -> pa.Array:
        @cache
        def to_term(word: str) -> str | None:
            return None if word in stop_words else stem(word) if use_stemming else word

        get_page_id = ids.to_pylist().__getitem__
        query_words = queries.to_pylist()
        highlights = [None] * len(ids)
        for _, (first_row, *other_rows) in groupby(
            sorted(range(len(ids)), key=get_page_id), get_page_id
        ):
            text = texts[first_row].as_py()
            words = tokenized[first_row].as_py().split(" ")
            offsets, term_positions = word_offsets(
                lowercased[first_row].as_py(), words
            ), defaultdict(list)
            for pos, term in enumerate(map(to_term, words)):
                term_positions[term].append(pos)
            for row in (first_row, *other_rows):
                terms = set(map(to_term, query_words[row]))
                matches = sorted(pos for term in terms for pos in term_positions[term])
                highlights[row] = len(matches), extract_fragments(
                    text, *offsets, matches
                )
        return pa.array(highlights, result_type)

    return highlight
