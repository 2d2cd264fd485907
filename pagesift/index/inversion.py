"""Build terms, postings and statistics from pages. Building postings requires no shuffle."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from pagesift.functions.words import drop_stop_words, is_stop_word
from pagesift.index.phrase_counts import count_phrases_per_row, sort_by_phrase
from pagesift.index.runs import page_sizes, release_memory, rebatch_by_size
from pagesift.index.settings import (
    AUTOCOMPLETE,
    BODY,
    DEFAULT_SETTINGS,
    RANKED_FIELDS,
    TEXT_FIELDS,
    TITLE,
    Settings,
)
from pagesift.schemas import LONG, TEXT, build_schema

_RUN_BYTES = 3 * 2**20


def analyze_pages(
    pages: DataFrame,
    fields: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Return one row per page and field: the ``keep`` columns, ``field`` and its ``words``.

    Ranked fields have stop words removed and are stemmed. Autocomplete words are not yet expanded
    into phrases, which keeps the result compact enough to store for reuse.
    """
    return stack_fields(words_by_field(pages, fields, settings, keep), fields, keep)


def words_by_field(
    pages: DataFrame,
    fields: Sequence[str],
    settings: Settings,
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Return ``analyze_pages`` in wide format: one row per page, one ``words_column`` per field."""
    source_by_field = {field: TITLE if field == TITLE else BODY for field in fields}
    text_cols = sorted(set(source_by_field.values()))
    tokenized = pages.select(
        *keep, *(settings.words(col(name)).alias(f"_{name}") for name in text_cols)
    )

    columns = []
    for field, source in source_by_field.items():
        words = col(f"_{source}")
        if field in RANKED_FIELDS:
            words = settings.stems(drop_stop_words(words, settings.stop_words))
        columns.append(words.alias(words_column(field)))
    return tokenized.select(*keep, *columns)


def words_column(field: str) -> str:
    return f"{field}_words"


def stack_fields(
    wide_df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Unpivot the output of ``words_by_field`` into the long format of ``analyze_pages``."""
    field_exprs = [
        (lit(field).alias("field"), col(words_column(field)).alias("words"))
        for field in dict.fromkeys(fields)
    ]
    if len(field_exprs) == 1:
        return wide_df.select(*keep, *field_exprs[0])
    return wide_df.select(
        *keep, inline(array(*(struct(*exprs) for exprs in field_exprs)))
    )


def build_postings(
    analyzed: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    phrase_filter: pa.Table | None = None,
    in_sorted_runs: bool = False,
) -> DataFrame:
    """Build postings: ``field, term``, passthrough columns, frequency ``tf``, field length ``dl``.

    ``phrase_filter`` restricts which phrases are emitted (see ``count_phrases_per_row``). Tasks
    process text in batches of a few megabytes; ``in_sorted_runs`` sorts their postings by term.
    """
    passthrough_cols = [
        column for column in analyzed.schema if column.name not in ("field", "words")
    ]
    schema = StructType(
        [
            *build_schema(field=TEXT, term=TEXT),
            *passthrough_cols,
            *build_schema(tf=LONG, dl=LONG),
        ]
    )
    output_cols = schema.names
    max_words = {field: settings.max_words(field) for field in TEXT_FIELDS}

    def invert_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for field in batch["field"].unique().to_pylist():
            pages = batch.filter(pc.equal(batch["field"], field))
            phrase_lengths = range(
                1 if phrase_filter is None else 2, max_words[field] + 1
            )
            chunks = count_phrases_per_row(
                pages["words"], phrase_lengths, reach=phrase_filter
            )
            for terms, row_indices, counts in (
                sort_by_phrase(chunks) if in_sorted_runs else chunks
            ):
                chunk = (
                    pages.drop_columns("words")
                    .take(row_indices)
                    .append_column("term", terms)
                )
                yield chunk.append_column("tf", pa.array(counts)).select(output_cols)

    def invert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, page_sizes, _RUN_BYTES):
            yield from invert_batch(batch)
        release_memory()

    return analyzed.withColumn("dl", expr(_field_length_sql(settings))).mapInArrow(
        invert_partition, schema
    )


def count_terms(postings: DataFrame) -> DataFrame:
    """Compute document frequency ``df`` and total term frequency ``ttf`` per field and term."""
    return postings.groupBy("field", "term").agg(
        count("*").alias("df"), F.sum("tf").alias("ttf")
    )


def compute_field_stats(
    analyzed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the pages with any term (``n_docs``) and term occurrences (``n_tokens``) per field."""
    return analyzed.groupBy("field").agg(
        count_if(size("words") > 0).alias("n_docs"),
        expr(f"sum({_field_length_sql(settings)}) AS n_tokens"),
    )


def explode_occurrences(
    analyzed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per term occurrence: passthrough columns and ``field, pos, n_words, term``."""
    passthrough_cols = analyzed.drop("words").columns
    offsets = range(settings.max_phrase_words)
    slice_length = when(col("field") == AUTOCOMPLETE, size("words")).otherwise(0)
    shifted_words = (
        F.slice("words", offset + 1, slice_length).alias(f"word{offset}")
        for offset in offsets[1:]
    )
    windows = arrays_zip(col("words").alias("word0"), *shifted_words)
    phrase_exprs = (
        " || ' ' || ".join(f"window.word{i}" for i in range(n + 1)) for n in offsets
    )
    return (
        analyzed.select(*passthrough_cols, posexplode(windows).alias("pos", "window"))
        .selectExpr(
            *passthrough_cols,
            "pos",
            f"posexplode(array({', '.join(phrase_exprs)})) AS (step, term)",
        )
        .filter(col("term").isNotNull())
        .selectExpr(*passthrough_cols, "pos", "step + 1 AS n_words", "term")
    )


def word_positions(
    pages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per word of each page body: ``id, pos, word``."""
    return pages.select(
        "id", posexplode(settings.words(col("body"))).alias("pos", "word")
    )


def phrase_positions(
    pages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per autocomplete phrase of each page body: ``id, pos, n_words, term``."""
    return explode_occurrences(
        analyze_pages(pages, [AUTOCOMPLETE], settings), settings
    ).drop("field")


def term_positions(
    pages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per search term in the body and title: ``id, field, pos, term``.

    Removed stop words still count toward positions.
    """
    unpivoted = pages.unpivot("id", list(RANKED_FIELDS), "field", "text")
    tokenized = unpivoted.select(
        "id", "field", settings.words(col("text")).alias("word")
    )
    pairs = arrays_zip("word", settings.stems(col("word")).alias("term"))
    return (
        tokenized.select("id", "field", posexplode(pairs).alias("pos", "pair"))
        .filter(~is_stop_word(col("pair.word"), settings.stop_words))
        .select("id", "field", "pos", "pair.term")
    )


def _field_length_sql(settings: Settings) -> str:
    """Build the SQL expression that counts the term occurrences in a row of ``analyze_pages``."""
    ngram_counts = (
        f"greatest(size(words) - {n}L, 0)" for n in range(settings.max_phrase_words)
    )
    return f"IF(field = '{AUTOCOMPLETE}', {' + '.join(ngram_counts)}, size(words))"
