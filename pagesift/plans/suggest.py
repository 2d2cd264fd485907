"""Spelling suggestion and autocomplete jobs for logged requests and saved searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from pagesift.operators import autocomplete, suggest
from pagesift.operators.word_models import UnigramModel, BigramModel
from pagesift.plans.inputs import (
    restore_search_id,
    requests_of,
    saved_searches,
    create_scan_index,
    read_text_pages,
)
from pagesift.scratch import create_scratch_database, new_scratch_path

TERMS_PREFIX = "q"
INCLUDE_PATTERNS = ("q.*", "q[^ ]* [^ ]+", "re.*")


def search_with_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's top pages, fragments and thumbnails, along with spelling corrections."""
    requests = requests_of(spark, sf_dir, "suggest")
    return suggest.search_and_suggest(create_scan_index(spark, sf_dir), requests)


def search_with_correction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's top page, falling back to its best correction if there are no hits."""
    requests = requests_of(spark, sf_dir, "suggest")
    return suggest.search_or_correct(create_scan_index(spark, sf_dir), requests)


def suggest_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five closest indexed words for each out-of-vocabulary query word."""
    model = UnigramModel.of(create_scan_index(spark, sf_dir))
    word = explode(model.settings.words(col("text"))).alias("word")
    query_words = requests_of(spark, sf_dir, "suggest").select(word)
    return suggest.find_word_candidates(model.vocabulary, query_words)


def suggest_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 corrections per request, ranked by word frequency and similarity."""
    model = UnigramModel.of(create_scan_index(spark, sf_dir))
    return suggest.suggest(model, requests_of(spark, sf_dir, "suggest"))


def suggest_in_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a bigram model, then use it to rank corrections in context."""
    model = BigramModel.learn(
        read_text_pages(spark, sf_dir), new_scratch_path(spark, "word-pairs")
    )
    return suggest.suggest(model, requests_of(spark, sf_dir, "suggest"))


def autocomplete_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the matching pages and the top 10 completions by page count for each prefix."""
    requests = requests_of(spark, sf_dir, "autocomplete")
    return autocomplete.autocomplete(create_scan_index(spark, sf_dir), requests)


def autocomplete_own_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete each prefix from the requester's own pages to avoid leaking other owners' text."""
    requests = requests_of(spark, sf_dir, "autocomplete")
    return autocomplete.get_owner_completions(
        create_scan_index(spark, sf_dir), requests
    )


def autocomplete_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent terms per include pattern on pages matching ``TERMS_PREFIX``."""
    index = create_scan_index(spark, sf_dir)
    return autocomplete.get_top_terms_on_matching_pages(
        index, TERMS_PREFIX, INCLUDE_PATTERNS
    )


def prefix_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all pages with a word or phrase starting with a saved search's prefix; each scores 1."""
    prefixes = saved_searches(spark, sf_dir).withColumn("text", col("prefix"))
    hits = autocomplete.find_pages_with_prefix(
        create_scan_index(spark, sf_dir), prefixes
    )
    return restore_search_id(hits).withColumn("score", lit(1.0))


def completion_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precompute the top 10 completions of every short prefix into an autocomplete lookup table."""
    table = f"{create_scratch_database(spark)}.completions"
    autocomplete.build_short_prefix_completions(
        create_scan_index(spark, sf_dir)
    ).write.saveAsTable(table)
    return spark.table(table)
