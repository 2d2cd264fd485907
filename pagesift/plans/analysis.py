"""Jobs that show the output of each text analysis stage across all pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from pagesift.functions.markup import strip_markup
from pagesift.functions.stemming import stem_words
from pagesift.functions.unicode_words import word_type
from pagesift.index.inversion import phrase_positions, term_positions, word_positions
from pagesift.index.settings import Settings
from pagesift.plans.inputs import read_text_pages


def strip_html(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip markup and decode entities in each page body."""
    return read_text_pages(spark, sf_dir).select(
        "id", strip_markup(col("body")).alias("stripped")
    )


def tokenize_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize page bodies into did-you-mean terms: lowercased, unstemmed, including stop words."""
    return word_positions(read_text_pages(spark, sf_dir))


def segment_unicode_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize page bodies with ``unicode_words`` enabled and add each token's type."""
    words = word_positions(read_text_pages(spark, sf_dir), Settings(unicode_words=True))
    return words.withColumn("word_type", word_type(col("word")))


def remove_stopwords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return body and title search terms with stop words removed and stemming disabled."""
    return term_positions(read_text_pages(spark, sf_dir), Settings(stem=False))


def stem_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct word with its stem, showing which words search treats as equivalent."""
    word_counts = word_positions(read_text_pages(spark, sf_dir)).groupBy("word").count()
    stem = stem_words(array("word"))[0]
    return word_counts.select(
        "word", stem.alias("stem"), col("count").alias("occurrences")
    )


def analyze_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract body and title search terms: strip markup, lowercase, remove stop words and stem."""
    return term_positions(read_text_pages(spark, sf_dir))


def shingle_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the autocomplete terms of each page body: all shingles of one to five words."""
    return phrase_positions(read_text_pages(spark, sf_dir))
