"""Unigram and bigram language models for ranking spelling suggestions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    size,
    when,
)

from pagesift.index.base import Index
from pagesift.index.inversion import analyze_pages, count_terms, build_postings
from pagesift.index.settings import DEFAULT_SETTINGS, DID_YOU_MEAN, Settings
from pagesift.operators.joins import SizedLookup
from pagesift.schemas import LONG, TEXT, build_schema
from pagesift.scratch import materialize
from pagesift.session import run_concurrently

BACKOFF = 0.4

_UNIGRAM_SCHEMA = build_schema(term=TEXT, df=LONG, ttf=LONG)
_BIGRAM_SCHEMA = build_schema(previous=TEXT, word=TEXT, together=LONG)


class UnigramModel:
    """Unigram model with add-one smoothing, built from a ``vocabulary`` of ``term, df, ttf``."""

    def __init__(self, vocabulary: DataFrame, settings: Settings = DEFAULT_SETTINGS):
        self.vocabulary = vocabulary
        self.settings = settings
        self._smoothed_total = (
            vocabulary.agg(F.sum(col("ttf") + 1)).collect()[0][0] or 1
        )

    @staticmethod
    def of(index: Index) -> UnigramModel:
        """Build a model from the index's did-you-mean field."""
        return UnigramModel(
            materialize(index.term_stats(DID_YOU_MEAN).drop("field")), index.settings
        )

    def with_probability(self, transitions: SizedLookup) -> DataFrame:
        """Add the ``probability`` of each row's ``word`` after its ``previous`` word, if any."""
        joined_df = self._counts(transitions).join(transitions.frame, "word", "left")
        return joined_df.withColumn("probability", self._alone())

    def _counts(self, transitions: SizedLookup) -> SizedLookup:
        return transitions.narrow(
            self.vocabulary.select(col("term").alias("word"), "ttf"), "word"
        )

    def _alone(self) -> Column:
        return (coalesce("ttf", lit(0)) + 1) / self._smoothed_total


class BigramModel(UnigramModel):
    """Bigram model that backs off to unigram probabilities (Brants et al., 2007)."""

    def __init__(self, spark: SparkSession, folder: str):
        """Load a model saved by ``learn``."""
        super().__init__(spark.read.schema(_UNIGRAM_SCHEMA).parquet(f"{folder}/words"))
        self._pairs = spark.read.schema(_BIGRAM_SCHEMA).parquet(f"{folder}/pairs")

    @classmethod
    def learn(cls, pages: DataFrame, folder: str) -> BigramModel:
        """Count the unigrams and bigrams in page bodies and save the counts to a new folder."""
        analyzed_pages = materialize(analyze_pages(pages, [DID_YOU_MEAN], keep=()))
        unigram_counts = count_terms(build_postings(analyzed_pages)).drop("field")
        adjacent_words = arrays_zip("words", F.slice("words", 2, size("words")))
        bigrams = analyzed_pages.select(
            inline(adjacent_words).alias("previous", "word")
        )
        bigram_counts = (
            bigrams.dropna()
            .groupBy("previous", "word")
            .agg(count("*").alias("together"))
        )
        run_concurrently(
            pages.sparkSession,
            lambda: unigram_counts.write.parquet(f"{folder}/words"),
            lambda: bigram_counts.write.parquet(f"{folder}/pairs"),
        )
        return cls(pages.sparkSession, folder)

    def with_probability(self, transitions: SizedLookup) -> DataFrame:
        unigram_counts = self._counts(transitions)
        previous_counts = unigram_counts.derive(
            lambda df: df.toDF("previous", "previous_ttf")
        )
        joined_df = unigram_counts.join(transitions.frame, "word", "left")
        joined_df = previous_counts.join(joined_df, "previous", "left")
        join_keys = ["previous", "word"]
        joined_df = transitions.narrow(self._pairs, join_keys).join(
            joined_df, join_keys, "left"
        )
        backoff_prob = (
            when(col("previous").isNull(), 1.0).otherwise(BACKOFF) * self._alone()
        )
        bigram_prob = col("together") / col("previous_ttf")
        return joined_df.withColumn("probability", coalesce(bigram_prob, backoff_prob))
