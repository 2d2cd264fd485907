"""Predict a tag for a scanned document from the terms in its page bodies and titles.

Each term votes for the tags that are much more frequent in its documents than overall.
A term's tag proportions sum to one, so it votes for only a few tags, however many exist.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    lit,
    lower,
    md5,
    struct,
    trim,
    try_divide,
)

from pagesift.index.inversion import analyze_pages
from pagesift.index.settings import RANKED_FIELDS
from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.schemas import DOUBLE, LONG, TEXT, build_schema
from pagesift.scratch import materialize

# Minimum increase over a tag's prior probability for a term to vote for that tag.
MIN_GAIN = 0.1
# Pseudo-count that smooths each term towards the tag priors, limiting the weight of rare terms.
PRIOR_DOCUMENTS = 10

_VOTES_SCHEMA = build_schema(term=TEXT, tag=TEXT, weight=DOUBLE)
_TAGS_SCHEMA = build_schema(tag=TEXT, n_documents=LONG)

log = logging.getLogger(__name__)


def is_held_out(uri: Column) -> Column:
    """Flag a deterministic 3/16 of documents as held out from training for evaluation."""
    return md5(uri) < "3"


def document_terms(pages: DataFrame) -> DataFrame:
    """Return distinct ``uri, term`` pairs; a field with no terms yields a null term."""
    analyzed = analyze_pages(pages, RANKED_FIELDS, keep=["uri"])
    return analyzed.select("uri", explode_outer("words").alias("term")).distinct()


def document_tags(pages: DataFrame) -> DataFrame:
    """Return distinct ``uri, tag`` pairs with trimmed, lower-cased, non-empty tags."""
    tags = pages.select("uri", explode("tag").alias("tag"))
    return (
        tags.withColumn("tag", lower(trim("tag"))).filter(col("tag") != "").distinct()
    )


class TagModel:
    """A tag classifier loaded from a folder written by ``learn``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._votes = spark.read.schema(_VOTES_SCHEMA).parquet(f"{folder}/votes")
        self._tags = spark.read.schema(_TAGS_SCHEMA).parquet(f"{folder}/tags")

    @classmethod
    def learn(cls, terms: DataFrame, tags: DataFrame, folder: str) -> TagModel:
        """Train on ``document_terms`` and ``document_tags`` and save the model to a new folder.

        A document with multiple tags splits its weight equally among them.
        """
        tags.groupBy("tag").agg(count("*").alias("n_documents")).write.parquet(
            f"{folder}/tags"
        )
        # Decimal sums are order-independent, which keeps results deterministic.
        label_weight = (1 / count("*")).cast("decimal(10, 9)").alias("share")
        label_weights = SizedLookup.store(tags.groupBy("uri").agg(label_weight))
        labels = SizedLookup.store(label_weights.join(tags, "uri", "left"))
        weighted_count = F.sum("share").cast("double")
        prior = (weighted_count / max(label_weights.n_rows, 1)).alias("prior")
        priors = labels.derive(lambda df: df.groupBy("tag").agg(prior))

        tagged_terms = labels.join(terms.dropna(), "uri")
        term_tag_counts = SizedLookup.store(
            tagged_terms.groupBy("term", "tag").agg(F.sum("share").alias("share"))
        )
        term_totals = term_tag_counts.derive(
            lambda df: df.groupBy("term").agg(weighted_count.alias("n"))
        )
        gain = (col("share") - col("n") * col("prior")) / (col("n") + PRIOR_DOCUMENTS)
        votes = priors.join(
            term_totals.join(term_tag_counts.frame, "term", "left"), "tag", "left"
        )
        votes = votes.filter(gain >= MIN_GAIN).select(
            "term", "tag", (gain * gain).alias("weight")
        )
        votes.write.parquet(f"{folder}/votes")
        return cls(terms.sparkSession, folder)

    def predict(self, terms: DataFrame) -> DataFrame:
        """Return ``uri, predicted_tag`` for ``document_terms``.

        Documents with no votes fall back to the most frequent tag.
        """
        most_frequent = self._tags.orderBy(desc("n_documents"), "tag").first()
        # Integer sums are order-independent, which keeps tie-breaking deterministic.
        score = F.sum(floor(col("weight") * 1e9)).alias("points")
        votes = SizedLookup.measure(self._votes).join(terms, "term", "left")
        best_tags = _select_best_tag(
            votes.groupBy("uri", "tag").agg(score), coalesce("points", lit(0))
        )
        fallback = lit(most_frequent and most_frequent.tag)
        return best_tags.select("uri", coalesce("tag", fallback).alias("predicted_tag"))


def train_and_predict_tags(pages: DataFrame, folder: str) -> DataFrame:
    """Train a model and return ``uri, held_out, predicted_tag`` for all non-training documents.

    Accuracy, the fraction of held-out documents whose prediction matches one of their tags, is
    logged and saved alongside the model in ``<folder>/evaluation``.
    """
    terms = materialize(document_terms(pages))
    tags = materialize(document_tags(pages))
    held_out = is_held_out(col("uri"))
    model = TagModel.learn(terms, tags.filter(~held_out), folder)

    tagged = tags.select("uri", lit(True).alias("held_out")).distinct()
    all_predictions = shuffle_join(model.predict(terms), tagged, "uri", "left").fillna(
        False
    )
    predictions = materialize(all_predictions.filter(held_out | ~col("held_out")))

    ground_truth = tags.select(
        "uri", col("tag").alias("predicted_tag"), lit(1).alias("right")
    )
    held_out_results = shuffle_join(
        predictions.filter("held_out"), ground_truth, ["uri", "predicted_tag"], "left"
    )
    accuracy = try_divide(count("right"), count("*")).alias("accuracy")
    evaluation = held_out_results.agg(count("*").alias("n_held_out"), accuracy)
    evaluation.write.parquet(f"{folder}/evaluation")
    metrics = pages.sparkSession.read.parquet(f"{folder}/evaluation").first()
    log.info("Share of right tags on %d held-out documents: %s", *metrics)
    return predictions.select("uri", "held_out", "predicted_tag")


def _select_best_tag(df: DataFrame, score: Column) -> DataFrame:
    return df.groupBy("uri").agg(F.min(struct(-score, "tag"))["tag"].alias("tag"))
