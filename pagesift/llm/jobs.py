"""Predefined jobs that run each operator on a full table in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pagesift.llm.bpe import ByteBpe
from pagesift.llm.cross_entropy import cross_entropy_difference
from pagesift.llm.mixing import SamplingPlan, cyclic_weights
from pagesift.llm.multiprobe import nearest_neighbours
from pagesift.llm.pii import PiiDetector, made_up_examples
from pagesift.llm.quality import QualityModel
from pagesift.llm.simhash import SimHash
from pagesift.llm.tables import read_table, read_training_labels
from pagesift.llm.threshold_search import quantize, top_inner_products
from pagesift.llm.toxicity import ToxicityModel
from pagesift.llm.training import in_fold
from pagesift.operators.partitioning import ensure_parallelism

SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
# (held-out fold, number of folds) for each classifier.
QUALITY_HELD_OUT = (2, 4)
TOXICITY_HELD_OUT = (0, 5)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID among its near-duplicates."""
    groups = SimHash().groups(_read_documents(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out flag."""
    held_out = in_fold(*QUALITY_HELD_OUT)
    labels = read_training_labels(spark, folder, "quality", held_out)
    model = QualityModel.fit(read_table(spark, folder, "documents"), labels)
    return _select_predictions(
        model.score(_read_documents(spark, folder)), held_out, QUALITY_THRESHOLD
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    tokenizer = ByteBpe.load()
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return tokenizer.round_trip(_read_documents(spark, folder)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""
    detections = PiiDetector.fit(made_up_examples(spark)).find(
        _read_documents(spark, folder)
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference, targeting those labelled high quality."""
    target_ids = read_table(spark, folder, "labels").filter("quality = 1")
    return cross_entropy_difference(_read_documents(spark, folder), target_ids)


def exact_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 10 neighbours by quantized inner product for every 100th vector."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 5 cosine neighbours of every 50th vector using LSH."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled from each document for a mix the same size as the corpus."""
    docs = read_table(spark, folder, "documents")
    return SamplingPlan.plan(docs, cyclic_weights(*SOURCE_WEIGHTS)).report()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction and held-out flag."""
    scored = train_toxicity_model(spark, folder).score(_read_documents(spark, folder))
    return _select_predictions(scored, in_fold(*TOXICITY_HELD_OUT), TOXICITY_THRESHOLD)


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labelled documents, excluding the held-out fold."""
    labels = read_training_labels(spark, folder, "toxic", in_fold(*TOXICITY_HELD_OUT))
    return ToxicityModel.fit(read_table(spark, folder, "documents"), labels)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
