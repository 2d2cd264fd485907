"""Corpus pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns. See the operators' docstrings for how nulls, empty texts and duplicate
rows are handled; empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from pagesift.llm.bpe import ByteBpe
from pagesift.llm.jobs import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, train_toxicity_model
from pagesift.llm.mixing import SamplingPlan, cyclic_weights
from pagesift.llm.pii import PiiDetector, made_up_examples
from pagesift.llm.simhash import SimHash
from pagesift.llm.tables import read_table
from pagesift.llm.texts import unused_column_name, sanitized_text
from pagesift.scratch import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept.
    """
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id. Texts with no words form one group."""
    return SimHash().drop_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type, and recompute ``n_chars`` for the texts that change."""
    redacted_col = unused_column_name(docs, "clean")
    redacted = PiiDetector.fit(made_up_examples(spark)).redact(docs, redacted_col)
    n_chars = when(col(redacted_col) != col("text"), length(redacted_col)).otherwise(
        col("n_chars")
    )
    return redacted.withColumns({"text": col(redacted_col), "n_chars": n_chars}).drop(
        redacted_col
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their id."""
    return SamplingPlan.plan(docs, cyclic_weights(*SOURCE_WEIGHTS)).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``.

    The ``round_trip`` column flags whether the tokens decode back to the text.
    """
    tokenizer = ByteBpe.load()
    decoded_col = unused_column_name(docs, "decoded")
    new_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trip": col(decoded_col) == sanitized_text().cast("binary"),
    }
    return (
        tokenizer.round_trip(docs, decoded_col)
        .withColumns(new_columns)
        .drop("text", decoded_col)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
