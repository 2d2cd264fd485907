"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
    toxic), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    """Read one column of ``labels`` as ``doc_id, label``, excluding held-out rows."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).cast("int").alias("label"))
