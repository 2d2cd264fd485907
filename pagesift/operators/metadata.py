"""Uploader-supplied metadata for scanned objects: owner, file name, title and tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_element_at

from pagesift.functions.values import split_tags, whole_number
from pagesift.operators.joins import SizedLookup, shuffle_join


def extract_metadata_fields(metadata: Column) -> list[Column]:
    """Extract typed ``user_id, filename, title, tag`` from a string map; missing keys yield null."""

    def get_value(key: str) -> Column:
        return try_element_at(metadata, lit(key))

    return [
        whole_number(get_value("user_id")).alias("user_id"),
        get_value("filename").alias("filename"),
        get_value("title").alias("title"),
        split_tags(get_value("tags")).alias("tag"),
    ]


def join_objects(envelopes: DataFrame, objects: DataFrame) -> DataFrame:
    """Left join envelopes to objects on ``source_key`` and flag matched rows with ``found``.

    Objects are first filtered to the referenced join keys, so a small batch of files can use a
    broadcast join regardless of the size of the objects table. If that table is sorted by ``uri``,
    data skipping avoids reading most of it.
    """
    files = SizedLookup.store(envelopes)
    keyed_objects = objects.withColumnRenamed("uri", "source_key").withColumn(
        "found", lit(True)
    )
    referenced_objects = SizedLookup.store(files.seeker("source_key")(keyed_objects))
    return referenced_objects.join(files.frame, "source_key", "left").fillna(
        {"found": False}
    )


def find_missing_objects(envelopes: DataFrame, objects: DataFrame) -> DataFrame:
    """Return keys with no matching object: ``source_key, n_files, first_path, last_modified``."""
    referenced_keys = envelopes.groupBy("source_key").agg(
        count("*").alias("n_files"),
        F.min("path").alias("first_path"),
        F.max("modified_at").alias("last_modified"),
    )
    existing_keys = objects.select(col("uri").alias("source_key"))
    return shuffle_join(referenced_keys, existing_keys, "source_key", "left_anti")
