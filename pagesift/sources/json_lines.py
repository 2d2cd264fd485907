"""Read and write page records as JSON Lines, the bulk load format for search servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, json_object_keys, sort_array

_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_pages(pages: DataFrame, export_dir: str) -> None:
    """Write one UTF-8 JSON line per page to a new directory, omitting null fields."""
    pages.write.options(**_JSON_OPTIONS).json(export_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read each exported line as ``doc``, with its ``id`` and sorted JSON keys (``members``)."""
    return spark.read.text(export_dir).select(
        get_json_object("value", "$.id").alias("id"),
        sort_array(json_object_keys("value")).alias("members"),
        col("value").alias("doc"),
    )
