"""Read the Parquet tables in a data directory with their declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from pagesift import schemas

SCHEMAS = {
    "ocr_files": schemas.TEXT_FILE_SCHEMA,
    "packed_files": schemas.COMPRESSED_FILE_SCHEMA,
    "scan_objects": schemas.SCAN_OBJECT_SCHEMA,
    "notifications": schemas.NOTIFICATION_SCHEMA,
    "indexed_pages": schemas.PAGE_SCHEMA,
    "page_updates": schemas.PAGE_UPDATE_SCHEMA,
    "search_requests": schemas.SEARCH_REQUEST_SCHEMA,
    "saved_searches": schemas.SAVED_SEARCH_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up newly added files."""
    # The streaming file source accepts a single file only when it is matched by a glob.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", data_dir)
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{escaped_dir}/{{{name}.parquet}}"
    )
