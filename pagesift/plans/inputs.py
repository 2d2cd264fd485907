"""Shared inputs for the built-in jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagesift.index.scan import ScanIndex
from pagesift.index.stored import StoredIndex
from pagesift.operators.ingest import IngestOptions, FileValidation
from pagesift.operators.partitioning import ensure_parallelism
from pagesift.scratch import create_scratch_database, new_scratch_path
from pagesift.sources.storage import TableStorage
from pagesift.sources.tables import read_table
from pagesift.streaming.batches import Progress

ALL_FILES = "**"
# A fixed clock makes the results deterministic.
FIXED_TIME = datetime(2024, 8, 1, tzinfo=UTC)
FIXED_CLOCK_OPTIONS = IngestOptions(clock=FIXED_TIME)
# Jobs that only report rejects can skip the index refresh.
NO_REFRESH_OPTIONS = IngestOptions(clock=FIXED_TIME, refresh=False)


def read_text_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the indexed pages, partitioned across the available cores for text processing."""
    return ensure_parallelism(read_table(spark, folder, "indexed_pages"), "id")


def create_scan_index(spark: SparkSession, folder: str) -> ScanIndex:
    return ScanIndex(read_text_pages(spark, folder))


def create_empty_index(spark: SparkSession) -> StoredIndex:
    return StoredIndex.create(spark, f"{create_scratch_database(spark)}.scans")


def create_unrefreshed_index(spark: SparkSession, folder: str) -> StoredIndex:
    """Create a stored index from ``indexed_pages`` without refreshing it."""
    index = create_empty_index(spark)
    index.load(read_table(spark, folder, "indexed_pages"))
    return index


def create_searchable_index(spark: SparkSession, folder: str) -> StoredIndex:
    """Create a stored index from ``indexed_pages`` and refresh it to make the pages searchable."""
    index = create_unrefreshed_index(spark, folder)
    index.refresh()
    return index


def get_rejects_table_name(index: StoredIndex) -> str:
    return f"{index.name}_rejects"


def get_result_storage(
    spark: SparkSession, folder: str, table: str = "ocr_files"
) -> TableStorage:
    return TableStorage(read_table(spark, folder, table))


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    return get_result_storage(spark, folder).read(ALL_FILES)


def scan_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scan_objects")


def validate_result_files(spark: SparkSession, folder: str) -> FileValidation:
    storage = get_result_storage(spark, folder)
    return FileValidation(
        storage.read(ALL_FILES),
        storage,
        scan_objects(spark, folder),
        FIXED_CLOCK_OPTIONS,
    )


def requests_of(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return read_table(spark, folder, "search_requests").filter(col("kind") == kind)


def saved_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved searches keyed by ``request_id``; ``restore_search_id`` reverses the rename."""
    return read_table(spark, folder, "saved_searches").withColumnRenamed(
        "search_id", "request_id"
    )


def restore_search_id(results: DataFrame) -> DataFrame:
    return results.withColumnRenamed("request_id", "search_id")


def until_caught_up(spark: SparkSession) -> Progress:
    """Return a ``Progress`` for a new stream that stops after processing the available input."""
    return Progress(new_scratch_path(spark, "progress"), until_caught_up=True)
