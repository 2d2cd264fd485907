"""Batch ingestion jobs for OCR result files, covering the full pipeline and individual stages."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_entries, sort_array, when

from pagesift.functions.addresses import extract_bucket, extract_object_name
from pagesift.index.stored import StoredIndex
from pagesift.operators import envelopes, json_documents, metadata
from pagesift.operators.ingest import IngestOptions, ingest_files, retry_rejected
from pagesift.operators.search import search
from pagesift.operators.upserts import with_page_ids
from pagesift.plans import inputs
from pagesift.schemas import UNREADABLE_FILE
from pagesift.sources.compression import detect_compression
from pagesift.sources.notifications import announced_paths, fetch_announced
from pagesift.sources.tables import read_table

FILE_PATTERNS = (
    "gs://ocr-a.example/**",
    "gs://ocr-a.example/2024-07-0?/*.json",
    "gs://ocr-b.example/**.json",
)
KEY_POINTERS = (
    "/inputConfig/gcsSource/uri",
    "/inputConfig/gcsSource",
    "/inputConfig/mimeType",
    "/responses/0/context/pageNumber",
)


def ingest_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all result files into an empty index and return one record per page."""
    index = inputs.create_empty_index(spark)
    _ingest(index, sf_dir)
    return index.pages()


def ingest_batch_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all result files and return the rejected ones with their payloads and errors."""
    rejects = _ingest(
        inputs.create_empty_index(spark), sf_dir, options=inputs.NO_REFRESH_OPTIONS
    )
    return rejects.drop("message_id", "version")


def ingest_compressed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest an archive that mixes plain, gzip, bzip2, deflate and zip files."""
    index = inputs.create_empty_index(spark)
    _ingest(index, sf_dir, "packed_files")
    return index.pages()


def ingest_into_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert new scans and rescans into a populated index without deleting any pages."""
    index = inputs.create_unrefreshed_index(spark, sf_dir)
    _ingest(index, sf_dir)
    return index.pages()


def ingest_then_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all result files, then return each saved search's top pages with thumbnails."""
    index = inputs.create_empty_index(spark)
    _ingest(index, sf_dir)
    results = search(index, inputs.saved_searches(spark, sf_dir), highlight=False)
    return inputs.restore_search_id(results).select(
        "search_id",
        "rank",
        "id",
        "uri",
        "page",
        "title",
        "score",
        "total_hits",
        "thumbnails",
    )


def retry_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest with a point-in-time object lookup, then retry the rejects against current objects."""
    index = inputs.create_empty_index(spark)
    as_of_options = replace(inputs.NO_REFRESH_OPTIONS, objects_as_of_file=True)
    rejects = _ingest(index, sf_dir, options=as_of_options)
    objects = inputs.scan_objects(spark, sf_dir)
    return retry_rejected(
        rejects, objects, index, f"{index.name}_remaining", inputs.FIXED_CLOCK_OPTIONS
    )


def match_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files matching each input glob, with size and modification time, to preview a run."""
    storage = inputs.get_result_storage(spark, sf_dir)
    matches = [storage.match(p).withColumn("pattern", lit(p)) for p in FILE_PATTERNS]
    return reduce(DataFrame.union, matches).select(
        "pattern", "path", "size_bytes", "modified_at"
    )


def read_compressed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full text of each archived file, or an error if it cannot be decompressed."""
    files = inputs.get_result_storage(spark, sf_dir, "packed_files").read(
        inputs.ALL_FILES
    )
    return files.select(
        "path",
        detect_compression(col("path")).alias("compression"),
        "payload",
        when(col("payload").isNull(), UNREADABLE_FILE).alias("error_message"),
    )


def parse_notifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the result file path from each storage notification."""
    parsed_df = announced_paths(read_table(spark, sf_dir, "notifications"))
    return parsed_df.select("message_id", "published_at", "path", "error_message")


def fetch_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each file referenced by a notification once, flagging those that do not exist."""
    messages = read_table(spark, sf_dir, "notifications")
    return fetch_announced(messages, inputs.get_result_storage(spark, sf_dir))


def validate_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each file's source key or its validation error (malformed JSON or a missing key)."""
    valid_df, invalid_df = envelopes.validate(inputs.read_result_files(spark, sf_dir))
    return valid_df.union(invalid_df).select("path", "source_key", "error_message")


def extract_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract values by JSON Pointer from each well-formed file, as keys for other layouts."""
    return json_documents.extract_keys(
        inputs.read_result_files(spark, sf_dir), KEY_POINTERS
    )


def lookup_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each valid file with the bucket, name and metadata entries of its scanned object."""
    source_keys = _read_valid_envelopes(spark, sf_dir).select("path", "source_key")
    entries = sort_array(map_entries("metadata"))
    return metadata.join_objects(
        source_keys, inputs.scan_objects(spark, sf_dir)
    ).select(
        "path",
        "source_key",
        extract_bucket(col("source_key")).alias("bucket"),
        extract_object_name(col("source_key")).alias("object_name"),
        "found",
        entries.cast("array<struct<name:string,value:string>>").alias("metadata"),
    )


def missing_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find scanned objects that are referenced by result files but missing from storage."""
    objects = inputs.scan_objects(spark, sf_dir)
    return metadata.find_missing_objects(_read_valid_envelopes(spark, sf_dir), objects)


def split_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each valid file into pages, with URI, page number, text and a stable id."""
    responses = envelopes.split_responses(_read_valid_envelopes(spark, sf_dir))
    return responses.select("path", "pos", "id", "uri", "page", "body")


def extract_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the languages the OCR service detected on each page, with confidence scores."""
    responses = envelopes.split_responses(_read_valid_envelopes(spark, sf_dir))
    return responses.select("path", "pos", "language")


def project_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each scanned object's free-form metadata into typed owner, filename, title and tags."""
    objects = inputs.scan_objects(spark, sf_dir)
    return objects.select("uri", *metadata.extract_metadata_fields(col("metadata")))


def build_page_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the full page record for each response in the accepted files, before merging."""
    return inputs.validate_result_files(spark, sf_dir).records().drop("modified_at")


def assign_page_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target page id of each distinct update."""
    updates = read_table(spark, sf_dir, "page_updates").select(
        "update_id", "uri", "page"
    )
    return with_page_ids(updates.distinct())


def _ingest(
    index: StoredIndex,
    folder: str,
    table: str = "ocr_files",
    options: IngestOptions = inputs.FIXED_CLOCK_OPTIONS,
) -> DataFrame:
    storage = inputs.get_result_storage(index.spark, folder, table)
    objects = inputs.scan_objects(index.spark, folder)
    rejects_table = inputs.get_rejects_table_name(index)
    return ingest_files(
        storage, inputs.ALL_FILES, objects, index, rejects_table, options
    )


def _read_valid_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    parsed_df = envelopes.parse_envelopes(inputs.read_result_files(spark, folder))
    return parsed_df.filter(col("error_message").isNull())
