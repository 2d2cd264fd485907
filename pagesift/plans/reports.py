"""Operational reports on the health and size of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators import audits, documents, estimates
from pagesift.plans import inputs
from pagesift.sources.tables import read_table


def assemble_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reassemble each scanned document from its pages and count the missing pages."""
    return documents.build_full_documents(read_table(spark, sf_dir, "indexed_pages"))


def assemble_document_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble document text in chunks of 256 page numbers, for documents too large for one row."""
    parts = documents.build_document_parts(read_table(spark, sf_dir, "indexed_pages"))
    return parts.select("uri", "part", "n_pages", "last_page", "text")


def language_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the indexed languages and their OCR confidence. All text is analyzed as English."""
    return documents.profile_languages(read_table(spark, sf_dir, "indexed_pages"))


def thumbnail_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find thumbnail URLs that collide across documents because the URL omits the folder."""
    return documents.find_thumbnail_collisions(
        read_table(spark, sf_dir, "indexed_pages")
    )


def rescan_damage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the stored pages that ingesting a rescan would blank out or leave stale."""
    pages = read_table(spark, sf_dir, "indexed_pages")
    return audits.audit_rescans(pages, inputs.validate_result_files(spark, sf_dir))


def reconcile_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find scanned objects that are not searchable and indexed documents with no source object."""
    objects = inputs.scan_objects(spark, sf_dir)
    pages = read_table(spark, sf_dir, "indexed_pages")
    return audits.reconcile(objects, pages, inputs.read_result_files(spark, sf_dir))


def unannounced_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find result files with no notification, which streaming ingestion would miss."""
    storage = inputs.get_result_storage(spark, sf_dir)
    objects = inputs.scan_objects(spark, sf_dir)
    messages = read_table(spark, sf_dir, "notifications")
    return audits.find_unannounced_files(storage, inputs.ALL_FILES, messages, objects)


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per field, to size an index before building it."""
    return estimates.estimate_vocabulary_sizes(inputs.read_text_pages(spark, sf_dir))


def approx_frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find phrases that occur on at least 0.5% of pages, for use as default completions."""
    return estimates.find_frequent_phrases(inputs.read_text_pages(spark, sf_dir))


def approx_hit_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many pages match each full-text request, without ranking them."""
    requests = inputs.requests_of(spark, sf_dir, "match")
    return estimates.estimate_hit_counts(
        inputs.create_scan_index(spark, sf_dir), requests
    )


def approx_page_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate page length quantiles per language to help detect OCR failures."""
    return estimates.estimate_page_length_quantiles(
        inputs.read_text_pages(spark, sf_dir)
    )
