"""Consistency checks across storage, notifications and the index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, lit, struct, when

from pagesift.operators.envelopes import parse_envelopes
from pagesift.operators.ingest import FileValidation
from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.scratch import materialize
from pagesift.sources.notifications import announced_paths
from pagesift.sources.storage import Storage


def audit_rescans(pages: DataFrame, incoming: FileValidation) -> DataFrame:
    """Find stored pages that ingesting ``incoming`` would blank out or leave stale.

    Returns ``id, uri, page, problem, stored_chars``. A page is "blanked" if its text would become
    empty, and "left behind" if it is past the last page of its document's rescan. Only text lengths
    are shuffled, not the text itself.
    """
    is_blank = (col("body") == "").alias("blank")
    version = struct("modified_at", "path", "pos", "uri", "page", is_blank)
    latest_records = incoming.records().groupBy("id").agg(F.max(version).alias("last"))
    rescans = materialize(
        latest_records.select("id", "last.uri", "last.page", "last.blank")
    )
    last_pages = SizedLookup.store(
        rescans.groupBy("uri").agg(F.max("page").alias("last_page"))
    )

    stored = pages.select(
        "id", "uri", "page", length("body").cast("long").alias("stored_chars")
    )
    joined = stored.join(
        SizedLookup.measure(rescans.select("id", "blank")).hinted, "id", "left"
    )
    problem = when(col("blank") & (col("stored_chars") > 0), "blanked").when(
        col("blank").isNull() & (col("page") > col("last_page")), "left behind"
    )
    return (
        last_pages.join(joined, "uri", "left")
        .select("id", "uri", "page", problem.alias("problem"), "stored_chars")
        .filter(col("problem").isNotNull())
    )


def reconcile(objects: DataFrame, pages: DataFrame, files: DataFrame) -> DataFrame:
    """Find documents in storage or the index, but not both: ``uri, status, n_pages, n_files``."""
    valid_files = parse_envelopes(files).filter(col("error_message").isNull())
    uris_by_source = (
        objects.select("uri", lit("object").alias("side"))
        .union(pages.select("uri", lit("page")))
        .union(valid_files.select("source_key", lit("file")))
    )
    counts = uris_by_source.groupBy("uri").agg(
        *(
            count_if(col("side") == s).alias(f"n_{s}s")
            for s in ("object", "page", "file")
        )
    )
    is_stored = col("n_objects") > 0
    is_indexed = col("n_pages") > 0
    status = (
        when(is_indexed, "object gone")
        .when(col("n_files") > 0, "awaiting ingest")
        .otherwise("awaiting ocr")
    )
    unmatched = counts.filter(is_stored != is_indexed)
    return unmatched.select("uri", status.alias("status"), "n_pages", "n_files")


def find_unannounced_files(
    storage: Storage, pattern: str, messages: DataFrame, objects: DataFrame
) -> DataFrame:
    """Find files with no notification and report their expected ingestion outcomes.

    Only those files are read. Returns ``path, modified_at, error_message, n_records``.
    """
    announced = announced_paths(messages).select("path").distinct()
    paths = shuffle_join(
        storage.match(pattern).select("path"), announced, "path", "left_anti"
    )
    return FileValidation(storage.fetch(materialize(paths)), storage, objects).outcomes(
        "modified_at"
    )
