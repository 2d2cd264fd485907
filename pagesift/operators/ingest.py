"""Ingest OCR result files into an index as page records, quarantining invalid files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    size,
    struct,
    when,
)

from pagesift.functions.json_values import parse_pointer
from pagesift.index.stored import StoredIndex
from pagesift.operators.envelopes import (
    SOURCE_POINTER,
    parse_envelopes,
    split_responses,
)
from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.operators.metadata import join_objects, extract_metadata_fields
from pagesift.operators.upserts import get_changed_columns, add_version_stamps
from pagesift.schemas import (
    INVALID_JSON,
    METADATA_COLUMNS,
    METADATA_NOT_FOUND,
    MISSING_KEY,
    PAGE_COLUMNS,
    REJECT_SCHEMA,
    UNREADABLE_FILE,
)
from pagesift.scratch import materialize, stage
from pagesift.session import run_concurrently
from pagesift.sources.batch_table import BatchTable, new_batch_name
from pagesift.sources.storage import Storage, TableStorage

# Rejects with these errors include the payload, so they can be retried without the source file.
_RETRYABLE_ERRORS = (INVALID_JSON, MISSING_KEY, METADATA_NOT_FOUND)

_stage_text = partial(stage, compression="zstd")


@dataclass(frozen=True)
class IngestOptions:
    """Options shared by batch and streaming ingestion.

    * ``key_pointer``: JSON pointer to the source object's key in a result file.
    * ``clock``: the ``created_date`` of the records; defaults to the time of the run.
    * ``refresh``: whether to update the postings too. Disable to bulk load and refresh once.
    * ``objects_as_of_file``: match each file only to objects that existed as of its timestamp.
    * ``expand_names``: treat the name in a notification as a pattern and ingest all matches.
    """

    key_pointer: str = SOURCE_POINTER
    clock: datetime | None = None
    refresh: bool = True
    objects_as_of_file: bool = False
    expand_names: bool = False

    def __post_init__(self) -> None:
        parse_pointer(self.key_pointer)

    def now(self) -> Column:
        return current_timestamp() if self.clock is None else lit(self.clock)


DEFAULT_OPTIONS = IngestOptions()


class FileValidation:
    """Parse each file (``path, modified_at, payload``) once and accept or reject it.

    For well-formed files, ``store`` persists the parsed pages but not the payload. The few with no
    matching object are re-read from ``storage`` to build their rejects. ``versions`` optionally
    overrides ``modified_at`` for every ``path`` and is joined after the payloads are dropped.
    """

    def __init__(
        self,
        files: DataFrame,
        storage: Storage,
        objects: DataFrame,
        options: IngestOptions = DEFAULT_OPTIONS,
        store: Callable[[DataFrame], DataFrame] = _stage_text,
        versions: SizedLookup | None = None,
    ):
        self._storage, self._options = storage, options
        error = coalesce(
            when(col("payload").isNull(), UNREADABLE_FILE), "error_message"
        )
        staged_columns = {
            "error_message": error,
            "payload": when(error.isNotNull(), col("payload")),
            "n_records": size("responses").cast("long"),
        }
        self._envelopes = store(
            parse_envelopes(files, options.key_pointer).withColumns(staged_columns)
        )

        file_info = self._envelopes.drop("payload", "responses")
        if versions is not None:
            file_info = file_info.drop("modified_at").join(versions.hinted, "path")
        object_metadata = objects.select(
            "*", *extract_metadata_fields(col("metadata"))
        ).drop("metadata")
        has_object = col("found")
        if options.objects_as_of_file:
            has_object &= col("created_at") <= col("modified_at")
        error = coalesce("error_message", when(~has_object, METADATA_NOT_FOUND))
        validated = join_objects(file_info, object_metadata).withColumn(
            "error_message", error
        )
        n_accepted_records = expr("IF(error_message IS NULL, n_records, 0)")
        self._verdicts = SizedLookup.store(
            validated.withColumn("n_records", n_accepted_records)
        )
        self.n_files = self._verdicts.n_rows

    def outcomes(self, *file_columns: str) -> DataFrame:
        """Return ``path``, the given columns, ``error_message`` and ``n_records`` for each file."""
        return self._verdicts.frame.select(
            "path", *file_columns, "error_message", "n_records"
        )

    def rejects(self) -> DataFrame:
        """Return one row per rejected file, with its original payload."""
        rejected = self._verdicts.frame.filter("error_message IS NOT NULL")
        unmatched = rejected.filter(col("error_message") == METADATA_NOT_FOUND).select(
            "path"
        )
        malformed = self._envelopes.filter("error_message IS NOT NULL").select(
            "path", "payload"
        )
        payloads = malformed.union(
            self._storage.fetch(unmatched).select("path", "payload")
        )
        return shuffle_join(rejected, payloads, "path", "left").select(
            lit(None).cast("long").alias("message_id"),
            "path",
            col("modified_at").alias("version"),
            col("payload").alias("json_payload"),
            "error_message",
            "error_detail",
        )

    def records(self) -> DataFrame:
        """Return ``path, modified_at, pos`` and the page record per response in accepted files."""
        validated = self._envelopes.select("path", "responses").join(
            self._verdicts.hinted, "path"
        )
        responses = split_responses(validated.filter(col("error_message").isNull()))
        return responses.withColumns(
            {"created_date": self._options.now(), "mime_type": lit(None).cast("string")}
        ).select("path", "modified_at", "pos", *PAGE_COLUMNS)

    def stamped_records(self) -> DataFrame:
        """Return the records for upsert, versioned by file modification time, path and position."""
        return add_version_stamps(
            self.records(), col("modified_at"), col("path"), col("pos")
        )

    def repeated_ids(self) -> SizedLookup:
        """Find duplicate record ``id`` values without shuffling the page text."""
        accepted = self._verdicts.derive(
            lambda df: df.filter("error_message IS NULL").select("path")
        )
        pages = split_responses(self._envelopes.select("path", "responses")).select(
            "path", "id"
        )
        counts = pages.join(accepted.hinted, "path").groupBy("id").count()
        return SizedLookup.store(counts.filter("count > 1").select("id"))


def ingest_files(
    storage: Storage,
    pattern: str,
    objects: DataFrame,
    index: StoredIndex,
    rejects_table: str,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Ingest all files matching ``pattern`` and return this run's rejects on completion.

    ``objects`` lists the source objects, each with a unique ``uri`` and a ``metadata`` map. Raises
    ``FileNotFoundError`` if no file matches. Invalid files never fail the run.
    """
    validation = FileValidation(storage.read(pattern), storage, objects, options)
    if validation.n_files == 0:
        raise FileNotFoundError(f"No file fits {pattern!r}")
    batch_name = new_batch_name()
    return write_batch(
        batch_name, validation, validation.rejects(), index, rejects_table, options
    )


def retry_rejected(
    rejects: DataFrame,
    objects: DataFrame,
    index: StoredIndex,
    rejects_table: str,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Reprocess the stored payloads of rejected files and write the remaining rejects.

    Only the latest retryable reject for each path is retried. Returns one row per retried path:
    ``path, first_error, retry_error, n_records``.
    """
    is_retryable = col("error_message").isin(*_RETRYABLE_ERRORS)
    attempt = struct(
        col("version").alias("modified_at"),
        col("error_message").alias("first_error"),
        col("json_payload").alias("payload"),
    )
    latest_rejects = (
        rejects.filter(is_retryable)
        .groupBy("path")
        .agg(F.max(attempt).alias("attempt"))
    )
    files = latest_rejects.select("path", "attempt.*")
    validation = FileValidation(files, TableStorage(files), objects, options)
    remaining = validation.rejects().union(
        rejects.filter(~is_retryable).select(*REJECT_SCHEMA.fieldNames())
    )
    write_batch(new_batch_name(), validation, remaining, index, rejects_table, options)
    return validation.outcomes("first_error").select(
        "path", "first_error", col("error_message").alias("retry_error"), "n_records"
    )


def write_batch(
    batch_name: str,
    validation: FileValidation,
    rejects: DataFrame,
    index: StoredIndex,
    rejects_table: str,
    options: IngestOptions,
) -> DataFrame:
    """Write a batch's pages and rejects idempotently and return the stored rejects."""
    rejects_sink = BatchTable(index.spark, rejects_table).ensure(REJECT_SCHEMA)
    run_concurrently(
        index.spark,
        lambda: index.upsert(
            validation.stamped_records(), batch_name, validation.repeated_ids()
        ),
        lambda: rejects_sink.add(batch_name, rejects),
    )
    if options.refresh:
        index.refresh()
    return rejects_sink.read([batch_name]).drop("batch")


def sync_metadata(
    objects: DataFrame, index: StoredIndex, options: IngestOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Propagate object metadata updates to their pages, leaving text and languages unchanged.

    Returns the changed pages: ``id``, the four current metadata fields, and ``changed``.
    """
    updates = SizedLookup.measure(
        objects.select(
            "uri", struct(*extract_metadata_fields(col("metadata"))).alias("edit")
        )
    )
    incoming = {name: col("edit")[name] for name in METADATA_COLUMNS}
    existing = {name: col(name) for name in METADATA_COLUMNS}
    joined = updates.join(index.pages().select("id", "uri", *METADATA_COLUMNS), "uri")
    compared = joined.withColumn("changed", get_changed_columns(incoming, existing))
    changes = materialize(compared.filter(size("changed") > 0))
    # Only the supplied fields get a new version stamp, so a late update can still fill in the rest.
    index.upsert(add_version_stamps(changes.select("id", "edit.*"), options.now()))
    if options.refresh:
        index.refresh()
    merged_columns = (
        coalesce(incoming[name], existing[name]).alias(name)
        for name in METADATA_COLUMNS
    )
    return changes.select("id", *merged_columns, "changed")
