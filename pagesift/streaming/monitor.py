"""Monitor message volume and ingestion outcomes for the notification stream."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from pagesift.functions.values import utc_hour
from pagesift.operators.ingest import DEFAULT_OPTIONS, IngestOptions
from pagesift.operators.joins import SizedLookup
from pagesift.schemas import TIMESTAMP, LONG, TEXT, build_schema
from pagesift.scratch import materialize
from pagesift.sources.batch_table import BatchTable
from pagesift.sources.storage import Storage
from pagesift.streaming.batches import Progress, SideTable, for_each_batch
from pagesift.streaming.ingest import Delivery

ACCEPTED = "Accepted"
VOLUME_METRICS = "message_volume"

_VOLUME_SCHEMA = build_schema(
    n_received=LONG,
    n_empty=LONG,
    total_chars=LONG,
    max_chars=LONG,
    first_published=TIMESTAMP,
    last_published=TIMESTAMP,
    n_passed=LONG,
)
_VOLUME_TOTALS_SQL = """
    SELECT coalesce(sum(n_received), 0) AS n_received, coalesce(sum(n_passed), 0) AS n_passed,
           coalesce(sum(n_empty), 0) AS n_empty, coalesce(sum(total_chars), 0) AS total_chars,
           max(max_chars) AS max_chars,
           min(first_published) AS first_published, max(last_published) AS last_published
    FROM {table}
"""

_SEEN_MESSAGES_SCHEMA = build_schema(message_id=LONG, hour_start=TIMESTAMP)
_COUNTS_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    outcome=TEXT,
    n_deliveries=LONG,
    n_messages=LONG,
    n_records=LONG,
)
_COUNT_TOTALS_SQL = """
    SELECT hour_start, outcome, sum(n_deliveries) AS n_deliveries,
           sum(n_messages) AS n_messages, sum(n_records) AS n_records
    FROM {table}
    GROUP BY hour_start, outcome
"""

log = logging.getLogger(__name__)


def volume_metrics() -> list[Column]:
    """Return the aggregate expressions for message volume metrics."""
    return [
        count("*").alias("n_received"),
        count_if(col("payload") == "").alias("n_empty"),
        F.sum(length("payload")).alias("total_chars"),
        F.max(length("payload")).cast("long").alias("max_chars"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    ]


def observe_volume(messages: DataFrame) -> DataFrame:
    """Add volume metrics to the stream's progress reports under ``VOLUME_METRICS``."""
    return messages.observe(VOLUME_METRICS, *volume_metrics())


def relay_messages(
    messages: DataFrame, output_table: str, totals_view: str, progress: Progress
) -> StreamingQuery:
    """Copy every message to a table and maintain running totals in a single-row view."""
    spark = messages.sparkSession
    output = BatchTable(spark, output_table).ensure(messages.schema)
    metrics_table = BatchTable(spark, f"{totals_view}__batches").ensure(_VOLUME_SCHEMA)
    metrics_table.ensure_view(totals_view, _VOLUME_TOTALS_SQL)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        received = materialize(batch_df)
        output.add(batch, received)
        n_written = output.read([batch]).count()
        metrics = received.agg(
            *volume_metrics(), lit(n_written).cast("long").alias("n_passed")
        )
        metrics_table.add(batch, metrics)
        log.info("Passed on %d messages in batch %s", n_written, batch)

    return for_each_batch(observe_volume(messages), progress, process_batch)


def count_outcomes(
    messages: DataFrame,
    storage: Storage,
    objects: SideTable,
    counts_view: str,
    progress: Progress,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Maintain a view of ``hour_start, outcome, n_deliveries, n_messages, n_records``.

    Messages can be redelivered at any time, so deduplication uses a table of seen IDs to avoid
    unbounded streaming state. Each batch reads only the IDs from its earliest hour onward.
    """
    spark = messages.sparkSession
    seen_table = BatchTable(spark, f"{counts_view}__seen").ensure(_SEEN_MESSAGES_SCHEMA)
    counts_table = BatchTable(spark, f"{counts_view}__batches").ensure(_COUNTS_SCHEMA)
    counts_table.ensure_view(counts_view, _COUNT_TOTALS_SQL)

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        hour = utc_hour(col("published_at")).alias("hour_start")
        outcome = coalesce("error_message", lit(ACCEPTED)).alias("outcome")
        outcomes = Delivery(batch_df, storage, objects, options).outcomes()
        incoming = SizedLookup.store(
            outcomes.groupBy("message_id", hour, outcome, "n_records").count()
        )

        min_hour_micros = (
            incoming.frame.agg(unix_micros(F.min("hour_start"))).first()[0] or 0
        )
        is_recent = col("hour_start") >= timestamp_micros(lit(min_hour_micros))
        seen_ids = seen_table.read().filter(is_recent & (col("batch") != batch))
        duplicates = incoming.narrow(
            seen_ids.selectExpr("message_id", "true AS repeat"), "message_id"
        )
        flagged = incoming.frame.join(duplicates.hinted, "message_id", "left")
        is_new = col("repeat").isNull()
        counts_table.add(
            batch,
            flagged.groupBy("hour_start", "outcome").agg(
                F.sum("count").alias("n_deliveries"),
                count_if(is_new).alias("n_messages"),
                F.sum(when(is_new, col("n_records")).otherwise(0)).alias("n_records"),
            ),
        )
        seen_table.add(
            batch, flagged.filter(is_new).select(*_SEEN_MESSAGES_SCHEMA.fieldNames())
        )

    return for_each_batch(messages, progress, process_batch)
