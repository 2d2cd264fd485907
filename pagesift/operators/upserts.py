"""Partial upserts of page records: non-null fields overwrite, null or missing fields are preserved.

Every field has a version stamp, and merging keeps the latest value of each. The merge is therefore
order-independent and idempotent: writes may be late, duplicated, or come from concurrent jobs.
It is also a plain aggregation, so hot keys are partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    current_timestamp,
    expr,
    last,
    lit,
    max_by,
    sha2,
    size,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from pagesift.functions.addresses import page_id
from pagesift.operators.joins import SizedLookup
from pagesift.operators.partitioning import get_task_count
from pagesift.schemas import TIMESTAMP, LONG, PAGE_SCHEMA, TEXT, build_schema
from pagesift.scratch import materialize

# Maps each stamp column to the page columns it versions. The first four are always sent together.
_STAMPED_COLUMNS = {
    "body_stamp": ("body", "uri", "page", "created_date"),
    "language_stamp": ("language",),
    "user_id_stamp": ("user_id",),
    "filename_stamp": ("filename",),
    "title_stamp": ("title",),
    "tag_stamp": ("tag",),
    "mime_type_stamp": ("mime_type",),
}
_STAMP_SCHEMA = build_schema(
    version=TIMESTAMP, source=TEXT, position=LONG, written_at=TIMESTAMP
)
STAMPED_PAGE_SCHEMA = StructType(
    [
        *PAGE_SCHEMA.fields,
        *(StructField(name, _STAMP_SCHEMA) for name in _STAMPED_COLUMNS),
    ]
)

AUDITED_COLUMNS = ("body", "filename", "language", "tag", "title", "user_id")


def add_version_stamps(
    records: DataFrame,
    version: Column | None = None,
    source: Column | None = None,
    position: Column | None = None,
) -> DataFrame:
    """Add stamps that order records by ``version``, ``source``, ``position``, then write time.

    Unversioned records sort before all versioned ones. Page columns missing from ``records``
    are treated as null, so they do not overwrite existing values.
    """
    stamp_fields = [
        lit(None) if field is None else field for field in (version, source, position)
    ]
    stamped_df = records.withColumn(
        "_stamp", struct(*stamp_fields, current_timestamp()).cast(_STAMP_SCHEMA)
    )
    missing_columns = {
        c.name: lit(None).cast(c.dataType)
        for c in PAGE_SCHEMA
        if c.name not in records.columns
    }
    stamp_exprs = [
        f"IF({columns[0]} IS NULL, NULL, _stamp) AS {name}"
        for name, columns in _STAMPED_COLUMNS.items()
    ]
    return stamped_df.withColumns(missing_columns).selectExpr(
        *PAGE_SCHEMA.fieldNames(), *stamp_exprs
    )


def with_page_ids(updates: DataFrame) -> DataFrame:
    """Add an ``id`` column derived from ``uri`` and ``page``."""
    return updates.withColumn("id", page_id(col("uri"), col("page")))


def stamp_updates(updates: DataFrame) -> DataFrame:
    """Add page ids and version stamps that order updates by ``created_date``, then ``update_id``."""
    return add_version_stamps(
        with_page_ids(updates), col("created_date"), position=col("update_id")
    )


def merge_by_id(stamped_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Merge stamped records into one per id, keeping the latest value of each field.

    Stamps are retained so the result can be merged again. Extra ``aggregates`` are computed
    per id and appended as named columns.
    """
    latest_values = [
        expr(f"max_by({column}, {name}) AS {column}")
        for name, columns in _STAMPED_COLUMNS.items()
        for column in columns
    ]
    latest_stamps = [expr(f"max({name}) AS {name}") for name in _STAMPED_COLUMNS]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    merged_df = stamped_df.groupBy("id").agg(
        *latest_values, *latest_stamps, *extra_aggs
    )
    return merged_df.selectExpr(*STAMPED_PAGE_SCHEMA.fieldNames(), *aggregates)


def merge_duplicates(stamped_df: DataFrame, duplicate_ids: SizedLookup) -> DataFrame:
    """Merge records whose ``id`` is in ``duplicate_ids``, without shuffling the other records."""
    unique_df = duplicate_ids.sift(stamped_df, "id", passing=False)
    return unique_df.unionByName(merge_by_id(duplicate_ids.sift(stamped_df, "id")))


def is_determined_by(is_earlier: Column, column_name: str) -> Column:
    """Return an aggregate testing if the ``is_earlier`` rows alone give the merged body or title."""
    stamp = col(f"{column_name}_stamp")
    return max_by(column_name, stamp).eqNullSafe(
        max_by(column_name, when(is_earlier, stamp))
    )


def get_changed_columns(
    incoming: dict[str, Column], existing: dict[str, Column]
) -> Column:
    """Return the sorted names of the non-null ``incoming`` columns that differ from ``existing``."""
    changed_names = [
        when(
            incoming[name].isNotNull() & ~incoming[name].eqNullSafe(existing[name]),
            name,
        )
        for name in sorted(incoming)
    ]
    return array_compact(array(*changed_names))


def audit_updates(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the effect of each update on its page: ``update_id, id, outcome, changed``.

    Each update is compared with the merged state just before it. A single window per page would
    skew tasks on frequently updated pages, so the history is range-partitioned evenly, with the
    partition id in ``stretch``. In each partition, a page starts with a seed row holding the
    merged state of the stored page and all earlier partitions.
    """
    value_columns = [sha2("body", 256).alias("body"), *AUDITED_COLUMNS[1:]]
    sort_keys = ["created_date", "update_id"]
    distinct_updates = materialize(
        with_page_ids(updates).select("id", *sort_keys, *value_columns).distinct()
    )
    history = materialize(
        distinct_updates.repartitionByRange(
            get_task_count(updates.sparkSession), "id", *sort_keys
        ).withColumn("stretch", spark_partition_id())
    )

    def get_last_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), struct(*sort_keys))).alias(name)

    def get_previous_values(window: Window) -> dict[str, Column]:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: last(name, ignorenulls=True).over(preceding_rows)
            for name in AUDITED_COLUMNS
        }

    updated_ids = SizedLookup.measure(history.select("id"))
    stored_pages = pages.select("id", lit(-1).alias("stretch"), *value_columns)
    partition_summaries = (
        history.groupBy("id", "stretch")
        .agg(*map(get_last_non_null, AUDITED_COLUMNS))
        .unionByName(updated_ids.select_from(stored_pages, "id"))
    )
    seed_rows = partition_summaries.withColumns(
        get_previous_values(Window.partitionBy("id").orderBy("stretch"))
    )

    previous_values = get_previous_values(
        Window.partitionBy("id", "stretch").orderBy(*sort_keys)
    )
    changes = history.unionByName(seed_rows, allowMissingColumns=True).select(
        "update_id",
        "id",
        previous_values["body"].isNull().alias("is_new"),
        get_changed_columns(
            {name: col(name) for name in AUDITED_COLUMNS}, previous_values
        ).alias("changed"),
    )
    outcome = (
        when(col("is_new"), "created")
        .when(size("changed") == 0, "unchanged")
        .otherwise("updated")
    )
    return changes.filter(col("update_id").isNotNull()).select(
        "update_id", "id", outcome.alias("outcome"), "changed"
    )
