"""A named index, stored as five regular catalog tables with immutable partitions.

==================== ==========================================================================
``<name>__writes``   version-stamped page records, one numbered partition per write
``<name>__pages``    per segment, the merged records of the pages affected by its writes
``<name>__postings`` per segment, the postings of the changed texts, in runs sorted by term
``<name>__terms``    per segment, the deltas of each term's page and occurrence counts
``<name>__fields``   per segment, the deltas of each field's totals
==================== ==========================================================================

A refresh adds one segment for a range of writes. Its contents depend only on those writes, so
refreshes need no lock and cannot undo each other: readers pick the segments covering the most
writes. The cost of a write is proportional to its size, and a search reads only a few segments
regardless of the number of writes.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import replace
from functools import partial, reduce
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, StructType

from pagesift.index.base import TermLookupResult, Index, find_continuations
from pagesift.index.page_terms import shard_with_packed_terms
from pagesift.index.revision import Revision, sum_by_keys
from pagesift.index.segments import (
    Segment,
    get_covering_segments,
    count_segments_to_keep,
)
from pagesift.index.settings import (
    AUTOCOMPLETE,
    BODY,
    DEFAULT_SETTINGS,
    DID_YOU_MEAN,
    MAPPING,
    TITLE,
    FieldMapping,
    Settings,
)
from pagesift.index.term_totals import compute_term_bounds, sum_by_term
from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.operators.partitioning import range_partition_and_sort
from pagesift.operators.upserts import (
    STAMPED_PAGE_SCHEMA,
    is_determined_by,
    merge_by_id,
    merge_duplicates,
    add_version_stamps,
)
from pagesift.schemas import LONG, PAGE_COLUMNS, TEXT, build_schema
from pagesift.session import run_concurrently
from pagesift.sources.batch_table import (
    SORTED_TEXT_WRITE_OPTIONS,
    BatchTable,
    new_batch_name,
)

# Flag column per text field: true if the text is unchanged and earlier segments hold its postings.
_UNCHANGED_FLAG_COLUMNS = {BODY: "same_body", TITLE: "same_title"}
_PAGE = StructType(
    [
        *STAMPED_PAGE_SCHEMA,
        *build_schema(**dict.fromkeys(_UNCHANGED_FLAG_COLUMNS.values(), BooleanType())),
    ]
)
_POSTINGS_SCHEMA = build_schema(
    field=TEXT, term=TEXT, id=TEXT, tf=LONG, dl=LONG, head=TEXT
)
_TERMS_SCHEMA = build_schema(field=TEXT, term=TEXT, df=LONG, ttf=LONG, head=TEXT)
_FIELDS_SCHEMA = build_schema(
    field=TEXT, n_docs=LONG, n_tokens=LONG, n_terms=LONG, n_postings=LONG
)
_TABLES = ("pages", "writes", "postings", "terms", "fields")
# SQL expression for the number of the last write in a row's segment.
_LAST_WRITE_SQL = "int(substring_index(batch, '-', 1))"

_OWNER_PROPERTY = "index"
_SETTINGS_PROPERTY = "settings"
_MAPPING_PROPERTY = "mapping"


class IndexExistsError(Exception):
    """Raised when the index name is already in use."""


class IndexNotFoundError(Exception):
    """Raised when no index exists with the given name."""


class StoredIndex(Index):
    """A handle to an existing index, identified by ``name`` or ``database.name``.

    Multiple jobs may write and refresh concurrently. Searches see a snapshot of the refreshes that
    had completed when the handle was opened or last refreshed. Refreshes from threads sharing a
    handle are serialized, so each indexes only the writes that are still pending.
    """

    def __init__(self, spark: SparkSession, name: str):
        if not self.exists(spark, name):
            raise IndexNotFoundError(name)
        self.spark = spark
        self.name = name
        self._refreshing = RLock()
        self._pages, self._writes, self._postings, self._terms, self._fields = (
            _get_index_tables(spark, name)
        )
        self._pages.ensure_columns(_PAGE)
        properties = self._pages.properties()
        self.settings = Settings.from_json(properties[_SETTINGS_PROPERTY])
        self.mapping = [
            FieldMapping(*field) for field in json.loads(properties[_MAPPING_PROPERTY])
        ]
        self._open_newest()

    @staticmethod
    def exists(spark: SparkSession, name: str) -> bool:
        return _is_index_table(_get_index_tables(spark, name)[0])

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, settings: Settings = DEFAULT_SETTINGS
    ) -> StoredIndex:
        """Create an empty index. An existing index is never overwritten."""
        pages, writes, postings, terms, fields = tables = _get_index_tables(spark, name)
        if any(table.exists() for table in tables):
            raise IndexExistsError(name)
        owner_properties = {_OWNER_PROPERTY: name}
        writes.ensure(STAMPED_PAGE_SCHEMA, owner_properties)
        postings.ensure(_POSTINGS_SCHEMA, owner_properties, split_by="field")
        terms.ensure(_TERMS_SCHEMA, owner_properties, split_by="field")
        fields.ensure(_FIELDS_SCHEMA, owner_properties)
        metadata = {
            _SETTINGS_PROPERTY: settings.to_json(),
            _MAPPING_PROPERTY: json.dumps(MAPPING),
        }
        pages.ensure(_PAGE, owner_properties | metadata)
        return cls(spark, name)

    @staticmethod
    def drop(spark: SparkSession, name: str) -> None:
        """Drop the index and its settings. Only tables made by ``create`` are dropped."""
        tables = list(filter(_is_index_table, _get_index_tables(spark, name)))
        if not tables:
            raise IndexNotFoundError(name)
        for table in tables:
            table.drop()

    def load(self, pages: DataFrame) -> None:
        """Bulk-load records with unique ids, without a shuffle. Upserts always take precedence."""
        self._writes.append(add_version_stamps(pages), new_batch_name())

    def upsert(
        self,
        records: DataFrame,
        batch: str | None = None,
        duplicate_ids: SizedLookup | None = None,
    ) -> None:
        """Upsert version-stamped page records (see ``upserts.add_version_stamps``).

        A named batch is written only once. If given, ``duplicate_ids`` must list every ``id`` with
        multiple records. The input is then read twice, but only the duplicates are shuffled.
        """
        merged_df = (
            merge_by_id(records)
            if duplicate_ids is None
            else merge_duplicates(records, duplicate_ids)
        )
        self._writes.append(merged_df, batch or new_batch_name())

    def refresh(self) -> None:
        """Make all written pages searchable, merging small earlier segments into the new one."""
        with self._refreshing:
            self._open_newest()
            last_write = self._writes.n_appended()
            if last_write > self._n_indexed:
                self._add_segment(self._worth_keeping(last_write), last_write)

    def compact(self) -> None:
        """Compact all writes into one segment. Other jobs may write and search concurrently."""
        with self._refreshing:
            self._open_newest()
            last_write = self._writes.n_appended()
            if last_write and self._segments != [Segment(0, last_write)]:
                self._add_segment([], last_write)

    def copy_to(self, name: str, settings: Settings | None = None) -> StoredIndex:
        """Create a compacted, refreshed copy of this index, optionally with different settings."""
        target = StoredIndex.create(self.spark, name, settings or self.settings)
        target._writes.append(self._stamped_pages(), new_batch_name())
        target.refresh()
        return target

    def pages(self) -> DataFrame:
        """Return the current record for each page id, including pages not yet searchable."""
        return self._stamped_pages().select(*PAGE_COLUMNS)

    def searchable_pages(self, ids: SizedLookup | None = None) -> DataFrame:
        pages = _read(self._pages, self._segments)
        filtered_pages = ids.seeker("id")(pages) if ids else pages
        return self._current(filtered_pages, "latest_record").select(*PAGE_COLUMNS)

    def postings(self, *fields: str) -> DataFrame:
        current_postings = self._current_postings(
            self._refreshed(self._postings, *fields)
        )
        return current_postings.select("field", "term", "id", "tf", "dl")

    def term_stats(self, *fields: str) -> DataFrame:
        return self._summed(self._refreshed(self._terms, *fields))

    def excerpt(self, terms: SizedLookup, *fields: str) -> TermLookupResult:
        postings, term_deltas, field_deltas = (
            self._refreshed(table, *fields)
            for table in (self._postings, self._terms, self._fields)
        )
        filter_by_term = terms.seeker("term")
        return TermLookupResult(
            self._current_postings(filter_by_term(postings)),
            self._summed(filter_by_term(term_deltas)).drop("ttf"),
            sum_by_keys(field_deltas.select("field", "n_docs", "n_tokens"), "field"),
        )

    def word_pages(self) -> DataFrame:
        return self._current_postings(self._single_words(self._postings)).select(
            "term", "id"
        )

    def word_counts(self) -> DataFrame:
        return self._summed(self._single_words(self._terms)).selectExpr(
            "term", "df AS doc_count"
        )

    def continuations(self, leads: SizedLookup, max_more_words: int) -> DataFrame:
        phrases = find_continuations(
            self._phrases(self._postings, leads), leads, max_more_words
        )
        return self._current(phrases, "latest_body")

    def continuation_counts(self, leads: SizedLookup, max_more_words: int) -> DataFrame:
        counts = self._summed(self._phrases(self._terms, leads))
        return find_continuations(counts, leads, max_more_words).withColumnRenamed(
            "df", "doc_count"
        )

    def sharded_by_page(self, term_pages: DataFrame) -> DataFrame:
        return shard_with_packed_terms(term_pages)

    def growth_steps(self) -> tuple[int, ...]:
        """Extend in a single step: phrase counts are precomputed, so one scan finds all lengths."""
        max_more_words = self.settings.max_phrase_words - 1
        return (max_more_words,) if max_more_words else ()

    def field_stats(self) -> DataFrame:
        """Return ``field, n_docs, n_tokens, n_terms, n_postings, avgdl`` for each indexed field."""
        fields = self.settings.fields
        deltas = self._refreshed(self._fields, *fields).drop("batch")
        if len(self._segments) > 1:
            # Unlike the other statistics, distinct term counts are not additive across segments.
            terms = self.term_stats(*fields).selectExpr("field", "1L AS n_terms")
            deltas = deltas.drop("n_terms").unionByName(terms, allowMissingColumns=True)
        fields_df = self.spark.range(1).select(
            explode(lit(list(fields))).alias("field")
        )
        totals = sum_by_keys(
            deltas.unionByName(fields_df, allowMissingColumns=True), "field"
        ).fillna(0)
        return totals.select(
            *_FIELDS_SCHEMA.names, try_divide("n_tokens", "n_docs").alias("avgdl")
        )

    def terms_moved_since(self, baseline: StoredIndex) -> DataFrame:
        """Find the terms whose counts changed since ``baseline``, an earlier handle to this index.

        Returns ``field, term, df_before, df_after, ttf_before, ttf_after``.
        """
        join_keys = ("field", "term")
        old_segments = set(baseline._segments)
        new_segments = set(self._segments)
        diff_terms = _read(self._terms, old_segments ^ new_segments)
        shared_terms = SizedLookup.measure(diff_terms.select(*join_keys)).sift(
            _read(self._terms, old_segments & new_segments), join_keys
        )
        count_columns = [
            when(col("batch").isin(_sorted_segment_names(segments)), col(name))
            .otherwise(0)
            .alias(name + suffix)
            for name in ("df", "ttf")
            for suffix, segments in (
                ("_before", old_segments),
                ("_after", new_segments),
            )
        ]

        def compare_field(field: str) -> DataFrame:
            in_field = col("field") == field
            deltas = (
                diff_terms.unionByName(shared_terms)
                .filter(in_field)
                .select("term", *count_columns)
            )
            bounds = compute_term_bounds(
                _read(self._terms, old_segments | new_segments).filter(in_field)
            )
            return sum_by_term(deltas, bounds).select(lit(field).alias("field"), "*")

        tasks = (partial(compare_field, field) for field in self.settings.fields)
        comparison_df = reduce(DataFrame.union, run_concurrently(self.spark, *tasks))
        return comparison_df.filter("df_before != df_after OR ttf_before != ttf_after")

    def describe(self) -> DataFrame:
        """Return the mapping, with the current number of pages in which each field is non-null."""
        sources = {field: field.copied_from or field.field for field in self.mapping}
        counts = self.pages().agg(
            *(count(name).alias(name) for name in set(sources.values()))
        )
        rows = [
            struct(
                *(
                    lit(value).cast("string").alias(key)
                    for key, value in field._asdict().items()
                ),
                col(source).alias("n_pages"),
            )
            for field, source in sources.items()
        ]
        return counts.select(inline(array(*rows)))

    def _open_newest(self) -> None:
        self._use(get_covering_segments(self._fields))

    def _use(self, segments: list[Segment]) -> None:
        self._segments = segments
        self._n_indexed = segments[-1].last if segments else 0
        self._rewritten: SizedLookup | None = None

    def _records(
        self, segments: list[Segment], last_write: int
    ) -> tuple[DataFrame, int]:
        """Return the pages in ``segments`` plus the pending writes, and their total batch count."""
        pending_writes = self._writes.read_appended(self._n_indexed, last_write)
        n_batches = len(segments) + last_write - self._n_indexed
        return (
            _read(self._pages, segments)
            .drop(*_UNCHANGED_FLAG_COLUMNS.values())
            .union(pending_writes),
            n_batches,
        )

    def _stamped_pages(self) -> DataFrame:
        """Return one version-stamped record per id, with minimal shuffling of the largest batch."""
        records, n_batches = self._records(self._segments, self._writes.n_appended())
        if n_batches <= 1:
            return records.drop("batch")
        largest = records.groupBy("batch").count().orderBy(desc("count")).first()
        in_largest_batch = col("batch") == (largest.batch if largest else "")
        ids_to_merge = SizedLookup.measure(
            records.filter(~in_largest_batch).select("id")
        )
        unmatched_df = ids_to_merge.sift(
            records.filter(in_largest_batch), "id", passing=False
        )
        return unmatched_df.drop("batch").unionByName(
            merge_by_id(ids_to_merge.sift(records, "id"))
        )

    def _worth_keeping(self, last_write: int) -> list[Segment]:
        if not self._segments:
            return []
        names = _sorted_segment_names(self._segments)
        records, _ = self._records(self._segments, last_write)
        segment = when(col("batch").isin(names), col("batch"))
        sizes = dict(records.groupBy(segment).count().collect())
        return self._segments[
            : count_segments_to_keep(
                [sizes.get(n, 0) for n in names], sizes.get(None, 0)
            )
        ]

    def _add_segment(self, retained_segments: list[Segment], last_write: int) -> None:
        """Index writes after ``retained_segments``. Writing field totals commits the segment."""
        segment = Segment(
            retained_segments[-1].last if retained_segments else 0, last_write
        )
        name, fields = segment.name, self.settings.fields
        pages, existing_records = self._changed_pages(retained_segments, last_write)
        self._pages.add(name, pages)

        revision = self._revision(self._pages.read([name]), existing_records)
        postings = {field: revision.postings(field) for field in fields}
        self._postings.add_parts(name, "field", postings, _file_options)
        new_postings = self._postings.read([name])
        tasks = (
            partial(revision.term_changes, new_postings, field) for field in fields
        )
        term_deltas = dict(zip(fields, run_concurrently(self.spark, *tasks)))
        self._terms.add_parts(name, "field", term_deltas, _file_options)
        self._fields.add(name, revision.field_changes(self._terms.read([name])))
        self._use([*retained_segments, segment])

    def _changed_pages(
        self, retained_segments: list[Segment], last_write: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the pages written after ``retained_segments``, and their existing records.

        The existing records come from the retained segments and may include other pages too.
        A single range shuffle on id is used both to merge the pages and to cluster them.
        """
        updates, n_batches = self._records(
            self._segments[len(retained_segments) :], last_write
        )
        if not retained_segments:
            pages = range_partition_and_sort(updates.drop("batch"), "id")
            return (
                merge_by_id(pages).sortWithinPartitions("id")
                if n_batches > 1
                else pages
            ), None
        filter_by_id = SizedLookup.measure(updates.select("id")).seeker("id")
        existing_records = filter_by_id(
            _read(self._pages, retained_segments).drop(
                *_UNCHANGED_FLAG_COLUMNS.values()
            )
        )
        is_existing = col("batch").isin(_sorted_segment_names(retained_segments))
        unchanged_flags = {
            flag: is_determined_by(is_existing, field)
            for field, flag in _UNCHANGED_FLAG_COLUMNS.items()
        }
        history = range_partition_and_sort(existing_records.unionByName(updates), "id")
        pages = merge_by_id(
            history, is_written=bool_or(~is_existing), **unchanged_flags
        )
        return (
            pages.filter("is_written").drop("is_written").sortWithinPartitions("id"),
            existing_records,
        )

    def _revision(
        self, pages: DataFrame, existing_records: DataFrame | None
    ) -> Revision:
        """Build a revision from a segment's stored texts that differ from ``existing_records``."""
        if existing_records is None:
            return Revision.of(pages, None, self.settings)
        changed_pages = pages.fillna(False).filter(
            ~least(*_UNCHANGED_FLAG_COLUMNS.values())
        )
        flags = SizedLookup.measure(
            changed_pages.select("id", *_UNCHANGED_FLAG_COLUMNS.values())
        )
        old_pages = shuffle_join(
            merge_by_id(flags.sift(existing_records, "id")), flags.frame, "id"
        )
        text_columns = [
            when(~col(flag), col(field)).alias(field)
            for field, flag in _UNCHANGED_FLAG_COLUMNS.items()
        ]
        new_texts, old_texts = (
            df.select("id", *text_columns) for df in (changed_pages, old_pages)
        )
        return Revision.of(new_texts, old_texts, self.settings)

    def _refreshed(self, table: BatchTable, *fields: str) -> DataFrame:
        self._check_indexed(fields)
        return _read(table, self._segments).filter(col("field").isin(*fields))

    def _single_words(self, table: BatchTable) -> DataFrame:
        # Prefer the did-you-mean field, which has the same words in far fewer rows.
        field = DID_YOU_MEAN if DID_YOU_MEAN in self.settings.fields else AUTOCOMPLETE
        return self._refreshed(table, field).filter(col("head").isNull())

    def _phrases(self, table: BatchTable, leads: SizedLookup) -> DataFrame:
        """Return the phrases that start with the first word of any prefix in ``leads``."""
        first_words = leads.derive(
            lambda df: df.selectExpr("substring_index(lead, ' ', 1) AS head")
        )
        return first_words.seeker("head")(self._refreshed(table, AUTOCOMPLETE))

    def _current_postings(self, postings: DataFrame) -> DataFrame:
        return self._current(
            postings, f"IF(field = '{TITLE}', latest_title, latest_body)"
        )

    def _current(self, df: DataFrame, latest_write_sql: str) -> DataFrame:
        """Drop rows from segments older than the one with the page's latest record or text."""
        if len(self._segments) > 1:
            if self._rewritten is None:
                by_page = _read(self._pages, self._segments[1:]).groupBy(
                    expr("id AS page_id")
                )
                latest_text_writes = (
                    expr(f"max(IF({flag}, NULL, {_LAST_WRITE_SQL})) AS latest_{field}")
                    for field, flag in _UNCHANGED_FLAG_COLUMNS.items()
                )
                latest_writes = by_page.agg(
                    expr(f"max({_LAST_WRITE_SQL}) AS latest_record"),
                    *latest_text_writes,
                )
                self._rewritten = SizedLookup.store(latest_writes)
            is_stale = expr(f"id = page_id AND {_LAST_WRITE_SQL} < {latest_write_sql}")
            df = _anti_join_pages(df, self._rewritten, is_stale)
        return df.drop("batch", "head")

    def _summed(self, term_changes: DataFrame) -> DataFrame:
        deltas = term_changes.select("field", "term", "df", "ttf")
        if len(self._segments) > 1:
            return sum_by_keys(deltas, "field", "term").filter(col("df") > 0)
        return deltas


def _file_options(field: str) -> dict[str, str | int]:
    """Return the Parquet write options for ``field``.

    Dictionary encoding is disabled for autocomplete terms: most phrases occur only once, and a
    dictionary would store each in full.
    """
    return SORTED_TEXT_WRITE_OPTIONS | {
        "parquet.enable.dictionary#term": field != AUTOCOMPLETE
    }


def _anti_join_pages(df: DataFrame, pages: SizedLookup, condition: Column) -> DataFrame:
    """Anti-join ``id`` against ``page_id``, shuffling only the rows that may match."""
    if pages.is_small:
        return df.join(pages.hinted, condition, "left_anti")
    ids = replace(pages, frame=pages.frame.selectExpr("page_id AS id"))
    unmatched_candidates = ids.sift(df, "id").join(pages.hinted, condition, "left_anti")
    return ids.sift(df, "id", passing=False).union(unmatched_candidates)


def _get_index_tables(spark: SparkSession, name: str) -> list[BatchTable]:
    return [BatchTable(spark, f"{name}__{table}") for table in _TABLES]


def _is_index_table(table: BatchTable) -> bool:
    return table.exists() and _OWNER_PROPERTY in table.properties()


def _sorted_segment_names(segments: Collection[Segment]) -> list[str]:
    return sorted(segment.name for segment in segments)


def _read(table: BatchTable, segments: Collection[Segment]) -> DataFrame:
    return table.read(_sorted_segment_names(segments))
