"""Exact-match, range and language filters for saved searches. Null conditions are ignored.

Testing every search against every page would be a cross join. Instead, each search derives
blocking keys from one of its conditions and is compared only with pages that share a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    unix_seconds,
    when,
)

from pagesift.operators.joins import SizedLookup

# Equality conditions, most selective first, followed by range conditions.
_EQUALITY_FIELDS = ("uri", "filename", "user_id", "tag")
EXACT_CONDITIONS = (
    *_EQUALITY_FIELDS,
    "page_from",
    "page_to",
    "created_from",
    "created_to",
)
LANGUAGE_CONDITIONS = ("language_code", "min_confidence")

# Ranges use buckets as blocking keys. Out-of-range values are clamped to the first or last bucket.
_MAX_PAGE_BUCKET = 16
_SECONDS_PER_BUCKET = 32 * 86_400
_FIRST_TIME_BUCKET, _LAST_TIME_BUCKET = 456, 912  # The years 2010 to 2049.
_CONFIDENCE_BUCKETS = 10


def build_conditions_struct() -> Column:
    """Pack all conditions of a saved search into one struct, to be aliased as ``wanted``."""
    return struct(*EXACT_CONDITIONS, *LANGUAGE_CONDITIONS)


def matches_all_conditions(conditions: Column) -> Column:
    """Return whether the page in this row satisfies all non-null ``conditions``."""
    has_language = size(_filter_matching_languages(conditions)) > 0
    return _matches_exact_conditions(conditions) & (
        ~_has_any_condition(conditions, LANGUAGE_CONDITIONS) | has_language
    )


def filter_by_fields(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``request_id, id, uri, page`` matches for searches with exact or range conditions."""
    conditions = col("wanted")
    page_buckets = sequence(
        _page_bucket(conditions["page_from"]),
        when(conditions["page_to"].isNull(), _MAX_PAGE_BUCKET).otherwise(
            _page_bucket(conditions["page_to"])
        ),
    )
    time_buckets = sequence(
        _time_bucket(conditions["created_from"]),
        when(conditions["created_to"].isNull(), _LAST_TIME_BUCKET).otherwise(
            _time_bucket(conditions["created_to"])
        ),
    )
    search_keys = coalesce(
        *(
            when(
                conditions[n].isNotNull(), _build_blocking_keys(n, array(conditions[n]))
            )
            for n in _EQUALITY_FIELDS
        ),
        when(
            _has_any_condition(conditions, ("created_from", "created_to")),
            _build_blocking_keys("time", time_buckets),
        ),
        when(
            _has_any_condition(conditions, ("page_from", "page_to")),
            _build_blocking_keys("page", page_buckets),
        ),
    )
    page_keys = concat(
        *(
            _build_blocking_keys(name, array(name))
            for name in _EQUALITY_FIELDS
            if name != "tag"
        ),
        _build_blocking_keys("tag", coalesce("tag", array())),
        _build_blocking_keys("time", array(_time_bucket(col("created_date")))),
        _build_blocking_keys("page", array(_page_bucket(col("page")))),
    )
    candidates = _join_on_blocking_keys(
        pages, page_keys, searches, EXACT_CONDITIONS, search_keys
    )
    return candidates.filter(_matches_exact_conditions(conditions)).select(
        "request_id", "id", "uri", "page"
    )


def filter_by_language(pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Match pages to searches that have a language condition.

    The code and confidence conditions must hold for the same detected language. Returns
    ``request_id, id`` and the highest matching ``confidence``.
    """
    conditions = col("wanted")
    languages = col("language")
    buckets = sequence(
        _confidence_bucket(conditions["min_confidence"]), lit(_CONFIDENCE_BUCKETS)
    )
    search_keys = when(
        conditions["language_code"].isNotNull(),
        _build_blocking_keys("code", array(conditions["language_code"])),
    ).when(
        conditions["min_confidence"].isNotNull(), _build_blocking_keys("level", buckets)
    )
    page_keys = concat(
        _build_blocking_keys("code", languages["code"]),
        _build_blocking_keys(
            "level", array(_confidence_bucket(array_max(languages["confidence"])))
        ),
    )
    candidates = _join_on_blocking_keys(
        pages, page_keys, searches, LANGUAGE_CONDITIONS, search_keys
    )
    matching_languages = _filter_matching_languages(conditions)
    return candidates.filter(size(matching_languages) > 0).select(
        "request_id",
        "id",
        array_max(matching_languages["confidence"]).alias("confidence"),
    )


def _matches_exact_conditions(conditions: Column) -> Column:
    predicates = {
        "uri": col("uri") == conditions["uri"],
        "filename": col("filename") == conditions["filename"],
        "user_id": col("user_id") == conditions["user_id"],
        "tag": array_contains("tag", conditions["tag"]),
        "page_from": col("page") >= conditions["page_from"],
        "page_to": col("page") <= conditions["page_to"],
        "created_from": col("created_date") >= conditions["created_from"],
        "created_to": col("created_date") < conditions["created_to"],
    }
    return reduce(
        and_,
        (
            conditions[name].isNull() | predicate
            for name, predicate in predicates.items()
        ),
    )


def _filter_matching_languages(conditions: Column) -> Column:
    code = conditions["language_code"]
    min_confidence = conditions["min_confidence"]
    return F.filter(
        "language",
        lambda entry: (code.isNull() | (entry["code"] == code))
        & (min_confidence.isNull() | (entry["confidence"] >= min_confidence)),
    )


def _has_any_condition(conditions: Column, names: Sequence[str]) -> Column:
    return reduce(or_, (conditions[name].isNotNull() for name in names))


def _join_on_blocking_keys(
    pages: DataFrame,
    page_keys: Column,
    searches: DataFrame,
    condition_names: Sequence[str],
    search_keys: Column,
) -> DataFrame:
    """Join searches to the pages that share a blocking key.

    Each pair appears at most once, because a page falls into a single bucket per range type.
    """
    search_conditions = searches.select(
        "request_id", struct(*condition_names).alias("wanted")
    )
    search_lookup = SizedLookup.measure(
        search_conditions.withColumn("anchor", explode(search_keys))
    )
    distinct_page_keys = array_distinct(array_compact(page_keys))
    return search_lookup.join(
        pages.withColumn("anchor", explode(distinct_page_keys)), "anchor"
    )


def _build_blocking_keys(prefix: str, values: Column) -> Column:
    return transform(
        values, lambda value: concat(lit(f"{prefix}:"), value.cast("string"))
    )


def _clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp ``value`` to the given bounds, mapping null to ``min_value``."""
    return least(greatest(value, lit(min_value)), lit(max_value))


def _page_bucket(page: Column) -> Column:
    return length(F.bin(_clamp(page, 0, 2**_MAX_PAGE_BUCKET - 1)))


def _time_bucket(timestamp: Column) -> Column:
    bucket = floor(unix_seconds(timestamp) / _SECONDS_PER_BUCKET)
    return _clamp(bucket, _FIRST_TIME_BUCKET, _LAST_TIME_BUCKET)


def _confidence_bucket(confidence: Column) -> Column:
    return floor(_clamp(confidence, 0.0, 1.0) * _CONFIDENCE_BUCKETS)
