"""Extract and count the values of exact-match (non-analyzed) fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    transform,
)

from pagesift.functions.values import empty_string_array, utc_day

EXACT_FIELDS = (
    "uri",
    "filename",
    "mime_type",
    "tag",
    "user_id",
    "page",
    "created_date",
)


def extract_field_values(fields: Sequence[str]) -> Column:
    """Return a page's distinct non-null ``field, field_value`` pairs, with values as strings."""
    return concat(*map(_pairs, fields))


def count_field_values(
    pages: DataFrame, fields: Sequence[str] = EXACT_FIELDS
) -> DataFrame:
    """Count pages per field value, returning ``field, field_value, n_pages``."""
    pairs = pages.select(inline(extract_field_values(fields)))
    return pairs.groupBy("field", "field_value").agg(count("*").alias("n_pages"))


def _pairs(field: str) -> Column:
    values = array_distinct(
        array_compact(coalesce(_texts(field), empty_string_array()))
    )
    return transform(
        values,
        lambda value: struct(lit(field).alias("field"), value.alias("field_value")),
    )


def _texts(field: str) -> Column:
    if field == "tag":
        return col("tag")
    if field == "language":
        return col("language.code")
    value = utc_day(col(field)) if field == "created_date" else col(field)
    return array(value.cast("string"))
