"""Lenient parsers for loosely typed values, and small numeric and datetime helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    ltrim,
    pmod,
    regexp_extract,
    rint,
    rpad,
    rtrim,
    split,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_HOUR = 3_600_000_000

_DECIMAL_NUMBER = r"^\s*([+-]?)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\s*\z"
_LONG_DIGITS = 19


def whole_number(text: Column) -> Column:
    """Parse a decimal string as an exact 64-bit integer, truncating toward zero.

    Invalid input gives 0; null stays null. The decimal point is shifted within the string,
    because a double would lose precision for ids above 2^53.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_NUMBER, group) for group in (1, 2, 3, 4)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    width = length(digits) - length(fraction) + shift
    int_digits = when(
        width.between(1, _LONG_DIGITS), rpad(digits, width.cast("int"), lit("0"))
    )
    return when(
        text.isNotNull(), coalesce(concat(sign, int_digits).try_cast("long"), lit(0))
    )


def split_tags(text: Column) -> Column:
    """Split comma-separated tags, keeping order and whitespace but dropping trailing empty tags."""
    trimmed = rtrim(text, lit(","))
    only_commas = (trimmed == "") & (text != "")
    return when(only_commas, empty_string_array()).otherwise(split(trimmed, ","))


def empty_string_array() -> Column:
    """Return an empty array of strings."""
    return array().cast("array<string>")


def round_score(score: Column) -> Column:
    """Round a score to the ranking precision, so floating-point error doesn't break ties."""
    return rint(score * 1e6) / 1e6


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))
