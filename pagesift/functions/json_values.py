"""Extract values from JSON documents by JSON Pointer (RFC 6901).

Documents are Spark variants. A variant does not preserve key order or number formatting, and it
rejects duplicate keys; the few documents where that matters are reparsed in Python.
"""

from __future__ import annotations

import json
import re
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    schema_of_variant,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

JSON_WHITESPACE = " \t\r\n"

_POINTER = re.compile(r"(/([^~/]|~[01])*)*")
_ARRAY_INDEX = re.compile(r"0|[1-9][0-9]{0,8}")
_PLAIN_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
# Sentinel for a missing value, since None represents JSON null.
_MISSING = ...


def parse_pointer(pointer: str) -> list[str]:
    """Split a pointer into unescaped segments. Raise ``ValueError`` if it is malformed."""
    if not _POINTER.fullmatch(pointer):
        raise ValueError(f"Not a JSON Pointer: {pointer!r}")
    return [
        segment.replace("~1", "/").replace("~0", "~")
        for segment in pointer.split("/")[1:]
    ]


def resolve_pointer(value: Column, pointer: str) -> Column:
    """Return the variant at ``pointer``. A missing value gives SQL null; a JSON null does not."""
    for is_plain, segments in groupby(
        parse_pointer(pointer), lambda s: bool(_PLAIN_NAME.fullmatch(s))
    ):
        if is_plain:
            value = try_variant_get(value, ".".join(["$", *segments]), "variant")
        else:
            for segment in segments:
                value = _get_child(value, segment)
    return value


def _get_child(value: Column, segment: str) -> Column:
    if _ARRAY_INDEX.fullmatch(segment):
        paths = (f"$[{segment}]", f"$['{segment}']")
        return coalesce(*(try_variant_get(value, path, "variant") for path in paths))
    return try_element_at(object_members(value), lit(segment))


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def object_members(value: Column) -> Column:
    """Return the members of a JSON object as a map, or null for any other type."""
    return try_variant_get(value, "$", "map<string,variant>")


def as_text(value: Column) -> Column:
    """Return a string's unquoted value, or compact JSON for any other type."""
    return coalesce(try_variant_get(value, "$", "string"), to_json(value))


def scalar_text(value: Column) -> Column:
    """Return ``as_text`` for a scalar, or an empty string otherwise."""
    return when(is_scalar(value), as_text(value)).otherwise("")


def string_or_null(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def number_or_null(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, else null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_variant_get(value, "$", "double"))


def is_scalar(value: Column) -> Column:
    """Return whether the value is neither an array nor an object, or null if it is missing."""
    return ~schema_of_variant(value).rlike("^(ARRAY|OBJECT)")


def may_lose_formatting(value: Column) -> Column:
    """Return whether ``as_text`` might differ from the source in key order or number formatting."""
    data_type = schema_of_variant(value)
    may_be_negative_zero = to_json(value) == "0"
    return when(data_type == "BIGINT", may_be_negative_zero).otherwise(
        data_type.rlike(",|BIGINT|DOUBLE|VARIANT")
    )


class RawNumber(str):
    """A JSON number that preserves its source formatting."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


def parse_raw_json(text: str) -> object:
    """Strictly parse the first JSON value in ``text``. Duplicate keys keep their last value."""
    decoder = json.JSONDecoder(
        parse_float=RawNumber, parse_int=RawNumber, parse_constant=_reject_constant
    )
    return decoder.raw_decode(text, len(text) - len(text.lstrip(JSON_WHITESPACE)))[0]


def compact_json(value: object) -> str:
    """Serialize a ``parse_raw_json`` result without whitespace."""
    if isinstance(value, dict):
        pairs = (
            f"{compact_json(key)}:{compact_json(item)}" for key, item in value.items()
        )
        return "{" + ",".join(pairs) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact_json, value)) + "]"
    return (
        value if isinstance(value, RawNumber) else json.dumps(value, ensure_ascii=False)
    )


def resolve_raw_pointer(value: object, segments: list[str]) -> object:
    """Python equivalent of ``resolve_pointer`` for a ``parse_raw_json`` result."""
    for segment in segments:
        if isinstance(value, dict) and segment in value:
            value = value[segment]
        elif (
            isinstance(value, list)
            and _ARRAY_INDEX.fullmatch(segment)
            and int(segment) < len(value)
        ):
            value = value[int(segment)]
        else:
            return _MISSING
    return value


def written_text(value: object) -> str | None:
    """Python equivalent of ``as_text``."""
    if value is _MISSING:
        return None
    text = value if isinstance(value, str) else compact_json(value)
    # A JSON escape can produce a lone surrogate, which UTF-8 cannot encode.
    return text.encode("utf-8", "replace").decode()


def written_scalar(value: object) -> str:
    """Python equivalent of ``scalar_text``."""
    return "" if isinstance(value, (dict, list)) else written_text(value) or ""
