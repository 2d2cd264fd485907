"""Strict parsing of a JSON string column. Malformed records are reported without failing the job."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    inline,
    lit,
    try_parse_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, DataType

from pagesift.functions.json_values import (
    as_text,
    may_lose_formatting,
    parse_pointer,
    parse_raw_json,
    scalar_text,
    resolve_pointer,
    resolve_raw_pointer,
    written_scalar,
    written_text,
)
from pagesift.schemas import TEXT, JSON_TOO_DEEP, build_schema


@dataclass(frozen=True)
class JsonExtractor:
    """Defines how to extract a value from both the variant and the raw JSON form of a document."""

    result_type: DataType
    from_variant: Callable[[Column], Column]
    from_written: Callable[[object], object]
    needs_written_form: Callable[[Column], Column]


def make_text_extractor(pointer: str) -> JsonExtractor:
    """Build an extractor for the raw text at a JSON pointer (strings unquoted, null if missing)."""
    return _make_pointer_extractor(pointer, as_text, written_text)


def make_scalar_extractor(pointer: str) -> JsonExtractor:
    """Like ``make_text_extractor``, but extract an empty string for anything other than a scalar."""
    return _make_pointer_extractor(pointer, scalar_text, written_scalar)


def parse_documents(df: DataFrame, **extractors: JsonExtractor) -> DataFrame:
    """Parse the first JSON value in ``payload``, adding a column per extractor and ``syntax_error``.

    Parsing runs in the JVM. Only payloads that it rejects or cannot render losslessly fall back to
    Python, which returns the extracted values directly, so JVM size and depth limits do not apply.
    """
    parsed = col("_parsed")
    fallback = col("_reread")
    needs_fallback = parsed.isNull()
    for extractor in extractors.values():
        needs_fallback |= extractor.needs_written_form(parsed)
    values = {
        name: when(fallback["_is_read"], fallback[name]).otherwise(
            extractor.from_variant(parsed)
        )
        for name, extractor in extractors.items()
    }
    return (
        df.withColumn("_parsed", try_parse_json("payload"))
        .withColumn(
            "_reread",
            _make_fallback_parser(extractors)(when(needs_fallback, col("payload"))),
        )
        .withColumns(
            values | {"syntax_error": when(parsed.isNull(), fallback["_error"])}
        )
        .drop("_parsed", "_reread")
    )


def extract_keys(files: DataFrame, pointers: Sequence[str]) -> DataFrame:
    """Return one row per well-formed file and JSON pointer: ``path, pointer, found, key_text``."""
    extractors = {
        f"_key{i}": make_text_extractor(pointer) for i, pointer in enumerate(pointers)
    }
    parsed = parse_documents(files, **extractors).where(col("syntax_error").isNull())
    keys = arrays_zip(lit(list(pointers)), array(*extractors))
    return parsed.select("path", inline(keys).alias("pointer", "key_text")).select(
        "path", "pointer", col("key_text").isNotNull().alias("found"), "key_text"
    )


def _make_pointer_extractor(
    pointer: str, from_variant: Callable, from_raw: Callable
) -> JsonExtractor:
    segments = parse_pointer(pointer)
    return JsonExtractor(
        TEXT,
        lambda document: from_variant(resolve_pointer(document, pointer)),
        lambda document: from_raw(resolve_raw_pointer(document, segments)),
        lambda document: may_lose_formatting(resolve_pointer(document, pointer)),
    )


def _make_fallback_parser(
    extractors: Mapping[str, JsonExtractor],
) -> Callable[[Column], Column]:
    raw_extractors = {
        name: extractor.from_written for name, extractor in extractors.items()
    }
    field_types = {
        name: extractor.result_type for name, extractor in extractors.items()
    }
    result_type = build_schema(_is_read=BooleanType(), _error=TEXT, **field_types)
    arrow_type = to_arrow_type(result_type)

    def parse_payload(payload: str | None) -> dict:
        if payload is None:
            return {"_error": "There is no text"}
        try:
            document = parse_raw_json(payload)
            return {"_is_read": True} | {
                name: extract(document) for name, extract in raw_extractors.items()
            }
        except ValueError as error:
            return {"_error": str(error)}
        except RecursionError:
            return {"_error": JSON_TOO_DEEP}

    @arrow_udf(result_type)
    def parse_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(map(parse_payload, payloads.to_pylist()), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not repeat it in every downstream filter.
    return parse_batch.asNondeterministic()
