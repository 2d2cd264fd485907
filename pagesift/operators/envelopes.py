"""Parse and validate OCR result files ("envelopes") and extract their pages.

An envelope references its source object and contains one response per page::

    {"inputConfig": {"gcsSource": {"uri": ...}},
     "responses": [{"context": {"uri": ..., "pageNumber": ...},
                    "fullTextAnnotation": {"text": ..., "pages": [...]}}]}
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from pagesift.functions.addresses import page_id
from pagesift.functions.json_values import (
    JSON_WHITESPACE,
    RawNumber,
    array_elements,
    may_lose_formatting,
    object_members,
    number_or_null,
    string_or_null,
    parse_pointer,
    scalar_text,
    resolve_pointer,
    resolve_raw_pointer,
    written_scalar,
    written_text,
)
from pagesift.functions.values import whole_number
from pagesift.operators.json_documents import (
    JsonExtractor,
    parse_documents,
    make_text_extractor,
)
from pagesift.schemas import (
    INVALID_JSON,
    MISSING_KEY,
    PAGE_SCHEMA,
    TEXT,
    JSON_TOO_DEEP,
    build_schema,
)
from pagesift.scratch import stage

# JSON pointers into the OCR output. The first two are relative to a file, the rest to a response.
SOURCE_POINTER = "/inputConfig/gcsSource/uri"
RESPONSES_POINTER = "/responses"
URI_POINTER = "/context/uri"
PAGE_POINTER = "/context/pageNumber"
TEXT_POINTER = "/fullTextAnnotation/text"
LANGUAGES_POINTER = "/fullTextAnnotation/pages/0/property/detectedLanguages"

# Response schema before the page number is converted from a string to an integer.
_RESPONSE_SCHEMA = build_schema(
    uri=TEXT, page=TEXT, body=TEXT, language=PAGE_SCHEMA["language"].dataType
)
_RESPONSE_POINTER_TOKENS = [
    parse_pointer(pointer)
    for pointer in (URI_POINTER, PAGE_POINTER, TEXT_POINTER, LANGUAGES_POINTER)
]


def parse_envelopes(files: DataFrame, key_pointer: str = SOURCE_POINTER) -> DataFrame:
    """Parse each ``payload`` once and add the extracted fields and validation errors.

    Valid files get a ``source_key`` and ``responses``, an array of ``uri, page, body, language``.
    Invalid files get an ``error_message`` and, for malformed JSON, an ``error_detail``.
    """
    extractor = JsonExtractor(
        ArrayType(_RESPONSE_SCHEMA), _responses, _parse_raw_responses, _needs_raw_parse
    )
    parsed = parse_documents(
        files, _key=make_text_extractor(key_pointer), _responses=extractor
    )
    key = col("_key")
    is_blank = col("payload").rlike(rf"^[{JSON_WHITESPACE}]*+\z")
    is_malformed = col("syntax_error").isNotNull() & ~is_blank
    responses = transform(
        "_responses", lambda r: r.withField("page", whole_number(r["page"]))
    )
    error = when(col("syntax_error") == JSON_TOO_DEEP, JSON_TOO_DEEP)
    error = error.when(is_malformed, INVALID_JSON).when(key.isNull(), MISSING_KEY)
    return parsed.select(
        *files.columns,
        when(~is_malformed, key).alias("source_key"),
        error.alias("error_message"),
        when(is_malformed, col("syntax_error")).alias("error_detail"),
        coalesce(when(key.isNotNull(), responses), array()).alias("responses"),
    )


def validate(
    files: DataFrame, key_pointer: str = SOURCE_POINTER
) -> tuple[DataFrame, DataFrame]:
    """Split files into valid and invalid DataFrames with a single ``parse_envelopes`` pass."""
    parsed = stage(parse_envelopes(files, key_pointer).drop("responses"))
    is_valid = col("error_message").isNull()
    return parsed.filter(is_valid), parsed.filter(~is_valid)


def split_responses(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes to one row per response, with ``pos``, page ``id`` and the file columns."""
    file_columns = [
        name for name in envelopes.columns if name not in ("responses", "payload")
    ]
    # An outer explode keeps Spark from building the array a second time to test it for emptiness.
    exploded = envelopes.select(
        *file_columns, posexplode_outer("responses").alias("pos", "response")
    )
    return exploded.filter(col("pos").isNotNull()).select(
        *file_columns,
        "pos",
        page_id(col("response.uri"), col("response.page")).alias("id"),
        "response.*",
    )


def _responses(document: Column) -> Column:
    def parse_response(response: Column) -> Column:
        page = resolve_pointer(response, PAGE_POINTER)
        languages = array_elements(resolve_pointer(response, LANGUAGES_POINTER))
        return struct(
            scalar_text(resolve_pointer(response, URI_POINTER)).alias("uri"),
            when(to_json(page) == "true", "1")
            .otherwise(scalar_text(page))
            .alias("page"),
            scalar_text(resolve_pointer(response, TEXT_POINTER)).alias("body"),
            transform(languages, _parse_language).alias("language"),
        )

    return transform(
        array_elements(resolve_pointer(document, RESPONSES_POINTER)), parse_response
    )


def _parse_language(entry: Column) -> Column:
    return struct(
        string_or_null(resolve_pointer(entry, "/languageCode")).alias("code"),
        number_or_null(resolve_pointer(entry, "/confidence")).alias("confidence"),
    )


def _needs_raw_parse(document: Column) -> Column:
    def has_numeric_text_field(response: Column) -> Column:
        uri, text = (
            resolve_pointer(response, pointer)
            for pointer in (URI_POINTER, TEXT_POINTER)
        )
        return may_lose_formatting(uri) | may_lose_formatting(text)

    responses = resolve_pointer(document, RESPONSES_POINTER)
    return object_members(responses).isNotNull() | exists(
        array_elements(responses), has_numeric_text_field
    )


def _parse_raw_responses(document: object) -> list[tuple] | None:
    """Parse raw JSON like ``_responses``, preserving key order if ``responses`` is an object."""

    def parse_response(response: object) -> tuple:
        uri, page, body, languages = (
            resolve_raw_pointer(response, tokens) for tokens in _RESPONSE_POINTER_TOKENS
        )
        return (
            written_scalar(uri),
            "1" if page is True else written_scalar(page),
            written_scalar(body),
            (
                list(map(_parse_raw_language, languages))
                if isinstance(languages, list)
                else None
            ),
        )

    responses = resolve_raw_pointer(document, parse_pointer(RESPONSES_POINTER))
    if isinstance(responses, dict):
        responses = list(responses.values())
    return list(map(parse_response, responses)) if isinstance(responses, list) else None


def _parse_raw_language(entry: object) -> tuple:
    code, confidence = (
        resolve_raw_pointer(entry, [name]) for name in ("languageCode", "confidence")
    )
    return (
        written_text(code) if type(code) is str else None,
        float(confidence) if isinstance(confidence, RawNumber) else None,
    )
