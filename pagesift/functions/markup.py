"""Strip HTML markup, which appears in OCR text from printed web pages and emails."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    find_in_set,
    instr,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    unhex,
    when,
)

# Inline formatting tags. They are removed without adding a separator, so they never split a word.
INLINE_TAGS = (
    "a",
    "b",
    "i",
    "u",
    "em",
    "span",
    "strong",
    "sub",
    "sup",
    "font",
    "small",
    "code",
)

_TAG_END = r"(?![a-z0-9])[^<>]*+>"
_HIDDEN_CONTENT = rf"(?is)<(?:!--.*?-->|(script|style){_TAG_END}.*?</\1{_TAG_END})"
_INLINE_TAG = rf"(?i)<[/!]?(?:{'|'.join(INLINE_TAGS)}){_TAG_END}"
_PLACEHOLDER_TAG = "<b>"
_ANY_OTHER_TAG = r"<(?!b>)[/!]?[a-zA-Z][^<>]*+>"

_ENTITY = r"^&(#[0-9]+|#[xX][0-9a-fA-F]+|[a-zA-Z0-9]+);"
_ENTITY_NAMES = ",".join(name2codepoint)
_ENTITY_CHARACTERS = "".join(map(chr, name2codepoint.values()))
_UTF32_BYTE_ORDER_MARK = "0000FEFF"


def strip_markup(text: Column) -> Column:
    """Remove comments, scripts, styles and tags, then decode HTML 4 entities once.

    Non-inline tags become a newline. A ``<`` or ``&`` that doesn't start a tag or entity is kept.
    """
    has_markup = text.contains("<") | text.contains("&")
    return when(has_markup, _decode_entities(_strip_tags(text))).otherwise(text)


def _strip_tags(text: Column) -> Column:
    # Replace inline tags with a placeholder and remove it last, so that the text on either side
    # cannot join up and be stripped as a new tag.
    visible_text = regexp_replace(text, _HIDDEN_CONTENT, "")
    with_placeholders = regexp_replace(visible_text, _INLINE_TAG, _PLACEHOLDER_TAG)
    return replace(
        regexp_replace(with_placeholders, _ANY_OTHER_TAG, "\n"), lit(_PLACEHOLDER_TAG)
    )


def _decode_entities(text: Column) -> Column:
    return array_join(transform(split(text, "(?=&)"), _decode_leading_entity), "")


def _decode_leading_entity(part: Column) -> Column:
    name = regexp_extract(part, _ENTITY, 1)
    character = when(part.startswith("&#"), _decode_numeric_entity(name)).when(
        name != "", _decode_named_entity(name)
    )
    return coalesce(concat(character, substr(part, instr(part, ";") + 1)), part)


def _decode_named_entity(name: Column) -> Column:
    position = find_in_set(name, lit(_ENTITY_NAMES))
    return when(position > 0, substr(lit(_ENTITY_CHARACTERS), position, lit(1)))


def _decode_numeric_entity(name: Column) -> Column:
    codepoint = coalesce(
        regexp_extract(name, "^#0*([0-9]{1,7})$", 1).try_cast("int"),
        conv(regexp_extract(name, "^#[xX]0*(.{1,6})$", 1), 16, 10).try_cast("int"),
    )
    is_valid = codepoint.between(1, 0xD7FF) | codepoint.between(0xE000, 0x10FFFF)
    utf32 = unhex(concat(lit(_UTF32_BYTE_ORDER_MARK), lpad(F.hex(codepoint), 8, "0")))
    return when(is_valid, decode(utf32, "UTF-32"))
