"""Tokenization, stop word and phrase helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
)

from pagesift.functions.markup import strip_markup

# The 33 English stop words that full-text search ignores.
ENGLISH_STOP_WORDS = tuple(
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with".split()
)

# Letters, marks, digits and underscores; some punctuation is kept between two letters ("o'clock")
# or two digits ("1,250.00"). Every quantifier is possessive, so words of any length can match.
WORD = (
    r"(?:\p{L}++(?:[.:'’](?=\p{L}))?+"
    r"|\p{Nd}++(?:[.,;'’](?=\p{Nd}))?+"
    r"|[\p{M}_]++)++"
)


def lower_case(text: Column) -> Column:
    """Lowercase each character independently, preserving lengths and offsets.

    The two replaced capitals are the only ones whose lowercase is longer or context-dependent.
    """
    normalized = replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ"))
    return lower(normalized)


def split_words(text: Column) -> Column:
    """Tokenize plain text into words without normalizing them."""
    return regexp_extract_all(text, lit(WORD), 0)


def words_of(text: Column, split: Callable[[Column], Column] = split_words) -> Column:
    """Strip markup, lowercase and tokenize the text. Null text gives an empty array."""
    return split(lower_case(strip_markup(coalesce(text, lit("")))))


def is_stop_word(
    word: Column, stop_words: Sequence[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Return whether a lowercase word is in ``stop_words``."""
    return word.isin(*stop_words) if stop_words else lit(False)


def drop_stop_words(
    words: Column, stop_words: Sequence[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Remove stop words from ``words``, preserving order."""
    return F.filter(words, lambda word: ~is_stop_word(word, stop_words))


def count_words(phrase: Column) -> Column:
    """Count the space-separated words in a phrase."""
    return octet_length(phrase) - octet_length(replace(phrase, lit(" "))) + 1
