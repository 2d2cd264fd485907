"""Tokenization by the Unicode word boundary rules (UAX #29), as used by search engines.

Unlike the simple tokenizer in ``words``, each ideograph, hiragana character and emoji is a token,
invisible format characters are not word boundaries, and overlong words are split into chunks.
"""

from __future__ import annotations

from functools import cache

import regex
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    flatten,
    lit,
    regexp_extract_all,
    transform,
    when,
)

MAX_WORD_CHARS = 255

# The Word_Break classes of UAX #29, written for embedding in Java regex character classes.
_EXTEND = r"[\p{M}\p{Cf}\x{FF9E}\x{FF9F}\x{1F3FB}-\x{1F3FF}&&[^\x{200B}]]"
_KATAKANA = r"\p{IsKatakana}\x{3031}-\x{3035}\x{309B}\x{309C}\x{30A0}\x{30FC}\x{FF70}"
_SOUTHEAST_ASIAN = r"[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}&&\p{L}]"
_LETTER = (
    rf"a-zA-Z[\p{{IsAlphabetic}}&&[^\p{{IsIdeographic}}\p{{IsHiragana}}"
    rf"{_KATAKANA}{_SOUTHEAST_ASIAN}{_EXTEND}]]"
)
_HEBREW = r"[\x{05D0}-\x{05F2}\x{FB1D}-\x{FB4F}&&\p{L}]"
_NUMERIC = r"\p{Nd}\x{066B}"
_CONNECTOR = r"\p{Pc}\x{202F}"
_MID_BOTH = r".'\x{2018}\x{2019}\x{2024}\x{FE52}\x{FF07}\x{FF0E}"
_MID_LETTER = r":\x{00B7}\x{0387}\x{055F}\x{05F4}\x{2027}\x{FE13}\x{FE55}\x{FF1A}"
_MID_NUMBER = r",;\x{037E}\x{0589}\x{060C}\x{060D}\x{066C}\x{07F8}\x{2044}\x{FE50}\x{FE54}\x{FF0C}\x{FF1B}"
_REGIONAL_INDICATOR = r"\x{1F1E6}-\x{1F1FF}"


def split_unicode_words(text: Column) -> Column:
    """Tokenize plain text into words without normalizing them."""

    def split_into_chunks(word: Column) -> Column:
        return regexp_extract_all(word, lit(f"(?s).{{1,{MAX_WORD_CHARS}}}"), 0)

    words = regexp_extract_all(text, lit(_build_word_pattern()), 0)
    may_be_overlong = text.rlike(rf"(?<![^ \n])[^ \n]{{{MAX_WORD_CHARS + 1}}}")
    return when(
        may_be_overlong, flatten(transform(words, split_into_chunks))
    ).otherwise(words)


def word_type(word: Column) -> Column:
    """Return the token type of a word from ``split_unicode_words``."""
    char_classes = {
        "alphanumeric": _LETTER,
        "emoji": rf"\x{{20E3}}{_pictograph_ranges()}{_REGIONAL_INDICATOR}",
        "number": _NUMERIC,
        "katakana": _KATAKANA,
        "hiragana": r"\p{IsHiragana}",
        "ideograph": r"\p{IsIdeographic}",
        "southeast asian": _SOUTHEAST_ASIAN,
    }
    cases = [
        when(word.rlike(f"[{char_class}]"), token_type)
        for token_type, char_class in char_classes.items()
    ]
    has_latin_prefix = word.between("a", "zz")
    return coalesce(when(~has_latin_prefix, coalesce(*cases)), lit("alphanumeric"))


@cache
def _pictograph_ranges() -> str:
    """Return Extended_Pictographic as code point ranges, since Java 17 lacks the property."""
    characters = "".join(map(chr, range(0x20000)))
    matches = regex.finditer(r"\p{Extended_Pictographic}+", characters)
    return "".join(
        rf"\x{{{match.start():X}}}-\x{{{match.end() - 1:X}}}" for match in matches
    )


def _build_word_pattern() -> str:
    def char_pattern(char_class: str) -> str:
        """Build a regex for one character of a class plus trailing marks and format characters."""
        return f"(?:[{char_class}]{_EXTEND}*+)"

    letter_joiner = f"{char_pattern(_MID_BOTH + _MID_LETTER)}(?=[{_LETTER}])"
    number_joiner = f"{char_pattern(_MID_BOTH + _MID_NUMBER)}(?=[{_NUMERIC}])"
    hebrew = f"{char_pattern(_HEBREW)}(?:{letter_joiner}|\"(?=[{_HEBREW}])|')?+"
    letter = f"{char_pattern(_LETTER)}(?:{letter_joiner})?+"
    number = f"{char_pattern(_NUMERIC)}(?:{number_joiner})?+"
    word_part = f"(?:(?:{hebrew}|{letter}|{number})++|{char_pattern(_KATAKANA)}++)"
    pictograph = char_pattern(_pictograph_ranges())
    rules = "|".join(
        (
            "[a-z0-9]++(?=[.,]?[ \n])",  # Fast path for the most common case of the next rule.
            f"{char_pattern(_CONNECTOR)}*+{word_part}(?:{char_pattern(_CONNECTOR)}++{word_part}?+)*+",
            char_pattern(r"\p{IsIdeographic}\p{IsHiragana}"),
            f"{char_pattern(_SOUTHEAST_ASIAN)}++",
            rf"(?=\P{{ASCII}}){pictograph}(?:(?<=\x{{200D}}){pictograph})*+",
            f"{char_pattern(_REGIONAL_INDICATOR)}{{1,2}}",
            r"[#*]\x{FE0F}?\x{20E3}",
        )
    )
    return f"(?![ \n.,])(?:{rules})"
