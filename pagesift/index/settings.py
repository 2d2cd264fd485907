"""Index field mappings and text analysis settings."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column

from pagesift.functions.stemming import stem_words
from pagesift.functions.unicode_words import split_unicode_words
from pagesift.functions.words import (
    ENGLISH_STOP_WORDS,
    drop_stop_words,
    split_words,
    words_of,
)

BODY = "body"
TITLE = "title"
DID_YOU_MEAN = "did_you_mean"
AUTOCOMPLETE = "autocomplete"

RANKED_FIELDS = (BODY, TITLE)
TEXT_FIELDS = (BODY, TITLE, DID_YOU_MEAN, AUTOCOMPLETE)


class FieldMapping(NamedTuple):
    """Defines how a page field can be searched."""

    field: str
    field_type: str
    analyzer: str | None = None
    copied_from: str | None = None


# Text fields are analysed into terms; all other fields use exact matching.
MAPPING = (
    FieldMapping("uri", "keyword"),
    FieldMapping("page", "long"),
    FieldMapping(BODY, "text", "default"),
    FieldMapping("created_date", "date"),
    FieldMapping("language", "nested"),
    FieldMapping("user_id", "keyword"),
    FieldMapping("filename", "keyword"),
    FieldMapping(TITLE, "text", "default"),
    FieldMapping("tag", "keyword"),
    FieldMapping("mime_type", "keyword"),
    FieldMapping(DID_YOU_MEAN, "text", "didYouMean", copied_from=BODY),
    FieldMapping(AUTOCOMPLETE, "text", "autocomplete", copied_from=BODY),
)


@dataclass(frozen=True)
class Settings:
    """Text analysis settings for an index.

    ``stop_words`` and ``stem`` apply to body and title, ``max_phrase_words`` to autocomplete.
    ``unicode_words`` tokenizes all text by the full Unicode rules instead of the simple rule.
    ``fields`` lists the text fields to build postings for; autocomplete is by far the largest.
    """

    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS
    stem: bool = True
    max_phrase_words: int = 5
    unicode_words: bool = False
    fields: tuple[str, ...] = TEXT_FIELDS

    def __post_init__(self) -> None:
        if self.max_phrase_words < 1:
            raise ValueError("A phrase has at least one word")
        if not self.fields or not set(self.fields) <= set(TEXT_FIELDS):
            raise ValueError(f"Fields must be some of {TEXT_FIELDS}, not {self.fields}")

    def max_words(self, field: str) -> int:
        """Return the maximum number of words per term for ``field``."""
        return self.max_phrase_words if field == AUTOCOMPLETE else 1

    def split(self, text: Column) -> Column:
        """Tokenize plain text into words without normalizing them."""
        return split_unicode_words(text) if self.unicode_words else split_words(text)

    def words(self, text: Column) -> Column:
        """Tokenize text that may contain markup into lowercase words."""
        return words_of(text, self.split)

    def content_words(self, text: Column) -> Column:
        """Tokenize text with ``words`` and remove stop words."""
        return drop_stop_words(self.words(text), self.stop_words)

    def stems(self, words: Column) -> Column:
        """Stem each word, or return the words unchanged if stemming is disabled."""
        return stem_words(words) if self.stem else words

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Settings:
        items = json.loads(text).items()
        return cls(
            **{name: tuple(v) if isinstance(v, list) else v for name, v in items}
        )


DEFAULT_SETTINGS = Settings()
