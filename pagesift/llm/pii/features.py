"""Small integer features describing a candidate span's format and context for the classifier."""

from __future__ import annotations

import re

from pagesift.llm.pii.spans import KINDS, Span, is_valid

# Context words that indicate each PII kind, followed by those that indicate non-PII numbers.
CUES = {
    "email": ("email", "mail", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "ipv6", "host", "client", "login", "address"),
    "card": (
        "card",
        "visa",
        "amex",
        "mastercard",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "version",
    "build",
    "ticket",
    "tracking",
    "total",
    "price",
    "date",
    "item",
    "section",
    "checksum",
    "commit",
    "population",
)

_CONTEXT_CHARS = 32
_WORD = re.compile(r"[^\W_]+")
_DIGITS = re.compile(r"[0-9]+")
_DATE = re.compile(
    r"(?:19|20)\d\d[-./]\d\d?[-./]\d\d?\b|\b\d\d?[-./]\d\d?[-./](?:19|20)\d\d"
)
_NEXT_GROUP = re.compile(r"([ ().,:\-/]{1,2})([0-9]+)")


def extract_features(text: str, span: Span) -> list[int]:
    """Return a fixed-length feature vector for a candidate span."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    return [
        *(kind == other for other in KINDS),
        *_format_features(kind, value),
        *_context_features(before[::-1], value),
        *_context_features(after, value),
        *_cue_distances(kind, _WORD.findall(before.lower())[::-1]),
        *_cue_distances(kind, _WORD.findall(after.lower())),
    ]


def _format_features(kind: str, value: str) -> list[int]:
    groups = _DIGITS.findall(value) or [""]
    group_lengths = list(map(len, groups))
    return [
        is_valid(kind, value),
        _DATE.search(value) is not None,
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[len(group_lengths) // 2],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(groups[0][:1] or 0),
        *map(value.count, " .-/:(+@"),
    ]


def _context_features(context: str, value: str) -> list[int]:
    """Return features of the text on one side of a candidate. Left context must be reversed."""
    next_group = _NEXT_GROUP.match(context)
    return [
        context[:1].isalnum(),
        context[:1] in tuple("+-_/=#$"),
        len(next_group[2]) if next_group else 0,
        bool(next_group) and " " not in next_group[1],
        bool(next_group) and next_group[1] in value,
    ]


def _cue_distances(kind: str, context_words: list[str]) -> list[int]:
    """Return the distances in words to the nearest ``kind`` cue and the nearest non-PII cue."""
    return [
        next(
            (n for n, word in enumerate(context_words) if word in cues), _CONTEXT_CHARS
        )
        for cues in (CUES[kind], NON_PII_CUES)
    ]
