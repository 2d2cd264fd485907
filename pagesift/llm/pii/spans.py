"""Rule-based detection of certain and candidate PII spans. All scans run in linear time."""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

# Every span contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"(?i)[0-9@]|[\[({<]at[\])}>]| dot "

_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_GROUP = re.compile(r"[0-9]+")
_SEPARATOR = re.compile(r"[ ().\-/]{1,2}")
_MAX_DIGIT_GROUPS = 6
_DOT = r"(?: ?[\[({<]dot[\])}>] ?| dot )"
_LOOSE_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]++"
    rf"(?: ?@ ?| ?[\[({{<]at[\])}}>] ?| at (?=[\w-]++ dot ))[\w-]++(?:(?:\.|{_DOT})[\w-]++)+",
    re.IGNORECASE,
)
_EMAIL_PREFILTER = re.compile(r"@|[\[({<][Aa][Tt][\])}>]| [Dd][Oo][Tt] ")
_LOOSE_IPV6 = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_WORD = re.compile(r"\S+")


def find_certain_spans(text: str) -> list[Span]:
    """Find well-formed emails, IPv4 addresses, card numbers and international phone numbers.

    Matches are leftmost and do not overlap within a kind. Those that fail validation are dropped.
    """
    spans = list(_find_email_spans(text))
    spans += [
        ("ip", *m.span())
        for m in _DOTTED_QUAD.finditer(text)
        if _has_valid_octets(m[0])
    ]
    for match in _CARD.finditer(text):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(extract_digits(match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield spans that loosely match a PII format. Candidates may overlap."""
    yield from _find_number_spans(text)
    if _EMAIL_PREFILTER.search(text):
        yield from (("email", *match.span()) for match in _LOOSE_EMAIL.finditer(text))
    if ":" in text:
        yield from (
            ("ip", *m.span())
            for m in _LOOSE_IPV6.finditer(text)
            if extract_digits(m[0])
        )
    match = _IBAN.search(text)
    while match:
        ends = (word.end() for word in _WORD.finditer(text, *match.span()))
        yield from (
            ("iban", match.start(), end) for end in ends if end - match.start() >= 15
        )
        match = _IBAN.search(text, match.start() + 1)


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return "".join(_DIGIT_GROUP.findall(value))


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(symbol, 36)) for symbol in compact[4:] + compact[:4])) % 97
    )


def is_valid(kind: str, value: str) -> bool:
    """Return whether a candidate passes the checksum, range or format rules for its kind."""
    digits = extract_digits(value)
    if kind == "email":
        return re.search(r"(?<![\w-])[A-Za-z]{2,6}$", value[-8:]) is not None
    if kind == "ip":
        return _is_ipv6(value) if ":" in value else _has_valid_octets(value)
    if kind == "card":
        return passes_luhn(digits)
    if kind == "phone":
        return re.sub(r"[^()]", "", value) in ("", "()")
    if kind == "ssn":
        return (
            "000" < digits[:3] < "900" and digits[3:5] != "00" and digits[5:] != "0000"
        )
    return iban_remainder(value) == 1


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain and extending left over the local part.

    A single regex would rescan a long word from every character.
    """
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_number_spans(text: str) -> Iterator[Span]:
    """Yield every sequence of adjacent digit groups whose digit count or layout fits a PII kind."""
    window: list[re.Match] = []
    for group in _DIGIT_GROUP.finditer(text):
        is_adjacent = window and _SEPARATOR.fullmatch(
            text, window[-1].end(), group.start()
        )
        window = [*window[1 - _MAX_DIGIT_GROUPS :], group] if is_adjacent else [group]
        n_digits = 0
        for n_groups, first_group in enumerate(reversed(window), 1):
            n_digits += first_group.end() - first_group.start()
            start, end = first_group.start(), group.end()
            if (
                n_groups == 4
                and text.count(".", start, end) == 3 == end - start - n_digits
            ):
                yield "ip", start, end
            if 13 <= n_digits <= 19:
                yield "card", start, end
            if 7 <= n_digits <= 15:
                yield "phone", _extend_to_dialling_prefix(text, start, end), end
            if n_digits == 9:
                yield "ssn", start, end


def _extend_to_dialling_prefix(text: str, start: int, end: int) -> int:
    start -= text.endswith("+", 0, start)
    return start - (
        text.endswith("(", 0, start) and ")" in text[start:end].partition("(")[0]
    )


def _has_valid_octets(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
