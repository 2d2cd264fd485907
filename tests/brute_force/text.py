"""Brute-force, character-by-character reference implementation of text analysis."""

import re
import unicodedata
from functools import cache
from html.entities import name2codepoint

STOP_WORDS = set(
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with".split()
)
INLINE_TAGS = set("a b i u em span strong sub sup font small code".split())
TAG_PATTERN = re.compile(r"<([/!]?)([A-Za-z][A-Za-z0-9]*)[^<>]*>")


def _strip_hidden_content(text):
    visible_chars, pos = [], 0
    while pos < len(text):
        end = None
        tag = TAG_PATTERN.match(text, pos)
        if text.startswith("<!--", pos) and "-->" in text[pos + 4 :]:
            end = text.index("-->", pos + 4) + 3
        elif tag and not tag[1] and tag[2].lower() in ("script", "style"):
            next_tags = TAG_PATTERN.finditer(text, tag.end())
            closing_ends = (
                t.end()
                for t in next_tags
                if t[1] == "/" and t[2].lower() == tag[2].lower()
            )
            end = next(closing_ends, None)
        if end is None:
            visible_chars.append(text[pos])
        pos = end or pos + 1
    return "".join(visible_chars)


def _decode_entity(entity):
    name = entity[1]
    if name[0] == "#":
        code = int(name[2:], 16) if name[1] in "xX" else int(name[1:])
    else:
        code = name2codepoint.get(name, 0)
    return (
        chr(code)
        if 0 < code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF
        else entity[0]
    )


def strip(text):
    if "<" in text:
        text = _strip_hidden_content(text)
        text = TAG_PATTERN.sub(
            lambda tag: "" if tag[2].lower() in INLINE_TAGS else "\n", text
        )
    return re.sub(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z0-9]+);", _decode_entity, text)


def find_word_spans(text):
    """Return the ``(start, end)`` offsets of each word in plain text."""
    categories = [unicodedata.category(char) for char in text] + ["Zs"]
    spans, start = [], None
    for pos, char in enumerate(text + " "):
        in_word = categories[pos][0] in "LM" or categories[pos] == "Nd" or char == "_"
        if not in_word and 0 < pos < len(text):
            prev_category = categories[pos - 1]
            next_category = categories[pos + 1]
            in_word = (
                char in ".:'’" and prev_category[0] == next_category[0] == "L"
            ) or (char in ".,;'’" and prev_category == next_category == "Nd")
        if in_word and start is None:
            start = pos
        elif not in_word and start is not None:
            spans.append((start, pos))
            start = None
    return spans


def lower(word):
    return "".join(char.lower()[0] for char in word)


@cache
def words(text):
    plain_text = strip(text or "")
    return [lower(plain_text[start:end]) for start, end in find_word_spans(plain_text)]


def _is_consonant(word, pos):
    if word[pos] == "y":
        return pos == 0 or not _is_consonant(word, pos - 1)
    return word[pos] not in "aeiou"


def _porter_measure(word):
    flags = [_is_consonant(word, pos) for pos in range(len(word))]
    return sum(
        1 for previous, current in zip(flags, flags[1:]) if current and not previous
    )


def _has_vowel(word):
    return not all(_is_consonant(word, pos) for pos in range(len(word)))


def _ends_cvc(word):
    flags = [_is_consonant(word, pos) for pos in range(len(word))]
    return flags[-3:] == [True, False, True] and word[-1] not in "wxy"


def _apply_suffix_rules(word, rules, condition):
    pairs = [rule.split(">") for rule in rules.split()]
    matches = [
        (suffix, replacement) for suffix, replacement in pairs if word.endswith(suffix)
    ]
    if not matches:
        return word
    suffix, replacement = max(matches, key=lambda pair: len(pair[0]))
    base = word[: -len(suffix)]
    return base + replacement if condition(base, suffix) else word


@cache
def stem(word):
    """Stem a word by applying the rules from Porter's paper in order."""
    if len(word) <= 2:
        return word
    word = _apply_suffix_rules(
        word, "sses>ss ies>i ss>ss s>", lambda base, suffix: True
    )
    previous = word
    word = _apply_suffix_rules(
        word,
        "eed>ee ed> ing>",
        lambda b, suffix: _porter_measure(b) if suffix == "eed" else _has_vowel(b),
    )
    if word != previous and not previous.endswith("eed"):
        double_consonant = (
            len(word) > 1
            and word[-1] == word[-2]
            and _is_consonant(word, len(word) - 1)
        )
        if word[-2:] in ("at", "bl", "iz"):
            word += "e"
        elif double_consonant and word[-1] not in "lsz":
            word = word[:-1]
        elif _porter_measure(word) == 1 and _ends_cvc(word):
            word += "e"
    word = _apply_suffix_rules(word, "y>i", lambda base, suffix: _has_vowel(base))
    word = _apply_suffix_rules(
        word,
        "ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e "
        "ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous "
        "aliti>al iviti>ive biliti>ble logi>log",
        lambda base, suffix: _porter_measure(base) > 0,
    )
    word = _apply_suffix_rules(
        word,
        "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>",
        lambda base, suffix: _porter_measure(base) > 0,
    )
    word = _apply_suffix_rules(
        word,
        "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ou> ism> ate> iti> ous> "
        "ive> ize>",
        lambda base, suffix: _porter_measure(base) > 1
        and (suffix != "ion" or base[-1] in "st"),
    )
    word = _apply_suffix_rules(
        word,
        "e>",
        lambda b, suffix: _porter_measure(b) > 1
        or (_porter_measure(b) == 1 and not _ends_cvc(b)),
    )
    return _apply_suffix_rules(
        word, "ll>l", lambda base, suffix: _porter_measure(base + "l") > 1
    )


@cache
def terms(text):
    return [stem(word) for word in words(text) if word not in STOP_WORDS]


def shingles(text, max_words=5):
    """Return ``(pos, n_words, phrase)`` for each shingle of up to ``max_words`` words."""
    tokens = words(text)
    return [
        (pos, n, " ".join(tokens[pos : pos + n]))
        for pos in range(len(tokens))
        for n in range(1, min(max_words, len(tokens) - pos) + 1)
    ]


def edit_distance(left, right):
    """Compute the restricted Damerau-Levenshtein distance using the full distance matrix."""
    table = [[i + j for j in range(len(right) + 1)] for i in range(len(left) + 1)]
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            cost = min(
                table[i - 1][j] + 1, table[i][j - 1] + 1, table[i - 1][j - 1] + (a != b)
            )
            if i > 1 and j > 1 and a == right[j - 2] and b == left[i - 2]:
                cost = min(cost, table[i - 2][j - 2] + 1)
            table[i][j] = cost
    return table[-1][-1]
