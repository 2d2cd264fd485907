"""Synthetic annotated training texts, used in place of real data. All values are random."""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pagesift.llm.pii.features import CUES, NON_PII_CUES
from pagesift.llm.pii.spans import extract_digits, iban_remainder, passes_luhn

# Placeholders: # is a digit, % a digit from 2 to 8, ~ a hex digit, ^ an octet and * a word.
_FORMATS = {
    "email": (
        "*@*.example",
        "*.##@*#.example.com",
        "* @ example.org",
        "*é*@example.net",
        "* [at] example [dot] com",
        "*.*(at)*.example.org",
        "* at example dot net",
        "*{at}example{dot}org",
        "*_* AT * DOT example DOT com",
    ),
    "ip": (
        "^.^.^.^",
        "^.^.^.^",
        "2001:db8:~~~~::~~~",
        "fe80::~~~~:~~~:~~~~:~~",
        "2001:0db8:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        "4###############",
        "5###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "6011 #### #### ####",
        "37#############",
        "34## ###### #####",
        "36##-######-####",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "+1 (%##) 555-####",
        "+1-%##-%##-####",
        "+%# %## ### ####",
        "+%# %# ########",
        "+%##########",
        "+33 % ## ## ## ##",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "0%## #######",
        "0%#/#######",
    ),
    "ssn": ("%##-%#-####", "1##-#%-####", "0%#-%#-####"),
    "iban": (
        "DE00 #### #### #### #### ##",
        "DE00##################",
        "GB00 TEST #### #### #### ##",
        "FR00 #### #### #### #### #### ###",
        "NL00TEST##########",
        "ES00 #### #### #### #### ####",
    ),
}
# Ambiguous formats that count as PII only when preceded by a cue word for their kind.
_BARE_FORMATS = {
    "phone": ("%#########", "%## %## ####", "%##-####", "0%########"),
    "ssn": ("%##%#####", "1## %# ####"),
}
_NON_PII_FORMATS = (
    "20##-0%-1#",
    "1#.0%.20##",
    "0%/2#/19##",
    "20##-0%-2# 1#:3#:4#",
    "1#:2#:5#",
    "19##-20##",
    "#.##.%##%.#",
    "#.#.##.#.###",
    "%##.%##.9##.%###",
    "%,###,###.##",
    "% ### ###",
    "%.###.###",
    "%# ### ### ###",
    "%#.######",
    "#.#############",
    "978-#-###-#####-#",
    "978##########",
    "#-###-#####-#",
    "1############",
    "1#########",
    "#######",
    "########",
    "##############",
    "## ## ### # ## ###",
    "19## 19## 20## 20##",
    "### ## #### # ###",
    "#####-####",
    "~~:~~:~~:~~:~~:~~",
    "~~~~~~~~-~~~~-~~~~-~~~~-############",
    "~~#######~~~~~~~~~",
    "*=########a~~~~~~~~~",
    '"~~~~~~~~~~~e#########"',
    "~~~b###############c~~",
    "*-#########",
    "*/##########",
    "RF## #### #### #### ####",
    "XK##AB############",
    "% @ #.##",
    "*@#.#.##",
)
_KIND_WEIGHTS = {"email": 2, "ip": 2, "card": 3, "phone": 6, "ssn": 2, "iban": 2}
_CUE_CONNECTORS = (" ", " ", ": ", " is ", " number ", " no. ", " me on ", " # ")
_ENDINGS = (" ", " ", " ", " ", ", ", ". ", ".\n", "\n", "; ")
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def made_up_examples(
    spark: SparkSession, n_texts: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``text, spans`` rows that mix PII, hard negatives, cue words and random words."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = (
                _generate_example(random.Random(f"{seed}/{n}"))
                for n in batch["id"].to_pylist()
            )
            texts, spans = zip(*examples)
            yield pa.record_batch(
                {"text": list(texts), "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return spark.range(n_texts).mapInArrow(generate_batches, schema)


def _generate_example(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(4):
        kind, cue, value = _generate_item(rng)
        # Allow zero filler words so that values can be adjacent, as in lists and tables.
        text += _fill_template("* " * rng.choice((0, 1, 3, 6)), rng)
        if cue:
            text += rng.choice((cue, cue.title(), cue.upper())) + rng.choice(
                _CUE_CONNECTORS
            )
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice(_ENDINGS)
    return text, spans


def _generate_item(rng: random.Random) -> tuple[str | None, str | None, str]:
    """Return a random kind (None for non-PII), an optional preceding cue word and a value."""
    (kind,) = rng.choices(list(_KIND_WEIGHTS), _KIND_WEIGHTS.values())
    is_bare = kind in _BARE_FORMATS and rng.random() < 0.3
    has_cue = rng.random() < 0.4
    if rng.random() < 0.45:
        value = _fill_template(
            rng.choice(_BARE_FORMATS[kind] if is_bare else _NON_PII_FORMATS), rng
        )
        return None, rng.choice(NON_PII_CUES) if has_cue else None, value
    value = _fill_template(
        rng.choice((_BARE_FORMATS if is_bare else _FORMATS)[kind]), rng
    )
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        value = next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    elif kind == "iban":
        value = f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return kind, rng.choice(CUES[kind]) if has_cue or is_bare else None, value


def _fill_template(template: str, rng: random.Random) -> str:
    samplers = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice("2345678"),
        "~": lambda: rng.choice("0123456789abcdef"),
        "^": lambda: str(rng.randrange(256)),
        "*": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
    }
    return "".join(
        samplers[symbol]() if symbol in samplers else symbol for symbol in template
    )
