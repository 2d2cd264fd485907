"""Porter stemmer for English (M. F. Porter, "An algorithm for suffix stripping", 1980).

Includes the author's two later amendments to step 2 ("bli" and "logi").
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf

from pagesift.schemas import TEXT_ARRAY

# Suffix rules for steps 2, 3 and 4, in the same order as the paper.
STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# Per step: its rules, its suffixes (longest first), and the minimum measure of the remaining stem.
_SUFFIX_STEPS = tuple(
    (rules, tuple(sorted(rules, key=len, reverse=True)), min_measure)
    for rules, min_measure in ((STEP_2, 1), (STEP_3, 1), (STEP_4, 2))
)
_LETTER_KINDS = bytes(
    ord("v") if code in b"aeiou" else code if code in b"y" else ord("c")
    for code in range(256)
)


def _consonant_vowel_pattern(word: str) -> str:
    """Map vowels to "v" and consonants to "c"; "y" is a vowel only after a consonant."""
    letter_types = word.encode("ascii", "replace").translate(_LETTER_KINDS).decode()
    pattern, *parts_after_y = letter_types.split("y")
    for part in parts_after_y:
        pattern += ("v" if pattern.endswith("c") else "c") + part
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_one_short_syllable(word: str) -> bool:
    pattern = _consonant_vowel_pattern(word)
    return (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and word[-1] not in "wxy"
    )


def _strip_plural(word: str) -> str:
    if word.endswith(("sses", "ies")):
        return word[:-2]
    return word if word.endswith("ss") else word.removesuffix("s")


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    base = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:] == base[-1] * 2 and _consonant_vowel_pattern(base)[-1] == "c":
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_one_short_syllable(base) else base


def _apply_suffix_rules(word: str) -> str:
    for rules, suffixes, min_measure in _SUFFIX_STEPS:
        if word.endswith(suffixes):
            suffix = next(filter(word.endswith, suffixes))
            base = word.removesuffix(suffix)
            if _measure(base) >= min_measure and (suffix != "ion" or base[-1] in "st"):
                word = base + rules[suffix]
    return word


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Digits and accented letters count as consonants."""
    if len(word) < 3:
        return word
    word = _strip_participle(_strip_plural(word))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _apply_suffix_rules(word)
    if (
        word.endswith("e")
        and _measure(word[:-1])
        and not _is_one_short_syllable(word[:-1])
    ):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


@arrow_udf(TEXT_ARRAY)
def stem_words(words: pa.Array) -> pa.Array:
    """Stem every element of an array column.

    Only each Arrow batch's distinct words are stemmed in Python, and no shuffle by word is needed.
    """
    encoded = words.flatten().dictionary_encode()
    stems = pa.array(
        [stem(word) for word in encoded.dictionary.to_pylist()], words.type.value_type
    )
    offsets = pc.subtract(words.offsets, words.offsets[0])
    return type(words).from_arrays(
        offsets, stems.take(encoded.indices), mask=words.is_null()
    )
