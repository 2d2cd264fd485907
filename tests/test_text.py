"""Tests for markup stripping, tokenization, stemming, edit distance, fragments and phrase counts.

All test data is synthetic.
"""

import random
from collections import Counter

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pagesift.functions.edit_distance import bounded_distance
from pagesift.functions.fragments import extract_fragments, word_offsets
from pagesift.functions.markup import strip_markup
from pagesift.functions.stemming import STEP_2, STEP_3, STEP_4, stem, stem_words
from pagesift.functions.unicode_words import split_unicode_words, word_type
from pagesift.functions.values import whole_number
from pagesift.functions.words import words_of
from pagesift.index.phrase_counts import count_phrases_per_row
from pagesift.plans.analysis import segment_unicode_words
from tests.brute_force import files, text
from tests.brute_force.search import make_fragment_validator, find_match_spans
from tests.rows import assert_same_rows


def apply(spark, column_func, values, data_type="string"):
    df = spark.createDataFrame(pa.table({"value": values}), f"value {data_type}")
    return [row[0] for row in df.select(column_func(col("value"))).collect()]


def generate_fuzz_texts(pieces, count=3000, max_pieces=12):
    rng = random.Random(1)
    return [
        "".join(rng.choices(pieces, k=rng.randint(0, max_pieces))) for _ in range(count)
    ]


def test_markup_is_stripped_once(spark):
    cases = {
        "<b>Qui</B>ck<br/>fox": "Quick\nfox",
        "a<!-- <p> -->b<script>'</p>'</script>c": "abc",
        "&amp;lt; &lt;b&gt; &eacute;&#233;&#xE9; &nosuch; &#0;": "&lt; <b> ééé &nosuch; &#0;",
        "1 < 2 > 0 <p<b>>": "1 < 2 > 0 <p>",
        "<style>never closed": "\nnever closed",
    }
    assert apply(spark, strip_markup, list(cases)) == list(cases.values())


def test_strip_markup_matches_brute_force_on_fuzzed_input(spark):
    pieces = (
        "< > / ! <!-- --> b p <b> </I> <script> </script> <Style> </style x>".split()
    )
    texts = generate_fuzz_texts(
        [*pieces, *"& ; # x 41 amp lt &# &amp;".split(), " ", "\n"]
    )
    assert apply(spark, strip_markup, texts) == list(map(text.strip, texts))


def test_tokenization_matches_brute_force_on_fuzzed_input(spark):
    texts = generate_fuzz_texts([*"aZİΣß7٢_.:,;'’- ½の𠮷📎", "\u0301", "\u200b"])
    assert apply(spark, words_of, texts) == list(map(text.words, texts))


def test_tokenization_handles_very_long_words(spark):
    words = ["x" * 200_000, ".".join("y" * 100_000)]
    assert apply(spark, words_of, [" ".join(words)]) == [words]


def test_integer_parsing_matches_brute_force_on_fuzzed_input(spark):
    texts = generate_fuzz_texts([*"0019.e-+ ", "922337203", "6854775807"], max_pieces=5)
    assert apply(spark, whole_number, texts) == list(map(files.whole_number, texts))


@pytest.mark.parametrize(
    "pair",
    "caresses>caress ponies>poni feed>feed agreed>agre plastered>plaster motoring>motor sing>sing "
    "conflated>conflat hopping>hop falling>fall filing>file happy>happi sky>sky relational>relat "
    "generalizations>gener oscillators>oscil replacement>replac adoption>adopt controlling>control "
    "possibly>possibl analogies>analog is>is k41ts>k41t cafés>café".split(),
)
def test_known_stems(pair):
    word, expected = pair.split(">")
    assert stem(word) == text.stem(word) == expected


SUFFIXES = [*STEP_2, *STEP_3, *STEP_4, *"s ies eed ed ing y e l ll t a b w é".split()]


@given(st.lists(st.sampled_from(SUFFIXES), max_size=5).map("".join))
def test_stem_matches_reference_implementation(word):
    assert stem(word) == text.stem(word)


def test_stemming_preserves_empty_and_null_arrays(spark):
    arrays = [["engines"], [], None, ["sky", "engines"]]
    expected = [["engin"], [], None, ["sky", "engin"]]
    assert apply(spark, stem_words, arrays, "array<string>") == expected


@given(st.text("abc", max_size=7), st.text("abc", max_size=7))
def test_bounded_distance_matches_capped_brute_force_distance(left, right):
    assert bounded_distance(left, right) == min(text.edit_distance(left, right), 3)


def test_bounded_distance_edits_each_substring_at_most_once():
    assert bounded_distance("ca", "abc", budget=5) == 3


@given(
    st.lists(
        st.sampled_from(["Hit", "hits", "miss", "m" * 60, "h" * 120, "." * 70]),
        max_size=60,
    )
)
def test_extracted_fragments_are_valid(words):
    body = " ".join(["hit", *words])
    query = "hit " + "h" * 120
    spans = text.find_word_spans(body)
    offsets = word_offsets(body, [body[start:end] for start, end in spans])
    match_positions = list(map(spans.index, find_match_spans(body, query)))
    assert make_fragment_validator(body, query)(
        extract_fragments(body, *offsets, match_positions)
    )


@given(
    st.lists(st.lists(st.sampled_from(["a", "ab", "é"]), max_size=9)), st.integers(1, 3)
)
def test_phrase_counts_match_brute_force(rows, min_rows):
    expected_counts = Counter(
        (phrase, row_index)
        for row_index, words in enumerate(rows)
        for _, _, phrase in text.shingles(" ".join(words), 3)
    )
    rows_per_phrase = Counter(phrase for phrase, _ in expected_counts)
    actual_counts = [
        ((phrase.as_py(), row_index), count)
        for chunk in count_phrases_per_row(
            pa.array(rows, pa.list_(pa.string())), range(1, 4), min_rows
        )
        for phrase, row_index, count in zip(*chunk)
    ]
    assert sorted(actual_counts) == sorted(
        item
        for item in expected_counts.items()
        if rows_per_phrase[item[0][0]] >= min_rows
    )


def test_unicode_word_segmentation_and_types(spark):
    family = "👩\u200d👩\u200d👧"
    flag = "🇩🇪"
    cases = {
        "can't stop 3.14, a.b. x_y ___ -": ["can't", "stop", "3.14", "a.b", "x_y"],
        "点検するカタログabc": ["点", "検", "す", "る", "カタログ", "abc"],
        f"ok📎📎 ✓ {family}{flag}{flag} 👍🏽": [
            "ok",
            "📎",
            "📎",
            family,
            flag,
            flag,
            "👍🏽",
        ],
        "soft\u00adhyphen zero\u200bwidth": ["soft\u00adhyphen", "zero", "width"],
        'ภาษาไทย צה"ל': ["ภาษาไทย", 'צה"ל'],
        "a " + "x" * 600: ["a", "x" * 255, "x" * 255, "x" * 90],
    }
    assert apply(spark, split_unicode_words, list(cases)) == list(cases.values())
    expected_types = {
        "4b": "alphanumeric",
        "3.14": "number",
        "点": "ideograph",
        "カタ": "katakana",
        flag: "emoji",
    }
    assert apply(spark, word_type, list(expected_types)) == list(
        expected_types.values()
    )


def test_unicode_word_segmentation_matches_regex_library(spark, sample):
    def tokenize(body):
        plain_text = text.lower(text.strip(body))
        for segment in regex.split(r"(?wV1)\b", plain_text):
            if regex.search(r"[\p{L}\p{Nd}\p{Extended_Pictographic}]", segment):
                yield from regex.findall("(?s).{1,255}", segment)

    expected = [
        {"id": page["id"], "pos": pos, "word": word}
        for page in sample.pages
        for pos, word in enumerate(tokenize(page["body"]))
    ]
    assert_same_rows(
        segment_unicode_words(spark, sample.folder).drop("word_type"), expected
    )
