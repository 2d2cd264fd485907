"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import base64
import hashlib
import os
import random
import sys
import unicodedata
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.bpe import RANKS_FILE, SPLIT_PATTERN, ByteBpe
from pagesift.llm.jobs import bpe_round_trip
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    read_table_rows,
    add_conflicting_columns,
)
from tests.rows import assert_same_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", "'LL", "aaa", "-", "1", "é", "\x1c", "\x85", "📎"]
)


def make_reference_tokenizer(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_tokenizer_pair(filename):
    path = Path(os.environ["TOKENIZER_DIR"], filename)
    lines = map(bytes.split, path.read_bytes().splitlines())
    return ByteBpe.load(str(path)), make_reference_tokenizer(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def coders(request):
    return load_tokenizer_pair(request.param)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        EDGE_CASE_FRAGMENTS | st.text(st.characters(exclude_categories=["Cs"]))
    ).map("".join)
)
def test_arbitrary_text_matches_tiktoken(coders, text):
    assert coders[0].ids_of(text) == coders[1].encode_ordinary(text)


def test_newly_assigned_unicode_alphanumerics_match_tiktoken(coders):
    unassigned = (
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) == "Cn"
    )
    text = "'s ".join(regex.findall(r"[\p{L}\p{N}]", "".join(unassigned)))
    assert coders[0].ids_of(text) == coders[1].encode_ordinary(text)


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "-=", " ", "0123456789", "etaoin", "点検"]
)
def test_long_character_runs_match_tiktoken(coders, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=20_000)) + "<|endoftext|>"
    assert coders[0].ids_of(text) == coders[1].encode_ordinary(text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc", max_size=40),
)
def test_arbitrary_ranks_with_unreachable_tokens_match_tiktoken(tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert ByteBpe(ranks).ids_of(text) == make_reference_tokenizer(
        ranks
    ).encode_ordinary(text)


def test_round_trip_job_matches_tiktoken_on_sample(spark, sample):
    _, reference = load_tokenizer_pair(RANKS_FILE)
    assert_same_rows(
        bpe_round_trip(spark, sample.folder),
        [
            {
                "doc_id": row["doc_id"],
                "n_tokens": len(ids := reference.encode_ordinary(row["text"])),
                "ids_sha256": hashlib.sha256(
                    " ".join(map(str, ids)).encode()
                ).hexdigest(),
                "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
            }
            for row in read_table_rows(sample.folder, "documents")
        ],
    )


def test_edge_case_documents_round_trip(spark):
    tokenizer = ByteBpe.load()
    docs = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    assert_same_rows(
        tokenizer.decode(tokenizer.encode(docs)).drop("token_ids"),
        [
            row | {"decoded": (row["text"] or "").encode()}
            for row in add_conflicting_columns(EDGE_CASE_DOCUMENTS)
        ],
    )


def test_unknown_ids_decode_to_null(spark):
    token_ids = [[104, 105], [], None, [256], [-1], [104, None], [255]]
    decoded_df = ByteBpe(SINGLE_BYTE_RANKS).decode(
        spark.createDataFrame(zip(token_ids), "token_ids array<int>")
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
        b"\xff",
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256"):
        ByteBpe({b"a": 0})
