"""Linear-time byte-level BPE using longest-match search with backtracking.

Two tokens are compatible if applying BPE to their concatenated bytes yields the same two tokens. A
token sequence is the BPE encoding of its bytes if and only if all adjacent tokens are compatible
(Berglund and van der Merwe, 2023). Every prefix of a piece therefore has only one such sequence,
and a depth-first search that tries longer tokens first never visits a position twice.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from pagesift.llm.texts import map_texts, broadcast_model, unused_column_name

# Pre-tokenization pattern that the 50k vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Code points that became letters or digits after Unicode 16. tiktoken splits them as unassigned.
_NEWER_UNICODE_HEX_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_HEX_RANGES
)
# Check one wide range first to reject most characters before testing the many narrow ranges.
_NEWER_UNICODE_CHARACTER = re.compile(
    f"[{_NEWER_UNICODE_RANGES[0]}-{_NEWER_UNICODE_RANGES[-1]}](?<=[{_NEWER_UNICODE_RANGES}])"
)
_UNASSIGNED = "\uffff"

# Caches are cleared at this size, and long pieces are not cached. Neither limit affects results.
_MAX_CACHE_ENTRIES = 2**19
_MAX_CACHED_PIECE_LENGTH = 64
_NO_TOKEN = 2**31


class ByteBpe:
    """A byte-level BPE tokenizer whose merge ranks are also its token ids.

    Bytes are stored as Latin-1 strings, one character per byte, as the automaton only matches text.
    There are no special tokens. Encoding and decoding each take one pass with no shuffle.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must not have capturing groups")
        self._ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._spellings = {rank: token for token, rank in self._ids.items()}
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._shorter = {
            rank: self._longest_prefix(token) for token, rank in self._ids.items()
        }
        # The automaton reports end offsets, so match in reverse to find where each token starts.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self._ids.items():
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()
        self._known_pairs: dict[int, bool] = {}
        self._known_pieces: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a file with a Base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        lines = map(bytes.split, filter(None, file.read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, docs: DataFrame, column: str = "token_ids") -> DataFrame:
        """Add a column with the token ids of the full ``text``, empty for null or empty text.

        Duplicate rows are preserved, and an existing column of the same name is replaced.
        """
        tokenizer = broadcast_model(docs.sparkSession, self)
        ids = map_texts(
            lambda texts: tokenizer.value._encode_texts(texts), "array<int>"
        )
        return docs.withColumn(column, ids)

    def decode(
        self, df: DataFrame, ids: str = "token_ids", column: str = "decoded"
    ) -> DataFrame:
        """Add a column of decoded bytes, which is null if the ids are null or any id is unknown."""
        tokenizer = broadcast_model(df.sparkSession, self)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return tokenizer.value._decode_lists(id_lists)

        return df.withColumn(column, arrow_udf(decode_batch, "binary")(ids))

    def round_trip(self, docs: DataFrame, column: str = "decoded") -> DataFrame:
        """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
        tokenizer = broadcast_model(docs.sparkSession, self)
        temp_column = unused_column_name(docs, "both")

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = tokenizer.value._encode_texts(texts)
            return pc.make_struct(
                ids, tokenizer.value._decode_lists(ids), field_names=["ids", "bytes"]
            )

        tokenized = docs.withColumn(
            temp_column, map_texts(encode_and_decode, "ids array<int>, bytes binary")
        )
        output_columns = {
            "token_ids": col(temp_column)["ids"],
            column: col(temp_column)["bytes"],
        }
        return tokenized.withColumns(output_columns).drop(temp_column)

    def ids_of(self, text: str) -> list[int]:
        """Return the token ids of a single text without using Spark."""
        return array("i", self._encode_text(text)).tolist()

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._bytes)))
        tokens = self._bytes.take(pc.if_else(is_in_range, ids, None))
        joined = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, tokens), b"")
        return pc.if_else(id_lists.is_valid(), joined, None)

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        packed = list(map(self._encode_text, texts.to_pylist()))
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _encode_text(self, text: str) -> bytes:
        get_cached = self._known_pieces.get
        encode = self._encode_piece
        return b"".join(
            [get_cached(piece) or encode(piece) for piece in self._pieces(text)]
        )

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_CHARACTER.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(
            _NEWER_UNICODE_CHARACTER.sub(_UNASSIGNED, text)
        )
        return [text[match.start() : match.end()] for match in matches]

    def _encode_piece(self, piece: str) -> bytes:
        byte_str = piece.encode().decode("latin-1")
        ids = (
            [self._ids[byte_str]]
            if byte_str in self._ids
            else self._backtrack(byte_str)
        )
        packed = array("i", ids).tobytes()
        if len(byte_str) <= _MAX_CACHED_PIECE_LENGTH:
            _cache_put(self._known_pieces, piece, packed)
        return packed

    def _backtrack(self, piece: str) -> list[int]:
        # The longest token starting at each position, indexed by the number of remaining bytes.
        longest_match: list[int | None] = [None] * (len(piece) + 1)
        for end, token in self._automaton.iter(piece[::-1]):
            if longest_match[end + 1] is None:
                longest_match[end + 1] = token

        tokens: list[int] = []
        remaining = len(piece)
        token = longest_match[remaining]
        while remaining:
            if token is None:
                last_token = tokens.pop()
                remaining += len(self._spellings[last_token])
                token = self._shorter[last_token]
            elif not tokens or self._is_compatible(tokens[-1], token):
                tokens.append(token)
                remaining -= len(self._spellings[token])
                token = longest_match[remaining]
            else:
                token = self._shorter[token]
        return tokens

    def _is_compatible(self, left_id: int, right_id: int) -> bool:
        cache_key = left_id * _NO_TOKEN + right_id
        compatible = self._known_pairs.get(cache_key)
        if compatible is None:
            parts = [self._spellings[left_id], self._spellings[right_id]]
            compatible = self._merged("".join(parts)) == parts
            _cache_put(self._known_pairs, cache_key, compatible)
        return compatible

    def _merged(self, byte_str: str) -> list[str]:
        """Apply standard BPE: repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
        get_rank = self._ids.get
        parts = list(byte_str)
        ranks = [get_rank(a + b, _NO_TOKEN) for a, b in zip(parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) != _NO_TOKEN:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_TOKEN)
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_TOKEN)
        return parts

    def _longest_prefix(self, token: str) -> int | None:
        return next(
            (self._ids[p] for p in _proper_prefixes(token) if p in self._ids), None
        )


def _proper_prefixes(token: str) -> Iterator[str]:
    return (token[:length] for length in range(len(token) - 1, 0, -1))


def _cache_put(cache: dict, key: object, value: object) -> None:
    if len(cache) >= _MAX_CACHE_ENTRIES:
        cache.clear()
    cache[key] = value
