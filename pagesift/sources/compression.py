"""Decompress file contents to text, choosing the codec by file extension."""

import bz2
import gzip
import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from pagesift.schemas import TEXT, build_schema

PLAIN = "none"
COMPRESSION_BY_SUFFIX = {
    ".gz": "gzip",
    ".bz2": "bzip2",
    ".deflate": "deflate",
    ".zip": "zip",
}

_BATCH_CHARACTERS = 4 * 2**20
# Exceptions the standard library raises for truncated, corrupt or encrypted archives.
_DECOMPRESSION_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    OverflowError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
)


def detect_compression(path: Column) -> Column:
    """Return the codec name for a path's file extension (case-insensitive)."""
    codec_cases = [
        when(path.rlike(rf"(?i)\{suffix}\z"), codec)
        for suffix, codec in COMPRESSION_BY_SUFFIX.items()
    ]
    return coalesce(*codec_cases, lit(PLAIN))


def unpack(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its decompressed UTF-8 text, ``payload`` (null if corrupt).

    Archive members are concatenated before decoding, and invalid bytes become U+FFFD. Output is
    emitted in batches of a few megabytes, regardless of the compression ratio.
    """
    with_codec = files.withColumn("_compression", detect_compression(col("path")))
    schema = StructType([*files.drop("content").schema, *build_schema(payload=TEXT)])
    return with_codec.mapInArrow(_decompress_batches, schema)


def _unzip(content: bytes) -> bytes:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        entries = sorted(archive.infolist(), key=lambda entry: entry.header_offset)
        return b"".join(archive.read(entry) for entry in entries)


def _decompress_members(decompressor_factory: Callable, content: bytes) -> bytes:
    """Decompress all members, rejecting corrupt trailing data that one-shot functions ignore."""
    members = []
    while content:
        decompressor = decompressor_factory()
        members.append(decompressor.decompress(content))
        if not decompressor.eof:
            raise EOFError("The archive is cut short")
        content = decompressor.unused_data
    return b"".join(members)


_DECOMPRESSORS = {
    PLAIN: bytes,
    "gzip": gzip.decompress,
    "bzip2": partial(_decompress_members, bz2.BZ2Decompressor),
    "deflate": partial(_decompress_members, zlib.decompressobj),
    "zip": _unzip,
}


def _decompress_text(compression: str, content: bytes | None) -> str | None:
    if content is None or (not content and compression != PLAIN):
        return None
    try:
        return _DECOMPRESSORS[compression](content).decode("utf-8", "replace")
    except _DECOMPRESSION_ERRORS:
        return None


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns(["_compression", "content"])
        payloads = []
        n_chars = 0
        compressed_files = zip(batch["_compression"].to_pylist(), batch["content"])
        for end, (compression, content) in enumerate(compressed_files, 1):
            payloads.append(_decompress_text(compression, content.as_py()))
            n_chars += len(payloads[-1] or "")
            if n_chars >= _BATCH_CHARACTERS or end == len(batch):
                chunk = passthrough[end - len(payloads) : end]
                yield chunk.append_column("payload", pa.array(payloads, pa.string()))
                payloads, n_chars = [], 0
