"""Storage backends for OCR result files: a file system, or a table with one row per file."""

from __future__ import annotations

import errno
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType

from pagesift.operators.joins import SizedLookup
from pagesift.operators.partitioning import (
    repartition_if_skewed,
    repartition_by_row_count,
    repartition_by_keys,
)
from pagesift.schemas import TIMESTAMP, LONG, COMPRESSED_FILE_SCHEMA, TEXT, build_schema
from pagesift.scratch import materialize
from pagesift.sources.compression import unpack
from pagesift.sources.patterns import (
    PatternTable,
    get_literal_prefix,
    matches_glob,
    may_contain_matches,
)

_ENTRY_SCHEMA = build_schema(
    path=TEXT, modified_at=TIMESTAMP, size_bytes=LONG, is_folder=BooleanType()
)
_BUCKET_URI_RE = re.compile(r"\w+://\w[\w.@-]*(:\d+)?/", re.ASCII)
_BATCH_BYTES = 16 * 2**20
_FILES_PER_TASK = 2_000
_ENTRIES_PER_BATCH = 10_000


class Storage(ABC):
    """Lists and reads whole files. No file is skipped for being empty or because of its name."""

    @abstractmethod
    def match(self, pattern: str) -> DataFrame:
        """Return ``path, modified_at, size_bytes`` for the files matching a glob pattern."""

    @abstractmethod
    def match_each(self, patterns: PatternTable) -> DataFrame:
        """Return a ``pattern, path`` row for each pattern and each file that matches it."""

    @abstractmethod
    def fetch(self, paths: DataFrame | SizedLookup) -> DataFrame:
        """Return ``path, modified_at, payload`` for a ``path`` column of distinct, literal paths.

        Missing files are omitted. Files that cannot be read or decompressed get a null payload.
        """

    @abstractmethod
    def read(self, pattern: str) -> DataFrame:
        """``fetch`` the files matching a glob. Each gets a row, even if deleted after listing."""


class TableStorage(Storage):
    """Files archived as rows: ``path, modified_at`` and text ``payload`` or raw ``content``."""

    def __init__(self, files: DataFrame):
        self._files = files
        self._is_text = "payload" in files.columns

    def match(self, pattern: str) -> DataFrame:
        size = octet_length("payload" if self._is_text else "content").cast("long")
        matched_files = self._files.where(matches_glob(col("path"), pattern))
        return matched_files.select("path", "modified_at", size.alias("size_bytes"))

    def match_each(self, patterns: PatternTable) -> DataFrame:
        return patterns.fitting(self._files)

    def fetch(self, paths: DataFrame | SizedLookup) -> DataFrame:
        files = SizedLookup.measure(paths).select_in_place(self._files, "path")
        return self._texts(repartition_if_skewed(files, "path"))

    def read(self, pattern: str) -> DataFrame:
        return self._texts(
            repartition_if_skewed(
                self._files.where(matches_glob(col("path"), pattern)), "path"
            )
        )

    def _texts(self, files: DataFrame) -> DataFrame:
        return files if self._is_text else unpack(files)


class FileStorage(Storage):
    """Files on any file system that Arrow supports: local mounts, HDFS, GCS, S3 or Azure.

    Listing and reading run on executors; paths are never collected to the driver. ``mounts`` maps
    path prefixes to physical locations, such as ``{"gs://": "/mnt/buckets/"}``.
    """

    def __init__(self, spark: SparkSession, mounts: Mapping[str, str] | None = None):
        self._spark = spark
        self._files = _FileSystems(dict(mounts or {}))

    def match(self, pattern: str) -> DataFrame:
        root, slash, _ = get_literal_prefix(pattern).rpartition("/")
        if not slash:
            raise ValueError(f"A file pattern must begin with a folder: {pattern!r}")

        def prune_dirs(dirs: DataFrame, level: int) -> DataFrame:
            depth = root.count("/") + level
            return dirs.where(may_contain_matches(col("path"), depth, pattern))

        roots = self._spark.range(1).select(lit(root).alias("path"))
        return self._walk(roots, prune_dirs, are_trusted=True).where(
            matches_glob(col("path"), pattern)
        )

    def match_each(self, patterns: PatternTable) -> DataFrame:
        def prune_dirs(dirs: DataFrame, _: int) -> DataFrame:
            return patterns.promising(dirs)

        return patterns.fitting(
            self._walk(patterns.folders(), prune_dirs, are_trusted=False)
        )

    def fetch(self, paths: DataFrame | SizedLookup) -> DataFrame:
        return self._read(SizedLookup.measure(paths), are_listed=False)

    def read(self, pattern: str) -> DataFrame:
        return self._read(SizedLookup.measure(self.match(pattern)), are_listed=True)

    def _walk(
        self,
        dirs: DataFrame,
        prune_dirs: Callable[[DataFrame, int], DataFrame],
        are_trusted: bool,
    ) -> DataFrame:
        """List files breadth-first, descending into the subdirectories ``prune_dirs`` returns."""
        list_dirs = partial(self._files.list_folders, are_trusted=are_trusted)
        listings = []
        while not listings or not dirs.isEmpty():
            listings.append(
                materialize(
                    repartition_by_keys(dirs, "path").mapInArrow(
                        list_dirs, _ENTRY_SCHEMA
                    )
                )
            )
            dirs = prune_dirs(
                listings[-1].where("is_folder").select("path"), len(listings)
            )
        return (
            reduce(DataFrame.unionByName, listings)
            .where("NOT is_folder")
            .drop("is_folder")
        )

    def _read(self, paths: SizedLookup, are_listed: bool) -> DataFrame:
        repartitioned = repartition_by_row_count(
            paths.frame.select("path"), "path", paths.n_rows, _FILES_PER_TASK
        )
        return unpack(
            repartitioned.mapInArrow(
                partial(self._files.read_files, are_listed), COMPRESSED_FILE_SCHEMA
            )
        )


class _FileSystems:
    """Executor-side I/O for ``FileStorage``. Each task opens one client per bucket or host."""

    def __init__(self, mounts: dict[str, str]):
        self._mounts = mounts
        self._clients: dict[str, tuple[fs.FileSystem, str]] = {}

    def list_folders(
        self, batches: Iterator[pa.RecordBatch], are_trusted: bool = True
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(_ENTRY_SCHEMA)
        entries = (
            {
                "path": f"{directory}/{entry.base_name}",
                "modified_at": entry.mtime,
                "size_bytes": entry.size,
                "is_folder": entry.type == fs.FileType.Directory,
            }
            for batch in batches
            for directory in batch["path"].to_pylist()
            if are_trusted or _is_valid_file_path(f"{directory}/*")
            for entry in self._entries(directory)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    def read_files(
        self, are_listed: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(COMPRESSED_FILE_SCHEMA)
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        if are_listed:
            records = (self._read_file(path) or {"path": path} for path in paths)
        else:
            records = filter(
                None, map(self._read_file, filter(_is_valid_file_path, paths))
            )
        buffer, n_bytes = [], 0
        for record in records:
            buffer.append(record)
            n_bytes += len(record.get("content", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    def _entries(self, directory: str) -> Iterator[fs.FileInfo]:
        """List a directory, lazily if it is local. Arrow can only list remote ones eagerly."""
        client, location = self._locate(directory + "/")
        if not isinstance(client, fs.LocalFileSystem):
            yield from client.get_file_info(
                fs.FileSelector(location, allow_not_found=True)
            )
        elif os.path.isdir(location):
            with os.scandir(location) as entries:
                yield from (client.get_file_info(entry.path) for entry in entries)

    def _read_file(self, path: str) -> dict | None:
        """Read a file into a record, or return ``None`` if it does not exist.

        A permission error gives a record without content. Other errors propagate so Spark retries.
        """
        client, location = self._locate(path)
        try:
            info = client.get_file_info(location)
            if info.type != fs.FileType.File:
                return None
            with client.open_input_file(location) as file:
                return {"path": path, "modified_at": info.mtime, "content": file.read()}
        except PermissionError:
            return {"path": path}
        except OSError as error:
            if error.errno in (errno.ENAMETOOLONG, errno.ENOENT):
                return None
            raise

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        for prefix, target in self._mounts.items():
            if path.startswith(prefix):
                path = target + path.removeprefix(prefix)
                break
        scheme, is_uri, rest = path.partition("://")
        if not is_uri or "/" in scheme or scheme == "file":
            return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix(
                "file:"
            )
        # Parse only the bucket as a URI, because object keys may contain "%", "?" or spaces.
        bucket, _, object_key = rest.partition("/")
        bucket_uri = f"{scheme}://{bucket}"
        if bucket_uri not in self._clients:
            self._clients[bucket_uri] = fs.FileSystem.from_uri(bucket_uri)
        client, base_path = self._clients[bucket_uri]
        return client, f"{base_path.rstrip('/')}/{object_key}"


def _is_valid_file_path(path: str) -> bool:
    """Reject malformed paths and path traversal, since paths come from untrusted messages."""
    parts = path.split("/")
    is_uri = parts[0].endswith(":") and parts[0] != "file:"
    has_invalid_bucket = is_uri and not _BUCKET_URI_RE.match(path)
    return not (has_invalid_bucket or ".." in parts or "\0" in path or not parts[-1])
