"""Append-only catalog tables written in atomic, named batches."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, regexp_extract
from pyspark.sql.types import StructType

from pagesift.scratch import is_one_of, sql_string
from pagesift.session import run_concurrently

_TABLE_NAME_RE = re.compile(r"(\w+\.)?\w+", re.ASCII)
_BATCH_NAME_RE = re.compile(r"[0-9a-z][0-9a-z-]*")
_PROPERTY_PREFIX = "pagesift."
# Prefix of the empty batches that mark an append as committed. Sorts after all numeric names.
_WRITE_MARKER_PREFIX = "written-"
# Smaller than the default so that multi-key scans can skip more row groups.
_ROW_GROUP_BYTES = 16 * 2**20
_DEFAULT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": _ROW_GROUP_BYTES}
# Parquet options for data sorted by a string column. The v2 writer delta-encodes strings, and
# small data pages let selective scans skip pages that cannot contain their keys.
SORTED_TEXT_WRITE_OPTIONS = _DEFAULT_WRITE_OPTIONS | {
    "parquet.writer.version": "v2",
    "parquet.page.row.count.limit": 2**13,
    "parquet.dictionary.page.size": 4 * 2**20,
    "parquet.compression.codec.zstd.level": 7,
}

_WriteOptions = Mapping[str, str | int]
_PartitionValues = tuple[tuple[str, str], ...]


def new_batch_name() -> str:
    """Generate a batch name that is unique across runs."""
    return uuid.uuid4().hex


def format_batch_name(batch_number: int) -> str:
    """Zero-pad a batch number so that names sort in numeric order."""
    return f"{batch_number:09d}"


@dataclass(frozen=True)
class BatchTable:
    """A managed Parquet table partitioned by ``batch`` and queryable through the catalog.

    Each batch is written to its own directory and then registered as a partition, so commits are
    atomic, concurrent jobs never share a directory, and data is never overwritten. Adding a batch
    is idempotent, which makes micro-batch retries safe.
    """

    spark: SparkSession
    name: str

    def __post_init__(self) -> None:
        _validate_table_name(self.name)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def ensure(
        self,
        schema: StructType,
        properties: Mapping[str, str] | None = None,
        split_by: str | None = None,
    ) -> BatchTable:
        """Create the table if it does not exist. ``split_by`` names a second partition column."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}, batch STRING) USING parquet"
            f" PARTITIONED BY ({', '.join(filter(None, ('batch', split_by)))})"
            + (f" TBLPROPERTIES {_properties_sql(properties)}" if properties else "")
        )
        return self

    def ensure_columns(self, schema: StructType) -> None:
        """Add any missing columns to the table. They are null in existing batches."""
        existing_columns = self.read().columns
        if missing := [field for field in schema if field.name not in existing_columns]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(missing).toDDL()})"
            )

    def ensure_view(self, name: str, query: str) -> None:
        """Create a view if it does not exist, substituting this table's name for ``{table}``."""
        _validate_table_name(name)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {name} AS {query.format(table=self.name)}"
        )

    def add(self, batch: str, df: DataFrame) -> None:
        """Write ``df`` as ``batch``. Do nothing if the batch already exists."""
        self._add(batch, {(): (df, _DEFAULT_WRITE_OPTIONS)})

    def add_parts(
        self,
        batch: str,
        split_by: str,
        partition_dfs: Mapping[str, DataFrame],
        get_options: Callable[[str], _WriteOptions] = lambda _: _DEFAULT_WRITE_OPTIONS,
    ) -> None:
        """Like ``add``, but write one DataFrame per ``split_by`` value concurrently."""
        writes = {
            ((split_by, value),): (df.drop(split_by), get_options(value))
            for value, df in partition_dfs.items()
        }
        self._add(batch, writes)

    def append(self, df: DataFrame, write_id: str) -> None:
        """Append ``df`` as the next batch, numbered from 1. Idempotent per ``write_id``."""
        marker = _WRITE_MARKER_PREFIX + write_id
        if not self._has(marker):
            location = f"LOCATION {sql_string(self._write(df, write_id))}"
            while not self._has(marker):
                partition = _partition_clause(
                    batch=format_batch_name(self.n_appended() + 1)
                )
                self._create(f"{partition} {location}", _partition_clause(batch=marker))

    def n_appended(self) -> int:
        return int(self.last_batch() or 0)

    def last_batch(self, before: str = _WRITE_MARKER_PREFIX) -> str | None:
        """Return the greatest batch name less than ``before``, if any."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}")
        names = partitions.select(
            regexp_extract("partition", "^batch=([^/]*)", 1).alias("name")
        )
        last = names.filter(col("name") < before).orderBy(desc("name")).first()
        return last and last.name

    def read(self, batches: Iterable[str] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column."""
        df = self.spark.table(self.name)
        return df if batches is None else df.filter(is_one_of("batch", batches))

    def read_appended(self, after: int, last: int) -> DataFrame:
        """Read the batches numbered from ``after`` (exclusive) to ``last`` (inclusive)."""
        return self.read().filter(
            col("batch").between(format_batch_name(after + 1), format_batch_name(last))
        )

    def properties(self) -> dict[str, str]:
        """Return the table properties set by ``ensure``."""
        return {
            key.removeprefix(_PROPERTY_PREFIX): bytes.fromhex(value).decode()
            for key, value in self.spark.sql(
                f"SHOW TBLPROPERTIES {self.name}"
            ).collect()
            if key.startswith(_PROPERTY_PREFIX)
        }

    def drop(self) -> None:
        """Drop the table and its catalog-managed data."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def _add(
        self,
        batch: str,
        writes: dict[_PartitionValues, tuple[DataFrame, _WriteOptions]],
    ) -> None:
        def write_partition(values: _PartitionValues) -> str:
            partition_spec = {"batch": batch, **dict(values)}
            df, options = writes[values]
            output_dir = self._write(df, "-".join(partition_spec.values()), options)
            return f"{_partition_clause(**partition_spec)} LOCATION {sql_string(output_dir)}"

        if not self._has(batch):
            self._create(
                *run_concurrently(
                    self.spark, *(partial(write_partition, values) for values in writes)
                )
            )

    def _has(self, batch: str) -> bool:
        if not _BATCH_NAME_RE.fullmatch(batch):
            raise ValueError(f"Not a batch name: {batch!r}")
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {_partition_clause(batch=batch)}"
        )
        return bool(partitions.collect())

    def _write(
        self,
        df: DataFrame,
        prefix: str,
        options: _WriteOptions = _DEFAULT_WRITE_OPTIONS,
    ) -> str:
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).collect()[0][0]
        output_dir = (
            f"{json.loads(metadata_json)['location']}/{prefix}-{uuid.uuid4().hex[:12]}"
        )
        df.write.options(**options).parquet(output_dir)
        return output_dir

    def _create(self, *partitions: str) -> None:
        """Register all partitions atomically, or none if another job already added any of them."""
        try:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(partitions)}")
        except AnalysisException as error:
            if error.getCondition() != "PARTITIONS_ALREADY_EXIST":
                raise


def _partition_clause(**values: str) -> str:
    return f"PARTITION ({', '.join(f'{key} = {sql_string(v)}' for key, v in values.items())})"


def _validate_table_name(name: str) -> None:
    if not _TABLE_NAME_RE.fullmatch(name):
        raise ValueError(f"Not a table name: {name!r}")


def _properties_sql(properties: Mapping[str, str]) -> str:
    # Hex-encode values because Spark redacts any that contain a word like "token" or "url".
    pairs = (
        f"{sql_string(_PROPERTY_PREFIX + key)} = '{value.encode().hex()}'"
        for key, value in properties.items()
    )
    return f"({', '.join(pairs)})"
