"""Join strategies that handle data skew.

Spark's size estimates are unreliable after ``explode``, so broadcasts are based on measured sizes.
A small side is broadcast; a large side is shuffled with its hot keys salted.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    BinaryType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from pagesift.operators.partitioning import repartition_by_keys, get_task_count
from pagesift.scratch import is_one_of, materialize

BROADCAST_SETTING = "spark.pagesift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

JoinKeys = str | Sequence[str]

# Per-row overhead for the hash table entry and a few numeric columns.
_ROW_BYTES = 64
# Keys are counted by hash bucket, which bounds the histogram size regardless of key cardinality.
_BUCKETS_PER_TASK = 16
# Maximum number of keys to inline as filter literals, which enables data skipping in scans.
_MAX_LITERALS = 64
# On a table clustered by the key, a filter with this many keys still prunes most row groups.
_MAX_FILTER_KEYS = 4096
# Bloom filter size, and the load at which its false positive rate approaches 50%.
_BLOOM_WORDS = 2**20
_MAX_KEYS_PER_WORD = 32


def shuffle_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames of any size. Assumes few rows per key on both sides."""
    return left.join(right.hint("merge"), _to_column_list(on), how)


def salted_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join by salting each side's hot keys and replicating the other side for every salt value."""
    on = _to_column_list(on)
    n_left_salts = _salt_count_per_key(left, on)
    n_right_salts = _salt_count_per_key(right, on) if how == "inner" else lit(1)
    left = _add_salt_columns(
        left, "_left_piece", n_left_salts, "_right_piece", n_right_salts
    )
    right = _add_salt_columns(
        right, "_right_piece", n_right_salts, "_left_piece", n_left_salts
    )
    salted_keys = [*on, "_left_piece", "_right_piece"]
    joined = shuffle_join(
        repartition_by_keys(left, *salted_keys), right, salted_keys, how
    )
    return joined.drop("_left_piece", "_right_piece")


@dataclass(frozen=True)
class SizedLookup:
    """One side of a join, together with measured upper bounds on its size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def measure(cls, df: DataFrame | SizedLookup) -> SizedLookup:
        """Measure a DataFrame that is cheap to re-read. An existing lookup is returned as is."""
        if isinstance(df, SizedLookup):
            return df
        row_bytes = " + ".join(
            [f"{_ROW_BYTES}L", *map(_value_size_sql, df.schema.fields)]
        )
        n_rows, n_bytes = df.selectExpr("count(*)", f"sum({row_bytes})").collect()[0]
        return cls(df, n_rows, n_bytes or 0)

    @classmethod
    def store(cls, df: DataFrame) -> SizedLookup:
        """Materialize a DataFrame, then measure it."""
        return cls.measure(materialize(df))

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast. False if broadcasts are disabled."""
        conf = self.frame.sparkSession.conf
        if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
            return False
        return self.n_bytes <= int(
            conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast hint if small, else a merge hint. Does not handle skew."""
        return self.frame.hint("broadcast" if self.is_small else "merge")

    def derive(
        self, transform: Callable[[DataFrame], DataFrame], growth: int = 1
    ) -> SizedLookup:
        """Transform the lookup and scale its size bounds, re-measuring only if it is not small.

        ``transform`` may add a few numeric columns and turn a row into at most ``growth`` rows.
        """
        derived = SizedLookup(
            transform(self.frame), self.n_rows * growth, self.n_bytes * growth
        )
        return derived if derived.is_small else SizedLookup.store(derived.frame)

    def keys(self, on: JoinKeys) -> SizedLookup:
        """Select the join keys. A large lookup is deduplicated, which may make it broadcastable."""
        if self.is_small:
            return self.derive(lambda df: df.select(*_to_column_list(on)))
        return SizedLookup.store(self.frame.select(*_to_column_list(on)).distinct())

    def may_start(self, text: Column, column: str) -> Column:
        """Build a scan predicate for ``text`` starting with any value of ``column``.

        May produce false positives, but never false negatives.
        """
        prefixes = self._few_texts(column)
        return reduce(or_, map(text.startswith, prefixes or ()), lit(prefixes is None))

    def join(self, df: DataFrame, on: JoinKeys, how: str = "inner") -> DataFrame:
        """Compute ``df.join(lookup, on, how)``, handling hot keys in ``df``.

        ``how`` is inner, left, left_semi or left_anti. An inner join may have hot keys on both
        sides. A large lookup costs one more pass over the keys of ``df``.
        """
        if self.is_small:
            return _broadcast_join(df, self.frame, _to_column_list(on), how)
        if how in ("inner", "left_semi"):
            df = self.sift(df, on)
        return salted_join(df, self.frame, on, how)

    def join_once(self, df: DataFrame, on: JoinKeys) -> DataFrame:
        """Run an inner ``join`` that evaluates ``df`` only once. Use for expensive inputs."""
        if self.is_small:
            return self.join(df, on)
        return salted_join(materialize(self.sift(df, on)), self.frame, on)

    def filter(self, df: DataFrame, on: JoinKeys) -> DataFrame:
        """Semi-join ``df`` with this lookup. Both sides may have hot keys."""
        return self.keys(on).join(df, on, "left_semi")

    def select_from(self, df: DataFrame, on: JoinKeys) -> DataFrame:
        """Semi-join like ``filter``, but scan ``df`` only once. Assumes it has no hot keys."""
        if self.is_small:
            return self.sift(df, on)
        keys = self.frame.select(*_to_column_list(on)).distinct()
        return shuffle_join(self.sift(df, on), keys, on, "left_semi")

    def select_in_place(self, df: DataFrame, on: JoinKeys) -> DataFrame:
        """Semi-join like ``select_from``, for wide rows whose keys are cheap to re-read.

        Only keys are shuffled, to find the few false positives from ``sift``. If there are too
        many to broadcast, full rows are shuffled too, but only those that may be false positives.
        """
        key_columns = _to_column_list(on)
        candidates = self.sift(df, on)
        if self.is_small:
            return candidates
        candidates = candidates.dropna(subset=key_columns)
        lookup_keys = self.frame.select(*key_columns)
        false_positives = SizedLookup.store(
            shuffle_join(candidates.select(*key_columns), lookup_keys, on, "left_anti")
        )
        confirmed = false_positives.sift(candidates, on, passing=False)
        if false_positives.is_small:
            return confirmed
        unconfirmed = false_positives.sift(candidates, on)
        return confirmed.unionByName(
            shuffle_join(unconfirmed, false_positives.frame, on, "left_anti")
        )

    def narrow(self, df: DataFrame, on: JoinKeys) -> SizedLookup:
        """Apply ``select_from`` to a table of numeric values with unique keys; return a lookup."""
        return self.derive(lambda _: self.select_from(df, on))

    def sift(self, df: DataFrame, on: JoinKeys, passing: bool = True) -> DataFrame:
        """Prefilter ``df``, without shuffling it, to the rows that may match this lookup.

        With ``passing=False``, return the complement. A few keys are inlined as a predicate, which
        lets a scan skip most of a sorted table. Larger key sets are broadcast or, if too large for
        that, approximated by a fixed-size Bloom filter.
        """
        key_columns = _to_column_list(on)
        if self.n_rows > _BLOOM_WORDS * _MAX_KEYS_PER_WORD:
            return df.filter(lit(passing))
        if (
            passing
            and len(key_columns) == 1
            and (literals := self._few_texts(key_columns[0]))
        ):
            return df.filter(is_one_of(key_columns[0], literals))
        strategy = _broadcast_join if self.is_small else _bloom_join
        return strategy(
            df,
            self.frame.select(*key_columns),
            key_columns,
            "semi" if passing else "anti",
        )

    def seeker(self, column: str) -> Callable[[DataFrame], DataFrame]:
        """Return a prefilter like ``sift`` with more effective data skipping.

        Intended for tables clustered on a string column by ``range_partition_and_sort``.
        """
        if self.is_small:
            keys = self.frame.select(column).dropna()
            if self.n_rows > _MAX_FILTER_KEYS:
                keys = keys.distinct().limit(_MAX_FILTER_KEYS + 1)
            key_values = sorted({key for (key,) in keys.collect()})
            if len(key_values) <= _MAX_FILTER_KEYS:
                return lambda df: df.filter(is_one_of(column, key_values))
        return lambda df: self.sift(df, column)

    def _few_texts(self, column: str) -> list[str] | None:
        """Collect a string column's distinct values if few enough to inline, else return None."""
        is_string = isinstance(self.frame.schema[column].dataType, StringType)
        if not (is_string and self.is_small and self.n_rows <= _MAX_LITERALS):
            return None
        return sorted(
            {value for (value,) in self.frame.select(column).collect()} - {None}
        )


def _to_column_list(columns: JoinKeys) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def _value_size_sql(field: StructField) -> str:
    data_type = field.dataType
    if isinstance(data_type, (NumericType, TimestampType)):
        return "8"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    # Each element of a nested value needs an offset and padding in addition to its content.
    return f"16 + 4L * coalesce(octet_length(string(`{field.name}`)), 0)"


def _key_hash_sql(columns: Sequence[str]) -> str:
    """Return SQL for a 64-bit key hash that is consistent across integer widths."""
    return f"xxhash64({', '.join(f'string(`{column}`)' for column in columns)})"


def _broadcast_join(
    left: DataFrame, small: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Broadcast join on the hash of the join key, then check the key itself for equality.

    Spark probes a hash table with one numeric key several times faster than one with string keys.
    The equality check is wrapped in ``coalesce`` so Spark does not add it back to the join key.
    """
    if len(on) == 1 and isinstance(small.schema[on[0]].dataType, NumericType):
        return left.join(broadcast(small), on, how)
    aliases = {key: f"_small_{key}" for key in on}
    is_equal = " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
    condition = f"{_key_hash_sql(on)} = {_key_hash_sql(list(aliases.values()))} AND coalesce({is_equal}, false)"
    right = broadcast(small.dropna(subset=on).withColumnsRenamed(aliases))
    return left.join(right, expr(condition), how).drop(*aliases.values())


def _bloom_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Filter ``left`` using a broadcast Bloom filter of the keys in ``right``.

    Each key sets three bits in one of a fixed number of 64-bit words.
    """
    key_hash = _key_hash_sql(on)
    word_index = f"pmod({key_hash}, {_BLOOM_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = right.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    return left.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )


def _salt_count_per_key(df: DataFrame, on: list[str]) -> Column:
    """Return the number of salt values for each row's key: 1 for all but the hot keys.

    Each salt covers a quarter of the average rows per task, since several may land in one task.
    """
    n_tasks = get_task_count(df.sparkSession)
    n_buckets = n_tasks * _BUCKETS_PER_TASK
    bucket = expr(f"int(pmod({_key_hash_sql(on)}, {n_buckets}))")
    counts = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(sum(counts.values()) / n_tasks / 4, 1)
    salt_counts = [
        math.ceil(counts.get(bucket_id, 1) / rows_per_salt)
        for bucket_id in range(n_buckets)
    ]
    return get(from_json(lit(json.dumps(salt_counts)), "array<int>"), bucket)


def _add_salt_columns(
    df: DataFrame,
    salt_column: str,
    n_salts: Column,
    other_salt_column: str,
    n_other_salts: Column,
) -> DataFrame:
    # The salt is independent of row order, so it is deterministic across task retries. The
    # partition ID distinguishes identical rows in different partitions.
    hash_columns = [
        c.name for c in df.schema if isinstance(c.dataType, (NumericType, StringType))
    ]
    salted = df.withColumn(
        salt_column, pmod(F.hash(spark_partition_id(), *hash_columns), n_salts)
    )
    return salted.withColumn(
        other_salt_column, explode(sequence(lit(0), n_other_salts - 1))
    )
