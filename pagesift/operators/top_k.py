"""Top-k rows per group, without shuffling an entire group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

SortOrder = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(df: DataFrame, keys: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle (a partial window group
    limit), but only up to a configured threshold. For larger ``k``, a salted pass is used instead.
    """
    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        salted = df.withColumn("_task", spark_partition_id())
        df = _rank_and_limit(salted, [*keys, "_task"], order, k).drop("_task", "rank")
    return _rank_and_limit(df, keys, order, k)


def top_k_with_total(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    sum_column: str | None = None,
) -> DataFrame:
    """Return ``top_k`` with each group's ``total``: its row count or the sum of ``sum_column``.

    Expects ``shard_by_hash`` output. Each shard is limited and totalled independently, so the full
    input is computed once and is not shuffled again.
    """
    row_value = col(sum_column) if sum_column else lit(1)
    shard_top_k = _rank_and_limit(df, [*keys, "shard"], order, k, row_value)
    shard_total = when(col("rank") == 1, col("total"))
    return _rank_and_limit(shard_top_k, keys, order, k, shard_total).drop("shard")


def collect_in_rank_order(column: str) -> Column:
    """Collect one column of a ``top_k`` group (at most ``k`` rows) into an array ordered by rank."""
    return sort_array(collect_list(struct("rank", column)))[column]


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    sum_column: Column | None = None,
) -> DataFrame:
    if k < 1:
        raise ValueError(f"At least one row must be asked for, not {k}")
    window = Window.partitionBy(*keys).orderBy(*order)
    new_columns = {"rank": row_number().over(window)}
    if sum_column is not None:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_columns["total"] = F.sum(sum_column).over(unbounded_window)
    return df.withColumns(new_columns).filter(col("rank") <= k)
