"""Partitioning helpers for stages whose cost Spark cannot estimate from their input size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Skew threshold: a task with more than this multiple of the average rows per core is a straggler.
_MAX_TASKS_PER_CORE = 2


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a wide stage: the shuffle partition count, at least one per core.

    Spark's default of 200 partitions is meant for clusters, so it is ignored in local mode.
    """
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_PARTITIONS_SETTING, None) is None
    ):
        return sc.defaultParallelism
    return max(int(spark.conf.get(_PARTITIONS_SETTING)), sc.defaultParallelism)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition before a step that explodes rows, where coalescing small partitions would hurt."""
    return df.repartition(get_task_count(df.sparkSession), *keys)


def repartition_by_row_count(
    df: DataFrame, unique_key: str, n_rows: int, rows_per_task: int
) -> DataFrame:
    """Hash-partition a known number of rows into partitions of bounded size, at least one per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, n_rows // rows_per_task), unique_key)


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan across all cores, unless it already has more partitions than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, unique_key)
        if df.rdd.getNumPartitions() <= n_cores
        else df
    )


def repartition_if_skewed(df: DataFrame, unique_key: str) -> DataFrame:
    """Like ``ensure_parallelism``, for wide rows: count per partition and shuffle only if skewed."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    partition_sizes = (
        df.select(spark_partition_id().alias("split")).groupBy("split").count()
    )
    max_size, n_rows = (
        partition_sizes.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    return (
        df.repartition(n_cores, unique_key)
        if max_size * n_cores > _MAX_TASKS_PER_CORE * n_rows
        else df
    )


def range_partition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by the keys to enable data skipping on the output files."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def shard_by_hash(df: DataFrame, column: str) -> DataFrame:
    """Assign each row a ``shard`` by hashing a column, and repartition to one shard per task.

    Aggregates and windows whose keys include ``shard`` then run without another shuffle.
    """
    n_shards = get_task_count(df.sparkSession)
    shard = pmod(F.hash(column), lit(n_shards))
    return df.withColumn("shard", shard).repartitionById(n_shards, "shard")
