"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="pagesift-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create a database in the scratch directory for one run's tables and return its name."""
    name = f"pagesift_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {sql_string(new_scratch_path(spark, 'tables'))}"
    )
    return name


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the scratch directory so it can be reused without recomputation."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``frame`` as Parquet, giving large results compression and column pruning."""
    staging_dir = new_scratch_path(frame.sparkSession, "stage")
    frame.write.parquet(staging_dir, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(staging_dir)


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Build the equivalent of ``isin`` for many strings with a single JVM call."""
    in_list = ", ".join(map(sql_string, values))
    return expr(f"`{column}` IN ({in_list})") if in_list else lit(False)
