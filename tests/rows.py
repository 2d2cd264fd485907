"""Test helpers for comparing DataFrames and inspecting query execution."""

import math
from collections import Counter
from contextlib import redirect_stdout, suppress
from datetime import datetime
from io import StringIO
from pathlib import Path

from pyspark.sql import DataFrame


def collect_rows(df):
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order. Callable expected values act as predicates."""
    actual, expected = (
        collect_rows(t) if isinstance(t, DataFrame) else list(t)
        for t in (actual, expected)
    )
    if _are_exactly_equal(actual, expected):
        return
    columns = sorted({name for row in expected[:1] for name in row})
    predicate_columns = {
        name for row in expected for name, value in row.items() if callable(value)
    }
    float_columns = {
        name for row in expected for name, value in row.items() if type(value) is float
    }
    sort_columns = sorted(
        set(columns) - predicate_columns, key=lambda name: (name in float_columns, name)
    )

    def row_sort_key(row):
        return [_sort_key(row[name]) for name in sort_columns]

    assert not actual or sorted(actual[0]) == columns, f"columns differ in {actual[0]}"
    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        mismatches = actual_row != expected_row and [
            n for n in columns if not _matches_expected(actual_row[n], expected_row[n])
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ:\n  {str(actual_row)[:900]}\n  {str(expected_row)[:900]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _are_exactly_equal(actual, expected):
    """Check exact equality as a fast path for large tables without nesting, predicates or float tolerance."""
    try:
        left, right = (
            Counter(frozenset(row.items()) for row in t) for t in (actual, expected)
        )
    except TypeError:
        return False
    return left.items() == right.items()


def _sort_key(value):
    return repr(value.timestamp() if isinstance(value, datetime) else value)


def _matches_expected(value, expected):
    if callable(expected):
        return expected(value)
    if isinstance(expected, float) and value is not None:
        return math.isclose(value, expected, rel_tol=1e-10, abs_tol=1e-10)
    return value == expected


def get_physical_plan(df):
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_scanned_rows(df):
    """Count the rows output by file scans, before filtering. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def measure_shuffle_bytes(spark, action):
    """Run an action and return the total size of its shuffle files. Requires a local session."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for local_dir in disk_block_manager.localDirsString():
            for path in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )
