"""Reference DuckDB queries that the tests use to verify the relational jobs' output."""

from __future__ import annotations

from importlib.resources import files


def get_statements() -> dict[str, str]:
    """Return SQL statements keyed by job name. Each input table needs a view of the same name."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return dict(
        sorted((file.name.removesuffix(".sql"), file.read_text()) for file in sql_files)
    )
