"""Path globs: ``**`` matches any text, ``*`` any text without ``/``, ``?`` one such character."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    split,
    transform,
)

from pagesift.operators.joins import SizedLookup

_WILDCARD_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
_WILDCARD_RE = re.compile(r"(\*\*|\*|\?)")


def get_literal_prefix(pattern: str) -> str:
    """Return the text before the first wildcard."""
    return _WILDCARD_RE.split(pattern, maxsplit=1)[0]


def matches_glob(path: Column, pattern: str) -> Column:
    """Test whether the full path matches. The separate prefix check allows predicate pushdown."""
    return path.startswith(get_literal_prefix(pattern)) & path.rlike(
        rf"(?s)^{_glob_to_regex(pattern)}\z"
    )


def may_contain_matches(directory: Column, depth: int, pattern: str) -> Column:
    """Test whether ``directory``, whose path has ``depth`` slashes, may have matches under it."""
    dir_pattern = "/".join(pattern.split("/")[: depth + 1])
    if "**" in dir_pattern:
        return matches_glob(directory, dir_pattern[: dir_pattern.index("**") + 2])
    return matches_glob(directory, dir_pattern) & (dir_pattern != pattern)


class PatternTable:
    """Matches paths against any number of globs from a ``pattern`` column.

    An equi-join on the literal prefix limits each path to the patterns whose prefix it shares.
    """

    def __init__(self, patterns: DataFrame):
        prefix = regexp_extract("pattern", r"^[^*?]*", 0).alias("start")
        self._patterns = SizedLookup.store(
            patterns.select("pattern", prefix).distinct()
        )
        prefix_lengths = self._patterns.frame.select(F.length("start")).distinct()
        self._start_lengths = [length for (length,) in prefix_lengths.collect()]

    def folders(self) -> DataFrame:
        """Return the deepest literal directory of each pattern as distinct ``path`` rows."""
        base_dir = regexp_extract("start", r"(?s)^(.*)/", 1).alias("path")
        return self._patterns.frame.select(base_dir).distinct()

    def fitting(self, files: DataFrame) -> DataFrame:
        """Return a ``pattern, path`` row for each file and each pattern it matches."""
        escaped = regexp_replace("pattern", r"[\p{Punct}&&[^*?]]", r"\\$0")

        def translate_single_wildcards(part: Column) -> Column:
            for wildcard in "*?":
                part = replace(part, lit(wildcard), lit(_WILDCARD_TO_REGEX[wildcard]))
            return part

        parts = transform(split(escaped, r"\*\*"), translate_single_wildcards)
        regex = concat(
            lit("(?s)^"), array_join(parts, _WILDCARD_TO_REGEX["**"]), lit(r"\z")
        )
        return self._with_start(files).filter(rlike("path", regex)).distinct()

    def promising(self, directories: DataFrame) -> DataFrame:
        """Return the ``path`` of each directory that may have matches under it."""
        depth, pattern_depth = (
            regexp_count(column, lit("/")) for column in ("path", "pattern")
        )
        should_descend = col("pattern").contains("**") | (depth < pattern_depth)
        return (
            self._with_start(directories)
            .filter(should_descend)
            .select("path")
            .distinct()
        )

    def _with_start(self, df: DataFrame) -> DataFrame:
        prefix_lengths = lit(self._start_lengths).cast("array<int>")
        prefixes = array_distinct(transform(prefix_lengths, lambda n: left("path", n)))
        path_prefixes = df.select("path", explode(prefixes).alias("start"))
        return self._patterns.join(path_prefixes, "start").select("pattern", "path")


def _glob_to_regex(pattern: str) -> str:
    return "".join(
        _WILDCARD_TO_REGEX.get(part) or re.escape(part)
        for part in _WILDCARD_RE.split(pattern)
    )
