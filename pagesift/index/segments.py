"""Segments: the partitions of a stored index, each covering a range of its writes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pagesift.sources.batch_table import BatchTable, format_batch_name

# With fewer segments than this, merging is not worth the cost.
_MIN_SEGMENTS_TO_MERGE = 4


class Segment(NamedTuple):
    """A range of write numbers from ``after`` (exclusive) to ``last`` (inclusive)."""

    after: int
    last: int

    @property
    def name(self) -> str:
        """The partition name, which sorts by last write and then by number of writes."""
        return f"{format_batch_name(self.last)}-{format_batch_name(self.last - self.after)}"


def get_covering_segments(table: BatchTable) -> list[Segment]:
    """Return the longest segments that together cover a table's writes from first to latest."""
    segments: list[Segment] = []
    name = table.last_batch()
    while name:
        last_write, n_writes = map(int, name.split("-"))
        segments.insert(0, Segment(last_write - n_writes, last_write))
        name = last_write > n_writes and table.last_batch(
            before=format_batch_name(last_write - n_writes + 1)
        )
    return segments


def count_segments_to_keep(sizes: Sequence[int], new_size: int) -> int:
    """Return how many segments stay unmerged when one with ``new_size`` pages is appended.

    The new segment is merged with trailing segments that are at most twice its accumulated size.
    This keeps both the segment count and the number of times a page is indexed logarithmic.
    """
    n_retained = len(sizes)
    while (
        len(sizes) >= _MIN_SEGMENTS_TO_MERGE
        and n_retained
        and sizes[n_retained - 1] <= 2 * new_size
    ):
        n_retained -= 1
        new_size += sizes[n_retained]
    return n_retained
