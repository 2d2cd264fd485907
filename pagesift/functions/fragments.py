"""Highlight fragments: short snippets of a page with the matching words tagged."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

MAX_FRAGMENTS = 5
FRAGMENT_CHARS = 100
OPEN_MARK, CLOSE_MARK = "<em>", "</em>"


def word_offsets(text: str, words: Sequence[str]) -> tuple[list[int], list[int]]:
    """Return the start and end character offsets of the words tokenized from ``text``."""
    starts, ends = [], [0]
    for word in words:
        starts.append(text.index(word, ends[-1]))
        ends.append(starts[-1] + len(word))
    return starts, ends[1:]


def extract_fragments(
    text: str, starts: Sequence[int], ends: Sequence[int], matches: Sequence[int]
) -> list[str]:
    """Return the highlighted fragments of ``text`` with the most ``matches`` (word positions).

    Matches that fit into one fragment form a cluster. The largest clusters are kept, in text
    order, and padded with whole words without overlapping each other or including another match.
    """
    clusters: list[list[int]] = []
    for match in matches:
        if clusters and ends[match] - starts[clusters[-1][0]] <= FRAGMENT_CHARS:
            clusters[-1].append(match)
        else:
            clusters.append([match])

    top_indices = sorted(range(len(clusters)), key=lambda i: -len(clusters[i]))[
        :MAX_FRAGMENTS
    ]
    fragments = []
    last_pos = -1
    for i in sorted(top_indices):
        cluster = clusters[i]
        min_pos = max(last_pos, clusters[i - 1][-1] if i else -1) + 1
        max_pos = (clusters[i + 1][0] if i + 1 < len(clusters) else len(starts)) - 1
        padding = max(FRAGMENT_CHARS - (ends[cluster[-1]] - starts[cluster[0]]), 0)
        first_pos = max(bisect_left(starts, starts[cluster[0]] - padding // 2), min_pos)
        last_fitting_pos = bisect_right(ends, starts[first_pos] + FRAGMENT_CHARS) - 1
        last_pos = max(min(last_fitting_pos, max_pos), cluster[-1])

        parts, cursor = [], starts[first_pos]
        for match in cluster:
            word = text[starts[match] : ends[match]]
            parts += [text[cursor : starts[match]], OPEN_MARK, word, CLOSE_MARK]
            cursor = ends[match]
        fragments.append("".join(parts) + text[cursor : ends[last_pos]])
    return fragments
