"""Damerau-Levenshtein distance, where an adjacent transposition is one edit (Damerau, 1964).

This is the restricted variant (optimal string alignment): no substring is edited twice. Spark's
``levenshtein`` does not support transpositions.
"""

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

MAX_EDITS = 2


def bounded_distance(left: str, right: str, budget: int = MAX_EDITS) -> int:
    """Return the edit distance, capped at ``budget + 1``. Runtime is linear in the word length."""
    if left == right:
        return 0
    if budget == 0 or abs(len(left) - len(right)) > budget:
        return budget + 1
    prefix_len = len(commonprefix((left, right)))
    left = left[prefix_len:]
    right = right[prefix_len:]
    if not left or not right:
        return len(left) + len(right)
    suffix_pairs = [(left[1:], right[1:]), (left[1:], right), (left, right[1:])]
    if left[:2] == right[1::-1]:
        suffix_pairs.append((left[2:], right[2:]))
    return 1 + min(bounded_distance(*pair, budget - 1) for pair in suffix_pairs)


@arrow_udf(IntegerType())
def edits_between(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the edit distance between two string columns, capped at ``MAX_EDITS + 1``."""
    return pa.array(
        map(bounded_distance, left.to_pylist(), right.to_pylist()), pa.int32()
    )
