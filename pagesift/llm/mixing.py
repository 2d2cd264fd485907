"""Mix sources to target weights with hash-based sampling, using only Spark expressions.

Each document has a deterministic sampling hash (``draw``). A source is repeated in full as many
times as its target allows, and documents hashing below a threshold get one extra copy. The
threshold is found with nested histograms of word counts by hash, refining only the bucket where the
budget runs out. Documents are never sorted or shuffled by source, and a smaller mix is a subset of
any larger one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from pagesift.operators.joins import SizedLookup, shuffle_join
from pagesift.scratch import materialize, stage

_WORD = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 60
_BITS_PER_LEVEL = 10


def cyclic_weights(*weights: float) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(array(*map(lit, weights)), source_index % len(weights))


@dataclass(frozen=True)
class SamplingPlan:
    """Per-document copy counts for a table with ``doc_id``, ``text`` and ``source`` columns."""

    sized: DataFrame
    sources: SizedLookup
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight: Column,
        fraction: float = 1.0,
        max_repeats: int = 3,
        seed: int = 0,
    ) -> SamplingPlan:
        """Allocate ``fraction`` times the total word count to sources in proportion to ``weight``.

        ``weight`` is evaluated on one row per ``source`` with its ``source_size``; null and
        negative weights are treated as 0. Each target is capped at ``max_repeats`` times the source
        size, and the excess is redistributed to the other sources by weight. Words are delimited by
        ASCII whitespace, and a null text has none. A null source is treated as a regular source.

        Documents are never split, and each source ends up within half a document of its target.
        Rows with the same ID and text share a hash, so they count as one document for this bound.
        """
        if fraction < 0 or max_repeats < 1:
            raise ValueError(
                "The share must not be negative, and one repeat must be allowed"
            )
        n_words = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
        cols = (
            _source_key().alias("key"),
            n_words.alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
        doc_sizes = stage(docs.select("doc_id", "source", *cols))
        totals = doc_sizes.groupBy("key", "source").agg(
            F.sum("size").alias("source_size")
        )
        targets = _allocate_source_targets(totals, weight, fraction, max_repeats)
        full_passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = materialize(targets.withColumn("passes", full_passes))
        remainders = targets.selectExpr(
            "key", "target - passes * source_size AS need"
        ).filter("need > 0")
        sources = shuffle_join(
            targets, _compute_sampling_thresholds(doc_sizes, remainders), "key", "left"
        )
        return cls(doc_sizes, SizedLookup.store(sources.fillna({"threshold": 0})), seed)

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source, copies`` per input row."""
        return self.sources.join(self.sized, "key").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_num_copies() * col("size")).alias("taken"),
            "source",
            _num_copies().alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of the planned table by its copy count, preserving all columns."""
        # Nest the input columns in a struct to avoid name collisions with the plan's columns.
        keyed = docs.select(struct("*"), _source_key(), _sampling_hash(self.seed))
        joined = self.sources.join(keyed.toDF("row", "key", "draw"), "key")
        return joined.select(
            "row", explode(array_repeat(lit(0), _num_copies()))
        ).select("row.*")


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS)


def _num_copies() -> Column:
    return expr("int(passes) + int(draw < threshold)")


def _allocate_source_targets(
    totals: DataFrame, weight: Column, fraction: float, max_repeats: int
) -> DataFrame:
    """Compute target word counts by closed-form water-filling over one row per source.

    Sources saturate in order of their cap-to-weight ratio. For each source, assuming all earlier
    ones are saturated gives a candidate level (words per unit of weight) for the rest. The actual
    level is the maximum of these candidates.
    """
    weighted = totals.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    capped = weighted.withColumn(
        "cap", expr(f"if(weight > 0, source_size * {max_repeats}, 0)")
    )
    asc_window = Window.orderBy(try_divide("cap", "weight"), "key")
    all_rows = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    desc_window = Window.orderBy(try_divide("cap", "weight").desc(), desc("key"))
    budget = float(fraction) * F.sum("source_size").over(all_rows)
    saturated_words = F.sum("cap").over(asc_window) - col("cap")
    level = try_divide(budget - saturated_words, F.sum("weight").over(desc_window))
    target = least(
        col("cap").cast("double"), col("weight") * F.max("level").over(all_rows)
    )
    return capped.withColumn("level", level).select(
        "key", "source_size", target.alias("target")
    )


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the hash threshold per source whose sampled word count is closest to ``need``."""
    candidates = doc_sizes.select("key", "draw", "size").filter("size > 0")
    boundaries = SizedLookup.measure(remainders)
    for shift in range(_DRAW_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        histogram = candidates.groupBy(
            "key", shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        offset = F.sum("words").over(Window.partitionBy("key").orderBy("bucket")) - col(
            "words"
        )
        with_budget = histogram.join(boundaries.hinted.select("key", "need"), "key")
        remaining = with_budget.withColumn("need", col("need") - offset)
        boundaries = SizedLookup.store(remaining.filter("need > 0 AND need <= words"))
        if boundaries.frame.filter("low < high").isEmpty():
            break
        boundary_docs = boundaries.join(candidates, "key").filter(
            "draw BETWEEN low AND high"
        )
        candidates = materialize(boundary_docs.select("key", "draw", "size"))
    return boundaries.frame.selectExpr(
        "key", "if(2 * need >= words, high + 1, low) AS threshold"
    )
