"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from pagesift.operators.joins import SizedLookup
from pagesift.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in the edge list ``a, b``.

    A component is identified by one of its nodes. Each iteration assigns every node to the node
    with the smallest hash in its neighbourhood. This is expected to remove a constant fraction of
    the nodes in any graph, so chains need O(log n) iterations. A high-degree node costs one partial
    aggregate. In-memory union-find runs only once the remaining graph is measured to be small.
    """
    remaining = materialize(edges.select("a", "b"))
    leader_mappings: list[SizedLookup] = []
    while True:
        leader_mappings.append(
            SizedLookup.store(_assign_leaders(remaining, seed=len(leader_mappings)))
        )
        contracted = SizedLookup.store(_contract_edges(remaining, leader_mappings[-1]))
        remaining = contracted.frame
        if contracted.is_small or contracted.n_rows == 0:
            break

    labels = remaining.coalesce(1).mapInArrow(_union_find, remaining.schema)
    for leaders in reversed(leader_mappings):
        component_lookup = SizedLookup.store(labels.toDF("leader", "component"))
        labels = component_lookup.join(leaders.frame, "leader", "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: SizedLookup) -> DataFrame:
    for endpoint in "ab":
        with_leader = leaders.join(
            edges.withColumnRenamed(endpoint, "node"), "node", "left"
        )
        edges = with_leader.drop("node").withColumnRenamed("leader", endpoint)
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a != b").distinct()


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find and yield one edge from every node to the root of its component."""
    parent = {}

    def find_root(node: object) -> object:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    if parent:
        nodes = list(parent)
        yield pa.RecordBatch.from_pydict(
            {"a": nodes, "b": list(map(find_root, nodes))}, schema
        )
