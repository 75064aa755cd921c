"""Connected components for document graphs of any size and shape.

Each iteration points every document at its grandparent (pointer jumping), then contracts the
components within each partition, so path lengths at least halve per iteration. Edges are
partitioned by their larger endpoint, which has at most one edge per task of the previous iteration.
This keeps the root of a large component from becoming a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.operators.keyed import lookup_join
from costbook.sources.scratch import materialize


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the smallest node id in its component. `edges` has shape (2, n)."""
    root = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite a partition's edges so each document points to its local component's smallest id."""
    chunks = [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not chunks:
        return
    ids, edges = np.unique(np.hstack(chunks), return_inverse=True)
    root = label_components(edges.reshape(2, -1), len(ids))
    has_parent = ids != ids[root]
    yield pa.record_batch({"doc_id": ids[has_parent], "parent": ids[root[has_parent]]})


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.mapInArrow(_build_local_stars, "doc_id bigint, parent bigint")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, doc_id, 1, parent, 0) AS (doc_id, outgoing)")
    needs_contraction = F.expr("max(outgoing) = 1 AND count(*) > 1 AS tangled")
    return (
        endpoints.groupBy("doc_id").agg(needs_contraction).filter("tangled").isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` from id pairs, omitting each component's smallest id."""
    edges = _contract_edges(
        edges.select(*(F.col(name).cast("long") for name in edges.columns))
    )
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("doc_id").agg(F.min("parent").alias("grandparent"))
        with_grandparents = lookup_join(edges, min_parents, {"parent": "doc_id"})
        shortcut_edges = with_grandparents.select(
            "doc_id", F.coalesce("grandparent", "parent")
        )
        edges = _contract_edges(shortcut_edges.distinct().repartition("doc_id"))
    return edges.withColumnRenamed("parent", "component_id")
