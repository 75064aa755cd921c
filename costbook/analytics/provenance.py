"""Trace stock back through transfers to a store that received it from a supplier.

Each SKU has its own graph. A row is an edge from `sender` to `store_code`, or marks an origin if
`sender` is null. All graphs are searched together using joins. Each iteration extends the shortest
known paths by one edge and halves every chain of nodes with in-degree 1, so long chains converge in
few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from costbook.functions.codes import SKU, is_not_blank, extract_store_code
from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.operators.keyed import aggregate_with_key_hash, lookup_join
from costbook.session import run_in_parallel
from costbook.sources.scratch import materialize

_NODE_KEY = ["item_color", "store_code"]
_SENDER_JOIN_KEYS = {"item_color": "item_color", "sender": "store_code"}


def _links(receipts: DataFrame, movements: DataFrame) -> DataFrame:
    origins = with_columns(
        receipts.filter(is_not_blank("location_code")), place="location_code"
    )
    has_endpoints = is_not_blank("document_warehouse") & is_not_blank(
        "recipient_warehouse"
    )
    transfers = with_columns(
        movements.filter("kind = 'transfer'").filter(has_endpoints),
        place="recipient_warehouse",
    )
    endpoints = alias_columns(
        sender=extract_store_code("document_warehouse"),
        store_code=extract_store_code("place"),
    )
    lines = union_all([origins, transfers]).filter(f"qty > 0 AND {SKU} IS NOT NULL")
    return lines.select(*alias_columns(item_color=SKU), *endpoints).distinct()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Rewire edges leaving a non-origin node with in-degree 1 to start at its predecessor."""
    incoming = aggregate_with_key_hash(
        edges, _NODE_KEY, links="count(*)", earlier="max(sender)", before="max(length)"
    )
    chain_nodes = incoming.filter("links = 1 AND earlier IS NOT NULL").drop("links")
    return lookup_join(edges, chain_nodes, _SENDER_JOIN_KEYS).selectExpr(
        *_NODE_KEY,
        "coalesce(earlier, sender) AS sender",
        "try_add(length, coalesce(before, 0)) AS length",
    )


def _relax_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax all edges once, returning each node's best path (`way`) and an `improved` flag."""
    candidates = lookup_join(edges, paths, _SENDER_JOIN_KEYS, "inner").selectExpr(
        *_NODE_KEY, "struct(way.hops + length AS hops, way.origin_store) AS offer"
    )
    shortest_path = "least(min(way), min(offer))"
    return aggregate_with_key_hash(
        union_all([paths, candidates]),
        _NODE_KEY,
        way=shortest_path,
        improved=f"NOT {shortest_path} <=> min(way)",
    )


def _run_iteration(paths: DataFrame, edges: DataFrame) -> list[DataFrame]:
    return run_in_parallel(
        edges.sparkSession,
        lambda: materialize(_relax_edges(paths, edges)),
        lambda: materialize(_compress_paths(edges)),
    )


def compute_transfer_hops(receipts: DataFrame, movements: DataFrame) -> DataFrame:
    """Find the nearest origin and the number of transfer hops from it for each SKU and store.

    Ties are broken by the smallest origin store code. Both values are null for unreachable stores.
    """
    initial_edges = edges = materialize(
        with_columns(_links(receipts, movements), length="1")
    )
    paths = initial_edges.filter("sender IS NULL").selectExpr(
        *_NODE_KEY,
        "struct(0 AS hops, store_code AS origin_store) AS way",
        "true AS improved",
    )
    while not paths.filter("improved").isEmpty():
        paths, edges = _run_iteration(paths, edges)
    nodes = initial_edges.selectExpr(
        "item_color", "explode(array_compact(array(sender, store_code))) AS store_code"
    )
    return nodes.distinct().join(paths, _NODE_KEY, "left").select(*_NODE_KEY, "way.*")
