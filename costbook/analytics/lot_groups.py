"""Group lots that are linked, directly or transitively, by shared invoices or bills.

The groups are the connected components of the lot graph, found by alternating the large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and long chains shrink geometrically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.operators.keyed import aggregate_with_key_hash, lookup_join
from costbook.operators.lots import DOCUMENT_KEY, with_document_key
from costbook.sources.scratch import materialize


def _build_edges(links: DataFrame) -> DataFrame:
    """Build edges from each lot to the minimum lot on the same document (`lot_no` > `tied_to`)."""
    valid_links = with_document_key(links).dropna(subset=["lot_no", *DOCUMENT_KEY])
    documents = aggregate_with_key_hash(
        valid_links, DOCUMENT_KEY, tied_to="min(lot_no)", greatest="max(lot_no)"
    )
    multi_lot_links = lookup_join(
        valid_links, documents.filter("greatest > tied_to"), DOCUMENT_KEY, "inner"
    )
    return (
        multi_lot_links.filter("lot_no > tied_to")
        .select("lot_no", "tied_to")
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = aggregate_with_key_hash(
        edges, ["lot_no"], smallest="least(lot_no, min(tied_to))"
    )
    return lookup_join(edges, min_neighbours, ["lot_no"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("tied_to", "lot_no"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("tied_to > lot_no")
    return larger_neighbours.selectExpr(
        "tied_to AS lot_no", "smallest AS tied_to"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr(
            "IF(tied_to = smallest, lot_no, tied_to) AS lot_no", "smallest AS tied_to"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either its component's root or has a single edge to that root."""
    endpoints = edges.selectExpr(
        "stack(2, lot_no, 1, tied_to, 0) AS (lot_no, outgoing)"
    )
    lots = endpoints.groupBy("lot_no").agg(
        F.expr("max(outgoing) = 1 AND count(*) > 1 AS unsettled")
    )
    return lots.filter("unsettled").isEmpty()


def find_linked_lot_groups(links: DataFrame) -> DataFrame:
    """Return each linked lot with the minimum lot number and size of its connected component."""
    edges = materialize(_build_edges(links))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    lots = links.filter("lot_no IS NOT NULL").select("lot_no").distinct()
    components = lots.join(edges, "lot_no", "left").selectExpr(
        "lot_no", "coalesce(tied_to, lot_no) AS group_lot"
    )
    leaf_counts = edges.groupBy("tied_to").agg(F.count("*").alias("others"))
    return lookup_join(components, leaf_counts, {"group_lot": "tied_to"}).selectExpr(
        "lot_no", "group_lot", "coalesce(others, 0) + 1 AS group_size"
    )
