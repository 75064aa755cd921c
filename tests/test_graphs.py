"""Test iterative graph algorithms and the linear solver against brute force on worst-case graphs."""

import random
from fractions import Fraction

import pytest

from costbook.analytics.lot_groups import find_linked_lot_groups
from costbook.analytics.provenance import compute_transfer_hops
from costbook.analytics.reciprocal import solve_reciprocal_pool_costs
from costbook.functions.money import MONEY
from costbook.queries import sql
from tests.support import make_df, values
from tests.worked_month import make_receipt, make_transfer

INFLOWS_SQL = """
SELECT item_color, s.store_type, r.store_type, sum(qty)
FROM {document_lines} l
JOIN {warehouse_master} s ON s.warehouse_code = left(l.warehouse_code, 4)
JOIN {warehouse_master} r ON r.warehouse_code = left(recipient_warehouse, 4)
WHERE doc_kind = 'transfer' AND reason IS NULL AND ap_date = {period} AND qty > 0
  AND item_color IS NOT NULL AND s.store_type <> r.store_type
GROUP BY ALL
"""


def test_lot_groups_handle_long_chains_and_high_degree_documents(spark):
    lots = [f"L{number:03}" for number in range(200)]
    random.Random(1).shuffle(lots)
    chain = lots[:120]
    clique = lots[120:197]
    singletons = lots[197:]
    links = [
        dict(kind="po", doc_no=f"D{position}", lot_no=lot)
        for position in range(len(chain) - 1)
        for lot in chain[position : position + 2]
    ]
    links += [
        dict(kind="tariff", doc_no="D0", lot_no=lot) for lot in [*clique, *clique, None]
    ]
    links += [dict(kind="freight", doc_no="D0", lot_no=lot) for lot in singletons]

    groups = [chain, clique, *([lot] for lot in singletons)]
    expected = sorted(
        (lot, min(group), len(group)) for group in groups for lot in group
    )
    assert (
        values(find_linked_lot_groups(make_df(spark, "lot_links", links))) == expected
    )


def test_hops_use_shortest_path_and_break_ties_by_smallest_origin(spark):
    routes = ["BC", "AC", "CD", "DE", "EF", "FG", "GC", "BH", "HE", "XY", "YX", "ZA"]
    movements = [make_transfer(*route, "A1BK", 1) for route in routes] + [
        make_transfer("A", "G", "A1BK", 0)
    ]
    receipts = [make_receipt("A1BK", 1, 1, location_code=store) for store in "AB "]
    hops_df = compute_transfer_hops(
        make_df(spark, "goods_receipts", receipts),
        make_df(spark, "stock_movements", movements),
    )
    assert values(hops_df.drop("item_color")) == [
        ("A", 0, "A"),
        ("B", 0, "B"),
        ("C", 1, "A"),
        ("D", 2, "A"),
        ("E", 2, "B"),
        ("F", 3, "B"),
        ("G", 4, "B"),
        ("H", 1, "B"),
        ("X", None, None),
        ("Y", None, None),
        ("Z", None, None),
    ]


def test_hops_have_no_depth_limit_and_allow_missing_origin(spark):
    stores = [f"{number:04}" for number in range(300)]
    movements = [make_transfer(*route, "A1BK", 1) for route in zip(stores, stores[1:])]
    hops_df = compute_transfer_hops(
        make_df(
            spark,
            "goods_receipts",
            [make_receipt("A1BK", 1, 1, location_code=stores[0])],
        ),
        make_df(
            spark,
            "stock_movements",
            [*movements, make_transfer("0000", "0000", "B2RD", 1)],
        ),
    )
    expected_chain = [
        ("A1BK", store, hops, stores[0]) for hops, store in enumerate(stores)
    ]
    assert values(hops_df) == [*expected_chain, ("B2RD", "0000", None, None)]


def exact_reciprocal_costs(stock, inflows):
    """Solve one SKU's pool costs exactly by Gaussian elimination over fractions.

    Only pools reachable from a pool with positive stock quantity and value are included.
    """
    basis = {
        pool: (qty, Fraction(amt))
        for pool, (qty, amt) in stock.items()
        if qty > 0 and amt > 0
    }
    reachable = set(basis)
    for _ in inflows:
        reachable |= {dst for src, dst in inflows if src in reachable}
    pools = sorted(reachable)
    matrix = []
    for pool in pools:
        qty, amt = basis.get(pool, (0, 0))
        supply = qty + sum(
            inflow_qty for (_, dst), inflow_qty in inflows.items() if dst == pool
        )
        row = [supply if src == pool else -inflows.get((src, pool), 0) for src in pools]
        matrix.append([Fraction(value) for value in (*row, amt)])
    for i in range(len(pools)):
        pivot_row = [value / matrix[i][i] for value in matrix[i]]
        matrix = [[a - row[i] * b for a, b in zip(row, pivot_row)] for row in matrix]
        matrix[i] = pivot_row
    return {pool: float(row[-1]) for pool, row in zip(pools, matrix)}


def test_reciprocal_costs_handle_high_volume_and_unreachable_cycles(spark):
    pool_schema = dict(store_type="string", item_color="string", unit_cost=MONEY)
    pool_schema |= dict(basis_qty="bigint", basis_amt=MONEY)
    stock = {"A": (1, 7), "B": (0, 0), "X": (0, 5), "Y": (-1, -1), "Z": (1, 8)}
    pools = [
        dict(store_type=name, item_color="K", basis_qty=qty, basis_amt=amt)
        for name, (qty, amt) in stock.items()
    ]
    inflow_schema = dict(
        item_color="string", from_type="string", to_type="string", qty="double"
    )
    edges = {"AB": 1e15, "BA": 1e15, "XY": 3.0, "YX": 2.0, "YZ": 3.0}
    inflows = [
        dict(item_color="K", from_type=a, to_type=b, qty=n)
        for (a, b), n in edges.items()
    ]
    costs_df = solve_reciprocal_pool_costs(
        make_df(spark, pool_schema, pools), make_df(spark, inflow_schema, inflows)
    )
    solution = dict(values(costs_df, "store_type", "reciprocal_cost"))
    assert solution == pytest.approx({"A": 7, "B": 7, "X": 0, "Y": 0, "Z": 2})
