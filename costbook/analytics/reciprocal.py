"""Reciprocal costing: transfers enter the receiver's average at the sender's cost.

The pools of one SKU form a small linear system, one equation per store type:

    cost * (qty + sum of inflows) = value + sum of (inflow * sender's cost)

It is solved by elimination, because iteration converges slowly when large quantities cycle between
two pools. Eliminating a pool allocates its quantity, value and inflows proportionally to downstream
pools. This only adds non-negative numbers, so no precision is lost to cancellation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.operators.keyed import aggregate_with_key_hash


def compute_pool_inflows(routed_transfers: DataFrame) -> DataFrame:
    """Sum the quantity transferred from each store type to every other, by SKU."""
    return (
        routed_transfers.filter(
            "qty > 0 AND from_type != to_type AND item_color IS NOT NULL"
        )
        .groupBy("item_color", "from_type", "to_type")
        .agg(F.sum("qty").cast("double").alias("qty"))
    )


def _build_pool_equation(store_type: Column) -> Column:
    """Build a pool's equation from its own stock and its inflow from each store type.

    The pool's own stock is included only if both its quantity and value are positive.
    """
    pool = F.try_element_at("pools", store_type)
    has_cost_basis = (pool["basis_qty"] > 0) & (pool["basis_amt"] > 0)

    def get_inflow(sender: Column) -> Column:
        return F.zeroifnull(F.try_element_at("inflows", F.array(sender, store_type)))

    return F.struct(
        *alias_columns(
            qty=F.when(has_cost_basis, pool["basis_qty"].cast("double")).otherwise(0.0),
            value=F.when(has_cost_basis, pool["basis_amt"].cast("double")).otherwise(
                0.0
            ),
            inflows=F.transform("store_types", get_inflow),
        )
    )


def _eliminate_variable(equations: Column, position: Column) -> Column:
    """Eliminate the cost of the pool at `position` from all equations."""
    pivot = equations[position]
    external_inflows = F.filter(pivot["inflows"], lambda _, sender: sender != position)
    supply_qty = F.aggregate(external_inflows, pivot["qty"], lambda acc, qty: acc + qty)

    def substitute(equation: Column, equation_index: Column) -> Column:
        # A pool's inflow from itself does not change its cost.
        pivot_inflow = F.when(
            equation_index != position, equation["inflows"][position]
        ).otherwise(0.0)
        share = F.zeroifnull(F.try_divide(pivot_inflow, supply_qty))

        def update_inflow(qty: Column, sender: Column) -> Column:
            return F.when(
                sender != position, qty + share * pivot["inflows"][sender]
            ).otherwise(0.0)

        # Inflow from a pool with no supply is valued at zero cost.
        added_qty = F.when(supply_qty > 0, share * pivot["qty"]).otherwise(pivot_inflow)
        return F.struct(
            *alias_columns(
                qty=equation["qty"] + added_qty,
                value=equation["value"] + share * pivot["value"],
                inflows=F.transform(equation["inflows"], update_inflow),
            )
        )

    return F.transform(equations, substitute)


def solve_reciprocal_pool_costs(pools: DataFrame, inflows: DataFrame) -> DataFrame:
    """Return one month's pools with their `reciprocal_cost` and periodic `unit_cost`.

    Each SKU is aggregated into one row, whose size is at most quadratic in the store type count.
    """
    skus = aggregate_with_key_hash(
        union_all([pools, inflows]),
        ["item_color"],
        pools="map_from_entries(collect_list((store_type, (basis_qty, basis_amt, unit_cost)))"
        " FILTER (WHERE store_type IS NOT NULL))",
        inflows="map_from_entries(collect_list((array(from_type, to_type), qty))"
        " FILTER (WHERE store_type IS NULL))",
    )
    with_store_types = with_columns(
        skus, store_types="array_union(map_keys(pools), flatten(map_keys(inflows)))"
    )
    positions = F.expr("sequence(0, size(store_types) - 1)")
    solved = with_columns(
        with_store_types,
        solution=F.aggregate(
            positions,
            F.transform("store_types", _build_pool_equation),
            _eliminate_variable,
        ),
    )
    # Pool keys come first in `store_types`, so their map positions match their solution indices.
    return solved.select("item_color", "solution", F.posexplode("pools")).selectExpr(
        "key AS store_type",
        "item_color",
        "value.unit_cost",
        "coalesce(try_divide(solution[pos].value, solution[pos].qty), 0) AS reciprocal_cost",
    )
