"""Compute the internal markup charged to flagged stores on their stock movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import alias_columns
from costbook.functions.money import times
from costbook.operators.keyed import lookup_join


def _markup_base(markup_type: str, sign: int, condition: str) -> Column:
    filter_clause = f"FILTER (WHERE {condition})"
    return F.struct(
        *alias_columns(
            markup_type=f"'{markup_type}'",
            markup_qty=f"{sign} * sum(qty) {filter_clause}",
            unit_costs=f"sum(unit_cost) {filter_clause}",
            extended_cost=f"{sign} * sum(qty * unit_cost) {filter_clause}",
        )
    )


def compute_store_markup(
    costed_ledger: DataFrame,
    warehouses: DataFrame,
    rate: Column,
    basis: str = "summed_unit_cost",
) -> DataFrame:
    """Compute the markup on outflows and net inflow for each flagged store and SKU.

    The Sales type covers negative Decrease postings. The StockMovement type covers all Decrease
    postings if their net quantity is positive. `extended_amount` applies the rate to the sum of
    each posting's quantity times unit cost; `markup_amount` depends on `basis` (see CostingConfig).
    """
    markup_stores = warehouses.filter("markup_flg = 1").select("warehouse_code")
    decreases = costed_ledger.filter("change_class = 'Decrease'")
    bases = F.array(
        _markup_base("Sales", -1, "qty < 0"), _markup_base("StockMovement", 1, "true")
    )
    chargeable = (
        lookup_join(
            decreases, markup_stores, {"store_code": "warehouse_code"}, "left_semi"
        )
        .groupBy("ap_date", "store_code", "item_color")
        .agg(bases.alias("bases"))
        .select("ap_date", "store_code", "item_color", F.inline("bases"))
        .filter("markup_qty > 0")
    )
    cost_expr = "extended_cost" if basis == "extended" else "markup_qty * unit_costs"
    return chargeable.select(
        "ap_date",
        "markup_type",
        "store_code",
        "item_color",
        "markup_qty",
        *alias_columns(
            markup_amount=times(cost_expr, rate),
            extended_amount=times("extended_cost", rate),
        ),
    )
