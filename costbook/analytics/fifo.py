"""FIFO valuation of closing stock, for comparison with the weighted average."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns
from costbook.functions.money import to_money, sum_money, prorate, total
from costbook.operators.keyed import window_with_key_hash
from costbook.operators.ledger import DAY_IN_PERIOD
from costbook.operators.valuation import IS_COST_BASIS, cost_basis_aggregates


def compute_fifo_closing_value(costed_ledger: DataFrame) -> DataFrame:
    """Compare the book value of each SKU in stock with its FIFO value.

    The cost layers are the opening stock and each day's inbound postings, so a SKU has at most 32.
    Amounts without a quantity, such as exchange residuals or credit notes, are prorated by quantity
    over the month's layers, or allocated to the opening stock if there are none. A day with a
    negative net quantity is treated as outbound. The closing quantity is allocated to the newest
    layers first; any remainder is reported as `uncovered_qty` and valued at zero.
    """
    layer_day = f"""CASE WHEN NOT ({IS_COST_BASIS}) OR coalesce(qty, 0) = 0 THEN NULL
        WHEN change_class = 'Increase' THEN {DAY_IN_PERIOD} ELSE date_sub(ap_date, 1) END"""
    layers = (
        costed_ledger.filter("item_color IS NOT NULL")
        .groupBy("item_color", "ap_date", *alias_columns(layer_day=layer_day))
        .agg(
            *alias_columns(
                **cost_basis_aggregates(),
                qty=total("qty"),
                amount=sum_money("amount_lc"),
            )
        )
    )
    newest_first = window_with_key_hash("item_color").orderBy(F.desc("layer_day"))
    all_layers = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    newer_layers = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    layer_qty = F.expr("greatest(basis_qty, 0)")
    received_qty = F.when(F.expr("layer_day >= ap_date"), layer_qty).otherwise(0)
    total_received = F.sum(received_qty).over(all_layers)
    remaining_qty = F.sum("qty").over(all_layers) - F.zeroifnull(
        F.sum(layer_qty).over(newer_layers)
    )
    weighted_layers = with_columns(
        layers,
        kept_qty=F.greatest(F.least(remaining_qty, layer_qty), F.lit(0)),
        loose_amt=to_money(
            F.expr("sum(IF(basis_qty = 0, basis_amt, 0))").over(all_layers)
        ),
        bearing=F.when(total_received > 0, received_qty).otherwise(layer_qty),
        all_bearing=F.when(total_received > 0, total_received).otherwise(
            F.sum(layer_qty).over(all_layers)
        ),
    )
    allocated_amt = F.zeroifnull(prorate("loose_amt", "bearing", "all_bearing"))
    valued_layers = with_columns(
        weighted_layers,
        layer_amt=to_money(F.col("basis_amt") + allocated_amt),
        layer_qty=layer_qty,
    )
    sku_totals = valued_layers.groupBy("item_color").agg(
        *alias_columns(
            qty="sum(qty)",
            amount=sum_money("amount"),
            fifo_amount=to_money(
                F.zeroifnull(F.sum(prorate("layer_amt", "kept_qty", "layer_qty")))
            ),
            uncovered_qty="sum(qty - kept_qty)",
        )
    )
    return with_columns(
        sku_totals.filter("qty > 0"), amount_diff=to_money("fifo_amount - amount")
    )
