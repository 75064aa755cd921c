"""Periodic weighted-average costing: ledger valuation and closing inventory.

Cost is averaged per cost pool, which is a combination of store type and SKU.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.codes import is_not_blank, extract_store_code
from costbook.functions.columns import Expression, with_columns, alias_columns
from costbook.functions.dates import truncate_to_month, timestamp_literal
from costbook.functions.money import safe_divide, to_money, sum_money, total
from costbook.operators.keyed import aggregate_with_key_hash
from costbook.operators.ledger import (
    INVENTORY_ADJUSTMENT,
    RECEIPT_ADJUSTMENT,
    attach_store_attributes,
    drop_non_local_rows,
    fill_from_master,
)

POOL_KEY = ("ap_date", "store_type", "item_color")

# Additional columns included in closing inventory when present in the ledger.
STOCK_ATTRIBUTES = ("brand", "fn_season", "retail_price")
MEMO_AMOUNTS = (
    "product_cost_amt",
    "inward_cost_amt",
    "sales_net_amt",
    "sales_retail_amt",
)

IS_COST_BASIS = "change_class IN ('Beginning', 'Increase')"

# Adjustments keep their entered value. This predicate also excludes rows with a null posting type.
_IS_PRICED = f"posting_type NOT IN ('{RECEIPT_ADJUSTMENT}', '{INVENTORY_ADJUSTMENT}')"
_IS_COUNTED = "kind = 'count' AND qty > 0 AND item_color IS NOT NULL"


def cost_basis_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the quantity and value of the ledger's cost basis rows."""
    return {
        "basis_qty": total("qty", IS_COST_BASIS),
        "basis_amt": sum_money("amount_lc", IS_COST_BASIS),
    }


def average_cost(basis_qty: Expression, basis_amt: Expression) -> Column:
    """Divide value by quantity, returning 0 for a zero or null quantity. Either may be negative."""
    return F.zeroifnull(safe_divide(basis_amt, basis_qty))


def _present(ledger: DataFrame, column_names: Sequence[str]) -> list[str]:
    return [name for name in column_names if name in ledger.columns]


def weighted_average_cost(ledger: DataFrame) -> DataFrame:
    """Compute each pool's weighted-average cost from its opening stock and inbound postings."""
    return (
        ledger.filter("item_color IS NOT NULL")
        .groupBy(*POOL_KEY)
        .agg(
            *alias_columns(
                **cost_basis_aggregates(),
                unit_cost=average_cost(**cost_basis_aggregates()),
            )
        )
    )


def build_unit_cost_lookup(ledger: DataFrame) -> DataFrame:
    """Build a `unit_costs` map (store type to average cost) per SKU from one month's ledger."""
    cost_map_expr = "map_from_entries(collect_list((store_type, unit_cost)))"
    return aggregate_with_key_hash(
        weighted_average_cost(ledger), ["item_color"], unit_costs=cost_map_expr
    )


def preaggregate_postings(ledger: DataFrame) -> DataFrame:
    """Sum each pool's identically priced postings. This is safe because pricing does not round."""
    grouped = ledger.groupBy(
        *POOL_KEY, "change_class", "posting_type", "transfer_stock_type"
    )
    amounts = {name: to_money(f"sum({name})") for name in ("amount_dc", "amount_lc")}
    return grouped.agg(*alias_columns(qty="sum(qty)", **amounts))


def apply_unit_cost(ledger: DataFrame, cost_lookup: DataFrame) -> DataFrame:
    """Set `unit_cost` from the sender's pool if a movement has one, else from the row's own pool.

    There is no fallback: if the sender's pool does not exist, the cost is null. Additional lookup
    columns fill the matching ledger columns, which avoids a second shuffle for item attributes.
    """
    lookup_columns = [name for name in cost_lookup.columns if name != "item_color"]
    joined = fill_from_master(
        ledger, cost_lookup, {"item_color": "item_color"}, lookup_columns
    )
    use_sender_pool = F.expr("change_class = 'Decrease'") & is_not_blank(
        "transfer_stock_type"
    )
    pool_store_type = F.when(use_sender_pool, F.col("transfer_stock_type")).when(
        F.expr(_IS_PRICED), F.col("store_type")
    )
    return with_columns(
        joined, unit_cost=F.try_element_at("unit_costs", pool_store_type)
    ).drop("unit_costs")


def cost_outflows(ledger: DataFrame) -> DataFrame:
    """Value Decrease rows at unit cost. For sales, the amount is the negated cost of goods sold."""
    is_priced_outflow = f"change_class = 'Decrease' AND {_IS_PRICED}"
    return with_columns(
        ledger,
        amount_dc=to_money(f"IF({is_priced_outflow}, qty * unit_cost, amount_dc)"),
        amount_lc=to_money(f"IF({is_priced_outflow}, qty * unit_cost, amount_lc)"),
    )


def close_store_inventory(costed_ledger: DataFrame) -> DataFrame:
    """Compute closing inventory per store and SKU, which is the next month's opening balance.

    Inventory is valued at quantity times unit cost. Adjustments have no unit cost, so they change
    the quantity here but not the value.
    """
    attributes = _present(costed_ledger, STOCK_ATTRIBUTES)
    return costed_ledger.groupBy(
        "ap_date", "store_code", "item_color", "store_type", *attributes
    ).agg(
        *alias_columns(
            qty="sum(qty)",
            amount=to_money("sum(qty * unit_cost)"),
            unit_cost="max(unit_cost)",
            **{
                name: to_money(f"sum({name})")
                for name in _present(costed_ledger, MEMO_AMOUNTS)
            },
        )
    )


def close_pool_inventory(
    costed_ledger: DataFrame, /, **extra_aggregates: Column
) -> DataFrame:
    """Compute closing inventory per pool as the sum of its postings, including adjustments.

    `extra_aggregates` are additional named aggregates computed per pool in the same pass.
    """
    return (
        costed_ledger.filter("item_color IS NOT NULL")
        .groupBy(*POOL_KEY)
        .agg(
            *alias_columns(
                qty=total("qty"),
                amount=sum_money("amount_lc"),
                unit_cost=average_cost(**cost_basis_aggregates()),
                **{
                    name: sum_money(name)
                    for name in _present(costed_ledger, MEMO_AMOUNTS)
                },
                **extra_aggregates,
            )
        )
    )


def counted_stock(balances: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Aggregate physical stock per pool from the counts at midnight at the end of each period."""
    month = truncate_to_month("count_time")
    is_month_end = F.col("count_time") == month.cast("timestamp_ntz")
    counts = with_columns(
        balances.filter(F.expr(_IS_COUNTED) & is_month_end),
        ap_date=F.add_months(month, -1),
    )
    return (
        drop_non_local_rows(attach_store_attributes(counts, warehouses, ["store_type"]))
        .groupBy(*POOL_KEY)
        .agg(*alias_columns(stock_qty="sum(qty)", stock_amt=to_money("sum(amount)")))
        .filter("stock_amt IS NOT NULL")
    )


def filter_stock_counts_at(balances: DataFrame, count_date: date) -> DataFrame:
    """Return stock counts with a positive quantity at 00:00 on `count_date`."""
    return balances.filter(
        F.expr(_IS_COUNTED) & (F.col("count_time") == timestamp_literal(count_date))
    )


def get_store_stock_counts(balances: DataFrame, count_date: date) -> DataFrame:
    """Select `store_code`, `item_color` and `counted_qty` from `filter_stock_counts_at`.

    Stockroom codes are mapped to their parent store.
    """
    return filter_stock_counts_at(balances, count_date).select(
        *alias_columns(
            store_code=extract_store_code("store_code"),
            item_color="item_color",
            counted_qty="qty",
        )
    )


def attach_physical_stock(pools: DataFrame, physical_stock: DataFrame) -> DataFrame:
    """Left join physical stock onto book stock. Pools found only in the counts are excluded."""
    return pools.join(physical_stock, list(POOL_KEY), "left")
