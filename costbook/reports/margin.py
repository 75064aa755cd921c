"""Monthly gross margin and shrinkage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns
from costbook.functions.money import to_money, sum_money, ratio, total, sum_wide_money
from costbook.operators.ledger import INVENTORY_ADJUSTMENT
from costbook.operators.outbound import DISCREPANCY, IS_SALE, SPECIAL_OUTPUT

# Maps each shrinkage output column to the posting type it sums.
_SHRINKAGE_TYPES = {
    "discrepancy_amt": DISCREPANCY,
    "special_output_amt": SPECIAL_OUTPUT,
    "adjustment_amt": INVENTORY_ADJUSTMENT,
}


def gross_margin(costed_ledger: DataFrame) -> DataFrame:
    """Compute net sales, cost of goods sold and margin per profit centre, store type and brand."""
    totals = (
        costed_ledger.filter(IS_SALE)
        .groupBy("profit_center", "store_type", "brand")
        .agg(
            *alias_columns(
                units_sold=total("-qty"),
                net_sales=sum_wide_money("sales_net_amt"),
                retail_sales=sum_wide_money("sales_retail_amt"),
                cost_of_sales=-sum_wide_money("amount_lc"),
                margin=sum_wide_money("sales_net_amt") + sum_wide_money("amount_lc"),
                uncosted_rows="count_if(amount_lc IS NULL)",
            )
        )
    )
    return with_columns(totals, margin_ratio=ratio("margin", "net_sales"))


def find_lowest_margin_skus(
    costed_ledger: DataFrame, limit_per_store: int = 10
) -> DataFrame:
    """Return the SKUs with the lowest gross margin in each store.

    Spark also applies the rank limit before the shuffle, so no task receives all of a store's rows.
    """
    sku_sales = (
        costed_ledger.filter(f"{IS_SALE} AND amount_lc IS NOT NULL")
        .groupBy("store_code", "item_color")
        .agg(
            *alias_columns(
                units_sold=total("-qty"),
                net_sales=sum_money("sales_net_amt"),
                cost_of_sales=sum_money("-amount_lc"),
            )
        )
        .filter("units_sold > 0")
    )
    rank = F.row_number().over(
        Window.partitionBy("store_code").orderBy("margin", "item_color")
    )
    return (
        with_columns(sku_sales, margin=to_money("net_sales - cost_of_sales"))
        .select(
            "store_code",
            "item_color",
            rank.alias("margin_rank"),
            "units_sold",
            "net_sales",
            "cost_of_sales",
            "margin",
        )
        .filter(F.col("margin_rank") <= limit_per_store)
    )


def compute_shrinkage_by_store(costed_ledger: DataFrame) -> DataFrame:
    """Sum stocktake losses, special outputs and adjustments per store.

    Losses are positive in the `shrinkage_*` columns.
    """
    type_filters = {
        column: f"posting_type = '{posting_type}'"
        for column, posting_type in _SHRINKAGE_TYPES.items()
    }
    is_shrinkage = " OR ".join(type_filters.values())
    store_totals = costed_ledger.groupBy("store_code", "store_type").agg(
        *alias_columns(
            **{
                column: sum_money("amount_lc", condition)
                for column, condition in type_filters.items()
            },
            shrinkage_qty=total("-qty", is_shrinkage),
            shrinkage_amt=sum_money("-amount_lc", is_shrinkage),
            net_sales=sum_wide_money("sales_net_amt"),
        )
    )
    return with_columns(
        store_totals, shrinkage_ratio=ratio("shrinkage_amt", "greatest(net_sales, 0)")
    )
