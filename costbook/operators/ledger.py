"""Build the stock ledger: one signed row per posting, enriched with master data.

`change_class` is a costing class, not a sign. Beginning and Increase rows set the average cost.
Decrease rows are valued at that cost; returns and incoming transfers are positive Decrease rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.functions.codes import extract_store_code
from costbook.functions.columns import (
    with_columns,
    alias_columns,
    align_to_schema,
    union_all,
)
from costbook.functions.dates import add_months, booked_to, timestamp_literal
from costbook.functions.money import safe_divide, to_money, sum_wide_money
from costbook.operators.keyed import lookup_join
from costbook.sources.inputs import Tables
from costbook.sources.schemas import LEDGER_COLUMNS

# Posting types for adjustments, which keep their entered amount.
RECEIPT_ADJUSTMENT = "StockinAdjustment"
INVENTORY_ADJUSTMENT = "InventoryAdjustment"

# The document date clamped to its period. A null date defaults to the first day of the period.
DAY_IN_PERIOD = "least(greatest(CAST(doc_date AS date), ap_date), last_day(ap_date))"

STORE_ATTRIBUTES = ("profit_center", "store_type")
POSTED_ITEM_ATTRIBUTES = ("vendor_account_number", "brand")
ITEM_ATTRIBUTES = (*POSTED_ITEM_ATTRIBUTES, "fn_season", "retail_price")


def local_currency_columns(local_currency: str) -> list[Column]:
    """Return the `currency` and `exchange_rate` columns for a posting in the local currency."""
    return alias_columns(currency=F.lit(local_currency), exchange_rate=to_money("1"))


def as_ledger(*postings: DataFrame) -> DataFrame:
    """Union postings of any kind and align them to the ledger schema, keeping duplicates."""
    return align_to_schema(union_all(postings), LEDGER_COLUMNS)


def opening_stock(balances: DataFrame, period: date) -> DataFrame:
    """Return a period's opening stock: the book balances of the immediately preceding month."""
    return balances.filter(
        (F.col("kind") == "book") & booked_to(add_months(period, -1))
    )


def compute_provisional_costs(balances: DataFrame, period: date) -> DataFrame:
    """Compute each SKU's opening `unit_cost` across all stores, or null if it has no stock."""
    return (
        opening_stock(balances, period)
        .groupBy("item_color")
        .agg(
            safe_divide(sum_wide_money("amount"), "greatest(sum(qty), 0)").alias(
                "unit_cost"
            )
        )
    )


def post_opening_balances(balances: DataFrame, config: CostingConfig) -> DataFrame:
    """Create one Beginning posting per store and SKU, including zero and negative balances."""
    return (
        opening_stock(balances, config.period)
        .groupBy("store_code", "item_color")
        .agg(
            *alias_columns(
                qty="sum(qty)",
                amount_dc=to_money("sum(amount)"),
                amount_lc=to_money("sum(amount)"),
                ap_date=F.lit(config.period),
                doc_date=timestamp_literal(config.period),
                posting_type="'Beginning'",
                change_class="'Beginning'",
                source="'opening'",
            ),
            *local_currency_columns(config.local_currency),
        )
    )


def post_adjustments(adjustments: DataFrame, local_currency: str) -> DataFrame:
    """Create one posting per booked adjustment line, preserving its sign.

    Receipt adjustments affect the average cost and may have a null amount. Inventory adjustments
    do not affect it, and their amount defaults to 0.
    """
    is_receipt = "kind = 'receipt_adjustment'"
    amount = to_money(f"IF({is_receipt}, amount, coalesce(amount, 0))")
    is_booked = (
        "ap_date IS NOT NULL AND kind IN ('receipt_adjustment', 'inventory_adjustment')"
    )
    return adjustments.filter(is_booked).select(
        "ap_date",
        *alias_columns(
            posting_type=f"IF({is_receipt}, '{RECEIPT_ADJUSTMENT}', '{INVENTORY_ADJUSTMENT}')",
            change_class=f"IF({is_receipt}, 'Increase', 'Decrease')",
            doc_date="doc_date",
            store_code=extract_store_code("store_code"),
            item_color="item_color",
            qty="coalesce(qty, 0)",
        ),
        *local_currency_columns(local_currency),
        *alias_columns(amount_dc=amount, amount_lc=amount),
        "profit_center",
        "vendor_account_number",
        *alias_columns(credit_note="remark", source="kind"),
    )


def post_receipt_adjustments(adjustments: DataFrame, local_currency: str) -> DataFrame:
    """Create the receipt adjustment postings for the inbound stage."""
    return post_adjustments(
        adjustments.filter("kind = 'receipt_adjustment'"), local_currency
    )


def post_inventory_adjustments(
    adjustments: DataFrame, local_currency: str
) -> DataFrame:
    """Create the inventory adjustment postings for the valuation stage."""
    return post_adjustments(
        adjustments.filter("kind = 'inventory_adjustment'"), local_currency
    )


def fill_from_master(
    df: DataFrame,
    master: DataFrame,
    join_keys: Mapping[str, str],
    attributes: Sequence[str],
) -> DataFrame:
    """Join attributes from a master table, preserving existing non-null values."""
    existing_cols = [name for name in attributes if name in df.columns]
    master_exprs = (
        f"{name} AS _master_{name}" if name in existing_cols else name
        for name in attributes
    )
    joined = lookup_join(
        df, master.selectExpr(*join_keys.values(), *master_exprs), join_keys
    )
    if not existing_cols:
        return joined
    filled = with_columns(
        joined, **{name: f"coalesce({name}, _master_{name})" for name in existing_cols}
    )
    return filled.drop(*(f"_master_{name}" for name in existing_cols))


def attach_store_attributes(
    df: DataFrame, warehouses: DataFrame, attributes: Sequence[str] = STORE_ATTRIBUTES
) -> DataFrame:
    """Fill attributes from the warehouse master by `store_code`."""
    return fill_from_master(
        df, warehouses, {"store_code": "warehouse_code"}, attributes
    )


def attach_item_attributes(
    df: DataFrame, items: DataFrame, attributes: Sequence[str] = ITEM_ATTRIBUTES
) -> DataFrame:
    """Fill attributes from the item master by `item_color`."""
    return fill_from_master(df, items, {"item_color": "style_color_code"}, attributes)


def enrich_ledger(ledger: DataFrame, tables: Tables) -> DataFrame:
    """Fill missing profit centre, store type, vendor and brand values from the master data."""
    with_store_attrs = attach_store_attributes(ledger, tables["warehouse_master"])
    return attach_item_attributes(
        with_store_attrs, tables["item_master"], POSTED_ITEM_ATTRIBUTES
    )


def drop_non_local_rows(df: DataFrame) -> DataFrame:
    """Drop rows outside the local stores, such as the foreign leg of a transfer."""
    return df.filter("store_type IS NOT NULL")
