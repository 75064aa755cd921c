"""Post sales, transfers and special movements as signed quantities, to be costed during valuation.

Lines are grouped by full warehouse code but posted by store code, so each warehouse within a
store produces separate postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.codes import SKU, is_not_blank, extract_store_code
from costbook.functions.columns import with_columns, alias_columns
from costbook.functions.money import to_money
from costbook.operators.keyed import aggregate_with_key_hash, lookup_join
from costbook.operators.ledger import local_currency_columns

# The default transfer type, and the supported special movement types with their signs.
DEFAULT_TRANSFER_TYPE = "SENT TRANSFER"
SPECIAL_INPUT = "SPECIAL INPUTS"
SPECIAL_OUTPUT = "SPECIAL OUTPUTS"
DISCREPANCY = "INVENTORY DISCREPANC"
SPECIAL_SIGNS = {SPECIAL_INPUT: 1, SPECIAL_OUTPUT: -1, DISCREPANCY: 1}

# Predicates that select sale and transfer postings in the ledger.
IS_SALE = "source = 'sale'"
IS_TRANSFER = "(source = 'transfer_in' OR source = 'transfer_out')"

POSTING_KEY = ("ap_date", "posting_type", "warehouse_code", "item_code", "color_code")


def special_sign() -> Column:
    """Return the quantity sign for a special movement's `move_type`, or null for other types."""
    cases = " ".join(
        f"WHEN '{move_type}' THEN {sign}" for move_type, sign in SPECIAL_SIGNS.items()
    )
    return F.expr(f"CASE move_type {cases} END")


def _as_decrease(
    aggregated: DataFrame, local_currency: str, source_expr: str, *extra_cols: str
) -> DataFrame:
    return aggregated.select(
        "ap_date",
        "posting_type",
        *alias_columns(
            change_class="'Decrease'",
            doc_date="doc_date",
            store_code=extract_store_code("warehouse_code"),
            item_color=SKU,
        ),
        "qty",
        *local_currency_columns(local_currency),
        *extra_cols,
        *alias_columns(source=source_expr),
    )


def _with_sender_store_type(movements: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add `transfer_stock_type`, the sender's store type, which determines the cost pool."""
    store_types = warehouses.selectExpr(
        "warehouse_code", "store_type AS transfer_stock_type"
    )
    return lookup_join(movements, store_types, {"document_warehouse": "warehouse_code"})


def post_sales(sales: DataFrame, local_currency: str) -> DataFrame:
    """Create one posting per period, sales type, warehouse and SKU. Supports streaming input.

    Quantities are negated, so returns are positive; amounts keep their sign. Lines with a zero or
    null quantity are excluded, along with their revenue.
    """
    lines = sales.filter(
        "ap_date IS NOT NULL AND store_code IS NOT NULL AND quantity != 0"
    )
    aggregated = aggregate_with_key_hash(
        lines.withColumnsRenamed(
            {"sales_type": "posting_type", "store_code": "warehouse_code"}
        ),
        POSTING_KEY,
        qty="-sum(quantity)",
        sales_net_amt=to_money("sum(sales_amt)"),
        sales_retail_amt=to_money("sum(retail_amt)"),
        doc_date="max(sales_date)",
        profit_center="max(profit_center)",
        credit_note="max(remark)",
    )
    return _as_decrease(
        aggregated,
        local_currency,
        "'sale'",
        "warehouse_code",
        "item_code",
        "color_code",
        "sales_net_amt",
        "sales_retail_amt",
        "profit_center",
        "credit_note",
    )


def fill_default_transfer_type(movements: DataFrame) -> DataFrame:
    """Fill null transfer types with the default. Empty strings are left unchanged."""
    is_untyped = "kind = 'transfer' AND move_type IS NULL"
    return with_columns(
        movements, move_type=f"IF({is_untyped}, '{DEFAULT_TRANSFER_TYPE}', move_type)"
    )


def post_transfers(
    movements: DataFrame, warehouses: DataFrame, local_currency: str
) -> DataFrame:
    """Post each transfer's incoming and outgoing legs in a single scan, aggregated like sales.

    Both legs are valued from the sender's cost pool; with multiple senders, the maximum store
    type is used. Transfers with a blank type are posted under the default type, but `blank_type`
    groups them separately from transfers that already have that type.
    """
    transfers = fill_default_transfer_type(
        movements.filter("kind = 'transfer' AND ap_date IS NOT NULL")
    )
    has_type = is_not_blank("move_type")
    leg_structs = F.array(
        F.struct(
            *alias_columns(leg="'in'", warehouse_code="recipient_warehouse", qty="qty")
        ),
        F.struct(
            *alias_columns(leg="'out'", warehouse_code="document_warehouse", qty="-qty")
        ),
    )
    legs = _with_sender_store_type(transfers, warehouses).select(
        "ap_date",
        "doc_date",
        "item_code",
        "color_code",
        "profit_center",
        "remark",
        "transfer_stock_type",
        *alias_columns(
            posting_type=F.when(has_type, F.col("move_type")).otherwise(
                DEFAULT_TRANSFER_TYPE
            ),
            blank_type=~has_type,
        ),
        F.inline(leg_structs),
    )
    aggregated = aggregate_with_key_hash(
        legs.filter(is_not_blank("warehouse_code")),
        [*POSTING_KEY, "leg", "blank_type"],
        qty="sum(qty)",
        doc_date="max(doc_date)",
        profit_center="max(profit_center)",
        credit_note="max(remark)",
        transfer_stock_type="max(transfer_stock_type)",
    )
    return _as_decrease(
        aggregated,
        local_currency,
        "IF(leg = 'in', 'transfer_in', 'transfer_out')",
        "leg",
        "blank_type",
        "warehouse_code",
        "item_code",
        "color_code",
        "profit_center",
        "credit_note",
        "transfer_stock_type",
    )


def post_special_movements(
    movements: DataFrame, warehouses: DataFrame, local_currency: str
) -> DataFrame:
    """Post special inputs, special outputs and stocktake discrepancies, aggregated like sales."""
    special_movements = movements.filter(
        F.expr("kind = 'special' AND ap_date IS NOT NULL")
        & F.col("move_type").isin(*SPECIAL_SIGNS)
        & is_not_blank("document_warehouse")
    )
    signed = with_columns(special_movements, qty=F.col("qty") * special_sign())
    lines = _with_sender_store_type(signed, warehouses).withColumnsRenamed(
        {"move_type": "posting_type", "document_warehouse": "warehouse_code"}
    )
    aggregated = lines.groupBy(*POSTING_KEY, "transfer_stock_type").agg(
        *alias_columns(qty="sum(qty)", doc_date="max(doc_date)")
    )
    return _as_decrease(
        aggregated,
        local_currency,
        "'special'",
        "warehouse_code",
        "item_code",
        "color_code",
        "transfer_stock_type",
    )
