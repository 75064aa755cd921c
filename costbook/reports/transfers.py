"""Reports on stock transfers between stores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costbook.functions.codes import SKU, extract_store_code
from costbook.functions.columns import with_columns, alias_columns
from costbook.functions.money import sum_money, total
from costbook.operators.keyed import lookup_join
from costbook.operators.outbound import IS_TRANSFER

# Classifies a transfer by its source and destination store types; the first match applies.
_TRANSFER_CLASS_SQL = """
    CASE WHEN 'DefectiveStore' IN (from_type, to_type) THEN 'Defective'
         WHEN 'ImperfectionStore' IN (from_type, to_type) THEN 'Imperfection'
         WHEN to_type IS NULL THEN 'inventoryLosses'
         WHEN from_type IS NULL THEN 'inventoryProfit'
         ELSE 'SENT TRANSFER' END"""


def with_route(movements: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Filter to transfers and add the SKU, `from_store`, `to_store`, `from_type` and `to_type`."""
    transfers_df = with_columns(
        movements.filter("kind = 'transfer'"),
        item_color=SKU,
        from_store=extract_store_code("document_warehouse"),
        to_store=extract_store_code("recipient_warehouse"),
    )
    for side in ("from", "to"):
        store_types_df = warehouses.selectExpr(
            "warehouse_code", f"store_type AS {side}_type"
        )
        transfers_df = lookup_join(
            transfers_df, store_types_df, {f"{side}_store": "warehouse_code"}
        )
    return transfers_df


def classify_transfers(movements: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Aggregate transfers by period, route and class (defective, imperfect, loss, gain or regular)."""
    return (
        with_route(movements.filter("ap_date IS NOT NULL"), warehouses)
        .groupBy(
            "ap_date",
            "from_store",
            "to_store",
            *alias_columns(transfer_class=_TRANSFER_CLASS_SQL),
        )
        .agg(*alias_columns(line_count="count(*)", qty=total("qty")))
    )


def find_transfer_imbalances(costed_df: DataFrame) -> DataFrame:
    """Find SKUs with a nonzero net transfer quantity or value, due to external stores or mixed pools."""
    is_inbound = "source = 'transfer_in'"
    is_outbound = "source = 'transfer_out'"
    return (
        costed_df.filter(f"{IS_TRANSFER} AND item_color IS NOT NULL")
        .groupBy("item_color")
        .agg(
            *alias_columns(
                in_qty=total("qty", is_inbound),
                in_amt=sum_money("amount_lc", is_inbound),
                out_qty=total("qty", is_outbound),
                out_amt=sum_money("amount_lc", is_outbound),
                net_qty=total("qty"),
                net_amt=sum_money("amount_lc"),
            )
        )
        .filter("net_qty != 0 OR net_amt != 0")
    )
