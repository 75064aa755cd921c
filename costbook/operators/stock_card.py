"""Convert document lines to signed stock changes by store and SKU."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.functions.codes import extract_store_code
from costbook.functions.columns import Expression, alias_columns, union_all
from costbook.functions.money import total
from costbook.operators.documents import (
    DOCUMENT_TABLES,
    MOVEMENTS,
    SALES,
    DocumentTable,
)
from costbook.operators.ledger import (
    attach_store_attributes,
    drop_non_local_rows,
    opening_stock,
)
from costbook.operators.outbound import special_sign
from costbook.operators.screening import get_valid_lines
from costbook.sources.inputs import Tables


def movement_columns(table: DocumentTable) -> list[Column]:
    """Return expressions for `store_code` and signed `qty` that produce one row per leg."""

    def build_leg_columns(warehouse_col: str, qty: Expression) -> list[Column]:
        return alias_columns(store_code=extract_store_code(warehouse_col), qty=qty)

    if table is not MOVEMENTS:
        return build_leg_columns(
            table.warehouse, f"-{table.qty}" if table is SALES else table.qty
        )
    kind = F.col("kind")
    sign = F.when(kind == "transfer", -1).when(kind == "special", special_sign())
    source_leg = F.struct(*build_leg_columns("document_warehouse", F.col("qty") * sign))
    destination_leg = F.struct(
        *build_leg_columns("recipient_warehouse", "IF(kind = 'transfer', qty, NULL)")
    )
    return [F.inline(F.array(source_leg, destination_leg))]


def filter_local_stores(changes: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Keep changes with a non-null SKU at a local store (one that has a store type)."""
    sku_changes = changes.filter("item_color IS NOT NULL")
    with_store_type = attach_store_attributes(sku_changes, warehouses, ["store_type"])
    return drop_non_local_rows(with_store_type).drop("store_type")


def _get_table_stock_changes(
    table: DocumentTable, tables: Tables, config: CostingConfig
) -> DataFrame:
    lines = get_valid_lines(table, tables, config.non_stock_patterns)
    return lines.filter(F.col("ap_date") >= config.period).select(
        *alias_columns(
            item_color=table.sku,
            stock_day=f"coalesce(CAST({table.dated} AS date), ap_date)",
        ),
        *movement_columns(table),
    )


def get_stock_changes(tables: Tables, config: CostingConfig) -> DataFrame:
    """Return the stock changes booked in or after the configured period.

    The output has `store_code`, `item_color`, `stock_day` and signed `qty`, with two rows per
    transfer. The document tables may be streaming DataFrames.
    """
    changes = union_all(
        _get_table_stock_changes(table, tables, config) for table in DOCUMENT_TABLES
    )
    return filter_local_stores(changes.filter("qty != 0"), tables["warehouse_master"])


def get_opening_quantities(balances: DataFrame, period: date) -> DataFrame:
    """Return `opening_qty` per store and SKU at the start of a period."""
    return (
        opening_stock(balances, period)
        .groupBy("store_code", "item_color")
        .agg(total("qty").alias("opening_qty"))
    )
