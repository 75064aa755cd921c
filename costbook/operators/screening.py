"""Filter out lines excluded from costing: non-stock items and unknown warehouses.

Sales skip the warehouse check, and adjustments skip both checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.config import NON_STOCK_PATTERNS, CostingConfig
from costbook.functions.codes import contains_any
from costbook.functions.columns import with_columns
from costbook.functions.dates import booked_to
from costbook.operators.documents import ADJUSTMENTS, MOVEMENTS, RECEIPTS, DocumentTable
from costbook.operators.keyed import lookup_join
from costbook.sources.inputs import Tables


def is_excluded(table: DocumentTable, patterns: Sequence[str]) -> Column:
    """Return a predicate that matches lines for non-stock items."""
    if table is ADJUSTMENTS:
        return F.lit(False)
    is_checked_kind = F.expr(
        f"{table.kind} IN ('sale', 'receipt', 'transfer', 'special')"
    )
    return is_checked_kind & contains_any("item_code", patterns)


def _flag_foreign(
    table: DocumentTable, df: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Flag receipts or movements as `_foreign` if their warehouse is not in the master.

    A transfer is flagged only if both its source and destination warehouses are unmatched.
    """

    def with_match_flag(
        lines: DataFrame, warehouse_col: str, flag_col: str
    ) -> DataFrame:
        known_warehouses = warehouses.selectExpr(
            "warehouse_code", f"true AS {flag_col}"
        )
        return lookup_join(lines, known_warehouses, {warehouse_col: "warehouse_code"})

    df = with_match_flag(df, table.warehouse, "_here")
    is_foreign = "_here IS NULL"
    if table is MOVEMENTS:
        df = with_match_flag(df, "recipient_warehouse", "_there")
        is_foreign += (
            " AND (kind = 'special' OR (kind = 'transfer' AND _there IS NULL))"
        )
    return with_columns(df, _foreign=is_foreign).drop("_here", "_there")


def drop_excluded_items(
    table: DocumentTable, df: DataFrame, patterns: Sequence[str] = NON_STOCK_PATTERNS
) -> DataFrame:
    """Drop lines for non-stock items. Lines without an item code are kept."""
    return df.filter(~is_excluded(table, patterns))


def keep_local_warehouses(
    table: DocumentTable, df: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Drop receipts or movements if none of their full warehouse codes is in the master."""
    return _flag_foreign(table, df, warehouses).filter("NOT _foreign").drop("_foreign")


def get_valid_lines(
    table: DocumentTable, tables: Tables, patterns: Sequence[str] = NON_STOCK_PATTERNS
) -> DataFrame:
    """Return the lines of a document table that pass the item and warehouse checks."""
    lines = drop_excluded_items(table, tables[table.name], patterns)
    if table in (RECEIPTS, MOVEMENTS):
        return keep_local_warehouses(table, lines, tables["warehouse_master"])
    return lines


def get_period_lines(
    table: DocumentTable, tables: Tables, config: CostingConfig
) -> DataFrame:
    """Return the valid lines of a document table that are booked to the configured period."""
    return get_valid_lines(table, tables, config.non_stock_patterns).filter(
        booked_to(config.period)
    )


def with_rejection_reason(
    table: DocumentTable, tables: Tables, patterns: Sequence[str] = NON_STOCK_PATTERNS
) -> DataFrame:
    """Return all lines of a document table with a rejection `reason`, which is null if valid."""
    lines = tables[table.name]
    reason = F.when(is_excluded(table, patterns), "excluded_item")
    if table in (RECEIPTS, MOVEMENTS):
        lines = _flag_foreign(table, lines, tables["warehouse_master"])
        reason = F.when(F.col("_foreign"), "unknown_warehouse").otherwise(reason)
    return with_columns(lines, reason=reason).drop("_foreign")
