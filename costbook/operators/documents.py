"""The four document tables, their common line schema, and period and posted flag updates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.codes import SKU
from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.dates import add_months, booked_to, timestamp_literal
from costbook.operators.periods import first_open_period, with_open_period
from costbook.sources.inputs import Tables

# Only a flag of exactly 1 means posted; a reset sets it to null.
IS_UNPOSTED = "allocated_flg IS DISTINCT FROM 1"


@dataclass(frozen=True)
class DocumentTable:
    """A table of document lines, with a SQL expression for each field common to all tables."""

    name: str
    kinds: tuple[str, ...]
    kind: str = "kind"
    dated: str = "doc_date"
    warehouse: str = "store_code"
    sku: str = SKU
    qty: str = "qty"
    amount: str = "amount"

    def is_of(self, kinds: Iterable[str]) -> Column:
        """Check whether a line's document kind is in `kinds`."""
        return F.expr(self.kind).isin(*kinds)


SALES = DocumentTable(
    "store_sales",
    ("sale",),
    "'sale'",
    dated="sales_date",
    qty="quantity",
    amount="sales_amt",
)
RECEIPTS = DocumentTable(
    "goods_receipts",
    ("receipt",),
    "'receipt'",
    warehouse="location_code",
    amount="qty * unit_price",
)
MOVEMENTS = DocumentTable(
    "stock_movements",
    ("transfer", "special"),
    warehouse="document_warehouse",
    amount="0",
)
ADJUSTMENTS = DocumentTable(
    "stock_adjustments",
    ("receipt_adjustment", "inventory_adjustment"),
    sku="item_color",
)
DOCUMENT_TABLES = (SALES, RECEIPTS, MOVEMENTS, ADJUSTMENTS)
DOCUMENT_NAMES = tuple(table.name for table in DOCUMENT_TABLES)

# Additional lines for all four tables, from sources that assign line IDs.
DELIVERED = DocumentTable(
    "document_deliveries",
    tuple(kind for table in DOCUMENT_TABLES for kind in table.kinds),
    "doc_kind",
    warehouse="warehouse_code",
    sku=f"IF(doc_kind IN {ADJUSTMENTS.kinds}, item_color, {SKU})",
)


def normalize_lines(
    table: DocumentTable, df: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Project a document table's rows onto the common line schema."""
    common_columns = alias_columns(
        doc_kind=table.kind,
        ap_date="ap_date",
        doc_date=table.dated,
        warehouse_code=table.warehouse,
        item_color=table.sku,
        qty=table.qty,
    )
    return df.select(*common_columns, *extra_columns)


def union_document_lines(tables: Tables) -> DataFrame:
    """Union the normalized lines of all four document tables."""
    return union_all(
        normalize_lines(table, tables[table.name]) for table in DOCUMENT_TABLES
    )


def is_dated_in(table: DocumentTable, period: date) -> Column:
    """Check whether a line's document date falls in a month, regardless of its booked period."""
    doc_date = F.col(table.dated)
    return (doc_date >= timestamp_literal(period)) & (
        doc_date < timestamp_literal(add_months(period, 1))
    )


def mark_allocated(df: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Flag the rows matching `condition` as posted."""
    return with_columns(
        df, allocated_flg=F.when(F.lit(condition), 1).otherwise(F.col("allocated_flg"))
    )


def reset_allocation_flags(df: DataFrame, period: date, condition: Column) -> DataFrame:
    """Clear the posted flag on the period's rows that match `condition`."""
    cleared_flag = F.when(booked_to(period) & condition, None)
    return with_columns(
        df, allocated_flg=cleared_flag.otherwise(F.col("allocated_flg"))
    )


def assign_period(
    table: DocumentTable,
    df: DataFrame,
    settings: DataFrame,
    period: date,
    condition: Column,
) -> DataFrame:
    """Book lines dated in `period` that match `condition` to the first open period on or after it."""
    new_period = F.when(
        is_dated_in(table, period) & condition, first_open_period(settings, period)
    )
    return with_columns(df, ap_date=new_period.otherwise(F.col("ap_date")))


def with_rolled_period(
    table: DocumentTable, df: DataFrame, settings: DataFrame
) -> DataFrame:
    """Add `new_ap_date`: the first open period for dated, unposted lines, otherwise `ap_date`."""
    can_rebook = f"{table.dated} IS NOT NULL AND {IS_UNPOSTED}"
    enriched = with_open_period(df, settings, table.dated)
    return with_columns(
        enriched, new_ap_date=f"IF({can_rebook}, open_period, ap_date)"
    ).drop("open_period")


def with_storage_area(df: DataFrame) -> DataFrame:
    """Add the storage `area`: `quarantine` for lines without a period, otherwise `booked`."""
    return with_columns(df, area="IF(ap_date IS NULL, 'quarantine', 'booked')")
