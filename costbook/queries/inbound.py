"""Queries for the full inbound stage and its individual steps."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook import jobs
from costbook.config import FEES_BY_VALUE_CURRENCIES, CostingConfig
from costbook.jobs import outputs, steps
from costbook.operators import inbound, lots
from costbook.operators.documents import RECEIPTS
from costbook.operators.periods import with_local_currency
from costbook.operators.screening import get_valid_lines
from costbook.plans import inbound as plans
from costbook.queries.defaults import (
    DEFAULT_CONFIG,
    DEFAULT_LAST_PERIOD,
    load_current_tables,
    open_books,
    load_opening_tables,
)


def link_invoices_to_lots(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Store invoice-to-lot assignments from the month's lot links; return all invoices."""
    books = open_books(spark, data_dir, books_dir)
    steps.link_invoices(books, config)
    return books.load(outputs.INVOICES, config.period)


def prepare_receipts(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Return valid receipt lines for all periods with their vendor currency and lot number."""
    tables = load_current_tables(spark, data_dir, books_dir)
    valid_receipts = get_valid_lines(RECEIPTS, tables)
    return inbound.prepare_receipts(
        valid_receipts, tables["item_master"], tables["lot_links"]
    ).select(
        "ap_date",
        "doc_date",
        "location_code",
        "item_code",
        "color_code",
        "qty",
        "unit_price",
        "currency",
        "asn_invoice_no",
        "lot_no",
    )


def register_lots(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Add the month's new lots to the stored register; return the register."""
    books = open_books(spark, data_dir, books_dir)
    steps.register_lots(books, config)
    register = books.load(outputs.LOTS, config.period)
    return register.drop("lot_receipts", "is_received", *lots.PROGRESS_COLUMNS)


def allocate_lot_charges(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Allocate duty and freight to each lot's receipts for the month and store the result."""
    books = open_books(spark, data_dir, books_dir)
    steps.allocate_lot_charges(books, config)
    return books.load(outputs.LOT_RECEIPTS, config.period)


def lot_progress(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Store prior and current-month allocations in the register; return them for received lots."""
    books = open_books(spark, data_dir, books_dir)
    steps.record_lot_progress(books, config)
    register = books.load(outputs.LOTS, config.period)
    return register.filter("is_received").select("lot_no", *lots.PROGRESS_COLUMNS)


def lot_charges_over_months(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    last: date = DEFAULT_LAST_PERIOD,
    books_dir: str | None = None,
) -> DataFrame:
    """Return monthly duty and freight allocations for lots received in multiple shipments."""
    return plans.compute_monthly_lot_charges(
        load_opening_tables(spark, data_dir, config, books_dir), config, last
    )


def overhead_pool(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Return each period's other import fees and allocation base (received quantity and value)."""
    tables = load_current_tables(spark, data_dir, books_dir)
    return inbound.compute_overhead_pool(
        tables["import_invoices"], get_valid_lines(RECEIPTS, tables)
    )


def post_receipts(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Return the month's receipts at landed cost: converted price plus duty, freight and fees."""
    return plans.receipt_postings(
        load_opening_tables(spark, data_dir, config, books_dir), config
    ).drop("source")


def post_receipts_fees_by_value(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Return the month's receipts at landed cost for HKD books, which allocate fees by value."""
    hkd_config = replace(config, local_currency=FEES_BY_VALUE_CURRENCIES[0])
    return post_receipts(spark, data_dir, hkd_config, books_dir)


def post_fx_residual(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Return adjustments reconciling each foreign invoice's posted lines to its converted total."""
    tables = load_opening_tables(spark, data_dir, config, books_dir)
    config = with_local_currency(config, tables)
    return inbound.post_fx_residual(
        plans.receipt_postings(tables, config), config
    ).drop("source")


def mark_purchase_documents(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Mark supplier invoices and links for received goods as allocated to the month.

    Store the result and return all supplier invoices and links, marked or not.
    """
    books = open_books(spark, data_dir, books_dir)
    links, invoices = steps.mark_purchase_documents(books, config)

    def select_purchase_documents(origin: str, df: DataFrame) -> DataFrame:
        return df.filter("kind = 'po'").select(
            F.lit(origin).alias("origin"),
            "doc_no",
            "lot_no",
            "ap_date",
            "allocated_flg",
            "marked",
        )

    return select_purchase_documents("link", links).union(
        select_purchase_documents("invoice", invoices)
    )


def run_inbound(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Run the month's inbound job; return the Increase rows written to the ledger."""
    books = open_books(spark, data_dir, books_dir)
    jobs.run_inbound(books, config)
    return books.load(outputs.LEDGER, config.period, "Increase").drop(
        "sales_net_amt",
        "sales_retail_amt",
        "transfer_stock_type",
        "fn_season",
        "retail_price",
        "unit_cost",
        "source",
    )
