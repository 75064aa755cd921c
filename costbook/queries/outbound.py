"""Queries for the full outbound stage and its individual document types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costbook import jobs
from costbook.config import CostingConfig
from costbook.jobs import outputs
from costbook.operators import ledger, outbound
from costbook.operators.documents import MOVEMENTS, SALES
from costbook.operators.periods import with_local_currency
from costbook.operators.screening import get_valid_lines
from costbook.queries.defaults import DEFAULT_CONFIG, load_current_tables, open_books
from costbook.sources.inputs import Tables


def _get_local_currency(config: CostingConfig, tables: Tables) -> str:
    return with_local_currency(config, tables).local_currency


def post_sales(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Aggregate sales lines for all periods into postings per sales type, warehouse and SKU."""
    tables = load_current_tables(spark, data_dir, books_dir)
    sales = get_valid_lines(SALES, tables, config.non_stock_patterns)
    return outbound.post_sales(sales, _get_local_currency(config, tables)).drop(
        "source"
    )


def post_transfers(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Return transfer-in and transfer-out postings for all periods, with the sender's store type."""
    tables = load_current_tables(spark, data_dir, books_dir)
    return outbound.post_transfers(
        get_valid_lines(MOVEMENTS, tables, config.non_stock_patterns),
        tables["warehouse_master"],
        _get_local_currency(config, tables),
    ).drop("source")


def post_special_movements(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Return signed special input, special output and stocktake variance postings for all periods."""
    tables = load_current_tables(spark, data_dir, books_dir)
    return outbound.post_special_movements(
        get_valid_lines(MOVEMENTS, tables, config.non_stock_patterns),
        tables["warehouse_master"],
        _get_local_currency(config, tables),
    ).drop("source")


def post_adjustments(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Return one posting per receipt or inventory adjustment line for all periods."""
    tables = load_current_tables(spark, data_dir, books_dir)
    postings = ledger.post_adjustments(
        tables["stock_adjustments"], _get_local_currency(config, tables)
    )
    return postings.drop("source")


def run_outbound(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Run the month's outbound job; return the unpriced Decrease rows written to the ledger."""
    books = open_books(spark, data_dir, books_dir)
    jobs.run_outbound(books, config)
    return books.load(outputs.LEDGER, config.period, "Decrease").select(
        "ap_date",
        "posting_type",
        "change_class",
        "doc_date",
        "store_code",
        "item_color",
        "qty",
        "currency",
        "exchange_rate",
        "sales_net_amt",
        "sales_retail_amt",
        "profit_center",
        "vendor_account_number",
        "credit_note",
        "brand",
        "store_type",
        "transfer_stock_type",
    )
