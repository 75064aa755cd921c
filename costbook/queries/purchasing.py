"""Queries for import purchases, supplier invoices and import charges."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costbook.config import CostingConfig
from costbook.functions.dates import period_range
from costbook.operators import lots, periods
from costbook.operators.documents import RECEIPTS
from costbook.operators.inbound import derive_receipt_currency
from costbook.operators.ledger import attach_item_attributes
from costbook.operators.screening import get_valid_lines
from costbook.plans.inbound import (
    get_month_invoices,
    get_month_receipts,
    build_month_lot_register,
    receipt_postings,
)
from costbook.queries.defaults import (
    DEFAULT_CONFIG,
    DEFAULT_LAST_PERIOD,
    load_current_tables,
    load_opening_tables,
)
from costbook.reports import purchasing
from costbook.sources.scratch import materialize


def vendor_landed_cost(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Return the month's landed cost (product, duty, freight, fees) per vendor and currency."""
    tables = load_opening_tables(spark, data_dir, config, books_dir)
    postings = receipt_postings(tables, config)
    return purchasing.compute_vendor_landed_cost(
        attach_item_attributes(
            postings, tables["item_master"], ["vendor_account_number"]
        )
    )


def lot_charge_reconciliation(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Reconcile each lot's billed duty and freight with the registered and absorbed amounts."""
    tables = load_opening_tables(spark, data_dir, config, books_dir)
    period = config.period
    register = materialize(build_month_lot_register(tables, period))
    allocated_charges = lots.allocate_lot_charges(
        get_month_receipts(tables, config), register, period
    )
    invoices = get_month_invoices(tables, period)
    return purchasing.reconcile_lot_charges(
        register, invoices, allocated_charges, period
    )


def invoice_receipt_match(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Match supplier invoices to receipts, flagging goods in transit and quantity/price variances."""
    tables = load_current_tables(spark, data_dir, books_dir)
    return purchasing.match_invoices_to_receipts(
        tables["import_invoices"], tables["goods_receipts"]
    )


def lot_link_exceptions(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Find invoices with no lot, documents linked to multiple lots, and links with no invoice."""
    tables = load_current_tables(spark, data_dir, books_dir)
    return purchasing.find_lot_link_exceptions(
        tables["import_invoices"], tables["lot_links"]
    )


def missing_exchange_rates(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    last: date = DEFAULT_LAST_PERIOD,
    books_dir: str | None = None,
) -> DataFrame:
    """Find receipts with no exchange rate, even after carrying rates forward through `last`."""
    tables = load_current_tables(spark, data_dir, books_dir)
    config = periods.with_local_currency(config, tables)
    settings = input_settings = tables["period_settings"].filter("kind = 'exchange'")
    # Carried-forward rates only fill gaps, so each period can be derived directly from the inputs.
    for period in period_range(config.period, last):
        carried_settings = periods.carry_forward_settings(
            input_settings, replace(config, period=period)
        )
        settings = settings.unionByName(carried_settings, allowMissingColumns=True)
    booked_receipts = get_valid_lines(
        RECEIPTS, tables, config.non_stock_patterns
    ).filter("ap_date IS NOT NULL")
    return purchasing.find_missing_exchange_rates(
        derive_receipt_currency(booked_receipts, tables["item_master"]),
        periods.get_exchange_rates(settings, config.local_currency, "ap_date"),
    )
