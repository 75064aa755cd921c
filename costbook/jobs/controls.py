"""Reconciliation checks for a costed month. They write reports but modify no lines or postings."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame

from costbook.config import CostingConfig
from costbook.functions.columns import union_all
from costbook.functions.dates import add_months
from costbook.jobs import outputs
from costbook.jobs.books import Books
from costbook.operators.daybook import stage_of_kind
from costbook.operators.deliveries import as_documents
from costbook.operators.documents import DELIVERED, DOCUMENT_NAMES, DOCUMENT_TABLES
from costbook.operators.ledger import opening_stock
from costbook.operators.periods import Stage, with_local_currency
from costbook.operators.valuation import close_store_inventory
from costbook.plans.month import cost_month
from costbook.reports.controls import replay_differences, replay_totals, stale_postings
from costbook.sources.inputs import Tables


def review_postings(books: Books, config: CostingConfig) -> DataFrame:
    """Reconcile a month's ledger and lines in both directions, then save and return the mismatches.

    Any stage with a mismatch is marked incomplete, along with valuation, so the month cannot be
    closed until it is recosted. The flags of a closed month are left unchanged.
    """
    books.check_schemas(["period_settings", "warehouse_master", *DOCUMENT_NAMES])
    config, period = with_local_currency(config, books.inputs), config.period
    mismatches = stale_postings(
        books.load(outputs.LEDGER, period), books.tables(period), config
    )
    report = books.save(outputs.STALE_POSTINGS, mismatches, config)
    stale_stages = {
        Stage[name] for (name,) in report.select(stage_of_kind()).distinct().collect()
    }
    books.lower_flags({period: stale_stages})
    return report


def _with_archived_lines(books: Books, tables: Tables, config: CostingConfig) -> Tables:
    if config.period not in books.archived_months():
        return tables
    delivered_lines = books.load(outputs.ARCHIVE[DELIVERED], config.period)
    archived_tables = {
        table.name: union_all(
            [
                books.load(outputs.ARCHIVE[table], config.period),
                as_documents(table, delivered_lines),
            ]
        )
        for table in DOCUMENT_TABLES
    }
    return ChainMap(archived_tables, tables)


def replay_month(books: Books, config: CostingConfig) -> DataFrame:
    """Recost a month in isolation, then save and return a comparison with its booked stock.

    The month may be open, closed or archived. Booked stock comes from these books if the month was
    costed here, and otherwise from the balances brought forward from the previous system.
    """
    period = config.period
    if books.store.holds(outputs.STORE_INVENTORY, period):
        booked_stock = books.load(outputs.STORE_INVENTORY, period)
    else:
        booked_stock = opening_stock(
            books.inputs["stock_balances"], add_months(period, 1)
        )
    tables = _with_archived_lines(
        books, books.opening_state(period, own_lines_only=True), config
    )
    replayed_stock = close_store_inventory(cost_month(tables, config).costed)
    comparison = books.save(
        outputs.REPLAY, replay_differences(booked_stock, replayed_stock), config
    )
    books.save(outputs.REPLAY_TOTALS, replay_totals(comparison), config)
    return comparison
