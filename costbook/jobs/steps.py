"""The inbound stage split into individual steps that an accountant can review or rerun.

Each step reads the month's stored state and updates only its own rows and columns. Links are read
from the month's opening state, because marking moves links into the month and would otherwise
change what a rerun links. Running the steps in the order defined here produces the same output as
`run_inbound`.
"""

from __future__ import annotations

from collections import ChainMap
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from costbook.config import CostingConfig
from costbook.errors import StageOrderError
from costbook.jobs import outputs
from costbook.jobs.bases import store_bases
from costbook.jobs.books import Books
from costbook.jobs.month import start_stages
from costbook.jobs.stages import (
    build_register_with_new_lots,
    store_increases,
    store_receipts,
)
from costbook.operators import invoices, lots
from costbook.operators.periods import Stage, with_local_currency
from costbook.plans import inbound as plans
from costbook.session import run_in_parallel
from costbook.sources.inputs import Tables
from costbook.sources.scratch import materialize


def _load_current_state(books: Books, config: CostingConfig) -> Tables:
    books.require_changeable(config.period, config.even_if_closed)
    current_tables = {
        table.name: books.state(table, config.period)
        for table in (outputs.INVOICES, outputs.LOTS)
    }
    return ChainMap(
        current_tables, books.opening_state(config.period, own_lines_only=True)
    )


def _stamp_invoices(
    books: Books, period: date, new_stamps: DataFrame, *preserved_columns: str
) -> None:
    """Replace the month's link stamps or receipt stamps, leaving `preserved_columns` unchanged."""
    preserved = books.store.read(outputs.INVOICES, period).select(
        *lots.DOCUMENT_KEY, *preserved_columns
    )
    stamps = invoices.merge_stamps(
        preserved, invoices.filter_applicable_stamps(books.given_invoices(), new_stamps)
    )
    books.store.replace(outputs.INVOICES, stamps, period)


def link_invoices(books: Books, config: CostingConfig) -> None:
    """Stamp invoices with the lots that the month's links assign them to."""
    linked_documents = lots.get_linked_documents(
        _load_current_state(books, config)["lot_links"], config.period
    )
    _stamp_invoices(books, config.period, linked_documents, "marked")


def register_lots(books: Books, config: CostingConfig) -> None:
    """Add the lots first seen in the month to the register."""
    register = build_register_with_new_lots(
        books, _load_current_state(books, config), config.period
    )
    books.save_register(register, config)


def allocate_lot_charges(books: Books, config: CostingConfig) -> None:
    """Allocate lot charges and overwrite the month's lot receipts."""
    tables = _load_current_state(books, config)
    period = config.period
    register = build_register_with_new_lots(books, tables, period)
    allocation = lots.allocate_lot_charges(
        plans.get_month_receipts(tables, config), register, period
    )
    books.save(outputs.LOT_RECEIPTS, allocation, config)


def record_lot_progress(books: Books, config: CostingConfig) -> None:
    """Update the register with the month's lot receipts, allocating first if none are stored."""
    period = config.period
    if not books.store.holds(outputs.LOT_RECEIPTS, period):
        allocate_lot_charges(books, config)
    register = build_register_with_new_lots(
        books, _load_current_state(books, config), period
    )
    lot_receipts = books.load(outputs.LOT_RECEIPTS, period)
    books.save_register(
        lots.update_lot_progress(register, lot_receipts, period), config
    )


def post_inbound(books: Books, config: CostingConfig) -> None:
    """Post the month's receipts with their stored lot charges and mark the stage as complete."""
    config, period = with_local_currency(config, books.inputs), config.period
    if not books.store.holds(outputs.LOT_RECEIPTS, period):
        raise StageOrderError(
            f"the lot charges of {period} must be allocated before it is posted"
        )
    tables = start_stages(books, config, {Stage.INBOUND})

    def post_receipts() -> None:
        receipts = store_receipts(books, tables, config)
        store_increases(
            books, tables, config, receipts, books.load(outputs.LOT_RECEIPTS, period)
        )

    store_inbound_bases = partial(store_bases, books, tables, config, Stage.INBOUND)
    books.run_stage(period, Stage.INBOUND, post_receipts, store_inbound_bases)


def mark_purchase_documents(
    books: Books, config: CostingConfig
) -> tuple[DataFrame, DataFrame]:
    """Set `marked` on the links and supplier invoices whose goods were received, and return both."""
    tables = _load_current_state(books, config)
    period = config.period
    receipts = materialize(
        plans.get_month_receipts(tables, config)
        .select("asn_invoice_no", "lot_no")
        .distinct()
    )
    links = lots.mark_received_links(
        books.state(outputs.LINKS, period), receipts, period
    )
    marked_invoices = lots.mark_received_invoices(
        tables["import_invoices"], receipts, period
    )
    receipt_stamps = invoices.build_receipt_stamps(receipts)
    run_in_parallel(
        books.spark,
        lambda: books.save_links(links, period),
        lambda: _stamp_invoices(books, period, receipt_stamps, "linked", "lot_no"),
    )
    return links, marked_invoices


INBOUND_STEPS = {
    "link": link_invoices,
    "register": register_lots,
    "allocate": allocate_lot_charges,
    "progress": record_lot_progress,
    "post": post_inbound,
    "mark": mark_purchase_documents,
}
