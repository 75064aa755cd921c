"""Write the outputs of each monthly costing stage. Independent tables are written in parallel."""

from __future__ import annotations

from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.functions.columns import align_to_schema
from costbook.functions.dates import timestamp_literal
from costbook.jobs import outputs
from costbook.jobs.books import Books
from costbook.operators import invoices, lots, valuation
from costbook.operators.documents import (
    MOVEMENTS,
    RECEIPTS,
    DocumentTable,
    mark_allocated,
)
from costbook.operators.impairment import compute_impairment_base
from costbook.operators.ledger import attach_item_attributes, enrich_ledger
from costbook.operators.outbound import fill_default_transfer_type
from costbook.operators.screening import get_period_lines
from costbook.plans.inbound import (
    build_inbound_postings,
    build_month_lot_register,
    prepare_month_receipts,
    receipt_postings,
)
from costbook.plans.month import StoredMonth, WriteDown, build_complete_ledger
from costbook.plans.outbound import outbound_postings
from costbook.session import run_in_parallel
from costbook.sources.inputs import Tables
from costbook.sources.scratch import materialize


def _store_posted(
    books: Books, table: DocumentTable, lines: DataFrame, config: CostingConfig
) -> DataFrame:
    """Mark lines as allocated and store them. They count as posted only once the stage finishes."""
    output_table = outputs.POSTED[table]
    return books.save(
        output_table,
        align_to_schema(mark_allocated(lines), output_table.columns),
        config,
    )


def store_receipts(books: Books, tables: Tables, config: CostingConfig) -> DataFrame:
    """Store and return the month's prepared receipts."""
    return _store_posted(
        books, RECEIPTS, prepare_month_receipts(tables, config), config
    )


def build_register_with_new_lots(
    books: Books, tables: Tables, period: date
) -> DataFrame:
    """Run `build_month_lot_register` on only the invoices that could add a new lot."""
    prior_stamps = books.store.read(outputs.INVOICES).filter(F.col("as_of") < period)
    candidates = invoices.find_unregistered_lot_invoices(
        books.given_invoices(),
        prior_stamps,
        tables["lot_links"],
        tables["import_lots"],
        period,
    )
    return build_month_lot_register(
        ChainMap({outputs.INVOICES.name: candidates}, tables), period
    )


def store_increases(
    books: Books,
    tables: Tables,
    config: CostingConfig,
    receipts: DataFrame,
    lot_receipts: DataFrame,
) -> None:
    """Overwrite the month's Increase rows using its prepared receipts and lot receipts."""
    landed_postings = materialize(
        receipt_postings(tables, config, receipts, lot_receipts)
    )
    postings = enrich_ledger(
        build_inbound_postings(landed_postings, tables, config), tables
    )
    books.save(outputs.LEDGER, postings, config, "Increase")


def store_inbound(books: Books, tables: Tables, config: CostingConfig) -> None:
    """Store the Increase postings, their documents, and the changed invoices, links and lots."""
    period = config.period
    receipts, register = run_in_parallel(
        books.spark,
        lambda: store_receipts(books, tables, config),
        lambda: materialize(build_register_with_new_lots(books, tables, period)),
    )

    def allocate_and_post() -> None:
        allocation = lots.allocate_lot_charges(receipts, register, period)
        lot_receipts = books.save(outputs.LOT_RECEIPTS, allocation, config)
        run_in_parallel(
            books.spark,
            lambda: store_increases(books, tables, config, receipts, lot_receipts),
            lambda: books.save_register(
                lots.update_lot_progress(register, lot_receipts, period), config
            ),
        )

    def store_purchase_documents() -> None:
        linked_documents = lots.get_linked_documents(tables["lot_links"], period)
        receipt_stamps = invoices.build_receipt_stamps(receipts)
        stamps = invoices.filter_applicable_stamps(
            books.given_invoices(), linked_documents, receipt_stamps
        )
        books.store.replace(outputs.INVOICES, stamps, period)
        links = lots.mark_received_links(tables["lot_links"], receipts, period)
        books.save_links(links, period)

    run_in_parallel(books.spark, allocate_and_post, store_purchase_documents)


def store_outbound(books: Books, tables: Tables, config: CostingConfig) -> None:
    """Store the month's unpriced Decrease postings and valid movements with their transfer types."""
    typed_movements = fill_default_transfer_type(
        get_period_lines(MOVEMENTS, tables, config)
    )
    movements = _store_posted(books, MOVEMENTS, typed_movements, config)
    postings = enrich_ledger(outbound_postings(tables, config, movements), tables)
    books.save(outputs.LEDGER, postings, config, "Decrease")


def _build_costed_ledger(
    books: Books, tables: Tables, config: CostingConfig
) -> DataFrame:
    """Build and price the full ledger from stored postings, ignoring earlier runs' opening rows."""
    postings = books.load(outputs.LEDGER, config.period).filter(
        "NOT change_class <=> 'Beginning'"
    )
    ledger = build_complete_ledger(postings, tables, config)
    unit_costs = attach_item_attributes(
        valuation.build_unit_cost_lookup(ledger), tables["item_master"]
    )
    costed_ledger = valuation.cost_outflows(
        valuation.apply_unit_cost(ledger, materialize(unit_costs))
    )
    audit_timestamp = F.when(
        F.col("source") == "opening", timestamp_literal(config.period)
    ).otherwise(timestamp_literal(config.run_time))
    return costed_ledger.withColumns(
        dict.fromkeys(outputs.AUDIT_COLUMNS, audit_timestamp)
    )


def store_valuation(books: Books, tables: Tables, config: CostingConfig) -> None:
    """Overwrite the stored postings with the costed ledger and store the tables derived from it."""
    costed_ledger = books.save(
        outputs.LEDGER, _build_costed_ledger(books, tables, config), config
    )
    month = StoredMonth(costed_ledger, tables, config)

    def store_pools_and_impairment() -> None:
        pools = books.save(outputs.POOL_INVENTORY, month.pool_inventory(), config)
        unseeded_rules = books.load(outputs.RULES, config.period).filter("NOT seeded")
        write_down = WriteDown(compute_impairment_base(pools), unseeded_rules)
        run_in_parallel(
            books.spark,
            lambda: books.save(outputs.RULES, write_down.rules, config),
            lambda: books.save(outputs.IMPAIRMENT, write_down.summary, config),
        )

    run_in_parallel(
        books.spark,
        store_pools_and_impairment,
        lambda: books.save(outputs.STORE_INVENTORY, month.store_inventory(), config),
        lambda: books.save(outputs.MARKUP, month.markup(), config),
    )
