"""Document ingestion jobs: loading, screening, master data validation and rebooking."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from costbook.config import NON_STOCK_PATTERNS, CostingConfig
from costbook.errors import InputError
from costbook.functions.columns import with_columns, union_all
from costbook.functions.money import total
from costbook.jobs import outputs
from costbook.jobs.books import Books
from costbook.operators.daybook import GROUPS_TABLE, ChangeSet, as_new_lines
from costbook.operators.documents import (
    DELIVERED,
    DOCUMENT_NAMES,
    DOCUMENT_TABLES,
    DocumentTable,
    normalize_lines,
    with_rolled_period,
)
from costbook.operators.screening import with_rejection_reason
from costbook.reports.documents import (
    control_totals,
    master_data_gaps,
    posting_outcomes,
)
from costbook.session import run_in_parallel
from costbook.sources.inputs import check_schema, with_row_positions
from costbook.sources.schemas import INPUT_COLUMNS
from costbook.sources.scratch import materialize

log = logging.getLogger(__name__)


def load_documents(
    books: Books, period: date | None = None, leftovers: str | None = None
) -> DataFrame:
    """Bring the books up to date with the input documents, and return control totals of all lines.

    Lines without a period go to the quarantine. Given a `period`, only that one is brought up to
    date. Only new and changed files are read, and lines that the books hold already keep their
    periods and flags; `jobs.intake` has the rules, and says when `leftovers` is needed.
    """
    books.check_schemas(DOCUMENT_NAMES)
    books.catch_up(period and [period], only=True, leftovers=leftovers)
    line_dfs = run_in_parallel(
        books.spark, *(books.daybook(table).lines for table in DOCUMENT_TABLES)
    )
    return control_totals(dict(zip(DOCUMENT_NAMES, line_dfs)))


def add_documents(
    books: Books, delivery_name: str, documents: Mapping[str, DataFrame]
) -> None:
    """Append lines that arrive outside the input tables, such as a late delivery.

    `documents` is keyed by table name. Rows are not deduplicated, and later loads do not modify
    them. The job is idempotent per `delivery_name`, so adding a delivery again is a no-op.
    """
    if not re.fullmatch(r"[\w.-]+", delivery_name, re.ASCII):
        raise InputError(
            f"a delivery's name has letters, digits, '.' and '-', unlike {delivery_name!r}"
        )
    tables = [t for t in DOCUMENT_TABLES if t.name in documents]
    origin = f"delivery-{delivery_name}"
    for table in tables:
        check_schema(table.name, documents[table.name])

    def append_lines(table: DocumentTable) -> None:
        if origin not in books.daybook(table).origins():
            lines = with_row_positions(
                documents[table.name].select(*INPUT_COLUMNS[table.name])
            )
            books.daybook(table).enter(origin, ChangeSet(as_new_lines(lines)))

    run_in_parallel(books.spark, *(partial(append_lines, table) for table in tables))
    books.lower_outdated_flags()


def screen_documents(
    books: Books, patterns: Sequence[str] = NON_STOCK_PATTERNS
) -> DataFrame:
    """Write each table's valid and rejected partitions in one scan and return the rejected lines."""
    books.check_schemas(
        ["warehouse_master", *(table.name for table in outputs.SCREENED)]
    )

    def screen_table(table: DocumentTable) -> DataFrame:
        lines = with_rejection_reason(table, books.tables(), patterns)
        classified = with_columns(
            lines, verdict="IF(reason IS NULL, 'kept', 'rejected')"
        )
        books.store.replace(outputs.SCREENED[table], classified)
        rejected = books.store.read(outputs.SCREENED[table], "rejected")
        return normalize_lines(table, rejected, "item_code", "color_code", "reason")

    rejected_dfs = run_in_parallel(
        books.spark, *(partial(screen_table, table) for table in outputs.SCREENED)
    )
    return union_all(rejected_dfs).select(
        "doc_kind",
        "ap_date",
        "doc_date",
        "warehouse_code",
        "item_code",
        "color_code",
        "qty",
        "reason",
    )


def report_master_data_gaps(books: Books) -> DataFrame:
    """Save and return the stores and SKUs with missing or incomplete master data."""
    books.check_schemas(["item_master", "warehouse_master", *DOCUMENT_NAMES])
    books.store.replace(outputs.MASTER_DATA_GAPS, master_data_gaps(books.tables()))
    return books.store.read(outputs.MASTER_DATA_GAPS)


def roll_late_documents(
    books: Books, tables: Sequence[DocumentTable] = (*DOCUMENT_TABLES, DELIVERED)
) -> DataFrame:
    """Rebook every dated, unposted line to the first open period and return the lines that moved.

    Pending source changes are loaded first. The rebooking itself reads and writes no lines.
    """
    source_tables = [table for table in tables if table is not DELIVERED]
    books.check_schemas(["period_settings", *(table.name for table in source_tables)])
    settings = materialize(books.settings())

    def with_new_period(groups: DataFrame) -> DataFrame:
        return with_rolled_period(GROUPS_TABLE, groups, settings)

    def rebook_table(table: DocumentTable) -> DataFrame:
        daybook = books.daybook(table)
        if table in source_tables:
            books.intake(table).commit()
        changed_groups = with_new_period(daybook.groups()).filter(
            "new_ap_date IS DISTINCT FROM ap_date"
        )
        # Materialize so Spark sees how few groups changed and avoids shuffling unrelated lines.
        changed_groups = materialize(changed_groups)
        if not changed_groups.isEmpty():
            daybook.rebook(
                lambda groups: with_columns(
                    with_new_period(groups), ap_date="new_ap_date"
                )
            )
        return normalize_lines(
            table, daybook.lines_of(changed_groups, "new_ap_date"), "new_ap_date"
        )

    rebooked_lines = union_all(
        run_in_parallel(
            books.spark, *(partial(rebook_table, table) for table in tables)
        )
    )
    books.lower_outdated_flags()
    return rebooked_lines


def get_line_posting_status(
    books: Books, config: CostingConfig
) -> tuple[DataFrame, int]:
    """Return a costed month's posting status per line, and its line quantity minus ledger quantity.

    A nonzero difference means that documents or master data changed after the month was costed.
    """
    ledger = books.costed_month(config).costed.filter("change_class != 'Beginning'")
    lines = materialize(
        posting_outcomes(books.tables(config.period), config.non_stock_patterns)
    )
    signed_quantities = union_all(
        [lines.select("ledger_qty"), ledger.selectExpr("-qty AS ledger_qty")]
    )
    qty_difference = signed_quantities.agg(total("ledger_qty")).first()[0]
    if qty_difference:
        log.warning(
            "%s: the lines differ from the ledger by %d units",
            config.period,
            qty_difference,
        )
    return lines, qty_difference
