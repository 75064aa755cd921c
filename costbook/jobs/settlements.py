"""Settle rejected corrections to posted lines as adjustments in an open month.

A line is immutable once posted to the ledger. Later versions are stored separately: in the
delivery's quarantine for lines with an ID, and in the daybook's change log for all other lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.errors import ClosedPeriodError
from costbook.functions.columns import with_columns, union_all
from costbook.jobs import outputs
from costbook.jobs.books import Books
from costbook.jobs.daybook import SOURCE
from costbook.jobs.documents import add_documents
from costbook.operators.daybook import content_columns, line_label
from costbook.operators.deliveries import as_documents
from costbook.operators.documents import (
    ADJUSTMENTS,
    DELIVERED,
    DOCUMENT_TABLES,
    DocumentTable,
)
from costbook.operators.keyed import lookup_join, window_with_key_hash
from costbook.operators.periods import with_local_currency
from costbook.operators.settlements import (
    LINE_ID_COLUMNS,
    as_adjustments,
    outstanding_differences,
    outstanding_sales,
)
from costbook.session import run_in_parallel
from costbook.sources.scratch import materialize
from costbook.sources.store import Table

_VERSION_KEY = ["line", "version"]
_PASSTHROUGH_COLUMNS = {"line": "string", "sign": "int"}


def _load_numbered_lines(books: Books) -> DataFrame:
    lines = union_all(
        [books.documents(DELIVERED), books.daybook(DELIVERED).archived_lines()]
    )
    return lines.select(*outputs.REFUSED_LINES.columns)


def _load_rejected_versions(books: Books, table: DocumentTable) -> DataFrame:
    """Load a table's rejected line versions, adding `line` and `version` columns.

    Includes later versions that match the stored line, since they cancel the rejected ones.
    """
    if table is DELIVERED:
        rejected = books.store.read(outputs.REFUSED_LINES)
        stored = _load_numbered_lines(books).drop("delivery_no")
        upheld = stored.join(books.store.read(outputs.UPHELD_LINES), "line_id")
        versions = with_columns(rejected.unionByName(upheld), version="delivery_no")
    else:
        change_log = books.daybook(table).change_log()
        disputed = lookup_join(
            change_log,
            change_log.filter("refused").select("line_key"),
            ["line_key"],
            "left_semi",
        )
        changes = disputed.filter("change != 'regrouped'")
        versions = with_columns(
            changes, version="edition", line_id="CAST(NULL AS bigint)"
        )
    return with_columns(versions, line=line_label(table))


def _build_signed_lines(
    books: Books, table: DocumentTable, latest_versions: DataFrame
) -> DataFrame:
    """Return the stored (`sign` -1) and corrected (`sign` 1) lines for `latest_versions`."""
    if table is DELIVERED:
        stored = lookup_join(
            _load_numbered_lines(books),
            latest_versions.select(*LINE_ID_COLUMNS),
            ["line_id"],
            "inner",
        )
        corrected = latest_versions.drop("ap_date").join(
            stored.select("line_id", "ap_date"), "line_id"
        )
    else:
        stored = latest_versions.filter("refused")
        proposed = {name: f"proposed.{name}" for name in content_columns(table)}
        corrected = with_columns(stored.filter("proposed IS NOT NULL"), **proposed)
    return union_all(
        [with_columns(stored, sign="-1"), with_columns(corrected, sign="1")]
    )


def _collect_signed_lines_by_table(
    books: Books, latest_by_table: dict[DocumentTable, DataFrame]
) -> dict[str, DataFrame]:
    """Build the signed lines for all tables and group them into the four document tables."""
    signed = {
        table: _build_signed_lines(books, table, versions)
        for table, versions in latest_by_table.items()
    }
    dfs_by_table = {
        table: [signed[table]] if table in signed else [] for table in DOCUMENT_TABLES
    }
    if DELIVERED in signed:
        numbered_lines = materialize(signed[DELIVERED])
        for table in DOCUMENT_TABLES:
            dfs_by_table[table].append(
                as_documents(table, numbered_lines, _PASSTHROUGH_COLUMNS)
            )
    return {table.name: union_all(dfs) for table, dfs in dfs_by_table.items()}


def load_settlements(books: Books) -> DataFrame:
    """Load all booked settlements, each tagged with its `run`."""
    return books.settled(outputs.SETTLEMENTS)


def _book_last_run(books: Books) -> None:
    """Add the latest run's adjustment lines to the books if they are not already present."""
    for run_id in books.settlement_runs()[-1:]:
        adjustments = as_adjustments(books.store.read(outputs.SETTLEMENTS, run_id))
        add_documents(books, f"settlement-{run_id}", {ADJUSTMENTS.name: adjustments})


def _run_settlement(
    books: Books, config: CostingConfig, tables: Sequence[DocumentTable]
) -> None:
    _book_last_run(books)
    versions = {table: _load_rejected_versions(books, table) for table in tables}
    version_keys = union_all(
        df.select(*_VERSION_KEY, "line_id") for df in versions.values()
    )
    pending = version_keys.join(
        books.store.read(outputs.SETTLED_VERSIONS), _VERSION_KEY, "left_anti"
    )
    is_latest = F.col("version") == F.max("version").over(window_with_key_hash("line"))
    outcome = F.when(is_latest, "settled").otherwise("superseded")
    outcomes = materialize(with_columns(pending, outcome=outcome))
    if outcomes.isEmpty():
        return

    keys_to_settle = outcomes.filter("outcome = 'settled'").select(*_VERSION_KEY)
    latest_by_table = {
        table: lookup_join(df, keys_to_settle, _VERSION_KEY, "left_semi")
        for table, df in versions.items()
    }
    signed_lines = _collect_signed_lines_by_table(books, latest_by_table)
    state = books.opening_state(config.period)
    run_id = max(books.settlement_runs(), default=0) + 1

    def store_outstanding(
        table: Table, compute_outstanding: Callable[..., DataFrame]
    ) -> None:
        already_settled = lookup_join(
            books.settled(table), keys_to_settle, ["line"], "left_semi"
        )
        books.store.replace(
            table,
            compute_outstanding(signed_lines, already_settled, state, config),
            run_id,
        )

    run_in_parallel(
        books.spark,
        partial(store_outstanding, outputs.SETTLEMENTS, outstanding_differences),
        partial(store_outstanding, outputs.SETTLED_SALES, outstanding_sales),
    )
    books.store.replace(outputs.SETTLED_VERSIONS, outcomes, run_id)
    _book_last_run(books)


def settle_refused_lines(
    books: Books, config: CostingConfig | None = None
) -> DataFrame:
    """Settle rejected versions in an open month (default: the earliest) and return all settlements.

    The differences become unposted adjustment lines, which the month's next costing run posts.
    Each rejected version is recorded as settled, or as superseded if a later version exists.
    Reruns are idempotent, and a further correction adds only the unsettled difference.

    The effect on sales is stored alongside the settlements and included in that month's `earnings`.
    """
    if config is None:
        if not (open_months := books.open_months()):
            raise ClosedPeriodError("no month is open")
        config = CostingConfig(min(open_months))
    books.require_open([config.period], config.even_if_closed)
    books.check_schemas(
        ["item_master", "warehouse_master", "period_settings", "stock_balances"]
    )
    books.catch_up(
        [], [t for t in DOCUMENT_TABLES if SOURCE in books.daybook(t).origins()]
    )
    _run_settlement(
        books, with_local_currency(config, books.inputs), (*DOCUMENT_TABLES, DELIVERED)
    )
    return load_settlements(books)


def settle_source_changes(books: Books, config: CostingConfig) -> None:
    """Settle rejected changes to lines without an ID in the month about to be costed.

    A changed line may reappear as a new line, which must not be posted without the reversal.
    """
    change_logs = (
        daybook.entries(daybook.tables.change_log)
        for daybook in map(books.daybook, DOCUMENT_TABLES)
    )
    if any(origin == SOURCE for entries in change_logs for _, origin in entries):
        if config.period not in books.closed_months():
            _run_settlement(books, config, DOCUMENT_TABLES)
