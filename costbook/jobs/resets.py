"""Resetting a month's stages so that they can be rerun."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import union_all
from costbook.jobs import outputs
from costbook.jobs.books import STAGE_CLASSES, Books
from costbook.jobs.intake import IncrementalLoad
from costbook.operators import documents
from costbook.operators.daybook import GROUPS_TABLE
from costbook.operators.documents import (
    ADJUSTMENTS,
    DELIVERED,
    MOVEMENTS,
    RECEIPTS,
    SALES,
    DocumentTable,
)
from costbook.operators.periods import Stage, first_open_period, stage_flags
from costbook.session import run_in_parallel
from costbook.sources.store import TableStore

# The document kinds whose postings are removed when each stage is reset.
RESET_KINDS = {
    Stage.INBOUND: {RECEIPTS: ("receipt",), ADJUSTMENTS: ("receipt_adjustment",)},
    Stage.OUTBOUND: {
        SALES: ("sale",),
        MOVEMENTS: ("transfer", "special"),
        ADJUSTMENTS: ("inventory_adjustment",),
    },
    Stage.VALUATION: {},
}


def undo_ledger_stage(store: TableStore, period: date, stage: Stage) -> None:
    """Remove the inbound or outbound rows of one period from the stored ledger.

    Each period and stage has its own partition, so no other rows are read or rewritten.
    """
    store.clear(outputs.LEDGER, period, STAGE_CLASSES[stage])


def reset_stages(
    books: Books, period: date, *stages: Stage, even_if_closed: bool = False
) -> None:
    """Mark the given stages of a month as incomplete. Resetting valuation only clears its flag.

    For inbound and outbound, also delete the postings, clear the posted flags, and reassign every line
    dated in the month to the first open period on or after it. Any other costed month that loses or
    gains a line as a result also has these stages and its valuation marked as incomplete.

    Missing lines are ingested first; already ingested lines are neither read nor rewritten. Raises
    before any write if the reset would affect a closed month or one that a closed month depends on.
    """
    tables = {table for stage in stages for table in RESET_KINDS[stage]}
    doc_kinds = [
        kind
        for stage in stages
        for table_kinds in RESET_KINDS[stage].values()
        for kind in table_kinds
    ]
    books.check_schemas(["period_settings", *(table.name for table in tables)])
    pending_loads = {table: books.intake(table) for table in tables}
    affected_months = _find_affected_costed_months(
        books, period, doc_kinds, pending_loads
    )
    books.require_changeable(min([period, *affected_months]), even_if_closed)
    books.require_open([period], even_if_closed)

    books.update_calendar(period, **stage_flags(stages, done=False))
    if affected_months:
        books.update_calendar(
            *affected_months, **stage_flags([*stages, Stage.VALUATION], done=False)
        )
    for stage in STAGE_CLASSES.keys() & stages:
        undo_ledger_stage(books.store, period, stage)
    for table in tables & outputs.POSTED.keys():
        books.store.clear(outputs.POSTED[table], period)
    settings = books.settings()
    kind_filter = GROUPS_TABLE.is_of(doc_kinds)

    def reset_groups(groups: DataFrame) -> DataFrame:
        unposted_groups = documents.reset_allocation_flags(groups, period, kind_filter)
        return documents.assign_period(
            GROUPS_TABLE, unposted_groups, settings, period, kind_filter
        )

    def reset_lines(table: DocumentTable) -> None:
        if table in pending_loads:
            pending_loads[table].commit()
        if doc_kinds and books.daybook(table).editions():
            books.daybook(table).rebook(reset_groups)

    tasks = [partial(reset_lines, table) for table in (*tables, DELIVERED)]
    if Stage.INBOUND in stages:
        tasks.append(partial(_reset_links, books, period))
    run_in_parallel(books.spark, *tasks)
    books.lower_outdated_flags()


def _find_affected_costed_months(
    books: Books,
    period: date,
    doc_kinds: list[str],
    pending_loads: dict[DocumentTable, IncrementalLoad],
) -> set[date]:
    """Return the other costed months that would lose or gain lines if `period` were reset."""
    other_months = set(books.started_months()) - {period}
    if not (other_months and doc_kinds):
        return set()
    group_dfs = [
        books.daybook(table).groups(load.changes)
        for table, load in pending_loads.items()
    ]
    groups = union_all([*group_dfs, books.daybook(DELIVERED).groups()])
    affected_groups = groups.filter(
        GROUPS_TABLE.is_of(doc_kinds) & documents.is_dated_in(GROUPS_TABLE, period)
    )
    period_pairs = affected_groups.select(
        "ap_date", first_open_period(books.settings(), period)
    ).distinct()
    return other_months & {
        month for pair in period_pairs.collect() if len(set(pair)) > 1 for month in pair
    }


def _reset_links(books: Books, period: date) -> None:
    links = books.state(outputs.LINKS, period)
    updated_links = documents.reset_allocation_flags(
        links, period, F.col("kind") == "po"
    )
    books.save_links(updated_links, period)
