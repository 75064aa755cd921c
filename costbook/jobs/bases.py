"""Detect changes to rates, fees, links, stock or master data after a month was costed."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.functions.columns import with_columns, create_empty_df, union_all
from costbook.jobs import outputs
from costbook.jobs.books import STAGE_CLASSES, Books
from costbook.operators import bases
from costbook.operators.documents import RECEIPTS
from costbook.operators.periods import Stage, with_local_currency
from costbook.sources.inputs import Tables, override_tables
from costbook.sources.scratch import materialize


def _collect_dependency_entries(
    books: Books, tables: Tables, config: CostingConfig, stages: Collection[Stage]
) -> DataFrame:
    """Build dependency entries, using rules and invoices as entered, without costing additions."""
    source_overrides = {
        "impairment_rules": lambda: books.inputs["impairment_rules"],
        "import_invoices": books.given_invoices,
    }
    return bases.build_basis_entries(
        stages, override_tables(tables, source_overrides), config
    )


def store_bases(
    books: Books, tables: Tables, config: CostingConfig, stage: Stage
) -> None:
    """Store a snapshot of the stage's dependencies, built from the given tables."""
    entries_df = _collect_dependency_entries(books, tables, config, [stage])
    books.store.replace(outputs.STAGE_BASES, entries_df, config.period, stage.name)


def find_changed_dependencies(books: Books, config: CostingConfig) -> DataFrame:
    """Return the dependencies that changed since the month's completed stages read them.

    Document lines are not checked. New stores and SKUs are ignored, as are changes to those a stage
    posted nothing for. The ledger is needed only to filter these out, so it is not read if nothing
    has changed.
    """
    period = config.period
    completed_stages = books.finished_stages(period)
    stages = [
        s
        for s in completed_stages
        if books.store.holds(outputs.STAGE_BASES, period, s.name)
    ]
    if not stages:
        return create_empty_df(books.spark, outputs.CHANGED_BASES.columns)
    state = books.opening_state(period, relying_on=())
    tables = override_tables(
        state, {"period_settings": partial(books.settings, reopening=period)}
    )
    current_df = _collect_dependency_entries(
        books, tables, with_local_currency(config, books.inputs), stages
    )
    snapshot_df = union_all(
        books.store.read(outputs.STAGE_BASES, period, s.name) for s in stages
    )
    if bases.have_equal_totals(snapshot_df, current_df):
        return create_empty_df(books.spark, outputs.CHANGED_BASES.columns)

    changes_df = materialize(bases.find_changed_entries(snapshot_df, current_df))
    postings = {
        s: books.load(outputs.LEDGER, period, partition)
        for s, partition in STAGE_CLASSES.items()
    }
    postings[Stage.VALUATION] = books.load(outputs.LEDGER, period)
    used_keys = bases.get_used_master_keys(
        postings, books.load(outputs.POSTED[RECEIPTS], period)
    )
    relevant_df = with_columns(
        bases.filter_relevant_changes(changes_df, used_keys), ap_date=F.lit(period)
    )
    return relevant_df.select(*outputs.CHANGED_BASES.columns)


def get_stale_stages(changes_df: DataFrame) -> set[Stage]:
    """Return the stages invalidated by the changes from `find_changed_dependencies`."""
    return {Stage[name] for (name,) in changes_df.select("stage").distinct().collect()}


def review_bases(books: Books, config: CostingConfig) -> DataFrame:
    """Store and return the month's changed dependencies, and mark affected stages incomplete.

    Invalidating any stage also invalidates valuation. A closed month's flags are left unchanged.
    """
    changes_df = books.save(
        outputs.CHANGED_BASES, find_changed_dependencies(books, config), config
    )
    books.lower_flags({config.period: get_stale_stages(changes_df)})
    return changes_df
