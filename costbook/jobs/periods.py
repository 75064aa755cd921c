"""Opening and closing accounting months."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.functions.columns import (
    with_columns,
    alias_columns,
    create_single_row_df,
    align_to_schema,
)
from costbook.functions.dates import booked_to
from costbook.functions.money import to_money
from costbook.jobs import outputs
from costbook.jobs.bases import find_changed_dependencies
from costbook.jobs.books import Books
from costbook.operators import periods
from costbook.operators.documents import DOCUMENT_NAMES
from costbook.operators.impairment import RULE_KEY, carry_forward_impairment_rules
from costbook.operators.keyed import upsert
from costbook.operators.periods import SETTING_KEY, Stage
from costbook.reports.controls import stale_postings
from costbook.reports.documents import close_period_check
from costbook.session import run_in_parallel
from costbook.sources.scratch import materialize


def open_month(books: Books, config: CostingConfig) -> None:
    """Initialise a month's calendar row, rates and impairment rules, carrying forward missing ones."""
    config = periods.with_local_currency(config, books.inputs)
    run_in_parallel(
        books.spark,
        lambda: open_settings(books, config),
        lambda: open_rules(books, config.period),
    )


def open_settings(
    books: Books, config: CostingConfig, starting: Iterable[Stage] = ()
) -> None:
    """Open the month in the stored settings and clear the completion flags of the `starting` stages.

    Settings previously carried forward into the month are recomputed, so any rate entered or
    corrected since then takes effect.
    """
    period = config.period
    settings = books.settings(reopening=period)
    flags = periods.stage_flags(starting, done=False)
    carried_forward = periods.carry_forward_settings(
        settings, config, start_calendar=bool(flags)
    )
    updated_settings = upsert(
        settings, with_columns(carried_forward, origin="'carried'"), SETTING_KEY
    )
    if flags:
        updated_settings = periods.update_calendar(
            updated_settings, period, origin="recorded", **flags
        )
    books.store.replace(outputs.SETTINGS, updated_settings)


def open_rules(books: Books, period: date) -> None:
    """Write the month's impairment rules, keeping existing rules unless the inputs override them."""
    if books.store.holds(outputs.RULES, period):
        input_rules = (
            books.inputs["impairment_rules"].filter(booked_to(period)).distinct()
        )
        stored_rules = books.store.read(outputs.RULES, period)
        rules = upsert(
            stored_rules, with_columns(input_rules, seeded="false"), RULE_KEY
        )
    else:
        rules = with_columns(
            carry_forward_impairment_rules(books.rules(), period), seeded="false"
        )
    books.store.replace(
        outputs.RULES, align_to_schema(rules, outputs.RULES.columns), period
    )


def record_exchange_rate(
    books: Books, config: CostingConfig, currency: str, rate: Decimal
) -> None:
    """Upsert the month's rate from `currency` to the local currency, overriding any existing rate."""
    correction = create_single_row_df(
        books.spark,
        *alias_columns(
            kind="'exchange'",
            ap_date=F.lit(config.period),
            from_currency=F.lit(currency),
            to_currency=F.lit(config.local_currency),
            rate=to_money(F.lit(rate)),
            origin="'recorded'",
        ),
    )
    books.store.replace(
        outputs.SETTINGS, upsert(books.settings(), correction, SETTING_KEY)
    )


def _is_up_to_date(books: Books, config: CostingConfig, groups: DataFrame) -> bool:
    """Return whether a month's costing is complete and reflects `groups` and current dependencies."""
    period = config.period
    if books.finished_stages(period) != set(Stage) or period in books.outdated_stages(
        groups
    ):
        return False
    if not find_changed_dependencies(books, config).isEmpty():
        return False
    if not books.stores_changed(period):
        return True
    config = periods.with_local_currency(config, books.inputs)
    ledger = books.load(outputs.LEDGER, period)
    return stale_postings(ledger, books.tables(period), config).isEmpty()


def close_period(books: Books, config: CostingConfig) -> tuple[bool, DataFrame]:
    """Close a month if every line is posted and every posting is backed by its lines.

    Both checks use stored control totals: the count of unposted lines and the checksum of each
    stage's input lines. Ingested lines are therefore read only if their file or the stores changed.
    A month also stays open if its dependencies have changed (see `find_changed_dependencies`), for
    example when a rate was corrected after costing.

    Returns whether the month was closed, and the check results for all periods from before the
    close. Nothing is modified if the checks fail.
    """
    books.check_schemas(["period_settings", "warehouse_master", *DOCUMENT_NAMES])
    groups = books.staged_groups(config.non_stock_patterns)
    settings = books.settings()
    period_filter = booked_to(config.period)
    period_groups = materialize(groups.filter(period_filter))
    can_close = (
        not close_period_check(period_groups, settings)
        .filter(period_filter & F.col("can_close"))
        .isEmpty()
    )
    if can_close and config.period in books.started_months():
        can_close = _is_up_to_date(books, config, period_groups)
    if can_close:
        books.update_calendar(config.period, closed=1, closed_here=True)
    return can_close, close_period_check(groups, settings)
