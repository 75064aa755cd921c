"""Monthly costing jobs: single stages, full months, restarts, reruns and restatements."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame

from costbook.config import CostingConfig
from costbook.errors import StageOrderError
from costbook.functions.dates import period_range
from costbook.jobs import outputs
from costbook.jobs.bases import find_changed_dependencies, get_stale_stages, store_bases
from costbook.jobs.books import STAGE_CLASSES, STAGE_TABLES, Books
from costbook.jobs.daybook import Daybook
from costbook.jobs.periods import open_rules, open_settings, record_exchange_rate
from costbook.jobs.resets import reset_stages
from costbook.jobs.settlements import settle_source_changes
from costbook.jobs.stages import store_inbound, store_outbound, store_valuation
from costbook.operators.documents import DELIVERED
from costbook.operators.periods import Stage, stage_flags, with_local_currency
from costbook.reports.reconciliation import changed_pools
from costbook.session import run_in_parallel
from costbook.sources.inputs import Tables

log = logging.getLogger(__name__)

_STAGE_WRITERS = {
    Stage.INBOUND: store_inbound,
    Stage.OUTBOUND: store_outbound,
    Stage.VALUATION: store_valuation,
}
_MASTER_TABLES = {"item_master", "warehouse_master", "period_settings"}
_STAGE_INPUT_TABLES = {
    Stage.INBOUND: {
        "goods_receipts",
        "stock_adjustments",
        "import_invoices",
        "lot_links",
        "import_lots",
    },
    Stage.OUTBOUND: {"store_sales", "stock_movements"},
    Stage.VALUATION: {"stock_adjustments", "stock_balances", "impairment_rules"},
}


def _validate_and_resolve_config(
    books: Books, config: CostingConfig, stages: Iterable[Stage]
) -> CostingConfig:
    """Validate the stages' input schemas and keys before any write, and resolve the local currency."""
    table_names = sorted(
        _MASTER_TABLES.union(*(_STAGE_INPUT_TABLES[stage] for stage in stages))
    )
    books.check_schemas(table_names)
    books.check_keys(table_names)
    return with_local_currency(config, books.inputs)


def _load_prerequisite_state(books: Books, period: date, stages: set[Stage]) -> Tables:
    """Load the month's opening state and stored lines, raising if a prerequisite is incomplete."""
    required_stages = (
        set(STAGE_CLASSES) - stages if Stage.VALUATION in stages else set()
    )
    if required_stages and not required_stages <= books.finished_stages(period):
        raise StageOrderError(
            f"{period} must be posted inbound and outbound before it is valued"
        )
    # Inbound needs only the previous month's invoices, links and lots, not its stock.
    prior_month_stages = stages if stages == {Stage.INBOUND} else set(Stage)
    return books.opening_state(
        period, own_lines_only=True, caught_up=True, relying_on=prior_month_stages
    )


def start_stages(books: Books, config: CostingConfig, stages: set[Stage]) -> Tables:
    """Open the month, mark the stages incomplete, ingest their lines and return their input tables.

    Raises before any write if the month is closed or a closed month depends on it.
    """
    period = config.period
    includes_valuation = Stage.VALUATION in stages
    books.require_changeable(period, config.even_if_closed)
    _load_prerequisite_state(books, period, stages)

    def ingest_lines(daybook: Daybook) -> None:
        daybook.screen_by(config.non_stock_patterns)
        if daybook.table is not DELIVERED:
            books.intake(daybook.table, [period]).commit()

    input_tables = {
        table
        for stage in (Stage if includes_valuation else stages)
        for table in STAGE_TABLES[stage]
    }
    setup_tasks = [
        partial(ingest_lines, daybook)
        for daybook in books.daybooks_in_use(input_tables)
    ]
    # New postings invalidate the valuation, so clear its completion flag whichever stage runs.
    setup_tasks.append(
        partial(open_settings, books, config, starting=stages | {Stage.VALUATION})
    )
    if includes_valuation:
        setup_tasks.append(partial(open_rules, books, period))
    run_in_parallel(books.spark, *setup_tasks)
    books.lower_outdated_flags()
    settle_source_changes(books, config)
    # Check again: the newly ingested data may have invalidated prerequisites that passed above.
    state = _load_prerequisite_state(books, period, stages)
    return ChainMap({"period_settings": books.store.read(outputs.SETTINGS)}, state)


def _run_costing_stages(
    books: Books, config: CostingConfig, stages: set[Stage]
) -> None:
    """Open the month and run the given stages.

    Each stage's completion flag is cleared before its first write and set only after its last.
    """
    period = config.period
    tables = start_stages(books, config, stages)

    def run_stage(stage: Stage) -> None:
        write_outputs = partial(_STAGE_WRITERS[stage], books, tables, config)
        books.run_stage(
            period,
            stage,
            write_outputs,
            partial(store_bases, books, tables, config, stage),
        )
        log.info("%s: %s stage stored", period, stage.name.lower())

    run_in_parallel(
        books.spark,
        *(partial(run_stage, stage) for stage in STAGE_CLASSES if stage in stages),
    )
    if Stage.VALUATION in stages:
        run_stage(Stage.VALUATION)


def run_stages(books: Books, config: CostingConfig, *stages: Stage) -> None:
    """Run the given stages for a month, overwriting their previous output for that month."""
    _run_costing_stages(
        books, _validate_and_resolve_config(books, config, stages), set(stages)
    )


def run_inbound(books: Books, config: CostingConfig) -> None:
    """Post a month's receipts at landed cost, with their adjustments and exchange residuals."""
    run_stages(books, config, Stage.INBOUND)


def run_outbound(books: Books, config: CostingConfig) -> None:
    """Post the quantities of a month's sales, transfers and special movements."""
    run_stages(books, config, Stage.OUTBOUND)


def run_valuation(books: Books, config: CostingConfig) -> None:
    """Price a month's stored postings and derive closing stock, markup and impairment."""
    run_stages(books, config, Stage.VALUATION)


def run_month(books: Books, config: CostingConfig) -> None:
    """Run all costing stages for a month. Inbound and outbound run in parallel."""
    run_stages(books, config, *Stage)


def _get_pending_stages(books: Books, period: date) -> set[Stage]:
    unfinished = set(Stage) - books.finished_stages(period)
    return unfinished | {Stage.VALUATION} if unfinished else unfinished


def run_months_in_order(books: Books, config: CostingConfig, end_period: date) -> None:
    """Cost the months from `config.period` to `end_period`, each from the prior month's closing state.

    Completed stages are skipped, so repeating the call resumes an interrupted run. A stage is rerun
    if it depends on a month that has since been recosted, or if its month is open and its lines,
    rates, fees, links, stock or master data have changed.
    """
    config, months = _validate_and_resolve_config(books, config, Stage), period_range(
        config.period, end_period
    )
    if pending_months := list(
        dropwhile(lambda month: not _get_pending_stages(books, month), months)
    ):
        books.require_open(pending_months, config.even_if_closed)
        books.require_changeable(pending_months[0], config.even_if_closed)
    books.catch_up(months)
    for period in months:
        month_config = replace(config, period=period)
        settle_source_changes(books, month_config)
        stages = _get_pending_stages(books, period)
        if stages != set(Stage) and period not in books.closed_months():
            stages |= get_stale_stages(find_changed_dependencies(books, month_config))
        if stages:
            _run_costing_stages(books, month_config, stages | {Stage.VALUATION})


def resume_month(books: Books, config: CostingConfig) -> None:
    """Resume an interrupted month, skipping completed stages and overwriting any partial output."""
    run_months_in_order(books, config, config.period)


def rerun_month(books: Books, config: CostingConfig) -> None:
    """Reset a costed month, which also corrects its documents' periods, and cost it again."""
    config = _validate_and_resolve_config(books, config, Stage)
    reset_stages(books, config.period, *Stage, even_if_closed=config.even_if_closed)
    _run_costing_stages(books, config, set(Stage))


def restate_exchange_rate(
    books: Books, config: CostingConfig, currency: str, rate: Decimal
) -> DataFrame:
    """Correct a month's exchange rate, then recost that month and all later costed months.

    Returns the pools whose closing cost or value changed. Outbound postings have no amounts, so
    they are reused. If the job is interrupted, resume it with `run_months_in_order`.
    """
    config = with_local_currency(config, books.inputs)
    pools_before = books.load(outputs.POOL_INVENTORY)
    months = [month for month in books.started_months() if month >= config.period]
    books.require_open([config.period, *months], config.even_if_closed)
    books.update_calendar(
        *months, **stage_flags([Stage.INBOUND, Stage.VALUATION], done=False)
    )
    record_exchange_rate(books, config, currency, rate)
    if months:
        run_months_in_order(books, replace(config, period=months[0]), months[-1])
    return changed_pools(pools_before, books.load(outputs.POOL_INVENTORY))
