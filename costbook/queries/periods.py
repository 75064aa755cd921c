"""Queries for opening, resetting and closing accounting periods."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costbook import jobs
from costbook.config import CostingConfig
from costbook.functions.columns import union_all
from costbook.functions.dates import period_range
from costbook.jobs import Books, Stage, outputs
from costbook.jobs.resets import RESET_KINDS
from costbook.operators import impairment
from costbook.operators.documents import normalize_lines
from costbook.operators.periods import get_period_calendar
from costbook.queries.defaults import (
    DEFAULT_CONFIG,
    DEFAULT_LAST_PERIOD,
    load_current_tables,
    open_books,
)


def open_periods(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    last: date = DEFAULT_LAST_PERIOD,
    books_dir: str | None = None,
) -> DataFrame:
    """Open periods in order, carrying rates and impairment rules forward; return all settings."""
    books = open_books(spark, data_dir, books_dir)
    for period in period_range(config.period, last):
        jobs.open_month(books, replace(config, period=period))
    return books.store.read(outputs.SETTINGS).drop("origin", "closed_here")


def carry_impairment_rules(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Return the impairment rules in effect at the start of the month."""
    rules = load_current_tables(spark, data_dir, books_dir)["impairment_rules"]
    return impairment.carry_forward_impairment_rules(rules, config.period)


def _reset_stage_lines(books: Books, config: CostingConfig, stage: Stage) -> DataFrame:
    jobs.reset_stages(books, config.period, stage, even_if_closed=config.even_if_closed)
    tables = books.tables()
    return union_all(
        normalize_lines(
            table, tables[table.name].filter(table.is_of(kinds)), "allocated_flg"
        )
        for table, kinds in RESET_KINDS[stage].items()
    )


def reset_inbound(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Roll back a month's inbound stage; return all receipts and receipt adjustments afterwards."""
    return _reset_stage_lines(
        open_books(spark, data_dir, books_dir), config, Stage.INBOUND
    )


def reset_outbound(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Roll back a month's outbound stage; return all sales, movements and inventory adjustments."""
    return _reset_stage_lines(
        open_books(spark, data_dir, books_dir), config, Stage.OUTBOUND
    )


def reset_valuation(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Mark a month's valuation stage as incomplete; return the period calendar."""
    books = open_books(spark, data_dir, books_dir)
    jobs.reset_stages(
        books, config.period, Stage.VALUATION, even_if_closed=config.even_if_closed
    )
    return get_period_calendar(books.store.read(outputs.SETTINGS))


def close_period_check(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Close a month unless it has unposted lines; return the unposted lines for all periods."""
    _, check_result = jobs.close_period(open_books(spark, data_dir, books_dir), config)
    return check_result
