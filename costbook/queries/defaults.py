"""Defaults for queries called without an accounting period or output directory."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from costbook.config import CostingConfig
from costbook.jobs.books import Books
from costbook.plans.month import CostedMonth, cost_month
from costbook.sources.inputs import Tables, read_tables
from costbook.sources.scratch import create_scratch_dir

DEFAULT_CONFIG = CostingConfig(period=date(2019, 11, 1), local_currency="CNY")
LAST_CLOSED_CONFIG = replace(DEFAULT_CONFIG, period=date(2019, 10, 1))

# End period for multi-month queries and target month for predictions.
DEFAULT_LAST_PERIOD = date(2020, 1, 1)


def open_books(spark: SparkSession, data_dir: str, books_dir: str | None) -> Books:
    """Open the books in `books_dir`, or create empty trial books scoped to the Spark application."""
    return Books.at(
        spark, data_dir, books_dir or create_scratch_dir(spark), trial=books_dir is None
    )


def load_current_tables(
    spark: SparkSession, data_dir: str, books_dir: str | None
) -> Tables:
    """Load the current tables from `books_dir`, or the raw inputs if it is None."""
    if books_dir is None:
        return read_tables(spark, data_dir)
    return Books.at(spark, data_dir, books_dir).tables()


def load_opening_tables(
    spark: SparkSession, data_dir: str, config: CostingConfig, books_dir: str | None
) -> Tables:
    """Load the month's opening state from `books_dir`, or the raw inputs if it is None."""
    if books_dir is None:
        return read_tables(spark, data_dir)
    return Books.at(spark, data_dir, books_dir).opening_state(config.period)


def costed_month(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig,
    books_dir: str | None,
    *extra_columns: str,
    decreases: str = "true",
) -> CostedMonth:
    """Load the costed month from `books_dir` if given, otherwise compute it with `cost_month`."""
    if books_dir is None:
        return cost_month(
            read_tables(spark, data_dir), config, *extra_columns, decreases=decreases
        )
    return Books.at(spark, data_dir, books_dir).costed_month(config)
