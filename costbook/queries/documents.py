"""Queries for loading, cleansing and auditing document lines."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook import jobs
from costbook.config import CostingConfig
from costbook.functions.columns import union_all
from costbook.functions.dates import period_range
from costbook.jobs import Books, outputs
from costbook.jobs.daybook import CORRECTIONS
from costbook.jobs.deliveries import delivered_lines, split_deliveries, taken_deliveries
from costbook.jobs.periods import open_settings
from costbook.operators.documents import (
    DELIVERED,
    DOCUMENT_TABLES,
    DocumentTable,
    normalize_lines,
)
from costbook.operators.periods import with_local_currency
from costbook.queries.defaults import (
    DEFAULT_CONFIG,
    DEFAULT_LAST_PERIOD,
    load_current_tables,
    open_books,
)
from costbook.reports import documents


def load_documents(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Store all documents by period, quarantining lines without one; return control totals."""
    return jobs.load_documents(open_books(spark, data_dir, books_dir))


def master_data_gaps(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Report stores and SKUs on documents that lack a master record or a costing attribute."""
    return jobs.report_master_data_gaps(open_books(spark, data_dir, books_dir))


def screen_documents(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Exclude lines for non-stock items and foreign warehouses; return them with the reason."""
    return jobs.screen_documents(open_books(spark, data_dir, books_dir))


def roll_late_documents(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Book unposted lines to the first open period on or after their date; return rebooked lines."""
    return jobs.roll_late_documents(open_books(spark, data_dir, books_dir))


def _ingest_deliveries(books: Books) -> None:
    for delivery in split_deliveries(books.inputs[DELIVERED.name]):
        jobs.take_delivery(books, delivery)
        if len(taken_deliveries(books)) == 1:
            jobs.roll_late_documents(books, [DELIVERED])


def redeliver_documents(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Ingest all deliveries in order, rebooking late lines after the first; return the lines."""
    books = open_books(spark, data_dir, books_dir)
    _ingest_deliveries(books)
    return delivered_lines(books)


def _ingest_and_settle(books: Books, config: CostingConfig, last: date) -> DataFrame:
    config = with_local_currency(config, books.inputs)
    _ingest_deliveries(books)
    for period in period_range(config.period, last):
        open_settings(books, replace(config, period=period))
    return jobs.settle_refused_lines(books, config)


def settle_refused_lines(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    last: date = DEFAULT_LAST_PERIOD,
    books_dir: str | None = None,
) -> DataFrame:
    """Ingest all deliveries, open the periods, and book rejected corrections as adjustments."""
    books = open_books(spark, data_dir, books_dir)
    return _ingest_and_settle(books, config, last).drop("line", "run")


def settle_refused_sales(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    last: date = DEFAULT_LAST_PERIOD,
    books_dir: str | None = None,
) -> DataFrame:
    """Settle rejected corrections; return their impact on revenue and cost of sales."""
    books = open_books(spark, data_dir, books_dir)
    _ingest_and_settle(books, config, last)
    return books.settled(outputs.SETTLED_SALES).drop("line", "run")


def line_history(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Return each line's audit trail of load, rebook, post, reset, correction and archive events."""
    books = open_books(spark, data_dir, books_dir)
    if books.trial:
        jobs.roll_late_documents(books)
        jobs.run_month(books, config)
    events = jobs.line_history(books)
    # Line keys and versions are meaningless once the temporary trial books are deleted.
    return events.drop("line", "edition") if books.trial else events


def line_roll_forward(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Reconcile loaded lines to currently booked lines per table and period."""
    books = open_books(spark, data_dir, books_dir)
    if books.trial:
        jobs.roll_late_documents(books)
    return jobs.line_roll_forward(books)


def correct_document_lines(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Deduplicate lines and normalize codes in costed books; return all remaining lines."""
    books = open_books(spark, data_dir, books_dir)
    jobs.roll_late_documents(books)
    if config.period not in books.started_months():
        jobs.run_month(books, config)
    jobs.tidy_documents(books)

    def get_normalized_lines(table: DocumentTable) -> DataFrame:
        lines = books.daybook(table).lines()
        optional_columns = {"recipient_warehouse", "update_time"}.intersection(
            lines.columns
        )
        is_corrected = (F.col("origin") == CORRECTIONS).alias("corrected")
        return normalize_lines(
            table, lines, *optional_columns, "allocated_flg", is_corrected
        )

    return union_all(map(get_normalized_lines, DOCUMENT_TABLES)).select(
        "doc_kind",
        "ap_date",
        "doc_date",
        "warehouse_code",
        "recipient_warehouse",
        "item_color",
        "qty",
        "update_time",
        "allocated_flg",
        "corrected",
    )


def duplicate_documents(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Report lines that were delivered or entered more than once."""
    return documents.duplicate_documents(
        load_current_tables(spark, data_dir, books_dir)
    )


def cutoff_report(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Report documents booked outside the month of their document date, per store."""
    return documents.cutoff_report(load_current_tables(spark, data_dir, books_dir))
