"""Entry points for the streaming jobs, which by default process all available files and stop.

When rerun with the same `books_dir`, each job resumes from its checkpoint. With a trigger
`interval` such as "1 minute", it polls for new files until stopped.
"""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from costbook.config import CostingConfig
from costbook.operators.documents import DOCUMENT_TABLES
from costbook.operators.periods import with_local_currency
from costbook.queries.defaults import (
    DEFAULT_CONFIG,
    load_current_tables,
    load_opening_tables,
)
from costbook.sources.inputs import read_stream, read_tables
from costbook.sources.scratch import create_scratch_dir
from costbook.streaming.invoices import InvoiceCompletionJob
from costbook.streaming.sales import DailyMarginJob, LateSalesRouter, SalesPostingsJob
from costbook.streaming.stock import StockOnHandJob
from costbook.streaming.upserts import StreamJob


def _location(spark: SparkSession, books_dir: str | None, name: str) -> str:
    return f"{books_dir or create_scratch_dir(spark)}/streams/{name}"


def _run_stream_job(job: StreamJob, interval: str | None) -> DataFrame:
    job.start(interval).awaitTermination()
    return job.result()


def stream_sales_postings(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the persisted monthly sales postings from new sales lines."""
    config = with_local_currency(config, read_tables(spark, data_dir))
    sales = read_stream(spark, data_dir, "store_sales")
    job = SalesPostingsJob(sales, config, _location(spark, books_dir, "sales_postings"))
    return _run_stream_job(job, interval)


def stream_stock_on_hand(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the persisted stock on hand per store and SKU from all new documents."""
    streams = {
        table.name: read_stream(spark, data_dir, table.name)
        for table in DOCUMENT_TABLES
    }
    tables = ChainMap(streams, load_opening_tables(spark, data_dir, config, books_dir))
    job = StockOnHandJob(tables, config, _location(spark, books_dir, "stock_on_hand"))
    return _run_stream_job(job, interval)


def stream_route_late_sales(
    spark: SparkSession,
    data_dir: str,
    books_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Write new sales lines to the first open period or to quarantine, and return totals."""
    job = LateSalesRouter(
        read_stream(spark, data_dir, "store_sales"),
        load_current_tables(spark, data_dir, books_dir)["period_settings"],
        _location(spark, books_dir, "routed_sales"),
    )
    return _run_stream_job(job, interval)


def stream_daily_margin(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the persisted daily sales and provisional margin per store."""
    job = DailyMarginJob(
        read_stream(spark, data_dir, "store_sales"),
        load_opening_tables(spark, data_dir, config, books_dir)["stock_balances"],
        config,
        _location(spark, books_dir, "daily_margin"),
    )
    return _run_stream_job(job, interval)


def stream_invoice_completion(
    spark: SparkSession,
    data_dir: str,
    books_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the persisted delivery status of supplier invoices."""
    job = InvoiceCompletionJob(
        read_stream(spark, data_dir, "import_invoices"),
        read_stream(spark, data_dir, "goods_receipts"),
        _location(spark, books_dir, "invoice_completion"),
    )
    return _run_stream_job(job, interval)
