"""Test that streaming results match batch results regardless of arrival order or restarts."""

import random
import re
import shutil
from datetime import datetime

import pytest

from costbook.queries import sql
from costbook.queries.catalog import get_all_queries
from costbook.sources.inputs import read_stream, read_tables
from costbook.streaming.invoices import InvoiceCompletionJob
from costbook.streaming.sales import DailyMarginJob
from costbook.streaming.upserts import UpsertTable
from tests.messy_data import generate_messy_rows
from tests.support import (
    CONFIG,
    assert_matches_sql,
    make_df,
    corrupt_files,
    values,
    write_tables,
)

STREAM_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if name.startswith("stream_")
}
STREAMED_TABLES = (
    "store_sales",
    "goods_receipts",
    "stock_movements",
    "stock_adjustments",
    "import_invoices",
)


def without_last_commit(folder, names):
    """Exclude batch 1's commit files from a copy to simulate a crash just before the commit."""
    return ["1", ".1.crc"] if folder.endswith("commits") else []


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_late_files_and_batch_replay_do_not_drop_or_duplicate_rows(
    spark, tmp_path, name
):
    rows = generate_messy_rows(seed=2)
    initial_rows = rows | {table: rows[table][::2] for table in STREAMED_TABLES}
    late_rows = {table: rows[table][1::2] for table in STREAMED_TABLES}

    data_dir = write_tables(tmp_path / "data", initial_rows)
    books_dir = tmp_path / "books"
    STREAM_QUERIES[name](spark, data_dir, books_dir=books_dir)
    write_tables(data_dir, late_rows, part="part-1")
    STREAM_QUERIES[name](spark, data_dir, books_dir=books_dir)

    crashed_dir = shutil.copytree(
        books_dir, tmp_path / "crashed", ignore=without_last_commit
    )
    result_df = STREAM_QUERIES[name](spark, data_dir, books_dir=crashed_dir)
    assert_matches_sql(result_df, sql.get_query_sql(name), data_dir)


def test_running_stream_processes_backlog_one_file_per_batch(spark, tmp_path):
    rows = generate_messy_rows(seed=3)
    for part in range(3):
        batch_rows = {"store_sales": rows["store_sales"][part::3]}
        data_dir = write_tables(
            tmp_path / "data", batch_rows if part else rows | batch_rows, part
        )
    sales_stream = read_stream(spark, data_dir, "store_sales", batch_bytes=1)
    job = DailyMarginJob(
        sales_stream, read_tables(spark, data_dir)["stock_balances"], CONFIG, tmp_path
    )
    query = job.start(interval="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.lastProgress.batchId >= 2
    assert_matches_sql(job.result(), sql.get_query_sql("stream_daily_margin"), data_dir)


def test_invoice_batch_reads_only_affected_buckets(
    spark, spark_settings, tmp_path, capsys
):
    spark_settings({"spark.sql.maxMetadataStringLength": "2000"})
    rows = generate_messy_rows(seed=3)
    invoice_receipts = [
        row for row in rows["goods_receipts"] if row["asn_invoice_no"] == "ASN1"
    ]
    for part, batch_rows in enumerate(
        [rows, *[{"goods_receipts": invoice_receipts}] * 2]
    ):
        data_dir = write_tables(tmp_path / "data", batch_rows, part)
        input_streams = (
            read_stream(spark, data_dir, name)
            for name in ("import_invoices", "goods_receipts")
        )
        job = InvoiceCompletionJob(*input_streams, tmp_path / "books", compact_every=2)
        query = job.start()
        query.awaitTermination()
    assert not query.lastProgress.stateOperators
    job.history_of(2).explain()
    assert re.search(
        r"PartitionFilters: \[[^\]]*\(bucket#\d+ = \d+\)", capsys.readouterr().out
    )
    assert_matches_sql(
        job.result(), sql.get_query_sql("stream_invoice_completion"), data_dir
    )


def test_new_invoices_and_in_order_receipts_do_not_read_activity_history(
    spark, tmp_path
):
    rng = random.Random(0)
    for part in range(3):
        invoice_nos = [f"ASN{n}" for n in range(1000 * (part + 1))]
        doc_dates = [
            None,
            datetime(2019, 11, 2 * part + 1),
            datetime(2019, 11, 2 * part + 2),
        ]
        batch_rows = {
            "import_invoices": [
                dict(kind="po", doc_no=invoice_no, qty=5)
                for invoice_no in invoice_nos[-1000:]
            ],
            "goods_receipts": [
                dict(
                    asn_invoice_no=invoice_no,
                    doc_date=rng.choice(doc_dates),
                    qty=rng.randint(-3, 6),
                )
                for invoice_no in rng.choices(invoice_nos, k=3000)
            ],
        }
        data_dir = write_tables(tmp_path / "data", batch_rows, part)
        corrupt_files((tmp_path / "books").glob("**/activity/**/*.parquet"))
        result_df = STREAM_QUERIES["stream_invoice_completion"](
            spark, data_dir, books_dir=tmp_path / "books"
        )
    assert list((tmp_path / "books").glob("**/activity/**/*.parquet"))
    assert_matches_sql(
        result_df, sql.get_query_sql("stream_invoice_completion"), data_dir
    )


def test_upserts_are_preserved_across_compaction_and_batch_replay(spark, tmp_path):
    schema = {"sku": "string", "qty": "bigint"}
    table = UpsertTable(spark, tmp_path, "stock", schema, ["sku"], compact_every=2)
    batches = [(0, "a"), (1, None), (2, "b"), (2, "b"), (3, None), (4, "a"), (4, "a")]
    for batch_id, sku in batches:
        table.upsert(make_df(spark, schema, [dict(sku=sku, qty=batch_id)]), batch_id)
    assert values(table.read()) == [(None, 3), ("a", 4), ("b", 2)]
    assert values(table.read(before=4)) == [(None, 3), ("a", 0), ("b", 2)]
