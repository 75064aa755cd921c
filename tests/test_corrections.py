"""Tests for lines and invoices that change after the worked example month has been costed."""

import shutil
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costbook import jobs
from costbook.errors import ClosedPeriodError, InputError
from costbook.jobs import Books, Stage, outputs
from costbook.operators import invoices, lots
from costbook.operators.documents import MOVEMENTS, RECEIPTS, SALES
from costbook.reports import margin
from costbook.sources.store import TableStore
from tests.support import (
    CONFIG,
    DEC,
    NOV,
    OCT,
    read_file_contents,
    make_df,
    tables,
    values,
    write_tables,
)
from tests.worked_month import make_receipt, make_sale, make_worked_example_rows

DECEMBER_CONFIG = replace(CONFIG, period=DEC)
SETTLED_COLUMNS = ("kind", "ap_date", "store_code", "item_color", "qty", "amount")


@pytest.fixture(scope="module")
def costed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("costed")
    data_dir = write_tables(base_dir / "data", make_worked_example_rows())
    jobs.run_month(Books.at(spark, data_dir, base_dir / "books"), CONFIG)
    return base_dir


@pytest.fixture
def books_over(spark, costed, tmp_path):
    """Return a factory that overwrites the source files and opens a copy of the costed books."""
    shutil.copytree(costed / "books", tmp_path / "books")
    return lambda rows: Books.at(
        spark, write_tables(costed / "data", rows), tmp_path / "books"
    )


def test_source_edits_in_closed_period_are_posted_as_adjustments(books_over):
    rows = make_worked_example_rows()
    assert jobs.close_period(books_over(rows), CONFIG)[0]
    rows["period_settings"].append(dict(kind="period", ap_date=DEC, closed=0))
    rows["goods_receipts"][0]["update_time"] = datetime(2019, 12, 5)
    rows["goods_receipts"][1]["qty"] = 22
    # One sale is both edited and moved to another row position, so it is loaded as a new line.
    rows["store_sales"] = [rows["store_sales"][1], make_sale("S002", "A100BK", 3)]
    books = books_over(rows)
    november_ledger = values(books.load(outputs.LEDGER, NOV))
    jobs.roll_late_documents(books)
    jobs.run_month(books, DECEMBER_CONFIG)

    # November closes with 45 units of A100BK worth 3,220; the retail stores hold 43 worth 3,080.
    postings_df = books.load(outputs.LEDGER, DEC).filter("source != 'opening'")
    assert values(
        postings_df, "source", "store_code", "item_color", "qty", "amount_lc"
    ) == [
        ("inventory_adjustment", "S002", "A100BK", 4, 4 * round(Decimal(3220) / 45, 6)),
        ("receipt_adjustment", "W001", "B200RD", 2, 2 * 35 * 7),
        ("sale", "S002", "A100BK", -3, -3 * round(Decimal(3080) / 43, 6)),
    ]
    assert values(books.load(outputs.LEDGER, NOV)) == november_ledger
    assert values(books.documents(RECEIPTS, NOV), "qty", "allocated_flg") == [
        (20, 1),
        (30, 1),
    ]
    assert jobs.settle_refused_lines(books).count() == 2
    assert books.finished_stages(DEC) == set(Stage)

    # Reversing the sale of 4 units for 1,000 reduces sales and does not count as a stock gain.
    month = books.costed_month(DECEMBER_CONFIG)
    margin_df = margin.gross_margin(month.earnings)
    assert values(
        margin_df, "brand", "units_sold", "net_sales", "retail_sales", "cost_of_sales"
    ) == [("LUX", -1, -1000, -1200, Decimal("-71.338503"))]
    shrinkage_df = margin.compute_shrinkage_by_store(month.earnings)
    assert set(values(shrinkage_df, "shrinkage_qty", "shrinkage_amt")) == {(0, 0)}
    costed_totals, earnings_totals = (
        values(df.groupBy("store_code", "item_color").sum("qty", "amount_lc"))
        for df in (month.costed, month.earnings)
    )
    assert earnings_totals == costed_totals
    assert values(books.costed_month(CONFIG).earnings) == november_ledger


def test_deleted_posted_line_blocks_close_and_invalidates_stages(books_over, tmp_path):
    rows = make_worked_example_rows()
    del rows["store_sales"][0]
    books = books_over(rows)
    files_before = read_file_contents(tmp_path / "books")
    closed, check_df = jobs.close_period(books, CONFIG)
    assert not closed and values(check_df, "can_close") == [(True,), (True,)]
    assert read_file_contents(tmp_path / "books") == files_before

    jobs.load_documents(books)
    assert books.finished_stages(NOV) == {Stage.INBOUND}
    findings_df = jobs.review_postings(books, CONFIG).drop("ap_date")
    assert values(findings_df) == [
        ("sale", "S002", "A100BK", "no_lines", -4, None, 1000, None)
    ]
    jobs.resume_month(books, CONFIG)
    assert jobs.review_postings(books, CONFIG).isEmpty()
    assert jobs.close_period(books, CONFIG)[0]


def test_review_detects_nulled_store_type_when_lines_are_unchanged(books_over):
    rows = make_worked_example_rows()
    rows["warehouse_master"][2]["store_type"] = None
    books = books_over(rows)
    assert not jobs.close_period(books, CONFIG)[0]
    assert books.finished_stages(NOV) == set(Stage)
    assert values(jobs.review_postings(books, CONFIG), "store_code") == [("D003",)]
    assert books.finished_stages(NOV) == {Stage.INBOUND}


def test_changed_costing_bases_block_close_and_are_reported(books_over):
    rows = make_worked_example_rows()
    rows["period_settings"][2]["rate"] = 8
    rows["period_settings"][3]["rate"] = 0.2
    rows["import_invoices"].append(dict(kind="other", ap_date=NOV, amount=25))
    rows["lot_links"][1]["lot_no"] = "L2"
    rows["import_lots"] = [
        dict(lot_no="L1", ap_date=NOV, allocated_all_freight_flg=NOV)
    ]
    rows["item_master"][0]["vendor_currency"] = "EUR"
    rows["item_master"][2]["fn_season"] = "18SS"
    rows["item_master"][3]["brand"] = "GWP"
    rows["warehouse_master"][2]["store_type"] = "Outlet"
    rows["stock_balances"][0]["store_code"] = "S002"
    stock_count_fields = dict(kind="count", count_time=datetime(2019, 12, 1))
    rows["stock_balances"].append(rows["stock_balances"][0] | stock_count_fields)
    rows["impairment_rules"] = [
        dict(ap_date=NOV, store_type="Retail", fn_season="19SS")
    ]
    books = books_over(rows)
    assert not jobs.close_period(books, CONFIG)[0]
    assert books.finished_stages(NOV) == set(Stage)

    findings_df = jobs.review_bases(books, CONFIG)
    assert values(findings_df, "basis", "stage", "key") == [
        ("counted_stock", "VALUATION", "all"),
        ("exchange_rate", "INBOUND", "USD"),
        ("fees", "INBOUND", "all"),
        ("impairment_rule", "VALUATION", '{"store_type":"Retail","fn_season":"19SS"}'),
        ("item", "INBOUND", "C400BL"),
        ("item", "OUTBOUND", "C400BL"),
        ("item", "VALUATION", "C400BL"),
        ("item", "VALUATION", "G300WH"),
        ("link", "INBOUND", 'tariff ["T1",""]'),
        ("lot_settlement", "INBOUND", "L1"),
        ("markup_rate", "VALUATION", "all"),
        ("opening_stock", "VALUATION", "all"),
        ("store", "OUTBOUND", "D003"),
        ("store", "VALUATION", "D003"),
        ("vendor_currency", "INBOUND", "A100"),
    ]
    assert values(
        findings_df.filter("stage = 'INBOUND'"), "costed_value", "current_value"
    ) == [
        (None, "freight"),
        ("50.000000", "75.000000"),
        ("7.000000", "8.000000"),
        ("L1", "L2"),
        ("USD", "EUR"),
        tuple(
            f'{{"vendor_account_number":"V2","brand":"{brand}"}}'
            for brand in ("LUX", "GWP")
        ),
    ]
    assert not books.finished_stages(NOV)


def test_other_period_data_and_unused_master_rows_do_not_block_close(books_over):
    rows = make_worked_example_rows()
    rows["period_settings"].append(
        rows["period_settings"][2] | dict(ap_date=DEC, rate=8)
    )
    rows["import_invoices"].append(dict(kind="other", ap_date=DEC, amount=25))
    rows["lot_links"].append(dict(kind="po", ap_date=DEC, doc_no="ASN2", lot_no="L2"))
    rows["warehouse_master"].append(dict(warehouse_code="S009", store_type="Outlet"))
    new_style = dict(style_color_code="N900BK", item_code="N900")
    rows["item_master"].append(rows["item_master"][0] | new_style)
    books = books_over(rows)
    assert jobs.review_bases(books, CONFIG).isEmpty()
    assert jobs.close_period(books, CONFIG)[0]


def test_resume_after_rate_correction_reruns_only_dependent_stages(books_over):
    rows = make_worked_example_rows()
    rows["period_settings"][2]["rate"] = 8
    books = books_over(rows)
    outbound_before = books.store.slices(outputs.POSTED[MOVEMENTS])
    jobs.resume_month(books, CONFIG)
    assert books.store.slices(outputs.POSTED[MOVEMENTS]) == outbound_before
    assert set(values(jobs.replay_month(books, CONFIG), "verdict")) == {("agrees",)}
    assert jobs.close_period(books, CONFIG)[0]


def test_edited_link_stays_allocated_and_new_links_are_unallocated(books_over):
    rows = make_worked_example_rows()
    link = rows["lot_links"][0]
    rows["lot_links"] += [link | dict(ap_date=DEC), link | dict(doc_no="ASN2")]
    link.update(ap_date=OCT, allocated_flg=0, customs_no="C1")
    links_df = books_over(rows).load(outputs.LINKS)
    assert values(links_df, "doc_no", "ap_date", "allocated_flg") == [
        ("ASN1", NOV, 1),
        ("ASN1", DEC, None),
        ("ASN2", NOV, None),
        ("F1", NOV, None),
        ("T1", NOV, None),
    ]


def test_corrections_persist_across_source_changes_and_appear_in_review(books_over):
    books = books_over(make_worked_example_rows())
    ledger_before = values(books.load(outputs.LEDGER))
    sales_df = books.documents(SALES)
    sales_edits_df = sales_df.filter("quantity = 4").selectExpr(
        "line_key", "'W001' AS store_code"
    )
    jobs.correct_lines(
        books, SALES, sales_edits_df, withdrawals=sales_df.filter("quantity = 5")
    )
    movement_edits_df = (
        books.documents(MOVEMENTS)
        .filter("qty = 3")
        .selectExpr("line_key", "2 * qty AS qty")
    )
    jobs.correct_lines(books, MOVEMENTS, movement_edits_df)
    assert values(
        books.daybook(SALES).change_log(), "change", "store_code", "quantity"
    ) == [
        ("edited", "S002", 4),
        ("withdrawn", "W001", 5),
    ]

    rows = make_worked_example_rows()
    rows["store_sales"].insert(0, make_sale("X999", "A100BK", 1))
    books = books_over(rows)
    jobs.roll_late_documents(books)
    lines = values(
        books.documents(SALES, NOV), "store_code", "quantity", "allocated_flg"
    )
    assert lines == [("W001", 4, 1), ("X999", 1, None)]
    assert values(books.load(outputs.LEDGER)) == ledger_before
    findings_df = jobs.review_postings(books, CONFIG)
    assert values(
        findings_df, "problem", "item_color", "posted_qty", "current_qty"
    ) == [
        ("differs", "G300WH", 2, 5),
        ("no_lines", "A100BK", -4, None),
        ("no_lines", "B200RD", -5, None),
        ("not_posted", "A100BK", None, -4),
    ]


def test_timestamp_edit_does_not_block_close_and_closed_lines_are_immutable(
    books_over, tmp_path
):
    books = books_over(make_worked_example_rows())
    keys_df = books.documents(RECEIPTS).select("line_key")
    jobs.correct_lines(
        books, RECEIPTS, keys_df.withColumn("update_time", F.localtimestamp())
    )
    assert jobs.close_period(books, CONFIG)[0]

    files_before = read_file_contents(tmp_path / "books")
    with pytest.raises(ClosedPeriodError):
        jobs.correct_lines(books, RECEIPTS, withdrawals=keys_df)
    with pytest.raises(InputError, match="cannot set"):
        jobs.correct_lines(
            books, RECEIPTS, keys_df.withColumn("allocated_flg", F.lit(0))
        )
    with pytest.raises(InputError, match="no key may have two"):
        jobs.correct_lines(
            books, RECEIPTS, keys_df.withColumn("lot_no", F.lit("L9")), keys_df
        )
    assert read_file_contents(tmp_path / "books") == files_before


def test_cleanup_is_idempotent_and_keeps_duplicates_created_by_normalization(
    spark, tmp_path
):
    settings = [
        dict(kind="period", ap_date=NOV, closed=0),
        *make_worked_example_rows()["period_settings"],
    ]
    codes = ["W001", "W001", " w001", " w001", "wé01\t"]
    sales = [
        make_sale(code, "A100BK", 1, ap_date=month)
        for code in codes
        for month in (OCT, NOV)
    ]
    inputs = tables(spark, period_settings=settings, store_sales=sales)
    books = Books(inputs, TableStore(spark, tmp_path))
    jobs.load_documents(books)
    for _ in range(2):
        jobs.tidy_documents(books)
        assert values(books.daybook(SALES).lines(), "ap_date", "store_code") == [
            *((OCT, code) for code in sorted(codes)),
            *((NOV, code) for code in ("W001", "W001", "Wé01\t")),
        ]


def _corrected_invoices():
    rows = make_worked_example_rows()
    rows["import_invoices"][0] |= dict(unit_price=11, ap_date=OCT)
    return rows


def _collect_supplier_rows(books):
    supplier_invoices_df = books.load(outputs.INVOICES).filter("kind = 'po'")
    return values(
        supplier_invoices_df, "unit_price", "lot_no", "ap_date", "allocated_flg"
    )


def test_source_invoice_correction_preserves_lot_period_and_allocated_flag(books_over):
    books = books_over(_corrected_invoices())
    assert _collect_supplier_rows(books) == [(11, "L1", NOV, 1), (35, "L1", NOV, 1)]


def test_invoice_corrections_affect_only_lots_registered_later(
    spark, books_over, tmp_path
):
    rows = make_worked_example_rows()
    rows["import_invoices"].append(dict(kind="po", doc_no="ASN2", qty=5, unit_price=50))
    rows["lot_links"].append(dict(kind="po", ap_date=DEC, doc_no="ASN2", lot_no="L2"))
    rows["goods_receipts"].append(
        make_receipt("B200RD", 5, 50, ap_date=DEC, asn_invoice_no="ASN2")
    )
    corrections = _corrected_invoices()["import_invoices"][:2]
    corrections.append(rows["import_invoices"][-1] | dict(qty=6))
    books = books_over(rows)
    jobs.correct_invoices(books, make_df(spark, "import_invoices", corrections))
    files_before = read_file_contents(tmp_path / "books")
    jobs.correct_invoices(books, make_df(spark, "import_invoices", corrections))
    assert read_file_contents(tmp_path / "books") == files_before

    jobs.run_inbound(books, DECEMBER_CONFIG)
    assert _collect_supplier_rows(books) == [
        (11, "L1", NOV, 1),
        (35, "L1", NOV, 1),
        (50, "L2", DEC, 1),
    ]
    assert values(books.load(outputs.LOTS), "lot_no", "ttl_amt") == [
        ("L1", 2000),
        ("L2", 300),
    ]
    assert books.load(outputs.INVOICES).count() == 7
    jobs.correct_invoices(
        books, make_df(spark, "import_invoices", corrections), complete=True
    )
    assert books.load(outputs.INVOICES).count() == 3

    rows["import_invoices"][0]["unit_price"] = 12
    assert _collect_supplier_rows(books_over(rows))[0] == (12, "L1", NOV, 1)


def test_lot_assignments_and_new_lot_candidates_are_limited_to_period_documents(spark):
    def make_po_document(number, **fields):
        return dict(kind="po", doc_no=f"ASN{number}", **fields)

    inputs = tables(
        spark,
        import_invoices=[
            *(make_po_document(n, lot_no="OLD") for n in range(50)),
            make_po_document(50, lot_no="KEYED"),
        ],
        lot_links=[make_po_document(n, ap_date=NOV, lot_no="NEW") for n in (7, 99)],
        import_lots=[dict(lot_no="OLD")],
    )
    invoices_df, links_df, lots_df = (
        inputs[table.name] for table in outputs.CHANGELOG_TABLES
    )
    assignments_df = invoices.filter_applicable_stamps(
        invoices_df, lots.get_linked_documents(links_df, NOV)
    )
    assert values(assignments_df, "doc_no", "lot_no") == [("ASN7", "NEW")]
    prior_assignments_df = assignments_df.limit(0).withColumn("as_of", F.lit(OCT))
    candidates_df = invoices.find_unregistered_lot_invoices(
        invoices_df, prior_assignments_df, links_df, lots_df, NOV
    )
    assert values(candidates_df, "doc_no") == [("ASN50",), ("ASN7",)]


def test_archived_month_replay_matches_stored_inventory_and_preserves_status(
    books_over,
):
    books = books_over(make_worked_example_rows())
    jobs.close_period(books, CONFIG)
    jobs.archive_periods(books, NOV)
    protected_tables = (outputs.SETTINGS, outputs.LEDGER, outputs.STORE_INVENTORY)
    partitions_before = list(map(books.store.slices, protected_tables))
    jobs.replay_month(books, CONFIG)
    totals_df = books.load(outputs.REPLAY_TOTALS).drop("ap_date")
    assert values(totals_df) == [("agrees", 6, 75, 75, 6992.5, 6992.5)]
    assert list(map(books.store.slices, protected_tables)) == partitions_before
