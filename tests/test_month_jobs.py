"""Test month-end job outputs, idempotency and failure recovery on the worked example."""

import shutil
from collections import ChainMap
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from costbook import jobs
from costbook.errors import ClosedPeriodError, InputError, StageOrderError
from costbook.jobs import Books, Stage, outputs, steps
from costbook.operators.documents import DOCUMENT_TABLES, MOVEMENTS, RECEIPTS, SALES
from costbook.operators.periods import get_period_calendar
from costbook.operators.screening import get_valid_lines
from costbook.queries import inbound, periods, reports, valuation
from costbook.sources.inputs import read_tables
from costbook.sources.schemas import INPUT_COLUMNS
from costbook.sources.store import TableStore
from tests.support import (
    CONFIG,
    DEC,
    JAN,
    NOV,
    OCT,
    SEP,
    FailingStore,
    read_file_contents,
    values,
    write_tables,
)
from tests.worked_month import make_receipt, make_sale, make_worked_example_rows

MONTH_OUTPUTS = [
    *(outputs.SETTINGS, outputs.RULES, outputs.INVOICES, outputs.LINKS, outputs.LOTS),
    *(
        outputs.LOT_RECEIPTS,
        outputs.LEDGER,
        outputs.STORE_INVENTORY,
        outputs.POOL_INVENTORY,
    ),
    *(outputs.MARKUP, outputs.IMPAIRMENT, *outputs.POSTED.values()),
]
POOL_COLUMNS = ("store_type", "item_color", "unit_cost", "qty", "amount")


def read_stored_tables(books):
    stored = {table.name: values(books.store.read(table)) for table in MONTH_OUTPUTS}
    for table in DOCUMENT_TABLES:
        stored[table.name] = values(
            books.daybook(table).lines(), *INPUT_COLUMNS[table.name]
        )
    return stored


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory with the worked example's inputs in `data` and outputs in `books`."""
    folder = tmp_path_factory.mktemp("worked")
    data_dir = write_tables(folder / "data", make_worked_example_rows())
    files_before = read_file_contents(data_dir)
    books = Books.at(spark, data_dir, folder / "books")
    jobs.run_month(books, replace(CONFIG, local_currency=None))
    assert read_file_contents(data_dir) == files_before
    return folder


@pytest.fixture(scope="module")
def books(spark, folder):
    return Books.at(spark, folder / "data", folder / "books")


@pytest.fixture
def copy_of_books(spark, folder, tmp_path):
    """Return a factory that opens a copy of the costed books, optionally with other inputs."""
    shutil.copytree(folder / "books", tmp_path / "books")

    def open_books(rows=None):
        data_dir = write_tables(tmp_path / "data", rows) if rows else folder / "data"
        return Books.at(spark, data_dir, tmp_path / "books")

    return open_books


def test_half_received_lot_is_allocated_half_its_charges(books):
    total_columns = ("ttl_qty", "ttl_amt", "ttl_tariff_amt", "ttl_freight_amt")
    assert values(books.load(outputs.LOTS), *total_columns) == [(100, 2000, 400, 200)]
    assert values(books.load(outputs.LOT_RECEIPTS), *total_columns) == [
        (50, 1000, 200, 100)
    ]


def test_receipts_are_posted_at_landed_cost(books):
    ledger_df = books.load(outputs.LEDGER)
    amount_columns = (
        "amount_dc",
        "tariff_amt",
        "freight_amt",
        "other_cost_amt",
        "amount_lc",
    )
    assert ledger_df.count() == 16
    assert values(ledger_df.filter("source = 'receipt'"), *amount_columns) == [
        (300, 60, 60, 30, 2250),
        (700, 140, 40, 20, 5100),
    ]
    residual_df = ledger_df.filter("source = 'fx_residual'")
    assert values(residual_df, "store_code", "item_color", "amount_lc") == [
        ("W001", "B200RD", -350)
    ]


def test_closing_stock_per_pool(books):
    assert values(books.load(outputs.POOL_INVENTORY), *POOL_COLUMNS) == [
        ("DefectiveStore", "A100BK", 0, 2, 140),
        ("Retail", "A100BK", 70, 43, 3020),
        ("Retail", "B200RD", 237.5, 15, 3562.5),
        ("Retail", "C400BL", 50, 3, 150),
        ("Retail", "G300WH", 5, 12, 60),
    ]


def test_closing_stock_per_store_excludes_adjustment_amounts(books):
    assert values(
        books.load(outputs.STORE_INVENTORY), "store_code", *POOL_COLUMNS[1:]
    ) == [
        ("D003", "A100BK", 70, 2, 140),
        ("S002", "A100BK", 70, 6, 420),
        ("W001", "A100BK", 70, 37, 2660),
        ("W001", "B200RD", 237.5, 15, 3562.5),
        ("W001", "C400BL", 50, 3, 150),
        ("W001", "G300WH", 5, 12, 60),
    ]


def test_markup_and_impairment(books):
    markup = values(
        books.load(outputs.MARKUP), "markup_type", "markup_qty", "markup_amount"
    )
    assert markup == [("Sales", 4, 28), ("StockMovement", 6, 84)]
    assert values(books.load(outputs.IMPAIRMENT).drop("ap_date")) == [
        ("DefectiveStore", "LUX", "16FW", 2, 600, 140, 140),
        ("Retail", "GWP", "19SS", 12, 240, 60, 60),
        ("Retail", "LUX", "16FW", 43, 12900, 3020, Decimal("2768.33434")),
        ("Retail", "LUX", "19SS", 15, 7500, 3562.5, 0),
        ("Retail", "LUX", "BASIC", 3, 300, 150, 0),
    ]


def test_run_sets_document_and_calendar_flags(books):
    valid_dfs = [get_valid_lines(table, books.tables()) for table in DOCUMENT_TABLES]
    for lines_df in (*valid_dfs, *map(books.load, outputs.POSTED.values())):
        assert set(values(lines_df, "allocated_flg")) == {(1,)}
    assert (
        values(books.load(outputs.POSTED[RECEIPTS]), "lot_no", "currency")
        == [("L1", "USD")] * 2
    )
    transfers_df = books.load(outputs.POSTED[MOVEMENTS]).filter("kind = 'transfer'")
    assert values(transfers_df, "move_type") == [("SENT TRANSFER",)] * 2
    for table in (outputs.INVOICES, outputs.LINKS):
        allocated_df = books.load(table).filter("allocated_flg = 1")
        assert set(values(allocated_df, "kind", "lot_no")) == {("po", "L1")}
    assert values(get_period_calendar(books.settings())) == [
        (OCT, 1, None, None, None),
        (NOV, 0, 1, 1, 1),
    ]


def test_audit_timestamps_use_run_time_except_for_opening_stock(books):
    ledger_df = books.store.read(outputs.LEDGER).selectExpr(
        "source = 'opening'", "create_time"
    )
    assert set(values(ledger_df)) == {
        (False, CONFIG.run_time),
        (True, datetime(2019, 11, 1)),
    }
    for table in (outputs.LOTS, outputs.POOL_INVENTORY):
        timestamps = values(books.store.read(table), *outputs.AUDIT_COLUMNS)
        assert set(timestamps) == {(CONFIG.run_time, CONFIG.run_time)}


@pytest.mark.parametrize(
    ("failing", "finished"),
    [
        (outputs.LINKS, {Stage.OUTBOUND}),
        (outputs.IMPAIRMENT, {Stage.INBOUND, Stage.OUTBOUND}),
    ],
    ids=["inbound", "valuation"],
)
def test_resuming_failed_rerun_produces_same_tables(
    spark, books, copy_of_books, tmp_path, failing, finished
):
    rerun_books = copy_of_books()
    failing_books = Books(
        rerun_books.inputs, FailingStore(spark, tmp_path / "books", failing)
    )
    with pytest.raises(ConnectionError):
        jobs.run_month(failing_books, CONFIG)
    assert rerun_books.finished_stages(NOV) == finished

    outbound_revision = rerun_books.store.slices(outputs.POSTED[MOVEMENTS])
    jobs.resume_month(rerun_books, CONFIG)
    assert rerun_books.store.slices(outputs.POSTED[MOVEMENTS]) == outbound_revision
    assert read_stored_tables(rerun_books) == read_stored_tables(books)


def test_empty_month_overwrites_stored_outputs(copy_of_books):
    empty_books = copy_of_books(
        {"warehouse_master": make_worked_example_rows()["warehouse_master"]}
    )
    jobs.run_month(empty_books, CONFIG)
    assert [name for name, rows in read_stored_tables(empty_books).items() if rows] == [
        "period_settings"
    ]


def test_balances_and_restated_rates_propagate_to_later_months(copy_of_books):
    rows = make_worked_example_rows()
    rows["goods_receipts"].append(make_receipt("A100BK", 20, 10, ap_date=DEC))
    rows["import_invoices"].append(
        dict(kind="freight", doc_no="F2", customs_no="C1", amount=77)
    )
    rows["lot_links"].append(
        dict(kind="freight", ap_date=DEC, doc_no="F2", customs_no="C1", lot_no="L1")
    )
    books = copy_of_books(rows)
    with pytest.raises(StageOrderError):
        jobs.run_month(books, replace(CONFIG, period=JAN))

    jobs.run_months_in_order(books, CONFIG, DEC)
    opening_df = books.load(outputs.LEDGER, DEC, "Beginning")
    closing_df = books.load(outputs.STORE_INVENTORY, NOV)
    stock_columns = ("store_code", "item_color", "qty")
    assert values(opening_df, *stock_columns, "amount_lc") == values(
        closing_df, *stock_columns, "amount"
    )
    assert values(
        books.load(outputs.LOTS, DEC), "ttl_freight_amt", "ttl_stock_qty"
    ) == [(200, 50)]

    diff_df = jobs.restate_exchange_rate(books, CONFIG, "USD", Decimal(8))
    retail_df = diff_df.filter("store_type = 'Retail'")
    assert values(retail_df, "ap_date", "item_color", "amount_diff") == [
        (NOV, "A100BK", 264),
        (NOV, "B200RD", 525),
        (DEC, "A100BK", 264 + 200),
        (DEC, "B200RD", 525),
    ]

    jobs.run_valuation(books, CONFIG)
    assert books.finished_stages(DEC) == {Stage.INBOUND, Stage.OUTBOUND}


def test_inbound_reset_clears_stage_and_blocks_valuation(copy_of_books):
    books = copy_of_books()
    jobs.reset_stages(books, NOV, Stage.INBOUND)
    change_classes = set(values(books.load(outputs.LEDGER), "change_class"))
    assert change_classes == {("Beginning",), ("Decrease",)}
    assert set(values(books.load(outputs.LINKS), "allocated_flg")) == {(None,)}
    assert set(values(books.documents(RECEIPTS), "allocated_flg")) == {(None,)}
    assert Stage.INBOUND not in books.finished_stages(NOV)
    with pytest.raises(StageOrderError):
        jobs.run_valuation(books, CONFIG)


def test_line_arriving_after_costing_blocks_period_close(copy_of_books):
    rows = make_worked_example_rows()
    rows["store_sales"].append(make_sale("W001", "G300WH", 1))
    books = copy_of_books(rows)
    partitions_before = books.store.slices(outputs.SETTINGS)
    closed, check_df = jobs.close_period(books, CONFIG)
    assert not closed
    assert values(check_df, "ap_date", "open_sales", "open_receipts") == [
        (OCT, 0, 0),
        (NOV, 1, 0),
    ]
    assert books.store.slices(outputs.SETTINGS) == partitions_before


def test_line_arriving_after_period_close_rolls_into_next_month(copy_of_books):
    closed, _ = jobs.close_period(copy_of_books(), CONFIG)
    assert closed

    rows = make_worked_example_rows()
    rows["store_sales"].append(make_sale("W001", "G300WH", 1))
    books = copy_of_books(rows)
    jobs.open_month(books, replace(CONFIG, period=DEC))
    rolled_df = jobs.roll_late_documents(books).filter("doc_kind = 'sale'")
    assert values(rolled_df, "item_color", "ap_date", "new_ap_date") == [
        ("G300WH", NOV, DEC)
    ]
    assert jobs.roll_late_documents(books).isEmpty()


def test_late_duplicate_of_posted_line_stays_open_and_rolls_forward(copy_of_books):
    jobs.close_period(copy_of_books(), CONFIG)
    rows = make_worked_example_rows()
    rows["store_sales"].append(rows["store_sales"][0])
    rows["period_settings"].append(dict(kind="period", ap_date=DEC, closed=0))
    books = copy_of_books(rows)
    assert values(jobs.close_period(books, CONFIG)[1], "open_sales") == [
        (0,),
        (0,),
        (1,),
    ]
    jobs.roll_late_documents(books)
    lines = values(books.documents(SALES), "ap_date", "quantity", "allocated_flg")
    assert lines == [(NOV, 4, 1), (NOV, 5, 1), (DEC, 4, None)]


def test_unchanged_months_are_read_without_shuffle(books, capsys):
    sales_df = books.documents(SALES)
    assert values(sales_df, "allocated_flg") == [(1,), (1,)]
    sales_df.explain()
    assert "Exchange" not in capsys.readouterr().out.replace("BroadcastExchange", "")


def test_failed_ledger_write_blocks_period_close(spark, folder, tmp_path):
    inputs = read_tables(spark, folder / "data")
    with pytest.raises(ConnectionError):
        jobs.run_outbound(
            Books(inputs, FailingStore(spark, tmp_path, outputs.LEDGER)), CONFIG
        )
    closed, check_df = jobs.close_period(
        Books(inputs, TableStore(spark, tmp_path)), CONFIG
    )
    assert not closed
    assert values(check_df, "ap_date", "open_sales", "open_transfers") == [
        (OCT, 0, 0),
        (NOV, 2, 2),
    ]


def test_month_closed_by_updated_inputs_rejects_writes(spark, copy_of_books, tmp_path):
    rows = make_worked_example_rows()
    rows["period_settings"].append(dict(kind="period", ap_date=NOV, closed=1))
    books = copy_of_books(rows)
    assert values(get_period_calendar(books.settings()))[-1] == (NOV, 1, 1, 1, 1)
    files_before = read_file_contents(tmp_path / "books")
    for job in (jobs.run_outbound, jobs.rerun_month, *steps.INBOUND_STEPS.values()):
        with pytest.raises(ClosedPeriodError):
            job(books, CONFIG)
    for query in (
        periods.reset_outbound,
        inbound.run_inbound,
        valuation.close_store_inventory,
    ):
        with pytest.raises(ClosedPeriodError):
            query(spark, tmp_path / "data", CONFIG, tmp_path / "books")
    with pytest.raises(ClosedPeriodError, match=str(NOV)):
        jobs.restate_exchange_rate(
            books, replace(CONFIG, period=SEP), "USD", Decimal(8)
        )
    assert read_file_contents(tmp_path / "books") == files_before

    jobs.reset_stages(books, NOV, Stage.VALUATION, even_if_closed=True)
    with pytest.raises(ClosedPeriodError):
        jobs.resume_month(books, CONFIG)


def test_month_preceding_closed_month_is_rejected_before_any_write(
    copy_of_books, tmp_path
):
    books = copy_of_books()
    december_config = replace(CONFIG, period=DEC)
    jobs.run_month(books, december_config)
    assert jobs.close_period(books, december_config)[0]
    files_before = read_file_contents(tmp_path / "books")
    for job in (
        jobs.run_outbound,
        jobs.run_valuation,
        jobs.rerun_month,
        steps.link_invoices,
    ):
        with pytest.raises(ClosedPeriodError, match=str(DEC)):
            job(books, CONFIG)
    with pytest.raises(ClosedPeriodError, match=str(DEC)):
        jobs.reset_stages(books, NOV, Stage.VALUATION)
    assert read_file_contents(tmp_path / "books") == files_before
    assert books.finished_stages(DEC) == set(Stage)


def test_individual_steps_match_full_run(spark, folder, books, tmp_path):
    stepwise_books = Books.at(spark, folder / "data", tmp_path)
    with pytest.raises(StageOrderError):
        steps.post_inbound(stepwise_books, CONFIG)
    for step in steps.INBOUND_STEPS.values():
        step(stepwise_books, CONFIG)
    jobs.run_stages(stepwise_books, CONFIG, Stage.OUTBOUND, Stage.VALUATION)
    assert read_stored_tables(stepwise_books) == read_stored_tables(books)


def test_steps_are_idempotent_on_costed_books(
    spark, folder, books, copy_of_books, tmp_path
):
    rerun_books = copy_of_books()
    for step in (
        inbound.mark_purchase_documents,
        inbound.lot_progress,
        inbound.allocate_lot_charges,
        inbound.register_lots,
        inbound.link_invoices_to_lots,
        valuation.update_impairment_rules,
        valuation.impairment_summary,
        valuation.store_markup,
        valuation.close_store_inventory,
    ):
        step(spark, folder / "data", CONFIG, tmp_path / "books")
    assert read_stored_tables(rerun_books) == read_stored_tables(books)
    assert rerun_books.finished_stages(NOV) == set(Stage)


def test_later_month_includes_new_invoices_and_stores_only_changes(
    spark, copy_of_books, tmp_path
):
    rows = make_worked_example_rows()
    rows["goods_receipts"].append(
        make_receipt("B200RD", 5, 50, ap_date=DEC, asn_invoice_no="ASN2")
    )
    rows["import_invoices"].append(dict(kind="po", doc_no="ASN2", qty=5, unit_price=50))
    rows["lot_links"].append(dict(kind="po", ap_date=DEC, doc_no="ASN2", lot_no="L2"))
    books = copy_of_books(rows)
    december_config = replace(CONFIG, period=DEC)
    query_args = (spark, tmp_path / "data", december_config, tmp_path / "books")
    preview = values(valuation.weighted_average_cost(*query_args), *POOL_COLUMNS[:3])
    assert ("Retail", "B200RD", (3562.5 + 5 * 50 * 7) / 20) in preview

    jobs.run_month(books, december_config)
    assert values(books.load(outputs.POOL_INVENTORY, DEC), *POOL_COLUMNS[:3]) == preview
    for table in outputs.CHANGELOG_TABLES:
        assert values(books.store.read(table, DEC), "lot_no") == [("L2",)]
        assert {("L1",), ("L2",)} <= set(values(books.load(table, DEC), "lot_no"))
    opening_amounts = values(
        reports.impairment_roll_forward(*query_args), "opening_amt"
    )
    assert opening_amounts == values(
        books.load(outputs.IMPAIRMENT, NOV), "ttl_impair_amt"
    )


def test_settlement_entered_after_costing_allocates_only_remaining_charge(
    copy_of_books,
):
    rows = make_worked_example_rows()
    rows["goods_receipts"].append(make_receipt("A100BK", 1, 10, ap_date=DEC))
    rows["import_lots"] = [dict(lot_no="L1", ap_date=NOV, allocated_all_tariff_flg=DEC)]
    books = copy_of_books(rows)
    steps.register_lots(books, CONFIG)
    steps.allocate_lot_charges(books, replace(CONFIG, period=DEC))
    allocated_df = books.load(outputs.LOT_RECEIPTS, DEC)
    assert values(allocated_df, "ttl_tariff_amt", "ttl_freight_amt") == [(200, 2)]


def test_reset_invalidates_costed_month_when_its_line_is_reassigned(copy_of_books):
    rows = make_worked_example_rows()
    rows["store_sales"].append(make_sale("W001", "G300WH", 1, ap_date=DEC))
    books = copy_of_books(rows)
    december_config = replace(CONFIG, period=DEC)
    jobs.run_outbound(books, december_config)
    jobs.reset_stages(books, NOV, Stage.OUTBOUND)
    assert books.finished_stages(DEC) == set()
    assert not jobs.close_period(books, december_config)[0]


def test_new_rates_and_rules_override_carried_forward_and_seeded_values(copy_of_books):
    rows = make_worked_example_rows()
    rows["period_settings"].append(dict(kind="markup", ap_date=NOV, rate=0.2))
    rule = dict(
        ap_date=NOV, store_type="Retail", brand="LUX", fn_season="BASIC", impair_type=1
    )
    books = copy_of_books(rows | {"impairment_rules": [rule]})
    jobs.open_month(books, CONFIG)
    rates = values(books.settings().filter("kind = 'markup'"), "ap_date", "rate")
    assert rates == [(OCT, Decimal("0.1")), (NOV, Decimal("0.2"))]
    assert values(books.rules().filter("fn_season = 'BASIC'"), "impair_type") == [(1,)]
    assert books.rules().count() == 5
    assert books.finished_stages(NOV) == set(Stage)


def test_input_flags_do_not_mark_stages_finished(spark, tmp_path):
    flags = {stage.value: 1 for stage in Stage}
    rows = {"period_settings": [dict(kind="period", ap_date=NOV, closed=0, **flags)]}
    books = Books.at(spark, write_tables(tmp_path / "data", rows), tmp_path / "books")
    jobs.open_month(books, CONFIG)
    assert books.finished_stages(NOV) == set()


@pytest.mark.parametrize(
    ("name", "spoil", "message"),
    [
        (
            "store_sales",
            lambda df: df.drop("remark"),
            "remark should be string but is missing",
        ),
        (
            "lot_links",
            lambda df: df.withColumn("lot_no", df.allocated_flg),
            "but is int",
        ),
        ("item_master", lambda df: df.union(df), "item_master.*A100BK"),
        ("period_settings", lambda df: df.filter("kind != 'option'"), "LocalCurrency"),
    ],
    ids=["missing column", "wrong type", "repeated key", "no currency"],
)
def test_invalid_inputs_fail_before_any_write(
    spark, folder, tmp_path, name, spoil, message
):
    inputs = read_tables(spark, folder / "data")
    books = Books(
        ChainMap({name: spoil(inputs[name])}, inputs), TableStore(spark, tmp_path)
    )
    with pytest.raises(InputError, match=message):
        jobs.run_month(books, replace(CONFIG, local_currency=None))
    assert not list(tmp_path.iterdir())
