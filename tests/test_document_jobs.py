"""Test that loading, screening and rebooking neither lose nor corrupt document lines."""

from datetime import datetime

import pytest

from costbook import jobs
from costbook.jobs import Books, Stage, outputs
from costbook.operators.documents import DOCUMENT_TABLES, SALES
from costbook.operators.screening import get_valid_lines
from costbook.sources.store import TableStore
from tests.support import CONFIG, DEC, NOV, OCT, SEP, tables, values
from tests.worked_month import make_sale, make_worked_example_rows


def test_load_is_idempotent_and_stores_lines_unchanged(spark, messy_dir, tmp_path):
    books = Books.at(spark, messy_dir, tmp_path)
    jobs.load_documents(books)
    jobs.load_documents(books)
    for table in DOCUMENT_TABLES:
        source_df = books.inputs[table.name]
        stored_df = books.store.read(outputs.DAYBOOKS[table].lines)
        assert values(stored_df, *source_df.columns) == values(source_df)
        quarantine_df = stored_df.filter("area = 'quarantine'")
        assert quarantine_df.count() == source_df.filter("ap_date IS NULL").count() > 0


def test_reloading_one_period_leaves_others_unchanged(spark, tmp_path):
    def make_books_with_quantity(quantity):
        lines = [
            make_sale("S001", "A1BK", quantity, ap_date=period) for period in (OCT, NOV)
        ]
        return Books(tables(spark, store_sales=lines), TableStore(spark, tmp_path))

    jobs.load_documents(make_books_with_quantity(1))
    assert values(
        jobs.load_documents(make_books_with_quantity(2), NOV), "ap_date", "qty"
    ) == [(OCT, 1), (NOV, 2)]


def test_screening_stores_all_lines_and_agrees_with_costing_filter(
    spark, messy_dir, tmp_path
):
    books = Books.at(spark, messy_dir, tmp_path)
    jobs.screen_documents(books)
    for table, screened_table in outputs.SCREENED.items():
        valid_df = books.store.read(screened_table, "kept").drop("reason", "verdict")
        assert values(valid_df) == values(get_valid_lines(table, books.inputs))
        assert (
            books.store.read(screened_table).count() == books.inputs[table.name].count()
        )


@pytest.mark.parametrize(
    ("november", "december", "booked_to"),
    [(0, 0, NOV), (1, 0, DEC), (None, 2, DEC), (1, 1, None)],
)
def test_reset_rebooks_lines_to_first_open_period(
    spark, tmp_path, november, december, booked_to
):
    inputs = tables(
        spark,
        period_settings=[
            dict(kind="period", ap_date=period, closed=closed)
            for period, closed in [(OCT, 0), (NOV, november), (DEC, december)]
        ],
        store_sales=[
            make_sale("S001", "A1BK", 1, ap_date=OCT, allocated_flg=1),
            make_sale("S001", "A1BK", 2, allocated_flg=1, sales_date=None),
            make_sale(
                "S001",
                "A1BK",
                3,
                ap_date=SEP,
                allocated_flg=1,
                sales_date=datetime(2019, 12, 1),
            ),
        ],
    )
    books = Books(inputs, TableStore(spark, tmp_path))
    books.catch_up(tables=[SALES])
    slices_before = books.store.slices(outputs.DAYBOOKS[SALES].lines)
    jobs.reset_stages(books, NOV, Stage.OUTBOUND, even_if_closed=november == 1)
    lines = values(books.documents(SALES), "quantity", "ap_date", "allocated_flg")
    assert lines == [(1, booked_to, 1), (2, NOV, None), (3, SEP, 1)]
    assert books.store.slices(outputs.DAYBOOKS[SALES].lines) == slices_before


def _make_books(spark, books_dir, *sales):
    calendar = [
        dict(kind="period", ap_date=month, closed=int(month == OCT))
        for month in (OCT, NOV)
    ]
    inputs = make_worked_example_rows() | dict(
        period_settings=calendar, store_sales=list(sales)
    )
    return Books(tables(spark, **inputs), TableStore(spark, books_dir))


@pytest.mark.parametrize(
    "rebook",
    [
        jobs.roll_late_documents,
        lambda books: jobs.reset_stages(books, NOV, Stage.OUTBOUND),
    ],
    ids=["roll", "reset"],
)
def test_late_arriving_lines_are_costed_once_and_rebookings_persist(
    spark, tmp_path, rebook
):
    late = make_sale("W001", "A100BK", 1, ap_date=OCT)
    on_time = make_sale("W001", "A100BK", 10)
    rebook(_make_books(spark, tmp_path, late, on_time))

    source_lines = [
        late,
        on_time,
        on_time,
        late,
        make_sale("W001", "A100BK", 100, ap_date=DEC),
    ]
    expected = [(OCT, 1), (NOV, 1), (NOV, 10), (NOV, 10), (DEC, 100)]
    books = _make_books(spark, tmp_path, *source_lines)
    assert values(books.documents(SALES), "ap_date", "quantity") == expected
    jobs.load_documents(books)
    assert values(books.documents(SALES), "ap_date", "quantity") == expected

    books = _make_books(
        spark, tmp_path, *source_lines, make_sale("W001", "A100BK", 1000)
    )
    jobs.run_outbound(books, CONFIG)
    assert values(books.load(outputs.LEDGER).filter("source = 'sale'"), "qty") == [
        (-1021,)
    ]


def test_correction_replaces_stored_line_and_archived_period_is_retained(
    spark, tmp_path
):
    jobs.load_documents(
        _make_books(
            spark,
            tmp_path,
            make_sale("W001", "A100BK", 1, ap_date=OCT),
            make_sale("W001", "A100BK", 2),
        )
    )
    books = _make_books(spark, tmp_path, make_sale("W001", "A100BK", 3))
    jobs.archive_periods(books, OCT)
    assert values(books.documents(SALES), "ap_date", "quantity") == [(OCT, 1), (NOV, 3)]
