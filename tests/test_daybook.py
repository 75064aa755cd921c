"""Daybook lines retain their key, period and allocation flag across source changes and archival."""

import os
import random
from collections import Counter
from dataclasses import replace
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from costbook import jobs
from costbook.errors import CostingError, InputError, StageOrderError
from costbook.jobs import Books, Stage, outputs
from costbook.jobs.periods import open_settings
from costbook.operators.documents import SALES
from costbook.sources.schemas import INPUT_COLUMNS
from costbook.sources.store import TableStore
from tests.support import (
    CONFIG,
    DEC,
    NOV,
    OCT,
    SEP,
    FailingStore,
    make_arrow_table,
    read_file_contents,
    make_df,
    corrupt_files,
    values,
    write_tables,
)
from tests.worked_month import make_sale

SALES_DAYBOOK = outputs.DAYBOOKS[SALES]
LINE_COLUMNS = ("quantity", "ap_date", "allocated_flg")


def line(quantity, period=OCT, flag=None, sku="A100BK"):
    sales_date = datetime(2019, (period or OCT).month, 15)
    return make_sale(
        "W001", sku, quantity, ap_date=period, allocated_flg=flag, sales_date=sales_date
    )


class FakeSalesSource:
    """A Parquet-backed sales source with books in which October is closed."""

    def __init__(self, spark, base_dir):
        months = [(SEP, 1), (OCT, 1), (NOV, 0), (DEC, 0)]
        calendar = [
            dict(kind="period", ap_date=month, closed=closed)
            for month, closed in months
        ]
        self.spark = spark
        self.books_dir = base_dir / "books"
        self.data_dir = write_tables(
            base_dir / "a b+c%41", {"period_settings": calendar}
        )
        self.sales_dir = base_dir / "a b+c%41" / "store_sales.parquet"
        self._clock = count(10**9)

    @property
    def books(self):
        return Books.at(self.spark, self.data_dir, self.books_dir)

    def write(self, name, *lines):
        path = self.sales_dir / f"till-{name}.parquet"
        pq.write_table(make_arrow_table(INPUT_COLUMNS[SALES.name], lines), path)
        os.utime(path, (next(self._clock),) * 2)

    def roll(self):
        return jobs.roll_late_documents(self.books, [SALES])

    def lines(self, period=None):
        return values(self.books.documents(SALES, period), *LINE_COLUMNS)

    def post(self, period):
        """Flag the period's lines as the outbound stage does, without writing postings."""
        books = self.books
        books.catch_up(tables=[SALES])
        open_settings(books, replace(CONFIG, period=period))
        books.run_stage(period, Stage.OUTBOUND, lambda: None)


@pytest.fixture
def till(spark, tmp_path):
    return FakeSalesSource(spark, tmp_path)


def test_archived_month_can_be_dropped_from_source_and_still_accepts_late_lines(till):
    till.write("all", line(3, flag=1), line(7), line(9, NOV))
    till.roll()
    till.write("all", line(9, NOV))
    with pytest.raises(InputError, match="archive that first"):
        till.roll()
    jobs.archive_periods(till.books, OCT)
    archive_contents = read_file_contents(till.books_dir / outputs.ARCHIVE[SALES].name)
    assert till.lines() == [(7, NOV, None), (9, NOV, None)]

    till.write("all", line(1), line(9, NOV))
    till.roll()
    till.write("late[1]", line(7))
    till.roll()
    assert till.lines(NOV) == [
        (1, NOV, None),
        (7, NOV, None),
        (7, NOV, None),
        (9, NOV, None),
    ]
    assert values(jobs.holdings(till.books).drop("doc_kind", "amount")) == [
        (OCT, OCT, True, 1, 3),
        (OCT, NOV, False, 3, 15),
        (NOV, NOV, False, 1, 9),
    ]
    assert values(till.books.load(outputs.ARCHIVE_RECORD), "ap_date", "qty") == [
        (OCT, 3)
    ]
    assert (
        read_file_contents(till.books_dir / outputs.ARCHIVE[SALES].name)
        == archive_contents
    )

    contents_before = read_file_contents(till.books_dir)
    jobs.archive_periods(till.books, OCT)
    with pytest.raises(StageOrderError, match="must be closed"):
        jobs.archive_periods(till.books, SEP, NOV)
    with pytest.raises(StageOrderError, match="is archived"):
        jobs.run_outbound(till.books, replace(CONFIG, period=OCT, even_if_closed=True))
    assert read_file_contents(till.books_dir) == contents_before


@pytest.mark.parametrize(("leftovers", "copies"), [("old", 1), ("late", 2)])
def test_partially_dropped_month_requires_explicit_leftovers_option(
    till, leftovers, copies
):
    till.write("all", line(3, flag=1), line(7))
    jobs.archive_periods(till.books, OCT)
    till.write("all", line(7))
    with pytest.raises(InputError, match="leftovers"):
        till.roll()
    jobs.load_documents(till.books, leftovers=leftovers)
    assert till.lines() == [(7, OCT, None)] * copies


def test_lines_stay_active_unless_archive_matches_control_totals(spark, till):
    class CorruptingStore(TableStore):
        def replace_many(self, table, df, slices):
            should_corrupt = table is outputs.ARCHIVE[SALES]
            super().replace_many(
                table, df.fillna("!", ["remark"]) if should_corrupt else df, slices
            )

    till.write("all", line(3, flag=1), line(4))
    with pytest.raises(CostingError, match="control totals"):
        jobs.archive_periods(
            Books(till.books.inputs, CorruptingStore(spark, till.books_dir)), OCT
        )
    assert not till.books.archived_months() and len(till.lines()) == 2
    jobs.archive_periods(till.books, OCT)
    assert values(till.roll(), "qty", "new_ap_date") == [(4, NOV)]


def test_withdrawn_line_is_removed_even_after_rebooking(till):
    till.write("all", line(7), line(9, NOV))
    till.roll()
    till.write("all", line(9, NOV))
    assert till.lines() == till.lines(NOV) == [(9, NOV, None)]
    jobs.run_outbound(till.books, CONFIG)
    assert values(till.books.load(outputs.LEDGER), "qty") == [(-9,)]
    change_log_df = till.books.daybook(SALES).change_log()
    assert values(change_log_df, "quantity", "change") == [(7, "withdrawn")]


def test_line_keeps_key_period_and_flag_across_file_moves_and_edits(till):
    till.write("a", line(1), line(2))
    till.roll()
    till.post(NOV)
    original_keys = values(till.books.documents(SALES), "line_key")
    till.write("a")
    till.write("b", line(2), line(2), line(1))
    till.books.catch_up(tables=[SALES])
    assert till.lines() == [(1, NOV, 1), (2, OCT, None), (2, NOV, 1)]

    till.write("b", line(2), line(8, DEC), line(5))
    for _ in range(2):
        assert till.lines() == [(2, NOV, 1), (5, NOV, 1), (8, DEC, None)]
        assert values(till.books.documents(SALES, NOV), "line_key") == original_keys
        till.books.catch_up(tables=[SALES])


def test_close_roll_and_reset_skip_files_of_unchanged_months(till):
    till.write("october", line(1, flag=1), line(2))
    till.write("november", line(3, NOV))
    till.roll()
    jobs.run_month(till.books, CONFIG)
    stored_files = (till.books_dir / SALES_DAYBOOK.lines.name).rglob("*.parquet")
    corrupt_files([*till.sales_dir.glob("till-*"), *stored_files])

    assert jobs.close_period(till.books, CONFIG)[0]
    till.write("late", line(4, NOV))
    assert values(till.roll(), "qty", "new_ap_date") == [(4, DEC)]
    slices_before = till.books.store.slices(SALES_DAYBOOK.lines)
    jobs.reset_stages(till.books, DEC, Stage.OUTBOUND)
    assert till.books.store.slices(SALES_DAYBOOK.lines) == slices_before
    closed, check_df = jobs.close_period(till.books, replace(CONFIG, period=DEC))
    assert not closed and values(check_df.filter("open_sales > 0"), "ap_date") == [
        (DEC,)
    ]


def test_interrupted_load_exposes_no_partial_writes(spark, till):
    till.write("all", line(1), line(2))
    till.books.catch_up(tables=[SALES])
    till.write("all", line(2), line(3, NOV))
    failing_books = Books(
        till.books.inputs, FailingStore(spark, till.books_dir, SALES_DAYBOOK.groups)
    )
    with pytest.raises(ConnectionError):
        failing_books.catch_up(tables=[SALES])
    daybook = till.books.daybook(SALES)
    daybook.rebook(lambda groups_df: groups_df)
    assert values(daybook.lines(), "quantity") == [(1,), (2,)]
    till.books.catch_up(tables=[SALES])
    assert values(daybook.lines(), "quantity") == [(2,), (3,)]


def test_named_delivery_is_idempotent_and_survives_source_reloads(spark, till):
    till.write("all", line(1))
    delivery = {SALES.name: make_df(spark, SALES.name, [line(1), line(1)])}
    for _ in range(2):
        jobs.add_documents(till.books, "late", delivery)
    till.roll()
    assert till.lines() == [(1, NOV, None)] * 3
    till.write("all")
    assert till.lines() == [(1, NOV, None)] * 2
    with pytest.raises(InputError):
        jobs.add_documents(till.books, "../late", delivery)


def test_changing_non_stock_patterns_regroups_loaded_lines(till):
    till.write(
        "all", line(1, NOV), line(2, NOV, sku="B200RD"), line(3, NOV, sku="PKG1BK")
    )
    till.roll()
    config = replace(CONFIG, non_stock_patterns=("B2", "A1"))
    assert max(values(jobs.close_period(till.books, config)[1], "open_sales")) == (1,)
    jobs.run_outbound(till.books, replace(CONFIG, non_stock_patterns=("B2",)))
    assert till.lines() == [(1, NOV, 1), (2, NOV, None), (3, NOV, 1)]


def test_loads_source_partitioned_by_period(spark, tmp_path):
    books = Books.at(spark, tmp_path, tmp_path / "books")
    for lines in ([line(1), line(2, None)], [line(1), line(3, NOV)]):
        writer = (
            make_df(spark, SALES.name, lines)
            .write.mode("append")
            .partitionBy("ap_date")
        )
        writer.parquet(str(tmp_path / "store_sales.parquet"))
        books.catch_up(tables=[SALES])
    stored_rows = values(books.daybook(SALES).lines(), "quantity", "ap_date")
    assert stored_rows == [(1, OCT), (1, OCT), (2, None), (3, NOV)]


class ReferenceDaybook:
    """Row-by-row reference daybook that tracks line identity directly from the source."""

    def __init__(self, source, seed):
        self.till = source
        self.chance = random.Random(seed)
        self.quantities = count(1)
        self.files, self.booked = {}, []
        self.closed, self.archived = {SEP, OCT}, set()

    def _rewrite(self, name):
        self.till.write(name, *(source_line for source_line, _ in self.files[name]))

    def _any_given(self):
        candidates = [
            (name, index)
            for name, rows in self.files.items()
            for index, (source_line, _) in enumerate(rows)
            if source_line["ap_date"] not in self.archived
        ]
        return self.chance.choice(candidates)

    def _is_frozen(self, booked_line):
        return (
            booked_line["ap_date"] in self.closed and booked_line["allocated_flg"] == 1
        )

    def add(self):
        name = self.chance.choice("abcd")
        for period in (OCT, NOV, NOV, DEC, None):
            source_line = line(
                next(self.quantities), period, self.chance.choice([None, 0, 1])
            )
            self.booked.append(dict(source_line))
            self.files.setdefault(name, []).insert(0, (source_line, self.booked[-1]))
        self._rewrite(name)

    def edit(self):
        name, index = self._any_given()
        source_line, booked_line = self.files[name][index]
        source_line["quantity"] = next(self.quantities)
        if not self._is_frozen(booked_line):
            booked_line["quantity"] = source_line["quantity"]
        self._rewrite(name)

    def withdraw(self):
        name, index = self._any_given()
        _, booked_line = self.files[name].pop(index)
        if not self._is_frozen(booked_line):
            self.booked.remove(booked_line)
        self._rewrite(name)

    def roll(self):
        self.till.roll()
        for booked_line in self.booked:
            if booked_line["allocated_flg"] != 1:
                month = booked_line["sales_date"].date().replace(day=1)
                booked_line["ap_date"] = min(
                    m for m in {NOV, DEC} - self.closed if m >= month
                )

    def close(self):
        self.till.post(NOV)
        assert jobs.close_period(self.till.books, CONFIG)[0]
        self.closed.add(NOV)
        for row in self.booked:
            row["allocated_flg"] = 1 if row["ap_date"] == NOV else row["allocated_flg"]

    def archive(self):
        month = max(self.closed - self.archived)
        jobs.archive_periods(self.till.books, month)
        self.archived.add(month)
        for name, rows in self.files.items():
            rows[:] = [pair for pair in rows if pair[0]["ap_date"] != month]
            self._rewrite(name)


def test_random_event_sequence_matches_reference_daybook(till):
    model = ReferenceDaybook(till, seed=3)
    events = [model.add, model.edit, model.withdraw, model.roll] * 2 + [
        model.close,
        model.archive,
    ]
    for event in (model.add, model.add, *model.chance.sample(events, len(events))):
        event()
        books = till.books
        books.catch_up(tables=[SALES])
        stored_dfs = (
            books.daybook(SALES).lines(),
            books.daybook(SALES).archived_lines(),
        )
        expected = Counter(tuple(map(row.get, LINE_COLUMNS)) for row in model.booked)
        assert (
            Counter(row for df in stored_dfs for row in values(df, *LINE_COLUMNS))
            == expected
        ), event

    latest = {
        row.line: row for row in jobs.line_history(books).orderBy("step").collect()
    }
    remaining = Counter(
        (row.qty, row.ap_date) for row in latest.values() if row.event != "withdrawn"
    )
    assert remaining == Counter(
        (row["quantity"], row["ap_date"]) for row in model.booked
    )
    assert set(values(jobs.line_roll_forward(books), "unexplained")) == {(0,)}


def _group_events_by_line(events_df):
    """Return each line's ordered events, keyed by the quantity it was first loaded with."""
    events_by_line = {}
    for row in events_df.orderBy("step").collect():
        events_by_line.setdefault(row.line, []).append(
            (row.event, row.ap_date, row.qty)
        )
    return {events[0][-1]: events for events in events_by_line.values()}


def test_history_records_all_events_and_roll_forward_reconciles(till):
    assert jobs.line_history(till.books).isEmpty()
    till.write("a", line(1), line(2, flag=1), line(3, DEC), line(4, None))
    till.roll()
    till.post(NOV)
    till.write("a", line(10), line(20, flag=1), line(3, DEC))
    jobs.reset_stages(till.books, NOV, Stage.OUTBOUND)
    jobs.archive_periods(till.books, OCT)
    till.books.daybook(SALES).screen_by(["A100"])

    history = _group_events_by_line(jobs.line_history(till.books))
    assert history == {
        1: [
            ("loaded", OCT, 1),
            ("rebooked", NOV, 1),
            ("posted", NOV, 1),
            ("edited", NOV, 10),
            ("reset", NOV, 10),
        ],
        2: [("loaded", OCT, 2), ("edit_refused", OCT, 2), ("archived", OCT, 2)],
        3: [("loaded", DEC, 3)],
        4: [
            ("loaded", None, 4),
            ("rebooked", NOV, 4),
            ("posted", NOV, 4),
            ("withdrawn", NOV, 4),
        ],
    }
    lines_dir = till.books_dir / SALES_DAYBOOK.lines.name
    corrupt_files(list(lines_dir.rglob(f"given_period={DEC}/*.parquet")))
    assert _group_events_by_line(jobs.line_history(till.books, NOV)) == {
        1: history[1],
        4: history[4],
    }

    corrupt_files(list(lines_dir.rglob("*.parquet")))
    assert values(jobs.line_roll_forward(till.books).drop("daybook")) == [
        (None, 1, 0, 1, 0, 0, 0, 0),
        (OCT, 2, 0, 1, 0, 1, 0, 0),
        (NOV, 0, 2, 0, 1, 0, 1, 0),
        (DEC, 1, 0, 0, 0, 0, 1, 0),
    ]


def test_roll_forward_detects_missing_lines(till):
    till.write("a", line(1, NOV), line(2, NOV), line(3, DEC))
    till.roll()
    till.books.daybook(SALES).rebook(
        lambda groups_df: groups_df.filter(groups_df.ap_date == DEC)
    )
    roll_forward_df = jobs.line_roll_forward(till.books)
    assert values(roll_forward_df, "ap_date", "unexplained") == [(NOV, -2), (DEC, 0)]
