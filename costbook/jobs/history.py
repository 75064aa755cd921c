"""Audit trail of stored lines, and a reconciliation showing that none were lost or duplicated."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, union_all
from costbook.functions.dates import booked_to, in_periods
from costbook.jobs import outputs
from costbook.jobs.books import Books
from costbook.jobs.daybook import Daybook
from costbook.operators import history
from costbook.operators.documents import DELIVERED
from costbook.operators.keyed import window_with_key_hash
from costbook.session import run_in_parallel
from costbook.sources.scratch import materialize


def _load_group_history(daybook: Daybook) -> DataFrame:
    archive_record = daybook.store.read(outputs.ARCHIVE_RECORD)
    archived_groups = archive_record.filter(F.col("daybook") == daybook.table.name)
    group_editions = daybook.store.read(daybook.tables.groups)
    return materialize(
        history.build_group_events(group_editions, daybook.editions(), archived_groups)
    )


def _build_audit_trail(daybook: Daybook, period: date | None) -> DataFrame:
    group_events, versions, change_log = (
        _load_group_history(daybook),
        daybook.versions(),
        daybook.change_log(),
    )
    # Filtering by partition is safe here: only numbered lines can have versions in different periods.
    if period and daybook.table is not DELIVERED:
        source_periods = (
            group_events.filter(booked_to(period))
            .select("given_period")
            .distinct()
            .collect()
        )
        partition_filter = in_periods(
            [month for (month,) in source_periods], "given_period"
        )
        group_events, versions, change_log = (
            df.filter(partition_filter) for df in (group_events, versions, change_log)
        )
    events = history.build_line_events(
        daybook.table, versions, change_log, group_events
    )
    if not period:
        return events
    ever_in_period = F.bool_or(booked_to(period)).over(window_with_key_hash("line"))
    return (
        with_columns(events, concerned=ever_in_period)
        .filter("concerned")
        .drop("concerned")
    )


def line_history(books: Books, period: date | None = None) -> DataFrame:
    """Return the event history of all stored lines, or only of those ever booked to `period`.

    See `operators.history.build_line_events`. Excludes changes that have not been ingested yet, and
    rejected versions of numbered lines, which remain quarantined with their delivery.
    """
    tasks = (
        partial(_build_audit_trail, daybook, period)
        for daybook in books.daybooks_in_use()
    )
    return union_all(run_in_parallel(books.spark, *tasks))


def line_roll_forward(books: Books) -> DataFrame:
    """Summarise loaded, moved, withdrawn, archived and active lines per `daybook` and period.

    Computed from the groups and the change log, without scanning the stored lines.
    """

    def build_roll_forward(daybook: Daybook) -> DataFrame:
        roll_forward = history.line_roll_forward(
            _load_group_history(daybook), daybook.change_log(), daybook.groups()
        )
        return roll_forward.select(F.lit(daybook.table.name).alias("daybook"), "*")

    tasks = (
        partial(build_roll_forward, daybook) for daybook in books.daybooks_in_use()
    )
    return union_all(run_in_parallel(books.spark, *tasks))
