"""Archive the document lines of closed months so that the source can purge them."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.errors import CostingError, StageOrderError
from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.dates import in_periods
from costbook.functions.digests import checksum
from costbook.functions.money import total, sum_wide_money
from costbook.jobs import outputs
from costbook.jobs.books import Books
from costbook.jobs.daybook import Daybook
from costbook.operators.daybook import GROUP_KEY, content_digest
from costbook.operators.documents import IS_UNPOSTED, DocumentTable, normalize_lines
from costbook.operators.keyed import lookup_join
from costbook.session import run_in_parallel
from costbook.sources.scratch import materialize


def _select_line_measures(table: DocumentTable, lines_df: DataFrame) -> DataFrame:
    measures = alias_columns(amount=table.amount, digest=content_digest(table))
    return normalize_lines(table, lines_df, *GROUP_KEY, "given_period", *measures)


def _control_total_aggregates() -> list:
    return alias_columns(
        line_count="count(*)", qty=total("qty"), amount=sum_wide_money("amount")
    )


def _copy_and_verify(daybook: Daybook, periods: list[date]) -> DataFrame:
    """Copy the periods' lines to the archive, then read back, verify and return group totals."""
    table = daybook.table
    archive_table = outputs.ARCHIVE[daybook.table]
    is_archivable = F.expr(f"doc_month IS NULL OR NOT ({IS_UNPOSTED})")
    groups_df = daybook.groups().filter(in_periods(periods) & is_archivable)
    daybook.store.replace_many(
        archive_table, daybook.lines_of(groups_df), [(month,) for month in periods]
    )

    archived_df = _select_line_measures(
        table, daybook.store.read(archive_table).filter(in_periods(periods))
    )
    totals_df = materialize(
        archived_df.groupBy(*GROUP_KEY, "doc_kind", "given_period", "ap_date").agg(
            *_control_total_aggregates(),
            *alias_columns(checksum=checksum("digest"), daybook=F.lit(table.name)),
        )
    )
    grouped_totals = union_all([groups_df, totals_df]).groupBy(
        *GROUP_KEY, "ap_date", "line_count", "checksum"
    )
    if not grouped_totals.count().filter("count != 2").isEmpty():
        raise CostingError(
            f"the archive of {table.name} does not match the books' control totals"
        )
    return totals_df


def _remove_archived(daybook: Daybook, record: DataFrame) -> None:
    archived_keys_df = record.filter(F.col("daybook") == daybook.table.name).select(
        *GROUP_KEY
    )
    if not lookup_join(
        daybook.groups(), archived_keys_df, GROUP_KEY, "left_semi"
    ).isEmpty():
        daybook.rebook(
            lambda groups_df: lookup_join(
                groups_df, archived_keys_df, GROUP_KEY, "left_anti"
            )
        )


def archive_periods(books: Books, *periods: date) -> None:
    """Move the lines of closed months from the live books to the archive.

    The lines are copied, rehashed and verified against the books' control totals. The month is
    then recorded as archived, and only after that are the lines removed from the live books. Dated
    lines that are still unposted stay live so that the next roll can book them to an open month.

    After archiving, the source may delete any line it supplied for the month, and the books retain
    it in whichever period it is booked to. New lines for the month are loaded as late arrivals. An
    archived month cannot be recosted, and archiving is idempotent.
    """
    if unclosed_periods := set(periods) - books.closed_months():
        raise StageOrderError(
            f"{min(unclosed_periods)} must be closed before it is archived"
        )
    if pending_periods := sorted(set(periods) - set(books.archived_months())):
        books.catch_up(pending_periods, archiving=pending_periods, leftovers="old")
        copy_tasks = (
            partial(_copy_and_verify, daybook, pending_periods)
            for daybook in books.daybooks_in_use()
        )
        totals_df = union_all(run_in_parallel(books.spark, *copy_tasks))
        books.store.replace_many(
            outputs.ARCHIVE_RECORD, totals_df, [(month,) for month in pending_periods]
        )
    manifest_df = books.store.read(outputs.ARCHIVE_RECORD).filter(in_periods(periods))
    removal_tasks = (
        partial(_remove_archived, daybook, manifest_df)
        for daybook in books.daybooks_in_use()
    )
    run_in_parallel(books.spark, *removal_tasks)


def holdings(books: Books) -> DataFrame:
    """Return control totals of all lines by kind, source period, booked period and `archived`."""
    measure_dfs = (
        with_columns(
            _select_line_measures(daybook.table, df), archived=F.lit(is_archived)
        )
        for daybook in books.daybooks_in_use()
        for is_archived, df in [
            (False, daybook.lines()),
            (True, daybook.archived_lines()),
        ]
    )
    df = union_all(measure_dfs).withColumnRenamed("given_period", "given_ap_date")
    return df.groupBy("doc_kind", "given_ap_date", "ap_date", "archived").agg(
        *_control_total_aggregates()
    )
