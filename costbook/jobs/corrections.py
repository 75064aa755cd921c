"""Jobs that correct document lines and invoices, including those that have already been costed."""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.errors import ClosedPeriodError, InputError
from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.dates import in_periods
from costbook.jobs import outputs
from costbook.jobs.books import Books
from costbook.jobs.daybook import CORRECTIONS, Daybook
from costbook.operators.daybook import build_amendments, content_columns
from costbook.operators.documents import DOCUMENT_TABLES, RECEIPTS, DocumentTable
from costbook.operators.invoices import CORRECTION_KEY, find_corrected_documents
from costbook.operators.keyed import lookup_join, upsert
from costbook.session import run_in_parallel
from costbook.sources.inputs import check_schema
from costbook.sources.scratch import materialize


def _build_correction_requests(
    table: DocumentTable, edits: DataFrame | None, withdrawals: DataFrame | None
) -> DataFrame:
    """Return one row per `line_key`, with a `new` struct of values that is null for withdrawals."""
    request_dfs = [] if withdrawals is None else [withdrawals.select("line_key")]
    if edits is not None:
        column_types = dict(edits.drop("line_key").dtypes)
        if invalid_columns := dict(
            column_types.items() - content_columns(table).items()
        ):
            raise InputError(f"an edit of {table.name} cannot set {invalid_columns}")
        request_dfs.append(
            edits.select("line_key", F.struct(*column_types).alias("new"))
        )
    requests = materialize(union_all(request_dfs).distinct())
    key_counts = requests.groupBy("line_key").count()
    if not key_counts.filter("count > 1 OR line_key IS NULL").isEmpty():
        raise InputError(
            "each correction needs the key of a loaded line, and no key may have two"
        )
    return requests


def _apply_corrections(
    daybook: Daybook,
    candidates: DataFrame,
    open_months: set,
    edits: DataFrame | None,
    withdrawals: DataFrame | None,
) -> None:
    """Commit the corrections that match `candidates`, which holds some or all active lines."""
    table = daybook.table
    edited_columns = () if edits is None else edits.columns
    content_schema = content_columns(table)
    lines = lookup_join(
        candidates,
        _build_correction_requests(table, edits, withdrawals),
        ["line_key"],
        "inner",
    )
    merged_values = F.struct(
        *(f"new.{name}" if name in edited_columns else name for name in content_schema)
    )
    proposed = F.when(
        F.isnotnull("new") if edited_columns else F.lit(False), merged_values
    )
    requested = with_columns(lines, proposed=proposed, refused="false").drop("new")
    changed = materialize(
        requested.filter(~F.struct(*content_schema).eqNullSafe(F.col("proposed")))
    )
    affected_months = {
        month for (month,) in changed.select("ap_date").distinct().collect()
    }
    if locked_months := affected_months - open_months - {None}:
        raise ClosedPeriodError(
            f"{min(locked_months)} is not open, so its lines cannot be corrected"
        )
    if affected_months:
        daybook.enter(CORRECTIONS, build_amendments(table, changed))


def correct_lines(
    books: Books,
    table: DocumentTable,
    edits: DataFrame | None = None,
    withdrawals: DataFrame | None = None,
) -> None:
    """Edit or withdraw (soft-delete) loaded lines by their `line_key` from `Books.documents`.

    `edits` also holds the columns to update. A line keeps its key, period and posted flag, and its
    previous values go to the change log. The ledger is unchanged, but a stage that posted the old
    values is marked incomplete. Original rows that remain in the source are not reloaded.

    Keys that are no longer in the books and no-op edits are ignored. If any affected line is
    booked to a period that is not open, none of the corrections are applied.
    """
    if edits is not None or withdrawals is not None:
        daybook = books.daybook(table)
        _apply_corrections(
            daybook, daybook.lines(), books.open_months(), edits, withdrawals
        )
        books.lower_outdated_flags()


def find_duplicate_line_keys(lines: DataFrame) -> DataFrame:
    """Return the keys of lines that arrived as exact duplicates, except each first occurrence."""
    dedup_columns = ["as_given", "digest"]
    first_keys = lines.groupBy(*dedup_columns).agg(
        *alias_columns(first_key="min(line_key)", copies="count(*)")
    )
    duplicates = lookup_join(
        lines, first_keys.filter("copies > 1"), dedup_columns, "inner"
    )
    return duplicates.filter("line_key != first_key").select("line_key")


def _build_normalization_exprs(table: DocumentTable) -> dict[str, str]:
    code_columns = {
        table.warehouse,
        "recipient_warehouse",
        "color_code",
    } & content_columns(table).keys()
    exprs = {
        name: f"translate(trim({name}), '{ascii_lowercase}', '{ascii_uppercase}')"
        for name in sorted(code_columns)
    }
    if table is RECEIPTS:
        exprs["update_time"] = "coalesce(update_time, create_time)"
    return exprs


def _needs_normalization_sql(table: DocumentTable) -> str:
    exprs = _build_normalization_exprs(table)
    return " OR ".join(
        f"{name} IS DISTINCT FROM {expr}" for name, expr in exprs.items()
    )


def build_normalization_edits(table: DocumentTable, lines: DataFrame) -> DataFrame:
    """Build edits that trim and uppercase warehouse and colour codes and fill null update times."""
    return lines.filter(_needs_normalization_sql(table)).select(
        "line_key", *alias_columns(**_build_normalization_exprs(table))
    )


def find_cleanup_candidates(table: DocumentTable, lines: DataFrame) -> DataFrame:
    """Return lines that need normalization or may be duplicates, based on their digest alone."""
    digest_counts = lines.groupBy("digest").agg(*alias_columns(_copies="count(*)"))
    joined = lookup_join(
        lines, materialize(digest_counts.filter("_copies > 1")), ["digest"]
    )
    return joined.filter(
        f"_copies IS NOT NULL OR {_needs_normalization_sql(table)}"
    ).drop("_copies")


def tidy_documents(books: Books) -> None:
    """Deduplicate and normalize loaded lines whose period is open or null.

    Lines that only become identical through normalization are not deduplicated, even on a rerun.
    """
    open_months = books.open_months()

    def clean_daybook(daybook: Daybook) -> None:
        editable_lines = daybook.lines_of(
            daybook.groups().filter(in_periods({*open_months, None}))
        )
        candidates = materialize(find_cleanup_candidates(daybook.table, editable_lines))
        duplicate_keys = materialize(find_duplicate_line_keys(candidates))
        edits = lookup_join(
            build_normalization_edits(daybook.table, candidates),
            duplicate_keys,
            ["line_key"],
            "left_anti",
        )
        _apply_corrections(daybook, candidates, open_months, edits, duplicate_keys)

    run_in_parallel(
        books.spark,
        *(partial(clean_daybook, books.daybook(table)) for table in DOCUMENT_TABLES),
    )
    books.lower_outdated_flags()


def correct_invoices(books: Books, invoices: DataFrame, complete: bool = False) -> None:
    """Upsert `invoices` by document, replacing all rows of each matching document.

    Other documents are kept, unless `complete` marks `invoices` as a full snapshot. Only changed
    documents are written, so the job is idempotent. A document keeps the lot, flag and period
    assigned during costing. Nothing is recosted, and registered lots keep their totals.
    """
    table_name = outputs.INVOICES.name
    corrections_table = outputs.CORRECTED_INVOICES
    check_schema(table_name, invoices)
    changed = find_corrected_documents(
        invoices, books.given_invoices(), books.inputs[table_name], complete
    )
    if not changed.isEmpty():
        books.store.replace(
            corrections_table,
            upsert(books.store.read(corrections_table), changed, CORRECTION_KEY),
        )
