"""Stored document lines and the line groups that track their period and posted flag.

Whether a line is rebooked, reset or posted depends on only a few attributes: its kind, its document
month and the fields used in screening. Lines stored in the same batch with the same attributes,
period and flag therefore always change state together. Each such group is one narrow row holding
the period, the flag and additive control totals. Bookkeeping updates these rows without reading
any lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns
from costbook.functions.digests import CHECKSUM_TYPE, checksum, digest
from costbook.operators.documents import DELIVERED, DocumentTable
from costbook.operators.keyed import lookup_join
from costbook.operators.periods import Stage
from costbook.operators.screening import is_excluded
from costbook.sources.schemas import AUDIT_COLUMNS, INPUT_COLUMNS, TIMESTAMP, Columns

BOOKKEEPING_COLUMNS = ("ap_date", "allocated_flg")

# A line's source position is a hash of its file path plus its row index in that file. Its key is
# the batch and position at which it was first ingested.
POSITION_TYPE = "struct<file:bigint,row:bigint>"
LINE_KEY_TYPE = "struct<batch:int,file:bigint,row:bigint>"

GROUP_KEY = ("batch", "group_key")
GROUP_COLUMNS: Columns = {
    "batch": "int",
    "group_key": "bigint",
    "given_period": "date",
    "ap_date": "date",
    "allocated_flg": "int",
    "doc_kind": "string",
    "doc_month": TIMESTAMP,
    "set_aside": "boolean",
    "here": "string",
    "there": "string",
    "line_count": "bigint",
    "checksum": CHECKSUM_TYPE,
}

# Describes groups as a document table so the operators that rebook lines also work on groups.
GROUPS_TABLE = DocumentTable("groups", DELIVERED.kinds, "doc_kind", dated="doc_month")

DOC_KINDS_BY_STAGE = {
    Stage.INBOUND: ("receipt", "receipt_adjustment"),
    Stage.OUTBOUND: ("sale", "transfer", "special"),
}
_KINDS_REQUIRING_LOCAL_WAREHOUSE = ("receipt", "transfer", "special")


@dataclass(frozen=True)
class ChangeSet:
    """Line versions to insert (`added`) and previous versions for the change log (`logged`).

    A logged version is no longer current unless the change is `refused`.
    """

    added: DataFrame | None = None
    logged: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.added is not None or self.logged is not None


def content_columns(table: DocumentTable) -> Columns:
    """Return the table's editable columns."""
    columns = INPUT_COLUMNS[table.name]
    return {name: columns[name] for name in columns if name not in BOOKKEEPING_COLUMNS}


def content_digest(table: DocumentTable) -> Column:
    """Return a digest of a line's content columns, excluding audit columns."""
    return digest(name for name in content_columns(table) if name not in AUDIT_COLUMNS)


def line_label(table: DocumentTable) -> Column:
    """Return a readable label from `line_id` for delivered lines, or from `line_key` otherwise."""
    if table is DELIVERED:
        return F.expr("concat('line ', line_id)")
    key_expr = "concat_ws('/', line_key.batch, hex(line_key.file), line_key.row)"
    return F.expr(f"concat('{table.name} line ', {key_expr})")


def stage_of_kind() -> Column:
    """Map `doc_kind` to the name of its posting stage, defaulting to valuation."""
    cases = (
        f"WHEN doc_kind IN {kinds} THEN '{stage.name}'"
        for stage, kinds in DOC_KINDS_BY_STAGE.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE '{Stage.VALUATION.name}' END")


def is_unpostable(table: DocumentTable, patterns: Sequence[str]) -> Column:
    """Check whether a line is excluded or cancelled, and so unpostable regardless of master data."""
    is_cancelled = F.expr("cancelled <=> 1" if table is DELIVERED else "false")
    return is_excluded(table, patterns).eqNullSafe(True) | is_cancelled


def _group_attribute_exprs(table: DocumentTable) -> dict[str, str]:
    recipient = (
        "recipient_warehouse" if "transfer" in table.kinds else "CAST(NULL AS string)"
    )
    return {
        **{name: name for name in ("given_period", *BOOKKEEPING_COLUMNS, "set_aside")},
        "doc_kind": table.kind,
        "doc_month": f"trunc(CAST({table.dated} AS date), 'month')",
        "here": f"IF({table.kind} IN {_KINDS_REQUIRING_LOCAL_WAREHOUSE}, {table.warehouse}, NULL)",
        "there": f"IF({table.kind} = 'transfer', {recipient}, NULL)",
    }


def prepare_batch(
    table: DocumentTable, lines: DataFrame, batch_id: int, patterns: Sequence[str]
) -> DataFrame:
    """Add storage metadata to lines, deriving any missing `line_key` from `place`."""
    new_line_key = (
        f"named_struct('batch', {batch_id}, 'file', place.file, 'row', place.row)"
    )
    enriched = with_columns(
        lines,
        batch=F.lit(batch_id),
        line_key=(
            f"coalesce(line_key, {new_line_key})"
            if "place" in lines.columns
            else "line_key"
        ),
        digest=content_digest(table),
        set_aside=is_unpostable(table, patterns),
        area="IF(given_period IS NULL, 'quarantine', 'booked')",
    )
    return with_columns(
        enriched, group_key=digest(_group_attribute_exprs(table).values())
    )


def as_new_lines(lines: DataFrame) -> DataFrame:
    """Initialize the tracking columns of new input rows, which already have a `place`."""
    return with_columns(
        lines,
        given_period="ap_date",
        line_key=f"CAST(NULL AS {LINE_KEY_TYPE})",
        as_given="CAST(NULL AS bigint)",
    )


def build_groups(table: DocumentTable, batch_lines: DataFrame) -> DataFrame:
    """Aggregate the output of `prepare_batch` into its initial groups."""
    totals = batch_lines.groupBy(
        *GROUP_KEY, *alias_columns(**_group_attribute_exprs(table))
    ).agg(*alias_columns(line_count="count(*)", checksum=checksum("digest")))
    return with_columns(totals, doc_month=F.col("doc_month").cast(TIMESTAMP)).select(
        *GROUP_COLUMNS
    )


def apply_group_changes(
    table: DocumentTable, groups: DataFrame, changes: ChangeSet
) -> DataFrame:
    """Apply a change set to the groups. Added lines must come from `prepare_batch`."""
    if changes.logged is not None:
        removed_by_group = changes.logged.filter("NOT refused").groupBy(*GROUP_KEY)
        removed_totals = removed_by_group.agg(
            *alias_columns(_lines="count(*)", _sum=checksum("digest"))
        )
        decremented = with_columns(
            lookup_join(groups, removed_totals, GROUP_KEY),
            line_count="line_count - coalesce(_lines, 0)",
            checksum="checksum - coalesce(_sum, 0)",
        )
        groups = decremented.filter("line_count > 0").select(*GROUP_COLUMNS)
    return (
        groups
        if changes.added is None
        else groups.union(build_groups(table, changes.added))
    )


def drop_superseded_versions(versions: DataFrame, change_log: DataFrame) -> DataFrame:
    """Drop line versions that an accepted change has replaced or withdrawn."""
    join_keys = ["line_key", "batch"]
    return lookup_join(
        versions,
        change_log.filter("NOT refused").select(*join_keys),
        join_keys,
        "left_anti",
    )


def date_span() -> Column:
    """Aggregate groups to their earliest and latest `doc_month` and whether any is undated."""
    month = "unix_date(CAST(doc_month AS date))"
    has_undated = "bool_or(doc_month IS NULL)"
    return F.struct(
        *alias_columns(
            earliest=f"min({month})", latest=f"max({month})", undated=has_undated
        )
    )


def is_within_date_span(table: DocumentTable, span: Row) -> Column:
    """Check whether a line's date, which may be null, is covered by a `date_span`."""
    doc_date = F.col(table.dated)
    if span.earliest is None:
        return doc_date.isNull()
    first_month, last_month = (
        F.date_from_unix_date(F.lit(day)) for day in (span.earliest, span.latest)
    )
    in_range = (doc_date >= first_month.cast(TIMESTAMP)) & (
        doc_date < F.add_months(last_month, 1).cast(TIMESTAMP)
    )
    return in_range | doc_date.isNull() if span.undated else in_range


def get_group_lines(
    table: DocumentTable,
    versions: DataFrame,
    groups: DataFrame,
    extra_columns: Iterable[str] = (),
) -> DataFrame:
    """Return the lines in `groups`, each with its group's period, flag and `extra_columns`.

    `as_given` is a digest of the full row as first ingested and is unaffected by later edits.
    """
    hashed = with_columns(
        versions, as_given=F.coalesce("as_given", digest(INPUT_COLUMNS[table.name]))
    )
    group_state = groups.select(*GROUP_KEY, *BOOKKEEPING_COLUMNS, *extra_columns)
    return lookup_join(
        hashed.drop(*BOOKKEEPING_COLUMNS), group_state, GROUP_KEY, "inner"
    )


def build_amendments(table: DocumentTable, lines: DataFrame) -> ChangeSet:
    """Build a change set from stored lines with `refused` and `proposed` columns.

    A null `proposed` withdraws the line. An edited line keeps its key, period and flag.
    """
    edited = lines.filter("proposed IS NOT NULL AND NOT refused")
    return ChangeSet(
        with_columns(
            edited, **{name: f"proposed.{name}" for name in content_columns(table)}
        ),
        with_columns(lines, change="IF(proposed IS NULL, 'withdrawn', 'edited')"),
    )


def with_posting_stage(groups: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add `stage`: the name of the stage that posts a group, or null if screening rejects it."""
    for warehouse_col in ("here", "there"):
        local_warehouses = warehouses.selectExpr(
            f"warehouse_code AS {warehouse_col}", f"true AS _local_{warehouse_col}"
        )
        groups = lookup_join(groups, local_warehouses, [warehouse_col])
    warehouse_check = f"_local_here OR _local_there OR doc_kind NOT IN {_KINDS_REQUIRING_LOCAL_WAREHOUSE}"
    stage = F.when(F.expr(f"NOT set_aside AND ({warehouse_check})"), stage_of_kind())
    return with_columns(groups, stage=stage).drop("_local_here", "_local_there")


def group_total_aggregates() -> list[Column]:
    """The aggregates that add up the control totals of groups."""
    return alias_columns(line_count="sum(line_count)", checksum="sum(checksum)")


def compute_stage_fingerprints(staged_groups: DataFrame) -> DataFrame:
    """Compute the count and checksum of input lines per period and stage."""
    return (
        staged_groups.filter("stage IS NOT NULL")
        .groupBy("ap_date", "stage")
        .agg(*group_total_aggregates())
    )
