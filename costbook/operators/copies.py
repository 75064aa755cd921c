"""Detect changes to lines without an id when source files are rewritten.

Lines are matched one-to-one by content, since duplicate rows are separate lines. An unmatched new
line with the same file, row position and date as an unmatched old line is an update. The remaining
old lines are deletes and the remaining new lines are inserts. Only digests and positions are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, union_all
from costbook.functions.digests import digest
from costbook.operators.daybook import ChangeSet, build_amendments, content_columns
from costbook.operators.documents import DocumentTable
from costbook.operators.keyed import (
    aggregate_with_key_hash,
    lookup_join,
    window_with_key_hash,
)
from costbook.operators.running import with_running_totals
from costbook.sources.inputs import NO_FILE
from costbook.sources.schemas import INPUT_COLUMNS
from costbook.sources.scratch import materialize

# Spread duplicate lines over this many blocks so that large groups are numbered in parallel.
_NUM_BLOCKS = 1024


def match_source_lines(
    previous_lines: DataFrame, source_lines: DataFrame, booked_lines: DataFrame
) -> DataFrame:
    """Match previous and current source lines by content.

    Returns one row per line in the previous source (`line_key`, `was`), the current source
    (`place`), or both. `previous_lines` and `source_lines` must have `given_period`, `digest`,
    `dated` and `place`. If the number of duplicates has decreased, lines no longer in
    `booked_lines` are left unmatched first, and posted lines last.
    """
    priorities = booked_lines.selectExpr(
        "line_key", "IF(allocated_flg = 1, 0, 1) AS standing"
    )
    prioritised = lookup_join(
        previous_lines.withColumnRenamed("place", "was"), priorities, ["line_key"]
    )
    combined = with_columns(
        union_all([prioritised, source_lines]), is_given="place IS NOT NULL", copy="1"
    )
    salt_expr = f"pmod(xxhash64(line_key, place), {_NUM_BLOCKS})"
    numbered = with_running_totals(
        combined,
        ["digest", "given_period", "is_given"],
        ["line_key", "place"],
        ["copy"],
        block=F.expr(f"coalesce(standing, 2) * {_NUM_BLOCKS} + {salt_expr}"),
    )
    aggregates = {
        name: f"max({name})" for name in ("dated", "line_key", "was", "place")
    }
    return aggregate_with_key_hash(
        numbered, ["digest", "given_period", "running_copy"], **aggregates
    )


def match_edited_lines(unmatched_lines: DataFrame) -> DataFrame:
    """Merge unmatched rows from `match_source_lines` where a line was edited in place."""
    with_position = with_columns(
        unmatched_lines, at="coalesce(was, place)", is_given="place IS NOT NULL"
    )
    row_number = F.row_number().over(
        window_with_key_hash("at", "given_period", "is_given").orderBy("line_key")
    )
    # Rows without a source file have no stable position, so old and new rows must not be matched.
    numbered = with_columns(
        with_position, turn=row_number, apart=f"is_given AND at.file = {NO_FILE}"
    )
    return aggregate_with_key_hash(
        numbered,
        ["at", "given_period", "dated", "turn", "apart"],
        line_key="max(line_key)",
        place="max(place)",
        digest="max_by(digest, is_given)",
    )


def derive_source_changes(
    table: DocumentTable,
    line_changes: DataFrame,
    source_lines: DataFrame,
    booked_lines: DataFrame,
    is_frozen: Column,
) -> ChangeSet:
    """Convert the output of `match_edited_lines` into a change set for the booked lines.

    Changes to lines matching `is_frozen` are rejected. A line withdrawn from the books stays
    withdrawn even if the source edits it.
    """
    upsert_keys = line_changes.filter("place IS NOT NULL").select("place", "line_key")
    upserts = materialize(
        lookup_join(source_lines.drop("line_key"), upsert_keys, ["place"], "inner")
    )
    updates = upserts.filter("line_key IS NOT NULL").select(
        "line_key",
        F.struct(*content_columns(table)).alias("proposed"),
        digest(INPUT_COLUMNS[table.name]).alias("as_given"),
    )
    affected = lookup_join(
        booked_lines.drop("as_given"),
        line_changes.select("line_key"),
        ["line_key"],
        "left_semi",
    )
    flagged = materialize(
        with_columns(lookup_join(affected, updates, ["line_key"]), refused=is_frozen)
    )
    amendments = build_amendments(table, flagged)
    return ChangeSet(
        union_all([upserts.filter("line_key IS NULL"), amendments.added]),
        amendments.logged,
    )
