"""Rebuild link and lot state by applying monthly deltas to the input rows.

These tables span periods. Each month stores only its own changes under its `as_of`, so it can be
recosted from exactly the state left by earlier months, and late-arriving input rows are picked up.
Each state row carries an `as_loaded` snapshot, which `get_changed_rows` uses to detect changes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns
from costbook.operators.keyed import aggregate_with_key_hash, lookup_join, upsert
from costbook.operators.lots import CHARGES

WORKING_COLUMNS = ("as_of", "given_period", "given_until", "as_loaded")

_LINK_KEY = ("doc_no", "lot_no")
_MARK_COLUMNS = ("ap_date", "allocated_flg", "as_of", "given_until")
_LINK_STATE_COLUMNS = ("ap_date", "lot_no", "allocated_flg")
_LOT_EVENT_COLUMNS = ("is_new", "is_received")


def _mutable_columns_struct(df: DataFrame) -> Column:
    names = (*_LINK_STATE_COLUMNS, "lot_receipts", *_LOT_EVENT_COLUMNS)
    return F.struct(*(name for name in names if name in df.columns))


def build_link_state(input_links: DataFrame, marks: DataFrame | None) -> DataFrame:
    """Apply marks from `build_link_marks` to the links, keeping the input period as `given_period`.

    Marks are keyed by invoice and lot, so they survive edits to a link's other columns. However, a
    link whose input period is later than any the mark covers is a new assignment and stays open.
    """
    null_date = "CAST(NULL AS date)"
    state = with_columns(
        input_links, given_period="ap_date", as_of=null_date, given_until=null_date
    )
    if marks is not None:
        sorted_marks_expr = (
            "sort_array(collect_list(struct(as_of, given_until, allocated_flg)))"
        )
        mark_history = with_columns(
            aggregate_with_key_hash(marks, _LINK_KEY, _marks=sorted_marks_expr),
            kind="'po'",
        )
        state = lookup_join(state, mark_history, ["kind", *_LINK_KEY], nulls_match=True)
        initial = F.struct(*_MARK_COLUMNS)
        state = with_columns(
            state,
            _link=F.coalesce(F.aggregate("_marks", initial, _apply_mark), initial),
        )
        state = with_columns(
            state, **{name: f"_link.{name}" for name in _MARK_COLUMNS}
        ).drop("_marks", "_link")
    return with_columns(state, as_loaded=_mutable_columns_struct(state))


def _apply_mark(link: Column, mark: Column) -> Column:
    is_covered = F.coalesce("given_period", mark.as_of) <= mark.given_until
    in_period = (link.ap_date == mark.as_of) | (
        is_covered & ~link.allocated_flg.eqNullSafe(1)
    )
    updated = F.struct(
        mark.as_of.alias("ap_date"),
        *(mark[name].alias(name) for name in _MARK_COLUMNS[1:]),
    )
    return F.when(in_period, updated).otherwise(link)


def build_link_marks(state: DataFrame, period: date) -> DataFrame:
    """Build one mark (change record) per invoice and lot with links flagged or reset in `period`.

    Open links with an input period up to `given_until` have moved into the period; null means none
    moved. All links now in the period take the mark's `allocated_flg`.
    """
    new_cutoff = F.when(
        F.col("allocated_flg") == 1, F.greatest("given_period", F.lit(period))
    )
    previous_cutoff = F.when(F.col("as_of") == period, F.col("given_until"))
    cutoff = F.max(F.greatest(new_cutoff, previous_cutoff))
    grouped_links = get_changed_rows(state, period).groupBy(*_LINK_KEY)
    return grouped_links.agg(
        *alias_columns(given_until=cutoff, allocated_flg="max(allocated_flg)")
    )


def build_register_state(
    input_lots: DataFrame, changes: DataFrame | None, period: date | None
) -> DataFrame:
    """Build the lot register, with `is_new` and `is_received` relative to `period`.

    Charge settlement periods always come from the input, since an accountant can enter them at any
    time.
    """
    state = input_lots
    if changes is not None:
        latest_changes = aggregate_with_key_hash(
            changes, ["lot_no"], lot=F.max_by(F.struct("*"), "as_of")
        )
        settlement_columns = [charge.settled_in for charge in CHARGES]
        updates = latest_changes.select("lot.*").drop(*settlement_columns)
        state = upsert(
            input_lots,
            lookup_join(
                updates, input_lots.select("lot_no", *settlement_columns), ["lot_no"]
            ),
            ["lot_no"],
        )
    in_period = F.col("as_of") == period
    state = with_columns(
        state,
        **{
            name: (F.col(name) & in_period).eqNullSafe(True)
            for name in _LOT_EVENT_COLUMNS
        },
    )
    return with_columns(state, as_loaded=_mutable_columns_struct(state))


def get_changed_rows(state: DataFrame, period: date) -> DataFrame:
    """Return the rows changed since the state was loaded, or earlier in the same period."""
    return state.filter(
        (F.col("as_of") == period)
        | ~_mutable_columns_struct(state).eqNullSafe(F.col("as_loaded"))
    )
