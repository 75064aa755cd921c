"""Audit history of stored lines, reconstructed from group snapshots and the change log.

Jobs do not write their own audit trail. Every snapshot (`edition`) of the narrow groups table is
retained, so diffing two snapshots shows which groups of lines were rebooked, posted or reset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.money import total
from costbook.operators.daybook import GROUP_KEY, line_label
from costbook.operators.documents import DocumentTable, normalize_lines
from costbook.operators.keyed import lookup_join, window_with_key_hash

# Group events and their conditions, in the order they occur within one snapshot.
_GROUP_EVENT_CONDITIONS = {
    "entered": "before IS NULL",
    "reset": "before.posted AND NOT posted",
    "rebooked": "before IS NOT NULL AND NOT before.ap_date <=> ap_date",
    "posted": "posted AND NOT before.posted",
    "archived": "in_archive AND gone_in IS NOT NULL",
}
_STEP_COLUMNS = ("edition", "event", "ap_date", "from_ap_date")

# The sign of each roll-forward metric's contribution to a period's line count.
_EVENT_SIGNS = {
    "loaded": 1,
    "moved_in": 1,
    "moved_out": -1,
    "withdrawn": -1,
    "archived": -1,
}


def build_group_events(
    snapshots: DataFrame, snapshot_ids: Sequence[int], archived: DataFrame
) -> DataFrame:
    """Return one row per group event, with its `edition`, `ap_date` and `line_count` at the time.

    `snapshots` holds the groups of every snapshot in `snapshot_ids`, and `archived` holds the keys
    of archived groups. A rebooking also records its previous period as `from_ap_date`.
    """
    group_window = window_with_key_hash(*GROUP_KEY).orderBy("edition")
    later_ids = F.filter(
        F.lit(list(snapshot_ids)).cast("array<int>"), lambda n: n > F.col("edition")
    )
    transitions = with_columns(
        with_columns(snapshots, posted="allocated_flg <=> 1"),
        before=F.lag(F.struct("ap_date", "posted")).over(group_window),
        gone_in=F.when(
            F.lead("edition").over(group_window).isNull(), F.array_min(later_ids)
        ),
    )
    archived_keys = with_columns(archived.select(*GROUP_KEY), in_archive="true")
    cases = ", ".join(
        f"IF({condition}, '{event}', NULL)"
        for event, condition in _GROUP_EVENT_CONDITIONS.items()
    )
    event_col = F.explode(F.expr(f"array_compact(array({cases}))"))
    events = with_columns(
        lookup_join(transitions, archived_keys, GROUP_KEY).withColumn(
            "event", event_col
        ),
        edition="IF(event = 'archived', gone_in, edition)",
        ap_date="IF(event = 'reset', before.ap_date, ap_date)",
        from_ap_date="IF(event = 'rebooked', before.ap_date, NULL)",
    )
    return events.select(*GROUP_KEY, "given_period", *_STEP_COLUMNS, "line_count")


def _join_group_events(
    versions: DataFrame, change_log: DataFrame, group_events: DataFrame
) -> DataFrame:
    """Join each line version to the events of its group that occurred while it was a member."""
    join_keys = ["line_key", "batch"]
    accepted = change_log.filter("NOT refused")
    version_ends = accepted.selectExpr(*join_keys, "edition AS ended_in")
    causes = accepted.selectExpr("line_key", "edition AS batch", "change AS cause")
    enriched = lookup_join(
        lookup_join(versions.drop("ap_date"), version_ends, join_keys),
        causes,
        join_keys,
    )
    events_by_group = group_events.groupBy(*GROUP_KEY).agg(
        F.collect_list(F.struct(*_STEP_COLUMNS)).alias("steps")
    )
    version_events = lookup_join(enriched, events_by_group, GROUP_KEY, "inner").select(
        "*", F.inline("steps")
    )
    return with_columns(
        version_events.filter("ended_in IS NULL OR edition < ended_in"),
        event="IF(event = 'entered', coalesce(cause, 'loaded'), event)",
    ).filter("event != 'regrouped'")


def build_line_events(
    table: DocumentTable,
    versions: DataFrame,
    change_log: DataFrame,
    group_events: DataFrame,
) -> DataFrame:
    """Return one row per `line` and `event`, numbered by `step`, with the content at the time.

    The events are `loaded`, `rebooked`, `posted`, `reset`, `edited`, `withdrawn`, `edit_refused`,
    `withdrawal_refused` and `archived`. A line ingested as already posted has no `posted` event.
    """
    refusal_event = "IF(change = 'edited', 'edit_refused', 'withdrawal_refused')"
    log_events = with_columns(
        change_log.filter("refused OR change = 'withdrawn'"),
        event=f"IF(refused, {refusal_event}, change)",
        from_ap_date="CAST(NULL AS date)",
    )
    events = union_all(
        normalize_lines(
            table,
            df,
            line_label(table).alias("line"),
            "edition",
            "event",
            "from_ap_date",
        )
        for df in (_join_group_events(versions, change_log, group_events), log_events)
    )
    event_order = F.array_position(F.lit(list(_GROUP_EVENT_CONDITIONS)), F.col("event"))
    step = F.row_number().over(
        window_with_key_hash("line").orderBy("edition", event_order)
    )
    return events.select(
        "line",
        step.alias("step"),
        *_STEP_COLUMNS,
        "doc_kind",
        "doc_date",
        "warehouse_code",
        "item_color",
        "qty",
    )


def line_roll_forward(
    group_events: DataFrame, change_log: DataFrame, groups: DataFrame
) -> DataFrame:
    """Reconcile each period's loaded line count with the `live` count of its current groups.

    An edited line counts as loaded once. `unexplained` is the actual count minus the expected
    count, so it is 0 unless lines have been lost or duplicated.
    """

    def select_metric(
        df: DataFrame, metric: str, count_expr: str, period_col: str = "ap_date"
    ) -> DataFrame:
        return df.selectExpr(
            f"{period_col} AS ap_date",
            f"'{metric}' AS figure",
            f"{count_expr} AS lines",
        )

    rebookings = group_events.filter("event = 'rebooked'")
    accepted = change_log.filter("NOT refused")
    metric_dfs = [
        select_metric(group_events.filter("event = 'entered'"), "loaded", "line_count"),
        select_metric(accepted.filter("change != 'withdrawn'"), "loaded", "-1L"),
        select_metric(rebookings, "moved_in", "line_count"),
        select_metric(rebookings, "moved_out", "line_count", "from_ap_date"),
        select_metric(accepted.filter("change = 'withdrawn'"), "withdrawn", "1L"),
        select_metric(
            group_events.filter("event = 'archived'"), "archived", "line_count"
        ),
        select_metric(groups, "live", "line_count"),
    ]
    sums = {
        metric: total("lines", f"figure = '{metric}'")
        for metric in (*_EVENT_SIGNS, "live")
    }
    expected_count = " + ".join(
        f"{sign} * {metric}" for metric, sign in _EVENT_SIGNS.items()
    )
    totals = union_all(metric_dfs).groupBy("ap_date").agg(*alias_columns(**sums))
    return with_columns(totals, unexplained=f"live - ({expected_count})")
