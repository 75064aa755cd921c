"""Versioned storage for the lines of one document table.

Each line is stored once under a permanent key and inherits its period and posted flag from its
group (see `operators.daybook`). An edit appends a new version and logs the previous one.

Each change is committed as a numbered edition. Its groups are written last and act as the commit
marker for its other writes, so a failure at any point leaves the previous edition in effect.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from datetime import date
from functools import lru_cache, partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.config import NON_STOCK_PATTERNS
from costbook.functions.columns import (
    with_columns,
    create_single_row_df,
    align_to_schema,
)
from costbook.functions.dates import booked_to, in_periods
from costbook.jobs import outputs
from costbook.operators import daybook
from costbook.operators.daybook import ChangeSet
from costbook.operators.documents import DocumentTable
from costbook.operators.keyed import with_hash_join_hint
from costbook.session import run_in_parallel
from costbook.sources.store import Table, TableStore

# Built-in origins of lines and changes. Any other origin is a delivery name.
SOURCE = "source"
CORRECTIONS = "corrections"
SCREENING = "screening"

# Estimated stored bytes per group joined to the lines. Non-key columns compress to almost nothing.
_GROUP_BYTES = 8


class Daybook:
    """Reads and updates the stored lines of one document table."""

    def __init__(self, store: TableStore, table: DocumentTable) -> None:
        self.store = store
        self.table = table
        self.tables = outputs.DAYBOOKS[table]
        self._writing = threading.Lock()
        self._groups_in = lru_cache(1)(
            lambda edition: store.read(self.tables.groups, edition).drop("edition")
        )

    def editions(self) -> list[int]:
        """Return the committed edition numbers, in ascending order."""
        return sorted(
            int(edition) for (edition,) in self.store.slices(self.tables.groups)
        )

    def entries(self, table: Table) -> list[tuple]:
        """Return the table's partitions that belong to committed editions, oldest first."""
        partitions = [
            (int(edition), *rest) for edition, *rest in self.store.slices(table)
        ]
        committed = set(self.editions()) if partitions else ()
        return sorted(
            (partition for partition in partitions if partition[0] in committed),
            key=lambda p: p[0],
        )

    def origins(self) -> set[str]:
        """Return the distinct origins of all committed lines."""
        return {origin for _, origin in self.entries(self.tables.lines)}

    def patterns(self) -> tuple[str, ...]:
        """Return the non-stock patterns currently used to group the lines."""
        partitions = self.entries(self.tables.screening)
        if not partitions:
            return NON_STOCK_PATTERNS
        return tuple(
            self.store.read(self.tables.screening, *partitions[-1]).first().patterns
        )

    def groups(self, pending: ChangeSet = ChangeSet()) -> DataFrame:
        """Return the groups of all active lines, with any `pending` changes applied."""
        latest_edition = max(self.editions(), default=0)
        groups = self._groups_in(latest_edition)
        if pending.added is not None:
            added = daybook.prepare_batch(
                self.table, pending.added, latest_edition + 1, self.patterns()
            )
            pending = ChangeSet(added, pending.logged)
        return daybook.apply_group_changes(self.table, groups, pending)

    def versions(self) -> DataFrame:
        """Return every committed version of every line, including those no longer active."""
        return self._completed(self.tables.lines)

    def change_log(self) -> DataFrame:
        """Return the previous values of edited and withdrawn lines, plus any rejected changes."""
        return self._completed(self.tables.change_log)

    def _completed(self, table: Table) -> DataFrame:
        editions = [edition for edition, _ in self.entries(table)]
        return self.store.read(table).filter(F.col(table.partitions[0]).isin(editions))

    def lines(self, period: date | None = None) -> DataFrame:
        """Return the active lines, optionally only those booked to `period`."""
        groups = self.groups()
        return self.lines_of(
            groups.filter(booked_to(period)) if period else groups, mostly=period
        )

    def lines_of(
        self, groups: DataFrame, *extra_columns: str, mostly: date | None = None
    ) -> DataFrame:
        """Return the lines in `groups` with the groups' `extra_columns`, pruning other partitions.

        `mostly` is the source period that holds most of the lines. It is scanned separately, since
        sharing a scan with sparsely matching months would skew its lines onto a few tasks. The
        other months are filtered to their groups' date ranges before the join.

        One group may hold most of a month's lines, so lines are never sorted by group.
        """
        by_period = groups.groupBy("given_period")
        period_stats = by_period.agg(
            F.collect_set("batch"), daybook.date_span(), F.count("*")
        ).collect()
        partition_predicates = (
            in_periods([month], "given_period") & F.col("batch").isin(batches)
            for month, batches, *_ in period_stats
        )
        partition_filter = reduce(or_, partition_predicates, F.lit(False))
        versions = self.store.read(self.tables.lines).filter(partition_filter)
        if mostly and len(period_stats) > 1:
            is_main_period = in_periods([mostly], "given_period")
            other_period_predicates = (
                in_periods([month], "given_period")
                & daybook.is_within_date_span(self.table, span)
                for month, _, span, _ in period_stats
                if month != mostly
            )
            versions = versions.filter(is_main_period).union(
                versions.filter(~is_main_period & reduce(or_, other_period_predicates))
            )
        if self.entries(self.tables.change_log):
            versions = daybook.drop_superseded_versions(
                versions, self.change_log().filter(partition_filter)
            )
        estimated_bytes = _GROUP_BYTES * sum(count for *_, count in period_stats)
        return daybook.get_group_lines(
            self.table,
            versions,
            with_hash_join_hint(groups, estimated_bytes),
            extra_columns,
        )

    def archived_lines(self) -> DataFrame:
        """Return the archived lines, with the period and posted flag they had when archived."""
        is_archived = in_periods(self.store.months(outputs.ARCHIVE_RECORD))
        return self.store.read(outputs.ARCHIVE[self.table]).filter(is_archived)

    def rebook(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `transform` to the groups and commit the result. No lines are read or written."""
        with self._writing:
            self.store.replace(
                self.tables.groups, transform(self.groups()), self._next_edition()
            )

    def enter(
        self,
        origin: str,
        changes: ChangeSet,
        *extra_writers: Callable[[int], None],
        patterns: Sequence[str] | None = None,
    ) -> None:
        """Commit `changes` as one edition, passing its number to each of the `extra_writers`."""
        patterns = self.patterns() if patterns is None else patterns
        with self._writing:
            edition = self._next_edition()

            def write_partition(table: Table, df: DataFrame | None) -> DataFrame | None:
                if df is None:
                    return None
                if table is self.tables.lines:
                    df = daybook.prepare_batch(self.table, df, edition, patterns)
                self.store.replace(
                    table, align_to_schema(df, table.columns), edition, origin
                )
                return self.store.read(table, edition)

            added, logged, *_ = run_in_parallel(
                self.store.spark,
                partial(write_partition, self.tables.lines, changes.added),
                partial(write_partition, self.tables.change_log, changes.logged),
                *(partial(writer, edition) for writer in extra_writers),
            )
            groups = daybook.apply_group_changes(
                self.table, self.groups(), ChangeSet(added, logged)
            )
            self.store.replace(self.tables.groups, groups, edition)

    def screen_by(self, patterns: Sequence[str]) -> None:
        """Switch to these non-stock patterns, regrouping only lines whose classification changes."""
        if set(patterns) == set(self.patterns()):
            return
        is_unpostable = daybook.is_unpostable(self.table, patterns)
        reclassified = self.lines().filter(is_unpostable != F.col("set_aside"))
        changes = ChangeSet(
            reclassified,
            with_columns(reclassified, change="'regrouped'", refused="false"),
        )
        patterns_col = F.lit(list(patterns)).cast("array<string>").alias("patterns")
        patterns_df = create_single_row_df(self.store.spark, patterns_col)
        write_patterns = partial(self.store.replace, self.tables.screening, patterns_df)
        self.enter(SCREENING, changes, write_patterns, patterns=patterns)

    def _next_edition(self) -> int:
        """Return the next edition number, skipping any used by uncommitted partial writes."""
        used_editions = (
            int(partition[0])
            for table in self.tables
            for partition in self.store.slices(table)
        )
        return max(used_editions, default=0) + 1
