"""Incremental ingestion: detect source inserts, updates and deletes without reading unchanged data.

A manifest records each input file's size, modification time, and line count and checksum per period.

- Files that have already been ingested are skipped.
- Lines in an additional file are inserts, even if they are identical to stored lines.
- If files were rewritten or removed, their control totals are compared with those of the replacement
  files. Only periods whose totals differ are matched line by line (`operators.copies`).

A line deleted from the source is withdrawn, unless its source period has been archived, which is
determined solely by the archive record. A change to a posted line in a closed month is rejected and
logged for settlement in an open month. If an entire closed month is missing from the source, the
load fails until that month is archived, because settlement would reverse all of its postings.

A source that is not a directory of files is treated as a single file rewritten on every load.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from costbook.errors import InputError
from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.dates import in_periods
from costbook.functions.digests import checksum
from costbook.jobs import outputs
from costbook.jobs.daybook import SOURCE, Daybook
from costbook.operators import copies
from costbook.operators.daybook import ChangeSet, as_new_lines, content_digest
from costbook.sources.inputs import (
    InputFile,
    Tables,
    list_input_files,
    normalise_path,
    read_files,
)
from costbook.sources.parquet import can_write_unsorted
from costbook.sources.scratch import materialize

# A set of periods, or None for all periods. Inside the set, None matches lines with a null period.
Periods = frozenset[date | None] | None
Totals = dict[date | None, tuple[int, int]]

LEFTOVERS = ("old", "late")

_LINE_SUMMARY_COLUMNS = ("given_period", "digest", "dated", "place")
_CONTROL_TOTAL_FIELDS = {
    "given_period": pa.date32(),
    "line_count": pa.int64(),
    "checksum": pa.decimal128(38),
}
_MANIFEST_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "bytes": pa.int64(),
        "modified": pa.int64(),
        "periods": pa.list_(pa.date32()),
        "totals": pa.list_(pa.struct(_CONTROL_TOTAL_FIELDS)),
    }
)


def _union_periods(some: Periods, others: Periods) -> Periods:
    return None if some is None or others is None else some | others


def _build_period_filter(periods: Periods) -> Column:
    return F.lit(True) if periods is None else in_periods(periods)


def _merge_totals(partial_totals: Iterable[Totals]) -> Totals:
    merged: Totals = {}
    for totals in partial_totals:
        for period, (line_count, period_checksum) in totals.items():
            running_count, running_checksum = merged.get(period, (0, 0))
            merged[period] = (
                running_count + line_count,
                running_checksum + period_checksum,
            )
    return merged


@dataclass(frozen=True)
class _ManifestEntry:
    """The periods a file has been scanned for, and the control totals of the matching lines."""

    periods: Periods = frozenset()
    totals: Totals = field(default_factory=dict)


def _read_manifest(daybook: Daybook) -> dict[InputFile, _ManifestEntry]:
    partitions = daybook.entries(daybook.tables.files)
    rows = (
        daybook.store.read(daybook.tables.files, *partitions[-1]).collect()
        if partitions
        else []
    )
    return {
        InputFile(row.path, row.bytes, row.modified): _ManifestEntry(
            None if row.periods is None else frozenset(row.periods),
            {
                period: (line_count, int(period_checksum))
                for period, line_count, period_checksum in row.totals
            },
        )
        for row in rows
    }


def _write_manifest(
    daybook: Daybook, manifest: dict[InputFile, _ManifestEntry], edition: int
) -> None:
    rows = [
        {
            **file._asdict(),
            "periods": None if entry.periods is None else list(entry.periods),
            "totals": [
                (period, n, Decimal(period_checksum))
                for period, (n, period_checksum) in entry.totals.items()
            ],
        }
        for file, entry in manifest.items()
    ]
    manifest_df = daybook.store.spark.createDataFrame(
        pa.Table.from_pylist(rows, _MANIFEST_SCHEMA)
    )
    daybook.store.replace(daybook.tables.files, manifest_df, edition)


def _check_no_missing_months(
    table_name: str, matches: DataFrame, change_log: DataFrame
) -> None:
    """Raise `InputError` if an entire closed month is missing from the source.

    A month whose lines were all updated in place has no exact matches either, but is not missing.
    """
    known_by_period = matches.filter("line_key IS NOT NULL").groupBy("given_period")
    unmatched_months = known_by_period.agg(
        *alias_columns(lost="count(*) > 1 AND count(place) = 0")
    ).filter("lost")
    months_with_deletes = unmatched_months.join(
        change_log.filter("change = 'withdrawn'"), "given_period", "left_semi"
    )
    if month := months_with_deletes.join(
        change_log.filter("refused"), "given_period", "left_semi"
    ).first():
        raise InputError(
            f"{table_name} has lost every line of {month.given_period}; archive that first"
        )


class IncrementalLoad:
    """The diff between an input table and its daybook. Nothing is stored until `commit` is called.

    Covers `periods` (None for all) and, unless `only` is set, every previously ingested period.
    Lines of the months listed in `archiving` may already have been deleted from the source.

    If the source deletes lines of an archived month while its new files contain other lines identical
    to known ones, those lines are ambiguous. The caller must set `leftovers` to say whether they were
    already ingested ("old") or are late-arriving ("late").
    """

    def __init__(
        self,
        daybook: Daybook,
        inputs: Tables,
        closed_months: Callable[[], set[date]],
        periods: Collection[date] | None = None,
        only: bool = False,
        archiving: Collection[date] = (),
        leftovers: str | None = None,
    ) -> None:
        self._daybook = daybook
        self._inputs = inputs
        self._closed_months = closed_months
        self._table = daybook.table
        self._released = {*daybook.store.months(outputs.ARCHIVE_RECORD), *archiving}
        self._leftovers = leftovers
        self._before = _read_manifest(daybook)
        ingested_periods = (
            () if only else (entry.periods for entry in self._before.values())
        )
        self._wanted = reduce(
            _union_periods,
            ingested_periods,
            None if periods is None else frozenset(periods),
        )
        self._gone = dict(self._before)
        self._present = {
            file: (
                self._gone.pop(file, _ManifestEntry())
                if file.path
                else _ManifestEntry()
            )
            for file in list_input_files(inputs, self._table.name)
        }
        self._lost = _merge_totals(
            self._part(entry, wanted=True) for entry in self._gone.values()
        )

    def _part(self, entry: _ManifestEntry, wanted: bool) -> Totals:
        return {
            period: totals
            for period, totals in entry.totals.items()
            if (self._wanted is None or period in self._wanted) == wanted
        }

    def _read(self, files: list[InputFile], predicate: Column) -> DataFrame:
        lines = as_new_lines(
            read_files(self._inputs, self._table.name, files, predicate)
        )
        return with_columns(
            lines, digest=content_digest(self._table), dated=self._table.dated
        )

    @cached_property
    def _unseen(self) -> DataFrame | None:
        """Lines of the requested periods, from files not yet scanned for those periods."""
        files_by_scanned_periods = defaultdict(list)
        for file, entry in self._present.items():
            if _union_periods(entry.periods, self._wanted) != entry.periods:
                files_by_scanned_periods[entry.periods].append(file)
        dfs = [
            self._read(
                files,
                _build_period_filter(self._wanted)
                & ~_build_period_filter(scanned_periods),
            )
            for scanned_periods, files in files_by_scanned_periods.items()
        ]
        return union_all(dfs) if dfs else None

    @cached_property
    def _unseen_totals(self) -> list[Row]:
        if self._unseen is None:
            return []
        aggregates = alias_columns(lines="count(*)", total=checksum("digest"))
        return (
            self._unseen.groupBy("place.file", "uri", "given_period")
            .agg(*aggregates)
            .collect()
        )

    @cached_property
    def _found(self) -> dict[str, Totals]:
        """Control totals of the newly scanned lines, keyed by file path."""
        totals_by_path = {normalise_path(file.path): {} for file in self._present}
        for _, uri, period, line_count, period_checksum in self._unseen_totals:
            totals_by_path[normalise_path(uri, encoded=True)][period] = (
                line_count,
                int(period_checksum),
            )
        return totals_by_path

    @cached_property
    def _manifest(self) -> dict[InputFile, _ManifestEntry]:
        deferred = {
            file: self._part(entry, wanted=False) for file, entry in self._gone.items()
        }
        manifest = {
            file: _ManifestEntry(frozenset(totals), totals)
            for file, totals in deferred.items()
            if totals
        }
        for file, entry in self._present.items():
            entry = manifest.get(file, entry)
            merged_totals = entry.totals | self._found[normalise_path(file.path)]
            manifest[file] = _ManifestEntry(
                _union_periods(entry.periods, self._wanted), merged_totals
            )
        return manifest

    @cached_property
    def _rewritten(self) -> set[date | None]:
        """Periods whose control totals differ between the removed files and their replacements."""
        new_totals = _merge_totals(self._found.values()) if self._lost else {}
        return {
            period
            for period, old_totals in self._lost.items()
            if new_totals.get(period) != old_totals
        }

    def _known(self) -> DataFrame:
        """Return the previous source lines of the rewritten periods, as last matched or inserted."""
        positions_table, dfs = self._daybook.tables.places, []
        last_matched_editions = {
            period: edition
            for edition, period in self._daybook.entries(positions_table)
        }
        initial_versions = with_columns(
            self._daybook.versions().filter(
                f"origin = '{SOURCE}' AND line_key.batch = batch"
            ),
            dated=self._table.dated,
            place="struct(line_key.file, line_key.row)",
        )
        for period in self._rewritten:
            edition = last_matched_editions.get(period and str(period), 0)
            since_last_match = in_periods([period], "given_period") & (
                F.col("batch") >= edition
            )
            dfs += [
                initial_versions.filter(since_last_match),
                self._daybook.store.read(positions_table, edition, period),
            ]
        return union_all(df.select("line_key", *_LINE_SUMMARY_COLUMNS) for df in dfs)

    def _without_late_lines(self, matches: DataFrame) -> DataFrame:
        """Set `line_key` to null on late-arriving lines so that they no longer match known lines."""
        if self._leftovers == "old" or not self._released & self._rewritten:
            return matches
        in_new_file = F.col("place.file").isin(
            [row.file for row in self._unseen_totals]
        )
        matched_in_new_file = F.isnotnull("line_key") & in_new_file
        archived_by_period = matches.filter(
            in_periods(self._released, "given_period")
        ).groupBy("given_period")
        month_flags = archived_by_period.agg(
            F.bool_or(matched_in_new_file) & F.bool_or(F.isnull("place"))
        ).collect()
        ambiguous_months = [
            month for month, has_leftovers in month_flags if has_leftovers
        ]
        if ambiguous_months and self._leftovers != "late":
            raise InputError(
                f"{self._table.name} has dropped only some lines of {min(ambiguous_months)}; "
                f"load it, saying whether the leftovers are {' or '.join(LEFTOVERS)}"
            )
        is_late = matched_in_new_file & in_periods(ambiguous_months, "given_period")
        return with_columns(
            matches, line_key=F.when(is_late, None).otherwise(F.col("line_key"))
        )

    @cached_property
    def _matched(self) -> tuple[ChangeSet, DataFrame]:
        """The changes in the rewritten periods, and the current source positions of known lines."""
        daybook, periods = self._daybook, self._rewritten
        files = [
            file
            for file in self._present
            if periods & self._manifest[file].totals.keys()
        ]
        source = self._read(files, in_periods(periods))
        if not all(file.path for file in files):
            source = materialize(source)
        period_filter = in_periods(periods, "given_period")
        active = with_columns(
            daybook.lines_of(daybook.groups().filter(period_filter)), archived="false"
        )
        stored = union_all(
            [
                active,
                with_columns(
                    daybook.archived_lines().filter(period_filter), archived="true"
                ),
            ]
        )

        matches = materialize(
            copies.match_source_lines(
                self._known(), source.select(*_LINE_SUMMARY_COLUMNS), stored
            )
        )
        matches = self._without_late_lines(matches)
        in_archived_period = in_periods(self._released, "given_period")
        is_matched = F.isnotnull("line_key") & F.isnotnull("place")
        unmatched = matches.filter(
            ~is_matched & ~(in_archived_period & F.isnull("place"))
        )
        edit_matches = materialize(copies.match_edited_lines(unmatched))
        is_locked = in_periods(self._closed_months()) & F.expr("allocated_flg <=> 1")
        changes = copies.derive_source_changes(
            self._table, edit_matches, source, stored, is_locked | F.col("archived")
        )
        _check_no_missing_months(
            self._table.name, matches.filter(~in_archived_period), changes.logged
        )
        return changes, union_all([matches, edit_matches]).filter(is_matched)

    @cached_property
    def changes(self) -> ChangeSet:
        """The line changes that `commit` will apply."""
        inserts = []
        if self._unseen is not None:
            if (
                not self._lost
                or _merge_totals(self._found.values()).keys() - self._lost.keys()
            ):
                inserts.append(self._unseen.filter(~in_periods(self._lost)))
        rewrite_changes = self._matched[0] if self._rewritten else ChangeSet()
        if rewrite_changes:
            inserts.append(rewrite_changes.added)
        return ChangeSet(
            union_all(inserts) if inserts else None, rewrite_changes.logged
        )

    def _dealt_to_writers(self) -> ChangeSet:
        """Return `changes`, rebalanced by period if a task cannot keep one file open per period.

        Without the rebalance, each task would sort its entire share of a long history. Adaptive query
        execution splits large periods and coalesces small ones only up to the advisory partition size.
        """
        spark = self._daybook.store.spark
        changes = self.changes
        if changes.added is None or (
            self._wanted and can_write_unsorted(spark, len(self._wanted))
        ):
            return changes
        if can_write_unsorted(spark, len(self._rewritten.union(*self._found.values()))):
            return changes
        return ChangeSet(
            changes.added.hint("rebalance", "given_period"), changes.logged
        )

    def commit(self) -> None:
        """Write the changes together with the updated source positions and file manifest."""
        if not self.changes and self._manifest == self._before:
            return
        daybook = self._daybook

        def store_positions(edition: int) -> None:
            if self._rewritten:
                positions = with_columns(self._matched[1], edition=F.lit(edition))
                partitions = [(edition, period) for period in self._rewritten]
                daybook.store.replace_many(daybook.tables.places, positions, partitions)

        def store_manifest(edition: int) -> None:
            _write_manifest(daybook, self._manifest, edition)

        daybook.enter(SOURCE, self._dealt_to_writers(), store_positions, store_manifest)
