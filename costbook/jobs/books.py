"""Access to one company's input tables and all state that jobs have persisted for it."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.errors import ClosedPeriodError, InputError, StageOrderError
from costbook.functions.columns import (
    with_columns,
    alias_columns,
    align_to_schema,
    union_all,
)
from costbook.functions.dates import (
    add_months,
    booked_to,
    in_periods,
    timestamp_literal,
)
from costbook.functions.digests import checksum
from costbook.jobs import outputs
from costbook.jobs.daybook import Daybook
from costbook.jobs.intake import IncrementalLoad
from costbook.operators import changes, periods
from costbook.operators.daybook import (
    prepare_batch,
    as_new_lines,
    group_total_aggregates,
    build_groups,
    compute_stage_fingerprints,
    with_posting_stage,
    drop_superseded_versions,
)
from costbook.operators.deliveries import as_documents
from costbook.operators.documents import (
    ADJUSTMENTS,
    DELIVERED,
    DOCUMENT_TABLES,
    MOVEMENTS,
    RECEIPTS,
    SALES,
    DocumentTable,
    mark_allocated,
)
from costbook.operators.invoices import apply_stamps, apply_corrections
from costbook.operators.keyed import lookup_join, upsert
from costbook.operators.periods import SETTING_KEY, Stage
from costbook.operators.validation import UNIQUE_KEYS, find_duplicate_keys
from costbook.plans.month import StoredMonth
from costbook.session import run_in_parallel
from costbook.sources.inputs import Tables, check_schema, override_tables, read_tables
from costbook.sources.schemas import INPUT_COLUMNS
from costbook.sources.store import Table, TableStore

# The ledger change class written by each posting stage.
STAGE_CLASSES = {Stage.INBOUND: "Increase", Stage.OUTBOUND: "Decrease"}

# The document tables that each stage posts lines from.
STAGE_TABLES = {
    Stage.INBOUND: (RECEIPTS, ADJUSTMENTS),
    Stage.OUTBOUND: (SALES, MOVEMENTS),
    Stage.VALUATION: (ADJUSTMENTS, MOVEMENTS),
}
_MAX_REPORTED_KEYS = 10


class Books:
    """Read-only input tables plus a table store for all results and corrections.

    The inputs may change over time. Reads include source changes that have not been loaded yet,
    and jobs that write load those changes first.

    In `trial` mode the books are a sandbox, so closed months can be modified freely.
    """

    def __init__(self, inputs: Tables, store: TableStore, trial: bool = False) -> None:
        self.inputs = inputs
        self.store = store
        self.spark = store.spark
        self.trial = trial
        self._finishing = threading.Lock()
        self._daybooks = {table: Daybook(store, table) for table in outputs.DAYBOOKS}
        self._corrected_invoices: dict[int, DataFrame] = {}

    @classmethod
    def at(
        cls, spark: SparkSession, data_dir: str, books_dir: str, trial: bool = False
    ) -> Books:
        """Open the books stored in `books_dir`, with the Parquet tables in `data_dir` as inputs."""
        return cls(
            read_tables(spark, data_dir, verify=True),
            TableStore(spark, books_dir),
            trial,
        )

    def check_schemas(self, table_names: Iterable[str]) -> None:
        """Raise InputError unless the named inputs have their declared columns."""

        def check_table(name: str) -> None:
            check_schema(name, self.inputs[name])

        run_in_parallel(
            self.spark, *(partial(check_table, name) for name in table_names)
        )

    def check_keys(self, table_names: Iterable[str]) -> None:
        """Raise InputError if any of the named master, rate or rule tables has duplicate keys."""
        duplicates = find_duplicate_keys(
            self.inputs, [name for name in table_names if name in UNIQUE_KEYS]
        )
        examples = duplicates.orderBy("table", "key").take(_MAX_REPORTED_KEYS)
        if examples:
            details = "; ".join(f"{row.table} {row.key}" for row in examples)
            raise InputError(f"repeated keys, such as: {details}")

    def settings(self, reopening: date | None = None) -> DataFrame:
        """Return the input settings, upserted with those that jobs carried forward or recorded.

        Settings carried forward into the `reopening` month are excluded.
        """
        source = with_columns(
            self.inputs["period_settings"], origin="'input'", closed_here="false"
        )
        if not self.store.holds(outputs.SETTINGS):
            return source
        overrides = self.store.read(outputs.SETTINGS).filter("origin != 'input'")
        if reopening:
            overrides = overrides.filter(
                (F.col("origin") == "recorded") | ~booked_to(reopening)
            )
        source_periods = source.filter("kind = 'period'").groupBy("kind", "ap_date")
        overrides = lookup_join(
            overrides,
            source_periods.agg(*alias_columns(entered="struct(max(closed) AS closed)")),
            ["kind", "ap_date"],
        )
        overrides = with_columns(
            overrides,
            closed="IF(closed_here OR entered IS NULL, closed, entered.closed)",
        )
        return upsert(source, overrides.drop("entered"), SETTING_KEY)

    def update_calendar(self, *months: date, **values: int) -> None:
        """Update the calendar rows of the given months, skipping months that have no row."""
        updated = periods.update_calendar(
            self.settings(), *months, origin="recorded", **values
        )
        self.store.replace(outputs.SETTINGS, updated)

    def closed_months(self) -> set[date]:
        """Return the months that are closed in the inputs or were closed in these books."""
        closed = self.inputs["period_settings"].filter("kind = 'period' AND closed = 1")
        if self.store.holds(outputs.SETTINGS):
            closed = union_all(
                [closed, self.store.read(outputs.SETTINGS).filter("closed_here")]
            )
        return {month for (month,) in closed.select("ap_date").collect()}

    def open_months(self) -> set[date]:
        """Return the months that are open in the period calendar."""
        return {
            row.ap_date for row in periods.get_open_periods(self.settings()).collect()
        } - {None}

    def archived_months(self) -> list[date]:
        """Return the months whose lines have been archived."""
        return self.store.months(outputs.ARCHIVE_RECORD)

    def require_open(
        self, months: Collection[date], allow_closed: bool = False
    ) -> None:
        """Raise StageOrderError if any month is archived, or ClosedPeriodError if any is closed.

        Closed months are accepted with `allow_closed` or in trial mode.
        """
        if archived := set(months).intersection(self.archived_months()):
            raise StageOrderError(
                f"{min(archived)} is archived and can no longer be changed"
            )
        if not (allow_closed or self.trial) and (
            closed := self.closed_months() & set(months)
        ):
            raise ClosedPeriodError(f"{min(closed)} is closed")

    def require_changeable(self, period: date, allow_closed: bool = False) -> None:
        """Call `require_open` for a period and the later costed months a change would invalidate."""
        dependent_months = (month for month in self.started_months() if month > period)
        self.require_open([period, *dependent_months], allow_closed)

    def run_stage(
        self, period: date, stage: Stage, *writers: Callable[[], None]
    ) -> None:
        """Write a stage's outputs and line totals, mark its lines as posted, then mark it complete.

        Two stages may run concurrently.
        """
        warehouses = self.inputs["warehouse_master"]
        stage_filter = booked_to(period) & (F.col("stage") == stage.name)
        daybooks = self.daybooks_in_use(STAGE_TABLES[stage])

        def write_totals() -> None:
            staged = with_posting_stage(
                union_all(book.groups() for book in daybooks), warehouses
            )
            sums = staged.filter(stage_filter).agg(*group_total_aggregates())
            totals = with_columns(sums, stores=self._stores_checksum())
            self.store.replace(outputs.STAGE_INPUTS, totals, period, stage.name)

        def mark_posted(groups: DataFrame) -> DataFrame:
            return mark_allocated(with_posting_stage(groups, warehouses), stage_filter)

        run_in_parallel(self.spark, *writers, write_totals)
        run_in_parallel(
            self.spark, *(partial(book.rebook, mark_posted) for book in daybooks)
        )
        done_flag = periods.stage_flags([stage], done=True)
        with self._finishing:
            settings = self.store.read(outputs.SETTINGS)
            self.store.replace(
                outputs.SETTINGS, periods.update_calendar(settings, period, **done_flag)
            )

    def _stores_checksum(self) -> Column:
        stores = self.inputs["warehouse_master"].filter("store_type IS NOT NULL")
        return stores.agg(checksum("xxhash64(warehouse_code)")).scalar()

    def stores_changed(self, period: date) -> bool:
        """Return whether the set of stores with a store type changed since a period's stage ran."""
        checksum_matches = F.col("stores").eqNullSafe(self._stores_checksum())
        return (
            not self.store.read(outputs.STAGE_INPUTS, period)
            .filter(~checksum_matches)
            .isEmpty()
        )

    def outdated_stages(self, staged_groups: DataFrame) -> dict[date, set[Stage]]:
        """Return, per month, the stages whose input fingerprint differs from `staged_groups`."""
        current = compute_stage_fingerprints(staged_groups).toDF(
            "ap_date", "stage", "lines_now", "sum_now"
        )
        joined = lookup_join(
            self.store.read(outputs.STAGE_INPUTS), current, ["ap_date", "stage"]
        )
        mismatches = joined.filter(
            "NOT (line_count <=> lines_now AND checksum <=> sum_now)"
        )
        stages_by_month = (
            mismatches.groupBy("ap_date").agg(F.collect_set("stage")).collect()
        )
        return {
            month: {Stage[name] for name in names} for month, names in stages_by_month
        }

    def lower_outdated_flags(self) -> None:
        """Reset the completion flags of stages whose stored lines have changed since they ran."""
        if self.store.slices(outputs.STAGE_INPUTS):
            groups = union_all(book.groups() for book in self.daybooks_in_use())
            staged = with_posting_stage(groups, self.inputs["warehouse_master"])
            self.lower_flags(self.outdated_stages(staged))

    def lower_flags(self, stale_stages: Mapping[date, set[Stage]]) -> None:
        """Mark each month's stale stages and its valuation incomplete, skipping closed months."""
        if not (any(stale_stages.values()) and self.store.holds(outputs.SETTINGS)):
            return
        completed_months = self._raised_flags()
        for month in filter(
            stale_stages.get, stale_stages.keys() - self.closed_months()
        ):
            stages = {*stale_stages[month], Stage.VALUATION}
            if stages_to_reset := [
                stage for stage in stages if month in completed_months[stage]
            ]:
                self.update_calendar(
                    month, **periods.stage_flags(stages_to_reset, done=False)
                )

    def _raised_flags(self) -> dict[Stage, list[date]]:
        """Return, per stage, the months that the stored calendar marks as complete.

        A flag alone does not prove that the stage ran, as it may come from the inputs. However, a
        stage resets its flag before its first write, so if output also exists, a job set the flag.
        """
        calendar_rows = periods.get_period_calendar(
            self.store.read(outputs.SETTINGS)
        ).collect()
        return {
            stage: [row.ap_date for row in calendar_rows if row[stage.value] == 1]
            for stage in Stage
        }

    def finished_stages(self, period: date) -> set[Stage]:
        """Return the stages whose output is fully written and up to date with earlier months."""
        has_valid_output = {
            Stage.INBOUND: self._follows_earlier_months(
                outputs.POSTED[RECEIPTS], period
            ),
            Stage.OUTBOUND: self.store.holds(
                outputs.LEDGER, period, STAGE_CLASSES[Stage.OUTBOUND]
            ),
            Stage.VALUATION: self._follows_earlier_months(
                outputs.POOL_INVENTORY, period
            ),
        }
        if not any(has_valid_output.values()):
            return set()
        return {
            stage
            for stage, completed_months in self._raised_flags().items()
            if has_valid_output[stage] and period in completed_months
        }

    def _follows_earlier_months(self, table: Table, period: date) -> bool:
        """Return whether the period's partition exists and no earlier month was written after it."""
        revisions = {
            month: revision for (month,), revision in self.store.slices(table).items()
        }
        months_through_period = [month for month in revisions if month <= str(period)]
        return max(months_through_period, key=revisions.get, default=None) == str(
            period
        )

    def started_months(self) -> list[date]:
        """Return the months that have ledger postings from any stage, in ascending order."""
        return self.store.months(outputs.LEDGER)

    def rules(self, reopening: date | None = None) -> DataFrame:
        """Return all periods' impairment rules, except those seeded in the `reopening` month."""
        source = with_columns(self.inputs["impairment_rules"], seeded="false")
        rules = self.store.overlay(outputs.RULES, source)
        return (
            rules.filter(~(booked_to(reopening) & F.col("seeded")))
            if reopening
            else rules
        )

    def daybook(self, table: DocumentTable) -> Daybook:
        """Return the daybook that stores a document table's lines."""
        return self._daybooks[table]

    def daybooks_in_use(
        self, tables: Iterable[DocumentTable] = DOCUMENT_TABLES
    ) -> list[Daybook]:
        """Return the daybooks for `tables`, plus the `DELIVERED` daybook if it has any commits."""
        delivered = [DELIVERED] if self.daybook(DELIVERED).editions() else []
        return [self.daybook(table) for table in (*tables, *delivered)]

    def intake(
        self,
        table: DocumentTable,
        months: Collection[date] | None = None,
        **options: object,
    ) -> IncrementalLoad:
        """Build an `IncrementalLoad` of the source changes not yet in the table's daybook."""
        return IncrementalLoad(
            self.daybook(table), self.inputs, self.closed_months, months, **options
        )

    def catch_up(
        self,
        months: Collection[date] | None = None,
        tables: Iterable[DocumentTable] = DOCUMENT_TABLES,
        **options: object,
    ) -> None:
        """Commit an incremental load for each table, then reset the flags of stale stages."""

        def load_table(table: DocumentTable) -> None:
            self.intake(table, months, **options).commit()

        run_in_parallel(self.spark, *(partial(load_table, table) for table in tables))
        self.lower_outdated_flags()

    def documents(self, table: DocumentTable, period: date | None = None) -> DataFrame:
        """Return active lines with their booked periods and flags, optionally for one period.

        The result includes `given_period` and `line_key`. The key is null until a line is loaded.
        """
        if table is DELIVERED:
            lines = self.daybook(table).lines(period)
        elif not self.daybook(table).editions():
            lines = as_new_lines(self.inputs[table.name])
        else:
            lines = self.daybook(table).lines(period)
            pending = self.intake(table, period and [period]).changes
            if pending.logged is not None:
                lines = drop_superseded_versions(lines, pending.logged)
            if pending.added is not None:
                lines = union_all([lines, pending.added])
        lines = lines.select(*INPUT_COLUMNS[table.name], "given_period", "line_key")
        return lines.filter(booked_to(period)) if period else lines

    def staged_groups(self, patterns: Sequence[str]) -> DataFrame:
        """Return the line groups of all `documents`, each with its posting `stage`, if any."""

        def get_groups(book: Daybook) -> DataFrame:
            table = book.table
            if set(patterns) != set(book.patterns()):
                return build_groups(
                    table, prepare_batch(table, self.documents(table), 0, patterns)
                )
            return (
                book.groups()
                if table is DELIVERED
                else book.groups(self.intake(table).changes)
            )

        group_dfs = run_in_parallel(
            self.spark, *(partial(get_groups, book) for book in self.daybooks_in_use())
        )
        return with_posting_stage(union_all(group_dfs), self.inputs["warehouse_master"])

    def tables(self, period: date | None = None, caught_up: bool = False) -> Tables:
        """Return the inputs with stored state applied, filtering documents to `period` if given.

        Jobs that have just loaded the source pass `caught_up` to read only the stored lines and
        ignore later source changes.
        """

        def get_lines(table: DocumentTable) -> DataFrame:
            lines = (
                self.daybook(table).lines(period)
                if caught_up
                else self.documents(table, period)
            )
            lines = lines.select(*INPUT_COLUMNS[table.name])
            if not self.daybook(DELIVERED).editions():
                return lines
            return union_all(
                [lines, as_documents(table, self.documents(DELIVERED, period))]
            )

        overrides = {table.name: partial(get_lines, table) for table in DOCUMENT_TABLES}
        overrides |= {
            table.name: partial(self.state, table) for table in outputs.CHANGELOG_TABLES
        }
        overrides.update(period_settings=self.settings, impairment_rules=self.rules)
        return override_tables(self.inputs, overrides)

    def given_invoices(self) -> DataFrame:
        """Return the input invoices with stored corrections applied, but without costing stamps."""
        source = self.inputs[outputs.INVOICES.name]
        corrections_table = outputs.CORRECTED_INVOICES
        revision = self.store.slices(corrections_table).get(())
        if revision and revision not in self._corrected_invoices:
            self._corrected_invoices[revision] = apply_corrections(
                source, self.store.read(corrections_table)
            )
        return self._corrected_invoices.get(revision, source)

    def state(
        self, table: Table, period: date | None = None, opening: bool = False
    ) -> DataFrame:
        """Return invoices, links or lots as of the end of `period`, or its start if `opening`.

        Without a period, return the latest state.
        """
        cutoff = add_months(period, -1) if opening else period or date.max
        months = [month for month in self.store.months(table) if month <= cutoff]
        change_log = (
            self.store.read(table).filter(in_periods(months, "as_of"))
            if months
            else None
        )
        if table is outputs.INVOICES:
            return (
                apply_stamps(self.given_invoices(), change_log)
                if months
                else self.given_invoices()
            )
        source = self.inputs[table.name]
        if table is outputs.LOTS:
            return changes.build_register_state(
                align_to_schema(source, table.columns),
                change_log,
                period or max(months, default=None),
            )
        return changes.build_link_state(source, change_log)

    def opening_state(
        self,
        period: date,
        own_lines_only: bool = False,
        caught_up: bool = False,
        relying_on: Collection[Stage] = tuple(Stage),
    ) -> Tables:
        """Return `tables` with invoices, links, lots, rules and stock as of the prior month end.

        The prior month must have completed the stages in `relying_on`. The first month costed in
        these books takes its opening stock and write-downs from the inputs.
        """
        previous_period = add_months(period, -1)

        def get_opening_balances() -> DataFrame:
            book_stock = with_columns(
                self.store.read(outputs.STORE_INVENTORY, previous_period), kind="'book'"
            )
            stock_counts = self.inputs["stock_balances"].filter("kind = 'count'")
            return union_all([stock_counts, book_stock]).select(*stock_counts.columns)

        overrides = {
            table.name: partial(self.state, table, period, opening=True)
            for table in outputs.CHANGELOG_TABLES
        }
        overrides["impairment_rules"] = partial(self.rules, reopening=period)
        if any(month < period for month in self.started_months()):
            if not self.finished_stages(previous_period).issuperset(relying_on):
                raise StageOrderError(
                    f"{previous_period} must be costed before {period}"
                )
            read_impairments = partial(
                self.store.read, outputs.IMPAIRMENT, previous_period
            )
            overrides.update(
                stock_balances=get_opening_balances,
                impairment_bookings=read_impairments,
            )
        return override_tables(
            self.tables(period if own_lines_only else None, caught_up), overrides
        )

    def costed_month(self, config: CostingConfig) -> StoredMonth:
        """Load a fully costed month's stored results for reporting, without recomputing them."""
        period = config.period
        if self.finished_stages(period) != set(Stage):
            raise StageOrderError(f"{period} has not been costed in these books")
        sales = self.settled(outputs.SETTLED_SALES).filter(booked_to(period))
        ledger = self.load(outputs.LEDGER, period)
        state = self.opening_state(period)
        return StoredMonth(
            ledger, state, config, sales, self.load(outputs.POOL_INVENTORY, period)
        )

    def settlement_runs(self) -> list[int]:
        """Return the numbers of the completed settlement runs, in ascending order."""
        return sorted(
            int(run) for (run,) in self.store.slices(outputs.SETTLED_VERSIONS)
        )

    def settled(self, table: Table) -> DataFrame:
        """Read a settlement table, keeping only rows written by completed runs."""
        return self.store.read(table).filter(F.col("run").isin(self.settlement_runs()))

    def load(self, table: Table, *partition: object) -> DataFrame:
        """Read a stored table, or one of its periods or subpartitions, without audit columns."""
        if table in outputs.CHANGELOG_TABLES:
            return self.state(table, *partition).drop(
                *outputs.AUDIT_COLUMNS, *changes.WORKING_COLUMNS
            )
        return self.store.read(table, *partition).drop(*outputs.AUDIT_COLUMNS)

    def save(
        self, table: Table, df: DataFrame, config: CostingConfig, *subpartition: str
    ) -> DataFrame:
        """Overwrite the period's partition, or a `subpartition` of it, and return the stored rows.

        Audit columns that the table declares but `df` lacks are set to the run time.
        """
        missing_columns = (outputs.AUDIT_COLUMNS.keys() & table.columns.keys()) - set(
            df.columns
        )
        if missing_columns:
            df = df.withColumns(
                dict.fromkeys(missing_columns, timestamp_literal(config.run_time))
            )
        self.store.replace(table, df, config.period, *subpartition)
        return self.load(table, config.period, *subpartition)

    def save_links(self, links: DataFrame, period: date) -> None:
        """Extract the period's link marks from a links `state` and write them."""
        self.store.replace(
            outputs.LINKS, changes.build_link_marks(links, period), period
        )

    def save_register(self, register: DataFrame, config: CostingConfig) -> None:
        """Write the period's changes to the lot register, with audit timestamps."""
        run_time = timestamp_literal(config.run_time)
        is_changed = F.expr("is_new OR is_received")
        timestamped = with_columns(
            register,
            create_time=F.coalesce("create_time", F.when(F.col("is_new"), run_time)),
            update_time=F.when(is_changed, run_time).otherwise(F.col("update_time")),
        )
        changed_rows = changes.get_changed_rows(timestamped, config.period)
        self.store.replace(outputs.LOTS, changed_rows, config.period)
