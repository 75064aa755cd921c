"""Versioned Parquet tables that support replacing partitions without overwriting files.

Spark cannot overwrite a directory it is reading from, and a partially failed overwrite loses both
the old and the new data. Every write therefore goes to a new `revision` partition:

    ledger/revision=7/ap_date=2019-11-01/change_class=Increase/part-....parquet
    ledger/revision=7/_replaces.json

The JSON commit file is written last and lists the partition prefixes that the revision replaces. A
prefix holds values of the leading partition columns; an empty prefix covers the whole table.
Readers ignore uncommitted revisions and prune partitions replaced by a later revision. Superseded
revisions are retained as an audit trail. Only one application may write to a store at a time.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Container, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.functions.columns import create_empty_df
from costbook.sources.folders import Folder
from costbook.sources.parquet import WRITE_OPTIONS, enable_concurrent_writers
from costbook.sources.schemas import Columns, to_ddl

PartitionPrefix = tuple[str | None, ...]

_REVISION_PREFIX = "revision="
_COMMIT_FILE = "_replaces.json"


@dataclass(frozen=True)
class Table:
    """The definition of a stored table. `columns` includes the partition columns."""

    name: str
    columns: Columns
    partitions: tuple[str, ...] = ()

    def within(
        self, values: PartitionPrefix, filter_columns: Container[str] | None = None
    ) -> Column:
        """Build a predicate matching a partition prefix, optionally using only `filter_columns`."""
        predicates = (
            F.col(column).eqNullSafe(F.lit(value).cast(self.columns[column]))
            for column, value in zip(self.partitions, values)
            if filter_columns is None or column in filter_columns
        )
        return reduce(and_, predicates, F.lit(True))


def _get_revision_dir(table: Table, revision: int) -> str:
    return f"{table.name}/{_REVISION_PREFIX}{revision}"


def _to_partition_prefix(values: Iterable[object]) -> PartitionPrefix:
    return tuple(None if value is None else str(value) for value in values)


def _is_prefix_of(prefix: PartitionPrefix, values: PartitionPrefix) -> bool:
    return values[: len(prefix)] == prefix


def _prefixes_overlap(left: PartitionPrefix, right: PartitionPrefix) -> bool:
    return _is_prefix_of(left, right) or _is_prefix_of(right, left)


class TableStore:
    """Reads and writes versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._numbering = threading.Lock()
        self._commits: dict[str, list[PartitionPrefix]] = {}

    def replace(self, table: Table, df: DataFrame, *values: object) -> None:
        """Replace the data under one partition prefix with `df`, even if `df` is empty."""
        self._commit(
            table,
            self._write(table, df, _to_partition_prefix(values)),
            [_to_partition_prefix(values)],
        )

    def replace_many(
        self, table: Table, df: DataFrame, prefixes: Iterable[tuple]
    ) -> None:
        """Atomically replace several partition prefixes, each with its matching rows from `df`."""
        target_prefixes = [_to_partition_prefix(values) for values in prefixes]
        if target_prefixes:
            matching_df = df.filter(reduce(or_, map(table.within, target_prefixes)))
            self._commit(table, self._write(table, matching_df, ()), target_prefixes)

    def clear(self, table: Table, *values: object) -> None:
        """Clear one partition prefix. This is a metadata-only operation."""
        self._commit(table, self._reserve(table), [_to_partition_prefix(values)])

    def slices(self, table: Table) -> dict[PartitionPrefix, int]:
        """Map each committed partition prefix that has not been superseded to its revision."""
        active_prefixes: dict[PartitionPrefix, int] = {}
        for revision in reversed(self._revisions(table)):
            for values in self._replaced_by(table, revision):
                if not any(
                    values[:length] in active_prefixes
                    for length in range(len(values) + 1)
                ):
                    active_prefixes[values] = revision
            if () in active_prefixes:
                break
        return active_prefixes

    def months(self, table: Table) -> list[date]:
        """Return the written months in order. The first partition column must be the month."""
        return sorted(
            {date.fromisoformat(values[0]) for values in self.slices(table) if values}
        )

    def superseded(self) -> list[str]:
        """List the directories of committed revisions that are fully superseded, for archiving."""
        superseded_dirs = []
        for table in (Table(name, {}) for name in sorted(self._folder.names(""))):
            active_revisions = set(self.slices(table).values())
            superseded_dirs += [
                f"{self._folder.location}/{_get_revision_dir(table, revision)}"
                for revision in self._revisions(table)
                if revision not in active_revisions
                and self._replaced_by(table, revision)
            ]
        return superseded_dirs

    def holds(self, table: Table, *values: object) -> bool:
        """Return whether a commit covers the entire partition prefix, even if it wrote no rows."""
        return any(
            _is_prefix_of(prefix, _to_partition_prefix(values))
            for prefix in self.slices(table)
        )

    def read(self, table: Table, *values: object) -> DataFrame:
        """Read a snapshot of a table or partition prefix. Later writes do not affect the result."""
        target_prefix = _to_partition_prefix(values)
        active_prefixes = {
            prefix: revision
            for prefix, revision in self.slices(table).items()
            if _prefixes_overlap(prefix, target_prefix)
        }
        if not active_prefixes:
            return create_empty_df(self.spark, table.columns)
        root = self._folder.location
        revisions = sorted(set(active_prefixes.values()))
        df = (
            self.spark.read.schema(to_ddl({**table.columns, "revision": "int"}))
            .option("basePath", f"{root}/{table.name}")
            .parquet(
                *(
                    f"{root}/{_get_revision_dir(table, revision)}"
                    for revision in revisions
                )
            )
        )
        writes = [
            (rev, written_prefix)
            for rev in revisions
            for written_prefix in self._replaced_by(table, rev)
        ]
        for prefix, revision in active_prefixes.items():
            if any(
                rev < revision and _prefixes_overlap(written_prefix, prefix)
                for rev, written_prefix in writes
            ):
                df = df.filter((F.col("revision") >= revision) | ~table.within(prefix))
        return df.filter(table.within(target_prefix)).selectExpr(*table.columns)

    def overlay(self, table: Table, fallback_df: DataFrame) -> DataFrame:
        """Union a table's stored partitions with the rows of `fallback_df` for all other partitions."""
        active_prefixes = self.slices(table)
        if not active_prefixes:
            return fallback_df
        is_not_stored = ~reduce(
            or_,
            (table.within(values, fallback_df.columns) for values in active_prefixes),
        )
        return self.read(table).unionByName(
            fallback_df.filter(is_not_stored), allowMissingColumns=True
        )

    def _revisions(self, table: Table) -> list[int]:
        return sorted(
            int(name.removeprefix(_REVISION_PREFIX))
            for name in self._folder.names(table.name)
            if name.startswith(_REVISION_PREFIX)
        )

    def _replaced_by(self, table: Table, revision: int) -> list[PartitionPrefix]:
        path = f"{_get_revision_dir(table, revision)}/{_COMMIT_FILE}"
        if path not in self._commits:
            text = self._folder.read_text(path)
            if text is None:
                return []
            self._commits[path] = [tuple(values) for values in json.loads(text)]
        return self._commits[path]

    def _reserve(self, table: Table) -> int:
        with self._numbering:
            revision = max(self._revisions(table), default=0) + 1
            self._folder.create(_get_revision_dir(table, revision))
        return revision

    def _write(self, table: Table, df: DataFrame, values: PartitionPrefix) -> int:
        revision = self._reserve(table)
        static_partitions = dict(zip(table.partitions, values))
        path = "/".join(
            [self._folder.location, _get_revision_dir(table, revision)]
            + [f"{column}={value}" for column, value in static_partitions.items()]
        )
        output_df = df.selectExpr(
            *(column for column in table.columns if column not in static_partitions)
        )
        enable_concurrent_writers(df.sparkSession)
        writer = output_df.write.mode("append").options(**WRITE_OPTIONS)
        writer.partitionBy(*table.partitions[len(values) :]).parquet(path)
        return revision

    def _commit(
        self, table: Table, revision: int, prefixes: list[PartitionPrefix]
    ) -> None:
        path = f"{_get_revision_dir(table, revision)}/{_COMMIT_FILE}"
        self._folder.publish_text(path, json.dumps(prefixes))
        self._commits[path] = prefixes
