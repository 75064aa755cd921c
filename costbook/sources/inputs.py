"""Readers for the input tables, which this package treats as read-only."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from costbook.errors import InputError
from costbook.functions.columns import with_columns, create_empty_df
from costbook.sources.schemas import INPUT_COLUMNS, to_ddl

# Input tables by name. Any mapping works, so tables can also come from a catalog or JDBC.
Tables = Mapping[str, DataFrame]

# Sentinel file ID in the `place` column for rows that are not read from a file.
NO_FILE = 0


def check_schema(name: str, df: DataFrame) -> None:
    """Raise InputError if a declared column of the table is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in INPUT_COLUMNS[name].items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise InputError(f"{name}: " + "; ".join(mismatches))


class LazyTables(Mapping[str, DataFrame]):
    """A mapping of input tables that loads each table on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in INPUT_COLUMNS:
            raise KeyError(name)
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_COLUMNS)

    def __len__(self) -> int:
        return len(INPUT_COLUMNS)


def override_tables(
    tables: Tables, loaders: Mapping[str, Callable[[], DataFrame]]
) -> Tables:
    """Return a lazy view of `tables` in which `loaders` override the tables of the same name."""
    return LazyTables(lambda name: loaders[name]() if name in loaders else tables[name])


class InputFile(NamedTuple):
    """A snapshot of a file's metadata. An empty path represents an entire non-file-backed table."""

    path: str = ""
    bytes: int = 0
    modified: int = 0


class ParquetTables(LazyTables):
    """Parquet tables in a directory, whose files can be listed and read individually."""

    def __init__(self, spark: SparkSession, data_dir: str, verify: bool) -> None:
        super().__init__(self._verified if verify else self._declared)
        self._spark, self._data_dir = spark, data_dir

    def _location(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def _declared(self, name: str) -> DataFrame:
        return self._spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(
            self._location(name)
        )

    def _verified(self, name: str) -> DataFrame:
        df = self._spark.read.parquet(self._location(name))
        check_schema(name, df)
        return df.selectExpr(*INPUT_COLUMNS[name])

    def files(self, name: str) -> list[InputFile]:
        """List a table's current files without opening them."""
        files_df = self._spark.read.format("binaryFile").load(self._location(name))
        metadata_df = files_df.selectExpr(
            "path", "length", "unix_micros(modificationTime)"
        )
        return [InputFile(*row) for row in metadata_df.collect()]

    def read(self, name: str, files: Sequence[InputFile]) -> DataFrame:
        """Read the given files, adding each row's source file (`uri`) and position (`place`)."""
        columns = INPUT_COLUMNS[name]
        location = self._location(name)
        if not files:
            return with_row_positions(create_empty_df(self._spark, columns))
        reader = self._spark.read.schema(to_ddl(columns))
        if f"/{name}.parquet/" in files[0].path:
            reader = reader.option("basePath", location)
        df = reader.parquet(
            *(re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", file.path) for file in files)
        )
        position_sql = "named_struct('file', xxhash64(_metadata.file_path), 'row', _metadata.row_index)"
        return df.selectExpr(
            *columns, "_metadata.file_path AS uri", f"{position_sql} AS place"
        )


def read_tables(spark: SparkSession, data_dir: str, verify: bool = False) -> Tables:
    """Lazily load the tables at `<data_dir>/<name>.parquet`, which may be files or directories.

    With `verify`, each table's stored schema is validated against the declared schema on load.
    Otherwise the declared schema is applied directly, which saves one Spark job per table.
    """
    return ParquetTables(spark, data_dir, verify)


def with_row_positions(df: DataFrame) -> DataFrame:
    """Add an empty `uri` and a unique but nondeterministic `place` to rows with no source file."""
    position_sql = (
        f"named_struct('file', {NO_FILE}L, 'row', monotonically_increasing_id())"
    )
    return with_columns(df, uri="''", place=position_sql)


def list_input_files(tables: Tables, name: str) -> list[InputFile]:
    """Return an input table's files, or a single placeholder if it is not file-backed."""
    return tables.files(name) if isinstance(tables, ParquetTables) else [InputFile()]


def read_files(
    tables: Tables, name: str, files: Sequence[InputFile], condition: Column
) -> DataFrame:
    """Read and filter a subset of the files from `list_input_files`, adding `uri` and `place`."""
    if isinstance(tables, ParquetTables):
        return tables.read(name, files).filter(condition)
    return with_row_positions(
        tables[name].select(*INPUT_COLUMNS[name]).filter(condition)
    )


def normalise_path(location: str, encoded: bool = False) -> str:
    """Strip any URI scheme and authority from a location, and URL-decode it if `encoded`."""
    path = re.sub(r"^[^:/]+:(//[^/]*)?", "", location)
    return unquote(path) if encoded else path


def read_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read an input table as a file stream, using its declared schema.

    A backlog is processed in micro-batches of `batch_bytes`, so progress is checkpointed regularly.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_COLUMNS[name]))
    reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
