"""Helpers for building small test tables and comparing results."""

import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from costbook import CostingConfig
from costbook.functions.money import MONEY
from costbook.sources.inputs import LazyTables
from costbook.sources.schemas import (
    INPUT_COLUMNS,
    LEDGER_COLUMNS,
    LOT_RECEIPT_COLUMNS,
    to_ddl,
)
from costbook.sources.store import TableStore

SEP, OCT, NOV, DEC = (date(2019, month, 1) for month in (9, 10, 11, 12))
JAN = date(2020, 1, 1)
CONFIG = CostingConfig(NOV, "CNY", run_time=datetime(2019, 12, 3, 8, 30))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 6),
}
_LOT_RECEIPTS_TYPE = INPUT_COLUMNS["import_lots"]["lot_receipts"]
_ARROW_TYPES[_LOT_RECEIPTS_TYPE] = pa.list_(
    pa.struct(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in LOT_RECEIPT_COLUMNS.items()
        }
    )
)


def _cast_money_to_decimal(row, columns):
    """Return a copy of the row with its money columns cast to Decimal."""

    def convert(value, data_type):
        if value is not None and data_type == MONEY:
            return Decimal(str(value))
        if value is not None and data_type == _LOT_RECEIPTS_TYPE:
            return [
                receipt and _cast_money_to_decimal(receipt, LOT_RECEIPT_COLUMNS)
                for receipt in value
            ]
        return value

    return {name: convert(value, columns[name]) for name, value in row.items()}


def make_arrow_table(columns, rows):
    """Build an Arrow table from dict rows, filling missing columns with null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [_cast_money_to_decimal(row, columns) for row in rows], schema
    )


def make_df(spark, columns, rows):
    """Build a DataFrame whose schema is given as a column-to-type mapping or an input table name."""
    columns = INPUT_COLUMNS[columns] if isinstance(columns, str) else columns
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def make_ledger_df(spark, rows):
    """Build a ledger that defaults to November Decrease postings for one SKU at one retail store."""
    defaults = dict(
        ap_date=NOV,
        posting_type="SALE",
        change_class="Decrease",
        store_code="S001",
        store_type="Retail",
        item_color="A1BK",
    )
    return make_df(spark, LEDGER_COLUMNS, [defaults | row for row in rows])


def tables(spark, **rows_by_table):
    """Return all input tables in memory, empty unless rows are provided."""
    return LazyTables(lambda name: make_df(spark, name, rows_by_table.get(name, [])))


def write_tables(data_dir, rows_by_table, part="part-0"):
    """Write one Parquet part file per input table under the data directory."""
    for name, columns in INPUT_COLUMNS.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(columns, rows_by_table.get(name, [])),
            table_dir / f"{part}.parquet",
        )
    return str(data_dir)


def read_file_contents(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def corrupt_files(paths):
    """Overwrite files with garbage bytes, preserving their size and access and modification times."""
    for path in paths:
        file_stat = path.stat()
        path.write_bytes(b"?" * file_stat.st_size)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


class FailingStore(TableStore):
    """Table store that simulates a cluster failure while writing a given table."""

    def __init__(self, spark, location, failing_table):
        super().__init__(spark, location)
        self._failing = failing_table

    def replace(self, table, df, *values):
        if table is self._failing:
            raise ConnectionError(table.name)
        super().replace(table, df, *values)


def values(df, *columns):
    """Collect the given columns (all by default) as a list of tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def _as_multiset(table):
    def normalize(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(query).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _as_multiset(actual)
    expected_rows = _as_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"
