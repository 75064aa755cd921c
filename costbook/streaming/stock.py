"""Structured Streaming job for stock on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from costbook.config import CostingConfig
from costbook.functions.columns import with_columns, alias_columns
from costbook.operators.stock_card import get_opening_quantities, get_stock_changes
from costbook.sources.inputs import Tables
from costbook.sources.scratch import materialize
from costbook.streaming.upserts import UpsertTable, start_update_stream

_KEY = ["store_code", "item_color"]
_STOCK_COLUMNS = {
    "store_code": "string",
    "item_color": "string",
    "opening_qty": "bigint",
    "movement_count": "bigint",
    "on_hand": "bigint",
    "last_day": "date",
}


class StockOnHandJob:
    """Maintains stock on hand per store for every SKU with movements since the last close.

    In `tables`, the four document tables are streaming DataFrames and the rest are static.
    """

    def __init__(self, tables: Tables, config: CostingConfig, base_path: str) -> None:
        self._moved = (
            get_stock_changes(tables, config)
            .groupBy(*_KEY)
            .agg(
                *alias_columns(
                    movement_count="count(*)",
                    moved="sum(qty)",
                    last_day="max(stock_day)",
                )
            )
        )
        self._opening = get_opening_quantities(tables["stock_balances"], config.period)
        self._location = base_path
        self._table = UpsertTable(
            self._opening.sparkSession, base_path, "balances", _STOCK_COLUMNS, _KEY
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with_opening_df = batch_df.join(self._opening, _KEY, "left").fillna(
            0, ["opening_qty"]
        )
        self._table.upsert(
            with_columns(with_opening_df, on_hand="opening_qty + moved"), batch_id
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. With an `interval`, materialize the opening stock once."""
        if interval:
            self._opening = materialize(self._opening)
        return start_update_stream(
            self._moved, self._store_batch, self._location, interval
        )

    def result(self) -> DataFrame:
        """Return the stock balances for all lines processed so far."""
        return self._table.read()
