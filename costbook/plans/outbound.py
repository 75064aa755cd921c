"""Monthly outbound pipeline: transform sales and movements into unpriced Decrease postings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costbook.config import CostingConfig
from costbook.operators import outbound
from costbook.operators.documents import MOVEMENTS, SALES
from costbook.operators.ledger import as_ledger
from costbook.operators.screening import get_period_lines
from costbook.sources.inputs import Tables


def outbound_postings(
    tables: Tables, config: CostingConfig, movements: DataFrame | None = None
) -> DataFrame:
    """Build ledger rows for the month's sales, transfers and special movements.

    Pass the month's valid `movements` if they have already been filtered.
    """
    if movements is None:
        movements = get_period_lines(MOVEMENTS, tables, config)
    sales = get_period_lines(SALES, tables, config)
    warehouses = tables["warehouse_master"]
    return as_ledger(
        outbound.post_sales(sales, config.local_currency),
        outbound.post_transfers(movements, warehouses, config.local_currency),
        outbound.post_special_movements(movements, warehouses, config.local_currency),
    )
