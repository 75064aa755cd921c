"""Uniqueness checks for costing lookup tables, where duplicate keys would cause join fan-out."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import union_all
from costbook.operators.impairment import RULE_KEY
from costbook.operators.periods import SETTING_KEY
from costbook.sources.inputs import Tables

UNIQUE_KEYS = {
    "item_master": ("style_color_code",),
    "warehouse_master": ("warehouse_code",),
    "import_lots": ("lot_no",),
    "period_settings": SETTING_KEY,
    "impairment_rules": ("ap_date", *RULE_KEY),
}


def _find_table_duplicate_keys(table_name: str, df: DataFrame) -> DataFrame:
    key_cols = UNIQUE_KEYS[table_name]
    if table_name == "impairment_rules":
        # Exact duplicates are harmless because rules are deduplicated when carried forward.
        df = df.distinct()
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
        .select(
            F.lit(table_name).alias("table"),
            F.to_json(F.struct(*key_cols)).alias("key"),
            "row_count",
        )
    )


def find_duplicate_keys(
    tables: Tables, table_names: Iterable[str] = tuple(UNIQUE_KEYS)
) -> DataFrame:
    """Return `table`, `key` and `row_count` for each duplicate key in the named tables."""
    return union_all(
        _find_table_duplicate_keys(name, tables[name]) for name in table_names
    )
