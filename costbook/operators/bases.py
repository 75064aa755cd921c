"""Track stage dependencies other than document lines: rates, fees, links, stock and master data.

Each dependency, or basis, is a set of entries with a `key` and a string `value`. A stage stores a
snapshot of the entries it read, so a later comparison can identify exactly what changed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.dates import add_months, booked_to
from costbook.functions.digests import checksum, digest
from costbook.operators.impairment import RULE_KEY
from costbook.operators.inbound import get_style_currencies
from costbook.operators.keyed import lookup_join
from costbook.operators.ledger import (
    ITEM_ATTRIBUTES,
    POSTED_ITEM_ATTRIBUTES,
    STORE_ATTRIBUTES,
    opening_stock,
)
from costbook.operators.lots import CHARGES, get_linked_documents
from costbook.operators.periods import Stage, get_exchange_rates, get_effective_settings
from costbook.operators.valuation import filter_stock_counts_at
from costbook.sources.inputs import Tables

EntryBuilder = Callable[[Tables, CostingConfig], DataFrame]

ENTRY_KEY = ("stage", "basis", "key")


def _build_entries(df: DataFrame, key_expr: str, *value_columns: str) -> DataFrame:
    """Build key-value entries. A single value is cast to string; several become a JSON object."""
    value_expr = (
        value_columns[0]
        if len(value_columns) == 1
        else f"to_json(struct({', '.join(value_columns)}))"
    )
    return df.select(
        *alias_columns(key=key_expr, value=f"CAST({value_expr} AS string)")
    )


def _exchange_rate_entries(tables: Tables, config: CostingConfig) -> DataFrame:
    settings = get_effective_settings(tables["period_settings"], config)
    return _build_entries(
        get_exchange_rates(settings, config.local_currency), "currency", "exchange_rate"
    )


def _markup_rate_entries(tables: Tables, config: CostingConfig) -> DataFrame:
    settings = get_effective_settings(
        tables["period_settings"].filter("kind = 'markup'"), config
    )
    return _build_entries(settings, "'all'", "rate")


def _fee_entries(tables: Tables, config: CostingConfig) -> DataFrame:
    fees = tables["import_invoices"].filter(
        booked_to(config.period) & F.expr("kind = 'other'")
    )
    return _build_entries(
        fees.agg(*alias_columns(amount="sum(amount)")), "'all'", "amount"
    )


def _links(tables: Tables, config: CostingConfig) -> DataFrame:
    key_expr = "concat_ws(' ', kind, to_json(array(doc_no, customs_key)))"
    return _build_entries(
        get_linked_documents(tables["lot_links"], config.period), key_expr, "lot_no"
    )


def _lot_settlement_entries(tables: Tables, config: CostingConfig) -> DataFrame:
    due_charges = (
        F.when(F.col(charge.settled_in) == config.period, charge.name)
        for charge in CHARGES
    )
    lots = with_columns(
        tables["import_lots"], charges=F.concat_ws(" and ", *due_charges)
    )
    return _build_entries(lots.filter("charges != ''"), "lot_no", "charges")


def _vendor_currency_entries(tables: Tables, config: CostingConfig) -> DataFrame:
    return _build_entries(
        get_style_currencies(tables["item_master"]), "item_code", "currency"
    )


def _store_entry_builder(*attributes: str) -> EntryBuilder:
    return lambda tables, _: _build_entries(
        tables["warehouse_master"], "warehouse_code", *attributes
    )


def _item_entry_builder(*attributes: str) -> EntryBuilder:
    return lambda tables, _: _build_entries(
        tables["item_master"], "style_color_code", *attributes
    )


def _impairment_rule_entries(tables: Tables, config: CostingConfig) -> DataFrame:
    rules = tables["impairment_rules"].filter(booked_to(config.period)).distinct()
    key_columns_sql = ", ".join(name for name in RULE_KEY if name != "ap_date")
    value_columns = ("season_year", "impair_type", "impair_year")
    return _build_entries(rules, f"to_json(struct({key_columns_sql}))", *value_columns)


def _stock_total_entries(stock: DataFrame) -> DataFrame:
    """Summarise stock as totals and a checksum, since the full table is as large as the ledger."""
    hashed = with_columns(
        stock, digest=digest(("store_code", "item_color", "qty", "amount"))
    )
    totals = hashed.agg(
        *alias_columns(
            qty="sum(qty)", amount="sum(amount)", checksum=checksum("digest")
        )
    )
    return _build_entries(totals, "'all'", *totals.columns)


def _opening_stock_entries(tables: Tables, config: CostingConfig) -> DataFrame:
    return _stock_total_entries(opening_stock(tables["stock_balances"], config.period))


def _counted_stock_entries(tables: Tables, config: CostingConfig) -> DataFrame:
    return _stock_total_entries(
        filter_stock_counts_at(tables["stock_balances"], add_months(config.period, 1))
    )


_POSTING_MASTER_BUILDERS = {
    "store": _store_entry_builder(*STORE_ATTRIBUTES),
    "item": _item_entry_builder(*POSTED_ITEM_ATTRIBUTES),
}

BASES: dict[Stage, dict[str, EntryBuilder]] = {
    Stage.INBOUND: {
        "exchange_rate": _exchange_rate_entries,
        "fees": _fee_entries,
        "link": _links,
        "lot_settlement": _lot_settlement_entries,
        "vendor_currency": _vendor_currency_entries,
        **_POSTING_MASTER_BUILDERS,
    },
    Stage.OUTBOUND: _POSTING_MASTER_BUILDERS,
    Stage.VALUATION: {
        "markup_rate": _markup_rate_entries,
        "impairment_rule": _impairment_rule_entries,
        "opening_stock": _opening_stock_entries,
        "counted_stock": _counted_stock_entries,
        "store": _store_entry_builder(*STORE_ATTRIBUTES, "markup_flg"),
        "item": _item_entry_builder(*ITEM_ATTRIBUTES),
    },
}

# Master data is shared across months, so a month depends only on the entries it used.
_MASTER_DATA_BASES = ("vendor_currency", "store", "item")


def build_basis_entries(
    stages: Iterable[Stage], tables: Tables, config: CostingConfig
) -> DataFrame:
    """Return the dependencies of the given stages as (`stage`, `basis`, `key`, `value`) entries."""
    entries = union_all(
        with_columns(
            builder(tables, config), stage=F.lit(stage.name), basis=F.lit(basis)
        )
        for stage in stages
        for basis, builder in BASES[stage].items()
    )
    return entries.filter("key IS NOT NULL AND value IS NOT NULL")


def have_equal_totals(snapshot: DataFrame, current: DataFrame) -> bool:
    """Return whether both sides have the same row count and checksum, without shuffling entries."""
    combined = union_all(
        [
            with_columns(snapshot, is_current="false"),
            with_columns(current, is_current="true"),
        ]
    )
    hashed = with_columns(combined, digest=digest((*ENTRY_KEY, "value")))
    aggregates = F.struct(
        *alias_columns(entries="count(*)", checksum=checksum("digest"))
    )
    totals = dict(hashed.groupBy("is_current").agg(aggregates).collect())
    return totals.get(False) == totals.get(True)


def find_changed_entries(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Return entries whose `costed_value` and `current_value` differ. A missing side is null."""
    old_values = snapshot.selectExpr(*ENTRY_KEY, "value AS costed_value")
    new_values = current.selectExpr(*ENTRY_KEY, "value AS current_value")
    return old_values.join(new_values, list(ENTRY_KEY), "full").filter(
        "NOT costed_value <=> current_value"
    )


def get_used_master_keys(
    postings: dict[Stage, DataFrame], receipts: DataFrame
) -> DataFrame:
    """Return the master data keys referenced by each stage's postings and by posted receipts."""
    unpivot_expr = "stack(2, 'store', store_code, 'item', item_color) AS (basis, key)"
    posting_keys = [
        df.selectExpr(f"'{stage.name}' AS stage", unpivot_expr)
        for stage, df in postings.items()
    ]
    style_key_columns = alias_columns(
        stage=F.lit(Stage.INBOUND.name), basis="'vendor_currency'", key="item_code"
    )
    return union_all([*posting_keys, receipts.select(*style_key_columns)]).distinct()


def filter_relevant_changes(changes: DataFrame, used_keys: DataFrame) -> DataFrame:
    """Drop `find_changed_entries` rows for master data keys not in `get_used_master_keys`."""
    is_master_data = F.col("basis").isin(*_MASTER_DATA_BASES)
    used_master_changes = lookup_join(
        changes.filter(is_master_data), used_keys, ENTRY_KEY, "left_semi"
    )
    return union_all([changes.filter(~is_master_data), used_master_changes])
