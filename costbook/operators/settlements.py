"""Book the differences between the posted and corrected versions of document lines."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.functions.codes import extract_store_code
from costbook.functions.columns import (
    with_columns,
    alias_columns,
    align_to_schema,
    union_all,
)
from costbook.functions.money import to_money, sum_money, times, total
from costbook.operators.documents import (
    ADJUSTMENTS,
    DOCUMENT_TABLES,
    RECEIPTS,
    SALES,
    DocumentTable,
)
from costbook.operators.inbound import derive_receipt_currency
from costbook.operators.keyed import lookup_join
from costbook.operators.ledger import (
    INVENTORY_ADJUSTMENT,
    as_ledger,
    attach_item_attributes,
    attach_store_attributes,
    drop_non_local_rows,
    compute_provisional_costs,
)
from costbook.operators.periods import get_exchange_rates
from costbook.operators.screening import get_valid_lines
from costbook.operators.stock_card import filter_local_stores, movement_columns
from costbook.sources.inputs import Tables
from costbook.sources.schemas import INPUT_COLUMNS

# Every line has a text identifier in `line`; only numbered lines also have a `line_id`.
LINE_ID_COLUMNS = ("line", "line_id")
_KEY = (*LINE_ID_COLUMNS, "kind", "store_code", "item_color")

SALE_CORRECTION = "SaleCorrection"
SALE_AMOUNTS = ("cost_of_sales", "sales_net_amt", "sales_retail_amt")
_SALE_KEY = (*LINE_ID_COLUMNS, "store_code", "item_color", "profit_center")
_SALE_MEASURES = ("units_sold", *SALE_AMOUNTS)


def _value_movements(
    table: DocumentTable, tables: Tables, config: CostingConfig
) -> DataFrame:
    lines = with_columns(
        get_valid_lines(table, tables, config.non_stock_patterns), item_color=table.sku
    )

    def select_movements(df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.select(
            *LINE_ID_COLUMNS,
            "sign",
            "item_color",
            *extra_cols,
            *movement_columns(table),
        )

    if table is ADJUSTMENTS:
        return select_movements(lines, "kind", "amount")
    if table is RECEIPTS:
        rates = get_exchange_rates(
            tables["period_settings"], config.local_currency, "ap_date"
        )
        with_currency = derive_receipt_currency(lines, tables["item_master"])
        with_rates = lookup_join(
            with_currency, rates.distinct(), ["ap_date", "currency"]
        )
        priced = with_columns(
            with_rates, amount=times("qty * unit_price", "exchange_rate")
        )
        return with_columns(
            select_movements(priced, "amount"), kind="'receipt_adjustment'"
        )
    costs = compute_provisional_costs(tables["stock_balances"], config.period)
    costed = lookup_join(select_movements(lines), costs, ["item_color"])
    return with_columns(
        costed, kind="'inventory_adjustment'", amount=to_money("qty * unit_cost")
    )


def outstanding_differences(
    versions: Tables, settled: DataFrame, tables: Tables, config: CostingConfig
) -> DataFrame:
    """Compute the outstanding `qty` and `amount` per line, adjustment kind, store and SKU.

    `versions` contains document tables with each line's posted (`sign` -1) and corrected
    (`sign` 1) versions, both in the line's stored period. Previously `settled` values are
    subtracted, so reverting a correction reverses its settlement.

    Adjustments use their own amount, and receipts use their price at their period's exchange rate.
    All other lines use the configured period's opening unit cost. Nulls are treated as 0.
    """
    merged_tables = ChainMap(versions, tables)
    movements = union_all(
        _value_movements(table, merged_tables, config) for table in DOCUMENT_TABLES
    )
    local_movements = filter_local_stores(movements, tables["warehouse_master"])
    deltas = local_movements.selectExpr(
        *_KEY, "sign * qty AS qty", "sign * amount AS amount"
    )
    settled_offsets = settled.selectExpr(*_KEY, "-qty AS qty", "-amount AS amount")
    aggs = alias_columns(
        ap_date=F.lit(config.period), qty=total("qty"), amount=sum_money("amount")
    )
    return (
        union_all([deltas, settled_offsets])
        .groupBy(*_KEY)
        .agg(*aggs)
        .filter("qty != 0 OR amount != 0")
    )


def outstanding_sales(
    versions: Tables, settled: DataFrame, tables: Tables, config: CostingConfig
) -> DataFrame:
    """Compute the outstanding units, cost and revenue per line, store, SKU and profit centre.

    See `outstanding_differences` for the arguments and cost basis. As in the ledger, only sales at
    local stores with a non-zero quantity are included; a SKU is not required.
    """
    lines = get_valid_lines(
        SALES, ChainMap(versions, tables), config.non_stock_patterns
    )
    sales = with_columns(
        lines.filter("quantity != 0"),
        store_code=extract_store_code(SALES.warehouse),
        item_color=SALES.sku,
    )
    local_sales = drop_non_local_rows(
        attach_store_attributes(sales, tables["warehouse_master"])
    )
    costed = with_columns(
        lookup_join(
            local_sales,
            compute_provisional_costs(tables["stock_balances"], config.period),
            ["item_color"],
        ),
        units_sold="quantity",
        cost_of_sales=to_money("quantity * unit_cost"),
        sales_net_amt="sales_amt",
        sales_retail_amt="retail_amt",
    )
    deltas = union_all(
        df.selectExpr(
            *_SALE_KEY, *(f"sign * {name} AS {name}" for name in _SALE_MEASURES)
        )
        for df in (costed, with_columns(settled, sign="-1"))
    )
    aggs = {
        "units_sold": total("units_sold"),
        **{name: sum_money(name) for name in SALE_AMOUNTS},
    }
    differences = deltas.groupBy(*_SALE_KEY).agg(
        *alias_columns(ap_date=F.lit(config.period), **aggs)
    )
    return differences.filter(" OR ".join(f"{name} != 0" for name in _SALE_MEASURES))


def post_sale_corrections(settled_sales: DataFrame, tables: Tables) -> DataFrame:
    """Create ledger rows that reclassify settled sales from stock gains or losses to sales.

    The stock movement was booked as an inventory adjustment. One row reverses it, and another
    books the same quantity and cost as a sale, with its revenue. Each SKU's net stock is unchanged.
    """
    corrections = with_columns(
        settled_sales, change_class="'Decrease'", credit_note="concat('Settles ', line)"
    )
    sales = with_columns(
        corrections,
        source="'sale'",
        posting_type=F.lit(SALE_CORRECTION),
        qty="-units_sold",
        amount_lc="-cost_of_sales",
    )
    stock_corrections = corrections.filter(
        "item_color IS NOT NULL AND (units_sold != 0 OR cost_of_sales != 0)"
    )
    reversals = with_columns(
        stock_corrections.drop("profit_center", "sales_net_amt", "sales_retail_amt"),
        source="'inventory_adjustment'",
        posting_type=F.lit(INVENTORY_ADJUSTMENT),
        qty="units_sold",
        amount_lc="cost_of_sales",
    )
    with_store_attrs = attach_store_attributes(
        as_ledger(sales, reversals), tables["warehouse_master"]
    )
    return attach_item_attributes(
        drop_non_local_rows(with_store_attrs), tables["item_master"]
    )


def as_adjustments(settlements: DataFrame) -> DataFrame:
    """Convert settlements to unposted adjustment lines dated at the start of their period."""
    lines = with_columns(
        settlements,
        doc_date="CAST(ap_date AS timestamp_ntz)",
        remark="concat('Settles ', line)",
    )
    return align_to_schema(lines, INPUT_COLUMNS[ADJUSTMENTS.name])
