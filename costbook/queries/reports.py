"""Reports on a month's stock, margin and transfers.

With a `books_dir` they read the month's stored ledger; without one they cost the month first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costbook.config import CostingConfig
from costbook.functions.dates import add_months
from costbook.operators import valuation
from costbook.operators.documents import MOVEMENTS, RECEIPTS
from costbook.operators.ledger import (
    attach_store_attributes,
    drop_non_local_rows,
    opening_stock,
)
from costbook.operators.outbound import IS_SALE, IS_TRANSFER
from costbook.operators.screening import get_valid_lines
from costbook.operators.stock_card import get_stock_changes
from costbook.plans.month import CostedMonth, build_all_postings, cost_month
from costbook.queries.defaults import (
    DEFAULT_CONFIG,
    costed_month,
    load_current_tables,
    load_opening_tables,
)
from costbook.reports import accounts, margin, reconciliation, stock, transfers


def _compute_impairment_changes(month: CostedMonth) -> DataFrame:
    return accounts.compute_impairment_roll_forward(
        month.tables["impairment_bookings"],
        month.write_down().summary,
        month.config.period,
    )


def stock_roll_forward(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Each pool's closing stock as opening stock plus purchases, movements and adjustments."""
    return stock.compute_stock_roll_forward(
        costed_month(spark, data_dir, config, books_dir).costed
    )


def inventory_subtotals(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Closing stock at cost and retail, with subtotals by store type, store, brand and season."""
    month = costed_month(spark, data_dir, config, books_dir)
    return stock.compute_inventory_subtotals(month.store_inventory())


def daily_stock_card(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Per store, SKU and day since the last close: quantities in, out and on hand."""
    tables = load_opening_tables(spark, data_dir, config, books_dir)
    opening = opening_stock(tables["stock_balances"], config.period)
    return stock.build_daily_stock_card(get_stock_changes(tables, config), opening)


def negative_stock_spells(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """When and how far each store's stock of a SKU fell below zero, and when it recovered."""
    tables = load_opening_tables(spark, data_dir, config, books_dir)
    opening = attach_store_attributes(
        opening_stock(tables["stock_balances"], config.period),
        tables["warehouse_master"],
    )
    tracked = drop_non_local_rows(opening).filter("item_color IS NOT NULL")
    return stock.find_negative_stock_intervals(
        get_stock_changes(tables, config), tracked, config.period
    )


def stock_turnover(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """How fast stock turns per store type, brand and season, and how many days it would last."""
    month = costed_month(spark, data_dir, config, books_dir, "source")
    return stock.compute_stock_turnover(
        month.described(stock.aggregate_pool_flows(month.costed), "brand", "fn_season")
    )


def impairment_roll_forward(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """From last month's write-down to this month's: the charge or release per stock group."""
    return _compute_impairment_changes(costed_month(spark, data_dir, config, books_dir))


def stock_ageing(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Each SKU's closing stock by how long ago it was received."""
    month = costed_month(spark, data_dir, config, books_dir)
    receipts = get_valid_lines(RECEIPTS, month.tables, config.non_stock_patterns)
    return stock.compute_stock_ageing(month.ledger, receipts, config.period)


def abc_stock_classes(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Each store type's SKUs classed A, B or C by their share of closing stock value."""
    month = costed_month(spark, data_dir, config, books_dir)
    return stock.classify_stock_abc(valuation.close_pool_inventory(month.costed))


def stock_audit_sample(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Each store's monetary-unit sample of closing stock, for auditors to recount."""
    month = costed_month(spark, data_dir, config, books_dir)
    return stock.sample_stock_for_audit(valuation.close_store_inventory(month.costed))


def impairment_outlook(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """The write-down of the closing stock over the next twelve months, as its seasons age."""
    write_down = costed_month(spark, data_dir, config, books_dir).write_down()
    return stock.forecast_impairment(write_down.base, write_down.rules)


def gross_margin(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Net sales, cost of goods sold and margin per profit centre, store type and brand."""
    details = ("source", "profit_center", "sales_net_amt", "sales_retail_amt")
    month = costed_month(
        spark, data_dir, config, books_dir, *details, decreases=IS_SALE
    )
    return margin.gross_margin(month.described(month.earnings, "brand"))


def lowest_margin_skus(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """The ten SKUs that earned each store the least over cost."""
    details = ("source", "sales_net_amt")
    month = costed_month(
        spark, data_dir, config, books_dir, *details, decreases=IS_SALE
    )
    return margin.find_lowest_margin_skus(month.earnings)


def shrinkage_by_store(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Each store's stocktake losses, special outputs and adjustments against its sales."""
    month = costed_month(spark, data_dir, config, books_dir, "sales_net_amt")
    return margin.compute_shrinkage_by_store(month.earnings)


def store_pool_reconciliation(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Pools whose closing value differs from the sum of their stores' values, and why."""
    month = costed_month(spark, data_dir, config, books_dir)
    return reconciliation.store_pool_reconciliation(month.costed)


def count_variance(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Book stock against the month-end count per store and SKU, with the differences valued."""
    month = costed_month(spark, data_dir, config, books_dir)
    counts = valuation.get_store_stock_counts(
        month.tables["stock_balances"], add_months(config.period, 1)
    )
    return reconciliation.count_variance(
        month.ledger, counts, month.tables["warehouse_master"]
    )


def costing_exceptions(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Pools to look at before closing: negative stock, odd costs, stranded value and cost jumps."""
    month = costed_month(spark, data_dir, config, books_dir)
    return reconciliation.costing_exceptions(month.costed)


def unit_cost_keeping_charges(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Pool costs as booked, and as they would be if duty, freight and fees stayed in stock."""
    month = cost_month(load_opening_tables(spark, data_dir, config, books_dir), config)
    keeping = month.with_residual_base("product")
    return reconciliation.compare_costings(
        valuation.close_pool_inventory(month.costed),
        valuation.close_pool_inventory(keeping.costed),
    ).selectExpr(
        "store_type",
        "item_color",
        "old_unit_cost AS unit_cost",
        "old_amount AS amount",
        "new_unit_cost AS kept_unit_cost",
        "new_amount AS kept_amount",
        "amount_diff",
    )


def transfer_imbalance(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Per SKU, the stock and value that the month's transfers create or lose."""
    month = costed_month(
        spark, data_dir, config, books_dir, "source", decreases=IS_TRANSFER
    )
    return transfers.find_transfer_imbalances(month.costed)


def classify_transfers(
    spark: SparkSession, data_dir: str, books_dir: str | None = None
) -> DataFrame:
    """Transfers per period and route, classed by the store types at their ends."""
    tables = load_current_tables(spark, data_dir, books_dir)
    return transfers.classify_transfers(
        get_valid_lines(MOVEMENTS, tables), tables["warehouse_master"]
    )


def journal_entries(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """The month's stock movements, markup and write-down as balanced general-ledger entries."""
    month = costed_month(spark, data_dir, config, books_dir, "source", "profit_center")
    markup = attach_store_attributes(month.markup(), month.tables["warehouse_master"])
    return accounts.build_journal_entries(
        month.earnings,
        markup,
        _compute_impairment_changes(month),
        config.fx_residual_base,
    )


def net_realisable_value(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Pools whose value after write-down exceeds what they would fetch at the month's prices."""
    month = costed_month(spark, data_dir, config, books_dir, "source", "sales_net_amt")
    pools = month.described(
        accounts.compute_pool_selling_prices(month.costed), "brand", "fn_season"
    )
    return accounts.find_nrv_shortfalls(pools, month.write_down().rules)


def unpooled_postings(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """The quantities, values and revenue that the month's ledger leaves out, per store."""
    tables = load_opening_tables(spark, data_dir, config, books_dir)
    postings = attach_store_attributes(
        build_all_postings(tables, config), tables["warehouse_master"]
    )
    return accounts.summarise_unpooled_postings(postings)
