"""Entry points for the monthly valuation steps.

Each step starts from the latest state persisted in the books: the month's costed ledger, its
postings, or the previous month's closing state. Running a step on an already costed month
therefore changes no figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costbook.config import CostingConfig
from costbook.jobs import Books, Stage, outputs
from costbook.operators import ledger, valuation
from costbook.operators.periods import with_local_currency
from costbook.plans.month import CostedMonth, PostedMonth, cost_month
from costbook.queries.defaults import DEFAULT_CONFIG, open_books, load_opening_tables
from costbook.sources.inputs import read_tables
from costbook.sources.schemas import LEDGER_COLUMNS


def _cost_month_to_date(
    books: Books, config: CostingConfig, *details: str
) -> CostedMonth:
    finished_stages = books.finished_stages(config.period)
    if finished_stages == set(Stage):
        return books.costed_month(config)
    tables = books.opening_state(config.period, own_lines_only=True)
    if finished_stages == {Stage.INBOUND, Stage.OUTBOUND}:
        return PostedMonth(books.load(outputs.LEDGER, config.period), tables, config)
    return cost_month(tables, config, *details)


def _preview_month(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig,
    books_dir: str | None,
    *details: str,
) -> CostedMonth:
    if books_dir is None:
        return cost_month(read_tables(spark, data_dir), config, *details)
    return _cost_month_to_date(Books.at(spark, data_dir, books_dir), config, *details)


def _open_books_for_update(
    spark: SparkSession, data_dir: str, config: CostingConfig, books_dir: str | None
) -> Books:
    books = open_books(spark, data_dir, books_dir)
    books.require_changeable(config.period, config.even_if_closed)
    return books


def post_opening_balances(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Return the previous month's closing stock per store and SKU as Beginning postings."""
    tables = load_opening_tables(spark, data_dir, config, books_dir)
    config = with_local_currency(config, tables)
    return ledger.post_opening_balances(tables["stock_balances"], config).drop("source")


def assemble_ledger(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Build the month's ledger from local stores' opening stock and postings, with master data."""
    month = _preview_month(spark, data_dir, config, books_dir, *LEDGER_COLUMNS)
    enriched_ledger = ledger.attach_item_attributes(
        month.ledger, month.tables["item_master"]
    )
    return enriched_ledger.selectExpr(*LEDGER_COLUMNS).drop("unit_cost", "source")


def weighted_average_cost(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Compute monthly unit cost per store type and SKU from opening stock and inbound postings."""
    month = _preview_month(spark, data_dir, config, books_dir)
    pools = month.described(valuation.weighted_average_cost(month.ledger), "brand")
    return pools.select(
        *valuation.POOL_KEY, "brand", "basis_qty", "basis_amt", "unit_cost"
    )


def counted_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return physical stock counts per month end, store type and SKU."""
    tables = read_tables(spark, data_dir)
    return valuation.counted_stock(tables["stock_balances"], tables["warehouse_master"])


def close_store_inventory(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Save the month's closing stock per store and SKU."""
    books = _open_books_for_update(spark, data_dir, config, books_dir)
    month = _cost_month_to_date(books, config, *valuation.MEMO_AMOUNTS)
    return books.save(outputs.STORE_INVENTORY, month.store_inventory(), config)


def close_pool_inventory(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Preview the month's closing stock per store type and SKU without saving it."""
    month = _preview_month(spark, data_dir, config, books_dir, *valuation.MEMO_AMOUNTS)
    output_columns = (
        name
        for name in outputs.POOL_INVENTORY.columns
        if name not in outputs.AUDIT_COLUMNS
    )
    return month.pool_inventory().selectExpr(*output_columns)


def store_markup(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Save the markup charged to flagged stores on their outflows and net inflows."""
    books = _open_books_for_update(spark, data_dir, config, books_dir)
    month = _cost_month_to_date(books, config)
    return books.save(outputs.MARKUP, month.markup(), config)


def update_impairment_rules(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Save the month's impairment rules and ratios, adding defaults for stock with no rule."""
    books = _open_books_for_update(spark, data_dir, config, books_dir)
    month = _cost_month_to_date(books, config)
    return books.save(outputs.RULES, month.write_down().rules, config)


def impairment_summary(
    spark: SparkSession,
    data_dir: str,
    config: CostingConfig = DEFAULT_CONFIG,
    books_dir: str | None = None,
) -> DataFrame:
    """Save the month's stock impairment per store type, brand and season."""
    books = _open_books_for_update(spark, data_dir, config, books_dir)
    month = _cost_month_to_date(books, config)
    return books.save(outputs.IMPAIRMENT, month.write_down().summary, config)
