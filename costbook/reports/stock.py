"""Inventory reports: movements, valuation, ageing and audit sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbook.functions.codes import SKU
from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.money import (
    WIDE_MONEY,
    to_money,
    sum_money,
    ratio,
    times,
    total,
    sum_wide_money,
)
from costbook.operators.impairment import (
    RULE_KEY,
    impairment_ratio,
    join_impairment_rules,
)
from costbook.operators.keyed import compute_subtotals, window_with_key_hash
from costbook.operators.ledger import INVENTORY_ADJUSTMENT
from costbook.operators.outbound import IS_SALE
from costbook.operators.running import with_running_totals
from costbook.operators.valuation import POOL_KEY

_FLOWS = ("opening", "purchased", "moved_in", "moved_out", "adjusted")

# Age bands in days, with inclusive bounds.
AGE_BANDS = ((0, 30), (31, 60), (61, 90))


def compute_stock_roll_forward(costed_df: DataFrame) -> DataFrame:
    """Break down each cost pool's closing stock into opening, purchases, movements and adjustments."""
    flow_sql = f"""
        CASE WHEN change_class = 'Beginning' THEN 'opening'
             WHEN change_class = 'Increase' THEN 'purchased'
             WHEN posting_type = '{INVENTORY_ADJUSTMENT}' THEN 'adjusted'
             WHEN qty > 0 THEN 'moved_in'
             ELSE 'moved_out' END"""
    aggregations = {}
    for name in _FLOWS:
        aggregations[f"{name}_qty"] = total("qty", f"flow = '{name}'")
        aggregations[f"{name}_amt"] = sum_money("amount_lc", f"flow = '{name}'")
    return (
        with_columns(costed_df.filter("item_color IS NOT NULL"), flow=flow_sql)
        .groupBy("store_type", "item_color")
        .agg(
            *alias_columns(
                **aggregations,
                closing_qty=total("qty"),
                closing_amt=sum_money("amount_lc"),
            )
        )
    )


def compute_inventory_subtotals(store_inventory: DataFrame) -> DataFrame:
    """Total closing stock at cost and retail, with subtotals by store type, store, brand and season.

    `depth` is the number of grouping columns for a row; 0 is the grand total.
    """
    return compute_subtotals(
        store_inventory,
        ["store_type", "store_code", "brand", "fn_season"],
        qty=total("qty"),
        amount=sum_wide_money("amount"),
        retail_amt=sum_wide_money("qty * retail_price"),
        sku_count="count(DISTINCT IF(qty > 0, item_color, NULL))",
    )


def _compute_daily_balances(changes: DataFrame, opening: DataFrame) -> DataFrame:
    """Compute inbound, outbound and on-hand quantities per store, SKU and day.

    Changes are aggregated by day first, so the window sees at most one row per calendar day. The
    opening quantity is included as a row with a null date, which sorts first.
    """
    daily_df = (
        union_all([changes, opening.select("store_code", "item_color", "qty")])
        .groupBy("store_code", "item_color", "stock_day")
        .agg(
            *alias_columns(
                qty_in=total("qty", "qty > 0"), qty_out=total("qty", "qty < 0")
            )
        )
    )
    running_window = (
        window_with_key_hash("store_code", "item_color")
        .orderBy(F.asc_nulls_first("stock_day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    balance = F.expr("sum(qty_in + qty_out)").over(running_window)
    return with_columns(daily_df, balance=balance)


def build_daily_stock_card(changes: DataFrame, opening: DataFrame) -> DataFrame:
    """Return inbound, outbound and on-hand quantities per store, SKU and day with a movement."""
    return _compute_daily_balances(changes, opening).filter("stock_day IS NOT NULL")


def find_negative_stock_intervals(
    changes: DataFrame, opening: DataFrame, period: date
) -> DataFrame:
    """Find each interval of negative on-hand stock and its recovery date.

    Negative stock means that goods left a store before their receipt was posted. An interval marked
    `brought_forward` starts the day before the period, or on the date of an earlier backdated line.
    """
    key_columns = ["store_code", "item_color"]
    lookahead_window = (
        window_with_key_hash(*key_columns)
        .orderBy(F.desc_nulls_last("stock_day"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    recovery_date = F.min(F.when(F.col("balance") >= 0, F.col("stock_day"))).over(
        lookahead_window
    )
    effective_day_sql = (
        f"coalesce(stock_day, least(date_sub(DATE '{period}', 1), recovered_on))"
    )
    aggregations = alias_columns(
        first_day=f"min({effective_day_sql})",
        lowest_balance="min(balance)",
        brought_forward="bool_or(stock_day IS NULL)",
    )
    return (
        with_columns(
            _compute_daily_balances(changes, opening), recovered_on=recovery_date
        )
        .filter("balance < 0")
        .groupBy(*key_columns, "recovered_on")
        .agg(*aggregations)
        .select(
            *key_columns,
            "first_day",
            "recovered_on",
            "lowest_balance",
            "brought_forward",
        )
    )


def aggregate_pool_flows(costed_df: DataFrame) -> DataFrame:
    """Aggregate opening value, closing value and cost of sales net of returns per cost pool."""
    attribute_columns = (
        name for name in ("brand", "fn_season") if name in costed_df.columns
    )
    aggregations = alias_columns(
        opening_amt=sum_wide_money("amount_lc", "change_class = 'Beginning'"),
        closing_amt=sum_wide_money("amount_lc"),
        cost_of_sales=sum_wide_money("-amount_lc", IS_SALE),
    )
    return (
        costed_df.filter("item_color IS NOT NULL")
        .groupBy(*POOL_KEY, *attribute_columns)
        .agg(*aggregations)
    )


def compute_stock_turnover(flows: DataFrame) -> DataFrame:
    """Compute monthly inventory turnover and days of stock per store type, brand and season."""
    aggregations = {
        name: sum_wide_money(name)
        for name in ("opening_amt", "closing_amt", "cost_of_sales")
    }
    return with_columns(
        flows.groupBy("ap_date", *RULE_KEY).agg(*alias_columns(**aggregations)),
        turnover=2 * ratio("cost_of_sales", "greatest(opening_amt + closing_amt, 0)"),
        days_of_stock=ratio(
            "closing_amt * day(last_day(ap_date))", "greatest(cost_of_sales, 0)"
        ),
    )


def compute_stock_ageing(
    ledger: DataFrame, receipts: DataFrame, period: date
) -> DataFrame:
    """Split each SKU's closing quantity into age bands, assuming FIFO consumption of receipts."""
    on_hand_df = ledger.selectExpr("item_color", "qty AS held_qty")
    aged_receipts_df = receipts.filter(
        (F.col("ap_date") <= period) & (F.col("qty") > 0)
    ).select(
        *alias_columns(
            item_color=SKU,
            age=f"datediff(last_day(DATE '{period}'), CAST(doc_date AS date))",
        ),
        "qty",
    )
    # Cumulative receipts in each band and all newer bands, capped at the on-hand quantity.
    cumulative_quantities = {
        f"covered_{max_age}": F.least(
            total("held_qty"), total("qty", f"age BETWEEN 0 AND {max_age}")
        )
        for _, max_age in AGE_BANDS
    }
    sku_totals_df = (
        union_all([on_hand_df, aged_receipts_df])
        .filter("item_color IS NOT NULL")
        .groupBy("item_color")
        .agg(*alias_columns(closing_qty=total("held_qty"), **cumulative_quantities))
        .filter("closing_qty > 0")
    )
    bounds = ["0", *cumulative_quantities, "closing_qty"]
    band_names = [
        *(f"qty_{min_age}_{max_age}" for min_age, max_age in AGE_BANDS),
        "qty_older",
    ]
    band_exprs = {
        name: f"{upper} - {lower}"
        for name, lower, upper in zip(band_names, bounds, bounds[1:])
    }
    return sku_totals_df.select(
        "item_color", "closing_qty", *alias_columns(**band_exprs)
    )


def classify_stock_abc(
    pools: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs by value per store type and assign ABC classes by the value share ranked above each."""
    positive_value_df = pools.filter("amount > 0").select(
        "store_type", "item_color", "amount"
    )
    ranked_df = with_running_totals(
        with_columns(positive_value_df, n="1"),
        ["store_type"],
        [F.desc("amount"), "item_color"],
        ["amount", "n"],
    )
    scaled_prior = F.expr("(running_amount - amount) * 100")
    total_amount = F.col("total_amount")
    abc_class = (
        F.when(scaled_prior < total_amount * a_percent, "A")
        .when(scaled_prior < total_amount * b_percent, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "store_type",
        "item_color",
        "amount",
        *alias_columns(
            value_rank="running_n",
            cumulative_amt=f"CAST(running_amount AS {WIDE_MONEY})",
            abc_class=abc_class,
        ),
    )


def sample_stock_for_audit(store_inventory: DataFrame, points: int = 25) -> DataFrame:
    """Select SKUs per store by monetary-unit sampling, using evenly spaced sample points."""

    def count_points_up_to(amount_sql: str) -> Column:
        return F.expr(
            f"(({amount_sql}) * {2 * points} + total_amount) div (total_amount * 2)"
        )

    positive_value_df = store_inventory.filter("amount > 0").select(
        "store_code", "item_color", "qty", "amount"
    )
    return (
        with_running_totals(
            positive_value_df, ["store_code"], ["item_color"], ["amount"]
        )
        .select(
            *positive_value_df.columns,
            *alias_columns(
                store_amount=f"CAST(total_amount AS {WIDE_MONEY})",
                hits=(
                    count_points_up_to("running_amount")
                    - count_points_up_to("running_amount - amount")
                ).cast("int"),
            ),
        )
        .filter("hits > 0")
    )


def forecast_impairment(
    base_df: DataFrame, rules: DataFrame, months: int = 12
) -> DataFrame:
    """Forecast monthly impairment of one period's stock, assuming stock and rules stay unchanged."""
    forecast_df = join_impairment_rules(base_df, rules).withColumn(
        "ahead", F.explode(F.expr(f"sequence(1, {months})"))
    )
    forecast_month = F.add_months("ap_date", "ahead")
    ratios_df = forecast_df.select(
        forecast_month.alias("outlook_date"),
        *RULE_KEY,
        "ttl_cost",
        *alias_columns(
            impair_ratio=impairment_ratio(forecast_month),
            ratio_before=impairment_ratio(F.add_months(forecast_month, -1)),
        ),
    )
    impairment_amount = times("ttl_cost", "impair_ratio")
    monthly_charge = to_money(impairment_amount - times("ttl_cost", "ratio_before"))
    return with_columns(
        ratios_df, impair_amt=impairment_amount, monthly_charge=monthly_charge
    ).drop("ratio_before")
