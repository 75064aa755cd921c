"""General ledger reports for a costed month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.dates import add_months, booked_to
from costbook.functions.money import (
    WIDE_MONEY,
    safe_divide,
    to_money,
    times,
    total,
    sum_wide_money,
)
from costbook.operators.impairment import RULE_KEY, join_impairment_rules
from costbook.operators.outbound import IS_SALE
from costbook.operators.valuation import close_pool_inventory

# Maps each source to its (debit, credit) accounts for a positive amount.
ACCOUNTS = {
    "receipt": ("inventory", "goods_received"),
    "receipt_adjustment": ("inventory", "goods_received"),
    "fx_residual": ("inventory", "exchange_differences"),
    "reversed_charges": ("inventory", "import_charges_expense"),
    "sale": ("inventory", "cost_of_sales"),
    "transfer_in": ("inventory", "goods_in_transit"),
    "transfer_out": ("inventory", "goods_in_transit"),
    "special": ("inventory", "stock_gains_and_losses"),
    "inventory_adjustment": ("inventory", "stock_gains_and_losses"),
    "markup_on_outflows": ("store_markup_charged", "markup_realised"),
    "markup_on_inflows": ("store_markup_charged", "markup_unrealised"),
    "impairment": ("impairment_expense", "impairment_allowance"),
}


def compute_impairment_roll_forward(
    bookings: DataFrame, summary: DataFrame, period: date
) -> DataFrame:
    """Compare last month's booked impairment with this month's per store type, brand and season."""
    prior_bookings = with_columns(
        bookings.filter(booked_to(add_months(period, -1))), opening="true"
    )
    balance_filters = {"opening": "opening", "closing": "opening IS NULL"}
    agg_exprs = {
        f"{prefix}_cost": sum_wide_money("ttl_cost", condition)
        for prefix, condition in balance_filters.items()
    }
    agg_exprs |= {
        f"{prefix}_amt": sum_wide_money("ttl_impair_amt", condition)
        for prefix, condition in balance_filters.items()
    }
    balances = (
        union_all([prior_bookings, summary])
        .groupBy(*RULE_KEY)
        .agg(*alias_columns(**agg_exprs))
    )
    return balances.selectExpr(
        f"DATE '{period}' AS ap_date",
        *RULE_KEY,
        "opening_cost",
        "closing_cost",
        "opening_amt",
        f"CAST(greatest(closing_amt - opening_amt, 0) AS {WIDE_MONEY}) AS charge_amt",
        f"CAST(greatest(opening_amt - closing_amt, 0) AS {WIDE_MONEY}) AS release_amt",
        "closing_amt",
    )


def build_journal_entries(
    costed_ledger: DataFrame,
    markup: DataFrame,
    impairment: DataFrame,
    fx_residual_base: str,
) -> DataFrame:
    """Build journal entries per profit centre and source.

    Combines the month's ledger, markup and impairment roll-forward. A residual based on landed
    cost reverses duty, freight and fees, so it is booked as an import charges expense rather than
    an exchange difference. Impairment entries have no profit centre.
    """
    residual_source = (
        "reversed_charges" if fx_residual_base == "landed" else "fx_residual"
    )
    change_dfs = [
        costed_ledger.filter("change_class != 'Beginning'").selectExpr(
            "ap_date",
            "profit_center",
            "amount_lc AS amount",
            f"IF(source = 'fx_residual', '{residual_source}', source) AS source",
        ),
        markup.selectExpr(
            "ap_date",
            "profit_center",
            "markup_amount AS amount",
            "IF(markup_type = 'Sales', 'markup_on_outflows', 'markup_on_inflows') AS source",
        ),
        impairment.selectExpr(
            "ap_date", "charge_amt - release_amt AS amount", "'impairment' AS source"
        ),
    ]
    account_map = F.create_map(
        *(
            F.lit(item)
            for source, pair in ACCOUNTS.items()
            for item in (source, list(pair))
        )
    )
    entry_lines = (
        F.struct(
            *alias_columns(account=account_map[F.col("source")][side], amount=amount)
        )
        for side, amount in enumerate(("change", "-change"))
    )
    return (
        union_all(change_dfs)
        .groupBy("ap_date", "profit_center", "source")
        .agg(sum_wide_money("amount").alias("change"))
        .filter("change != 0")
        .select("ap_date", "profit_center", "source", F.inline(F.array(*entry_lines)))
        .selectExpr(
            "ap_date",
            "profit_center",
            "source",
            "account",
            f"CAST(greatest(amount, 0) AS {WIDE_MONEY}) AS debit",
            f"CAST(greatest(-amount, 0) AS {WIDE_MONEY}) AS credit",
        )
    )


def compute_pool_selling_prices(costed_ledger: DataFrame) -> DataFrame:
    """Return closing stock per pool with `units_sold` and the average net `selling_price`."""
    units_sold = total("-qty", IS_SALE)
    return close_pool_inventory(
        costed_ledger,
        units_sold=units_sold,
        selling_price=safe_divide(sum_wide_money("sales_net_amt"), units_sold),
    )


def find_nrv_shortfalls(pools: DataFrame, rules: DataFrame) -> DataFrame:
    """Find pools carried above net realisable value (NRV) even after seasonal impairment.

    Stock must be carried at the lower of cost and NRV, so `shortfall` must also be written down.
    """
    valued_pools = with_columns(
        join_impairment_rules(pools.filter("qty > 0 AND units_sold > 0"), rules),
        impair_amt=times("amount", "coalesce(impair_ratio, 0)"),
        realisable_amt=to_money("qty * greatest(selling_price, 0)"),
    )
    return valued_pools.select(
        "store_type",
        "item_color",
        "qty",
        "amount",
        "impair_amt",
        "units_sold",
        "selling_price",
        "realisable_amt",
        *alias_columns(shortfall=to_money("amount - impair_amt - realisable_amt")),
    ).filter("shortfall > 0")


def summarise_unpooled_postings(postings: DataFrame) -> DataFrame:
    """Aggregate postings excluded from valuation by a null store type, per store and source."""
    return (
        postings.filter("store_type IS NULL")
        .groupBy("store_code", "source")
        .agg(
            *alias_columns(
                row_count="count(*)",
                qty=total("qty"),
                amount_lc=sum_wide_money("amount_lc"),
                sales_net_amt=sum_wide_money("sales_net_amt"),
            )
        )
    )
