"""Inventory impairment based on rules per store type, brand and season."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns
from costbook.functions.money import safe_divide, to_money, times
from costbook.operators.keyed import lookup_join
from costbook.sources.schemas import INPUT_COLUMNS

RULE_KEY = ("store_type", "brand", "fn_season")

# Values of `impair_type`.
IN_FULL, BY_AGE, NEVER = 1, 2, 3

# Defaults for stock without a rule: the suffixes of season codes that start with a year, the brand
# and store type that are written off immediately, and the age in years at which a season is impaired.
DATED_SEASON_SUFFIXES = ("RE", "SP", "SU", "FA", "FW", "SS")
GIFT_BRAND = "GWP"
DEFECTIVE_STORE_TYPE = "DefectiveStore"
DEFAULT_IMPAIR_YEARS = 3


def carry_forward_impairment_rules(rules: DataFrame, period: date) -> DataFrame:
    """Return the period's rules, or those of the latest earlier period if it has none."""
    candidates = rules.filter(F.col("ap_date") <= period).select(
        *INPUT_COLUMNS["impairment_rules"]
    )
    latest_period = candidates.agg(F.max("ap_date")).scalar()
    return with_columns(
        candidates.filter(F.col("ap_date") == latest_period), ap_date=F.lit(period)
    ).distinct()


def compute_impairment_base(pools: DataFrame) -> DataFrame:
    """Aggregate on-hand stock that has a season by period, store type, brand and season."""
    return (
        pools.filter("qty > 0 AND fn_season IS NOT NULL")
        .groupBy("ap_date", *RULE_KEY)
        .agg(
            *alias_columns(
                ttl_qty="sum(qty)",
                ttl_retail_amt=to_money("sum(qty * retail_price)"),
                ttl_cost=to_money("sum(amount)"),
            )
        )
    )


def seed_impairment_rules(rules: DataFrame, base: DataFrame) -> DataFrame:
    """Extend one period's rules with defaults, flagged `seeded`, for stock without a rule."""
    is_dated_season = F.substring("fn_season", -2, 2).isin(*DATED_SEASON_SUFFIXES)
    season_year = F.expr(
        "2000 + try_cast(regexp_extract(fn_season, '^[0-9]{2}', 0) AS int)"
    )
    is_fully_impaired = (F.col("brand") == GIFT_BRAND) | (
        F.col("store_type") == DEFECTIVE_STORE_TYPE
    )
    defaults = lookup_join(base, rules, RULE_KEY, "left_anti", nulls_match=True).select(
        "ap_date",
        *RULE_KEY,
        *alias_columns(
            season_year=F.when(is_dated_season, season_year).otherwise(0),
            impair_type=F.when(is_fully_impaired, IN_FULL)
            .when(is_dated_season, BY_AGE)
            .otherwise(NEVER),
            impair_year=F.lit(DEFAULT_IMPAIR_YEARS),
            seeded="true",
        ),
    )
    return with_columns(rules, seeded="false").select(*defaults.columns).union(defaults)


def impairment_ratio(month: Column) -> Column:
    """Return the fraction of cost impaired as of `month`, or 0 without a usable rule.

    Age-based impairment grows by 1/12 per month during the year the season reaches the rule's age.
    """
    years_overdue = (
        F.year(month).cast("bigint") - F.col("impair_year") - F.col("season_year")
    )
    is_age_based = F.col("impair_type") == BY_AGE
    impaired_months = (
        F.when(
            (F.col("impair_type") == IN_FULL) | (is_age_based & (years_overdue > 0)), 12
        )
        .when(is_age_based & (years_overdue == 0), F.month(month))
        .otherwise(0)
    )
    return safe_divide(impaired_months, "12")


def update_impairment_rules(rules: DataFrame, base: DataFrame) -> DataFrame:
    """Add defaults to one period's rules and compute each rule's `impair_ratio`."""
    all_rules = seed_impairment_rules(rules, base)
    ratio = impairment_ratio(F.col("ap_date")).alias("impair_ratio")
    return all_rules.select(*INPUT_COLUMNS["impairment_rules"], ratio, "seeded")


def join_impairment_rules(base: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join stock to one period's rules. Stock with a null brand matches no rule."""
    return lookup_join(base, rules.drop("ap_date"), RULE_KEY)


def with_impairment_amount(base: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `ttl_impair_amt`, the write-down under one period's updated rules."""
    amount = times("ttl_cost", "coalesce(impair_ratio, 0)")
    return join_impairment_rules(base, rules).select(
        *base.columns, amount.alias("ttl_impair_amt")
    )
