"""The accounting calendar: opening months, carrying rates forward and recording stage status."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.errors import InputError
from costbook.functions.columns import alias_columns, create_single_row_df, union_all
from costbook.functions.dates import add_months, booked_to, truncate_to_month
from costbook.sources.inputs import Tables

SETTING_KEY = ("kind", "ap_date", "from_currency", "to_currency")

# The option key for the local currency, and the code and name of a carried-forward tax rate.
LOCAL_CURRENCY_OPTION = "LocalCurrency"
CARRIED_TAX_CODE = "TAX"
CARRIED_TAX_NAME = "VAT"


class Stage(Enum):
    """Monthly costing stages. Each value names the stage's completion flag in the calendar."""

    INBOUND = "purchase_cost_allocated"
    OUTBOUND = "writeoff_cost_allocated"
    VALUATION = "unit_costing_calculated"


def with_local_currency(config: CostingConfig, tables: Tables) -> CostingConfig:
    """Return the config, filling in its local currency from the settings if it is unset."""
    if config.local_currency is not None:
        return config
    options = tables["period_settings"].filter("kind = 'option'")
    currency_option = options.filter(F.col("setting_code") == LOCAL_CURRENCY_OPTION)
    currency = currency_option.agg(F.max("setting_text")).first()[0]
    if currency is None:
        raise InputError(
            f"period_settings has no {LOCAL_CURRENCY_OPTION} option; pass a currency"
        )
    return replace(config, local_currency=currency)


def get_effective_settings(settings: DataFrame, config: CostingConfig) -> DataFrame:
    """Return each setting's effective `rate` for the month and its source period (`set_in`).

    Calendar, tax, markup and carried-currency settings fall back to their latest earlier row;
    other exchange rates do not. A null tax or markup rate in the month triggers the fallback, but
    a null exchange rate does not.
    """
    can_carry_forward = F.expr("kind IN ('period', 'tax', 'markup')") | (
        F.expr("kind = 'exchange'")
        & F.col("from_currency").isin(*config.carried_currencies)
        & (F.col("to_currency") == config.local_currency)
    )
    is_set_in_period = booked_to(config.period) & F.expr(
        "kind IN ('period', 'exchange') OR rate IS NOT NULL"
    )
    return (
        settings.filter(
            is_set_in_period | (can_carry_forward & (F.col("ap_date") < config.period))
        )
        .groupBy("kind", "from_currency", "to_currency")
        .agg(*alias_columns(rate="max_by(rate, ap_date)", set_in="max(ap_date)"))
    )


def carry_forward_settings(
    settings: DataFrame, config: CostingConfig, start_calendar: bool = False
) -> DataFrame:
    """Return the calendar row and carried-forward rates to insert when opening the month.

    Settings with no earlier row are skipped, except for the calendar when `start_calendar` is set.
    """
    if start_calendar:
        seed_cols = alias_columns(
            kind="'period'", ap_date=F.lit(add_months(config.period, -1))
        )
        settings = union_all(
            [settings, create_single_row_df(settings.sparkSession, *seed_cols)]
        )
    carried_forward = get_effective_settings(settings, config).filter(
        F.col("set_in") < config.period
    )
    return carried_forward.select(
        "kind",
        "from_currency",
        "to_currency",
        *alias_columns(
            ap_date=F.lit(config.period),
            rate="IF(kind != 'period', rate, NULL)",
            setting_code=f"IF(kind = 'tax', '{CARRIED_TAX_CODE}', NULL)",
            setting_text=f"IF(kind = 'tax', '{CARRIED_TAX_NAME}', NULL)",
            closed="IF(kind = 'period', 0, NULL)",
        ),
    )


def get_exchange_rates(
    settings: DataFrame, local_currency: str, *extra_cols: str
) -> DataFrame:
    """Return the exchange rates into the local currency as `currency` and `exchange_rate`."""
    is_rate_to_local = F.expr("kind = 'exchange'") & (
        F.col("to_currency") == local_currency
    )
    return settings.filter(is_rate_to_local).selectExpr(
        *extra_cols, "from_currency AS currency", "rate AS exchange_rate"
    )


def markup_rate(settings: DataFrame, config: CostingConfig) -> Column:
    """Return the month's markup rate as a scalar subquery, which is null if no rate applies."""
    return (
        get_effective_settings(settings.filter("kind = 'markup'"), config)
        .select("rate")
        .scalar()
    )


def get_period_calendar(settings: DataFrame) -> DataFrame:
    """Return one row per accounting period with its `closed` and stage completion flags."""
    flag_cols = (stage.value for stage in Stage)
    return settings.filter("kind = 'period'").select("ap_date", "closed", *flag_cols)


def update_calendar(settings: DataFrame, *months: date, **values: object) -> DataFrame:
    """Update columns in the calendar rows for the given months. Missing rows are not inserted."""
    is_target_row = (F.col("kind") == "period") & F.col("ap_date").isin(*months)
    return settings.withColumns(
        {
            name: F.when(is_target_row, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def stage_flags(stages: Iterable[Stage], done: bool) -> dict[str, int]:
    """Return the calendar flag values that mark stages as complete or incomplete."""
    return {stage.value: int(done) for stage in stages}


def get_open_periods(settings: DataFrame) -> DataFrame:
    """Return the calendar rows for open periods, excluding rows where `closed` is null."""
    return settings.filter("kind = 'period' AND closed != 1")


def first_open_period(settings: DataFrame, period: date) -> Column:
    """Return a scalar subquery for the earliest open period on or after `period` (null if none)."""
    candidates = get_open_periods(settings).filter(F.col("ap_date") >= period)
    return candidates.agg(F.min("ap_date")).scalar()


def with_open_period(
    lines: DataFrame, settings: DataFrame, date_column: str
) -> DataFrame:
    """Add `open_period`: the earliest open period in or after each line's month, or null.

    Open periods (at most twelve a year) are collected into a single array to avoid a join.
    """
    open_periods = get_open_periods(settings).agg(F.collect_set("ap_date")).scalar()
    candidates = F.filter(
        "_open_periods", lambda period: period >= truncate_to_month(date_column)
    )
    return (
        lines.withColumn("_open_periods", open_periods)
        .withColumn("open_period", F.array_min(candidates))
        .drop("_open_periods")
    )
