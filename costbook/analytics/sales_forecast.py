"""Forecast each SKU's share of next month's unit sales.

The baseline is the SKU's sale line count last month, which is less skewed by bulk orders than its
unit count. A ridge regression, trained to predict last month from the two months before it, adjusts
the baseline for the SKU's lifecycle stage. The SKU's average units per line then converts lines to
units.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.analytics.linear import WEIGHTED_SQUARED_LOSS, fit_linear_predictor
from costbook.functions.codes import SKU
from costbook.functions.columns import with_columns, alias_columns
from costbook.functions.dates import add_months, truncate_to_month, timestamp_literal
from costbook.operators.keyed import lookup_join
from costbook.operators.ledger import attach_item_attributes
from costbook.sources.scratch import materialize

FEATURES = ("own_swing", "style_trend", "season_decline", "new_style")
L2_PENALTY = 10.0

# Irreducible variance of a SKU's log growth, regardless of its line count.
DRIFT_VARIANCE = 0.05

# Line count at which a SKU's own units per line has the same weight as the overall average.
PRIOR_LINE_COUNT = 100


def _build_sales_history(sales: DataFrame, items: DataFrame, month: date) -> DataFrame:
    """Aggregate sales before `month` by SKU: units, style, season and `lines_<n>` n months ago."""
    is_past_sale = F.expr(f"quantity > 0 AND {SKU} IS NOT NULL") & (
        F.col("sales_date") < timestamp_literal(month)
    )
    month_filters = {n: f"sold_in = DATE '{add_months(month, -n)}'" for n in (1, 2, 3)}
    skus = (
        with_columns(
            sales.filter(is_past_sale),
            item_color=SKU,
            sold_in=truncate_to_month("sales_date"),
        )
        .groupBy("item_color")
        .agg(
            *alias_columns(
                past_units="sum(quantity)",
                past_lines="count(*)",
                **{
                    f"lines_{n}": f"count_if({condition})"
                    for n, condition in month_filters.items()
                },
            )
        )
    )
    enriched = attach_item_attributes(skus, items, ["item_code", "fn_season"])
    return with_columns(enriched, item_code="coalesce(item_code, item_color)")


def _compute_overall_growth(history: DataFrame, back: int) -> Column:
    """Compute the month-over-month ratio of total sale lines as of `back` months ago."""
    return history.selectExpr(
        f"(sum(lines_{back}) + 1) / (sum(lines_{back + 1}) + 1)"
    ).scalar()


def _compute_relative_trend(struct_col: str, damping: int) -> Column:
    """Compute growth relative to all SKUs, from -1 to 1, shrunk towards 0 by `damping` lines."""
    actual = F.col(f"{struct_col}.now")
    expected = F.col(f"{struct_col}.before") * F.col("growth")
    return (actual - expected) / (actual + expected + damping)


def _build_features(history: DataFrame, back: int) -> DataFrame:
    """Build FEATURES and the log line count (`offset`) as of `back` months ago."""
    current_col = f"lines_{back}"
    previous_col = f"lines_{back + 1}"
    totals_expr = (
        f"named_struct('now', sum({current_col}), 'before', sum({previous_col}))"
    )
    growth = _compute_overall_growth(history, back)
    skus = with_columns(
        history,
        own=f"named_struct('now', {current_col}, 'before', {previous_col})",
        growth=growth,
    )
    for group, key in (("style", "item_code"), ("season", "fn_season")):
        group_totals = history.groupBy(key).agg(*alias_columns(**{group: totals_expr}))
        skus = lookup_join(skus, group_totals, [key], nulls_match=True)
    return with_columns(
        skus,
        offset="ln(own.now + 0.5)",
        # Changes at low line counts are mostly noise and tend to revert to the mean.
        own_swing=_compute_relative_trend("own", damping=2)
        * 3
        / (F.col("own.now") + 3),
        style_trend=_compute_relative_trend("style", damping=2),
        season_decline=F.least(
            _compute_relative_trend("season", damping=20), F.lit(0.0)
        ),
        new_style="IF(style.before = 0, 1d, 0d)",
    )


def _fit_forecast_model(history: DataFrame) -> Column:
    """Fit a predictor of log expected lines. The log scale keeps outliers from dominating the fit."""
    training_features = _build_features(history, back=2).filter("past_lines > lines_1")
    label = F.ln(F.col("lines_1") / _compute_overall_growth(history, back=1) + 0.5)
    weight = 1 / (F.exp(-F.col("offset")) + DRIFT_VARIANCE)
    examples = materialize(
        training_features.select(
            *alias_columns(label=label, weight=weight), "offset", *FEATURES
        )
    )
    return fit_linear_predictor(examples, FEATURES, WEIGHTED_SQUARED_LOSS, L2_PENALTY)


def forecast_sku_sales(sales: DataFrame, items: DataFrame, month: date) -> DataFrame:
    """Return `past_units` and the `forecast_share` of `month` for each SKU sold before it."""
    history = materialize(_build_sales_history(sales, items, month))
    overall_units_per_line = history.selectExpr(
        "sum(past_units) / sum(past_lines)"
    ).scalar()
    units_per_line = (
        F.col("past_units") + overall_units_per_line * PRIOR_LINE_COUNT
    ) / (F.col("past_lines") + PRIOR_LINE_COUNT)
    expected_units = (F.exp(_fit_forecast_model(history)) * units_per_line).alias(
        "expected"
    )
    forecasts = materialize(
        _build_features(history, back=1).select(
            "item_color", "past_units", expected_units
        )
    )
    share = F.col("expected") / forecasts.agg(F.sum("expected")).scalar()
    return forecasts.select("item_color", "past_units", share.alias("forecast_share"))
