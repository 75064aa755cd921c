"""Predict which counted stock will not sell at its store in the month after the stock count.

A logistic regression is trained on the previous month's count, whose labels are already known. It
adjusts the baseline odds implied by the recent sales rate, and more training data allows a larger
adjustment.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.analytics.linear import LOGISTIC_LOSS, fit_linear_predictor
from costbook.functions.codes import SKU, extract_store_code
from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.dates import add_months, truncate_to_month, timestamp_literal
from costbook.functions.money import total
from costbook.operators.keyed import lookup_join
from costbook.operators.valuation import get_store_stock_counts
from costbook.sources.scratch import materialize

L2_PENALTY = 1.0

# "recent" counts sale lines in the month before the stock count, "earlier" counts those in all
# prior months, and "places" counts the store-SKU pairs with stock on hand.
FEATURES = (
    "stock_qty",
    "recent",
    "earlier",
    "sku_recent",
    "sku_earlier",
    "sku_places",
    "store_recent",
    "store_places",
)
_LOG_FEATURES = {f"log_{name}": f"log1p({name})" for name in FEATURES}


def _build_monthly_history(
    sales: DataFrame, balances: DataFrame, month: date
) -> DataFrame:
    """Aggregate sale lines (`lines_<n>`) and stock (`stock_<n>`) n months ago by store and SKU."""
    before_cutoff = F.col("sales_date") < timestamp_literal(month)
    sale_lines = sales.filter(before_cutoff & (F.col("quantity") > 0)).select(
        *alias_columns(
            store_code=extract_store_code("store_code"),
            item_color=SKU,
            sold_in=truncate_to_month("sales_date"),
        )
    )
    stock_counts = [
        with_columns(
            get_store_stock_counts(balances, add_months(month, -n)), back=F.lit(n)
        )
        for n in (0, 1)
    ]
    aggregates = {f"stock_{n}": total("counted_qty", f"back = {n}") for n in (0, 1)}
    aggregates["all_lines"] = F.count("sold_in")
    for n in (0, 1, 2):
        aggregates[f"lines_{n}"] = F.count_if(F.col("sold_in") == add_months(month, -n))
    return (
        union_all([sale_lines, *stock_counts])
        .filter("store_code IS NOT NULL AND item_color IS NOT NULL")
        .groupBy("store_code", "item_color")
        .agg(*alias_columns(**aggregates))
    )


def _build_stock_features(history: DataFrame, back: int) -> DataFrame:
    """Build FEATURES for stock counted `back` months ago, plus that month's sale lines (`later`)."""
    store_skus = with_columns(
        history,
        stock_qty=f"stock_{back}",
        later=f"lines_{back}",
        recent=f"lines_{back + 1}",
        earlier=" - ".join(["all_lines", *(f"lines_{n}" for n in range(back + 2))]),
    )
    in_stock_count = "count_if(stock_qty > 0)"
    sku_features = store_skus.groupBy("item_color").agg(
        *alias_columns(
            sku_recent="sum(recent)",
            sku_earlier="sum(earlier)",
            sku_places=in_stock_count,
        )
    )
    store_features = store_skus.groupBy("store_code").agg(
        *alias_columns(store_recent="sum(recent)", store_places=in_stock_count)
    )
    log_odds = "-ln((recent + sku_recent / sku_places) / 2 + 0.05)"
    in_stock = lookup_join(
        store_skus.filter("stock_qty > 0"), sku_features, ["item_color"]
    )
    return with_columns(
        lookup_join(in_stock, store_features, ["store_code"]),
        offset=log_odds,
        **_LOG_FEATURES,
    )


def _fit_dead_stock_model(stock_features: DataFrame) -> Column:
    """Fit the model and return the no-sale probability over `_build_stock_features` columns."""
    label = "IF(later = 0, 1d, 0d) AS label"
    examples = materialize(stock_features.selectExpr(label, "offset", *_LOG_FEATURES))
    return 1 / (
        1
        + F.exp(
            -fit_linear_predictor(
                examples, list(_LOG_FEATURES), LOGISTIC_LOSS, L2_PENALTY
            )
        )
    )


def predict_dead_stock(sales: DataFrame, balances: DataFrame, month: date) -> DataFrame:
    """Predict the probability of no sales in `month` for each store and SKU in its opening count."""
    history = materialize(_build_monthly_history(sales, balances, month))
    probability = _fit_dead_stock_model(_build_stock_features(history, back=1))
    return _build_stock_features(history, back=0).select(
        "store_code", "item_color", "stock_qty", probability.alias("dead_probability")
    )
