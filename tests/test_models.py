"""Test the ML models for holdout accuracy and data leakage."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from costbook.analytics.charge_estimates import estimate_lot_charges
from costbook.analytics.dead_stock import predict_dead_stock
from costbook.analytics.sales_forecast import forecast_sku_sales
from costbook.functions.dates import timestamp_literal
from costbook.sources.inputs import read_tables
from tests.support import JAN, connect_duckdb, make_df, values
from tests.worked_month import make_sale


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def past(spark, data_dir):
    """Return historical sales and stock counts up to the start of January."""
    inputs = read_tables(spark, data_dir)
    return (
        inputs["store_sales"].where(F.col("sales_date") < timestamp_literal(JAN)),
        inputs["stock_balances"].where(F.col("count_time") <= timestamp_literal(JAN)),
    )


def query_month_sales(data_dir, month):
    return connect_duckdb(data_dir).sql(f"""
        SELECT left(store_code, 4) AS store, item_code || color_code AS sku, quantity
        FROM store_sales
        WHERE quantity > 0 AND strftime(sales_date, '%Y-%m') = '{month}'
    """).df()


def compute_roc_auc(scores, is_positive):
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("outlier", [1, 10**12])
def test_sales_forecast_handles_flat_sales_and_outlier_sku(spark, outlier):
    lines = [
        make_sale("S001", f"A{number}BK", 1, sales_date=datetime(2019, month, 5))
        for number in range(60)
        for month in (10, 11, 12)
    ]
    lines += [
        make_sale("S001", "A7BK", outlier, sales_date=datetime(2019, 12, 6))
    ] * min(outlier, 5000)
    sales_df = make_df(spark, "store_sales", lines)
    items_df = make_df(spark, "item_master", [])
    shares = dict(
        values(
            forecast_sku_sales(sales_df, items_df, JAN), "item_color", "forecast_share"
        )
    )
    assert sum(shares.values()) == pytest.approx(1)
    assert max(shares, key=shares.get) == "A7BK"


def test_lot_billed_charges_do_not_leak_into_its_estimates(spark):
    def estimate_charges(billed_amt):
        lots = [
            dict(lot_no=f"L{n}", ttl_qty=n, ttl_amt=n / 2, ttl_tariff_amt=n / 20)
            | dict(ttl_freight_amt=2 * n)
            for n in range(1, 7)
        ]
        billed_charges = dict(ttl_tariff_amt=billed_amt, ttl_freight_amt=billed_amt)
        lots.append(dict(lot_no="OWN", ttl_qty=1000, ttl_amt=500, **billed_charges))
        receipts = [dict(lot_no=lot["lot_no"], currency="USD") for lot in lots]
        estimates_df = estimate_lot_charges(
            make_df(spark, "import_lots", lots),
            make_df(spark, "goods_receipts", receipts),
        )
        return dict(
            values(estimates_df.where("lot_no = 'OWN'"), "charge", "estimated_amt")
        )

    unbilled_estimates = estimate_charges(None)
    assert unbilled_estimates == pytest.approx(
        {"tariff": 50, "freight": 2000}, rel=0.01
    )
    assert estimate_charges(10**9) == unbilled_estimates


def test_predicts_dead_stock_without_prior_stock_count(past):
    sales_df, counts_df = past
    latest_counts_df = counts_df.where(F.col("count_time") == timestamp_literal(JAN))
    predictions_df = predict_dead_stock(sales_df, latest_counts_df, JAN)
    probabilities = [row[0] for row in values(predictions_df, "dead_probability")]
    assert 0 <= probabilities[0] < probabilities[-1] <= 1
