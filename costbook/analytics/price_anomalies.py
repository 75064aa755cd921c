"""Unsupervised detection of anomalous receipt prices that would distort the average cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns
from costbook.operators.keyed import lookup_join
from costbook.sources.scratch import materialize

# Medians are computed over histograms with 0.1% bins, whose size does not grow with the row count.
BINS_PER_LOG_UNIT = 1000

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826

# Assume prices vary by at least 1%, even if most lines have identical prices.
MIN_STDDEV = 0.01


def _compute_median_prices(prices: DataFrame) -> DataFrame:
    """Compute the median receipt line price for each style."""
    price_bin = f"round(ln(unit_price) * {BINS_PER_LOG_UNIT})"
    histogram = prices.groupBy("item_code", *alias_columns(step=price_bin)).agg(
        *alias_columns(price="CAST(min(unit_price) AS double)", lines="sum(line_count)")
    )
    median = "exp(percentile(ln(price), 0.5, lines))"
    return histogram.groupBy("item_code").agg(*alias_columns(expected_price=median))


def score_receipt_price_anomalies(receipts: DataFrame) -> DataFrame:
    """Return the style's median price and an anomaly score for each style and unit price.

    The score is a robust z-score of the log ratio of price to median. The ratio is independent of
    currency and price level, so scores are comparable across styles, and 0.1x scores the same as 10x.
    """
    prices = materialize(
        receipts.filter("item_code IS NOT NULL AND unit_price > 0")
        .groupBy("item_code", "unit_price")
        .agg(F.count("*").alias("line_count"))
    )
    deviations = materialize(
        with_columns(
            lookup_join(prices, _compute_median_prices(prices), ["item_code"]),
            distance="abs(ln(unit_price / expected_price))",
        )
    )
    binned_mad = f"percentile(round(distance * {BINS_PER_LOG_UNIT}), 0.5, line_count)"
    robust_stddev = deviations.agg(
        F.expr(binned_mad) / BINS_PER_LOG_UNIT * _MAD_TO_STDDEV
    ).scalar()
    score = F.col("distance") / F.greatest(robust_stddev, F.lit(MIN_STDDEV))
    return with_columns(deviations, anomaly_score=score).drop("distance")
