"""Estimate each lot's duty and freight from other lots, to accrue unbilled charges.

An estimate is the lot's value or quantity times the median rate of comparable lots. Estimates from
broad and narrow peer groups are blended, weighted by each group's number of billed lots. Lots are
hashed into folds and estimated out of fold, so a billed lot can be validated against its estimate
without target leakage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns
from costbook.operators.keyed import aggregate_with_key_hash, lookup_join
from costbook.operators.lots import CHARGES, Charge
from costbook.sources.scratch import materialize

NUM_FOLDS = 10

# Number of billed lots at which a peer group has the same weight as all broader groups combined.
PRIOR_LOT_WEIGHT = 1.5

# Rates are bucketed into 1% bins, so medians are computed over a histogram rather than all lots.
BINS_PER_LOG_UNIT = 100

_PEER_GROUP_KEY = ("charge", "way", "peers", "fold")


def _get_lot_currencies(receipts: DataFrame) -> DataFrame:
    """Return the most frequent currency among each lot's receipt lines."""
    counts = (
        receipts.filter("currency IS NOT NULL").groupBy("lot_no", "currency").count()
    )
    return aggregate_with_key_hash(
        counts, ["lot_no"], currency="max(struct(count, currency)).currency"
    )


def _build_estimation_methods(charge: Charge) -> list[Column]:
    """Build a charge's estimation methods in priority order, each a peer group and a rate basis.

    A lot's value is in its vendor's currency. Its price level also reflects that currency's scale,
    which helps when the lot has no receipts yet or they are in mixed currencies.
    """
    price_level = "CAST(round(log(3, try_divide(ttl_amt, ttl_qty))) AS string)"
    methods = [
        (f"concat(currency, ' ', {price_level})", charge.spread_by),
        (price_level, charge.spread_by),
        ("currency", "ttl_qty"),
        ("'all'", "ttl_qty"),
        ("'all'", "1"),
    ]
    return [
        F.struct(
            *alias_columns(
                charge=F.lit(charge.name),
                registered_amt=charge.amount,
                way=F.lit(priority),
                peers=peer_group,
                units=f"CAST({rate_basis} AS double)",
            )
        )
        for priority, (peer_group, rate_basis) in enumerate(methods)
    ]


def _compute_out_of_fold_rates(lot_methods: DataFrame) -> DataFrame:
    """Compute out-of-fold median rates of billed lots, weighted by the square root of quantity."""
    rate_bin = f"round(ln(registered_amt / units) * {BINS_PER_LOG_UNIT})"
    histogram = (
        lot_methods.filter("registered_amt > 0")
        .groupBy(*_PEER_GROUP_KEY, *alias_columns(step=rate_bin))
        .agg(
            *alias_columns(
                lots="count(*)", weight="sum(ceil(sqrt(greatest(ttl_qty, 1))))"
            )
        )
    )
    other_folds = F.expr(f"explode(array_remove(sequence(0, {NUM_FOLDS - 1}), fold))")
    median = f"exp(percentile(step, 0.5, weight) / {BINS_PER_LOG_UNIT})"
    return (
        histogram.withColumn("fold", other_folds)
        .groupBy(*_PEER_GROUP_KEY)
        .agg(*alias_columns(lots="sum(lots)", rate=median))
    )


def estimate_lot_charges(register: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the registered and estimated amount for each lot and charge.

    The estimate is 0 if no other lot was billed. `receipts` holds prepared receipt lines from any
    period and is used to determine each lot's currency.
    """
    lots = materialize(register.join(_get_lot_currencies(receipts), "lot_no", "left"))
    methods = F.array(
        *(method for charge in CHARGES for method in _build_estimation_methods(charge))
    )
    lot_methods = (
        with_columns(lots, fold=f"CAST(pmod(xxhash64(lot_no), {NUM_FOLDS}) AS int)")
        .select("lot_no", "fold", "ttl_qty", F.inline(methods))
        .filter("peers IS NOT NULL AND units > 0")
    )
    weight = f"pow(lots, 2) / (pow(lots, 2) + pow({PRIOR_LOT_WEIGHT}, 2)) AS trust"
    estimate = f"struct(way, {weight}, ln(rate * units) AS level)"
    estimates = f"collect_list({estimate}) FILTER (WHERE lots > 0)"
    blend = "(so_far, own) -> own.trust * own.level + (1 - own.trust) * coalesce(so_far, own.level)"
    blended = f"coalesce(exp(aggregate(sort_array({estimates}, false), double(NULL), {blend})), 0)"
    return (
        lookup_join(
            lot_methods, _compute_out_of_fold_rates(lot_methods), _PEER_GROUP_KEY
        )
        .groupBy("lot_no", "charge", "registered_amt")
        .agg(*alias_columns(estimated_amt=blended))
    )
