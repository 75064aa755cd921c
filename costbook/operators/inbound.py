"""Landed cost: posting goods received at their converted price plus duty, freight and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.functions.codes import SKU, extract_store_code
from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.dates import booked_to, timestamp_literal
from costbook.functions.money import MONEY, to_money, prorate, times
from costbook.operators.keyed import aggregate_with_key_hash, lookup_join
from costbook.operators.ledger import RECEIPT_ADJUSTMENT, local_currency_columns
from costbook.operators.lots import link_receipts_to_lots

# The posting type for goods receipts, and the note prefixed to an FX residual's invoice number.
RECEIPT = "Stockin"
RESIDUAL_NOTE = "ExchangeRate Adjustment:"


def get_style_currencies(items: DataFrame) -> DataFrame:
    """Return the vendor `currency` for each `item_code`.

    If a style's colours have different vendors, the one with the highest account number is used.
    """
    return aggregate_with_key_hash(
        items.filter("vendor_account_number IS NOT NULL"),
        ["item_code"],
        currency="max(struct(vendor_account_number, vendor_currency)).vendor_currency",
    )


def derive_receipt_currency(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Overwrite each receipt's entered currency with its style's vendor currency."""
    return lookup_join(
        receipts.drop("currency"), get_style_currencies(items), ["item_code"]
    )


def prepare_receipts(
    receipts: DataFrame, items: DataFrame, links: DataFrame
) -> DataFrame:
    """Return booked receipt lines enriched with their vendor currency and import lot."""
    booked = receipts.filter("ap_date IS NOT NULL")
    return link_receipts_to_lots(derive_receipt_currency(booked, items), links)


def compute_overhead_pool(
    invoices: DataFrame, receipts: DataFrame, truncate: bool = True
) -> DataFrame:
    """Sum other import fees and their allocation bases (received quantity and value) per period.

    The value is summed across vendor currencies without conversion; `truncate` casts it to an integer.
    """
    fees = invoices.filter("kind = 'other'").select("ap_date", "amount")
    value_type = "bigint" if truncate else MONEY
    return (
        union_all([fees, receipts.select("ap_date", "qty", "unit_price")])
        .filter("ap_date IS NOT NULL")
        .groupBy("ap_date")
        .agg(
            *alias_columns(
                fee_amt=to_money("sum(amount)"),
                received_qty="sum(qty)",
                received_value=f"CAST(sum(qty * unit_price) AS {value_type})",
            )
        )
    )


def post_receipts(
    receipts: DataFrame,
    lot_receipts: DataFrame,
    rates: DataFrame,
    overhead: DataFrame,
    config: CostingConfig,
) -> DataFrame:
    """Build one posting per invoice, warehouse and SKU from the period's prepared receipts.

    Each posting is allocated a share of its lot's duty (by value), its lot's freight (by quantity)
    and the period's other fees.
    """
    receipt_totals = receipts.groupBy(
        "lot_no",
        "asn_invoice_no",
        "currency",
        "location_code",
        "item_code",
        "color_code",
    ).agg(
        *alias_columns(
            doc_date="max(doc_date)",
            qty="sum(qty)",
            amount_dc=to_money("sum(qty * unit_price)"),
        )
    )
    with_rates = lookup_join(receipt_totals, rates, ["currency"])
    with_lot_totals = lookup_join(with_rates, lot_receipts.drop("ap_date"), ["lot_no"])
    period_overhead = (
        overhead.filter(booked_to(config.period)).select(F.struct("*")).scalar()
    )
    if config.fees_by_value:
        fees = prorate("_month.fee_amt", "amount_dc", "_month.received_value")
    else:
        fees = prorate("_month.fee_amt", "qty", "_month.received_qty")
    postings = with_columns(with_lot_totals, _month=period_overhead).select(
        *alias_columns(
            ap_date=F.lit(config.period),
            posting_type=f"'{RECEIPT}'",
            change_class="'Increase'",
            doc_date="doc_date",
            store_code=extract_store_code("location_code"),
            item_color=SKU,
        ),
        "qty",
        "currency",
        "exchange_rate",
        "location_code",
        "item_code",
        "color_code",
        "lot_no",
        "asn_invoice_no",
        "amount_dc",
        *alias_columns(
            tariff_amt=prorate("ttl_tariff_amt", "amount_dc", "ttl_amt"),
            freight_amt=prorate("ttl_freight_amt", "qty", "ttl_qty"),
            other_cost_amt=fees,
            source="'receipt'",
        ),
    )
    return with_landed_cost(postings)


def with_landed_cost(postings: DataFrame) -> DataFrame:
    """Add product cost, inward cost and their sum, treating nulls as 0.

    Charges are billed in the local currency, so only the product cost is converted.
    """
    costed = with_columns(
        postings,
        product_cost_amt=to_money("coalesce(amount_dc * exchange_rate, 0)"),
        inward_cost_amt=to_money(
            "coalesce(tariff_amt, 0) + coalesce(freight_amt, 0) + coalesce(other_cost_amt, 0)"
        ),
    )
    return with_columns(
        costed, amount_lc=to_money("product_cost_amt + inward_cost_amt")
    )


def post_fx_residual(postings: DataFrame, config: CostingConfig) -> DataFrame:
    """Post an adjustment per foreign-currency invoice: its converted total minus the amount posted.

    The adjustment is assigned to the invoice's maximum store code and SKU, chosen independently.
    """
    posted_amount_col = (
        "amount_lc" if config.fx_residual_base == "landed" else "product_cost_amt"
    )
    is_foreign = F.isnotnull("asn_invoice_no") & (
        F.col("currency") != config.local_currency
    )
    invoices = aggregate_with_key_hash(
        postings.filter(is_foreign).withColumnRenamed("exchange_rate", "source_rate"),
        ["asn_invoice_no", "source_rate"],
        store_code="max(store_code)",
        item_color="max(item_color)",
        residual=to_money(
            times("sum(amount_dc)", "source_rate") - F.sum(posted_amount_col)
        ),
    )
    return invoices.filter("residual != 0").select(
        *alias_columns(
            ap_date=F.lit(config.period),
            posting_type=f"'{RECEIPT_ADJUSTMENT}'",
            change_class="'Increase'",
            doc_date=timestamp_literal(config.period),
            store_code="store_code",
            item_color="item_color",
            qty="CAST(NULL AS bigint)",
        ),
        *local_currency_columns(config.local_currency),
        "asn_invoice_no",
        "source_rate",
        *alias_columns(
            amount_dc="residual",
            amount_lc="residual",
            credit_note=f"concat('{RESIDUAL_NOTE}', asn_invoice_no)",
            source="'fx_residual'",
        ),
    )
