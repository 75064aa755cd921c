"""Import purchasing reports: landed cost and reconciliation of invoices, lot links and receipts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.money import to_money, sum_money, ratio, total, sum_wide_money
from costbook.operators import lots
from costbook.operators.keyed import lookup_join

_LANDED_COST_COLUMNS = (
    "product_cost_amt",
    "tariff_amt",
    "freight_amt",
    "other_cost_amt",
    "amount_lc",
)


def compute_vendor_landed_cost(receipt_postings: DataFrame) -> DataFrame:
    """Sum landed cost per vendor and currency, split into product cost, duty, freight and fees."""
    vendor_totals = receipt_postings.groupBy("vendor_account_number", "currency").agg(
        *alias_columns(
            qty=total("qty"),
            **{name: sum_wide_money(name) for name in _LANDED_COST_COLUMNS},
            lot_count="count(DISTINCT lot_no)",
            asn_count="count(DISTINCT asn_invoice_no)",
        )
    )
    charges_expr = "tariff_amt + freight_amt + other_cost_amt"
    return with_columns(
        vendor_totals, charge_ratio=ratio(charges_expr, "product_cost_amt")
    )


def reconcile_lot_charges(
    register: DataFrame, invoices: DataFrame, lot_receipts: DataFrame, period: date
) -> DataFrame:
    """Reconcile amounts billed, frozen in the register and absorbed by receipts per lot and charge."""

    def build_charge_struct(charge: lots.Charge) -> Column:
        current_absorbed = F.zeroifnull(f"received.{charge.amount}")
        return F.struct(
            *alias_columns(
                charge=F.lit(charge.name),
                billed_amt=F.zeroifnull(f"billed.{charge.amount}"),
                registered_amt=F.zeroifnull(f"registered.{charge.amount}"),
                absorbed_amt=to_money(
                    lots.absorbed_before(charge.amount, period) + current_absorbed
                ),
            )
        )

    charges = (
        register.alias("registered")
        .join(lots.compute_billed_totals(invoices).alias("billed"), "lot_no", "left")
        .join(lot_receipts.alias("received"), "lot_no", "left")
        .select("lot_no", F.inline(F.array(*map(build_charge_struct, lots.CHARGES))))
    )
    return with_columns(
        charges,
        unregistered_amt=to_money("billed_amt - registered_amt"),
        unabsorbed_amt=to_money("registered_amt - absorbed_amt"),
    )


def match_invoices_to_receipts(invoices: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compare invoiced and received totals per supplier invoice and assign a match status."""
    invoice_lines = invoices.filter("kind = 'po'").selectExpr(
        "doc_no AS asn_invoice_no", "qty", "unit_price", "true AS invoiced"
    )
    receipt_lines = receipts.selectExpr(
        "asn_invoice_no", "qty", "unit_price", "false AS invoiced", "doc_date"
    )
    invoice_totals = (
        union_all([invoice_lines, receipt_lines])
        .filter("asn_invoice_no IS NOT NULL")
        .groupBy("asn_invoice_no")
        .agg(
            *alias_columns(
                invoiced_qty=total("qty", "invoiced"),
                received_qty=total("qty", "NOT invoiced"),
                invoiced_amt=sum_money("qty * unit_price", "invoiced"),
                received_amt=sum_money("qty * unit_price", "NOT invoiced"),
                last_receipt="max(doc_date)",
                has_invoice="bool_or(invoiced)",
                has_receipt="bool_or(NOT invoiced)",
            )
        )
    )
    status_expr = """
        CASE WHEN NOT has_invoice THEN 'not_invoiced'
             WHEN NOT has_receipt THEN 'not_received'
             WHEN received_qty < invoiced_qty THEN 'short'
             WHEN received_qty > invoiced_qty THEN 'excess'
             WHEN received_amt != invoiced_amt THEN 'price_differs'
             ELSE 'matched' END"""
    return with_columns(invoice_totals, match_status=status_expr).drop(
        "has_invoice", "has_receipt"
    )


def find_lot_link_exceptions(invoices: DataFrame, links: DataFrame) -> DataFrame:
    """Find documents with links but no invoice, an invoice but no lot, or multiple lots."""
    invoice_lines = with_columns(
        invoices.drop("lot_no"),
        amount="IF(kind = 'po', qty * unit_price, amount)",
        invoiced="true",
    )
    keyed_lines = lots.with_document_key(
        union_all([invoice_lines, links]).filter(lots.IS_LINKABLE)
    )
    documents = keyed_lines.groupBy(*lots.DOCUMENT_KEY).agg(
        *alias_columns(
            invoice_lines="count(invoiced)",
            amount=sum_money("amount"),
            lot_count="count(DISTINCT lot_no)",
        )
    )
    problem_expr = """
        CASE WHEN invoice_lines = 0 THEN 'no_invoice'
             WHEN lot_count = 0 THEN 'unlinked'
             WHEN lot_count > 1 THEN 'several_lots' END"""
    return documents.select(
        "kind",
        "doc_no",
        *alias_columns(
            customs_no="IF(kind = 'freight', customs_key, NULL)", problem=problem_expr
        ),
        "invoice_lines",
        "amount",
        "lot_count",
    ).filter("problem IS NOT NULL")


def find_missing_exchange_rates(receipts: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate receipts with no exchange rate per period, currency and style.

    These receipts would be assigned no product cost.
    """
    valid_rates = rates.filter("exchange_rate IS NOT NULL")
    return (
        lookup_join(receipts, valid_rates, ["ap_date", "currency"], "left_anti")
        .groupBy("ap_date", "currency", "item_code")
        .agg(
            *alias_columns(
                line_count="count(*)",
                qty=total("qty"),
                amount_dc=sum_money("qty * unit_price"),
            )
        )
    )
