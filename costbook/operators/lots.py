"""Link invoices and receipts to import lots (shipments) and allocate their duty and freight.

The register has one row per lot. A lot's totals are fixed when it is first registered, and its
`lot_receipts` array holds one entry per period in which goods were received.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns
from costbook.functions.dates import booked_to
from costbook.functions.money import to_money, prorate
from costbook.operators.documents import IS_UNPOSTED
from costbook.operators.keyed import aggregate_with_key_hash, lookup_join
from costbook.sources.schemas import LOT_RECEIPT_COLUMNS

# The tax type that identifies import duty on a tax bill.
DUTY_TAX_TYPE = "01"

# Documents that can be linked to a lot. A freight bill's key also includes its customs number.
IS_LINKABLE = (
    "doc_no IS NOT NULL"
    " AND (kind IN ('po', 'tariff') OR (kind = 'freight' AND customs_no IS NOT NULL))"
)
DOCUMENT_KEY = ("kind", "doc_no", "customs_key")


@dataclass(frozen=True)
class Charge:
    """A charge that is billed per lot and allocated as the lot's goods are received."""

    name: str
    billed_by: str
    spread_by: str

    @property
    def amount(self) -> str:
        """Name of the charge's amount column in both the register and the lot receipts."""
        return f"ttl_{self.name}_amt"

    @property
    def settled_in(self) -> str:
        """Name of the register column holding the period in which the remainder is allocated."""
        return f"allocated_all_{self.name}_flg"


TARIFF = Charge(
    "tariff", f"kind = 'tariff' AND tax_type = '{DUTY_TAX_TYPE}'", spread_by="ttl_amt"
)
FREIGHT = Charge("freight", "kind = 'freight'", spread_by="ttl_qty")
CHARGES = (TARIFF, FREIGHT)

MEASURES = ("qty", "amt", "tariff_amt", "freight_amt")
PROGRESS_COLUMNS = {
    f"{prefix}_{measure}": LOT_RECEIPT_COLUMNS[f"ttl_{measure}"]
    for prefix in ("ttl_stock", "allocated")
    for measure in MEASURES
}


def with_document_key(df: DataFrame) -> DataFrame:
    """Add the `customs_key` column of DOCUMENT_KEY to invoices or links."""
    return with_columns(df, customs_key="IF(kind = 'freight', customs_no, '')")


def get_linked_documents(links: DataFrame, period: date) -> DataFrame:
    """Return each document linked in the period, with its maximum `lot_no` and a `linked` flag."""
    period_links = with_document_key(
        links.filter(booked_to(period) & F.expr(IS_LINKABLE))
    )
    return aggregate_with_key_hash(
        period_links, DOCUMENT_KEY, lot_no="max(lot_no)", linked="true"
    )


def link_invoices_to_lots(
    invoices: DataFrame, links: DataFrame, period: date
) -> DataFrame:
    """Assign invoices from any period the maximum `lot_no` linked to them in the given period.

    Unmatched invoices keep their existing `lot_no`.
    """
    linked_docs = get_linked_documents(links, period).toDF(
        *DOCUMENT_KEY, "_linked_lot", "_linked"
    )
    joined = lookup_join(with_document_key(invoices), linked_docs, DOCUMENT_KEY)
    updated = with_columns(joined, lot_no="IF(_linked, _linked_lot, lot_no)")
    return updated.drop("customs_key", "_linked", "_linked_lot")


def link_receipts_to_lots(receipts: DataFrame, links: DataFrame) -> DataFrame:
    """Set each receipt's lot from its invoice's latest link in any period, or null if unmatched."""
    latest_links = aggregate_with_key_hash(
        links.filter("kind = 'po'"),
        ["doc_no"],
        lot_no="max(struct(ap_date, lot_no)).lot_no",
    )
    return lookup_join(
        receipts.drop("lot_no"), latest_links, {"asn_invoice_no": "doc_no"}
    )


def compute_billed_totals(invoices: DataFrame) -> DataFrame:
    """Compute the totals invoiced to date for each lot. Unbilled charges are null."""
    charge_aggs = {
        charge.amount: to_money(f"sum(amount) FILTER (WHERE {charge.billed_by})")
        for charge in CHARGES
    }
    return (
        invoices.filter("lot_no IS NOT NULL")
        .groupBy("lot_no")
        .agg(
            *alias_columns(
                has_goods="bool_or(kind = 'po')",
                ttl_qty="sum(qty) FILTER (WHERE kind = 'po')",
                ttl_amt=to_money("sum(qty * unit_price) FILTER (WHERE kind = 'po')"),
                **charge_aggs,
            )
        )
    )


def register_lots(register: DataFrame, invoices: DataFrame, period: date) -> DataFrame:
    """Append unregistered lots that have a supplier invoice to the register, flagged `is_new`."""
    invoiced_lots = (
        compute_billed_totals(invoices).filter("has_goods").drop("has_goods")
    )
    new_lots = invoiced_lots.join(register, "lot_no", "left_anti")
    existing_lots = (
        register
        if "is_new" in register.columns
        else with_columns(register, is_new="false")
    )
    return existing_lots.unionByName(
        with_columns(new_lots, ap_date=F.lit(period), is_new="true"),
        allowMissingColumns=True,
    )


def absorbed_before(column: str, period: date) -> Column:
    """Sum `column` over a register row's `lot_receipts` entries before `period`."""
    data_type = LOT_RECEIPT_COLUMNS[column]
    prior_entries = f"filter(lot_receipts, entry -> entry.ap_date < DATE '{period}')"
    merge_expr = (
        f"(so_far, entry) -> CAST(so_far + coalesce(entry.{column}, 0) AS {data_type})"
    )
    zero = f"CAST(0 AS {data_type})"
    return F.expr(f"coalesce(aggregate({prior_entries}, {zero}, {merge_expr}), {zero})")


def _prorated_charge(charge: Charge) -> Column:
    """Prorate a charge by the share of the lot received. The result is not capped."""
    return prorate(charge.amount, f"received.{charge.spread_by}", charge.spread_by)


def _true_up_charge(charge: Charge, period: date) -> Column:
    """Return a charge's unallocated remainder, so that a short-shipped lot is charged in full."""
    return to_money(
        F.zeroifnull(F.col(charge.amount) - absorbed_before(charge.amount, period))
    )


def allocate_lot_charges(
    receipts: DataFrame, register: DataFrame, period: date
) -> DataFrame:
    """Compute received totals and allocated charges per registered lot in one period's receipts."""
    totals = F.struct(
        *alias_columns(ttl_qty="sum(qty)", ttl_amt=to_money("sum(qty * unit_price)"))
    )
    received = receipts.groupBy("lot_no").agg(totals.alias("received"))
    allocations = {
        charge.amount: F.when(
            F.col(charge.settled_in) == period, _true_up_charge(charge, period)
        ).otherwise(_prorated_charge(charge))
        for charge in CHARGES
    }
    return received.join(register, "lot_no").select(
        F.lit(period).alias("ap_date"),
        "lot_no",
        "received.*",
        *alias_columns(**allocations),
    )


def update_lot_progress(
    register: DataFrame, lot_receipts: DataFrame, period: date
) -> DataFrame:
    """Merge one period's lot receipts into the register, flagging matched lots `is_received`.

    Only matched lots have `ttl_stock_*` (prior periods) and `allocated_*` (this period) updated.
    Settling an unbilled charge sets its allocation to null. For every lot, the period's existing
    `lot_receipts` entries are removed and any new entry is appended.
    """
    new_entries = lot_receipts.select(
        "lot_no", F.struct(*LOT_RECEIPT_COLUMNS).alias("_entry")
    )
    retained_entries = F.filter(
        "lot_receipts", lambda entry: ~entry["ap_date"].eqNullSafe(period)
    )
    merged_entries = F.coalesce(
        F.concat(retained_entries, F.array("_entry")), F.array("_entry")
    )
    updates = {}
    for measure in MEASURES:
        updates[f"ttl_stock_{measure}"] = absorbed_before(f"ttl_{measure}", period)
        updates[f"allocated_{measure}"] = F.expr(f"coalesce(_entry.ttl_{measure}, 0)")
    for charge in CHARGES:
        is_settled_unbilled = (F.col(charge.settled_in) == period) & F.isnull(
            charge.amount
        )
        column = f"allocated_{charge.name}_amt"
        updates[column] = F.when(is_settled_unbilled, None).otherwise(updates[column])

    is_received = F.isnotnull("_entry")
    existing_cols = set(register.columns)
    merged_cols = {
        column: F.when(is_received, value).otherwise(
            F.col(column) if column in existing_cols else None
        )
        for column, value in updates.items()
    }
    merged_cols["lot_receipts"] = F.when(is_received, merged_entries).otherwise(
        retained_entries
    )
    joined = register.join(new_entries, "lot_no", "left")
    return with_columns(joined, **merged_cols, is_received=is_received).drop("_entry")


def _mark_used(
    documents: DataFrame,
    document_key: str,
    receipts: DataFrame,
    receipt_key: str,
    period: date,
) -> DataFrame:
    received_keys = receipts.groupBy(receipt_key).agg(F.expr("true AS _used"))
    flagged = with_columns(
        lookup_join(documents, received_keys, {document_key: receipt_key}),
        marked=f"kind = 'po' AND _used IS NOT NULL AND {IS_UNPOSTED}",
    )
    return with_columns(
        flagged,
        allocated_flg="IF(marked, 1, allocated_flg)",
        ap_date=f"IF(marked, DATE '{period}', ap_date)",
    ).drop("_used")


def mark_received_invoices(
    invoices: DataFrame, receipts: DataFrame, period: date
) -> DataFrame:
    """Flag open supplier invoices matching a period's receipts and book them to that period."""
    return _mark_used(invoices, "doc_no", receipts, "asn_invoice_no", period)


def mark_received_links(
    links: DataFrame, receipts: DataFrame, period: date
) -> DataFrame:
    """Flag open purchase links for lots received in a period and book them to that period."""
    return _mark_used(links, "lot_no", receipts, "lot_no", period)
