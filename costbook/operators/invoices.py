"""Source invoices overlaid with stored corrections and status stamps.

A stamp records that a document was linked to a lot or marked as posted. Both always apply to a
whole document, so each month stores one stamp per affected document. Stamps contain no amounts,
so they remain valid after any correction to the document's rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import (
    with_columns,
    alias_columns,
    align_to_schema,
    union_all,
)
from costbook.functions.digests import checksum, digest
from costbook.operators.documents import IS_UNPOSTED
from costbook.operators.keyed import aggregate_with_key_hash, lookup_join
from costbook.operators.lots import (
    DOCUMENT_KEY,
    get_linked_documents,
    with_document_key,
)
from costbook.sources.schemas import INPUT_COLUMNS, Columns
from costbook.sources.scratch import materialize

STAMP_COLUMNS: Columns = {
    **dict.fromkeys(DOCUMENT_KEY, "string"),
    "linked": "boolean",
    "lot_no": "string",
    "marked": "boolean",
}

# Rows without a document number are corrected per period.
CORRECTION_KEY = (*DOCUMENT_KEY, "unnumbered_in")

_INVOICE_COLUMNS = tuple(INPUT_COLUMNS["import_invoices"])


def build_receipt_stamps(receipts: DataFrame) -> DataFrame:
    """Build a `marked` stamp for each supplier invoice referenced by the receipts."""
    invoice_numbers = receipts.select(
        F.col("asn_invoice_no").alias("doc_no")
    ).distinct()
    return with_columns(invoice_numbers, kind="'po'", customs_key="''", marked="true")


def merge_stamps(*stamps: DataFrame) -> DataFrame:
    """Merge `linked` and `marked` stamps into one stamp per document."""
    all_stamps = align_to_schema(union_all(stamps), STAMP_COLUMNS)
    flag_aggs = {name: f"bool_or({name} <=> true)" for name in ("linked", "marked")}
    return aggregate_with_key_hash(
        all_stamps, DOCUMENT_KEY, lot_no="max(lot_no)", **flag_aggs
    ).filter("linked OR marked")


def filter_applicable_stamps(invoices: DataFrame, *candidates: DataFrame) -> DataFrame:
    """Return the candidate stamps that match an invoice. `marked` requires an unposted row.

    The month's stamps are materialized first so Spark knows how few there are. It can then select
    the matching rows from a narrow scan without shuffling the invoices of all other months.
    """
    invoice_flags = with_document_key(invoices).select(*DOCUMENT_KEY, "allocated_flg")
    matched = lookup_join(
        invoice_flags, materialize(merge_stamps(*candidates)), DOCUMENT_KEY, "inner"
    )
    return merge_stamps(with_columns(matched, marked=f"marked AND {IS_UNPOSTED}"))


def apply_stamps(invoices: DataFrame, stamps: DataFrame) -> DataFrame:
    """Apply the latest `linked` stamp's lot and the earliest `marked` stamp's period and flag."""
    stamp_summary = aggregate_with_key_hash(
        stamps,
        DOCUMENT_KEY,
        _link="max(struct(as_of, lot_no)) FILTER (WHERE linked)",
        _marked_in="min(as_of) FILTER (WHERE marked)",
    )
    should_mark = f"_marked_in IS NOT NULL AND {IS_UNPOSTED}"
    return with_columns(
        lookup_join(with_document_key(invoices), stamp_summary, DOCUMENT_KEY),
        lot_no="IF(_link IS NULL, lot_no, _link.lot_no)",
        ap_date=f"IF({should_mark}, _marked_in, ap_date)",
        allocated_flg=f"IF({should_mark}, 1, allocated_flg)",
    ).select(*_INVOICE_COLUMNS)


def find_unregistered_lot_invoices(
    invoices: DataFrame,
    stamps: DataFrame,
    links: DataFrame,
    lot_register: DataFrame,
    period: date,
) -> DataFrame:
    """Return invoices that may belong to an unregistered lot, with their stamps applied.

    The lot can be referenced by the invoice itself, a stamp or one of the period's links.
    """
    assigned_lots = union_all([stamps, get_linked_documents(links, period)]).select(
        "doc_no", "lot_no"
    )
    invoice_lots = invoices.selectExpr(
        "CAST(NULL AS string) AS doc_no", "lot_no"
    ).distinct()
    lot_refs = invoice_lots.union(assigned_lots).filter("lot_no IS NOT NULL")
    unregistered = materialize(
        lookup_join(lot_refs, lot_register.select("lot_no"), ["lot_no"], "left_anti")
    )
    for column in unregistered.columns:
        match_flags = unregistered.groupBy(column).agg(
            F.lit(True).alias(f"_open_{column}")
        )
        invoices = lookup_join(invoices, match_flags, [column])
    return apply_stamps(invoices.filter("_open_doc_no OR _open_lot_no"), stamps)


def _with_correction_key(invoices: DataFrame) -> DataFrame:
    df = with_document_key(invoices.select(*_INVOICE_COLUMNS))
    return with_columns(df, unnumbered_in="IF(doc_no IS NULL, ap_date, NULL)")


def _join_on_correction_key(df: DataFrame, documents: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, documents, CORRECTION_KEY, how, nulls_match=True)


def _compute_document_checksums(**named_dfs: DataFrame) -> DataFrame:
    """Compute each document's checksum in every named input; null if the input has no rows for it."""
    hashed = union_all(
        with_columns(df, **{name: digest(_INVOICE_COLUMNS)})
        for name, df in named_dfs.items()
    )
    return hashed.groupBy(*CORRECTION_KEY).agg(
        *alias_columns(**{name: checksum(name) for name in named_dfs})
    )


def find_corrected_documents(
    incoming: DataFrame, current: DataFrame, source: DataFrame, is_full_snapshot: bool
) -> DataFrame:
    """Return the `incoming` rows of documents that differ from their `current` rows.

    Each row has `replaces`, the document's checksum in the `source` invoices. If `incoming` is a
    full snapshot, each document missing from it gets one tombstone row flagged `withdrawn`.
    """
    incoming, current, source = map(_with_correction_key, (incoming, current, source))
    if not is_full_snapshot:
        incoming_keys = incoming.select(*CORRECTION_KEY)
        current, source = (
            _join_on_correction_key(df, incoming_keys, "left_semi")
            for df in (current, source)
        )
    checksums = _compute_document_checksums(
        sent=incoming, current=current, replaces=source
    )
    changed = checksums.filter("sent IS DISTINCT FROM current").selectExpr(
        *CORRECTION_KEY, "replaces", "sent IS NULL AS withdrawn"
    )
    changed = materialize(changed)
    return union_all(
        [
            _join_on_correction_key(incoming, changed, "inner"),
            changed.filter("withdrawn"),
        ]
    )


def apply_corrections(source: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the output of `find_corrected_documents` to the source invoices.

    The latest change wins: a correction is ignored if the source document has since changed.
    """
    invoices = _with_correction_key(source)
    documents = corrections.select(*CORRECTION_KEY, "replaces").distinct()
    source_checksums = _compute_document_checksums(
        now=_join_on_correction_key(invoices, documents, "left_semi")
    )
    valid_keys = materialize(
        _join_on_correction_key(documents, source_checksums, "left").filter(
            "replaces <=> now"
        )
    )
    corrected = _join_on_correction_key(
        corrections.filter("NOT withdrawn"), valid_keys, "left_semi"
    )
    return union_all(
        [_join_on_correction_key(invoices, valid_keys, "left_anti"), corrected]
    ).select(*_INVOICE_COLUMNS)
