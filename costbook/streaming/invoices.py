"""Streaming job that tracks supplier invoices until their goods are fully received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costbook.functions.columns import with_columns, alias_columns, union_all
from costbook.functions.money import total
from costbook.operators.keyed import lookup_join
from costbook.operators.running import with_running_totals
from costbook.sources.schemas import TIMESTAMP
from costbook.sources.scratch import materialize
from costbook.sources.store import Table, TableStore
from costbook.streaming.upserts import UpsertTable, start_update_stream

_INVOICE_KEY = "asn_invoice_no"
_EPOCH_MINUTE_SQL = (
    "unix_date(CAST(doc_date AS date)) * 1440L + hour(doc_date) * 60 + minute(doc_date)"
)
_TOTAL_COLUMNS = {
    _INVOICE_KEY: "string",
    "invoiced_qty": "bigint",
    "received_qty": "bigint",
}
_PROGRESS_COLUMNS = {"dated_qty": "bigint", "last_received_at": TIMESTAMP}
_ACTIVITY_TABLE = Table(
    "activity",
    {**_TOTAL_COLUMNS, "doc_date": TIMESTAMP, "batch_id": "bigint", "bucket": "int"},
    ("batch_id", "bucket"),
)


def build_invoice_activity(invoices: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union the quantities of invoice and receipt lines. Invoice lines have a null `doc_date`."""
    invoiced_df = invoices.filter("kind = 'po'").selectExpr(
        f"doc_no AS {_INVOICE_KEY}", "qty AS invoiced_qty"
    )
    received_df = receipts.selectExpr(_INVOICE_KEY, "doc_date", "qty AS received_qty")
    return union_all([invoiced_df, received_df]).filter(F.isnotnull(_INVOICE_KEY))


def compute_invoice_completion(activity_df: DataFrame) -> DataFrame:
    """Compute each invoice's totals and when its dated receipts first reached the invoiced quantity.

    `dated_qty` is the total quantity of dated receipts; `last_received_at` is their latest timestamp.
    """
    running_totals_df = with_running_totals(
        with_columns(activity_df, dated_qty="IF(doc_date IS NULL, 0, received_qty)"),
        group=[_INVOICE_KEY],
        order=["doc_date"],
        values=["dated_qty", "invoiced_qty"],
        block=F.expr(_EPOCH_MINUTE_SQL),
    )
    is_complete = "total_invoiced_qty > 0 AND running_dated_qty >= total_invoiced_qty"
    return running_totals_df.groupBy(_INVOICE_KEY).agg(
        *alias_columns(
            invoiced_qty="sum(invoiced_qty)",
            received_qty="sum(received_qty)",
            completed_at=f"min(doc_date) FILTER (WHERE {is_complete})",
            dated_qty="sum(dated_qty)",
            last_received_at="max(doc_date)",
        )
    )


def _summaries_to_activity(summaries_df: DataFrame) -> DataFrame:
    """Expand each invoice summary into up to three activity rows.

    The rows hold the undated quantities, the quantity that completed the invoice, and the remaining
    dated receipts. When processing later receipts, they are equivalent to the full history.
    """
    completed_qty_sql = "IF(completed_at < last_received_at, invoiced_qty, 0)"
    stack_sql = f"""stack(3,
        true, CAST(NULL AS {TIMESTAMP}), invoiced_qty, received_qty - dated_qty,
        completed_at < last_received_at, completed_at, 0L, invoiced_qty,
        last_received_at IS NOT NULL, last_received_at, 0L, dated_qty - {completed_qty_sql}
    ) AS (needed, doc_date, invoiced_qty, received_qty)"""
    return (
        summaries_df.selectExpr(_INVOICE_KEY, stack_sql).filter("needed").drop("needed")
    )


class InvoiceCompletionJob:
    """Tracks when each invoice is fully received, so that its charges can be settled.

    Invoices and receipts can arrive in either order, months apart, so the job persists one summary
    row per invoice instead of streaming state. That is enough for new invoices and in-order receipts.

    Late data can move a completion time earlier or later. To handle this, each batch also appends
    its totals per invoice and timestamp to a table hash-partitioned by invoice, and only the buckets
    of reopened invoices are read. `num_buckets` must not change for an existing location.
    """

    def __init__(
        self,
        invoices: DataFrame,
        receipts: DataFrame,
        location: str,
        num_buckets: int = 32,
        compact_every: int = 20,
    ) -> None:
        spark = invoices.sparkSession
        self._lines = build_invoice_activity(invoices, receipts)
        self._location = location
        self._bucket = f"pmod(hash({_INVOICE_KEY}), {num_buckets})"
        self._compact_every = compact_every
        self._store = TableStore(spark, location)
        summary_columns = {
            **_TOTAL_COLUMNS,
            "completed_at": TIMESTAMP,
            **_PROGRESS_COLUMNS,
        }
        self._invoices = UpsertTable(
            spark, location, "invoices", summary_columns, [_INVOICE_KEY]
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        aggregations = alias_columns(
            invoiced_qty=total("invoiced_qty"), received_qty=total("received_qty")
        )
        activity_df = with_columns(
            df.groupBy(_INVOICE_KEY, "doc_date").agg(*aggregations), bucket=self._bucket
        )
        return activity_df.hint("rebalance", "bucket")

    def history_of(self, batch_id: int) -> DataFrame:
        """Return the aggregated activity needed to recompute the invoices in the latest batch."""
        batch_df = self._store.read(_ACTIVITY_TABLE, batch_id)
        if not batch_id:
            return batch_df
        changes_df = batch_df.groupBy(_INVOICE_KEY).agg(
            *alias_columns(more="sum(invoiced_qty)", since="min(doc_date)")
        )
        existing_df = lookup_join(
            self._invoices.read(before=batch_id, keys=batch_df),
            changes_df,
            [_INVOICE_KEY],
            "inner",
        )
        is_late = (
            "since <= last_received_at OR (more != 0 AND last_received_at IS NOT NULL)"
        )
        existing_df = materialize(
            with_columns(
                existing_df, reopened=f"({is_late}) <=> true", bucket=self._bucket
            )
        )

        reopened_df = existing_df.filter("reopened")
        buckets = [
            bucket for (bucket,) in reopened_df.select("bucket").distinct().collect()
        ]
        partition_filter = F.col("bucket").isin(buckets) & (
            F.col("batch_id") < batch_id
        )
        history_df = lookup_join(
            self._store.read(_ACTIVITY_TABLE).filter(partition_filter),
            reopened_df,
            [_INVOICE_KEY],
            "left_semi",
        )
        return union_all(
            [
                batch_df,
                history_df,
                _summaries_to_activity(existing_df.filter("NOT reopened")),
            ]
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self._compact_every == 0:
            compacted_df = self._summed(
                self._store.read(_ACTIVITY_TABLE).filter(F.col("batch_id") < batch_id)
            )
            self._store.replace(
                _ACTIVITY_TABLE,
                with_columns(compacted_df, batch_id=F.lit(batch_id - 1)),
            )
        self._store.replace(_ACTIVITY_TABLE, self._summed(batch_df), batch_id)
        self._invoices.upsert(
            compute_invoice_completion(self.history_of(batch_id)), batch_id
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists."""
        return start_update_stream(
            self._lines, self._store_batch, self._location, interval
        )

    def result(self) -> DataFrame:
        """Return each invoice's totals and completion time as of the last processed batch."""
        return self._invoices.read().drop(*_PROGRESS_COLUMNS)
