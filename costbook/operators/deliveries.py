"""Document lines from sources that assign line IDs and may resend corrected or cancelled lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, align_to_schema
from costbook.operators.documents import DocumentTable
from costbook.sources.schemas import INPUT_COLUMNS, Columns

_BOOKKEEPING_COLUMNS = ("ap_date", "allocated_flg")
_CONTENT_COLUMNS = [
    name
    for name in INPUT_COLUMNS["document_deliveries"]
    if name not in ("line_id", "delivery_no", *_BOOKKEEPING_COLUMNS)
]


def find_new_versions(delivery: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the lines in a delivery that are new or differ in content from their stored version.

    An existing line keeps its stored period and flag, and is marked `refused` if already posted.
    """
    existing = stored.select(
        "line_id",
        F.struct(
            *_BOOKKEEPING_COLUMNS, F.struct(*_CONTENT_COLUMNS).alias("content")
        ).alias("known"),
    )
    joined = delivery.distinct().join(existing, "line_id", "left")
    bookkeeping_exprs = {
        name: f"IF(known IS NULL, {name}, known.{name})"
        for name in _BOOKKEEPING_COLUMNS
    }
    changed = joined.filter(
        ~F.struct(*_CONTENT_COLUMNS).eqNullSafe(F.col("known.content"))
    )
    return with_columns(
        changed, **bookkeeping_exprs, refused="known.allocated_flg <=> 1"
    ).drop("known")


def as_documents(
    table: DocumentTable, delivered: DataFrame, extra_columns: Columns | None = None
) -> DataFrame:
    """Return a document table's uncancelled delivered lines, in its schema plus `line_id`."""
    active_lines = delivered.filter("cancelled IS DISTINCT FROM 1")
    table_lines = active_lines.filter(F.col("doc_kind").isin(*table.kinds))
    column_mapping = {
        table.dated: "doc_date",
        table.warehouse: "warehouse_code",
        table.qty: "qty",
    }
    schema = {**INPUT_COLUMNS[table.name], "line_id": "bigint", **(extra_columns or {})}
    return align_to_schema(
        with_columns(table_lines, kind="doc_kind", **column_mapping), schema
    )
