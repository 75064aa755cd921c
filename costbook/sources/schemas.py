"""Schemas of the input tables and the ledger, as mappings of column name to Spark type."""

from __future__ import annotations

from collections.abc import Mapping

from costbook.functions.money import MONEY

Columns = Mapping[str, str]

TIMESTAMP = "timestamp_ntz"

AUDIT_COLUMNS: Columns = {"create_time": TIMESTAMP, "update_time": TIMESTAMP}

# Receipt totals and allocated tariff and freight for one lot in one period.
LOT_RECEIPT_COLUMNS: Columns = {
    "ap_date": "date",
    "ttl_qty": "bigint",
    "ttl_amt": MONEY,
    "ttl_tariff_amt": MONEY,
    "ttl_freight_amt": MONEY,
}
_LOT_RECEIPT_FIELDS = ",".join(
    f"{name}:{data_type}" for name, data_type in LOT_RECEIPT_COLUMNS.items()
)

INPUT_COLUMNS: Mapping[str, Columns] = {
    "store_sales": {
        "ap_date": "date",
        "sales_date": TIMESTAMP,
        "sales_type": "string",
        "store_code": "string",
        "item_code": "string",
        "color_code": "string",
        "quantity": "bigint",
        "sales_amt": MONEY,
        "retail_amt": MONEY,
        "profit_center": "string",
        "remark": "string",
        "allocated_flg": "int",
    },
    "goods_receipts": {
        "ap_date": "date",
        "doc_date": TIMESTAMP,
        "location_code": "string",
        "item_code": "string",
        "color_code": "string",
        "qty": "bigint",
        "unit_price": MONEY,
        "currency": "string",
        "asn_invoice_no": "string",
        "lot_no": "string",
        "allocated_flg": "int",
        "create_time": TIMESTAMP,
        "update_time": TIMESTAMP,
    },
    "stock_movements": {
        "kind": "string",
        "ap_date": "date",
        "doc_date": TIMESTAMP,
        "move_type": "string",
        "document_warehouse": "string",
        "recipient_warehouse": "string",
        "item_code": "string",
        "color_code": "string",
        "qty": "bigint",
        "profit_center": "string",
        "remark": "string",
        "allocated_flg": "int",
    },
    "stock_adjustments": {
        "kind": "string",
        "ap_date": "date",
        "doc_date": TIMESTAMP,
        "store_code": "string",
        "item_color": "string",
        "qty": "bigint",
        "amount": MONEY,
        "profit_center": "string",
        "vendor_account_number": "string",
        "remark": "string",
        "allocated_flg": "int",
    },
    "stock_balances": {
        "kind": "string",
        "ap_date": "date",
        "count_time": TIMESTAMP,
        "store_code": "string",
        "item_color": "string",
        "qty": "bigint",
        "amount": MONEY,
    },
    "import_invoices": {
        "kind": "string",
        "ap_date": "date",
        "doc_no": "string",
        "customs_no": "string",
        "tax_type": "string",
        "lot_no": "string",
        "qty": "bigint",
        "unit_price": MONEY,
        "amount": MONEY,
        "allocated_flg": "int",
    },
    "lot_links": {
        "kind": "string",
        "ap_date": "date",
        "doc_no": "string",
        "customs_no": "string",
        "lot_no": "string",
        "allocated_flg": "int",
    },
    "import_lots": {
        "lot_no": "string",
        "ap_date": "date",
        "ttl_qty": "bigint",
        "ttl_amt": MONEY,
        "ttl_tariff_amt": MONEY,
        "ttl_freight_amt": MONEY,
        "allocated_all_tariff_flg": "date",
        "allocated_all_freight_flg": "date",
        "lot_receipts": f"array<struct<{_LOT_RECEIPT_FIELDS}>>",
    },
    "item_master": {
        "style_color_code": "string",
        "item_code": "string",
        "brand": "string",
        "vendor_account_number": "string",
        "vendor_currency": "string",
        "fn_season": "string",
        "retail_price": MONEY,
    },
    "warehouse_master": {
        "warehouse_code": "string",
        "store_type": "string",
        "markup_flg": "int",
        "profit_center": "string",
    },
    "period_settings": {
        "kind": "string",
        "ap_date": "date",
        "from_currency": "string",
        "to_currency": "string",
        "rate": MONEY,
        "setting_code": "string",
        "setting_text": "string",
        "closed": "int",
        "purchase_cost_allocated": "int",
        "writeoff_cost_allocated": "int",
        "unit_costing_calculated": "int",
    },
    "impairment_rules": {
        "ap_date": "date",
        "store_type": "string",
        "brand": "string",
        "fn_season": "string",
        "season_year": "int",
        "impair_type": "int",
        "impair_year": "int",
    },
    "impairment_bookings": {
        "booking_id": "bigint",
        "ap_date": "date",
        "store_type": "string",
        "brand": "string",
        "fn_season": "string",
        "ttl_qty": "bigint",
        "ttl_cost": MONEY,
        "ttl_impair_amt": MONEY,
    },
    "document_deliveries": {
        "line_id": "bigint",
        "delivery_no": "int",
        "doc_kind": "string",
        "ap_date": "date",
        "doc_date": TIMESTAMP,
        "sales_type": "string",
        "move_type": "string",
        "warehouse_code": "string",
        "recipient_warehouse": "string",
        "item_code": "string",
        "color_code": "string",
        "item_color": "string",
        "asn_invoice_no": "string",
        "vendor_account_number": "string",
        "profit_center": "string",
        "unit_price": MONEY,
        "qty": "bigint",
        "sales_amt": MONEY,
        "retail_amt": MONEY,
        "amount": MONEY,
        "remark": "string",
        "cancelled": "int",
        "allocated_flg": "int",
    },
}

# `source` identifies a posting's source document type. `posting_type` cannot be used for this,
# because sales and transfers supply their own free-text types.
LEDGER_COLUMNS: Columns = {
    "ap_date": "date",
    "posting_type": "string",
    "change_class": "string",
    "doc_date": TIMESTAMP,
    "store_code": "string",
    "item_color": "string",
    "qty": "bigint",
    "currency": "string",
    "exchange_rate": MONEY,
    "amount_dc": MONEY,
    "amount_lc": MONEY,
    "lot_no": "string",
    "asn_invoice_no": "string",
    "tariff_amt": MONEY,
    "freight_amt": MONEY,
    "other_cost_amt": MONEY,
    "product_cost_amt": MONEY,
    "inward_cost_amt": MONEY,
    "sales_net_amt": MONEY,
    "sales_retail_amt": MONEY,
    "profit_center": "string",
    "vendor_account_number": "string",
    "credit_note": "string",
    "brand": "string",
    "store_type": "string",
    "transfer_stock_type": "string",
    "fn_season": "string",
    "retail_price": MONEY,
    "unit_cost": MONEY,
    "source": "string",
}


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
