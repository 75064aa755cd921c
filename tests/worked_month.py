"""Test data for a small one-month worked example with hand-calculated expected results."""

from datetime import datetime

from tests.support import NOV, OCT

_BOOKING_DATES = dict(ap_date=NOV, doc_date=datetime(2019, 11, 15))


def split_sku(sku):
    return dict(item_code=sku[:-2], color_code=sku[-2:])


def make_receipt(sku, qty, unit_price, **overrides):
    line = dict(
        location_code="W001", qty=qty, unit_price=unit_price, asn_invoice_no="ASN1"
    )
    return _BOOKING_DATES | split_sku(sku) | line | overrides


def make_sale(store, sku, quantity, net_amount=None, retail_amount=None, **overrides):
    line = dict(
        store_code=store,
        quantity=quantity,
        sales_amt=net_amount,
        retail_amt=retail_amount,
    )
    defaults = dict(
        ap_date=NOV, sales_date=_BOOKING_DATES["doc_date"], sales_type="SALE"
    )
    return defaults | split_sku(sku) | line | overrides


def make_transfer(sender, recipient, sku, qty, **overrides):
    line = dict(
        kind="transfer",
        document_warehouse=sender,
        recipient_warehouse=recipient,
        qty=qty,
    )
    return _BOOKING_DATES | split_sku(sku) | line | overrides


def make_special_movement(move_type, sku, qty, warehouse="W001"):
    line = dict(
        kind="special", move_type=move_type, document_warehouse=warehouse, qty=qty
    )
    return _BOOKING_DATES | split_sku(sku) | line


def _make_adjustment(kind, sku, qty, amount):
    return _BOOKING_DATES | dict(
        kind=kind, store_code="W001", item_color=sku, qty=qty, amount=amount
    )


def _make_item(sku, brand, vendor, currency, season, price):
    return dict(
        style_color_code=sku,
        item_code=sku[:-2],
        brand=brand,
        vendor_account_number=vendor,
        vendor_currency=currency,
        fn_season=season,
        retail_price=price,
    )


def make_worked_example_rows():
    """Return input rows by table. Half of lot L1 is received; two receipts must be filtered out."""
    return {
        "period_settings": [
            dict(kind="option", setting_code="LocalCurrency", setting_text="CNY"),
            dict(kind="period", ap_date=OCT, closed=1),
            dict(
                kind="exchange",
                ap_date=OCT,
                from_currency="USD",
                to_currency="CNY",
                rate=7,
            ),
            dict(kind="markup", ap_date=OCT, rate=0.1),
            dict(kind="tax", ap_date=OCT, rate=0.13),
        ],
        "warehouse_master": [
            dict(warehouse_code="W001", store_type="Retail"),
            dict(warehouse_code="S002", store_type="Retail", markup_flg=1),
            dict(warehouse_code="D003", store_type="DefectiveStore"),
        ],
        "item_master": [
            _make_item("A100BK", "LUX", "V1", "USD", "16FW", 300),
            _make_item("B200RD", "LUX", "V1", "USD", "19SS", 500),
            _make_item("G300WH", "GWP", "V2", "CNY", "19SS", 20),
            _make_item("C400BL", "LUX", "V2", "CNY", "BASIC", 100),
        ],
        "stock_balances": [
            dict(
                kind="book",
                ap_date=OCT,
                store_code="W001",
                item_color=sku,
                qty=qty,
                amount=amount,
            )
            for sku, qty, amount in [
                ("A100BK", 20, 1250),
                ("G300WH", 10, 50),
                ("C400BL", 4, 160),
            ]
        ],
        "import_invoices": [
            dict(kind="po", ap_date=NOV, doc_no="ASN1", qty=60, unit_price=10),
            dict(kind="po", ap_date=NOV, doc_no="ASN1", qty=40, unit_price=35),
            dict(kind="tariff", doc_no="T1", tax_type="01", amount=400),
            dict(kind="tariff", doc_no="T1", tax_type="02", amount=999),
            dict(kind="freight", doc_no="F1", customs_no="C1", amount=200),
            dict(kind="other", ap_date=NOV, amount=50),
        ],
        "lot_links": [
            dict(kind="po", ap_date=NOV, doc_no="ASN1", lot_no="L1"),
            dict(kind="tariff", ap_date=NOV, doc_no="T1", lot_no="L1"),
            dict(
                kind="freight", ap_date=NOV, doc_no="F1", customs_no="C1", lot_no="L1"
            ),
        ],
        "goods_receipts": [
            make_receipt("A100BK", 30, 10, allocated_flg=0),
            make_receipt("B200RD", 20, 35),
            make_receipt("PKG1BK", 5, 1),
            make_receipt("A100BK", 7, 10, location_code="X999"),
        ],
        "stock_adjustments": [
            _make_adjustment("receipt_adjustment", "C400BL", None, 40),
            _make_adjustment("inventory_adjustment", "A100BK", -1, -60),
        ],
        "stock_movements": [
            make_transfer("W001", "S002", "A100BK", 10),
            make_transfer("W001", "D003", "A100BK", 2),
            make_special_movement("SPECIAL INPUTS", "G300WH", 3),
            make_special_movement("SPECIAL OUTPUTS", "G300WH", 1),
            make_special_movement("INVENTORY DISCREPANC", "C400BL", -1),
        ],
        "store_sales": [
            make_sale("S002", "A100BK", 4, 1000, 1200),
            make_sale("W001", "B200RD", 5, 2250, 2500),
        ],
    }
