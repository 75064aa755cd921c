"""Generate random input tables with low-cardinality keys to force collisions and combine edge cases.

All codes and remarks, including the malformed ones, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

MONTHS = [date(2019, month, 1) for month in (9, 10, 11, 11, 11, 12)] + [
    date(2020, 1, 1)
]
WAREHOUSES = {
    "W001": "Retail",
    "W001A": "DefectiveStore",
    "S002": "Retail",
    "S002-B": "Outlet",
    "S002C": None,
    "O003": "Outlet",
    "D004": "DefectiveStore",
    "I005": "ImperfectionStore",
    "E006": "Online",
    "N007": None,
    "N007A": "Retail",
    "B008": " ",
    "店😀09": "Retail",
    "R010A": "Kiosk",
    "  ": "Retail",
}
LOCATION_CODES = [
    *WAREHOUSES,
    "W001",
    "S002",
    "O003",
    "X999",
    "w001",
    "W001 ",
    " S002",
    "",
    "\t",
    "店😀09Z",
]
STYLES = [f"A{number}" for number in range(12)] + [
    "A1B",
    "SALT",
    "pkg1",
    "ALẗ",
    "PKG",
    "岫",
    "",
]
COLOURS = ["BK", "RD", "K", "bk"]
SKUS = sorted({style + colour for style in STYLES for colour in COLOURS})
SEASONS = [
    "16FW",
    "17SS",
    "19RE",
    "15SU",
    "16fw",
    "CORE",
    "BASIC",
    "SS",
    "1SP",
    "١٦FA",
    "",
]
BRANDS = ["LUX", "GWP", "gwp", "岫澜"]
CURRENCIES = ["USD", "USD", "EUR", "CNY", "JPY", "usd"]
INVOICES = [f"ASN{number}" for number in range(40)]
LOTS = [f"L{number}" for number in range(30)]
REMARKS = ["", " ", 'it\'s "odd"\nsecond line', "预留", "～", "😀", None, None, None]
SALES_TYPES = [
    "SALE",
    "SALE",
    "RETURN",
    "InventoryAdjustment",
    "SPECIAL OUTPUTS",
    "Beginning",
    "",
]
DOCUMENT_KINDS = (
    "sale receipt transfer special receipt_adjustment inventory_adjustment".split()
)
MOVE_TYPES = [
    "SPECIAL INPUTS",
    "SPECIAL OUTPUTS",
    "INVENTORY DISCREPANC",
    "Special Inputs",
    "SENT TRANSFER",
    "StockinAdjustment",
    "",
    "  ",
    "\t",
    None,
]


def generate_messy_rows(seed):
    """Generate rows for every input table, enforcing only key and required-column constraints."""
    rng = random.Random(seed)

    def one_of(choices):
        return lambda: rng.choice(choices)

    def random_amount():
        scale = rng.choice([0, 2, 6])
        return rng.choice([0, 1, 1, 1, 1, 1, -1]) * round(
            Decimal(rng.random() * 500), scale
        )

    def random_timestamp():
        month_start = datetime.combine(rng.choice(MONTHS), datetime.min.time())
        boundary_offset = rng.choice([timedelta(0), timedelta(microseconds=-1)])
        return month_start + (
            boundary_offset
            if rng.random() < 0.15
            else timedelta(hours=rng.randrange(31 * 24))
        )

    def make_row(required=(), **generators):
        return {
            name: None if name not in required and rng.random() < 0.05 else generate()
            for name, generate in generators.items()
        }

    def make_rows_with_duplicates(count, **generators):
        rows = [make_row(["kind"], **generators) for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    def make_keyed_rows(key_column, keys, **generators):
        return [{key_column: key} | make_row(**generators) for key in keys]

    random_month = one_of(MONTHS)
    random_location = one_of(LOCATION_CODES)
    random_flag = one_of([0, 0, 1, 2])
    random_qty = one_of([-3, -1, 0, 1, 1, 2, 3, 7, 12, 40])
    random_profit_center = one_of(["P1", "P2", None])
    random_vendor = one_of(["V1", "V2", "V3"])
    random_lot = one_of(LOTS)
    item_fields = dict(item_code=one_of(STYLES), color_code=one_of(COLOURS))
    posting_fields = dict(ap_date=random_month, allocated_flg=random_flag)
    detail_fields = dict(profit_center=random_profit_center, remark=one_of(REMARKS))
    total_fields = dict(
        ttl_qty=random_qty,
        ttl_amt=random_amount,
        ttl_tariff_amt=random_amount,
        ttl_freight_amt=random_amount,
    )
    document_fields = dict(
        doc_no=one_of(INVOICES), customs_no=one_of(["C1", "C2", ""]), **posting_fields
    )
    month_ends = [
        datetime(2019, 12, 1),
        datetime(2020, 1, 1),
        datetime(2019, 12, 1, 9, 30),
    ]

    settings = [dict(kind="option", setting_code="LocalCurrency", setting_text="CNY")]
    for period in sorted(set(MONTHS)):
        rate_keys = [dict(kind="tax", setting_code="STD"), dict(kind="markup")] + [
            dict(kind="exchange", from_currency=source, to_currency=target)
            for source in ("USD", "EUR", "CNY")
            for target in ("CNY", "HKD")
        ]
        settings += [
            rate_key
            | make_row(
                ["ap_date"],
                ap_date=one_of([period]),
                rate=lambda: abs(random_amount()) % 9,
            )
            for rate_key in rate_keys
            if rng.random() < 0.7
        ]
        if rng.random() < 0.9:
            status = make_row(
                closed=one_of([0, 0, 1, 2]), unit_costing_calculated=random_flag
            )
            settings.append(
                dict(kind="period", ap_date=period, purchase_cost_allocated=1) | status
            )

    rules = [
        dict(ap_date=period, store_type=store_type, brand=brand, fn_season=season)
        | make_row(
            season_year=one_of([0, 2015, 2016, 2017]),
            impair_type=one_of([1, 2, 2, 3, 4]),
            impair_year=one_of([2, 3]),
        )
        for period in (MONTHS[0], MONTHS[1], MONTHS[-1])
        for store_type in ("Retail", "Outlet")
        for brand in (*BRANDS, None)
        for season in SEASONS
        if rng.random() < 0.5
    ]

    def make_deliveries():
        generators = dict(
            **(item_fields | detail_fields),
            doc_kind=one_of(DOCUMENT_KINDS),
            doc_date=random_timestamp,
            sales_type=one_of(SALES_TYPES),
            move_type=one_of(MOVE_TYPES),
            warehouse_code=random_location,
            recipient_warehouse=random_location,
            item_color=one_of(SKUS),
            asn_invoice_no=one_of(INVOICES),
            qty=random_qty,
            cancelled=one_of([0, 0, 0, 0, 1]),
            **dict.fromkeys(
                ("unit_price", "sales_amt", "retail_amt", "amount"), random_amount
            ),
        )
        deliveries = []
        for line_id in range(400):
            base_row = make_row(["doc_kind"], **generators)
            for delivery_no in rng.sample([1, 2, 4, 7], rng.randint(1, 4)):
                updates = {
                    name: generators[name]()
                    for name in rng.sample([*generators], rng.randrange(3))
                }
                deliveries.append(
                    base_row
                    | updates
                    | make_row(**posting_fields)
                    | dict(line_id=line_id, delivery_no=delivery_no)
                )
        return deliveries + rng.sample(deliveries, 80)

    return {
        "store_sales": make_rows_with_duplicates(
            900,
            **(item_fields | posting_fields | detail_fields),
            sales_date=random_timestamp,
            sales_type=one_of(SALES_TYPES),
            store_code=random_location,
            quantity=random_qty,
            sales_amt=random_amount,
            retail_amt=random_amount,
        ),
        "goods_receipts": make_rows_with_duplicates(
            700,
            **(item_fields | posting_fields),
            doc_date=random_timestamp,
            location_code=random_location,
            qty=random_qty,
            unit_price=random_amount,
            currency=one_of(CURRENCIES),
            asn_invoice_no=one_of(INVOICES),
            lot_no=random_lot,
            create_time=random_timestamp,
        ),
        "stock_movements": make_rows_with_duplicates(
            1200,
            **(item_fields | posting_fields | detail_fields),
            kind=one_of(["transfer", "transfer", "special"]),
            doc_date=random_timestamp,
            move_type=one_of(MOVE_TYPES),
            document_warehouse=random_location,
            recipient_warehouse=random_location,
            qty=random_qty,
        ),
        "stock_adjustments": make_rows_with_duplicates(
            200,
            **(posting_fields | detail_fields),
            kind=one_of(["receipt_adjustment", "inventory_adjustment"]),
            doc_date=random_timestamp,
            store_code=random_location,
            item_color=one_of(SKUS),
            qty=random_qty,
            amount=random_amount,
            vendor_account_number=one_of(["V9", None]),
        ),
        "stock_balances": make_rows_with_duplicates(
            800,
            kind=one_of(["book", "count"]),
            ap_date=one_of([MONTHS[0], MONTHS[1], MONTHS[1], MONTHS[2]]),
            count_time=one_of(month_ends),
            store_code=random_location,
            item_color=one_of(SKUS),
            qty=random_qty,
            amount=random_amount,
        ),
        "import_invoices": make_rows_with_duplicates(
            300,
            **document_fields,
            kind=one_of(["po", "po", "tariff", "freight", "other"]),
            tax_type=one_of(["01", "01", "1", "02"]),
            lot_no=one_of([*LOTS[:5], *[None] * 20]),
            qty=random_qty,
            unit_price=random_amount,
            amount=random_amount,
        ),
        "lot_links": make_rows_with_duplicates(
            160,
            **document_fields,
            kind=one_of(["po", "po", "tariff", "freight"]),
            lot_no=random_lot,
        ),
        "import_lots": [
            row | dict(ap_date=MONTHS[0])
            for row in make_keyed_rows(
                "lot_no",
                LOTS[::2],
                **total_fields,
                allocated_all_tariff_flg=random_month,
                allocated_all_freight_flg=random_month,
                lot_receipts=lambda: make_rows_with_duplicates(
                    rng.randrange(4), ap_date=random_month, **total_fields
                ),
            )
        ],
        "item_master": [
            row | make_row(item_code=one_of([row["style_color_code"][:-2]]))
            for row in make_keyed_rows(
                "style_color_code",
                rng.sample(SKUS, len(SKUS) - 8),
                brand=one_of(BRANDS),
                vendor_account_number=random_vendor,
                vendor_currency=one_of(CURRENCIES),
                fn_season=one_of(SEASONS),
                retail_price=random_amount,
            )
        ],
        "warehouse_master": [
            row | dict(store_type=WAREHOUSES[row["warehouse_code"]])
            for row in make_keyed_rows(
                "warehouse_code",
                WAREHOUSES,
                markup_flg=one_of([0, 1, 1]),
                profit_center=random_profit_center,
            )
        ],
        "period_settings": settings,
        "impairment_rules": rules + rng.sample(rules, 10),
        "impairment_bookings": [
            row | dict(ap_date=rng.choice(MONTHS[:3]))
            for row in make_keyed_rows(
                "booking_id",
                range(300),
                store_type=one_of(["Retail", "Outlet", "Gone"]),
                brand=one_of(BRANDS),
                fn_season=one_of(SEASONS),
                ttl_cost=random_amount,
                ttl_impair_amt=random_amount,
            )
        ],
        "document_deliveries": make_deliveries(),
    }
