"""Schemas and partition columns of the tables written by jobs."""

from __future__ import annotations

from typing import NamedTuple

from costbook.functions.digests import CHECKSUM_TYPE
from costbook.functions.money import MONEY, WIDE_MONEY
from costbook.operators.daybook import (
    GROUP_COLUMNS,
    GROUP_KEY,
    LINE_KEY_TYPE,
    POSITION_TYPE,
    content_columns,
)
from costbook.operators.documents import (
    ADJUSTMENTS,
    DELIVERED,
    DOCUMENT_TABLES,
    MOVEMENTS,
    RECEIPTS,
    DocumentTable,
)
from costbook.operators.invoices import STAMP_COLUMNS
from costbook.operators.lots import PROGRESS_COLUMNS
from costbook.operators.settlements import SALE_AMOUNTS
from costbook.operators.valuation import MEMO_AMOUNTS
from costbook.sources.schemas import (
    AUDIT_COLUMNS,
    INPUT_COLUMNS,
    LEDGER_COLUMNS,
    LOT_RECEIPT_COLUMNS,
    TIMESTAMP,
    Columns,
)
from costbook.sources.store import Table

_PERIOD_PARTITION = ("ap_date",)
_MEMO_COLUMNS = dict.fromkeys(MEMO_AMOUNTS, MONEY)
_STOCK_COLUMNS = {
    "brand": "string",
    "fn_season": "string",
    "qty": "bigint",
    "amount": MONEY,
    "unit_cost": MONEY,
    "retail_price": MONEY,
}

# `origin` is "input" for a copied input row, "carried" for a row carried forward on opening a month,
# and "recorded" for a stage flag, period close or rate correction. `closed_here` marks months closed
# in these books; for all other months, the closed status comes from the inputs.
SETTINGS = Table(
    "period_settings",
    {**INPUT_COLUMNS["period_settings"], "origin": "string", "closed_here": "boolean"},
)

RULES = Table(
    "impairment_rules",
    {**INPUT_COLUMNS["impairment_rules"], "impair_ratio": MONEY, "seeded": "boolean"},
    _PERIOD_PARTITION,
)

_CONTROL_TOTAL_COLUMNS = {"line_count": "bigint", "checksum": CHECKSUM_TYPE}


def _line_columns(table: DocumentTable) -> Columns:
    """Return the schema of a stored line. `given_period` is the line's original `ap_date`."""
    group_columns = {name: GROUP_COLUMNS[name] for name in (*GROUP_KEY, "given_period")}
    return {**INPUT_COLUMNS[table.name], "line_key": LINE_KEY_TYPE, **group_columns}


class DaybookTables(NamedTuple):
    """The tables backing a daybook. Each is partitioned first by edition number."""

    lines: Table
    """Every version of every line. `area` is "quarantine" if the period is null, else "booked"."""
    groups: Table
    """The period, posted flag and control totals of each group of lines sharing a group key."""
    change_log: Table
    """Each line's values before a `change`, and the `proposed` new values."""
    files: Table
    """The source file manifest, with each file's ingested periods (null for all) and control totals."""
    places: Table
    """Each line's position in the source as of its period's last line-by-line match."""
    screening: Table
    """The non-stock patterns, if they differ from the defaults."""

    @classmethod
    def of(cls, table: DocumentTable) -> DaybookTables:
        name = "delivered_lines" if table is DELIVERED else table.name

        def build_edition_table(
            suffix: str, columns: Columns, *partition_columns: str
        ) -> Table:
            edition_columns = {**columns, "edition": "int"}
            return Table(
                f"{name}_{suffix}", edition_columns, ("edition", *partition_columns)
            )

        version_columns = {
            **_line_columns(table),
            "digest": "bigint",
            "origin": "string",
        }
        stored_columns = {
            **version_columns,
            "as_given": "bigint",
            "set_aside": "boolean",
            "area": "string",
        }
        content_ddl = ",".join(
            f"{column}:{data_type}"
            for column, data_type in content_columns(table).items()
        )
        change_columns = {
            "change": "string",
            "refused": "boolean",
            "proposed": f"struct<{content_ddl}>",
        }
        file_columns = {
            "path": "string",
            "bytes": "bigint",
            "modified": "bigint",
            "periods": "array<date>",
        }
        totals_type = f"array<struct<given_period:date,line_count:bigint,checksum:{CHECKSUM_TYPE}>>"
        summary_columns = {
            "line_key": LINE_KEY_TYPE,
            "digest": "bigint",
            "dated": TIMESTAMP,
            "place": POSITION_TYPE,
        }
        return cls(
            lines=Table(
                name, stored_columns, ("batch", "origin", "area", "given_period")
            ),
            groups=build_edition_table("groups", GROUP_COLUMNS),
            change_log=build_edition_table(
                "change_log", {**version_columns, **change_columns}, "origin"
            ),
            files=build_edition_table("files", {**file_columns, "totals": totals_type}),
            places=build_edition_table(
                "places", {**summary_columns, "given_period": "date"}, "given_period"
            ),
            screening=build_edition_table("screening", {"patterns": "array<string>"}),
        )


DAYBOOKS = {table: DaybookTables.of(table) for table in (*DOCUMENT_TABLES, DELIVERED)}

# Control totals of each completed stage's input lines, and a checksum of the stores it posted to.
STAGE_INPUTS = Table(
    "stage_inputs",
    {
        "ap_date": "date",
        "stage": "string",
        **_CONTROL_TOTAL_COLUMNS,
        "stores": CHECKSUM_TYPE,
    },
    ("ap_date", "stage"),
)

_DEPENDENCY_ENTRY_COLUMNS = {
    "ap_date": "date",
    **dict.fromkeys(("stage", "basis", "key"), "string"),
}

# Each stage's dependencies (rates, fees, links, stock totals, master data) and later changes to them.
STAGE_BASES = Table(
    "stage_bases",
    {**_DEPENDENCY_ENTRY_COLUMNS, "value": "string"},
    ("ap_date", "stage"),
)
CHANGED_BASES = Table(
    "changed_bases",
    {**_DEPENDENCY_ENTRY_COLUMNS, "costed_value": "string", "current_value": "string"},
    _PERIOD_PARTITION,
)

ARCHIVE = {
    table: Table(
        f"archived_{daybook_tables.lines.name}",
        _line_columns(table),
        ("ap_date", "given_period"),
    )
    for table, daybook_tables in DAYBOOKS.items()
}

# Control totals per group of archived lines. A month counts as archived once it has a partition here.
ARCHIVE_RECORD = Table(
    "archive_record",
    {
        "daybook": "string",
        "doc_kind": "string",
        **{
            name: GROUP_COLUMNS[name]
            for name in (*GROUP_KEY, "given_period", "ap_date")
        },
        **_CONTROL_TOTAL_COLUMNS,
        "qty": "bigint",
        "amount": WIDE_MONEY,
    },
    _PERIOD_PARTITION,
)

# Versions of delivered lines that were rejected because the line had already been posted.
REFUSED_LINES = Table("refused_lines", INPUT_COLUMNS[DELIVERED.name], ("delivery_no",))

# Deliveries that match the stored version of a line after another version was rejected.
UPHELD_LINES = Table(
    "upheld_lines", {"line_id": "bigint", "delivery_no": "int"}, ("delivery_no",)
)

_SETTLED_LINE_COLUMNS = {"line": "string", "line_id": "bigint", "run": "int"}
_POSITION_COLUMNS = {"ap_date": "date", "store_code": "string", "item_color": "string"}

SETTLEMENTS = Table(
    "settlements",
    {
        **_SETTLED_LINE_COLUMNS,
        "kind": "string",
        **_POSITION_COLUMNS,
        "qty": "bigint",
        "amount": MONEY,
    },
    ("run",),
)

# The effect of settled lines on units sold, cost of sales and revenue.
SETTLED_SALES = Table(
    "settled_sales",
    {
        **_SETTLED_LINE_COLUMNS,
        **_POSITION_COLUMNS,
        "profit_center": "string",
        "units_sold": "bigint",
        **dict.fromkeys(SALE_AMOUNTS, MONEY),
    },
    ("run",),
)

# Each rejected version's `outcome`: "settled" or "superseded". A run is committed once listed here.
SETTLED_VERSIONS = Table(
    "settled_versions",
    {**_SETTLED_LINE_COLUMNS, "version": "int", "outcome": "string"},
    ("run",),
)

# Document lines partitioned by `verdict`: "kept" or "rejected".
SCREENED = {
    table: Table(
        f"screened_{table.name}",
        {**INPUT_COLUMNS[table.name], "reason": "string", "verdict": "string"},
        ("verdict",),
    )
    for table in DOCUMENT_TABLES
    if table is not ADJUSTMENTS
}

# Lines enriched during posting: receipts with their lot and currency, transfers with their type.
POSTED = {
    table: Table(
        f"posted_{table.name}",
        {**INPUT_COLUMNS[table.name], "line_id": "bigint"},
        _PERIOD_PARTITION,
    )
    for table in (RECEIPTS, MOVEMENTS)
}

CORRECTED_INVOICES = Table(
    "corrected_invoices",
    {
        **INPUT_COLUMNS["import_invoices"],
        "customs_key": "string",
        "unnumbered_in": "date",
        "replaces": CHECKSUM_TYPE,
        "withdrawn": "boolean",
    },
)

# Changelog tables: each month (`as_of`) stores its invoice updates, link flags and changed lots.
INVOICES = Table("import_invoices", {**STAMP_COLUMNS, "as_of": "date"}, ("as_of",))
LINKS = Table(
    "lot_links",
    {
        "doc_no": "string",
        "lot_no": "string",
        "given_until": "date",
        "allocated_flg": "int",
        "as_of": "date",
    },
    ("as_of",),
)
LOTS = Table(
    "import_lots",
    {
        **INPUT_COLUMNS["import_lots"],
        **PROGRESS_COLUMNS,
        "is_new": "boolean",
        "is_received": "boolean",
        **AUDIT_COLUMNS,
        "as_of": "date",
    },
    ("as_of",),
)
CHANGELOG_TABLES = (INVOICES, LINKS, LOTS)

LOT_RECEIPTS = Table(
    "lot_receipts",
    {"ap_date": "date", "lot_no": "string", **LOT_RECEIPT_COLUMNS, **AUDIT_COLUMNS},
    _PERIOD_PARTITION,
)

LEDGER = Table(
    "ledger", {**LEDGER_COLUMNS, **AUDIT_COLUMNS}, ("ap_date", "change_class")
)

STORE_INVENTORY = Table(
    "store_inventory",
    {
        "ap_date": "date",
        "store_code": "string",
        "item_color": "string",
        "store_type": "string",
        **_STOCK_COLUMNS,
        **_MEMO_COLUMNS,
        **AUDIT_COLUMNS,
    },
    _PERIOD_PARTITION,
)

POOL_INVENTORY = Table(
    "pool_inventory",
    {
        "ap_date": "date",
        "store_type": "string",
        "item_color": "string",
        **_STOCK_COLUMNS,
        "stock_qty": "bigint",
        "stock_amt": MONEY,
        **_MEMO_COLUMNS,
        **AUDIT_COLUMNS,
    },
    _PERIOD_PARTITION,
)

MARKUP = Table(
    "markup",
    {
        "ap_date": "date",
        "markup_type": "string",
        "store_code": "string",
        "item_color": "string",
        "markup_qty": "bigint",
        "markup_amount": MONEY,
        "extended_amount": MONEY,
        **AUDIT_COLUMNS,
    },
    _PERIOD_PARTITION,
)

IMPAIRMENT = Table(
    "impairment_summary",
    {
        "ap_date": "date",
        "store_type": "string",
        "brand": "string",
        "fn_season": "string",
        "ttl_qty": "bigint",
        "ttl_retail_amt": MONEY,
        "ttl_cost": MONEY,
        "ttl_impair_amt": MONEY,
    },
    _PERIOD_PARTITION,
)

MASTER_DATA_GAPS = Table(
    "master_data_gaps",
    {
        "problem": "string",
        "bad_code": "string",
        "line_count": "bigint",
        "last_date": TIMESTAMP,
    },
)

STALE_POSTINGS = Table(
    "stale_postings",
    {
        "ap_date": "date",
        "doc_kind": "string",
        **_POSITION_COLUMNS,
        "problem": "string",
        **dict.fromkeys(("posted_qty", "current_qty"), "bigint"),
        **dict.fromkeys(("posted_amt", "current_amt"), WIDE_MONEY),
    },
    _PERIOD_PARTITION,
)

_REPLAY_QUANTITIES = dict.fromkeys(("booked_qty", "replayed_qty"), "bigint")
_REPLAY_AMOUNTS = ("booked_amt", "replayed_amt")
REPLAY = Table(
    "replay",
    {
        **_POSITION_COLUMNS,
        **_REPLAY_QUANTITIES,
        **dict.fromkeys(_REPLAY_AMOUNTS, MONEY),
        "verdict": "string",
    },
    _PERIOD_PARTITION,
)
REPLAY_TOTALS = Table(
    "replay_totals",
    {
        "ap_date": "date",
        "verdict": "string",
        "row_count": "bigint",
        **_REPLAY_QUANTITIES,
        **dict.fromkeys(_REPLAY_AMOUNTS, WIDE_MONEY),
    },
    _PERIOD_PARTITION,
)
