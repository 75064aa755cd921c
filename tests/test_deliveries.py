"""Test deliveries and the close cycle against a row-by-row reference implementation."""

import re

import pytest
from costbook.operators.documents import DELIVERED, DOCUMENT_TABLES
from costbook.queries import documents, sql
from costbook.sources.schemas import INPUT_COLUMNS
from tests.messy_data import generate_messy_rows
from tests.support import DEC, NOV, tables, values

COLUMNS = list(INPUT_COLUMNS[DELIVERED.name])
CONTENT_COLUMNS = [
    name for name in COLUMNS if name not in ("delivery_no", "ap_date", "allocated_flg")
]


class ReferenceBooks:
    """In-memory reference books that map every line to the delivered-lines schema."""

    def __init__(self, input_rows, tables=()):
        self.rows = input_rows
        self.open = {
            row["ap_date"]
            for row in input_rows["period_settings"]
            if row["kind"] == "period" and row.get("closed") not in (1, None)
        }
        self.lines = {
            (table, index): row
            | {
                target_col: row.get(source_col)
                for target_col, source_col in self._renamed(table)
            }
            | {"doc_kind": row.get("kind", table.kinds[0])}
            for table in tables
            for index, row in enumerate(input_rows[table.name])
        }
        self.numbers = sorted(
            {row["delivery_no"] for row in input_rows[DELIVERED.name]}
        )

    @staticmethod
    def _renamed(table):
        return [
            ("doc_date", table.dated),
            ("warehouse_code", table.warehouse),
            ("qty", table.qty),
        ]

    def take(self, delivery_no):
        delivered_rows = {
            row["line_id"]: row
            for row in self.rows[DELIVERED.name]
            if row["delivery_no"] == delivery_no
        }
        for line_id, row in delivered_rows.items():
            line = self.lines.setdefault(line_id, row | dict(refused_count=0))
            content = {name: row.get(name) for name in CONTENT_COLUMNS}
            if content == {name: line.get(name) for name in CONTENT_COLUMNS}:
                continue
            if line["allocated_flg"] == 1:
                line["refused_count"] += 1
            else:
                line.update(content, delivery_no=delivery_no)

    def rebook(self):
        for line in self.lines.values():
            if line["doc_date"] and line["allocated_flg"] != 1:
                month = line["doc_date"].date().replace(day=1)
                line["ap_date"] = min(
                    (period for period in self.open if period >= month), default=None
                )

    def _passes_screening(self, line):
        warehouse_codes = {line["warehouse_code"]}
        if line["doc_kind"] == "transfer":
            warehouse_codes.add(line["recipient_warehouse"])
        is_local = line["doc_kind"] == "sale" or any(
            row["warehouse_code"] in warehouse_codes
            for row in self.rows["warehouse_master"]
        )
        non_stock_match = re.search(
            "(?ai)ZOO|CNBAG|R00|R08|ALT|PKG", line.get("item_code") or ""
        )
        return line["doc_kind"].endswith("adjustment") or (
            is_local and not non_stock_match
        )

    def post(self, period):
        period_lines = [
            line
            for line in self.lines.values()
            if line["ap_date"] == period and line.get("cancelled") != 1
        ]
        for line in filter(self._passes_screening, period_lines):
            line["allocated_flg"] = 1
        return {
            table.name: [
                line
                | {
                    source_col: line[target_col]
                    for target_col, source_col in self._renamed(table)
                }
                | {"kind": line["doc_kind"]}
                for line in period_lines
                if line["doc_kind"] in table.kinds
            ]
            for table in DOCUMENT_TABLES
        }


def test_messy_deliveries_match_reference(spark, messy_dir, tmp_path):
    model = ReferenceBooks(generate_messy_rows(seed=1))
    for delivery_no in model.numbers:
        model.take(delivery_no)
        if delivery_no == model.numbers[0]:
            model.rebook()
    expected = [
        tuple(map(model.lines[key].get, [*COLUMNS, "refused_count"]))
        for key in sorted(model.lines)
    ]
    assert any(row[-1] > 1 for row in expected)
    for _ in range(2):
        assert (
            values(documents.redeliver_documents(spark, messy_dir, tmp_path))
            == expected
        )


def build_final_costing_inputs(input_rows):
    """Build input tables with only the lines used in the final November and December costing runs."""
    model = ReferenceBooks(input_rows, DOCUMENT_TABLES)
    costed_by_period = {}
    for delivery_numbers, period in [
        (model.numbers[:1], NOV),
        (model.numbers[1:2], NOV),
        (model.numbers[2:], DEC),
    ]:
        model.open -= costed_by_period.keys() - {period}
        for delivery_no in delivery_numbers:
            model.take(delivery_no)
            model.rebook()
        costed_by_period[period] = model.post(period)
    return input_rows | {
        name: [
            {column: line.get(column) for column in INPUT_COLUMNS[name]}
            for line in lines + costed_by_period[DEC][name]
        ]
        for name, lines in costed_by_period[NOV].items()
    }
