"""Accounting invariants that must hold for any month, tested on messy input data."""

from collections import defaultdict
from decimal import Decimal

import pytest

from costbook.analytics.moving_average import compute_moving_average_cost
from costbook.operators.outbound import post_transfers
from costbook.plans.inbound import compute_month_lot_receipts, receipt_postings
from costbook.plans.month import cost_month
from costbook.queries.reports import journal_entries
from costbook.reports.stock import sample_stock_for_audit
from costbook.sources.inputs import LazyTables, read_tables
from tests.support import CONFIG, values

POOL_KEY = ("store_type", "item_color")
DETAIL_COLUMNS = ("doc_date", "source", "profit_center")


@pytest.fixture(scope="module")
def inputs(spark, messy_dir):
    return read_tables(spark, messy_dir)


@pytest.fixture(scope="module")
def month(inputs):
    return cost_month(inputs, CONFIG, *DETAIL_COLUMNS)


def test_store_pool_and_daily_closing_quantities_match(month):
    pool_rows = values(month.pool_inventory(), *POOL_KEY, "qty")
    # A store with only value postings has a null quantity, whereas its pool has 0.
    stores_df = (
        month.store_inventory().filter("item_color IS NOT NULL").fillna(0, ["qty"])
    )
    assert values(stores_df.groupBy(*POOL_KEY).sum("qty")) == pool_rows
    daily_rows = values(
        compute_moving_average_cost(month.ledger), *POOL_KEY, "cost_day", "on_hand"
    )
    assert {row[:2]: row[3] for row in daily_rows} == {
        row[:2]: row[2] for row in pool_rows
    }


def test_costing_is_independent_of_input_order_and_partitioning(inputs, month):
    repartitioned = LazyTables(lambda name: inputs[name].repartition(5))
    assert values(cost_month(repartitioned, CONFIG, *DETAIL_COLUMNS).costed) == values(
        month.costed
    )


def test_allocated_tariffs_sum_to_lot_total_within_rounding_tolerance(inputs):
    allocations = defaultdict(list)
    for lot, tariff in values(receipt_postings(inputs, CONFIG), "lot_no", "tariff_amt"):
        allocations[lot].append(tariff or 0)
    lot_receipts_df = compute_month_lot_receipts(inputs, CONFIG).filter(
        "ttl_amt != 0 AND ttl_tariff_amt != 0"
    )
    lot_tariffs = values(lot_receipts_df, "lot_no", "ttl_tariff_amt")
    assert lot_tariffs
    for lot, tariff in lot_tariffs:
        assert abs(sum(allocations[lot]) - tariff) <= len(allocations[lot]) * Decimal(
            "0.0000005"
        )


def test_transfers_with_source_and_destination_net_to_zero(inputs):
    movements_df = inputs["stock_movements"].filter(
        "trim(document_warehouse) != '' AND trim(recipient_warehouse) != ''"
    )
    postings_df = post_transfers(movements_df, inputs["warehouse_master"], "CNY")
    assert {
        row[1] or 0 for row in postings_df.groupBy("item_color").sum("qty").collect()
    } == {0}


def test_journal_balances_and_reconciles_with_inventory_change(spark, messy_dir, month):
    entries = journal_entries(spark, messy_dir).collect()
    assert sum(entry.debit for entry in entries) == sum(
        entry.credit for entry in entries
    )
    movement_amounts = values(
        month.costed.filter("change_class != 'Beginning'"), "amount_lc"
    )
    inventory_change = sum(
        entry.debit - entry.credit for entry in entries if entry.account == "inventory"
    )
    assert inventory_change == sum(amount or 0 for (amount,) in movement_amounts)


def test_audit_sample_hits_sum_to_requested_points_per_store(month):
    sample_df = sample_stock_for_audit(month.store_inventory(), points=7)
    assert {
        row[1] for row in sample_df.groupBy("store_code").sum("hits").collect()
    } == {7}
