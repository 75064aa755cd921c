"""Test edge cases of individual costing operators."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costbook import CostingConfig
from costbook.errors import InputError
from costbook.operators import impairment, inbound, lots, outbound, periods, valuation
from costbook.operators.documents import MOVEMENTS, SALES
from costbook.operators.markup import compute_store_markup
from costbook.operators.screening import get_valid_lines
from costbook.plans.inbound import receipt_postings
from tests.support import (
    CONFIG,
    DEC,
    NOV,
    OCT,
    SEP,
    make_df,
    make_ledger_df,
    tables,
    values,
)
from tests.worked_month import (
    make_receipt,
    make_sale,
    make_transfer,
    make_worked_example_rows,
)


@pytest.fixture(scope="module")
def warehouses(spark):
    return make_df(
        spark, "warehouse_master", make_worked_example_rows()["warehouse_master"]
    )


@pytest.mark.parametrize(
    "wrong", [dict(period=date(2019, 11, 2)), dict(missing_fx="skip")]
)
def test_config_rejects_invalid_values(wrong):
    with pytest.raises(ValueError):
        CostingConfig(**{"period": NOV} | wrong)


class TestOpening:
    def carried(self, spark, rows, config=CONFIG):
        carried_df = periods.carry_forward_settings(
            make_df(spark, "period_settings", rows), config
        )
        return values(carried_df, "kind", "from_currency", "rate")

    def test_nothing_is_carried_forward_without_prior_settings(self, spark):
        assert self.carried(spark, [dict(kind="period", ap_date=DEC)]) == []

    def test_fills_null_tax_rate_but_not_null_exchange_rate(self, spark):
        usd_key = dict(kind="exchange", from_currency="USD", to_currency="CNY")
        rows = [
            rate_key | dict(ap_date=period, rate=rate)
            for rate_key in (dict(kind="tax"), usd_key)
            for period, rate in [(SEP, 1), (OCT, 2), (NOV, None)]
        ]
        assert self.carried(spark, rows) == [("tax", None, 2)]

    def test_only_configured_currencies_are_carried_forward(self, spark):
        rows = [
            dict(
                kind="exchange",
                ap_date=OCT,
                from_currency=source,
                to_currency=target,
                rate=rate,
            )
            for source, target, rate in [
                ("USD", "CNY", 7),
                ("EUR", "CNY", 8),
                ("USD", "HKD", 9),
            ]
        ]
        assert self.carried(spark, rows) == [("exchange", "USD", 7)]
        eur_config = replace(CONFIG, carried_currencies=("EUR",))
        assert self.carried(spark, rows, eur_config) == [("exchange", "EUR", 8)]


class TestScreening:
    def test_non_stock_patterns_match_substrings_ignoring_ascii_case_only(self, spark):
        # Synthetic codes; the last two match a pattern only under Unicode case folding.
        codes = ["SALT01", "xpkg", "A100", None, "ALẗ", "PKG"]
        inputs = tables(spark, store_sales=[dict(item_code=code) for code in codes])
        assert {
            line.item_code for line in get_valid_lines(SALES, inputs).collect()
        } == set(codes[2:])
        assert (
            get_valid_lines(SALES, inputs, patterns=("A.", "100")).count()
            == len(codes) - 1
        )

    def test_transfer_is_valid_if_source_or_destination_is_local(self, spark):
        routes = [("W001", "X999"), ("X999", "W001"), ("X999", None), ("w001", "W001 ")]
        lines = [make_transfer(*route, "A1BK", qty) for qty, route in enumerate(routes)]
        inputs = tables(
            spark, **make_worked_example_rows() | {"stock_movements": lines}
        )
        assert values(get_valid_lines(MOVEMENTS, inputs), "qty") == [(0,), (1,)]


class TestLots:
    LOT = dict(
        lot_no="L1", ttl_qty=100, ttl_amt=2000, ttl_tariff_amt=400, ttl_freight_amt=200
    )

    def absorbed(self, spark, lot_overrides):
        lots_df = make_df(spark, "import_lots", [self.LOT | lot_overrides])
        receipts_df = make_df(
            spark, "goods_receipts", [make_receipt("A1BK", 20, 10, lot_no="L1")]
        )
        return lots_df, lots.allocate_lot_charges(receipts_df, lots_df, DEC)

    def test_allocates_flagged_charge_in_full_and_unflagged_charge_pro_rata(
        self, spark
    ):
        entries = [
            dict(ap_date=NOV, ttl_tariff_amt=200),
            dict(ap_date=DEC, ttl_tariff_amt=1),
            None,
        ]
        lots_df, allocated_df = self.absorbed(
            spark, dict(allocated_all_tariff_flg=DEC, lot_receipts=entries)
        )
        assert values(allocated_df, "ttl_tariff_amt", "ttl_freight_amt") == [(200, 40)]
        updated_lot = lots.update_lot_progress(lots_df, allocated_df, DEC).first()
        assert (
            updated_lot.ttl_stock_tariff_amt + updated_lot.allocated_tariff_amt == 400
        )
        assert [
            entry.ttl_tariff_amt for entry in updated_lot.lot_receipts if entry
        ] == [200, 200]

    def test_zero_value_lot_has_null_tariff_allocation(self, spark):
        _, allocated_df = self.absorbed(spark, dict(ttl_amt=0))
        assert values(allocated_df, "ttl_tariff_amt", "ttl_freight_amt") == [(None, 40)]

    def test_lot_is_kept_on_unlinked_invoice_but_cleared_on_unlinked_receipt(
        self, spark
    ):
        links_df = make_df(spark, "lot_links", [])
        invoices_df = make_df(
            spark, "import_invoices", [dict(kind="po", doc_no="ASN1", lot_no="L1")]
        )
        receipts_df = make_df(
            spark, "goods_receipts", [make_receipt("A1BK", 1, 1, lot_no="L1")]
        )
        assert values(
            lots.link_invoices_to_lots(invoices_df, links_df, NOV), "lot_no"
        ) == [("L1",)]
        assert values(lots.link_receipts_to_lots(receipts_df, links_df), "lot_no") == [
            (None,)
        ]


class TestLandedCost:
    def test_fx_residual_on_product_cost_excludes_charges(self, spark):
        config = replace(CONFIG, fx_residual_base="product")
        postings_df = receipt_postings(
            tables(spark, **make_worked_example_rows()), config
        )
        assert inbound.post_fx_residual(postings_df, config).isEmpty()

    def test_missing_exchange_rate_posts_only_charges_or_raises(self, spark):
        inputs = tables(spark, **make_worked_example_rows() | {"period_settings": []})
        amounts = values(
            receipt_postings(inputs, CONFIG), "product_cost_amt", "amount_lc"
        )
        assert amounts == [(0, 150), (0, 200)]
        with pytest.raises(InputError, match="USD"):
            receipt_postings(inputs, replace(CONFIG, missing_fx="error"))

    @pytest.mark.parametrize(("truncate", "fees"), [(True, 105), (False, 100)])
    def test_fees_are_allocated_by_truncated_or_exact_value(
        self, spark, truncate, fees
    ):
        overrides = {
            "goods_receipts": [make_receipt("A100BK", 1, 10.5)],
            "import_invoices": [dict(kind="other", ap_date=NOV, amount=100)],
        }
        config = replace(CONFIG, local_currency="HKD", truncate_overhead_base=truncate)
        postings_df = receipt_postings(
            tables(spark, **make_worked_example_rows() | overrides), config
        )
        assert values(postings_df, "other_cost_amt") == [(fees,)]


class TestOutbound:
    def test_posts_sales_per_stockroom_and_skips_zero_quantity(self, spark):
        qty_by_room = {"S002A": 1, "S002B": 1, "S002": 0}
        lines = [make_sale(room, "A1BK", qty, 9) for room, qty in qty_by_room.items()]
        postings_df = outbound.post_sales(make_df(spark, "store_sales", lines), "CNY")
        assert (
            values(postings_df, "store_code", "qty", "sales_net_amt")
            == [("S002", -1, 9)] * 2
        )

    def test_blank_transfer_types_post_separately_with_default_type(
        self, spark, warehouses
    ):
        qty_by_type = {None: 1, "SENT TRANSFER": 2, "": 4, " ": 8}
        lines = [
            make_transfer("W001", "", "A1BK", qty, move_type=name)
            for name, qty in qty_by_type.items()
        ]
        movements_df = make_df(spark, "stock_movements", lines)
        postings_df = outbound.post_transfers(movements_df, warehouses, "CNY")
        assert values(postings_df, "posting_type", "qty") == [
            ("SENT TRANSFER", -12),
            ("SENT TRANSFER", -3),
        ]

    def test_incoming_transfers_from_multiple_pools_use_max_stock_type(
        self, spark, warehouses
    ):
        lines = [
            make_transfer("W001", "S002", "A1BK", 10),
            make_transfer("D003", "S002", "A1BK", 1),
        ]
        movements_df = make_df(spark, "stock_movements", lines)
        postings_df = outbound.post_transfers(movements_df, warehouses, "CNY")
        assert values(postings_df, "qty", "transfer_stock_type") == [
            (-10, "Retail"),
            (-1, "DefectiveStore"),
            (11, "Retail"),
        ]


class TestValuation:
    def test_postings_use_matching_pool_cost_or_null(self, spark):
        ledger_df = make_ledger_df(
            spark,
            [
                dict(qty=1),
                dict(qty=2, transfer_stock_type=" "),
                dict(
                    qty=3,
                    posting_type="Beginning",
                    change_class="Beginning",
                    amount_lc=10,
                ),
                dict(qty=4, store_type="Outlet", transfer_stock_type="Retail"),
                dict(qty=5, transfer_stock_type="Outlet"),
                dict(qty=6, transfer_stock_type="Online"),
                dict(qty=7, posting_type=None),
                dict(qty=8, posting_type="InventoryAdjustment", amount_lc=1),
                dict(qty=9, item_color=None),
            ],
        )
        priced_df = valuation.apply_unit_cost(
            ledger_df, valuation.build_unit_cost_lookup(ledger_df)
        )
        amounts = [
            row[1]
            for row in values(valuation.cost_outflows(priced_df), "qty", "amount_lc")
        ]
        unit_cost = Decimal("3.333333")
        assert amounts == [
            unit_cost,
            2 * unit_cost,
            10,
            4 * unit_cost,
            0,
            None,
            None,
            1,
            None,
        ]

    def test_physical_stock_includes_only_positive_month_end_counts(
        self, spark, warehouses
    ):
        base_row = dict(kind="count", store_code="W001", item_color="A1BK")
        balances = [
            base_row | dict(count_time=datetime(2019, 12, 1), qty=36, amount=2520),
            base_row | dict(count_time=datetime(2019, 12, 1), qty=-1, amount=-70),
            base_row
            | dict(count_time=datetime(2019, 12, 1, 0, 0, 0, 1), qty=5, amount=1),
        ]
        stock_df = valuation.counted_stock(
            make_df(spark, "stock_balances", balances), warehouses
        )
        assert values(stock_df) == [(NOV, "Retail", "A1BK", 36, 2520)]

    @pytest.mark.parametrize(
        ("basis", "on_inflow"), [("summed_unit_cost", 84), ("extended", 42)]
    )
    def test_markup_uses_configured_basis(self, spark, warehouses, basis, on_inflow):
        postings = [dict(store_code="S002", qty=qty, unit_cost=70) for qty in (10, -4)]
        costed_df = make_ledger_df(spark, postings)
        markup_df = compute_store_markup(
            costed_df, warehouses, F.lit(Decimal("0.1")), basis
        )
        assert values(markup_df, "markup_amount") == [(28,), (on_inflow,)]


def test_default_impairment_rules_are_derived_from_season(spark):
    expected = [
        ("15SS", 2015, 2, 1),
        ("16FW", 2016, 2, Decimal("0.916667")),
        ("16fw", 0, 3, 0),
        ("17RE", 2017, 2, 0),
        ("CORE", None, 2, 0),
    ]
    stock_df = make_ledger_df(
        spark, [dict(fn_season=season) for season, *_ in expected]
    )
    rule_keys_df = stock_df.select("ap_date", *impairment.RULE_KEY)
    rules_df = impairment.update_impairment_rules(
        make_df(spark, "impairment_rules", []), rule_keys_df
    )
    assert (
        values(rules_df, "fn_season", "season_year", "impair_type", "impair_ratio")
        == expected
    )
    rerun_df = impairment.update_impairment_rules(
        rules_df.drop("impair_ratio", "seeded"), rule_keys_df
    )
    assert rerun_df.filter("seeded").isEmpty()
