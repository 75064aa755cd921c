"""Monthly inbound pipeline: transform receipts and invoices into Increase postings."""

from __future__ import annotations

from collections import ChainMap
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.config import CostingConfig
from costbook.errors import InputError
from costbook.functions.columns import alias_columns, union_all
from costbook.functions.dates import booked_to, period_range
from costbook.functions.money import to_money
from costbook.operators import inbound, lots, periods
from costbook.operators.documents import RECEIPTS
from costbook.operators.ledger import as_ledger, post_receipt_adjustments
from costbook.operators.screening import get_period_lines
from costbook.session import run_in_parallel
from costbook.sources.inputs import Tables
from costbook.sources.scratch import materialize


def get_month_receipts(tables: Tables, config: CostingConfig) -> DataFrame:
    """Return the month's valid receipt lines with their lot numbers."""
    return lots.link_receipts_to_lots(
        get_period_lines(RECEIPTS, tables, config), tables["lot_links"]
    )


def get_month_invoices(tables: Tables, period: date) -> DataFrame:
    """Return all invoices, with lot numbers assigned from the month's lot links."""
    return lots.link_invoices_to_lots(
        tables["import_invoices"], tables["lot_links"], period
    )


def build_month_lot_register(tables: Tables, period: date) -> DataFrame:
    """Return the lot register with the month's new lots added."""
    return lots.register_lots(
        tables["import_lots"], get_month_invoices(tables, period), period
    )


def prepare_month_receipts(tables: Tables, config: CostingConfig) -> DataFrame:
    """Return the month's valid receipt lines with their lot numbers and currencies."""
    return inbound.derive_receipt_currency(
        get_month_receipts(tables, config), tables["item_master"]
    )


def compute_month_lot_receipts(tables: Tables, config: CostingConfig) -> DataFrame:
    """Compute each lot's receipt totals and allocated charges for the month."""
    register = build_month_lot_register(tables, config.period)
    return lots.allocate_lot_charges(
        get_month_receipts(tables, config), register, config.period
    )


def receipt_postings(
    tables: Tables,
    config: CostingConfig,
    receipts: DataFrame | None = None,
    lot_receipts: DataFrame | None = None,
) -> DataFrame:
    """Build the month's receipt postings at landed cost.

    To avoid recomputation, pass existing results of `prepare_month_receipts` and
    `compute_month_lot_receipts` as `receipts` and `lot_receipts`.
    """
    config = periods.with_local_currency(config, tables)
    settings = periods.get_effective_settings(tables["period_settings"], config)
    receipt_lines = (
        get_period_lines(RECEIPTS, tables, config) if receipts is None else receipts
    )
    postings = inbound.post_receipts(
        prepare_month_receipts(tables, config) if receipts is None else receipts,
        (
            compute_month_lot_receipts(tables, config)
            if lot_receipts is None
            else lot_receipts
        ),
        periods.get_exchange_rates(settings, config.local_currency),
        inbound.compute_overhead_pool(
            tables["import_invoices"], receipt_lines, config.truncate_overhead_base
        ),
        config,
    )
    if config.missing_fx == "error":
        _require_rates(postings)
    return postings


def _require_rates(postings: DataFrame) -> None:
    missing_rate_row = (
        postings.filter("exchange_rate IS NULL").select("ap_date", "currency").first()
    )
    if missing_rate_row:
        raise InputError(
            f"no exchange rate for {missing_rate_row.currency} in {missing_rate_row.ap_date}"
        )


def build_inbound_postings(
    costed_receipts: DataFrame, tables: Tables, config: CostingConfig
) -> DataFrame:
    """Build the month's Increase rows from the output of `receipt_postings`, which is read twice."""
    adjustments = tables["stock_adjustments"].filter(booked_to(config.period))
    return as_ledger(
        costed_receipts,
        inbound.post_fx_residual(costed_receipts, config),
        post_receipt_adjustments(adjustments, config.local_currency),
    )


def _compute_carry_forward_tables(
    tables: Tables, config: CostingConfig
) -> dict[str, DataFrame]:
    """Allocate a month's lot charges and return the invoices, links and register to carry forward."""
    spark = tables[RECEIPTS.name].sparkSession
    period = config.period
    receipts, invoices = run_in_parallel(
        spark,
        lambda: materialize(
            get_month_receipts(tables, config).select("lot_no", "qty", "unit_price")
        ),
        lambda: materialize(get_month_invoices(tables, period)),
    )
    register = lots.register_lots(tables["import_lots"], invoices, period)
    lot_receipts = lots.allocate_lot_charges(receipts, register, period)
    updated_register, links = run_in_parallel(
        spark,
        lambda: materialize(lots.update_lot_progress(register, lot_receipts, period)),
        lambda: materialize(
            lots.mark_received_links(tables["lot_links"], receipts, period)
        ),
    )
    return {
        "import_invoices": invoices,
        "lot_links": links,
        "import_lots": updated_register,
    }


def compute_monthly_lot_charges(
    tables: Tables, config: CostingConfig, last_period: date
) -> DataFrame:
    """Compute monthly lot receipts and cumulative charges from `config.period` to `last_period`."""
    monthly_lots = []
    for period in period_range(config.period, last_period):
        tables = ChainMap(
            _compute_carry_forward_tables(tables, replace(config, period=period)),
            tables,
        )
        monthly_lots.append(tables["import_lots"].filter("is_received"))
    received_lots = union_all(monthly_lots).withColumn(
        "entry", F.element_at("lot_receipts", -1)
    )
    cumulative_charges = {
        f"{charge.name}_to_date": to_money(
            f"ttl_stock_{charge.name}_amt + coalesce(entry.{charge.amount}, 0)"
        )
        for charge in lots.CHARGES
    }
    measures = (f"entry.ttl_{measure}" for measure in lots.MEASURES)
    return received_lots.select(
        "entry.ap_date", "lot_no", *measures, *alias_columns(**cumulative_charges)
    )
