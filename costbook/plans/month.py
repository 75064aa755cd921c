"""Monthly valuation pipeline: derive closing inventory, markup and impairment from postings."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame

from costbook.config import CostingConfig
from costbook.functions.columns import union_all
from costbook.functions.dates import add_months, booked_to
from costbook.operators import impairment, periods, valuation
from costbook.operators.ledger import (
    as_ledger,
    attach_item_attributes,
    attach_store_attributes,
    drop_non_local_rows,
    post_inventory_adjustments,
    post_opening_balances,
)
from costbook.operators.markup import compute_store_markup
from costbook.operators.settlements import post_sale_corrections
from costbook.plans.inbound import build_inbound_postings, receipt_postings
from costbook.plans.outbound import outbound_postings
from costbook.session import run_in_parallel
from costbook.sources.inputs import Tables
from costbook.sources.scratch import materialize

# Ledger columns required for pricing and closing inventory.
_PRICING_COLUMNS = (
    "ap_date",
    "posting_type",
    "change_class",
    "store_code",
    "item_color",
    "store_type",
    "transfer_stock_type",
    "qty",
    "amount_dc",
    "amount_lc",
)


def _build_narrow_stock_postings(tables: Tables, config: CostingConfig) -> DataFrame:
    """Build the same rows as `build_stock_postings`, omitting the unpopulated ledger columns."""
    opening_balances = post_opening_balances(tables["stock_balances"], config)
    adjustments = tables["stock_adjustments"].filter(booked_to(config.period))
    return union_all(
        [
            opening_balances,
            post_inventory_adjustments(adjustments, config.local_currency),
        ]
    )


def build_stock_postings(tables: Tables, config: CostingConfig) -> DataFrame:
    """Build the ledger rows added during valuation: opening stock and inventory adjustments."""
    return as_ledger(_build_narrow_stock_postings(tables, config))


def build_all_postings(tables: Tables, config: CostingConfig) -> DataFrame:
    """Build all postings for the month, including those at non-local stores."""
    config = periods.with_local_currency(config, tables)
    increases = build_inbound_postings(
        materialize(receipt_postings(tables, config)), tables, config
    )
    return increases.union(outbound_postings(tables, config)).union(
        build_stock_postings(tables, config)
    )


def join_local_stores(postings: DataFrame, tables: Tables) -> DataFrame:
    """Join store attributes onto the postings and filter to local stores."""
    return drop_non_local_rows(
        attach_store_attributes(postings, tables["warehouse_master"])
    )


def build_complete_ledger(
    stored_postings: DataFrame,
    tables: Tables,
    config: CostingConfig,
    preview: bool = False,
) -> DataFrame:
    """Replace any stored stock postings with recomputed ones and assign all rows to cost pools.

    The recomputed stock postings are materialized for reuse unless `preview` is set.
    """
    retained_postings = stored_postings.filter(
        "source NOT IN ('opening', 'inventory_adjustment')"
    )
    stock_postings = _build_narrow_stock_postings(tables, config)
    ledger = retained_postings.unionByName(
        as_ledger(stock_postings if preview else materialize(stock_postings))
    )
    return join_local_stores(ledger, tables).drop(*valuation.STOCK_ATTRIBUTES)


class WriteDown:
    """A month's impairment base, rules and amounts per store type, brand and season."""

    def __init__(self, base: DataFrame, opening_rules: DataFrame) -> None:
        self.base = base
        self.rules = impairment.update_impairment_rules(opening_rules, base)
        self.summary = impairment.with_impairment_amount(base, self.rules)


class CostedMonth(ABC):
    """Base class for a month's costed ledger and the datasets derived from it."""

    def __init__(self, tables: Tables, config: CostingConfig) -> None:
        self.tables = tables
        self.config = config

    @property
    @abstractmethod
    def costed(self) -> DataFrame:
        """The ledger with unit costs applied and outflows valued at cost."""

    @property
    def ledger(self) -> DataFrame:
        """The ledger, for callers that do not need unit costs."""
        return self.costed

    @property
    def earnings(self) -> DataFrame:
        """The costed ledger for profit and loss reports, with sale corrections treated as sales."""
        return self.costed

    def described(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Add item attributes to `df`, joining the item master only if any are missing."""
        required_columns = attributes or valuation.STOCK_ATTRIBUTES
        missing_columns = [name for name in required_columns if name not in df.columns]
        if not missing_columns:
            return df
        return attach_item_attributes(df, self.tables["item_master"], missing_columns)

    def store_inventory(self) -> DataFrame:
        """Return closing inventory per store and SKU."""
        return self.described(valuation.close_store_inventory(self.costed))

    def pool_inventory(self) -> DataFrame:
        """Return closing inventory per pool, joined with the month-end physical count."""
        month_end = add_months(self.config.period, 1)
        counts = valuation.filter_stock_counts_at(
            self.tables["stock_balances"], month_end
        )
        physical_stock = valuation.counted_stock(
            counts, self.tables["warehouse_master"]
        )
        pools = valuation.close_pool_inventory(self.costed)
        return self.described(valuation.attach_physical_stock(pools, physical_stock))

    def markup(self) -> DataFrame:
        """Compute the markup charged to flagged stores."""
        rate = periods.markup_rate(self.tables["period_settings"], self.config)
        warehouses = self.tables["warehouse_master"]
        return compute_store_markup(
            self.costed, warehouses, rate, self.config.markup_basis
        )

    def pool_values(self) -> DataFrame:
        """Return the closing quantity and value per pool."""
        return valuation.close_pool_inventory(self.costed)

    def write_down(self) -> WriteDown:
        """Compute the impairment of the closing inventory."""
        pools = self.described(self.pool_values())
        return WriteDown(
            materialize(impairment.compute_impairment_base(pools)),
            impairment.carry_forward_impairment_rules(
                self.tables["impairment_rules"], self.config.period
            ),
        )


class StoredMonth(CostedMonth):
    """A month with a stored costed ledger, plus any prior-period sales settled in that month."""

    def __init__(
        self,
        stored_ledger: DataFrame,
        tables: Tables,
        config: CostingConfig,
        settled_sales: DataFrame | None = None,
        stored_pools: DataFrame | None = None,
    ) -> None:
        super().__init__(tables, config)
        self._stored_ledger = stored_ledger
        self._settled_sales = settled_sales
        self._stored_pools = stored_pools

    @property
    def costed(self) -> DataFrame:
        return self._stored_ledger

    @property
    def earnings(self) -> DataFrame:
        if self._settled_sales is None:
            return self.costed
        return self.costed.unionByName(
            post_sale_corrections(self._settled_sales, self.tables)
        )

    def pool_values(self) -> DataFrame:
        if self._stored_pools is None:
            return super().pool_values()
        return self._stored_pools.drop(
            "stock_qty", "stock_amt", *valuation.STOCK_ATTRIBUTES
        )


class UnpricedMonth(CostedMonth):
    """A month whose unit costs are computed from `ledger` on demand."""

    @cached_property
    def costed(self) -> DataFrame:
        cost_lookup = materialize(valuation.build_unit_cost_lookup(self.ledger))
        return valuation.cost_outflows(
            valuation.apply_unit_cost(self.ledger, cost_lookup)
        )

    def pool_values(self) -> DataFrame:
        aggregated = materialize(valuation.preaggregate_postings(self.ledger))
        priced = valuation.apply_unit_cost(
            aggregated, valuation.build_unit_cost_lookup(aggregated)
        )
        return valuation.close_pool_inventory(valuation.cost_outflows(priced))


class PostedMonth(UnpricedMonth):
    """A month whose inbound and outbound postings are already stored."""

    def __init__(
        self, postings: DataFrame, tables: Tables, config: CostingConfig
    ) -> None:
        super().__init__(tables, periods.with_local_currency(config, tables))
        self._postings = postings

    @cached_property
    def ledger(self) -> DataFrame:
        return build_complete_ledger(
            self._postings, self.tables, self.config, preview=True
        )


class TrialMonth(UnpricedMonth):
    """A month costed directly from the input tables, without stored books. See `cost_month`."""

    def __init__(
        self,
        costed_receipts: DataFrame,
        other_postings: DataFrame,
        tables: Tables,
        config: CostingConfig,
    ) -> None:
        super().__init__(tables, config)
        self._landed = costed_receipts
        self._others = other_postings

    @cached_property
    def ledger(self) -> DataFrame:
        increases = join_local_stores(
            build_inbound_postings(self._landed, self.tables, self.config), self.tables
        )
        return self._others.union(increases.selectExpr(*self._others.columns))

    def with_residual_base(self, base: str) -> TrialMonth:
        """Return a copy with a different `fx_residual_base`, reusing the materialized postings."""
        config = replace(self.config, fx_residual_base=base)
        return TrialMonth(self._landed, self._others, self.tables, config)


def cost_month(
    tables: Tables, config: CostingConfig, *extra_columns: str, decreases: str = "true"
) -> TrialMonth:
    """Materialize a month's receipt postings and other postings to scratch tables in parallel.

    The ledger is pruned to the pricing columns plus `extra_columns`. Pruning matters most for
    string columns: without them, sales use hash aggregation instead of sort aggregation.

    Decrease rows do not affect unit costs, so a report that needs only some of them can filter with
    the SQL predicate `decreases`. Source documents for the excluded rows are then not scanned.
    """
    config = periods.with_local_currency(config, tables)

    def materialize_other_postings() -> DataFrame:
        postings = outbound_postings(tables, config).union(
            build_stock_postings(tables, config)
        )
        filtered = postings.filter(f"{valuation.IS_COST_BASIS} OR {decreases}")
        return materialize(
            join_local_stores(filtered, tables).selectExpr(
                *dict.fromkeys(_PRICING_COLUMNS + extra_columns)
            )
        )

    costed_receipts, other_postings = run_in_parallel(
        tables["warehouse_master"].sparkSession,
        lambda: materialize(receipt_postings(tables, config)),
        materialize_other_postings,
    )
    return TrialMonth(costed_receipts, other_postings, tables, config)
