"""Structured Streaming jobs for sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costbook.config import CostingConfig
from costbook.functions.codes import SKU, extract_store_code
from costbook.functions.columns import with_columns, alias_columns
from costbook.functions.dates import truncate_to_month, timestamp_literal
from costbook.functions.money import MONEY, to_money, total, sum_wide_money
from costbook.operators.documents import SALES, IS_UNPOSTED, with_storage_area
from costbook.operators.keyed import lookup_join
from costbook.operators.ledger import compute_provisional_costs
from costbook.operators.outbound import POSTING_KEY, post_sales
from costbook.operators.periods import with_open_period
from costbook.operators.screening import drop_excluded_items
from costbook.sources.parquet import WRITE_OPTIONS, enable_concurrent_writers
from costbook.sources.scratch import materialize
from costbook.streaming.upserts import UpsertTable, start_update_stream, start


class SalesPostingsJob:
    """Incrementally updates monthly sales postings so they are ready for the month-end close."""

    def __init__(
        self, sales_df: DataFrame, config: CostingConfig, base_path: str
    ) -> None:
        stock_sales_df = drop_excluded_items(SALES, sales_df, config.non_stock_patterns)
        self._postings = post_sales(stock_sales_df, config.local_currency).drop(
            "source"
        )
        self._location = base_path
        self._table = UpsertTable(
            sales_df.sparkSession,
            base_path,
            "postings",
            dict(self._postings.dtypes),
            POSTING_KEY,
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        return start_update_stream(
            self._postings, self._table.upsert, self._location, interval
        )

    def result(self) -> DataFrame:
        """Return the postings for all lines processed so far."""
        return self._table.read()


class LateSalesRouter:
    """Routes unposted sales lines to the first open period, or to quarantine if there is none."""

    def __init__(
        self, sales_df: DataFrame, settings_df: DataFrame, base_path: str
    ) -> None:
        is_unposted = F.expr(IS_UNPOSTED)
        open_period = F.col("open_period")
        routed_df = with_columns(
            with_open_period(sales_df, settings_df, SALES.dated),
            ap_date=F.when(is_unposted, open_period).otherwise(F.col("ap_date")),
            route=F.when(~is_unposted, "posted")
            .when(open_period.isNull(), "quarantined")
            .when(open_period == truncate_to_month(SALES.dated), "on_time")
            .otherwise("rolled"),
        )
        self._lines = with_storage_area(routed_df.drop("open_period"))
        self._location = base_path

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Spark's file sink appends each line exactly once."""
        enable_concurrent_writers(self._lines.sparkSession)
        writer = self._lines.writeStream.format("parquet").partitionBy(
            "area", "ap_date"
        )
        writer = writer.options(path=f"{self._location}/lines", **WRITE_OPTIONS)
        return start(writer, self._location, interval)

    def lines(self) -> DataFrame:
        """Read the lines written to the sink, including their `route` and `area`."""
        return self._lines.sparkSession.read.schema(self._lines.schema).parquet(
            f"{self._location}/lines"
        )

    def result(self) -> DataFrame:
        """Return line counts and sales totals by route, period and warehouse."""
        return (
            self.lines()
            .groupBy("route", "ap_date", "store_code")
            .agg(
                *alias_columns(
                    line_count="count(*)", sales_amt=sum_wide_money("sales_amt")
                )
            )
        )


class DailyMarginJob:
    """Maintains daily sales and provisional margin per store, using the last closed month's costs.

    The output table holds the running totals: each micro-batch is aggregated by SKU, joined to
    unit costs, and merged into the affected days. Pre-aggregating keeps best-selling SKUs from
    skewing the cost join.
    """

    _KEY = ("sale_day", "store_code")
    _SUMS = {
        "units": "bigint",
        "net_sales": MONEY,
        "provisional_cost": MONEY,
        "uncosted_units": "bigint",
    }

    def __init__(
        self,
        sales_df: DataFrame,
        balances_df: DataFrame,
        config: CostingConfig,
        base_path: str,
    ) -> None:
        self._sales = drop_excluded_items(
            SALES, sales_df, config.non_stock_patterns
        ).filter(
            F.expr("store_code IS NOT NULL AND quantity != 0")
            & (F.col("sales_date") >= timestamp_literal(config.period))
        )
        self._costs = compute_provisional_costs(balances_df, config.period)
        self._location = base_path
        columns = {
            "sale_day": "date",
            "store_code": "string",
            **self._SUMS,
            "margin": MONEY,
        }
        self._table = UpsertTable(
            sales_df.sparkSession, base_path, "days", columns, self._KEY
        )

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sku_totals_df = batch_df.groupBy(
            *alias_columns(
                sale_day="CAST(sales_date AS date)",
                store_code=extract_store_code("store_code"),
                item_color=SKU,
            )
        ).agg(*alias_columns(units="sum(quantity)", net_sales="sum(sales_amt)"))
        increments_df = with_columns(
            lookup_join(sku_totals_df, self._costs, ["item_color"]),
            provisional_cost="units * unit_cost",
            uncosted_units="IF(unit_cost IS NULL, units, 0)",
            changed="true",
        )
        sum_exprs = {
            name: total(name, data_type=data_type)
            for name, data_type in self._SUMS.items()
        }
        daily_totals_df = (
            increments_df.unionByName(
                self._table.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy(*self._KEY)
            .agg(*alias_columns(**sum_exprs, changed="bool_or(changed)"))
        )
        margin = to_money("net_sales - provisional_cost")
        self._table.upsert(
            with_columns(daily_totals_df.filter("changed"), margin=margin), batch_id
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. With an `interval`, materialize the costs once for reuse."""
        if interval:
            self._costs = materialize(self._costs)
        return start_update_stream(
            self._sales, self._add_batch, self._location, interval
        )

    def result(self) -> DataFrame:
        """Return the daily totals for all lines processed so far."""
        return self._table.read()
