"""Daily moving-average cost, for comparison with the month's periodic average."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.functions.columns import with_columns, alias_columns
from costbook.functions.money import MONEY, safe_divide, to_money, sum_money, total
from costbook.operators.keyed import aggregate_with_key_hash
from costbook.operators.ledger import DAY_IN_PERIOD
from costbook.operators.valuation import IS_COST_BASIS

_DAILY_COSTS_TYPE = (
    f"array<struct<cost_day: date, in_qty: bigint, in_amt: {MONEY}, other_qty: bigint,"
    f" on_hand: bigint, moving_cost: {MONEY}>>"
)


def _accumulate_daily_cost(costed: Column, day: Column) -> Column:
    """Append `day` with its updated stock on hand and average cost. Negative stock has no weight."""
    previous = F.try_element_at(costed, F.lit(-1))
    on_hand = F.zeroifnull(previous["on_hand"])
    cost = F.zeroifnull(previous["moving_cost"])
    opening_qty = F.greatest(on_hand, F.lit(0))
    total_qty = opening_qty + day["in_qty"]
    new_cost = F.when(
        total_qty > 0, safe_divide(opening_qty * cost + day["in_amt"], total_qty)
    ).otherwise(cost)
    result = day.withField("on_hand", on_hand + day["in_qty"] + day["other_qty"])
    return F.concat(
        costed, F.array(result.withField("moving_cost", to_money(new_cost)))
    )


def compute_moving_average_cost(ledger: DataFrame) -> DataFrame:
    """Compute stock on hand and its cost for each pool and posting day in one month's ledger.

    Each day depends on the previous day's rounded cost, which a window function cannot express.
    Instead, postings are summed by day and each pool's days (at most 31) are folded in date order.
    """
    daily_totals = (
        with_columns(ledger.filter("item_color IS NOT NULL"), cost_day=DAY_IN_PERIOD)
        .groupBy("store_type", "item_color", "cost_day")
        .agg(
            *alias_columns(
                in_qty=total("qty", IS_COST_BASIS),
                in_amt=sum_money("amount_lc", IS_COST_BASIS),
                other_qty=total("qty", "change_class = 'Decrease'"),
            )
        )
    )
    pools = aggregate_with_key_hash(
        daily_totals,
        ["store_type", "item_color"],
        days="sort_array(collect_list(struct(cost_day, in_qty, in_amt, other_qty)))",
    )
    daily_costs = F.aggregate(
        "days", F.array().cast(_DAILY_COSTS_TYPE), _accumulate_daily_cost
    )
    return pools.select("store_type", "item_color", F.inline(daily_costs))
