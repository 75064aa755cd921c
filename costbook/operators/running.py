"""Running totals over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbook.operators.keyed import lookup_join
from costbook.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add `running_<value>` (up to and including the row) and `total_<value>` within each group.

    A plain window would sort a whole group in one task. Instead, each group is split into
    consecutive blocks that are summed independently, and only their subtotals go to a single task.

    `block` must be non-decreasing in `order`. If omitted, range partitioning creates evenly sized
    blocks, which are materialized because Spark resamples the range boundaries on every execution.
    """
    if block is None:
        partitioned = df.repartitionByRange(*group, *order)
        blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    else:
        blocks = df.withColumn("_block", block)
    block_key = [*group, "_block"]

    group_window = Window.partitionBy(*group)
    prior_blocks_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = blocks.groupBy(*block_key).agg(
        *(F.sum(value).alias(value) for value in values)
    )
    offsets = subtotals.select(
        *block_key,
        *(
            F.zeroifnull(F.sum(value).over(prior_blocks_window)).alias(
                f"running_{value}"
            )
            for value in values
        ),
        *(F.sum(value).over(group_window).alias(f"total_{value}") for value in values),
    )

    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup_join(blocks, offsets, block_key, nulls_match=True).withColumns(
        {
            f"running_{value}": F.col(f"running_{value}")
            + F.zeroifnull(F.sum(value).over(running_window))
            for value in values
        }
    )
