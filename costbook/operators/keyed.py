"""Joins and aggregations that tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from costbook.functions.columns import (
    Expression,
    alias_columns,
    create_single_row_df,
    union_all,
)
from costbook.session import get_broadcast_threshold


def _key_hash(keys: Iterable[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, keeping only the left-side key columns.

    `on` lists the join keys, or maps the keys of `df` to those of `lookup_df`.

    There is no broadcast hint: Spark broadcasts the lookup table if its measured size allows and
    shuffles otherwise. Adaptive query execution then splits a skewed key across tasks, but only if
    the join has its own shuffle on both sides rather than sharing one with an adjacent aggregation
    on the same key. Adding the key hash to the join condition forces those separate shuffles.
    """
    key_mapping = on if isinstance(on, Mapping) else {column: column for column in on}
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(
        left_types[left] != right_types[right] for left, right in key_mapping.items()
    ):
        raise TypeError(
            f"the keys {dict(key_mapping)} differ in type, so their hashes would never match"
        )
    key_aliases = {right: f"_lookup_{right}" for right in key_mapping.values()}
    equality_op = "<=>" if nulls_match else "="
    conditions = [f"{_key_hash(key_mapping)} = {_key_hash(key_aliases.values())}"]
    conditions += [
        f"{left} {equality_op} {key_aliases[right]}"
        for left, right in key_mapping.items()
    ]
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def with_hash_join_hint(lookup_df: DataFrame, stored_bytes: int) -> DataFrame:
    """Add a broadcast or shuffle hash hint to a narrow table so `lookup_join` avoids sorting.

    Without a broadcast, Spark uses a sort-merge join, where each task holds all rows for its keys.
    With a shuffle hash join, a task holds only its lookup partition and streams the other side.
    """
    can_broadcast = stored_bytes <= get_broadcast_threshold(lookup_df.sparkSession)
    return lookup_df.hint("broadcast" if can_broadcast else "shuffle_hash")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `target`, matching on `keys` with null-safe equality."""
    unchanged = lookup_join(
        target, updates.select(*keys), keys, "left_anti", nulls_match=True
    )
    return unchanged.unionByName(updates, allowMissingColumns=True)


def aggregate_with_key_hash(
    df: DataFrame, keys: Sequence[str], /, **aggregates: Expression
) -> DataFrame:
    """Run `groupBy(keys).agg(...)`, optimized for aggregates over strings, structs or arrays.

    Spark uses sort-based aggregation for these, which is fast only when the first eight bytes of
    the first key distinguish rows. Codes share long prefixes, so a hash of the keys is prepended.
    """
    hash_col = F.expr(f"{_key_hash(keys)} AS _key_hash")
    return (
        df.groupBy(hash_col, *keys).agg(*alias_columns(**aggregates)).drop("_key_hash")
    )


def window_with_key_hash(*keys: str) -> WindowSpec:
    """Partition a window by `keys`, prepending a hash to sort faster (see `aggregate_with_key_hash`)."""
    return Window.partitionBy(F.expr(_key_hash(keys)), *keys)


def compute_subtotals(
    df: DataFrame, keys: Sequence[str], /, cube: bool = False, **aggregates: Expression
) -> DataFrame:
    """Compute a rollup or cube with `depth`, the number of keys each row is grouped by.

    Unlike Spark's built-in versions, this returns a grand total (depth 0) even for empty input.
    """
    with_sentinel = union_all(
        [df, create_single_row_df(df.sparkSession, *alias_columns(_anchor="true"))]
    )
    grouped = with_sentinel.cube(*keys) if cube else with_sentinel.rollup(*keys)
    depth = f"{len(keys)} - bit_count(grouping_id())"
    totals = grouped.agg(
        *alias_columns(depth=depth, _has_rows="bool_or(_anchor IS NULL)", **aggregates)
    )
    return totals.filter("_has_rows OR depth = 0").select("depth", *keys, *aggregates)
