"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from costbook.operators.keyed import lookup_join
from costbook.sources.scratch import materialize

BROADCAST_BYTES = 16 * 2**20

# These settings make Spark delete a query's shuffle files when it finishes, and rerun the whole
# stage if a retried task produces different shuffle output than its first attempt.
_BULK_SHUFFLE_SWITCHES = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 16 + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType):
        return 24 + 8 * F.zeroifnull(F.array_size(field.name))
    return F.lit(8)


def measured(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a narrow table, adding a broadcast hint if its estimated size fits `max_bytes`.

    A broadcast join avoids shuffling the corpus text. Larger tables fall back to a shuffle join.
    """
    table = materialize(table)
    size = table.agg(
        F.sum(sum(map(_estimate_field_bytes, table.schema), F.lit(16)))
    ).first()[0]
    return F.broadcast(table) if (size or 0) <= max_bytes else table


def materialize_bulk(df: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy result and clean up its shuffle files to free disk space."""
    conf = df.sparkSession.conf
    unset_keys = [key for key in _BULK_SHUFFLE_SWITCHES if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, True)
        return materialize(df)
    finally:
        for key in unset_keys:
            conf.unset(key)


def pack_other_columns(df: DataFrame, *names: str) -> Column:
    """Pack all columns except `names` into a `kept` struct to avoid temporary column collisions."""
    quoted_names = (f"`{name.replace('`', '``')}`" for name in df.drop(*names).columns)
    return F.struct(*quoted_names).alias("kept")


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose key is in `ids`."""
    return lookup_join(df, measured(ids.select(key)), [key], "left_semi")


def anti_join_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose key is not in `ids`."""
    return lookup_join(df, measured(ids.select(key)), [key], "left_anti")


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first `n` rows per key. Spark also applies the limit before the shuffle."""
    row_number_col = make_unique_column_name(df, "place")
    ranked_df = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(row_number_col) <= n).drop(row_number_col)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    Conflicting duplicates are resolved deterministically. Ids are usually unique, so this first
    checks the id column alone and skips the full-row shuffle if there are no duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).agg(F.count("*").alias("rows")).filter("rows > 1").isEmpty():
        return df
    return top_n_per_key(df, [key], [F.md5(F.to_json(F.struct("*")))])


def hash_sample(df: DataFrame, size: int, *keys: Column | str) -> DataFrame:
    """Return a uniform sample of at most `size` rows, independent of partitioning.

    Pre-filters to roughly twice `size` rows; otherwise every task would return `size` rows.
    """
    key_hash = F.xxhash64(*keys)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash <= (fraction - 0.5) * 2.0**64).orderBy(key_hash).limit(size)
    )
