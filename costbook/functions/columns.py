"""Helpers for building projections from SQL expression strings or Columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Parse a string as a SQL expression, or return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(**expressions: Expression) -> list[Column]:
    """Build aliased columns for `select` or `agg`: `agg(*alias_columns(qty="sum(quantity)"))`."""
    return [
        (
            F.expr(f"{expression} AS {name}")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: Expression) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns(
        {name: as_column(value) for name, value in expressions.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_single_row_df(spark: SparkSession, *values: Column) -> DataFrame:
    """Create a single-row DataFrame from literal columns."""
    return spark.range(0, 1, 1, numPartitions=1).select(*values)


def align_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in `schema` (name to type), adding missing ones as typed nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            name if name in existing_columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return align_to_schema(spark.range(0), schema).limit(0)
