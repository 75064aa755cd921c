"""Exact decimal arithmetic: every amount is rounded once, half away from zero, to six decimals.

Spark gives a decimal result the largest scale that fits a precision of 38, with a minimum of six.
By default it would round a quotient to scale 7, and the cast to MONEY would round it again.
The casts below widen the operands so that the result scale is exactly 6, avoiding double rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costbook.functions.columns import Expression, as_column

MONEY = "decimal(18,6)"
WIDE_MONEY = "decimal(38,6)"
_WIDE_PRODUCT = "decimal(38,12)"


def to_money(amount: Expression) -> Column:
    """Cast an amount to the MONEY storage type."""
    return as_column(amount).cast(MONEY)


def times(amount: Expression, factor: Expression) -> Column:
    """Multiply an amount of any precision by a rate or ratio."""
    return to_money(as_column(amount).cast(WIDE_MONEY) * as_column(factor))


def safe_divide(amount: Expression, divisor: Expression) -> Column:
    """Return `amount / divisor`, or null if the divisor is 0."""
    dividend = as_column(amount).cast(_WIDE_PRODUCT)
    return to_money(F.try_divide(dividend, as_column(divisor).cast(WIDE_MONEY)))


def prorate(amount: Expression, weight: Expression, total_weight: Expression) -> Column:
    """Return `amount * weight / total_weight`, or null if `total_weight` is 0.

    Multiplies before dividing to avoid precision loss.
    """
    return safe_divide(as_column(amount) * as_column(weight), total_weight)


def total(
    expression: str, where: str | None = None, data_type: str = "bigint"
) -> Column:
    """Sum a SQL expression over a group's rows matching `where`, returning 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"CAST(coalesce(sum({expression}){filter_clause}, 0) AS {data_type})")


def sum_money(amount: str, where: str | None = None) -> Column:
    """Compute `total` as MONEY."""
    return total(amount, where, MONEY)


def sum_wide_money(amount: str, where: str | None = None) -> Column:
    """Compute `total` as WIDE_MONEY, for large groups whose sum could overflow MONEY."""
    return total(amount, where, WIDE_MONEY)


def ratio(numerator: Expression, denominator: Expression) -> Column:
    """Return an unrounded quotient for reporting, or null if `denominator` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
