"""Test decimal arithmetic against exact fractions."""

from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from costbook.functions.money import MONEY, prorate, times
from tests.support import make_df

MILLIONTH = Decimal("0.000001")
AMOUNT_LIMIT = 10**12

amounts = st.one_of(
    st.integers(-20, 20), st.integers(-(10**18) + 1, 10**18 - 1)
).map(lambda millionths: millionths * MILLIONTH)


def round_to_millionths(value):
    millionths = int(abs(value) * 10**6 + Fraction(1, 2))
    return (millionths if value >= 0 else -millionths) * MILLIONTH


def to_decimals(*literals):
    return tuple(map(Decimal, literals))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(amounts, amounts, amounts), min_size=30, max_size=60))
@example(
    [
        to_decimals("1.000001", "1", "2"),
        to_decimals("-1.000001", "1", "2"),
        to_decimals("100", "3000000", "3000000"),
        to_decimals("1", "1", "0"),
        # Just below half a millionth: rounding to seven decimal places first would round these up.
        to_decimals("0.000049", "1", "100"),
        to_decimals("499999.999999", "1", "999999999999"),
    ]
)
def test_prorate_rounds_exact_quotient_once(spark, cases):
    exact = [
        Fraction(a) * Fraction(b) / Fraction(c) if c else None for a, b, c in cases
    ]
    in_range = [
        (case, value)
        for case, value in zip(cases, exact)
        if abs(value or 0) < AMOUNT_LIMIT - 1
    ]
    operands = [dict(zip("abc", case)) for case, _ in in_range]
    df = make_df(spark, dict.fromkeys("abc", MONEY), operands)
    actual = [row[0] for row in df.select(prorate("a", "b", "c")).collect()]
    assert actual == [
        None if value is None else round_to_millionths(value) for _, value in in_range
    ]


def test_product_is_rounded_once_regardless_of_decimal_precision(spark):
    cases = [
        to_decimals("0.000001", "0.499999"),
        to_decimals("-0.000001", "0.5"),
        to_decimals("30", "0.9"),
    ]
    df = make_df(spark, dict.fromkeys("ab", MONEY), [dict(a=a, b=b) for a, b in cases])
    cast_exprs = (f"CAST(a AS decimal({precision}, 6))" for precision in (18, 24, 38))
    actual = df.select(*(times(amount, "b") for amount in cast_exprs)).collect()
    assert list(map(set, actual)) == [
        {round_to_millionths(Fraction(a) * Fraction(b))} for a, b in cases
    ]
