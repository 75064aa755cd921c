"""Row hashes and additive, order-independent checksums."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECKSUM_TYPE = "decimal(38,0)"

_PART_BITS = 22


def digest(expressions: Iterable[str]) -> Column:
    """Compute a 64-bit hash of SQL expressions that, unlike Spark's, depends on null positions."""
    return F.expr(
        f"xxhash64({', '.join(f'{expr}, isnull({expr})' for expr in expressions)})"
    )


def checksum(digest_column: str) -> Column:
    """Sum a group's row digests, including duplicates.

    Spark sums integers much faster than wide decimals, so each digest is split into three bit
    ranges that are summed separately. These sums support two trillion rows without overflow.
    """
    low, middle, high = (
        f"shiftright({digest_column}, {n * _PART_BITS})" for n in range(3)
    )
    base = 2**_PART_BITS
    parts = (f"{low} & {base - 1}", f"{middle} & {base - 1}", high)
    sums = (
        f"CAST(sum({part}) AS {CHECKSUM_TYPE}) * {base**n}"
        for n, part in enumerate(parts)
    )
    return F.expr(" + ".join(sums))
