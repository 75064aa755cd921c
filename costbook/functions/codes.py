"""Store and SKU expressions and code predicates. Code equality is case- and space-sensitive."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_CODE_LENGTH = 4

# A SKU concatenates the style and colour codes, and is null if either is null.
SKU = "concat(item_code, color_code)"


def extract_store_code(warehouse_code: str) -> Column:
    """Extract the store prefix from a warehouse code. The remainder identifies a room."""
    return F.expr(f"substring({warehouse_code}, 1, {STORE_CODE_LENGTH})")


def is_not_blank(code: str) -> Column:
    """Return true unless the code is null, empty or only spaces."""
    return F.expr(f"{code} IS NOT NULL AND trim({code}) != ''")


def contains_any(column: str, substrings: Sequence[str]) -> Column:
    """Check whether the column contains any of `substrings`, ignoring ASCII case; false if null."""
    if not substrings:
        return F.lit(False)
    # The lookahead rejects most positions with one check, which more than halves the run time.
    prefix_pattern = "".join(
        f"[{re.escape(''.join(chars))}]" for chars in zip(*substrings)
    )
    pattern = f"(?i)(?={prefix_pattern})(?:{'|'.join(map(re.escape, substrings))})"
    return F.col(column).rlike(pattern).eqNullSafe(True)
