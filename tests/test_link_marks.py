"""Test link marks, stored per invoice and lot, against a row-by-row reference implementation."""

import random
from collections import Counter

from pyspark.sql import functions as F

from costbook.functions.columns import union_all
from costbook.operators.changes import build_link_marks, build_link_state
from costbook.operators.documents import reset_allocation_flags
from costbook.operators.lots import mark_received_links
from costbook.sources.scratch import materialize
from tests.support import DEC, JAN, NOV, OCT, make_df

COLUMNS = ("kind", "doc_no", "lot_no", "ap_date", "allocated_flg")
COLUMN_CHOICES = (
    ["po", "po", "tariff"],
    [None, *"ABCDEFGHIJKLMNOP"],
    [None, "L1", "L2", "L3"],
    [None, OCT, NOV, DEC, JAN],
    [None, 0, 1],
)

# Each (month, lot) event is a goods receipt for that lot, or a flag reset if the lot is None.
EVENTS = [
    *((NOV, lot) for lot in (None, "L1", None, "L2")),
    *((DEC, lot) for lot in ("L1", None)),
    (JAN, "L2"),
]


def test_stored_marks_reconstruct_link_state_after_receipts_and_resets(spark):
    rng = random.Random(0)
    reference_links = [
        dict(zip(COLUMNS, map(rng.choice, COLUMN_CHOICES))) for _ in range(300)
    ]
    source_df = materialize(make_df(spark, "lot_links", reference_links))
    marks = {}
    state_df = build_link_state(source_df, None)
    for month, lot in EVENTS:
        if lot:
            receipts_df = spark.range(1).select(F.lit(lot).alias("lot_no"))
            state_df = mark_received_links(state_df, receipts_df, month)
        else:
            state_df = reset_allocation_flags(state_df, month, F.col("kind") == "po")
        marks[month] = materialize(
            build_link_marks(state_df, month).withColumn("as_of", F.lit(month))
        )
        state_df = build_link_state(source_df, union_all(marks.values()))

        for link in (link for link in reference_links if link["kind"] == "po"):
            if lot and link["lot_no"] == lot and link["allocated_flg"] != 1:
                link.update(ap_date=month, allocated_flg=1)
            elif not lot and link["ap_date"] == month:
                link["allocated_flg"] = None
        actual = Counter(map(tuple, state_df.select(*COLUMNS).collect()))
        assert actual == Counter(tuple(link.values()) for link in reference_links)
