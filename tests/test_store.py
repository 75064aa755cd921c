"""Test partition overwrites in the table store and materialization of scratch tables."""

import random
import shutil
from types import SimpleNamespace

import pytest

from costbook.errors import CostingError
from costbook.sources.scratch import get_checkpoint_dir, materialize
from costbook.sources.store import Table, TableStore
from tests.support import DEC, NOV, OCT, make_df, values

TABLE = Table(
    "facts", {"ap_date": "date", "side": "string", "qty": "bigint"}, ("ap_date", "side")
)
INITIAL_ROWS = [(None, "in", 0), (OCT, "in", 1), (NOV, "in", 2), (NOV, "out", 3)]


def make_facts_df(spark, rows):
    return make_df(
        spark, TABLE.columns, [dict(zip(TABLE.columns, row)) for row in rows]
    )


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path / "my books")
    store.replace(TABLE, make_facts_df(spark, INITIAL_ROWS))
    return store


def test_unwritten_table_is_empty(spark, tmp_path):
    df = TableStore(spark, tmp_path).read(TABLE)
    assert dict(df.dtypes) == TABLE.columns
    assert df.isEmpty()


def test_partition_overwrite_preserves_other_partitions(spark, store):
    store.replace(TABLE, make_facts_df(spark, [(NOV, "out", 9)]), NOV, "out")
    assert values(store.read(TABLE)) == [*INITIAL_ROWS[:3], (NOV, "out", 9)]
    assert values(store.read(TABLE, NOV)) == [(NOV, "in", 2), (NOV, "out", 9)]


def test_empty_overwrite_and_clear_both_remove_partition_rows(spark, store):
    store.replace(TABLE, make_facts_df(spark, []), NOV)
    store.clear(TABLE, OCT, "in")
    assert values(store.read(TABLE)) == INITIAL_ROWS[:1]
    assert store.read(TABLE, NOV).isEmpty()


def test_overwrites_multiple_partitions_in_one_write(spark, store):
    df = make_facts_df(spark, [(None, "out", 7), (OCT, "in", 8), (DEC, "in", 9)])
    store.replace_many(TABLE, df, [(None,), (NOV,), (DEC,)])
    assert values(store.read(TABLE)) == [
        (None, "out", 7),
        (OCT, "in", 1),
        (DEC, "in", 9),
    ]
    store.clear(TABLE, DEC)
    assert values(store.read(TABLE)) == [(None, "out", 7), (OCT, "in", 1)]


def test_partitions_written_together_can_be_overwritten_individually(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace_many(TABLE, make_facts_df(spark, INITIAL_ROWS), [(OCT,), (NOV,)])
    store.replace(TABLE, make_facts_df(spark, [(NOV, "in", 9)]), NOV)
    assert values(store.read(TABLE)) == [(OCT, "in", 1), (NOV, "in", 9)]


def test_overwriting_table_from_itself_preserves_reader_snapshot(store):
    snapshot_df = store.read(TABLE)
    store.replace(TABLE, snapshot_df.withColumn("qty", snapshot_df.qty + 10))
    assert values(snapshot_df) == INITIAL_ROWS
    assert values(store.read(TABLE), "qty") == [(10,), (11,), (12,), (13,)]


def test_failed_write_leaves_table_unchanged(spark, store, tmp_path):
    failing_df = store.read(TABLE).selectExpr(
        "ap_date", "side", "IF(qty = 3, raise_error('x'), 1) qty"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.replace(TABLE, failing_df)
    assert values(TableStore(spark, tmp_path / "my books").read(TABLE)) == INITIAL_ROWS


def test_overlay_reads_unwritten_partitions_from_fallback(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace(TABLE, make_facts_df(spark, [(NOV, "in", 9)]), NOV)
    assert values(store.overlay(TABLE, make_facts_df(spark, INITIAL_ROWS))) == [
        *INITIAL_ROWS[:2],
        (NOV, "in", 9),
    ]


def test_superseded_revisions_can_be_archived_without_changing_the_table(
    spark, store, tmp_path
):
    store.replace(TABLE, make_facts_df(spark, [(NOV, "in", 8)]), NOV, "in")
    store.clear(TABLE, NOV)
    store.replace(TABLE, make_facts_df(spark, [(NOV, "in", 9)]), NOV, "in")
    assert store.superseded() == [f"{tmp_path}/my books/facts/revision=2"]
    ignore_superseded = shutil.ignore_patterns("revision=2")
    pruned_dir = shutil.copytree(
        tmp_path / "my books", tmp_path / "rest", ignore=ignore_superseded
    )
    assert values(TableStore(spark, pruned_dir).read(TABLE)) == [
        *INITIAL_ROWS[:2],
        (NOV, "in", 9),
    ]


def test_random_writes_match_in_memory_model(spark, tmp_path):
    rng = random.Random(1)
    store, expected = TableStore(spark, tmp_path), []
    partition_keys = [
        (period, side) for period in (OCT, NOV, DEC) for side in ("in", "out")
    ]
    for step in range(25):
        prefixes = {
            key[: rng.choice([1, 2, 2])]
            for key in rng.sample(partition_keys, rng.choice([1, 2]))
        }
        prefixes = {()} if step % 10 == 3 else prefixes
        affected_keys = [
            key
            for key in partition_keys
            if any(key[: len(prefix)] == prefix for prefix in prefixes)
        ]
        rows = [(*key, step) for key in affected_keys if rng.random() < 0.7]
        if len(prefixes) > 1:
            store.replace_many(TABLE, make_facts_df(spark, rows), prefixes)
        elif rows:
            store.replace(TABLE, make_facts_df(spark, rows), *prefixes.pop())
        else:
            store.clear(TABLE, *prefixes.pop())
        expected = sorted(
            [row for row in expected if row[:2] not in affected_keys] + rows
        )
        assert values(store.read(TABLE)) == expected


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(make_facts_df(spark, INITIAL_ROWS))
    assert values(df) == INITIAL_ROWS
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(CostingError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
