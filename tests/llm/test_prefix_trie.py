"""Test the sharded trie against brute-force prefix enumeration. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costbook.llm.prefix_trie import PrefixTrie, build_conversation_paths
from costbook.llm.trie_shards import SplitterTrie
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turn_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def generate_messy_turns(count):
    """Generate low-cardinality turns with nulls, ties and duplicates.

    About a third of the conversations are identical.
    """
    rng = random.Random(count)
    rows = [(None, 0, "user", "lost")]
    for conv_id in rng.sample(range(-20, 2 * count), count):
        if conv_id % 3 == 0:
            rows += [(conv_id, 0, "a", "b"), (conv_id, 1, "a", "漢字")]
            continue
        for turn in range(rng.randint(1, 10)):
            turn_number = rng.choice([turn] * 8 + [None, 1])
            message = rng.choice(
                [("a", "b"), ("ab", None), (None, "ab"), ("", "ab"), ("a", "漢字")]
            )
            rows.append((conv_id, turn_number, *message))
    return rng.sample(rows, len(rows))


def group_ordered_turns(rows):
    conversations = defaultdict(list)
    filled = [
        (c, n is not None, n or 0, role or "", text or "") for c, n, role, text in rows
    ]
    for conv_id, *_, role, text in sorted(row for row in filled if row[0] is not None):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_trie_nodes(conversations):
    conv_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids[tuple(turns[:depth])].append(conv_id)
    parents = {node[:-1] for node in conv_ids if node}

    def compute_node_stats(node):
        subtree = [other for other in conv_ids if other[: len(node)] == node]
        terminal_ids = [
            conv_id
            for conv_id in conv_ids[node]
            if len(conversations[conv_id]) == len(node)
        ]
        return (
            conv_ids[node][0],
            len(node),
            conv_ids[node[:-1]][0] if node else None,
            len(conv_ids[node]),
            sum(len(other) == len(node) + 1 for other in subtree),
            sum(other not in parents for other in subtree),
            sum(
                (len(conv_ids[prefix]) - 1) * len(prefix[-1][1].encode())
                for prefix in subtree
                if prefix
            ),
            hashlib.sha256(",".join(map(str, terminal_ids)).encode()).hexdigest(),
        )

    return sorted(map(compute_node_stats, conv_ids))


@pytest.mark.parametrize(
    "limits", [(10**6, 10**6), (60, 10**6), (60, 9), (60, 0)], ids=str
)
def test_trie_matches_reference_for_any_sharding(spark, limits):
    rows = generate_messy_turns(300)
    trie = PrefixTrie.build(
        build_conversation_paths(spark.createDataFrame(make_turn_table(rows))), *limits
    )
    conversations = group_ordered_turns(rows)
    assert sorted(trie.nodes().collect()) == reference_trie_nodes(conversations)
    assert sorted(trie.endings().collect()) == [
        (
            conv_id,
            min(c for c, t in conversations.items() if t[: len(turns)] == turns),
            len(turns),
        )
        for conv_id, turns in sorted(conversations.items())
    ]


def test_identical_conversations_are_distributed_across_shards():
    splitter_trie = SplitterTrie([([b"x"], 20, [1]), ([b"x"], 10, [1])])
    keys = [
        ([], 99),
        ([b"x"], 10),
        ([b"x"], 11),
        ([b"x"], 20),
        ([b"x"], 21),
        ([b"x", b"a"], 0),
    ]
    assert list(map(splitter_trie.shard_of, keys)) == [0, 0, 1, 1, 2, 2]


def test_long_texts_and_conversations_are_not_truncated(spark):
    long_text = "x" * 2_000_000
    rows = [(c, turn, "user", "again") for c in (1, 2) for turn in range(3000)]
    rows += [(1, 3000, "bot", long_text), (2, 3000, "bot", f"{long_text}!")]
    paths_df = build_conversation_paths(spark.createDataFrame(make_turn_table(rows)))
    nodes = sorted(PrefixTrie.build(paths_df).nodes().collect())
    assert len(nodes) == 3003 and nodes[0][:7] == (1, 0, None, 2, 1, 2, 15_000)
    assert nodes[-1][:7] == (2, 3001, 1, 1, 0, 1, 0)


def test_accepts_custom_sizes_and_ignores_extra_columns(spark):
    turns_df = spark.createDataFrame(
        make_turn_table([(c, 0, "user", "two words") for c in (1, 2, 3)])
    )
    extra_columns = [*CONFLICTING_COLUMN_NAMES, "tied", "steps"]
    turns_df = turns_df.withColumns(dict.fromkeys(extra_columns, F.lit("theirs")))
    trie = PrefixTrie.build(
        build_conversation_paths(turns_df, F.size(F.split("text", " ")))
    )
    assert [row.saved_tokens for row in trie.nodes().collect()] == [4, 4]


@pytest.mark.parametrize("count", [0, 40])
def test_handles_empty_conversations_and_empty_input(spark, count):
    turns_df = spark.createDataFrame(
        make_turn_table([(c, 0, "user", "hi") for c in range(count)])
    )
    empty_arrays = {name: F.slice(name, 1, 0) for name in ("steps", "sizes")}
    nodes_df = PrefixTrie.build(
        build_conversation_paths(turns_df).withColumns(empty_arrays)
    ).nodes()
    assert nodes_df.collect() == reference_trie_nodes(dict.fromkeys(range(count), []))
