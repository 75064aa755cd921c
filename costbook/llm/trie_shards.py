"""Build one shard of a prefix trie in a single pass over its sorted conversations.

The conversations under a node are contiguous in sort order. If they span two shards, they include
the splitter between those shards, so only nodes in the splitter trie can be shared. Each shard
emits partial aggregates for those nodes and final results for all others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import pyarrow as pa

# Sort key used to range-partition conversations into shards: (steps, conversation id).
Key = tuple[list[bytes], int]

# Partial aggregates that are summed across the shards sharing a node.
SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

_NODE_COLUMNS = (
    "place",
    "parent_place",
    "depth",
    "conv_id",
    "parent_conv_id",
    *SUM_COLUMNS,
)
NODE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NODE_COLUMNS) + ", ends array<bigint>"
)

_ROOT = 0


class SplitterTrie:
    """A prefix trie of the splitters, each of which is the last conversation of a shard."""

    def __init__(self, splitters: Iterable[tuple[list[bytes], int, list[int]]]) -> None:
        self.splitters = sorted(splitters)
        self._places: dict[tuple[int, bytes], int] = {}
        for steps, _, _ in self.splitters:
            node_id = _ROOT
            for step in steps:
                node_id = self._places.setdefault(
                    (node_id, step), len(self._places) + 1
                )

    def shard_of(self, key: Key) -> int:
        """Return the shard index for a conversation's sort key."""
        return bisect_left(self.splitters, key)

    def child(self, parent_id: int | None, step: bytes) -> int | None:
        """Return the id of the child reached from `parent_id` via `step`, or None if absent."""
        return self._places.get((parent_id, step))


@dataclass(slots=True)
class _Node:
    step: bytes
    size: int
    depth: int
    place: int | None
    parent_place: int | None
    conv_id: int | None = None
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    childless: bool = True
    ends: list[int] = field(default_factory=list)
    waiting: list[_Node] = field(default_factory=list)

    def claim(self) -> None:
        """Initialize the node's own counts. Only the shard with its first conversation does this."""
        self.n_leaves, self.saved_tokens = 1, -self.size

    def admit(self, min_conv_id: int, n_convs: int) -> None:
        """Add `n_convs` to the conversation count and update the minimum conversation id."""
        self.conv_id = min(self.conv_id, min_conv_id) if self.n_convs else min_conv_id
        self.n_convs += n_convs


class ShardScanner:
    """Scans a shard, keeping a stack of the nodes on the most recent conversation's path.

    The stack is initialized from the last conversation of the previous shard.
    """

    def __init__(self, splitter_trie: SplitterTrie, shard: int) -> None:
        self._skeleton = splitter_trie
        self._path = [_Node(b"", size=0, depth=0, place=_ROOT, parent_place=None)]
        self._done: list[_Node] = []
        if shard == 0:
            self._path[0].claim()
            return
        steps, _, sizes = splitter_trie.splitters[shard - 1]
        for step, size in zip(steps, sizes):
            self._descend(step, size)

    def add(self, steps: Sequence[bytes], conv_id: int, sizes: Sequence[int]) -> None:
        """Insert a conversation. Conversations must be added in sorted order."""
        prefix_len = 0
        max_prefix_len = min(len(steps), len(self._path) - 1)
        while (
            prefix_len < max_prefix_len
            and steps[prefix_len] == self._path[prefix_len + 1].step
        ):
            prefix_len += 1
        self._ascend_to(prefix_len)
        for step, size in zip(steps[prefix_len:], sizes[prefix_len:]):
            parent = self._path[-1]
            parent.n_children += 1
            parent.n_leaves -= parent.childless
            self._descend(step, size).claim()
        self._path[-1].admit(conv_id, 1)
        self._path[-1].ends.append(conv_id)

    def _descend(self, step: bytes, size: int) -> _Node:
        parent = self._path[-1]
        parent.childless = False
        node_id = self._skeleton.child(parent.place, step)
        self._path.append(_Node(step, size, len(self._path), node_id, parent.place))
        return self._path[-1]

    def _ascend_to(self, depth: int) -> None:
        while len(self._path) > depth + 1:
            node = self._path.pop()
            if node.n_convs:
                self._close(node, self._path[-1])

    def _close(self, node: _Node, parent: _Node) -> None:
        """Roll a node's aggregates up into its parent.

        Unless the parent is in the splitter trie, the node is buffered until the parent's minimum
        conversation id is known.
        """
        node.saved_tokens += node.n_convs * node.size
        parent.admit(node.conv_id, node.n_convs)
        parent.n_leaves += node.n_leaves
        parent.saved_tokens += node.saved_tokens
        for child in node.waiting:
            child.parent_conv_id = node.conv_id
        self._done += node.waiting
        node.waiting = []
        (parent.waiting if parent.place is None else self._done).append(node)

    def finish(self) -> None:
        """Close the nodes that are still open."""
        self._ascend_to(0)
        self._done.append(self._path[0])

    def drain(self) -> pa.RecordBatch:
        """Return the nodes completed since the last call as a batch matching `NODE_SCHEMA`."""
        nodes, self._done = self._done, []
        columns = {
            name: pa.array([getattr(node, name) for node in nodes], pa.int64())
            for name in _NODE_COLUMNS
        }
        columns["ends"] = pa.array([node.ends for node in nodes], pa.list_(pa.int64()))
        return pa.record_batch(columns)
