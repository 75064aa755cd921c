"""Build a prefix trie over conversation turns to measure potential prefix cache savings.

Sampled splitters range-partition the sorted conversations into evenly sized shards. The sort key
includes the id, so a common prefix, or any number of identical conversations, is spread across many
shards. The trie of the splitters (the skeleton) is broadcast. Each shard fully computes all other
nodes (see `trie_shards`), and the partial aggregates of the skeleton nodes are then summed.

Each turn is shuffled as a 128-bit digest and a size. Texts are shuffled only to break ties between
turns with the same number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbook.llm.batches import make_arrow_udf, iter_sorted_groups
from costbook.llm.frames import hash_sample, measured
from costbook.llm.trie_shards import (
    NODE_SCHEMA,
    SUM_COLUMNS,
    SplitterTrie,
    ShardScanner,
)
from costbook.llm.words import sanitize_text
from costbook.operators.keyed import lookup_join
from costbook.sources.scratch import materialize

TURNS_PER_SHARD = 2**19
MAX_SHARDS = 2**16
MAX_SKELETON_NODES = 2**19

_SAMPLES_PER_SHARD = 16


def build_conversation_paths(turns: DataFrame, size: Column | None = None) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one row per conversation.

    The result has `conv_id` and the arrays `steps` (digests) and `sizes`, with one element per
    turn. `size` must depend only on the role and text, and defaults to the text's UTF-8 byte length.

    A null role or text is treated as empty, and texts are never truncated. Turns are sorted by
    number, nulls first, then by role and text; a duplicate row counts as an additional turn. Rows
    with a null id are dropped, and other columns are ignored.
    """
    role = sanitize_text("role")
    text = sanitize_text()
    cleaned = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.zeroifnull(F.octet_length(text) if size is None else size)
        .cast("long")
        .alias("size"),
    )
    tie_flags = cleaned.groupBy("conv_id", "turn").agg(F.expr("count(*) > 1 AS tied"))
    flagged = lookup_join(
        cleaned,
        measured(tie_flags.filter("tied")),
        ["conv_id", "turn"],
        nulls_match=True,
    )
    digest_sql = "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))"
    turn_sql = f"struct(turn, IF(tied, struct(role, text), NULL) AS tie, {digest_sql} AS step, size)"
    ordered = flagged.groupBy("conv_id").agg(
        F.expr(f"sort_array(collect_list({turn_sql})) AS turns")
    )
    return ordered.selectExpr("conv_id", "turns.step AS steps", "turns.size AS sizes")


def _skeleton(paths: DataFrame, num_shards: int, max_nodes: int) -> SplitterTrie:
    """Build a trie of evenly spaced sampled splitters, keeping the shortest that fit `max_nodes`."""
    sample = hash_sample(paths, num_shards * _SAMPLES_PER_SHARD - 1, "conv_id")
    rank = F.row_number().over(Window.orderBy("steps", "conv_id"))
    candidates = sample.withColumn("rank", rank).filter(
        F.col("rank") % _SAMPLES_PER_SHARD == 0
    )
    cumulative_nodes = F.sum(F.size("steps")).over(
        Window.orderBy(F.size("steps"), F.xxhash64("conv_id"))
    )
    splitters = candidates.withColumn("nodes", cumulative_nodes).filter(
        F.col("nodes") <= max_nodes
    )
    return SplitterTrie(map(tuple, splitters.select(*paths.columns).collect()))


def _shard_and_scan_paths(paths: DataFrame, skeleton: SplitterTrie) -> DataFrame:
    skeleton_bc = paths.sparkSession.sparkContext.broadcast(skeleton)

    def assign_shards(steps: pa.Array, conv_ids: pa.Array) -> pa.Array:
        keys = zip(steps.to_pylist(), conv_ids.to_pylist())
        return pa.array(map(skeleton_bc.value.shard_of, keys), pa.int32())

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in iter_sorted_groups(batches, "shard"):
            scanner = ShardScanner(skeleton_bc.value, shard)
            for batch in shard_batches:
                for conversation in zip(
                    *batch.drop_columns("shard").to_pydict().values()
                ):
                    scanner.add(*conversation)
                yield scanner.drain()
            scanner.finish()
            yield scanner.drain()

    return (
        paths.withColumn(
            "shard", make_arrow_udf(assign_shards, "int")("steps", "conv_id")
        )
        .repartitionById(len(skeleton.splitters) + 1, "shard")
        # Sorting is fast only with a scalar leading key, so lead with the first step.
        .sortWithinPartitions(F.get("steps", 0), "steps", "conv_id")
        .mapInArrow(scan_shards, NODE_SCHEMA)
    )


def _hash_node_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's ids as one ordered stream, since partial SHA-256 digests cannot be merged."""
    for node_id, node_batches in iter_sorted_groups(batches, "place"):
        id_chunks = (ids for batch in node_batches for ids in batch["ids"].to_pylist())
        digest = hashlib.sha256(next(id_chunks).encode())
        for ids in id_chunks:
            digest.update(f",{ids}".encode())
        yield pa.record_batch({"place": [node_id], "ends_sha256": [digest.hexdigest()]})


@dataclass(frozen=True, eq=False)
class PrefixTrie:
    """A trie with one node per distinct prefix, keyed by smallest member `conv_id` and `depth`."""

    _local: DataFrame
    _partial: DataFrame
    _skeleton: DataFrame

    @classmethod
    def build(
        cls,
        paths: DataFrame,
        turns_per_shard: int = TURNS_PER_SHARD,
        max_skeleton_nodes: int = MAX_SKELETON_NODES,
    ) -> PrefixTrie:
        """Build the trie from the output of `build_conversation_paths`.

        The limits affect only partitioning, never the result. A conversation with no turns belongs
        only to the root. Empty input produces no nodes.
        """
        paths = materialize(paths.select("steps", "conv_id", "sizes"))
        num_turns = paths.agg(F.sum(F.size("steps") + 1)).first()[0] or 0
        parallelism = paths.sparkSession.sparkContext.defaultParallelism
        num_shards = max(num_turns // turns_per_shard + 1, parallelism)
        skeleton = _skeleton(paths, min(num_shards, MAX_SHARDS), max_skeleton_nodes)
        nodes = materialize(_shard_and_scan_paths(paths, skeleton))
        partial = nodes.filter("place IS NOT NULL")
        aggregated = partial.groupBy("place", "parent_place", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        )
        return cls(nodes.filter("place IS NULL"), partial, materialize(aggregated))

    def _skeleton_ids(self, node_id_col: str, conv_id_col: str) -> DataFrame:
        """Return a broadcast lookup from skeleton node id to `conv_id`.

        Broadcasting is safe because the skeleton's size was capped when its splitters were chosen.
        """
        return F.broadcast(
            self._skeleton.select("place", "conv_id").toDF(node_id_col, conv_id_col)
        )

    def nodes(self) -> DataFrame:
        """Return each node's `conv_id`, `depth`, `parent_conv_id` (null at the root) and metrics.

        - `n_convs` and `n_children`: number of member conversations and child nodes
        - `n_leaves`: number of leaves in its subtree, which includes the node itself
        - `saved_tokens`: total size of the turns in its subtree that duplicate another member's
        - `ends_sha256`: hash of the ascending, comma-joined ids of the conversations that end there
        """
        ids = F.array_join(F.col("ends").cast("array<string>"), ",")
        terminal_nodes = self._partial.filter("size(ends) > 0").repartition("place")
        sorted_nodes = terminal_nodes.sortWithinPartitions("place", F.get("ends", 0))
        digests = sorted_nodes.select("place", ids.alias("ids")).mapInArrow(
            _hash_node_members, "place bigint, ends_sha256 string"
        )
        shared = self._skeleton.join(digests, "place", "left").fillna(
            hashlib.sha256().hexdigest()
        )
        local = self._local.withColumn("ends_sha256", F.sha2(ids, 256))
        nodes = local.unionByName(shared, allowMissingColumns=True)
        parents = self._skeleton_ids("parent_place", "above")
        return nodes.join(parents, "parent_place", "left").select(
            "conv_id",
            "depth",
            F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
            *SUM_COLUMNS,
            "ends_sha256",
        )

    def endings(self) -> DataFrame:
        """Return each conversation's terminal node as `conv_id`, `node_conv_id` and `depth`."""
        shared = self._partial.drop("conv_id").join(
            self._skeleton_ids("place", "conv_id"), "place"
        )
        return self._local.unionByName(shared).selectExpr(
            "explode(ends) AS conv_id", "conv_id AS node_conv_id", "depth"
        )
