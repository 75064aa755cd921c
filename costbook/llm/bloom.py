"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is quantised to level 1 + floor(log2 c), and its key is inserted once for each level up
to that one. A lookup probes successive levels until the first miss. Most counts are small, so most
keys need only a few bits. Levels can be overestimated but never underestimated.

The upper 32 bits of a key select its shard and the lower 32 identify it within the shard, so only
four bytes per key are shuffled. Key collisions within a shard are far rarer than false positives.

The filter grows with the number of keys, but the broadcast size must stay bounded. Each shard
therefore also has a head filter, holding as many of its most frequent keys as fit its share of a
fixed byte budget. Head filters are broadcast and resolve all hot keys locally. Unresolved probes
are shuffled to their shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costbook.llm.batches import (
    flat_map,
    counts_to_offsets,
    iter_sorted_groups,
    iter_text_slices,
)
from costbook.llm.frames import materialize_bulk
from costbook.llm.words import chain

BITS_PER_ENTRY = 12
NUM_HASHES = 5

# Sentinel level for keys that the head filters cannot resolve.
UNRESOLVED_LEVEL = 255

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_MERGE_BYTES = 32 * 2**20
_KEYS_PER_CHUNK = 2**15
_MAX_PARTITIONS = 2**16

# Message kinds: a shard's bit array, a block's keys or levels for one shard, or a block's state.
_BITS, _PROBES, _STATE = range(3)
_MESSAGE_SCHEMA = "shard bigint, kind bigint, block bigint, data binary"


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the level of each count: 0 for 0, 1 for 1, 2 for 2-3, 3 for 4-7, and so on."""
    return np.frexp(counts)[1]


def expected_count(levels: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each level's minimum and maximum count."""
    min_counts = np.exp2(levels - 1.0)
    return np.sqrt(min_counts * (2 * min_counts - 1))


def _get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(shards) >> 32).view(np.int64)


def _pack_values(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack values into a binary array, with `counts[i]` values in element i."""
    offsets = pa.py_buffer(
        (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    )
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(values)]
    )


def _unpack_values(column: pa.Array, dtype: type) -> np.ndarray:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(column)], column), b"")
    return np.frombuffer(joined[0].as_buffer(), dtype)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(data: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(data.as_buffer(), options=options).read_next_batch()


def _hash_entries(keys: np.ndarray, level: int) -> np.ndarray:
    return chain(keys & _LOW_32_BITS_MASK, np.uint64(level))


def _get_bit_positions(
    hashes: np.ndarray, hash_index: int, num_bits: np.ndarray | np.uint64
) -> np.ndarray:
    """Return each entry's bit position in [0, num_bits) for hash function `hash_index`."""
    combined_hashes = (
        hashes + (hashes >> 32) * np.uint64(hash_index)
    ) & _LOW_32_BITS_MASK
    return (combined_hashes * num_bits >> 32).view(np.int64)


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    """Split values into chunks that fit in the CPU cache."""
    return np.array_split(values, 1 + len(values) // _KEYS_PER_CHUNK)


def _shard_bytes(num_entries: int) -> int:
    return 1 + int(num_entries) * BITS_PER_ENTRY // 8


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a filter sized for the given keys and counts, and return its packed bit array."""
    levels = quantise(counts)
    bits = np.zeros(8 * _shard_bytes(levels.sum()), bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for chunk in _split_into_chunks(keys):
            hashes = _hash_entries(chunk, level)
            for hash_index in range(NUM_HASHES):
                bits[_get_bit_positions(hashes, hash_index, np.uint64(len(bits)))] = (
                    True
                )
    return np.packbits(bits, bitorder="little").tobytes()


def _build_head(
    keys: np.ndarray, counts: np.ndarray, max_bytes: int
) -> tuple[int, bytes]:
    """Return the lowest cutoff level (at least 2) whose keys fit in `max_bytes`, and their filter.

    The cutoff is stored as level 2, so it takes two false positives to misclassify a key as frequent.
    """
    histogram = np.bincount(quantise(counts))
    for min_level in range(2, len(histogram)):
        if (
            _shard_bytes(
                histogram[min_level:] @ np.arange(2, len(histogram) - min_level + 2)
            )
            <= max_bytes
        ):
            is_frequent = counts >= 2 ** (min_level - 1)
            return min_level, build_shard(
                keys[is_frequent], counts[is_frequent] / 2 ** (min_level - 2)
            )
    return UNRESOLVED_LEVEL, bytes(1)


def probe(data: np.ndarray, shard_offsets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level in the shards concatenated in `data`, given their byte offsets."""
    return np.concatenate(
        [_probe_chunk(data, shard_offsets, chunk) for chunk in _split_into_chunks(keys)]
    )


def _probe_chunk(
    data: np.ndarray, shard_offsets: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    shard_ids = _get_shard_ids(keys, len(shard_offsets) - 1)
    starts = shard_offsets[shard_ids]
    num_bits = (8 * (shard_offsets[shard_ids + 1] - starts)).view(np.uint64)
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, 65):
        hashes = _hash_entries(keys, level)
        is_present = np.ones(len(keys), np.uint8)
        for hash_index in range(NUM_HASHES):
            positions = _get_bit_positions(hashes, hash_index, num_bits)
            is_present &= data.take(starts + (positions >> 3)) >> (
                positions.astype(np.uint8) & 7
            )
        hits = is_present.nonzero()[0]
        if not len(hits):
            break
        active_indices = active_indices[hits]
        keys = keys[hits]
        starts = starts[hits]
        num_bits = num_bits[hits]
        levels[active_indices] = level
    return levels


def _count_keys_by_shard(
    keys_of: Callable[..., np.ndarray], shards: int, *columns: pa.Array
) -> dict:
    keys, counts = np.unique(keys_of(*columns), return_counts=True)
    shard_ids, shard_sizes = np.unique(_get_shard_ids(keys, shards), return_counts=True)
    packed = (
        _pack_values(values.astype(np.uint32), shard_sizes) for values in (keys, counts)
    )
    return dict(zip(("shard", "keys", "counts"), (shard_ids, *packed)))


def _summed(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Sum a shard's partial counts by key, merging incrementally to keep memory bounded."""

    def merge_counts(
        keys: list[np.ndarray], counts: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        return unique_keys, np.bincount(inverse, np.concatenate(counts))

    keys, counts = [], []
    for batch in batches:
        if sum(chunk.nbytes for chunk in keys[1:]) > _MERGE_BYTES:
            keys, counts = ([chunk] for chunk in merge_counts(keys, counts))
        keys.append(_unpack_values(batch["keys"], np.uint32))
        counts.append(_unpack_values(batch["counts"], np.uint32))
    return merge_counts(keys, counts)


def _partition_by_shard(df: DataFrame, shards: int, *sort_columns: str) -> DataFrame:
    num_partitions = min(shards, _MAX_PARTITIONS)
    partitioned = df.repartitionById(
        num_partitions, F.expr(f"int(shard % {num_partitions})")
    )
    return partitioned.sortWithinPartitions("shard", *sort_columns)


def _build_messages(
    shards: np.ndarray, kind: int, block_id: int, data: pa.Array
) -> pa.RecordBatch:
    constant_columns = {
        "kind": np.full(len(data), kind),
        "block": np.full(len(data), block_id),
    }
    return pa.record_batch(
        {"shard": shards.astype(np.int64), **constant_columns, "data": data}
    )


def _build_probe_requests(
    block_id: int, keys: np.ndarray, state: pa.RecordBatch, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield messages with a block's keys grouped by shard, then its state and key-to-shard mapping."""
    shard_ids = _get_shard_ids(keys, shards).astype(np.min_scalar_type(shards))
    order = shard_ids.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(shard_ids[order], prepend=-1))
    packed_keys = _pack_values(
        keys.astype(np.uint32)[order], np.diff(starts, append=len(keys))
    )
    yield _build_messages(shard_ids[order[starts]], _PROBES, block_id, packed_keys)
    state_payload = pa.array(
        [
            _serialize_batch(state),
            _serialize_batch(pa.record_batch({"route": shard_ids})),
        ]
    )
    yield _build_messages(
        block_id % shards + np.arange(2), _STATE, block_id, state_payload
    )


def _process_probe_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace probe keys with their levels. Each shard's bit array must precede its probes."""
    for _, messages in iter_sorted_groups(batches, "shard"):
        for kind, group in iter_sorted_groups(messages, "kind"):
            for batch in group:
                if kind == _BITS:
                    bits = _unpack_values(batch["data"], np.uint8)
                elif kind == _PROBES:
                    keys = _unpack_values(batch["data"], np.uint32).astype(np.uint64)
                    levels = probe(bits, counts_to_offsets([len(bits)]), keys)
                    keys_per_message = pc.binary_length(batch["data"]).to_numpy() // 4
                    yield batch.drop_columns("data").append_column(
                        "data", _pack_values(levels, keys_per_message)
                    )
                else:
                    yield batch


def _merge_probe_responses(
    messages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Restore a block's state and key levels from its messages, sorted by kind and shard."""
    state, routes = map(_deserialize_batch, messages["data"][-2:])
    levels = np.empty(len(routes), np.uint8)
    shard_order = routes["route"].to_numpy().argsort(kind="stable")
    levels[shard_order] = _unpack_values(messages["data"][:-2], np.uint8)
    return state, levels


@dataclass(frozen=True, eq=False)
class HeadFilters:
    """The concatenated head filters of all shards, with their byte offsets and minimum levels."""

    data: np.ndarray
    bounds: np.ndarray
    floors: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level or UNRESOLVED_LEVEL. A head with floor 1 covers its whole shard."""
        head_levels = probe(self.data, self.bounds, keys)
        min_levels = self.floors[_get_shard_ids(keys, len(self.floors))]
        return np.where(
            min_levels == 1,
            head_levels,
            np.where(head_levels >= 2, head_levels + min_levels - 2, UNRESOLVED_LEVEL),
        )


@dataclass(frozen=True, eq=False)
class LogFrequencyFilter:
    """A sharded filter, stored as one row of `shard`, `bits`, `head` and `floor` per shard."""

    table: DataFrame
    shards: int

    @classmethod
    def count(
        cls,
        df: DataFrame,
        keys_of: Callable[..., np.ndarray],
        shards: int,
        head_bytes: int,
    ) -> LogFrequencyFilter:
        """Build a filter from the counts of all 64-bit keys that `keys_of` yields, even rare ones.

        Counts are pre-aggregated per slice of rows, so hot keys do not cause skew. The head filters
        use at most `head_bytes` in total, subject to a minimum of one byte each.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id, shard_batches in iter_sorted_groups(batches, "shard"):
                keys, counts = _summed(shard_batches)
                bits = build_shard(keys, counts)
                max_bytes = head_bytes // shards
                fits_in_head = len(bits) <= max_bytes
                min_level, head = (
                    (1, bits) if fits_in_head else _build_head(keys, counts, max_bytes)
                )
                row = {
                    "shard": shard_id,
                    "bits": bits,
                    "head": head,
                    "floor": min_level,
                }
                yield pa.RecordBatch.from_pylist([row])

        schema = "shard bigint, keys binary, counts binary"
        partial_counts = flat_map(
            df, partial(_count_keys_by_shard, keys_of, shards), schema
        )
        shard_placeholders = df.sparkSession.range(shards).select(
            "id", F.lit(b""), F.lit(b"")
        )
        shard_filters = _partition_by_shard(
            partial_counts.union(shard_placeholders), shards
        ).mapInArrow(
            build_shards, "shard bigint, bits binary, head binary, floor bigint"
        )
        return cls(materialize_bulk(shard_filters), shards)

    def heads(self) -> HeadFilters:
        """Collect the head filters to the driver for broadcasting."""
        table = self.table.select("shard", "head", "floor").toArrow().sort_by("shard")
        heads = table["head"].combine_chunks()
        min_levels = table["floor"].to_numpy().astype(np.uint8)
        return HeadFilters(
            _unpack_values(heads, np.uint8),
            counts_to_offsets(pc.binary_length(heads)),
            min_levels,
        )

    def consult(
        self,
        df: DataFrame,
        probe_heads: Callable[
            [HeadFilters, pa.RecordBatch], tuple[np.ndarray, pa.RecordBatch]
        ],
        finalize: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
        schema: StructType,
    ) -> DataFrame:
        """Compute a result from the key levels of each block of rows. `df` needs a `text` column.

        `probe_heads` queries the head filters and returns the unresolved keys and any intermediate
        state. `finalize` receives that state and the levels of those keys. No text is shuffled.
        """
        broadcast_heads = df.sparkSession.sparkContext.broadcast(self.heads())
        shards = self.shards

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_block_id = TaskContext.get().partitionId() << 32
            for block_id, block in enumerate(iter_text_slices(batches), first_block_id):
                yield from _build_probe_requests(
                    block_id, *probe_heads(broadcast_heads.value, block), shards
                )

        def finalize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, block_batches in iter_sorted_groups(batches, "block"):
                yield finalize(
                    *_merge_probe_responses(pa.concat_batches(list(block_batches)))
                )

        shard_bits = self.table.selectExpr("shard", f"{_BITS}L", "0L", "bits")
        requests = _partition_by_shard(
            df.mapInArrow(emit_requests, _MESSAGE_SCHEMA).union(shard_bits),
            shards,
            "kind",
        )
        responses = requests.mapInArrow(
            _process_probe_requests, _MESSAGE_SCHEMA
        ).repartition("block")
        sorted_responses = responses.sortWithinPartitions("block", "kind", "shard")
        return materialize_bulk(sorted_responses.mapInArrow(finalize_blocks, schema))
