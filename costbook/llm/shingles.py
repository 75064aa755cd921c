"""Word shingle sets, MinHash sketches and exact Jaccard similarity.

Words are ASCII-lowercased. A text with fewer words than the shingle width yields a single shingle
containing all its words. Each shingle is represented by a 64-bit hash.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from costbook.llm.batches import (
    to_list_array,
    to_struct_array,
    make_arrow_udf,
    distinct,
    counts_to_offsets,
    positions_within_runs,
)
from costbook.llm.words import TokenizedTexts, chain, mix64

PARITY_WORDS = 16
SIGNATURE_TYPE = np.dtype("<u2")

_HASH_BATCH_SIZE = 1024


def _compute_shingle_sets(width: int, texts: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    shingles = hashes = words.hashes()
    positions = positions_within_runs(words.counts)
    for lag in range(1, width):
        shingles = np.where(
            positions >= lag, chain(shingles, np.roll(hashes, lag)), shingles
        )
    offsets = counts_to_offsets(words.counts)
    starts = offsets[:-1] + np.clip(words.counts, 1, width) - 1
    return [distinct(shingles[start:end]) for start, end in zip(starts, offsets[1:])]


def _compute_sketches(width: int, hashes: int, texts: pa.Array) -> pa.Array:
    seeds = mix64(np.arange(1, hashes + 1, dtype=np.uint64))
    masks = (seeds >> 32).astype(np.uint32)
    multipliers = seeds.astype(np.uint32) | 1
    sets = _compute_shingle_sets(width, texts)
    signatures = np.full((len(sets), hashes), 2**32 - 1, np.uint32)
    parities = np.zeros((len(sets), 64 * PARITY_WORDS), np.uint8)
    for shingles, signature, parity in zip(sets, signatures, parities):
        truncated = shingles.astype(np.uint32)
        for start in range(0, len(truncated), _HASH_BATCH_SIZE):
            permuted = (
                truncated[start : start + _HASH_BATCH_SIZE, None] ^ masks
            ) * multipliers
            np.minimum(signature, permuted.min(axis=0), out=signature)
        parity[:] = np.bincount(truncated % len(parity), minlength=len(parity)) & 1
    return to_struct_array(
        n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        ),
        signature=pa.array(
            [row.tobytes() for row in signatures.astype(SIGNATURE_TYPE)]
        ),
        parity=to_list_array(
            np.packbits(parities).view(np.int64), np.full(len(sets), PARITY_WORDS)
        ),
    )


def minhash_sketch(text: Column, width: int, hashes: int) -> Column:
    """Return a struct column that summarizes each text's shingle set.

    - `n_shingles`: the size of the set
    - `digest`: a hash of the set, identical for identical sets
    - `signature`: the low two bytes of each of `hashes` MinHash values
    - `parity`: a bitmap in which each shingle flips one bit. The Hamming distance between two
      bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    schema = "struct<n_shingles: bigint, digest: binary, signature: binary, parity: array<bigint>>"
    return make_arrow_udf(partial(_compute_sketches, width, hashes), schema)(text)


def _lists(width: int, texts: pa.Array) -> pa.Array:
    sets = _compute_shingle_sets(width, texts)
    return to_list_array(
        np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
    )


def shingle_set(text: Column, width: int) -> Column:
    """Return an array column of each text's distinct shingle hashes."""
    return make_arrow_udf(partial(_lists, width), "array<bigint>")(text)


def _estimate_jaccard_batch(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    left, right = (
        np.frombuffer(b"".join(side.to_pylist()), SIGNATURE_TYPE).reshape(len(side), -1)
        for side in (ours, theirs)
    )
    return pa.array((left == right).mean(axis=1))


def estimate_jaccard(signature: Column, other: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two MinHash signatures."""
    return make_arrow_udf(_estimate_jaccard_batch, "double")(signature, other)


def _is_similar_batch(
    width: int, percent: int, ours: pa.Array, theirs: pa.Array
) -> pa.Array:
    texts = pa.concat_arrays([ours, theirs]).dictionary_encode()
    sets = _compute_shingle_sets(width, texts.dictionary)
    results = []
    for left_idx, right_idx in texts.indices.to_numpy().reshape(2, -1).T:
        combined = np.append(sets[left_idx], sets[right_idx])
        n_union = len(distinct(combined))
        results.append(
            n_union > 0 and 100 * (len(combined) - n_union) >= percent * n_union
        )
    return pa.array(results)


def is_similar(text: Column, other: Column, width: int, percent: int) -> Column:
    """Check whether two texts' full shingle sets have Jaccard similarity of at least `percent`."""
    return make_arrow_udf(partial(_is_similar_batch, width, percent), "boolean")(
        text, other
    )
