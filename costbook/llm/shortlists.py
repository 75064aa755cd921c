"""Candidate selection for maximum inner product search over int8-quantized vectors.

Each code stores its quantization error, so the Cauchy-Schwarz inequality gives a lower and an upper
bound on any inner product. A candidate whose upper bound is below the lower bounds of `k` others
cannot be in the top `k`. All other candidates are retained, so quantization does not reduce recall.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costbook.llm.batches import to_list_array, counts_to_offsets, positions_within_runs
from costbook.llm.vectors import as_matrix, normalize_rows

SHORTLIST_SCHEMA = (
    "query_id bigint, vec_ids array<bigint>, lows array<float>, highs array<float>"
)

_QUANTIZATION_STEPS = 127
_QUERY_BATCH_SIZE = 128

# Margin for rounding error in double-precision sums, measured in quantization steps.
_TOLERANCE = 1e-6


def _quantized_dtype(dimensions: int) -> np.dtype:
    return np.dtype(
        [("largest", "<f8"), ("error", "<f2"), ("steps", "i1", (dimensions,))]
    )


def _round_outward(values: np.ndarray, dtype: type, direction: float) -> np.ndarray:
    """Downcast bounds to `dtype`, rounding outward so that they remain valid."""
    with np.errstate(over="ignore"):
        return np.nextafter(values.astype(dtype), dtype(direction))


def _pack_sort_keys(query_idx: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Pack (query index, float32 bound) pairs into order-preserving integers for faster sorting."""
    bits = bounds.view(np.int32)
    return (query_idx << 32) + np.where(bits < 0, -(bits & 0x7FFFFFFF), bits)


def encode(dimensions: int, embeddings: pa.Array) -> pa.Array:
    """Encode each non-zero vector as bytes: max magnitude, quantization error and int8 values."""
    vectors = as_matrix(dimensions, embeddings)
    codes = np.zeros(len(vectors), _quantized_dtype(dimensions))
    codes["largest"] = np.abs(vectors).max(axis=1)
    scaled = vectors / codes["largest"][:, None] * _QUANTIZATION_STEPS
    codes["steps"] = scaled.round()
    codes["error"] = _round_outward(
        np.linalg.norm(scaled - codes["steps"], axis=1), np.float16, np.inf
    )
    buffers = [None, pa.py_buffer(codes.tobytes())]
    return pa.Array.from_buffers(pa.binary(codes.itemsize), len(codes), buffers).cast(
        pa.binary()
    )


class QuantizedVectors:
    """A batch of quantized vectors, deserialized from the output of `encode`."""

    def __init__(self, dimensions: int, packed: pa.Array | pa.ChunkedArray) -> None:
        codes = np.frombuffer(
            b"".join(packed.to_pylist()), _quantized_dtype(dimensions)
        )
        self._shares = codes["steps"].T / _QUANTIZATION_STEPS
        self._errors = (
            codes["error"].astype(np.float64) + _TOLERANCE
        ) / _QUANTIZATION_STEPS
        self._largest = codes["largest"].copy()

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper inner product bounds for each (unit-norm query, vector) pair."""
        estimates = queries @ self._shares
        lows = estimates - self._errors
        highs = estimates + self._errors
        return lows * self._largest, highs * self._largest


@dataclass(frozen=True)
class CandidateSelector:
    """Selects the candidates that could be in each query's top `k`.

    A shortlist holds at most `length` candidates. A full shortlist may have been truncated because
    its scores are too close to distinguish after quantization; the caller must then fall back to
    searching the original vectors.
    """

    k: int
    length: int
    dimensions: int

    def of_block(self, queries: pa.Table, vectors: pa.Table) -> dict:
        """Build shortlists by scoring each query's `embedding` against each vector's `code`."""
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = vectors["vec_id"].to_numpy()
        query_matrix = normalize_rows(as_matrix(self.dimensions, queries["embedding"]))
        quantized = QuantizedVectors(self.dimensions, vectors["code"])
        candidates = [(query_ids[:0], vec_ids[:0], np.zeros(0), np.zeros(0))]
        for start in range(
            0, len(query_matrix) if len(vec_ids) else 0, _QUERY_BATCH_SIZE
        ):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            lows, highs = quantized.bounds(query_matrix[batch])
            is_self = query_ids[batch, None] == vec_ids
            kth_idx = max(len(vec_ids) - self.k, 0)
            lows[is_self] = -np.inf
            thresholds = np.partition(lows, kth_idx, axis=1)[:, kth_idx]
            selected = np.flatnonzero((highs >= thresholds[:, None]) & ~is_self)
            rows, cols = np.divmod(selected, len(vec_ids))
            candidates.append(
                (start + rows, vec_ids[cols], lows.take(selected), highs.take(selected))
            )
        query_idx, candidate_ids, lows, highs = map(np.concatenate, zip(*candidates))
        bounds = _round_outward(lows, np.float32, -np.inf), _round_outward(
            highs, np.float32, np.inf
        )
        return self._lists(query_ids, query_idx, candidate_ids, *bounds)

    def merge(self, query_ids: pa.Array, *list_columns: pa.Array) -> dict:
        """Merge partial shortlists into one per query, deduplicating and pruning candidates."""
        unique_query_ids, query_idx = np.unique(
            query_ids.to_numpy(), return_inverse=True
        )
        query_idx = np.repeat(
            query_idx, pc.list_value_length(list_columns[0]).to_numpy()
        )
        pairs = (
            query_idx << 32
            | list_columns[0].flatten().dictionary_encode().indices.to_numpy()
        )
        order = pairs.argsort()
        order = order[np.diff(pairs[order], prepend=-1) != 0]
        columns = [
            query_idx[order],
            *(column.flatten().to_numpy()[order] for column in list_columns),
        ]
        query_idx, _, lows, highs = columns

        counts = np.bincount(query_idx)
        counts = counts[counts > 0]
        kth_idx = counts_to_offsets(counts)[1:] - np.minimum(counts, self.k)
        thresholds = np.sort(_pack_sort_keys(query_idx, lows))[kth_idx]
        keep_mask = _pack_sort_keys(query_idx, highs) >= np.repeat(thresholds, counts)
        return self._lists(unique_query_ids, *(column[keep_mask] for column in columns))

    def _lists(
        self, query_ids: np.ndarray, query_idx: np.ndarray, *columns: np.ndarray
    ) -> dict:
        """Group candidate ids and bounds into one row per query. Inputs must be sorted by query."""
        counts = np.bincount(query_idx, minlength=len(query_ids))
        if counts.max(initial=0) > self.length:
            top_idx = _pack_sort_keys(query_idx, -columns[-1]).argsort()[
                positions_within_runs(counts) < self.length
            ]
            columns, counts = [column[top_idx] for column in columns], np.minimum(
                counts, self.length
            )
        vec_ids, lows, highs = (to_list_array(column, counts) for column in columns)
        return {"query_id": query_ids, "vec_ids": vec_ids, "lows": lows, "highs": highs}
