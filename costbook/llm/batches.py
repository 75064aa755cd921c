"""Run NumPy and Arrow code in Spark tasks, using small slices to keep memory usage bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20
BATCH_BYTES = 6 * 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at BATCH_BYTES unless the session already sets a limit.

    Spark's default is ten times larger, and both the JVM and Python hold several copies of the text.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def _value_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 4 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_primitive(column.type):
        return np.full(len(column), 8)
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return contiguous slices of about `target_size` each, without splitting any item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def _release_memory() -> None:
    """Release unused Arrow memory, which reused Python workers would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_column_slices(
    columns: Iterable[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    for row_slice in split_by_size(sum(map(_value_bytes, columns)), slice_bytes):
        yield [column[row_slice] for column in columns]
    _release_memory()


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch with about SLICE_BYTES of data in the `text` column."""
    for batch in batches:
        for row_slice in split_by_size(_value_bytes(batch["text"]), SLICE_BYTES):
            yield batch[row_slice]
        _release_memory()


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a scalar UDF from a function that takes Arrow arrays and returns one value per row."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*chunk) for chunk in _iter_column_slices(columns, slice_bytes)]
        )

    apply.__name__ = getattr(func, "func", func).__name__
    limit_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic, but without this flag Spark re-evaluates it for every reference.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def flat_map(
    df: DataFrame,
    func: Callable[..., dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows, passed to `func` as one array per column, to zero or more rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_column_slices(batch.columns, slice_bytes):
                output_batch = pa.record_batch(func(*chunk))
                if output_batch.num_rows:
                    yield output_batch

    apply.__name__ = getattr(func, "func", func).__name__
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group by a sorted integer column, yielding (key, batches) without buffering whole groups."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys, starts = np.unique(batch[column].to_numpy(), return_index=True)
            for key, start, end in zip(
                keys.tolist(), starts, [*starts[1:], len(batch)]
            ):
                yield key, batch[start:end]

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split flat values into lists with the lengths given by `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on hashes."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
