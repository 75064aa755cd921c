"""Helpers for embedding tables (`vec_id`, `embedding`) and their conversion to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.llm.frames import deduplicate_by_id

IS_FINITE = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
IS_FINITE_NONZERO = f"{IS_FINITE} AND exists(embedding, x -> x != 0)"


def deduplicate_by_vec_id(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding`, with one row per non-null id."""
    return deduplicate_by_id(
        df.select(F.col("vec_id").cast("long"), "embedding"), "vec_id"
    )


def get_count_and_dimensions(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimensionality (at least 1)."""
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, dimensions or 1


def as_matrix(
    dimensions: int, vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors as the rows of a matrix (float64 by default), zero-padding shorter vectors."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions), dtype)
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Losslessly scale each row by a power of two to avoid overflow or underflow when squaring."""
    exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each non-zero row to unit L2 norm."""
    scaled = rescale_rows(matrix)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
