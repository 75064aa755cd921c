"""PCA whitening: project embeddings onto their leading components and scale to unit variance.

The first pass computes the mean and the second sums outer products of the centred vectors, which
avoids precision loss from a large common offset. Each task emits one partial matrix, and these are
summed row by row on the cluster. Only the sum, whose size depends solely on the dimensions, is
collected to the driver and decomposed (see `eigen`). The projection matrix is broadcast, so
applying it requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from costbook.llm.batches import (
    to_list_array,
    make_arrow_udf,
    limit_arrow_batch_size,
    iter_sorted_groups,
)
from costbook.llm.eigen import leading_eigenpairs
from costbook.llm.vectors import IS_FINITE, as_matrix, get_count_and_dimensions

# A covariance matrix of this width takes 128 MB.
MAX_DIMENSIONS = 4096

_LONG_LIMIT = 2**63
_MATRIX_ROW_SCHEMA = "place bigint, entries array<double>"


def _filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Keep rows whose vector is non-null and all finite. Integer vectors need only a null check."""
    element_type = df.schema["embedding"].dataType.elementType
    if not isinstance(element_type, IntegralType):
        return df.filter(IS_FINITE)
    # With no match, array_contains is null if any element is. Unlike a lambda, it supports codegen.
    return df.filter("NOT array_contains(CAST(embedding AS array<double>), 0.5D)")


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _summed(
    vectors: DataFrame, dimensions: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `batch_fn` to each batch of vectors and sum the resulting matrices."""
    empty_result = batch_fn(np.zeros((0, dimensions)))
    width = empty_result.shape[1]

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            batch_fn(as_matrix(dimensions, batch["embedding"])) for batch in batches
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"place": np.arange(len(total)), "entries": _matrix_to_lists(total)}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row_index, parts in iter_sorted_groups(batches, "place"):
            total = sum(as_matrix(width, part["entries"]).sum(axis=0) for part in parts)
            yield pa.record_batch({"place": [row_index], "entries": [total]})

    limit_arrow_batch_size(vectors.sparkSession)
    partial_sums = vectors.select("embedding").mapInArrow(
        sum_batches, _MATRIX_ROW_SCHEMA
    )
    repartitioned = partial_sums.repartition("place").sortWithinPartitions("place")
    rows = (
        repartitioned.mapInArrow(merge_partial_sums, _MATRIX_ROW_SCHEMA)
        .toArrow()
        .sort_by("place")
    )
    return as_matrix(width, rows["entries"]) if len(rows) else empty_result


def _compute_centred_moments(
    vectors: DataFrame, dimensions: int, centre_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `centre_fn` to the vectors and compute their mean and covariance in one pass."""

    def compute_gram_matrix(batch: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([centre_fn(batch), np.ones(len(batch))])
        return augmented.T @ augmented

    sums = _summed(vectors, dimensions, compute_gram_matrix)
    averages = sums / max(sums[-1, -1], 1)
    mean = averages[-1, :-1]
    return mean, averages[:-1, :-1] - np.outer(mean, mean)


@dataclass(frozen=True, eq=False)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> Moments:
        """Compute the moments of the non-null, all-finite vectors in `embedding`."""
        vectors = _filter_finite_vectors(df.select("embedding"))
        count, dimensions = get_count_and_dimensions(vectors)
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"vectors may have {MAX_DIMENSIONS} dimensions, not {dimensions}"
            )
        if not count:
            return cls(0, np.zeros(dimensions), np.zeros((dimensions, dimensions)))
        (sums,) = _summed(
            vectors, dimensions, lambda batch: batch.sum(axis=0, keepdims=True)
        )
        mean = sums / count
        # The mean of the centred vectors is the rounding error of the first pass.
        correction, covariance = _compute_centred_moments(
            vectors, dimensions, lambda batch: batch - mean
        )
        return cls(count, mean + correction, covariance)


@dataclass(frozen=True, eq=False)
class Whitening:
    """A PCA whitening model: unit-length `components` (rows), ordered by descending `variances`."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, num_components: int) -> Whitening:
        """Fit the leading principal components of the `embedding` column, without sampling.

        Vectors that are null or contain a null or non-finite element are ignored. Zero vectors and
        duplicate rows are included, and shorter vectors are zero-padded. Zero-variance directions
        cannot be scaled and are dropped, so too few vectors or dimensions yield fewer components,
        and empty input yields none. Components with equal variances are still orthogonal.
        """
        moments = Moments.of(df)
        variances, eigenvectors = leading_eigenpairs(moments.covariance, num_components)
        tolerance = (
            8
            * len(moments.mean)
            * np.finfo(np.float64).eps
            * np.abs(variances).max(initial=0)
        )
        return cls(
            moments,
            variances[variances > tolerance],
            eigenvectors[variances > tolerance],
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def _projection(self, df: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
        """Broadcast the projection and return a function that whitens matrix rows on executors."""
        mean = self.moments.mean
        scaled_components = self.components.T / np.sqrt(self.variances)
        projection = df.sparkSession.sparkContext.broadcast(scaled_components)
        return lambda vectors: (vectors - mean) @ projection.value

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `whitened` column with one value per component, dropping rows that `fit` ignores.

        Rows are transformed independently and keep their other columns. Vectors are truncated to
        the fitted number of dimensions.
        """
        dimensions = len(self.moments.mean)
        whiten = self._projection(df)

        def project(embeddings: pa.Array) -> pa.Array:
            return _matrix_to_lists(whiten(as_matrix(dimensions, embeddings)))

        whitened = make_arrow_udf(project, "array<double>")(
            F.slice("embedding", 1, dimensions)
        )
        return _filter_finite_vectors(df).withColumn("whitened", whitened)

    def identity_error(self, df: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        Whitening and multiplication run in the same task, so the input is scanned only once.
        """
        if not len(self.variances):
            return 0.0
        dimensions = len(self.moments.mean)
        vectors = _filter_finite_vectors(df).select(
            F.slice("embedding", 1, dimensions).alias("embedding")
        )
        _, covariance = _compute_centred_moments(
            vectors, dimensions, self._projection(df)
        )
        return float(np.abs(covariance - np.eye(len(self.variances))).max())


def _compute_deviations(count: int, sums: list[int], embeddings: pa.Array) -> pa.Array:
    """Compute the sum of (n * x - S)^2 for each vector, or null on overflow.

    With S = n * m + r, n * x - S equals n * (x - m) - r, which stays small if the result fits.
    """
    quotients, remainders = np.array(
        [divmod(total, count) for total in sums], np.int64
    ).T
    vectors = as_matrix(len(sums), embeddings, np.int64)
    exact = ((count * (vectors - quotients) - remainders) ** 2).sum(axis=1)
    # int64 overflows silently, but the absolute difference of two int64s always fits in a uint64.
    distances = (np.maximum(vectors, quotients) - np.minimum(vectors, quotients)).view(
        np.uint64
    )
    approx = (
        (np.where(vectors < quotients, -1.0, 1.0) * distances * count - remainders) ** 2
    ).sum(axis=1)
    return pa.array(exact, mask=(exact < 0) | (approx > 1.5 * _LONG_LIMIT))


def with_exact_deviation(df: DataFrame, count: int) -> DataFrame:
    """Add a `deviation` column with the sum of (n * x - S)^2 for each integer vector x.

    Here n is `count`, the number of vectors, and S is their sum. The result is exactly n^2 times
    the squared distance from the mean, or null if it overflows a long.
    """
    vectors = _filter_finite_vectors(df)
    elements = vectors.select(F.posexplode("embedding"))
    totals = elements.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(28,0)")))
    sums = [int(total) for _, total in sorted(totals.collect())] or [0]
    deviation_udf = make_arrow_udf(
        partial(_compute_deviations, max(count, 1), sums), "bigint"
    )
    return vectors.withColumn("deviation", deviation_udf("embedding"))


def build_whitening_report(embeddings: DataFrame, num_components: int) -> DataFrame:
    """Whiten integer vectors, such as quantised embeddings, and return a diagnostic report.

    The report has one row per vector and component, with `vec_id`, `component` (1-based), the
    vector count `n`, the vector's exact `deviation`, its `whitened` value, the component's
    `explained` variance ratio, and the overall `identity_error`. See `Whitening.fit` for which rows
    are included.
    """
    vectors = embeddings.select("vec_id", "embedding")
    model = Whitening.fit(vectors, num_components)
    whitened = with_exact_deviation(vectors, model.moments.count).transform(
        model.transform
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(model.identity_error(vectors)).alias("identity_error"),
    )
