"""Test cross-polytope LSH nearest-neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from costbook.llm import queries
from costbook.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from costbook.llm.neighbours import NeighbourSearch, measure_recall
from costbook.llm.shortlists import QuantizedVectors, CandidateSelector, encode
from costbook.llm.vectors import normalize_rows
from tests.llm.corpus import add_duplicates_and_conflicting_columns


def _table(vectors):
    ids = pa.array(range(len(vectors)), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float32()))}
    )


def test_fast_transform_matches_hadamard_matrix():
    hadamard_2x2 = np.array([[1, 1], [1, -1]]) / 2**0.5
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(hadamard_2x2, np.kron(hadamard_2x2, hadamard_2x2))
    )


def test_multi_probe_starts_at_primary_bucket_and_covers_all_buckets():
    tables = CrossPolytopeTables(dimensions=8, tables=3, bits=6)
    vectors = np.random.default_rng(0).normal(size=(20, 8))
    probed_buckets = tables.buckets(vectors, probes=64)
    assert (probed_buckets[:, :, :1] == tables.buckets(1e30 * vectors)).all()
    assert (probed_buckets[:, :, :5] == tables.buckets(vectors, probes=5)).all()
    assert all(
        sorted(buckets.ravel()) == [*range(3 * 64)] for buckets in probed_buckets
    )


@pytest.mark.parametrize("size", [1e-200, 1, 1e200])
def test_quantized_vectors_give_tight_inner_product_bounds(size):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16)) * rng.lognormal(0, 2, (300, 16))
    query_vectors = normalize_rows(np.vstack([rng.normal(size=(50, 16)), vectors]))
    lower, upper = QuantizedVectors(
        16, encode(16, pa.array(list(size * vectors)))
    ).bounds(query_vectors)
    exact_scores = query_vectors @ (size * vectors).T
    assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
    assert ((upper - lower) / size < 0.03 * np.linalg.norm(vectors, axis=1)).all()


def test_merged_candidate_lists_are_small_and_contain_true_top_k():
    vectors = np.random.default_rng(4).normal(size=(900, 32)).astype(np.float32)
    table, selector = _table(vectors), CandidateSelector(k=10, length=80, dimensions=32)
    table = table.append_column("code", encode(32, table["embedding"]))
    blocks = (table[:3], table[:500], table[300:], table[:0])
    candidates = pa.concat_tables(
        pa.table(selector.of_block(table[:200], block)) for block in blocks
    )
    merged = selector.merge(*(column.combine_chunks() for column in candidates.columns))
    exact_scores = vectors[:200].astype(float) @ vectors.T.astype(float)
    np.fill_diagonal(exact_scores, -np.inf)
    for true_ids, candidate_ids in zip(
        np.argsort(-exact_scores)[:, :10], merged["vec_ids"].to_pylist(), strict=True
    ):
        assert (
            set(true_ids) <= set(candidate_ids)
            and len(candidate_ids) == len(set(candidate_ids)) < 20
        )


def test_quantized_search_matches_full_precision_with_dense_cluster(spark):
    vectors = np.random.default_rng(5).normal(size=(900, 16))
    vectors[::3] = vectors[0] + vectors[::3] / 10_000
    embeddings_df = spark.createDataFrame(_table(vectors.astype(np.float32)))
    full_precision_df, quantized_df = (
        NeighbourSearch(k=5, tables=4, shortlist_factor=factor).nearest(
            embeddings_df, embeddings_df.filter("vec_id < 60")
        )
        for factor in (1, 8)
    )
    assert sorted(quantized_df.collect()) == sorted(full_precision_df.collect())


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_query_has_high_recall_and_exact_scores(spark, data_dir, spread_of_lengths):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8000, 24)) * rng.lognormal(
        0, spread_of_lengths, (8000, 1)
    )
    vectors = vectors.astype(np.float32)
    input_dir = data_dir(embeddings=_table(vectors))
    result_df = queries.nearest_embeddings(spark, input_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = np.array(sorted(result_df.collect())).reshape(400, 20, 4)
    ids = actual[:, :, 2].astype(int)

    exact_scores = vectors[::20].astype(float) @ vectors.T.astype(float)
    exact_scores[np.arange(400), np.arange(0, 8000, 20)] = -np.inf
    assert actual[:, :, 3] == pytest.approx(
        np.take_along_axis(exact_scores, ids, axis=1), rel=1e-12
    )
    assert (np.diff(actual[:, :, 3]) <= 0).all() and (
        actual[:, :, 1] == np.arange(1, 21)
    ).all()
    recall = np.mean(
        [
            np.isin(true_ids, retrieved_ids)
            for true_ids, retrieved_ids in zip(np.argsort(-exact_scores)[:, :20], ids)
        ]
    )
    assert recall >= 0.93
    embeddings_df = queries.read_table(spark, input_dir, "embeddings")
    assert measure_recall(
        result_df, embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    ) == pytest.approx(recall)


def test_breaks_ties_by_id_and_splits_oversized_buckets(spark):
    rng = np.random.default_rng(2)
    vectors = 1 + rng.normal(size=(300, 5)) / 100
    vectors[::3] = 2.1
    embeddings_df = spark.createDataFrame(_table(vectors.astype(np.float32)))
    actual = sorted(
        NeighbourSearch(k=4, tables=2, block_rows=16)
        .nearest(embeddings_df, embeddings_df.filter("vec_id < 50"))
        .collect()
    )
    expected = [
        [vec_id for vec_id in range(0, 15, 3) if vec_id != query_id][:4]
        for query_id in range(50)
    ]
    assert [row.vec_id for row in actual] == sum(expected, [])


def test_handles_invalid_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    embeddings_df = add_duplicates_and_conflicting_columns(
        spark.createDataFrame(_table([[1, 0], [-2, 0], [3], *invalid_vectors])),
        "vec_id",
    )
    result_df = NeighbourSearch().nearest(
        embeddings_df, embeddings_df.filter("vec_id != 2")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 3),
        (0, 2, 1, -2),
        (1, 1, 0, -2),
        (1, 2, 2, -6),
    ]


@pytest.mark.parametrize("vectors", [[], [[1.0]]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, vectors):
    embeddings_df = spark.createDataFrame(_table(vectors))
    assert not NeighbourSearch().nearest(embeddings_df, embeddings_df).collect()
