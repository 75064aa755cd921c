"""Test the pivot-based range join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from costbook.llm import pivots, queries, sql
from costbook.llm.range_join import RangeJoin
from costbook.llm.vectors import normalize_rows
from tests.llm.corpus import add_duplicates_and_conflicting_columns, run_sql

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def _table(vectors, element_type=pa.float64()):
    ids = pa.array(range(-3, len(vectors) - 3), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(element_type))}
    )


def _generate_clustered_vectors(dimensions):
    """Generate random vectors, a tight and a loose cluster, a long chain and duplicates.

    The vectors have varying norms.
    """
    rng = np.random.default_rng(dimensions)
    random_vectors = rng.standard_normal((300, dimensions))
    clusters = [
        random_vectors[n] + stddev * rng.standard_normal((150, dimensions))
        for n, stddev in enumerate((0.03, 0.2))
    ]
    angles = np.arange(0, 3, 0.3)[:, None]
    chain = (
        np.cos(angles) * np.eye(dimensions)[0] + np.sin(angles) * np.eye(dimensions)[1]
    )
    vectors = np.vstack([random_vectors, *clusters, chain])
    vectors *= rng.lognormal(size=(len(vectors), 1))
    return rng.permutation(
        np.vstack([vectors, vectors[::7], *[vectors[305]] * 60])
    ).tolist()


@pytest.mark.parametrize(
    ("dimensions", "join"),
    [
        (3, RangeJoin(cell_rows=20)),
        (5, RangeJoin(cell_rows=100, block_rows=60, visitors_per_task=150)),
    ],
)
def test_groups_match_brute_force_for_any_partitioning(spark, dimensions, join):
    table = _table(_generate_clustered_vectors(dimensions))
    actual = sorted(join.groups(spark.createDataFrame(table).repartition(3)).collect())
    assert actual == run_sql(sql.EMBEDDING_DUPLICATES_SQL, embeddings=table)


def test_query_matches_reference_sql(spark, data_dir):
    table = _table(
        [*INVALID_VECTORS, *INVALID_VECTORS, *_generate_clustered_vectors(64)],
        pa.float32(),
    )
    actual = sorted(
        queries.embedding_duplicates(spark, data_dir(embeddings=table)).collect()
    )
    assert actual == run_sql(sql.EMBEDDING_DUPLICATES_SQL, embeddings=table)
    assert max(row.n_links for row in actual) > 200


def _count_pair_comparisons(vectors, cells, block_rows):
    """Return how many times each compared pair is counted, and each vector's home zone."""
    pivot_set = pivots.Pivots.choose(vectors, len(vectors), cells, radius=0.3)
    home_zones, distances = pivot_set.homes(vectors)
    extents = np.full(2 * len(pivot_set.points), -np.inf)
    np.maximum.at(extents, home_zones, distances)
    block_counts = -(-np.bincount(home_zones, minlength=len(extents)) // block_rows)
    ids = np.arange(len(vectors))
    layout = pivots.TaskLayout(block_counts, np.full(len(block_counts), 2))
    slots, counts = layout.seats(
        ids, home_zones, pivot_set.visits(vectors, home_zones, extents)
    )
    vector_ids = np.repeat(ids, counts)
    pair_counts = Counter()
    for first_slot in range(0, pivots.NUM_ROLES * len(layout), pivots.NUM_ROLES):
        self_join_ids, build_only_ids, probe_ids = (
            vector_ids[slots == first_slot + n] for n in range(pivots.NUM_ROLES)
        )
        pair_counts.update(map(frozenset, combinations(self_join_ids, 2)))
        build_ids = np.append(self_join_ids, build_only_ids)
        if len(build_ids):
            all_pairs_mask = np.ones((len(probe_ids), len(build_ids)), bool)
            counted_mask = pivot_set.counted(
                all_pairs_mask,
                vectors[probe_ids],
                home_zones[probe_ids],
                vectors[build_ids],
                home_zones[build_ids[0]],
            )
            for pair, counts in zip(
                product(probe_ids, build_ids), counted_mask.ravel()
            ):
                pair_counts[frozenset(pair)] += int(counts)
    return pair_counts, home_zones


def test_close_pairs_count_once_unless_in_same_core_and_most_pairs_are_pruned():
    vectors = normalize_rows(np.array(_generate_clustered_vectors(3)))
    pair_counts, home_zones = _count_pair_comparisons(vectors, cells=40, block_rows=25)
    assert max(pair_counts.values()) == 1
    close_pairs = np.argwhere(
        np.triu(np.linalg.norm(vectors[:, None] - vectors, axis=2) <= 0.3, 1)
    )
    for left, right in close_pairs:
        in_same_core = (
            home_zones[left] == home_zones[right] and home_zones[left] % 2 == 0
        )
        assert pair_counts.get(frozenset((left, right))) == (
            None if in_same_core else 1
        )
    assert len(pair_counts) < 0.25 * len(vectors) ** 2 / 2


def test_lattice_with_boundary_ties_matches_reference_sql(spark):
    coordinates = [float(value) for value in range(-4, 5)]
    table = _table([list(point) for point in product(coordinates, repeat=3)])
    actual = sorted(
        RangeJoin(cell_rows=25).groups(spark.createDataFrame(table)).collect()
    )
    assert actual == run_sql(sql.EMBEDDING_DUPLICATES_SQL, embeddings=table)


def test_pair_symmetric_about_boundary_is_counted_in_one_cell():
    pivot_set = pivots.Pivots(np.eye(2), radius=0.3)
    left = np.array([[1.1, 1.0]])
    right = np.array([[1.0, 1.1]])
    pair_mask = np.ones((1, 1), bool)
    assert pivot_set.counted(pair_mask, left, np.array([1]), right, 3).all()
    assert not pivot_set.counted(pair_mask, right, np.array([3]), left, 1).any()


def test_random_vectors_probe_small_fraction_of_cells():
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((1500, 64)))
    pivot_set = pivots.Pivots(vectors[:1000], radius=0.1**0.5)
    probe_vectors = vectors[1000:]
    shell_only_extents = np.tile([-np.inf, 2], len(pivot_set.points))
    probe_mask = pivot_set.visits(
        probe_vectors, pivot_set.homes(probe_vectors)[0], shell_only_extents
    )
    assert probe_mask.sum(axis=1).mean() < 0.12 * len(pivot_set.points)


def test_skips_comparisons_within_near_duplicate_cluster():
    rng = np.random.default_rng(0)
    cluster = 1 + 0.03 * rng.standard_normal((300, 64))
    pair_counts, _ = _count_pair_comparisons(
        normalize_rows(np.vstack([rng.standard_normal((20, 64)), cluster])), 3, 50
    )
    assert all(min(pair) < 20 for pair in pair_counts)


def test_threshold_is_inclusive_and_extreme_magnitudes_do_not_overflow(spark):
    at_threshold = [19.0, 5, 3, 2, 1]
    just_below = [19.0, -5, -3, -2, -1.000000001]
    vectors = [[1.0], at_threshold, just_below, [0, 1e300], [0, 1e-300, 0]]
    actual = sorted(
        RangeJoin().groups(spark.createDataFrame(_table(vectors))).collect()
    )
    assert [row[1:3] for row in actual] == [(1, -3), (1, -3), (0, -1), (1, 0), (1, 0)]


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[1.0, 2.0]]])
def test_handles_duplicates_conflicting_columns_and_empty_input(spark, vectors):
    df = add_duplicates_and_conflicting_columns(
        spark.createDataFrame(_table(vectors)), "vec_id"
    )
    actual = sorted(
        RangeJoin().groups(df.selectExpr("*", "1 AS zone", "2 AS original")).collect()
    )
    assert actual == [(n - 3, 0, n - 3, True) for n in range(len(vectors))]
