"""Test the eigensolver and whitening against NumPy's eigendecomposition."""

import numpy as np
import pyarrow as pa
import pytest

from costbook.llm.eigen import leading_eigenpairs, tridiagonalise
from costbook.llm.whitening import (
    MAX_DIMENSIONS,
    Whitening,
    build_whitening_report,
    with_exact_deviation,
)
from tests.llm.corpus import add_duplicates_and_conflicting_columns, get_physical_plan


def _make_matrix_with_eigenvalues(eigenvalues):
    eigenvectors, _ = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).standard_normal((len(eigenvalues),) * 2)
    )
    return eigenvectors * eigenvalues @ eigenvectors.T


def _make_wilkinson_matrix(size):
    """Build a tridiagonal matrix whose largest eigenvalues form numerically equal pairs."""
    return (
        np.diag(np.abs(np.arange(size) - size // 2))
        + np.eye(size, k=1)
        + np.eye(size, k=-1)
    )


MATRICES = {
    "one by one": np.array([[3.0]]),
    "two by two": np.array([[2.0, 1], [1, 2]]),
    "zero": np.zeros((4, 4)),
    "identity": np.eye(40),
    "rank one": np.ones((50, 50)),
    "diagonal": np.diag([1.0, 5, 5, 0, 2, 5]),
    "spread": _make_matrix_with_eigenvalues(np.linspace(-1, 9, 64)),
    "graded": _make_matrix_with_eigenvalues(10.0 ** -np.arange(40)),
    "repeated": _make_matrix_with_eigenvalues(np.repeat([7.0, 3, 0], 20)),
    "clustered": _make_matrix_with_eigenvalues(1 + 1e-13 * np.arange(64)),
    "paired": _make_wilkinson_matrix(41),
    "equal blocks": np.kron(np.eye(4), _make_wilkinson_matrix(21)),
    "huge": 1e200 * _make_matrix_with_eigenvalues(np.arange(9.0)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-12 * np.abs(expected).max()
    assert np.abs(eigenvalues - expected[:32]).max() <= tolerance
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        <= tolerance
    )
    assert (
        np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() < 1e-12
    )


def test_sturm_sequence_counts_eigenvalues_below_each_shift():
    tridiagonal, _ = tridiagonalise(
        _make_matrix_with_eigenvalues(np.array([-2.0, 1, 1, 4, 9]))
    )
    assert tridiagonal.count_below(np.array([-3.0, 0, 2, 5, 10])).tolist() == [
        0,
        1,
        3,
        4,
        5,
    ]


def _make_embeddings_df(spark, vectors, element_type=pa.float64()):
    ids = pa.array(range(len(vectors)), pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(element_type))}
    )
    return spark.createDataFrame(table)


def test_large_offset_does_not_lose_precision(spark):
    rng = np.random.default_rng(1)
    base_vectors = (
        rng.standard_normal((400, 12)) @ rng.normal(0, 30, (12, 12))
    ).astype(int)
    df = _make_embeddings_df(
        spark, [*(base_vectors + 10**9).tolist(), None, [1, None]], pa.int64()
    )
    report = build_whitening_report(df.repartition(5), 8).toArrow()
    report = report.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: report[name].to_numpy().reshape(400, 8) for name in report.column_names
    }

    covariance = np.cov(base_vectors.T, bias=True)
    eigenvalues, eigenvectors = (
        part[..., :-9:-1] for part in np.linalg.eigh(covariance)
    )
    expected = (
        (base_vectors - base_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] - signs * expected).max() < 1e-8
    assert np.allclose(
        actual["explained"], eigenvalues / covariance.trace(), rtol=1e-12
    )
    assert (
        actual["deviation"].T
        == ((400 * base_vectors - base_vectors.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["n"] == 400).all() and (actual["component"] == np.arange(1, 9)).all()
    assert 0 < actual["identity_error"].max() < 1e-12


def test_whitens_equal_variances_and_drops_zero_variance_components(spark):
    axis_vectors = [[3.0], [-3.0], [0, 3.0], [0, -3.0, 0]]
    df = _make_embeddings_df(
        spark, [*axis_vectors, [], [0.0], None, [float("nan")], [float("-inf")]]
    )
    model = Whitening.fit(add_duplicates_and_conflicting_columns(df, "vec_id"), 32)
    assert model.moments.count == 18 and model.variances == pytest.approx([3, 3])
    assert model.identity_error(df) < 1e-12
    assert model.identity_error(
        _make_embeddings_df(spark, axis_vectors)
    ) == pytest.approx(0.5)

    extra_dim_df = add_duplicates_and_conflicting_columns(
        _make_embeddings_df(spark, [[3.0, 0, 0, 7]]), "vec_id"
    )
    extra_dim_df = extra_dim_df.selectExpr("*", "1 AS whitened")
    whitened_df = model.transform(extra_dim_df)
    assert (
        whitened_df.columns == extra_dim_df.columns
        and "Exchange" not in get_physical_plan(whitened_df)
    )
    assert [
        np.square(row.whitened).sum() for row in whitened_df.collect()
    ] == pytest.approx([3] * 3)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[5, 7]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    assert not build_whitening_report(
        _make_embeddings_df(spark, vectors, pa.int64()), 4
    ).collect()


def test_deviation_is_null_on_int64_overflow(spark):
    report_df = build_whitening_report(
        _make_embeddings_df(spark, [[0], [2**40]], pa.int64()), 4
    )
    assert sorted(report_df.select("whitened", "deviation").collect()) == [
        (-1, None),
        (1, None),
    ]


@pytest.mark.parametrize(
    "firsts",
    [
        [0, 3037000499],
        [0, 3037000500],
        [-(2**63), 2**63 - 1, 0],
        [2**62, 2**62 + 2**20, 2**62 + 1],
    ],
)
def test_deviations_are_exact_up_to_int64_max(spark, firsts):
    df = _make_embeddings_df(spark, [[value, -7] for value in firsts], pa.int64())
    actual_df = with_exact_deviation(df, len(firsts)).select("vec_id", "deviation")
    expected = [(len(firsts) * value - sum(firsts)) ** 2 for value in firsts]
    assert dict(actual_df.collect()) == {
        n: d if d < 2**63 else None for n, d in enumerate(expected)
    }


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        Whitening.fit(_make_embeddings_df(spark, [[1.0] * (MAX_DIMENSIONS + 1)]), 4)
