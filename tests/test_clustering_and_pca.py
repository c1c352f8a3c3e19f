import numpy as np
import pytest
from fitloom.models.pca import fit_pca, fit_sparse_pca, top_eigenpairs
from fitloom.plans import flowers, flowers_sql
from fitloom.sources.tables import read_table
from tests.brute_force import principal_axes
from tests.support import (
    data_dir,
    to_pandas,
    rows,
    create_sparse_features_df,
    sql_to_pandas,
)


@pytest.fixture(scope="module")
def measurements():
    lines = sql_to_pandas(
        f"SELECT * FROM ({flowers_sql.TYPED_LINES}) WHERE features NOT NULL ORDER BY line_id",
        data_dir(),
    )
    return np.stack(lines.features)


def test_singular_spectrum(spark, measurements):
    singular_values = principal_axes(measurements, 3)[0]
    top = singular_values[:3]
    expected = np.column_stack(
        [[1, 2, 3], top, top.cumsum() / top.sum(), top**2 / (singular_values**2).sum()]
    )
    assert np.array(
        rows(flowers.flower_singular_spectrum(spark, data_dir()))
    ) == pytest.approx(expected)


def test_rank_deficient_input_has_zero_singular_values(spark):
    df = spark.createDataFrame(
        [(0.1 * t, 0.3 * t, 0.7) for t in range(5)], "a DOUBLE, b DOUBLE, c DOUBLE"
    )
    assert rows(fit_pca(df, df.columns, 3).spectrum(spark), "singular_value")[:2] == [
        (0.0,),
        (0.0,),
    ]
    assert rows(fit_pca(df.limit(1), df.columns, 1).spectrum(spark).drop("axis")) == [
        (1, 0.0, None, None)
    ]


def test_sparse_pca_matches_dense_svd(spark):
    rng = np.random.default_rng(1)
    points = rng.gamma(2, size=(120, 30)) * (rng.random((120, 30)) < 0.15)
    points[0], points[1] = 0, 1
    df = create_sparse_features_df(spark, points)
    actual = to_pandas(fit_sparse_pca(df, 30, 5).transform(df)).sort_values("key")
    assert np.stack(actual.components) == pytest.approx(
        (points - points.mean(axis=0)) @ principal_axes(points, 5)[1].T
    )


@pytest.mark.parametrize("n_rows", [8, 2_000])
def test_top_eigenpairs_returns_orthonormal_eigenvectors(n_rows):
    points = np.random.default_rng(2).normal(size=(n_rows, 600)) / np.arange(1, 601)
    eigvals, eigvecs = top_eigenpairs(points.T @ points, 10)
    assert eigvals == pytest.approx(
        np.linalg.eigvalsh(points.T @ points)[::-1][:10], abs=1e-9
    )
    assert eigvecs @ eigvecs.T == pytest.approx(np.eye(10), abs=1e-9)
    assert eigvecs @ points.T @ points == pytest.approx(
        eigvals[:, None] * eigvecs, abs=1e-7 * eigvals[0]
    )
