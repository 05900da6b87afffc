"""Test whitening against NumPy's eigensolver and on matrices with known eigenvalues."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from homeworth.llm.eigen import pivoted_cholesky, principal_axes
from homeworth.llm.whitening import WhiteningModel
from homeworth.sources.tables import create_small_table

INVALID_VECTORS = [None, [1.0, None, 0.0], [math.nan, 0.0, 0.0], [0.0, -math.inf, 0.0]]


def embeddings(spark, vectors, element_type="float"):
    df = create_small_table(
        spark, enumerate(vectors), f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)
    return df.withColumns(
        {
            name: lit(name)
            for name in ("vector", "whitened", "deviation", "axis", "n", "a.b")
        }
    )


def assert_equals_numpy(actual_pdf, vectors, num_components):
    """Assert that the whitening output matches NumPy. ``vectors`` maps ids to the valid input vectors."""
    quantized = np.floor(
        256 * np.array(list(vectors.values()), np.float32).astype(float)
    ).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    eigenvalues = eigenvalues[::-1]
    eigenvectors = eigenvectors[:, ::-1]
    expected = (
        (quantized - distinct.mean(axis=0))
        @ eigenvectors[:, :num_components]
        / np.sqrt(eigenvalues[:num_components])
    )
    pivoted_pdf = actual_pdf.pivot(index="vec_id", columns="component").loc[
        list(vectors)
    ]
    assert len(actual_pdf) == num_components * len(vectors) and list(
        pivoted_pdf.whitened
    ) == list(range(1, num_components + 1))
    signs = np.sign((pivoted_pdf.whitened.to_numpy() * expected).sum(axis=0))
    np.testing.assert_allclose(pivoted_pdf.whitened, expected * signs, atol=1e-9)
    np.testing.assert_allclose(
        pivoted_pdf.explained,
        np.tile(eigenvalues[:num_components] / eigenvalues.sum(), (len(quantized), 1)),
        rtol=1e-10,
    )
    deviations = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert dict(zip(actual_pdf.vec_id, actual_pdf.deviation)) == dict(
        zip(vectors, deviations)
    )
    assert (
        set(actual_pdf.n) == {len(distinct)}
        and actual_pdf.identity_error.nunique() == 1
        and actual_pdf.identity_error[0] < 1e-12
    )


@pytest.mark.parametrize(("rows", "dimensions"), [(200, 33), (5, 12), (40, 1), (0, 3)])
def test_cholesky_and_eigendecomposition_reconstruct_scatter_matrix(rows, dimensions):
    points = np.random.default_rng(rows).normal(size=(rows, dimensions))
    scatter = points.T @ points
    rank = min(rows, dimensions)
    (factor, pivots), (eigenvalues, eigenvectors) = pivoted_cholesky(
        scatter
    ), principal_axes(scatter)
    assert (
        factor.shape == eigenvectors.shape == (dimensions, rank)
        and not np.triu(factor[pivots], 1).any()
    )
    assert (np.diff(factor[pivots].diagonal()) <= 0).all()
    np.testing.assert_allclose(factor @ factor.T, scatter, atol=1e-10)
    np.testing.assert_allclose(
        eigenvectors * eigenvalues @ eigenvectors.T, scatter, atol=1e-10
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(rank), atol=1e-13)
    np.testing.assert_allclose(eigenvalues, np.linalg.eigvalsh(scatter)[::-1][:rank])


def test_repeated_eigenvalues_give_orthogonal_eigenvectors():
    eigenvalues, eigenvectors = principal_axes(np.eye(6) + 1)
    assert eigenvalues == pytest.approx([7, 1, 1, 1, 1, 1])
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(6), atol=1e-14)


def test_whitening_is_numerically_stable_with_mixed_scales_and_large_mean(spark):
    rng = np.random.default_rng(0)
    scales = 10.0 ** np.array([-8, 6, 0, -4, 3])
    points = (rng.normal(size=(300, 5)) @ (np.eye(5) + 0.3) + 1e5) * scales
    embeddings_df = embeddings(spark, [*points.tolist(), *INVALID_VECTORS], "double")
    model = WhiteningModel.fit(embeddings_df)
    result_pdf = model.transform(embeddings_df).orderBy("vec_id").toPandas()
    assert (
        list(result_pdf) == embeddings_df.columns
        and result_pdf.whitened[300:].isna().all()
    )
    np.testing.assert_allclose(
        np.cov(np.stack(result_pdf.whitened[:300]).T, bias=True), np.eye(5), atol=1e-9
    )
    assert (
        model.identity_error(embeddings_df)
        < 1e-9
        < 1
        < model.identity_error(embeddings(spark, [[0.0] * 7]))
    )
    with pytest.raises(ValueError, match="more than 4 dimensions"):
        WhiteningModel.fit(embeddings_df, max_dimensions=4)
