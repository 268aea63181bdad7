"""Tests comparing whitening with a double-precision decomposition of the full matrix."""

import numpy as np
import pyarrow as pa
import pytest

from stayscope.llm.eigenvectors import eigendecomposition, refine_eigenvectors
from stayscope.llm.queries import whitened_embeddings
from stayscope.llm.whitening import (
    Moments,
    fit_whitening,
    load_moments,
    load_whitening,
    compute_moments,
    save_moments,
    save_whitening,
)
from tests.compare import index_by, read
from tests.llm.made_up import table, with_clashing_columns

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)
SPECTRA = {
    "separate": np.linspace(1, 2, 40),
    "graded": np.logspace(-10, 0, 40),
    "closer than single precision": np.r_[
        1 + np.arange(10) * 1e-9, 2 + np.arange(10) * 1e-8, 5
    ],
    "clusters within clusters": np.r_[
        1 + np.arange(3) * 1e-12, 1 + 1e-7, 1 + 2e-7, 0.5, 3
    ],
    "repeated": np.repeat([0.0, 1, 7], 9),
    "all equal": np.ones(12),
    "beyond the range of single precision": np.linspace(1, 9, 9) * 1e200,
    "one": np.array([3.0]),
    "large": np.random.default_rng(0).exponential(size=300),
}


def make_matrix_with_spectrum(
    values: np.ndarray, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    axes = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(values), len(values)))
    ).Q
    matrix = axes * values @ axes.T
    return (matrix + matrix.T) / 2, axes


def whiten_with_numpy(
    vectors: np.ndarray, train_data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all PCA-whitened components of ``vectors`` and their explained variance ratios."""
    values, axes = np.linalg.eigh(np.cov(train_data.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(axes))])
    return (vectors - train_data.mean(axis=0)) @ axes / np.sqrt(
        values
    ), values / values.sum()


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("seed", range(3))
def test_eigenvectors_reach_double_precision(name, seed):
    expected = np.sort(SPECTRA[name])[::-1]
    matrix, _ = make_matrix_with_spectrum(expected, seed)
    values, vectors = eigendecomposition(matrix)
    assert np.abs(values - expected).max() < 1e-14 * expected[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * expected[0]


def test_refinement_converges_quadratically_but_clusters_need_subspace_solve():
    def max_error(vectors, axes):
        return np.abs(np.abs(vectors.T @ axes) - np.eye(len(axes))).max()

    def solve_float32(matrix):
        return np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)

    matrix, axes = make_matrix_with_spectrum(np.arange(1.0, 9))
    refined, clusters, _ = refine_eigenvectors(matrix, solve_float32(matrix))
    assert (
        max_error(solve_float32(matrix), axes) > 1e-8
        and max_error(refined, axes) < 1e-12
    )
    assert not clusters

    matrix, axes = make_matrix_with_spectrum(np.array([1, 1 + 1e-9, 1 + 2e-9, 3]))
    refined, clusters, _ = refine_eigenvectors(matrix, solve_float32(matrix))
    assert [sorted(cluster) for cluster in clusters] == [[0, 1, 2]]
    assert max_error(refined, axes) > 1e-2
    assert max_error(eigendecomposition(matrix)[1][:, ::-1], axes) < 1e-5


def test_handles_large_offset_invalid_rows_and_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    valid = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 1e8
    valid = np.vstack([valid, *[valid[0]] * 100])
    invalid = [
        None,
        [],
        [1.0] * 7,
        *([1.0] * 5 + [entry] for entry in (None, np.nan, -np.inf)),
    ]
    df = table(
        spark, enumerate([*valid.tolist(), *invalid]), EMBEDDING_SCHEMA
    ).repartition(5)
    df = with_clashing_columns(df).withColumnRenamed("score", "whitened")

    model = fit_whitening(df, components=4)
    save_whitening(spark, model, f"{tmp_path}/model")
    whitened = load_whitening(spark, f"{tmp_path}/model").transform(df)
    result = [row for _, row in sorted(index_by(whitened, "vec_id").items())]
    expected, variance_ratios = whiten_with_numpy(valid - 1e8, valid - 1e8)
    assert np.allclose(
        [row.whitened for row in result[:300]], expected[:, :4], rtol=0, atol=1e-7
    )
    assert [(row.whitened, row.vector) for row in result[300:]] == [
        (None, "mine")
    ] * len(invalid)
    assert np.allclose(model.explained, variance_ratios[:4], rtol=1e-12, atol=0)
    assert compute_moments(whitened, "whitened").identity_error() < 1e-12


def test_saved_moments_update_incrementally_per_batch(spark, tmp_path):
    rng = np.random.default_rng(3)
    path = f"{tmp_path}/moments"
    batches = [rng.normal(size, 1 + size % 7, (size, 4)) + 1e8 for size in (50, 1, 200)]
    save_moments(spark, compute_moments(table(spark, [], EMBEDDING_SCHEMA)), path)
    for vectors in batches:
        batch_moments = compute_moments(
            table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
        )
        save_moments(spark, load_moments(spark, path) + batch_moments, path)

    total = load_moments(spark, path)
    all_vectors = np.vstack(batches) - 1e8
    assert total.count == 251 and np.allclose(
        total.mean - 1e8, all_vectors.mean(axis=0), rtol=1e-9
    )
    assert np.allclose(total.covariance, np.cov(all_vectors.T, bias=True), rtol=1e-9)
    with pytest.raises(ValueError, match="do not mix"):
        total + Moments(1, np.zeros(1), np.zeros((1, 1)))


def test_zca_whitening_and_inverse_transform(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(100, 5)) @ rng.normal(size=(5, 5)) + 3
    df = table(
        spark, enumerate([*vectors.tolist(), None, [np.nan] * 5]), EMBEDDING_SCHEMA
    )
    full = fit_whitening(df)
    reduced = fit_whitening(df, components=2)

    def collect_matrix(result, column):
        *valid, null, non_finite = (
            row[column] for row in result.orderBy("vec_id").collect()
        )
        assert null is non_finite is None
        return np.array(valid)

    u, s, vt = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False)
    assert np.allclose(
        collect_matrix(full.transform(df, keep_axes=True), "whitened"), 10 * u @ vt
    )
    assert np.allclose(
        collect_matrix(full.restore(full.transform(df)), "restored"), vectors
    )
    low_rank = u[:, :2] * s[:2] @ vt[:2] + vectors.mean(axis=0)
    assert np.allclose(
        collect_matrix(reduced.restore(reduced.transform(df)), "restored"), low_rank
    )


def test_drops_zero_variance_components(spark):
    df = table(
        spark, [(None, [x, 2.0 * x, 5.0]) for x in (1.0, 2.0, 3.0)], EMBEDDING_SCHEMA
    )
    whitened = fit_whitening(df, components=3).transform(df).collect()
    assert np.allclose(
        [row.whitened for row in whitened], [[-(1.5**0.5)], [0], [1.5**0.5]]
    )


@pytest.mark.parametrize(
    "vectors, expected",
    [([], []), ([None, []], [None, None]), ([[0.1, 0.7]] * 3, [[]] * 3)],
    ids=["empty table", "nothing usable", "all equal"],
)
def test_handles_tables_without_variance(spark, tmp_path, vectors, expected):
    df = table(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    save_whitening(spark, fit_whitening(df), f"{tmp_path}/model")
    whitened = load_whitening(spark, f"{tmp_path}/model").transform(df)
    assert [row.whitened for row in whitened.collect()] == expected


def test_whitened_embeddings_match_numpy(spark, small_dir):
    embeddings = read(small_dir, "embeddings")
    vectors = np.stack(embeddings.embedding).astype(np.float64)
    result = index_by(whitened_embeddings(spark, small_dir), "vec_id")
    actual = [result[vec_id].whitened for vec_id in embeddings.vec_id]
    assert np.allclose(
        actual, whiten_with_numpy(vectors, vectors)[0], rtol=0, atol=1e-9
    )
