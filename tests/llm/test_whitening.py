import numpy as np
import pytest

from hearthcast.llm.whitening import fit_whitening, leading_eigenpairs, usable_vectors, whiten


def matrix(spectrum, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(spectrum), len(spectrum))))[0]
    return (turn * spectrum) @ turn.T


@pytest.mark.parametrize(
    "spectrum",
    [
        np.linspace(150, 50, 64),
        np.r_[150.0, np.linspace(76, 53, 63)],
        np.logspace(3, -6, 200),
        np.r_[np.full(20, 5.0), np.linspace(3, 0.1, 180)],
        np.r_[np.ones(10), np.zeros(190)],
        np.ones(70),
        np.zeros(70),
        np.array([3.0, 1.0]),
    ],
)
def test_leading_eigenpairs_match_a_dense_solver(spectrum):
    dense = matrix(spectrum)
    values, vectors = leading_eigenpairs(lambda block: dense @ block, len(spectrum), 32)
    scale = max(spectrum.max(), 1e-300)
    assert np.abs(values - np.sort(spectrum)[::-1][:32]).max() <= 1e-12 * scale
    assert np.abs(dense @ vectors - vectors * values).max() <= 1e-11 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_directions_that_start_outside_of_the_block_are_found():
    # Without fresh directions, a block that is an exact invariant subspace would never leave it.
    dense = np.diag(np.r_[np.ones(60), np.full(10, 2.0)])
    values, _ = leading_eigenpairs(lambda block: dense @ block, 70, 12, extra=4)
    assert np.allclose(values, np.r_[np.full(10, 2.0), 1.0, 1.0])


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, v array<double>, whitened string")


def test_whitened_vectors_match_a_dense_computation(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.standard_normal((700, 60)) @ matrix(np.linspace(30, 1, 60), 1)) + 1_000_000
    # Made-up bad rows between the good ones.
    bad = [None, [], [1.0], [None] * 60, [float("nan")] * 60, [float("inf")] * 60]
    rows = table(spark, x.tolist() + bad + [x[0].tolist()])
    model = fit_whitening(rows, "v", components=8)
    x = np.vstack((x, x[:1]))
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    assert model.n == 701 and np.allclose(model.eigenvalues, values, rtol=1e-11)
    assert (model.n * model.pivot + model.offset == x.sum(axis=0)).all()
    assert model.trace == pytest.approx(centred.var(axis=0).sum()) and model.identity_error < 1e-10
    got = whiten(rows, model, "vec_id", "v").orderBy("vec_id").collect()
    assert len(got) == 701
    got = np.array([r.whitened for r in got])
    want = centred @ vectors / np.sqrt(values)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8


def test_few_equal_and_no_vectors(spark):
    assert fit_whitening(table(spark, [None, []]), "v") is None
    equal = table(spark, [[1.0, 2.0]] * 5)
    model = fit_whitening(equal, "v")
    assert model.n == 5 and len(model.eigenvalues) == 0
    assert [r.whitened for r in whiten(equal, model, "vec_id", "v").collect()] == [[]] * 5
    two = fit_whitening(table(spark, [[1.0, 2.0], [3.0, 2.0]]), "v")
    assert two.eigenvalues.tolist() == pytest.approx([1.0])


def test_usable_vectors_take_whole_numbers(spark):
    rows = spark.createDataFrame([([1, 2],), ([1, None],), (None,)], "v array<long>")
    assert usable_vectors(rows, "v").count() == 1
