import numpy as np
import pytest

from tickline.llm.whitening import principal_components, usable_vectors, whiten

NAN, INF = float("nan"), float("inf")


def table(spark, vectors):
    """Vectors with an id, and a column whose name the operator uses inside."""
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, `my.vector` array<float>, vector string").repartition(3)


def brute(vectors, most):
    steps = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(steps), steps.sum(axis=0)
    centred = (n * steps - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    return centred @ axes / np.sqrt(values), ((n * steps - sums) ** 2).sum(axis=1), values / (centred**2).sum() * n


@pytest.mark.parametrize("scales", [np.ones(30), 0.6 ** np.arange(30), np.r_[1000, np.ones(29)], np.r_[5, 5, np.linspace(1, 1.2, 28)]])
def test_equals_a_dense_decomposition(spark, scales):
    vectors = (np.random.default_rng(4).normal(size=(400, 30)) * scales * 20).tolist()
    rows = usable_vectors(table(spark, vectors), "my.vector")
    got = whiten(rows, principal_components(rows, most=6)).toPandas().sort_values(["vec_id", "component"])
    want, deviation, share = brute(vectors, 6)
    parts = got.whitened.to_numpy().reshape(-1, 6)
    assert np.abs(parts * np.sign((parts * want).sum(axis=0)) - want).max() < 1e-6
    assert list(got.deviation[::6]) == list(deviation) and set(got.n) == {400}
    assert np.allclose(got.explained[:6], share, rtol=1e-9) and got.identity_error.max() < 1e-9


def test_unusable_vectors_go(spark):
    rng = np.random.default_rng(5)
    good = rng.normal(size=(20, 4)).tolist()
    odd = [None, [], [1.0, None, 2.0, 3.0], [NAN, 0.0, 0.0, 0.0], [INF, 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = usable_vectors(table(spark, good + odd), "my.vector")
    got = whiten(rows, principal_components(rows)).toPandas()
    assert sorted(set(got.vec_id)) == list(range(20)) and set(got.component) == {1, 2, 3, 4}


def test_directions_without_variance_are_left_out(spark):
    flat = [[float(i % 7), 3.0, float(i % 7)] for i in range(50)]
    rows = usable_vectors(table(spark, flat), "my.vector")
    got = whiten(rows, principal_components(rows)).toPandas()
    assert set(got.component) == {1} and abs(got.explained[0] - 1) < 1e-9
    same = usable_vectors(table(spark, [[1.0, 2.0]] * 3), "my.vector")
    assert whiten(same, principal_components(same)).count() == 0
    assert principal_components(usable_vectors(table(spark, [[0.0]]).limit(0), "my.vector")) is None


def test_huge_entries_and_deviations(spark):
    """Distances that do not fit into 64 bits are null."""
    rows = usable_vectors(table(spark, [[1e30, 0.0], [-1e30, 1.0], [3.0, 2.0], [2.0, 5.0]]), "my.vector")
    got = whiten(rows, principal_components(rows)).toPandas()
    assert list(got.deviation[got.component == 1].isna()) == [v < 2 for v in got.vec_id[got.component == 1]] and np.isfinite(got.whitened).all()
