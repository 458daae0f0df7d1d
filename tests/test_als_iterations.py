"""Continued ALS models against a separate fit for each iteration count."""

import random

import numpy as np

from reviewlens.operators import recommend as rc
from reviewlens.operators.als_iterations import solve_factors


def random_ratings(spark):
    rng = random.Random(4)
    pairs = sorted({(f"u{rng.randrange(60)}", f"i{int(25 * rng.random() ** 2)}") for _ in range(700)})
    rows = [(item, user, float(rng.randint(1, 5)), rng.random() < 0.2) for user, item in pairs]
    rows += [rows[0], ("i0", "only once", 3.0, False)]
    return spark.createDataFrame(rows, "item string, user string, rating double, held boolean")


def test_sweep_equals_separate_fits_but_fits_once(spark, monkeypatch):
    ratings = random_ratings(spark)
    ids = rc.index_ids(ratings)
    train, test = ratings.where("not held"), ratings.where("held")
    expected = {}
    for n in (2, 3, 6):
        row = rc.rmse(rc.predict(rc.fit(train, ids, max_iter=n, rank=4, reg=0.1, blocks=3), test)).first()
        expected[n] = (row["rmse"], row["n_scored"])

    made = []
    estimator = rc.als_estimator
    monkeypatch.setattr(rc, "als_estimator", lambda *args: made.append(args) or estimator(*args))
    found = rc.sweep_iterations(train, test, ids, (6, 2, 3), rank=4, reg=0.1, blocks=3)
    assert len(made) == 1
    assert [n for n, _, _ in found] == [6, 2, 3]
    for n, error, scored in found:
        assert scored == expected[n][1] > 50
        assert abs(error - expected[n][0]) < 1e-4


def test_solved_factors_equal_plain_least_squares():
    """More ratings and more owners than one slice holds."""
    rng = np.random.default_rng(2)
    owner = np.sort(np.concatenate([np.arange(9_000), np.full(70_000, 5), rng.integers(0, 9_000, 20_000)]))
    other, rating = rng.integers(0, 50, len(owner)), rng.random(len(owner))
    factors = rng.random((50, 3)).astype(np.float32)
    solved = solve_factors(owner, other, rating, factors, 0.2)
    for i in (0, 4, 5, 6, 8_191, 8_192, 8_999):
        x, r = factors[other[owner == i]].astype(float), rating[owner == i]
        plain = np.linalg.solve(x.T @ x + 0.2 * len(r) * np.eye(3), x.T @ r)
        assert np.allclose(solved[i], plain, atol=1e-5)
