"""Error ranges of the iteration sweep, and the jobs for newcomers and misspelt words."""

import numpy as np
from pyspark.sql import functions as F

from reviewlens.operators import resampling
from reviewlens.plans import recommend_jobs


def test_ranges_are_near_those_of_plain_resampling_and_repeat(spark):
    rng = np.random.default_rng(1)
    squared = rng.gamma(1, 1, (600, 1)) * np.array([1, 1.01, 1.5]) + rng.gamma(1, 0.1, (600, 3))
    table = spark.createDataFrame([(i, 7, row.tolist()) for i, row in enumerate(squared)], "user long, item int, squared array<double>")
    found = resampling.resampled_errors(table.repartition(3), 3)
    assert (found == resampling.resampled_errors(table.repartition(5, "user"), 3)).all()
    drawn = squared[rng.integers(0, 600, (20_000, 600))].mean(axis=1) ** 0.5
    for got, want in zip(resampling.error_ranges(found, 0), resampling.error_ranges(drawn, 0)):
        for bound, at in ((0, 0), (1, 0), (2, 2), (3, 2)):
            assert abs(got[bound] - want[bound]) <= 0.15 * (want[at + 1] - want[at])
        assert got[4] == want[4]
    assert [r[4] for r in resampling.error_ranges(found, 0)][::2] == [True, False]


def test_sweep_with_ranges(spark, sf_tiny):
    rows = recommend_jobs.iteration_error_ranges(spark, sf_tiny, iterations=(2, 3, 9)).collect()
    assert [r.max_iter for r in rows] == [2, 3, 9]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].noise
    assert chosen[0].diff == chosen[0].diff_low == chosen[0].diff_high == 0
    assert all(r.low <= r.rmse <= r.high and r.rmse >= chosen[0].rmse for r in rows)


def test_newcomers_of_the_rating_lines(spark, sf_tiny):
    found = recommend_jobs.recommend_for_newcomers(spark, sf_tiny).persist()
    known = recommend_jobs.current_ratings(spark, sf_tiny).select("user")
    assert found.count() and found.join(known, "user", "left_semi").count() == 0
    assert found.where("status = 'ok'").groupBy("user").agg(F.count_distinct("item").alias("n")).where("n <> 10").count() == 0
