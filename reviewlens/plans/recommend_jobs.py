"""Recommender jobs: index ids, fit, evaluate, tune, serve and publish.

Ratings are the current reviews' (item, user, rating, timestamp) rows. The id
tables are written once per job and read back, so every later join reads a
stored table rather than recomputing the numbering.

Jobs that fit a model take ``blocks``, the number of blocks of users and of items
that it is trained in. More blocks use more of a cluster; another number gives other
starting factors, and so a slightly different model.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import current as cur
from reviewlens.operators import recommend as rc
from reviewlens.operators import cross_validation, resampling
from reviewlens.operators.newcomers import latest_line_ratings, recommend_newcomers
from reviewlens.operators.sampling import split_by_pair
from reviewlens.sources import ratings_csv, writers
from reviewlens.sources.tables import read_table
from reviewlens.storage import job_folder

log = logging.getLogger(__name__)

SWEEP_ITERATIONS = tuple(range(10, 31))
HOLDOUT_SEED = 1234
HOLDOUT_SHARE = 0.2


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.latest_ratings(_deliveries(spark, data_dir))


def stored_ids(spark: SparkSession, ratings: DataFrame, folder: str) -> DataFrame:
    """Index the ratings' ids, write the id table under ``folder`` and read it back."""
    rc.index_ids(ratings).write.mode("errorifexists").parquet(f"{folder}/ids")
    return spark.read.parquet(f"{folder}/ids")


def _stored_ratings(reviews: DataFrame, folder: str) -> DataFrame:
    """Current ratings with their holdout side, written once and read back."""
    split_by_pair(cur.latest_ratings(reviews), HOLDOUT_SHARE, HOLDOUT_SEED).write.mode(
        "errorifexists"
    ).parquet(f"{folder}/ratings")
    return reviews.sparkSession.read.parquet(f"{folder}/ratings")


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based user and item indices, most frequent first."""
    folder = job_folder(spark, "ids")
    return stored_ids(spark, current_ratings(spark, data_dir), folder)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with side 'train' or 'test' (80/20 by pair, seed 1234)."""
    return split_by_pair(current_ratings(spark, data_dir), HOLDOUT_SHARE, HOLDOUT_SEED).select(
        "user", "item", "rating", "side"
    )


def five_core_filter(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Ratings of the 5-core: users and items with at least five ratings among themselves.

    The core and a one-row report (k, rounds to the fixed point, rows kept)
    are written side by side; the core is returned.
    """
    folder = job_folder(spark, "five_core")
    core, rounds = rc.five_core(current_ratings(spark, data_dir).select("user", "item", "rating"), k)
    core.write.parquet(f"{folder}/core")
    stored = spark.read.parquet(f"{folder}/core")
    kept = stored.count()
    spark.createDataFrame([(k, rounds, kept)], "k int, rounds int, n_ratings bigint").write.parquet(
        f"{folder}/report"
    )
    log.info("%d-core reached its fixed point after %d rounds with %d ratings", k, rounds, kept)
    return stored


def als_fit(spark: SparkSession, data_dir: str, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """Fit ALS on all current ratings; store model and ids; return the factors."""
    return rc.factors(fit_and_store(_deliveries(spark, data_dir), job_folder(spark, "als_fit"), blocks=blocks))


def _holdout(spark: SparkSession, data_dir: str, folder: str):
    ratings = _stored_ratings(_deliveries(spark, data_dir), folder)
    ids = stored_ids(spark, ratings, folder)
    train = ratings.where(F.col("side") == "train")
    test = ratings.where(F.col("side") == "test")
    return ids, train, test


def als_holdout_predictions(spark: SparkSession, data_dir: str, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """Predictions for held-out ratings whose user and item were seen in training."""
    folder = job_folder(spark, "als_holdout")
    ids, train, test = _holdout(spark, data_dir, folder)
    rec = rc.fit(train, ids, blocks=blocks)
    return rc.predict(rec, test)


def als_holdout_rmse(spark: SparkSession, data_dir: str, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """Root mean squared error of the held-out predictions."""
    return rc.rmse(als_holdout_predictions(spark, data_dir, blocks))


def sweep(spark: SparkSession, ids: DataFrame, train: DataFrame, test: DataFrame,
          iterations=SWEEP_ITERATIONS, errors_folder: str | None = None, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """max_iter, rmse, n_scored, chosen: one fit per iteration count on one split.

    The lowest rmse is chosen, fewer iterations on ties.
    """
    rows = rc.sweep_iterations(train, test, ids, iterations, errors_folder=errors_folder, blocks=blocks)
    best = min(
        (r for r in rows if r[1] is not None), key=lambda r: (r[1], r[0]), default=None
    )
    table = [(n, e, c, best is not None and n == best[0]) for n, e, c in rows]
    return spark.createDataFrame(table, "max_iter int, rmse double, n_scored bigint, chosen boolean")


def tune_als_iterations(spark: SparkSession, data_dir: str, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """Hold-out RMSE for 10..30 ALS iterations on one split, as a table."""
    folder = job_folder(spark, "als_sweep")
    ids, train, test = _holdout(spark, data_dir, folder)
    sweep(spark, ids, train, test, blocks=blocks).write.parquet(f"{folder}/sweep")
    return spark.read.parquet(f"{folder}/sweep")


def iteration_error_ranges(
    spark: SparkSession, data_dir: str, iterations=SWEEP_ITERATIONS, resamples: int = resampling.RESAMPLES,
    seed: int = resampling.SEED, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """The curve of ``tune_als_iterations`` with the range in which each error, and its
    distance from the chosen setting's, would lie on other test ratings of this kind.

    ``noise`` marks settings that cannot be told from the chosen one. All settings are
    scored on the same resamples of the test ratings.
    """
    folder = job_folder(spark, "als_error_ranges")
    ids, train, test = _holdout(spark, data_dir, folder)
    curve = sweep(spark, ids, train, test, iterations, f"{folder}/errors", blocks).orderBy("max_iter").collect()
    chosen = next((i for i, row in enumerate(curve) if row["chosen"]), None)
    if chosen is None:
        rows = [(r["max_iter"], *[None] * 7, r["n_scored"], r["chosen"]) for r in curve]
    else:
        errors = spark.read.parquet(f"{folder}/errors").groupBy(
            F.col("user_idx").alias("user"), F.col("item_idx").alias("item")
        ).agg(F.sort_array(F.collect_list(F.struct("max_iter", "squared")))["squared"].alias("squared"))
        ranges = resampling.error_ranges(resampling.resampled_errors(errors, len(curve), resamples, seed), chosen)
        rows = [
            (r["max_iter"], r["rmse"], low, high, r["rmse"] - curve[chosen]["rmse"], diff_low, diff_high, noise,
             r["n_scored"], r["chosen"])
            for r, (low, high, diff_low, diff_high, noise) in zip(curve, ranges)]
    return spark.createDataFrame(
        rows, "max_iter int, rmse double, low double, high double, diff double, diff_low double, diff_high double, "
        "noise boolean, n_scored bigint, chosen boolean")


def cross_validate_recommender(
    spark: SparkSession, data_dir: str, ranks=cross_validation.RANKS, reg_params=cross_validation.REG_PARAMS,
    folds: int = cross_validation.FOLDS, seed: int = cross_validation.SEED, blocks: int = rc.DEFAULT_BLOCKS,
) -> DataFrame:
    """The error of every pair of rank and regularisation over all folds, beside that of
    guessing each product's mean rating.

    The lowest error is chosen; on ties the smaller rank, then the stronger regularisation.
    """
    folder = job_folder(spark, "cross_validation")
    cross_validation.with_folds(current_ratings(spark, data_dir), folds, seed).write.parquet(f"{folder}/ratings")
    ratings = spark.read.parquet(f"{folder}/ratings")
    rc.encode(ratings, stored_ids(spark, ratings, folder)).select("user_idx", "item_idx", "rating", "fold").write.parquet(
        f"{folder}/encoded")
    rows = cross_validation.cross_validate(
        spark.read.parquet(f"{folder}/encoded"), folder, [(rank, reg) for rank in ranks for reg in reg_params], folds,
        blocks=blocks)
    best = min(rows, key=lambda r: (r[2] or 0.0, r[0], -r[1]))
    return spark.createDataFrame(
        [(*row, row is best) for row in rows],
        "rank int, reg_param double, rmse double, baseline_rmse double, n_scored bigint, chosen boolean")


def recommend_for_newcomers(spark: SparkSession, data_dir: str, k: int = 10, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """Ten products for reviewers of the rating lines whom the stored model does not know.

    The model is fitted on the current reviews, stored and loaded; newcomers get
    factors of their own against its item factors, which stay unchanged.
    """
    rec = fit_and_store(_deliveries(spark, data_dir), job_folder(spark, "newcomers"), blocks=blocks)
    lines = ratings_csv.valid_ratings(ratings_csv.parse_rating_lines(read_table(spark, data_dir, "rating_lines")))
    return recommend_newcomers(rec, latest_line_ratings(lines), k)


def fit_and_store(reviews: DataFrame, folder: str, max_iter: int = rc.DEFAULT_MAX_ITER, blocks: int = rc.DEFAULT_BLOCKS) -> rc.Recommender:
    """Fit ALS on the current ratings of ``reviews`` (deliveries), store model and ids under
    ``folder`` and serve from the stored copy (its lineage starts at the stored factors)."""
    spark = reviews.sparkSession
    ratings = _stored_ratings(reviews, folder)
    rec = rc.fit(ratings, stored_ids(spark, ratings, folder), max_iter=max_iter, blocks=blocks)
    rc.save(rec, f"{folder}/model")
    return rc.load(spark, f"{folder}/model")


def similar_products(spark: SparkSession, data_dir: str, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """The ten products most like each product by learned taste, for product pages."""
    found = rc.similar_items(fit_and_store(_deliveries(spark, data_dir), job_folder(spark, "similar_products"), blocks=blocks))
    return found.select(F.col("item").alias("asin"), "rank", F.col("similar_item").alias("similar_asin"), "similarity")


def holdout_recommendations(spark: SparkSession, data_dir: str, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """Ten new products for each reviewer from the training ratings, marked if really rated.

    The lists are written with their precision and recall beside them.
    """
    folder = job_folder(spark, "holdout_recommendations")
    ids, train, test = _holdout(spark, data_dir, folder)
    # Only products of the training side have factors and can be recommended.
    rec = rc.fit(train, ids, blocks=blocks)
    users = train.select("user").intersect(test.select("user"))
    lists = rc.recommend_unseen(rec, train, users)
    rated = test.select("user", "item", F.lit(True).alias("rated"))
    lists.join(rated, ["user", "item"], "left").select(
        "user", "rank", "item", "prediction", F.coalesce("rated", F.lit(False)).alias("hit")
    ).write.parquet(f"{folder}/lists")
    stored = spark.read.parquet(f"{folder}/lists")
    wanted = test.join(users, "user", "left_semi").agg(F.count("*")).scalar()
    hits = stored.agg(F.count_if("hit").alias("hits"), F.count("*").alias("listed"))
    hits.select(
        F.try_divide("hits", "listed").alias("precision"), F.try_divide("hits", wanted).alias("recall")
    ).write.parquet(f"{folder}/report")
    return stored


def recommend_all_users(spark: SparkSession, data_dir: str, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """Top ten predicted products of every reviewer, one row per recommendation."""
    folder = job_folder(spark, "recommend_all")
    return rc.recommend_all(fit_and_store(_deliveries(spark, data_dir), folder, blocks=blocks))


# The reviewer recommend_for_user serves by default: the first reviewer (by id)
# of the product_reviews table is looked up at run time by the job.
def recommend_for_user(spark: SparkSession, data_dir: str, user: str | None = None, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """The ten recommended products of one reviewer (default: the smallest reviewer id)."""
    folder = job_folder(spark, "recommend_user")
    rec = fit_and_store(_deliveries(spark, data_dir), folder, blocks=blocks)
    if user is None:
        wanted = rec.users().agg(F.min("user").alias("user"))
    else:
        wanted = spark.createDataFrame([(user,)], "user string")
    recs = rc.recommend_users(rec, wanted)
    return recs.select("rank", F.col("user").alias("reviewerID"), F.col("item").alias("asin"), "rating")


def recommend_for_requests(spark: SparkSession, data_dir: str, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """Serve the request table in one batch, flagging unknown or missing reviewers."""
    folder = job_folder(spark, "recommend_requests")
    rec = fit_and_store(_deliveries(spark, data_dir), folder, blocks=blocks)
    return rc.serve_requests(rec, read_table(spark, data_dir, "recommend_requests"))


def save_and_reload_als_model(spark: SparkSession, data_dir: str, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """Held-out predictions from the model in memory and from its stored copy."""
    folder = job_folder(spark, "als_saved")
    ids, train, test = _holdout(spark, data_dir, folder)
    rec = rc.fit(train, ids, blocks=blocks)
    rc.save(rec, f"{folder}/model")
    loaded = rc.load(spark, f"{folder}/model")
    saved_pred = rc.predict(rec, test).select("user", "item", F.col("prediction").alias("prediction_saved"))
    loaded_pred = rc.predict(loaded, test).select("user", "item", F.col("prediction").alias("prediction_loaded"))
    return saved_pred.join(loaded_pred, ["user", "item"])


def write_recommendations_csv(spark: SparkSession, data_dir: str, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """Every reviewer's ten recommendations as headerless CSV, read back."""
    folder = job_folder(spark, "recommend_csv")
    recs = rc.recommend_all(fit_and_store(_deliveries(spark, data_dir), folder, blocks=blocks))
    out = f"{folder}/recommendations_csv"
    writers.write_recommendations_csv(
        recs.select("rating", F.col("user").alias("reviewerID"), F.col("item").alias("asin")), out
    )
    return writers.read_recommendations_csv(spark, out)


def train_and_publish_recommendations(spark: SparkSession, data_dir: str, blocks: int = rc.DEFAULT_BLOCKS) -> DataFrame:
    """Tune iterations, refit the best on all ratings, save it, publish every user's top ten."""
    folder = job_folder(spark, "train_and_publish")
    ids, train, test = _holdout(spark, data_dir, folder)
    sweep(spark, ids, train, test, blocks=blocks).write.parquet(f"{folder}/sweep")
    curve = spark.read.parquet(f"{folder}/sweep")
    chosen = curve.where("chosen").first()
    max_iter = int(chosen["max_iter"]) if chosen else rc.DEFAULT_MAX_ITER
    ratings = spark.read.parquet(f"{folder}/ratings")
    rec = rc.fit(ratings, ids, max_iter=max_iter, blocks=blocks)
    rc.save(rec, f"{folder}/model")
    recs = rc.recommend_all(rc.load(spark, f"{folder}/model"))
    recs.write.parquet(f"{folder}/recommendations")
    published = spark.read.parquet(f"{folder}/recommendations")
    writers.write_recommendations_csv(
        published.select("rating", F.col("user").alias("reviewerID"), F.col("item").alias("asin")),
        f"{folder}/recommendations_csv",
    )
    return published.withColumn("max_iter", F.lit(max_iter).cast("int"))


# Reference SQL over a view named product_reviews.
INDEX_IDS_SQL = f"""
WITH r AS ({cur.RATINGS_FROM_REVIEWS_SQL}),
a AS (SELECT 'user' AS kind, user AS id, count(*) AS n FROM r GROUP BY user
      UNION ALL
      SELECT 'item' AS kind, item AS id, count(*) AS n FROM r GROUP BY item)
SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY n DESC, id) - 1 AS INTEGER) AS idx, n
FROM a
"""

SPLIT_TRAIN_TEST_SQL = f"""
SELECT user, item, rating,
       CASE WHEN CAST(('0x' || substr(md5(concat_ws(chr(1), '{HOLDOUT_SEED}', user, item)), 1, 8)) AS BIGINT)
                 / 4294967296.0 < {HOLDOUT_SHARE} THEN 'test' ELSE 'train' END AS side
FROM ({cur.RATINGS_FROM_REVIEWS_SQL})
"""

# Thirty filtering rounds, each dropping users and items with fewer than five
# ratings among the survivors; rounds after the fixed point change nothing.
_CORE_ROUNDS = ["c0 AS (SELECT user, item, rating FROM (" + cur.RATINGS_FROM_REVIEWS_SQL + "))"] + [
    f"c{i} AS (SELECT * FROM c{i - 1} "
    f"WHERE user IN (SELECT user FROM c{i - 1} GROUP BY user HAVING count(*) >= 5) "
    f"AND item IN (SELECT item FROM c{i - 1} GROUP BY item HAVING count(*) >= 5))"
    for i in range(1, 31)
]
FIVE_CORE_FILTER_SQL = "WITH " + ",\n".join(_CORE_ROUNDS) + "\nSELECT user, item, rating FROM c30"
