"""Structured Streaming versions of the ingest, index and serving jobs.

Every stream runs ``foreachBatch`` into an idempotent sink (see ``sinks``), with
its progress in a checkpoint folder, so a stopped or failed query resumes where
it stopped and a replayed micro-batch overwrites its own output: no loss, no
duplicates. Each starter returns the running ``StreamingQuery``; with
``available_now`` it processes what is there and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators import current as cur
from reviewlens.operators import recommend as rc
from reviewlens.operators import tfidf
from reviewlens.operators.questions import check_questions
from reviewlens.plans.search_jobs import search_questions_tfidf
from reviewlens.sources import ratings_csv
from reviewlens.streaming.index_segments import IndexSegments
from reviewlens.streaming.sinks import EpochTable, MergeOnReadTable, VersionedTable

LATE_AFTER_DAYS = 30


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_review_table(root: str, compact_every: int = 8) -> MergeOnReadTable:
    """The current-review table of a stream: latest version per (reviewerID, asin)."""
    return MergeOnReadTable(root, cur.latest_reviews, compact_every)


def ingest_reviews(
    spark: SparkSession, reviews: DataFrame, table_root: str, checkpoint: str, available_now: bool = True,
    compact_every: int = 8,
) -> StreamingQuery:
    """Upsert arriving review deliveries into the current-review table.

    Each micro-batch records its own latest rows; the table is compacted every
    ``compact_every`` batches, so a batch costs in proportion to its own size.
    """
    table = current_review_table(table_root, compact_every)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(spark, batch.select(cur.REVIEW_COLUMNS), batch_id)

    return _start(reviews, upsert, checkpoint, available_now, "ingest_reviews")


def ingest_ratings(
    spark: SparkSession, lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate arriving rating lines into a ratings table and a quarantine table."""
    ratings = EpochTable(f"{out_root}/ratings")
    quarantine = EpochTable(f"{out_root}/quarantine")

    def route(batch: DataFrame, batch_id: int) -> None:
        parsed = ratings_csv.parse_rating_lines(batch).persist()
        ratings.write(ratings_csv.valid_ratings(parsed), batch_id)
        quarantine.write(ratings_csv.quarantined_ratings(parsed), batch_id)
        parsed.unpersist()

    return _start(lines, route, checkpoint, available_now, "ingest_ratings")


def review_day(unix_seconds) -> F.Column:
    """UTC calendar day of a Unix time in seconds."""
    return F.date_from_unix_date(F.floor(unix_seconds / F.lit(86400)).cast("int"))


def is_late(df_unix, received_at, days: int = LATE_AFTER_DAYS) -> F.Column:
    """Received ``days`` or more after the start of the review's UTC day."""
    day_start = F.timestamp_seconds(df_unix - F.pmod(df_unix, F.lit(86400)))
    return received_at >= day_start + F.make_dt_interval(F.lit(days))


def daily_counts(current: DataFrame) -> DataFrame:
    """review_day, n_reviews and avg_overall of on-time reviews, n_late."""
    late = is_late(F.col("unixReviewTime"), F.col("received_at"))
    return current.groupBy(review_day(F.col("unixReviewTime")).alias("review_day")).agg(
        F.count(F.when(~late, F.lit(1))).alias("n_reviews"),
        F.avg(F.when(~late, F.col("overall"))).alias("avg_overall"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
    )


def daily_review_counts(
    spark: SparkSession, reviews: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-day counts of current reviews up to date; route late rows aside.

    Each micro-batch upserts into the current-review table, then recounts only
    the days it touched: the days of its own rows and of the versions they
    replace. Other days keep their rows from the previous counts version.
    The table kept for this holds dates and ratings only. Late rows (received 30
    days or more after their review day) are also written to a side table.
    """
    current_table = MergeOnReadTable(f"{out_root}/current", cur.latest_days)
    counts_table = VersionedTable(f"{out_root}/daily")
    late_rows = EpochTable(f"{out_root}/late")

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(cur.REVIEW_COLUMNS).persist()
        late_rows.write(batch.where(is_late(F.col("unixReviewTime"), F.col("received_at"))), batch_id)
        prev = current_table.read(spark, as_of=batch_id - 1)
        current_table.upsert(spark, batch, batch_id)
        if not counts_table.is_complete(spark, batch_id):
            keys = batch.select("reviewerID", "asin").distinct()
            touched = batch.select(review_day(F.col("unixReviewTime")).alias("review_day"))
            if prev is not None:
                touched = touched.unionByName(
                    prev.join(keys, ["reviewerID", "asin"], "left_semi").select(
                        review_day(F.col("unixReviewTime")).alias("review_day")
                    )
                )
            touched = touched.distinct()
            now = current_table.read(spark, as_of=batch_id)
            fresh = daily_counts(
                now.join(F.broadcast(touched), review_day(F.col("unixReviewTime")) == touched["review_day"], "left_semi")
            )
            prev_counts_v = counts_table.latest_before(spark, batch_id)
            if prev_counts_v is not None:
                kept = counts_table.read_version(spark, prev_counts_v).join(touched, "review_day", "left_anti")
                fresh = kept.unionByName(fresh)
            counts_table.write_version(fresh.where((F.col("n_reviews") + F.col("n_late")) > 0), batch_id)
        batch.unpersist()

    return _start(reviews, update, checkpoint, available_now, "daily_review_counts")


def refresh_tfidf_index(
    spark: SparkSession, reviews: DataFrame, out_root: str, checkpoint: str, available_now: bool = True,
    compact_every: int = 8,
) -> StreamingQuery:
    """Keep a TF-IDF index over the current reviews up to date.

    Each micro-batch adds one segment with the counts of its own reviews; the rest of
    the index is not written again (see ``index_segments``). Every segment makes a
    consistent index version.
    """
    segments = IndexSegments(f"{out_root}/index", compact_every)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        segments.add(spark, batch.select(cur.REVIEW_COLUMNS), batch_id)

    return _start(reviews, refresh, checkpoint, available_now, "refresh_tfidf_index")


def latest_index(
    spark: SparkSession, out_root: str, vocabulary_size: int = tfidf.DEFAULT_VOCABULARY_SIZE
) -> tfidf.TfidfIndex | None:
    """The newest index version of ``refresh_tfidf_index``, weighted now; None before the first."""
    return IndexSegments(f"{out_root}/index").read(spark, vocabulary_size)


def answer_questions(
    spark: SparkSession, questions: DataFrame, index: tfidf.TfidfIndex, out_root: str, checkpoint: str,
    available_now: bool = True, k: int = 10,
) -> StreamingQuery:
    """Answer arriving questions against a stored index; reject bad ones aside."""
    hits = EpochTable(f"{out_root}/hits")
    rejected = EpochTable(f"{out_root}/rejected")

    def answer(batch: DataFrame, batch_id: int) -> None:
        checked = check_questions(batch).persist()
        rejected.write(checked.where(~F.col("accepted")).select("question_id", "method_norm", "reason"), batch_id)
        hits.write(search_questions_tfidf(checked, index, k), batch_id)
        checked.unpersist()

    return _start(questions, answer, checkpoint, available_now, "answer_questions")


def serve_recommendations(
    spark: SparkSession, requests: DataFrame, model_path: str, out_root: str, checkpoint: str,
    available_now: bool = True, k: int = 10,
) -> StreamingQuery:
    """Serve arriving recommendation requests from a stored model, loaded once."""
    rec = rc.load(spark, model_path)
    served = EpochTable(f"{out_root}/served")

    def serve(batch: DataFrame, batch_id: int) -> None:
        served.write(rc.serve_requests(rec, batch, k), batch_id)

    return _start(requests, serve, checkpoint, available_now, "serve_recommendations")
