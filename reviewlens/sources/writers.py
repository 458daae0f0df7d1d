"""Sinks: search hits as JSON Lines, recommendations as CSV, review files as JSON arrays."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources import review_json
from reviewlens.storage import delete_own_path, list_files, path_exists, rename_path

HIT_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("asin", T.StringType()),
        T.StructField("productURL", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("cosine_similarity", T.DoubleType()),
        T.StructField("cosine_distance", T.DoubleType()),
    ]
)

RECOMMENDATION_CSV_SCHEMA = T.StructType(
    [
        T.StructField("rating", T.FloatType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
    ]
)


# Keeps outer spaces, writes quotes doubled, and tells empty ids from missing ones.
_EXACT_CSV = {
    "header": False, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "nullValue": "\u0000",
}


def write_hits_json(hits: DataFrame, path: str) -> None:
    """Write hits as JSON Lines; fail without writing if ``path`` exists."""
    hits.select(*[f.name for f in HIT_SCHEMA.fields]).coalesce(1).write.mode("errorifexists").json(path)


def read_hits_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HIT_SCHEMA).json(path)


def write_recommendations_csv(recs: DataFrame, path: str) -> None:
    """Headerless CSV lines of rating, reviewerID, asin; ids keep every character."""
    recs.select("rating", "reviewerID", "asin").write.mode("errorifexists").options(**_EXACT_CSV).csv(path)


def read_recommendations_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECOMMENDATION_CSV_SCHEMA).options(**_EXACT_CSV, multiLine=True).csv(path)


def converted_name(file_name):
    """'x.jsonl.gz' or 'x.json.gz' becomes 'x_c.json'; any other name gets '_c.json' added."""
    suffix = r"\.jsonl?\.gz\z"
    return F.when(
        file_name.rlike(suffix), F.regexp_replace(file_name, suffix, "_c.json")
    ).otherwise(F.concat(file_name, F.lit("_c.json")))


def convert_review_files(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Rewrite each raw JSON Lines file as one JSON array file of its good records.

    ``lines`` is a raw-line table (file_name, line_no, value). Each good record
    is written unchanged (its text without surrounding whitespace), in line
    order, into ``out_root/<target_name>``. The rows are shuffled by file so one
    task streams each file's records, already sorted, into one output file; no
    file is gathered in memory. Existing targets are refused before anything is
    written. Returns file_name, target_name, n_records, n_rejected.
    """
    parsed = review_json.parse_review_lines(lines).withColumn("file_key", F.xxhash64("file_name"))
    good = ~F.col("blank") & F.col("reason").isNull()
    per_file = parsed.groupBy("file_name", "file_key").agg(
        F.sum(good.cast("long")).alias("n_records"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("n_rejected"),
        F.min(F.when(good, F.col("line_no"))).alias("first_line"),
        F.max(F.when(good, F.col("line_no"))).alias("last_line"),
    ).withColumn("target_name", converted_name(F.col("file_name")))
    per_file = per_file.persist()
    targets = per_file.select("file_key", "target_name").collect()
    repeated = [name for name, n in Counter(r["target_name"] for r in targets).items() if n > 1]
    if repeated:
        per_file.unpersist()
        raise ValueError(f"several input files would be written to the same file: {sorted(repeated)[:5]}")
    clashes = [r["target_name"] for r in targets if path_exists(spark, f"{out_root}/{r['target_name']}")]
    if clashes:
        per_file.unpersist()
        raise FileExistsError(f"converted files already exist: {clashes[:5]}")

    record = F.regexp_replace(F.col("value"), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", "")
    body = parsed.where(good).join(
        F.broadcast(per_file.select("file_key", "first_line", "last_line")), "file_key"
    ).select(
        "file_key", "line_no",
        F.concat(
            F.when(F.col("line_no") == F.col("first_line"), F.lit("[")).otherwise(F.lit(",")),
            record,
            F.when(F.col("line_no") == F.col("last_line"), F.lit("]")).otherwise(F.lit("")),
        ).alias("line"),
    )
    empty = per_file.where(F.col("n_records") == 0).select(
        "file_key", F.lit(0).cast("long").alias("line_no"), F.lit("[]").alias("line")
    )
    staging = f"{out_root}/_staging"
    (
        body.unionByName(empty)
        .repartition("file_key")
        .sortWithinPartitions("file_key", "line_no")
        .select("file_key", "line")
        .write.partitionBy("file_key")
        .text(staging)
    )
    for r in targets:
        folder = f"{staging}/file_key={r['file_key']}"
        parts = [p for p in list_files(spark, folder) if p.startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
        rename_path(spark, f"{folder}/{parts[0]}", f"{out_root}/{r['target_name']}")
    delete_own_path(spark, staging)
    result = per_file.select("file_name", "target_name", "n_records", "n_rejected")
    return result
