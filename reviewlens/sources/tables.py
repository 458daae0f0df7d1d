"""Declared schemas and readers for the input tables.

Every table is read with its declared schema, so no job pays for schema
inference and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STYLE_TYPE = T.StructType(
    [
        T.StructField("format", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("color", T.StringType()),
    ]
)

PRODUCT_REVIEWS = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("vote", T.StringType()),
        T.StructField("style", STYLE_TYPE),
        T.StructField("image", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SEARCH_QUESTIONS = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("question", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("asked_at", T.TimestampType()),
    ]
)

RECOMMEND_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

EMBEDDINGS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "product_reviews": PRODUCT_REVIEWS,
    "review_json_lines": RAW_LINES,
    "rating_lines": RAW_LINES,
    "search_questions": SEARCH_QUESTIONS,
    "recommend_requests": RECOMMEND_REQUESTS,
    "embeddings": EMBEDDINGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when it arrives in fewer partitions than
    there are task slots (a few large files or row groups); otherwise leave it.

    Row-wise text work (JSON parsing, validation) then runs on every core
    instead of one task per file.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read input table ``name`` as a stream of the Parquet files at its path."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_file(spark, path):
        # The file source needs a folder as its base; a one-file glob makes the
        # file's folder the base and still matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hp) and fs.getFileStatus(hp).isFile())
