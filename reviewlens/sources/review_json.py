"""Review JSON Lines: parse raw lines into typed rows, quarantine the rest.

Input is a table of raw lines ``(file_name, line_no, value)``, as
``spark.read.text`` yields them (plus the file and line number). Each line is
parsed once into a ``VARIANT`` by Spark's JSON parser; field presence and JSON
types are then read off the variant with built-in expressions, so a bad line
never fails the job and nothing leaves the JVM.

A non-blank line is good when it is exactly one JSON object whose reviewerID,
asin, overall and unixReviewTime are present and non-null, overall a JSON
number, unixReviewTime a JSON integer and the ids JSON strings. Otherwise its
reason is the first of ``not_json``, ``missing_field``, ``wrong_type``.
Optional fields take their JSON value, or null when absent or of another type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources.tables import RAW_LINES

REVIEW_ROW_COLUMNS = [
    "file_name", "line_no", "reviewerID", "asin", "overall", "verified", "reviewTime",
    "unixReviewTime", "reviewerName", "summary", "reviewText", "vote", "style_format",
    "style_size", "style_color", "image",
]

QUARANTINE_COLUMNS = ["file_name", "line_no", "value", "reason"]

# Fields of a review record as stored in converted JSON array files.
ARRAY_RECORD_SCHEMA = T.StructType(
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
        T.StructField(
            "style",
            T.StructType(
                [
                    T.StructField("Format:", T.StringType()),
                    T.StructField("Size:", T.StringType()),
                    T.StructField("Color:", T.StringType()),
                ]
            ),
        ),
        T.StructField("image", T.ArrayType(T.StringType())),
    ]
)

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Blank lines: empty or only whitespace.
BLANK_LINE = r"\A[ \t\n\x0B\f\r]*\z"


def _vget(doc_name: str, path: str) -> Column:
    """The variant at ``path`` (SQL null when the path is absent)."""
    return F.expr(f"variant_get({doc_name}, '{path}')")


def _vtype(doc_name: str, path: str) -> Column:
    """JSON type name of the value at ``path``: STRING, BIGINT, DECIMAL(p,s), ..."""
    return F.expr(f"schema_of_variant(variant_get({doc_name}, '{path}'))")


def _is_number(type_name: Column) -> Column:
    return type_name.isin(*_NUMBER_TYPES) | type_name.startswith("DECIMAL")


def _typed(doc_name: str, path: str, json_type: str, sql_type: str) -> Column:
    """The value at ``path`` as ``sql_type`` if its JSON type is ``json_type``, else null."""
    return F.when(
        _vtype(doc_name, path) == json_type,
        F.expr(f"try_variant_get({doc_name}, '{path}', '{sql_type}')"),
    )


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse raw lines.

    Returns every input row with ``blank`` (bool), ``reason`` (null when good)
    and the typed review columns (null unless good).
    """
    # The parser stops at the first complete value, so the line is put before its
    # own digest in an array: only a line that is exactly one value leaves the
    # digest as the second of two elements.
    wrapped = F.expr("""try_parse_json(concat('[', value, ',"', md5(value), '"]'))""")
    parsed = lines.withColumn("blank", F.col("value").rlike(BLANK_LINE)).withColumn("arr", wrapped)
    parsed = parsed.withColumn(
        "doc",
        F.when(
            F.col("arr").isNotNull()
            & F.expr("try_variant_get(arr, '$[1]', 'string') = md5(value)")
            & F.expr("variant_get(arr, '$[2]') IS NULL")
            & F.expr("startswith(schema_of_variant(variant_get(arr, '$[0]')), 'OBJECT')"),
            F.expr("variant_get(arr, '$[0]')"),
        ),
    ).drop("arr")

    required = ["reviewerID", "asin", "overall", "unixReviewTime"]
    missing = F.lit(False)
    for name in required:
        v = _vget("doc", f"$.{name}")
        missing = missing | v.isNull() | F.expr(f"is_variant_null(variant_get(doc, '$.{name}'))")

    overall_t = _vtype("doc", "$.overall")
    time_t = _vtype("doc", "$.unixReviewTime")
    time_value = F.expr("try_variant_get(doc, '$.unixReviewTime', 'bigint')")
    wrong = (
        ~_is_number(overall_t)
        | ~time_t.isin(*_INTEGER_TYPES)
        | time_value.isNull()
        | (_vtype("doc", "$.reviewerID") != "STRING")
        | (_vtype("doc", "$.asin") != "STRING")
    )
    reason = (
        F.when(F.col("blank"), F.lit(None))
        .when(F.col("doc").isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(wrong, F.lit("wrong_type"))
    )
    parsed = parsed.withColumn("reason", reason.cast("string"))
    good = ~F.col("blank") & F.col("reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(good, c)

    image_t = _vtype("doc", "$.image")
    style_obj = _vtype("doc", "$.style").startswith("OBJECT")

    def style_key(key: str) -> Column:
        path = f'$.style["{key}"]'
        return F.when(style_obj, _typed("doc", path, "STRING", "string"))

    return parsed.select(
        "file_name", "line_no", "value", "blank", "reason",
        keep(F.expr("variant_get(doc, '$.reviewerID', 'string')")).alias("reviewerID"),
        keep(F.expr("variant_get(doc, '$.asin', 'string')")).alias("asin"),
        keep(F.expr("try_variant_get(doc, '$.overall', 'double')")).alias("overall"),
        keep(_typed("doc", "$.verified", "BOOLEAN", "boolean")).alias("verified"),
        keep(_typed("doc", "$.reviewTime", "STRING", "string")).alias("reviewTime"),
        keep(time_value).alias("unixReviewTime"),
        keep(_typed("doc", "$.reviewerName", "STRING", "string")).alias("reviewerName"),
        keep(_typed("doc", "$.summary", "STRING", "string")).alias("summary"),
        keep(_typed("doc", "$.reviewText", "STRING", "string")).alias("reviewText"),
        keep(_typed("doc", "$.vote", "STRING", "string")).alias("vote"),
        keep(style_key("Format:")).alias("style_format"),
        keep(style_key("Size:")).alias("style_size"),
        keep(style_key("Color:")).alias("style_color"),
        keep(
            F.when(
                image_t.isin("ARRAY<STRING>", "ARRAY<VOID>"),
                F.expr("try_variant_get(doc, '$.image', 'array<string>')"),
            )
        ).alias("image"),
    )


def good_review_rows(parsed: DataFrame) -> DataFrame:
    """Typed review rows of the good lines."""
    return parsed.where(~F.col("blank") & F.col("reason").isNull()).select(*REVIEW_ROW_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Non-blank lines that are not good, with the first reason that applies."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files (gzip read by suffix) as file_name, line_no, value.

    Line numbers are computed without gathering a file in one task: each input
    split numbers its own lines, and a small per-split table of line counts
    gives every split its starting offset within its file.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
    )
    blocks = raw.groupBy("file_name", "block_start").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "file_name", "block_start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    in_block = Window.partitionBy("file_name", "block_start").orderBy("pos")
    numbered = raw.withColumn("k", F.row_number().over(in_block)).join(
        F.broadcast(offsets), ["file_name", "block_start"]
    )
    return numbered.select(
        "file_name", (F.col("offset") + F.col("k")).cast("long").alias("line_no"), "value"
    ).select(*[f.name for f in RAW_LINES.fields])


def write_parsed(parsed: DataFrame, folder: str) -> None:
    """Write good rows and quarantined lines side by side under ``folder``."""
    parsed = parsed.persist()
    try:
        good_review_rows(parsed).write.mode("errorifexists").parquet(f"{folder}/reviews")
        quarantined_lines(parsed).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    finally:
        parsed.unpersist()


# Reference SQL over a view named review_json_lines.
_PARSED_REVIEW_LINES_SQL = r"""
WITH l0 AS (
  SELECT file_name, line_no, value,
         regexp_full_match(value, '[ \t\n\x0B\f\r]*') AS blank,
         CASE WHEN json_valid(value) THEN value END AS v
  FROM review_json_lines),
l AS (
  SELECT file_name, line_no, blank, value AS raw,
         coalesce(json_type(v) = 'OBJECT', false) AS is_object,
         CASE WHEN coalesce(json_type(v) = 'OBJECT', false) THEN v END AS value
  FROM l0),
c AS (
  SELECT *,
    CASE WHEN blank THEN NULL
         WHEN NOT is_object THEN 'not_json'
         WHEN json_type(value, '$.reviewerID') IS NULL OR json_type(value, '$.reviewerID') = 'NULL'
           OR json_type(value, '$.asin') IS NULL OR json_type(value, '$.asin') = 'NULL'
           OR json_type(value, '$.overall') IS NULL OR json_type(value, '$.overall') = 'NULL'
           OR json_type(value, '$.unixReviewTime') IS NULL OR json_type(value, '$.unixReviewTime') = 'NULL'
           THEN 'missing_field'
         WHEN json_type(value, '$.overall') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           OR json_type(value, '$.unixReviewTime') NOT IN ('UBIGINT', 'BIGINT')
           OR TRY_CAST(json_extract(value, '$.unixReviewTime') AS BIGINT) IS NULL
           OR json_type(value, '$.reviewerID') <> 'VARCHAR'
           OR json_type(value, '$.asin') <> 'VARCHAR'
           THEN 'wrong_type'
    END AS reason
  FROM l)
"""

LOAD_REVIEW_JSON_LINES_SQL = _PARSED_REVIEW_LINES_SQL + r"""
SELECT file_name, line_no,
  json_extract_string(value, '$.reviewerID') AS reviewerID,
  json_extract_string(value, '$.asin') AS asin,
  CAST(json_extract(value, '$.overall') AS DOUBLE) AS overall,
  CASE WHEN json_type(value, '$.verified') = 'BOOLEAN' THEN CAST(json_extract(value, '$.verified') AS BOOLEAN) END AS verified,
  CASE WHEN json_type(value, '$.reviewTime') = 'VARCHAR' THEN json_extract_string(value, '$.reviewTime') END AS reviewTime,
  CAST(json_extract(value, '$.unixReviewTime') AS BIGINT) AS unixReviewTime,
  CASE WHEN json_type(value, '$.reviewerName') = 'VARCHAR' THEN json_extract_string(value, '$.reviewerName') END AS reviewerName,
  CASE WHEN json_type(value, '$.summary') = 'VARCHAR' THEN json_extract_string(value, '$.summary') END AS summary,
  CASE WHEN json_type(value, '$.reviewText') = 'VARCHAR' THEN json_extract_string(value, '$.reviewText') END AS reviewText,
  CASE WHEN json_type(value, '$.vote') = 'VARCHAR' THEN json_extract_string(value, '$.vote') END AS vote,
  CASE WHEN json_type(value, '$.style') = 'OBJECT' AND json_type(value -> 'style', '$."Format:"') = 'VARCHAR'
       THEN json_extract_string(value -> 'style', '$."Format:"') END AS style_format,
  CASE WHEN json_type(value, '$.style') = 'OBJECT' AND json_type(value -> 'style', '$."Size:"') = 'VARCHAR'
       THEN json_extract_string(value -> 'style', '$."Size:"') END AS style_size,
  CASE WHEN json_type(value, '$.style') = 'OBJECT' AND json_type(value -> 'style', '$."Color:"') = 'VARCHAR'
       THEN json_extract_string(value -> 'style', '$."Color:"') END AS style_color,
  CASE WHEN json_type(value, '$.image') = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(json_type(value, '$.image[*]'), lambda t: t = 'VARCHAR')), true)
       THEN json_extract_string(value, '$.image[*]') END AS image
FROM c WHERE NOT blank AND reason IS NULL
"""

QUARANTINE_REVIEW_LINES_SQL = _PARSED_REVIEW_LINES_SQL + r"""
SELECT file_name, line_no, raw AS value, reason FROM c WHERE reason IS NOT NULL
"""


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse review JSON Lines files (gzip or plain) at ``path``.

    Returns every line classified as by ``parse_review_lines``; use
    ``good_review_rows`` and ``quarantined_lines`` to split it.
    """
    return parse_review_lines(read_text_lines(spark, path))


def read_search_fields(spark: SparkSession, path: str) -> DataFrame:
    """The five review fields that search uses, from JSON array files at ``path``.

    Strings must be JSON strings; a summary or reviewText of another type is null.
    """
    schema = "asin string, overall double, reviewerID string, summary variant, reviewText variant"
    records = spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True).json(path)
    texts = [_typed(name, "$", "STRING", "string").alias(name) for name in ("summary", "reviewText")]
    return records.select("asin", "overall", "reviewerID", *texts)


def read_review_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read review files written as JSON arrays (one array per file).

    Multi-line JSON files cannot be split, so each file is read by one task;
    files are kept to a bounded size by writing one array per source file.
    The declared schema skips inference; unknown fields are ignored.
    """
    return spark.read.schema(ARRAY_RECORD_SCHEMA).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
