"""Rating CSV lines: headerless ``item,user,rating,timestamp`` without quoting.

A line is split at every comma, with no quoting, unquoting or trimming. It is
kept when it has exactly four fields, none empty or whitespace only, the third
is a finite decimal number and the fourth an integer (surrounding whitespace
allowed in both). Otherwise it goes to the quarantine with the first rule it
breaks: ``field_count``, ``blank_field``, ``bad_rating``, ``bad_timestamp``.
A header line therefore drops as ``bad_rating``.

Validation is plain column expressions (split, regex, try_cast), so it runs in
one narrow stage with no shuffle and never fails on a bad line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.review_json import read_text_lines

RATING_COLUMNS = ["file_name", "line_no", "item", "user", "rating", "timestamp"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "value", "reason"]

_WS = r"[ \t\n\x0B\f\r]"
# Optional sign, digits with an optional fraction, or a fraction alone, then an
# optional exponent; surrounding whitespace allowed.
DECIMAL_FIELD = rf"^{_WS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*$"
# Optional sign and digits; surrounding whitespace allowed.
INTEGER_FIELD = rf"^{_WS}*[+-]?[0-9]+{_WS}*$"
BLANK_FIELD = rf"^{_WS}*$"


def _strip(c):
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+\z", "")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reason`` (null if kept) and the typed rating fields."""
    fields = F.split(F.col("value"), ",", -1)
    rating_text = F.get(fields, 2)
    time_text = F.get(fields, 3)
    rating = F.when(rating_text.rlike(DECIMAL_FIELD), _strip(rating_text).try_cast("double"))
    timestamp = F.when(time_text.rlike(INTEGER_FIELD), _strip(time_text).try_cast("bigint"))
    finite = rating.isNotNull() & ~F.isnan(rating) & (F.abs(rating) != F.lit(float("inf")))
    reason = (
        F.when(F.size(fields) != 4, F.lit("field_count"))
        .when(F.exists(fields, lambda f: f.rlike(BLANK_FIELD)), F.lit("blank_field"))
        .when(~finite, F.lit("bad_rating"))
        .when(timestamp.isNull(), F.lit("bad_timestamp"))
    )
    return lines.select(
        "file_name", "line_no", "value",
        reason.alias("reason"),
        F.get(fields, 0).alias("item"),
        F.get(fields, 1).alias("user"),
        rating.alias("rating"),
        timestamp.alias("timestamp"),
    )


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse headerless rating CSV files at ``path`` line by line (see module doc).

    Lines are read as text, not with the CSV reader, so quoting, header
    detection and trimming never apply.
    """
    return parse_rating_lines(read_text_lines(spark, path))


def valid_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*RATING_COLUMNS)


def quarantined_ratings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def write_parsed(parsed: DataFrame, folder: str) -> None:
    """Write kept ratings and quarantined lines side by side under ``folder``."""
    parsed = parsed.persist()
    try:
        valid_ratings(parsed).write.mode("errorifexists").parquet(f"{folder}/ratings")
        quarantined_ratings(parsed).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    finally:
        parsed.unpersist()


# Reference SQL over a view named rating_lines.
_PARSED_RATINGS_SQL = r"""
WITH f AS (SELECT file_name, line_no, value, string_split(value, ',') AS parts FROM rating_lines),
c AS (
  SELECT *,
    CASE WHEN len(parts) <> 4 THEN 'field_count'
         WHEN len(list_filter(parts, lambda p: regexp_full_match(p, '[ \t\n\x0B\f\r]*'))) > 0 THEN 'blank_field'
         WHEN NOT regexp_full_match(parts[3], '[ \t\n\x0B\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*')
              OR NOT isfinite(TRY_CAST(trim(parts[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE))
              OR TRY_CAST(trim(parts[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) IS NULL
              THEN 'bad_rating'
         WHEN NOT regexp_full_match(parts[4], '[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*')
              OR TRY_CAST(trim(parts[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) IS NULL
              THEN 'bad_timestamp'
    END AS reason
  FROM f)
"""

LOAD_RATINGS_SQL = _PARSED_RATINGS_SQL + r"""
SELECT file_name, line_no, parts[1] AS item, parts[2] AS user,
       CAST(trim(parts[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS rating,
       CAST(trim(parts[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) AS timestamp
FROM c WHERE reason IS NULL
"""

QUARANTINE_RATING_LINES_SQL = _PARSED_RATINGS_SQL + r"""
SELECT file_name, line_no, value, reason FROM c WHERE reason IS NOT NULL
"""
