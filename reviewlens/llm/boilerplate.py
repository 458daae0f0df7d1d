"""Dropping lines that a site repeats on many of its pages.

A line's frequency is taken relative to its host: the pages of the host that
contain it, divided by all pages of the host. Menus, notices and footers exceed
the ratio on their own site, while a sentence that many sites quote does not.

Copies of a page do not make its content boilerplate: a line counts once for all
pages that share their longest other line with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.sizing import at_most_rows
from reviewlens.sources.tables import read_table
from reviewlens.storage import checkpoint_root

MAX_RATIO = 0.005
MIN_PAGES = 3
MAX_BROADCAST_LINES = 500_000
HOST_PARTS = 64


def bare(line: Column) -> Column:
    """A line without outer white space."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def line_key(line: Column) -> Column:
    """Hash of a line without outer white space; null for a blank line."""
    return F.when(bare(line) != "", F.xxhash64(bare(line)))


def frequent_lines(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """host and line (its key) of the lines on too many different pages of a host."""
    hosted = pages.filter("host is not null").select("host", "text")
    lines = F.array_distinct(F.transform(F.split("text", "\n"), bare))
    keys = F.transform(F.filter(lines, lambda line: line != ""),
                       lambda line: F.struct(F.length(line).alias("size"), F.xxhash64(line).alias("line")))
    found = hosted.select("host", F.sort_array(keys, asc=False).alias("keys"))
    first, second = (F.get("keys", F.lit(i))["line"] for i in (0, 1))
    each = found.select("host", first.alias("first"), second.alias("second"), F.explode("keys.line").alias("line"))
    longest_other = F.when(F.col("line") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    counts = (
        each.select("host", "line", F.coalesce(longest_other, F.lit(0)).alias("page")).distinct()
        .groupBy("host", "line").agg(F.count("*").alias("found_on"))
    )
    totals = hosted.groupBy("host").agg(F.count("*").alias("host_pages"))
    return (
        counts.filter(F.col("found_on") >= min_pages).join(totals, "host")
        .filter(F.col("found_on") > max_ratio * F.col("host_pages")).select("host", "line")
    )


def drop_site_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages``, all columns, with ``text`` freed of its site's repeated lines.

    Takes host and text. A line goes if more than ``max_ratio`` of its host's
    pages, and at least ``min_pages``, contain it (outer white space aside); a
    page counts once however often it repeats the line, and so do copies of a
    page. dropped_lines is added: how many lines went. Rows with a null host or
    text keep their text; blank lines stay; an empty table gives no rows.

    A host can have no more such lines than its mean lines a page divided by
    ``max_ratio``, so the list that meets its pages stays short at any size.
    """
    checkpoint_root(pages.sparkSession)
    frequent = frequent_lines(pages, max_ratio, min_pages).checkpoint()
    sites = frequent.groupBy(F.col("host").alias("site_host")).agg(F.collect_list("line").alias("site_lines"))
    # One struct for the page, so that its columns cannot clash with those joined to it.
    whole = pages.select(F.struct(*pages.columns).alias("page"))
    same = F.col("page.host") == F.col("site_host")
    if at_most_rows(frequent, MAX_BROADCAST_LINES):
        joined = whole.join(F.broadcast(sites), same, "left")
    else:
        # The pages of one large host are dealt to several tasks, each with its list.
        sites = sites.withColumn("site_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        part = F.pmod(F.xxhash64("page.text"), F.lit(HOST_PARTS)).cast("int")
        joined = whole.join(sites, same & (part == F.col("site_part")), "left")
    lines = F.split("page.text", "\n")
    repeated = F.coalesce("site_lines", F.array().cast("array<long>"))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(repeated, line_key(line)), F.lit(False)))
    others = [F.col(f"page.`{c}`") for c in pages.columns if c not in ("text", "dropped_lines")]
    return joined.select("page", kept.alias("kept")).select(
        *others, F.array_join("kept", "\n").alias("text"), (F.size(lines) - F.size("kept")).alias("dropped_lines"))


def documents_without_site_lines(spark, data_dir: str) -> DataFrame:
    """Every document without the lines its source repeats: doc_id, host, text, dropped_lines."""
    docs = read_table(spark, data_dir, "documents")
    return drop_site_lines(docs.select("doc_id", F.col("source").alias("host"), "text"))
