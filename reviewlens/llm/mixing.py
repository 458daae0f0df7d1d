"""Mixing sources to target weights by nested hash thresholds.

Every document has a fixed pseudo-random draw. A source takes the documents whose
draw lies below its threshold. The threshold comes from histograms: words are
summed by source and leading bits of the draw, the bucket in which the running
sum meets the source's budget is found, and only that bucket is looked at again
by its next bits, until it holds one document. No step sorts the documents. A
larger budget has a larger threshold, so smaller mixes are nested in larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.sources.tables import read_table
from reviewlens.storage import checkpoint_root

SHARE = 1.5
MAX_REPEATS = 2
DRAW_BITS = 60
BUCKET_BITS = 12
SEED = 17


def cycled_weights(sources: Sequence[str | None], cycle: Sequence[float] = (3, 1, 2)) -> list[float]:
    """Weights 3, 1, 2, 3, ... for sources in code point order, null last."""
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    places = {source: place for place, source in enumerate(order)}
    return [cycle[places[s] % len(cycle)] for s in sources]


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                   max_repeats: float = MAX_REPEATS) -> list[float]:
    """Split ``total`` by weight; a share stops at ``max_repeats`` times its source's
    size and its excess is split again among the others."""
    targets = [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    while open_sources:
        unit = total / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * unit > max_repeats * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else weights[i] * unit
            total -= targets[i]
        open_sources = [i for i in open_sources if i not in full] if full else []
    return targets


def _draw() -> Column:
    """A fixed pseudo-random whole number for each doc_id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id", F.xxhash64("text")), 64 - DRAW_BITS)


def _times() -> Column:
    """How often a row is taken, given its draw and its source's plan."""
    return F.col("whole") + (F.col("draw") < F.col("cut")).cast("int")


def _sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, words and draw of each row, written once for all later steps."""
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"), _draw().alias("draw")).checkpoint()


def _plan(rows: DataFrame, weights: Callable, share: float, max_repeats: int) -> DataFrame:
    """Each source's size, target, whole repeats and threshold for one more; one row a source."""
    totals = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    names, sizes = [r["source"] for r in totals], [r["size"] for r in totals]
    targets = source_targets(sizes, weights(names), share * sum(sizes), max_repeats)
    whole = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    budgets = [t - w * s for t, w, s in zip(targets, whole, sizes)]
    cuts = _thresholds(rows, names, budgets)
    return rows.sparkSession.createDataFrame(
        list(zip(names, sizes, targets, whole, cuts)),
        "plan_source string, source_size long, target double, whole int, cut long")


def mix(docs: DataFrame, weights: Callable[[list[str | None]], list[float]] = cycled_weights,
        share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words of each document the mix takes.

    Takes doc_id, text and source. The sources share ``share`` times the words of
    all documents by weight (``weights`` gets the list of sources, which is held
    on the driver). Returns one row per input row: doc_id, size (words; 0 for null
    and empty texts), source_size, target (the source's budget in words) and taken
    (size times the number of repeats). Each source's taken words come within one
    document of its target; rows that repeat both doc_id and text are taken or left
    together. Null sources are one source. Other columns are ignored, an empty table
    gives no rows, and reruns give the same mix.
    """
    rows = _sized(docs)
    plan = _plan(rows, weights, share, max_repeats)
    planned = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source")))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"))


def take_mix(docs: DataFrame, weights: Callable[[list[str | None]], list[float]] = cycled_weights,
             share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs``, all columns, with each row as often as the mix takes it.

    A row's draw is computed where its text lies, so texts are not shuffled.
    """
    plan = _plan(_sized(docs), weights, share, max_repeats).select("plan_source", "whole", "cut")
    whole_rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("mix_source"), _draw().alias("draw"))
    planned = whole_rows.join(F.broadcast(plan), F.col("mix_source").eqNullSafe(F.col("plan_source")))
    taken = planned.select("row", _times().alias("times")).filter("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def _thresholds(rows: DataFrame, names: list, budgets: list[float]) -> list[int]:
    """For each source the draw below which its documents sum nearest to its budget."""
    spark = rows.sparkSession
    cuts = [0] * len(names)
    left = list(budgets)
    unsettled = [i for i, budget in enumerate(budgets) if budget > 0]
    for depth in range(BUCKET_BITS, DRAW_BITS + 1, BUCKET_BITS):
        if not unsettled:
            break
        low = DRAW_BITS - depth
        open_buckets = spark.createDataFrame(
            [(i, names[i], cuts[i] >> (low + BUCKET_BITS), left[i]) for i in unsettled],
            "no int, open_source string, prefix long, budget double")
        inside = F.col("source").eqNullSafe(F.col("open_source")) & (
            F.shiftright("draw", low + BUCKET_BITS) == F.col("prefix"))
        running = F.sum("words").over(Window.partitionBy("no").orderBy("bucket"))
        boundary = (
            rows.filter("size > 0").join(F.broadcast(open_buckets), inside)
            .groupBy("no", "budget", F.shiftright("draw", low).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
            .withColumn("before", running - F.col("words"))
            .filter("before <= budget and budget < before + words")
            .collect()
        )
        unsettled = []
        for found in boundary:
            i, bucket = found["no"], found["bucket"]
            cuts[i], left[i] = bucket << low, left[i] - found["before"]
            if found["docs"] > 1 and low > 0:
                unsettled.append(i)
            elif 2 * left[i] >= found["words"]:
                cuts[i] = (bucket + 1) << low
    return cuts


def source_mix(spark, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix(read_table(spark, data_dir, "documents"))
