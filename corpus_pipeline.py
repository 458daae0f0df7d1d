"""From raw documents to a sharded training corpus, in five stages.

Each stage takes (spark, docs, data_dir), where docs is what the stage before it
kept, and returns a DataFrame. Every stage's result is written and read again, so
a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.decontamination import remove_contaminated
from reviewlens.llm.mixing import take_mix
from reviewlens.llm.quality import keep_good
from reviewlens.llm.sharding import assign_shards
from reviewlens.llm.simhash import keep_one_per_group
from reviewlens.llm.training_sample import id_remainder
from reviewlens.sources.tables import read_table
from reviewlens.storage import job_folder


def reject_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; a fifth of the labels stays unseen."""
    labels = read_table(spark, data_dir, "labels")
    return keep_good(docs, labels.filter(id_remainder(5) != 0))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return take_mix(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return assign_shards(docs)


STAGES = [
    ("quality classifier", reject_poor_quality),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the sharded corpus."""
    docs = read_table(spark, data_dir, "documents")
    folder = job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
