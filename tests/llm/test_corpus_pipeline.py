"""The corpus pipeline from documents to shards."""

import corpus_pipeline
from reviewlens.llm.decontamination import find_contained_items
from reviewlens.llm.simhash import group_near_copies
from reviewlens.sources.tables import read_table


def test_each_stage_takes_effect(spark, sf_tiny):
    docs = read_table(spark, sf_tiny, "documents")
    corpus = corpus_pipeline.run(spark, sf_tiny)
    assert corpus.columns == [*docs.columns, "shard"]
    kept = corpus.drop("shard").distinct().cache()
    assert 0 < kept.count() < docs.count() and kept.exceptAll(docs).count() == 0
    assert corpus.groupBy("doc_id").count().where("count > 2").count() == 0
    assert group_near_copies(kept).where("doc_id <> component_id").count() == 0
    assert find_contained_items(kept, read_table(spark, sf_tiny, "benchmark")).count() == 0
