"""reviewlens: review search and product recommendation as Spark DataFrame jobs.

Operators take and return DataFrames (or Columns) and stay inside Spark SQL and
MLlib, so Catalyst plans them and they scale with the cluster. The package is
laid out by role:

- ``sources``    readers and writers for raw review JSON Lines, rating CSV lines,
                 search hits and recommendation exports
- ``functions``  Column expressions: text cleaning, tokenising, cosine scores
- ``operators``  table operators: current reviews, TF-IDF index and search,
                 sampling, recommender, word and sentence vectors, sketches
- ``plans``      runnable jobs of ``(spark, data_dir)`` that read the input
                 tables, run an operator chain and return its result
- ``streaming``  Structured Streaming versions of the ingest and serving jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
