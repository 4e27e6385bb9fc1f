"""skylark: post-feed trends, corpus term statistics and sample statistics on Spark.

The package is organised by role:

* ``skylark.functions``  Column expressions (city resolution, tokenisers, number parsers, formats).
* ``skylark.sources``    Table and line-file readers, key/value sinks, compaction.
* ``skylark.operators``  DataFrame -> DataFrame operators (sliding counts, ranking, TF-IDF,
                         mergeable moments, exact and approximate percentiles).
* ``skylark.plans``      End-to-end jobs over stored tables, each a function of ``(spark, base_dir)``.
* ``skylark.streaming``  Structured Streaming versions of the feed jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
