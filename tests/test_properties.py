"""Properties that hold for any input: totals add up and results do not depend on how
Spark partitions the work."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skylark.operators import stats, text
from skylark.plans import corpus, statistics, trends

from compare import assert_same_rows


@pytest.mark.parametrize(
    "job", [trends.top_cities_backfill, statistics.quartiles_by_source, corpus.top_terms_per_document,
            trends.window_totals],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, data_dir, job):
    base = f"{data_dir}/odd"
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        df = job(spark, base)
        results.append(df.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(df.columns, *results)


def test_word_counts_sum_to_the_token_count(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/odd/corpus_files.parquet")
    total = text.word_count(files).agg(F.sum("n")).first()[0]
    tokens = text.tokens(files).count()
    assert total == tokens


def test_sliding_counts_sum_to_five_times_the_posts(spark, data_dir):
    base = f"{data_dir}/odd"
    total = trends.sliding_city_counts(spark, base).agg(F.sum("n")).first()[0]
    assert total == 5 * spark.read.parquet(f"{base}/posts.parquet").count()


def test_frequency_table_holds_the_same_multiset(spark, data_dir):
    base = f"{data_dir}/odd"
    valid = statistics.integers(spark, base)[0]
    freq = statistics.value_frequency(spark, base)
    assert freq.agg(F.sum("n")).first()[0] == valid.count()
    ranks = statistics.value_ranks(spark, base)
    top = ranks.groupBy("source").agg(F.max("cum_n").alias("m")).join(
        valid.groupBy("source").count(), "source")
    assert all(r["m"] == r["count"] for r in top.collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merged_moments_equal_direct_for_random_splits(spark, seed):
    rng = random.Random(seed)
    xs = [rng.randint(-10**12, 10**12) for _ in range(200)]
    parts = [rng.randrange(1 + seed * 3) for _ in xs]
    df = spark.createDataFrame([(f"s{p}", x) for p, x in zip(parts, xs)], "source string, value long")
    merged = stats.merge_moments(stats.moments(df, "value", ["source"], exact=True)).first()
    direct = stats.summarize(df, exact=True).first()
    for key in ("n", "sum", "min", "max", "range"):
        assert merged[key] == direct[key]
    assert merged["variance"] == pytest.approx(direct["variance"], rel=1e-9)
