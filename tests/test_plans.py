"""Plan shape: scans read only needed columns, no Python runs per row, top-k is partial,
and approximate answers stay within their stated error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skylark.plans import corpus, statistics, trends
from skylark.operators import windows
from skylark.functions.cities import city_of


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL = [trends.top_cities_backfill, trends.keyword_top_cities, trends.approx_window_city_count,
       trends.city_distinctive_terms, trends.posts_per_user_quartiles, corpus.top_terms_per_document,
       corpus.term_frequency, statistics.quartiles_by_source, statistics.merged_moments,
       statistics.observation_summary, corpus.handoff_import]


@pytest.mark.parametrize("job", ALL, ids=lambda j: j.__name__)
def test_no_python_udf(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_city_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(trends.top_cities_backfill(spark, f"{data_dir}/sf0.001"))
    schema = text[text.index("ReadSchema: ") :].split("\n")[0]
    assert "created_at" in schema and "full_name" in schema and "location" in schema
    assert "text" not in schema and "received_at" not in schema and "screen_name" not in schema


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    text = plan(trends.top_cities_backfill(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text
    text = plan(corpus.top_terms_per_document(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_counts_aggregate_partially_before_the_shuffle(spark, data_dir):
    df = windows.sliding_counts(
        trends.posts(spark, f"{data_dir}/sf0.001").select("created_at", city_of().alias("city")), ["city"], "created_at"
    )
    assert "partial_count" in plan(df)


@pytest.mark.parametrize("job, scans", [(corpus.tfidf_document_norm, 2), (trends.leaderboard_report, 1)], ids=lambda x: getattr(x, "__name__", str(x)))
def test_counts_are_made_once(spark, data_dir, job, scans):
    df = job(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == scans


def test_approx_city_count_error(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    approx = trends.approx_window_city_count(spark, base)
    exact = trends.window_totals(spark, base).select("window_start", "n_cities")
    joined = approx.join(exact, "window_start").collect()
    assert joined
    small = [r for r in joined if r["n_cities"] <= 20]
    assert all(r["n_cities_approx"] == r["n_cities"] for r in small)
    within = [abs(r["n_cities_approx"] - r["n_cities"]) / r["n_cities"] <= 0.05 for r in joined]
    assert sum(within) >= 0.95 * len(within)


def test_approx_quartiles_rank_error_on_stored_files(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    valid = statistics.integers(spark, base)[0]
    ranks = statistics.stats.rank_values(valid, "value", ["source"])
    sizes = valid.groupBy("source").agg(F.count(F.lit(1)).alias("size"))
    got = statistics.approx_quartiles(spark, base).join(ranks, ["source", "value"]).join(sizes, "source")
    for r in got.collect():
        # A value covering positions first..last spans the rank interval [first - 1, last].
        below, last = r["cum_n"] - r["n"], r["cum_n"]
        slack = 0.01 * r["size"]
        assert below - slack <= r["p"] * r["size"] <= last + slack
    assert got.count() == 3 * sizes.count()


def test_distinct_city_sketches_merge_after_partial_aggregation(spark, data_dir):
    text = plan(trends.approx_window_city_count(spark, f"{data_dir}/sf0.001"))
    assert "partial_hll_sketch_agg" in text
