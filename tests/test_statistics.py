"""Statistics on small hand-built samples, including the awkward cases."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skylark.operators import stats
from skylark.plans import statistics
from skylark.sources import lines as line_io

SAMPLE = [13, 14, 55, 11, 67, 90, 25, 56, 78, 45, 23, 45, 67, 98, 19, 1, 2, 99, 12, 24]


def values(spark, xs, source="s"):
    return spark.createDataFrame([(source, i + 1, x) for i, x in enumerate(xs)], "source string, line_no long, value long")


def test_summary_of_twenty_integers(spark):
    r = stats.summarize(values(spark, SAMPLE), exact=True).first()
    assert (r["n"], int(r["sum"]), r["min"], r["max"], int(r["range"])) == (20, 844, 1, 99, 98)
    assert r["mean"] == pytest.approx(42.2)
    assert r["variance"] == pytest.approx(1046.694737, abs=1e-6)
    assert r["stddev"] == pytest.approx(32.352662, abs=1e-6)


def test_type6_quartiles(spark):
    got = {r["p"]: r["value"] for r in stats.percentiles(values(spark, SAMPLE)).collect()}
    assert got == pytest.approx({0.25: 13.25, 0.5: 35.0, 0.75: 67.0})


@pytest.mark.parametrize("xs,want", [([7], [7, 7, 7]), ([1, 3], [1, 2, 3]), ([5, 5, 5, 5], [5, 5, 5])])
def test_type6_small_samples(spark, xs, want):
    got = sorted(stats.percentiles(values(spark, xs)).collect(), key=lambda r: r["p"])
    assert [r["value"] for r in got] == pytest.approx(want)


def test_percentiles_match_brute_force_with_few_buckets(spark):
    import random

    rng = random.Random(7)
    groups = {"a": [rng.randint(-50, 50) for _ in range(301)], "b": [rng.randint(0, 3) for _ in range(40)],
              "c": [2_000_000_000 + rng.randint(0, 9) for _ in range(17)]}
    rows = [(g, i, x) for g, xs in groups.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "source string, line_no long, value long")
    ps = (0.1, 0.25, 0.5, 0.75, 0.9)
    got = {(r["source"], r["p"]): r["value"] for r in stats.percentiles(df, "value", ps, ["source"], buckets=4).collect()}
    for g, xs in groups.items():
        xs = sorted(xs)
        n = len(xs)
        for p in ps:
            h = min(max(p * (n + 1), 1), n)
            lo, hi = int(h // 1), -int(-h // 1)
            want = xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])
            assert got[(g, p)] == pytest.approx(want, rel=0, abs=0.01), (g, p)


def test_ranks_are_the_same_for_every_number_of_buckets(spark):
    df = values(spark, [x * x % 101 for x in range(400)])
    ranked = lambda buckets: [tuple(r) for r in stats.rank_values(df, "value", buckets=buckets).orderBy("value").collect()]
    want, total = [], 0
    for value, n in sorted(Counter(x * x % 101 for x in range(400)).items()):
        total += n
        want.append((value, n, total))
    assert [ranked(b) for b in (1, 2, 7, 64, 300)] == [want] * 5


def test_rank_values_running_count(spark):
    df = values(spark, [3, 1, 3, 2, 3, 1])
    got = [(r["value"], r["n"], r["cum_n"]) for r in stats.rank_values(df, "value", buckets=2).orderBy("value").collect()]
    assert got == [(1, 2, 2), (2, 1, 3), (3, 3, 6)]


def test_merged_moments_equal_direct_statistics_for_any_split(spark):
    first, last = SAMPLE[:10], SAMPLE[10:]
    df = values(spark, first, "first").unionByName(values(spark, last, "last"))
    parts = {r["source"]: r for r in stats.moments(df, "value", ["source"], exact=True).collect()}
    assert (parts["first"]["n"], int(parts["first"]["sum"]), int(parts["first"]["sum_sq"])) == (10, 454, 27970)
    assert parts["first"]["m2"] == pytest.approx(7358.4)
    assert parts["last"]["m2"] == pytest.approx(12324.0)
    merged = stats.merge_moments(stats.moments(df, "value", ["source"], exact=True)).first()
    assert merged["variance"] == pytest.approx(1046.694737, abs=1e-6)
    assert (merged["n"], int(merged["sum"]), merged["min"], merged["max"], int(merged["range"])) == (20, 844, 1, 99, 98)


def test_sums_do_not_overflow(spark):
    r = stats.summarize(values(spark, [2_000_000_000, 2_000_000_000]), exact=True).first()
    assert int(r["sum"]) == 4_000_000_000
    big = values(spark, [9_223_372_036_854_775_807, 9_223_372_036_854_775_807, -9_223_372_036_854_775_808])
    r = stats.summarize(big, exact=True).first()
    assert int(r["range"]) == 2**64 - 1


def test_single_value_has_null_variance(spark):
    r = stats.summarize(values(spark, [7]), exact=True).first()
    assert r["variance"] is None and r["stddev"] is None


def test_large_mean_small_spread_keeps_variance(spark):
    xs = [1e9 + d for d in (0.1, 0.2, 0.3, 0.4, 0.5)]
    df = spark.createDataFrame([("s", float(x)) for x in xs], "source string, value double")
    assert stats.summarize(df).first()["variance"] == pytest.approx(0.025, rel=1e-6)
    halves = df.withColumn("source", F.when(F.col("value") < 1e9 + 0.25, "a").otherwise("b"))
    merged = stats.merge_moments(stats.moments(halves, "value", ["source"])).first()
    assert merged["variance"] == pytest.approx(0.025, rel=1e-6)


def test_all_negative_observations(spark):
    lines = spark.createDataFrame(
        [("f", 1, "a -1.5"), ("f", 2, "b\t-2.5"), ("f", 3, "c   -5.0 ignored"), ("f", 4, "a"), ("f", 5, " a 1.5")],
        "source string, line_no long, line string",
    )
    valid, invalid = line_io.read_observations(lines)
    assert sorted(r["line_no"] for r in invalid.collect()) == [4, 5]
    m = stats.moments(valid).first()
    assert (m["n"], m["sum"], m["min"], m["max"], m["sum_sq"]) == (3, -9.0, -5.0, -1.5, 33.5)
    s = stats.summarize(valid).first()
    assert (s["mean"], s["variance"]) == pytest.approx((-3.0, 3.25))


def test_integer_line_rules(spark):
    # Made-up lines covering valid and invalid forms.
    raw = ["0042", " +7\r", "\t-3  ", "1.5", "", "  ", "1,024", "NaN", "0x1F", "1e3", "１２",
           "−5", "9223372036854775807", "9223372036854775808", "-9223372036854775808", "7\n"]
    lines = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(raw)], "source string, line_no long, line string")
    valid, invalid = line_io.read_integers(lines)
    got = {r["line_no"]: r["value"] for r in valid.collect()}
    assert got == {1: 42, 2: 7, 3: -3, 13: 9223372036854775807, 15: -9223372036854775808}
    assert valid.count() + invalid.count() == len(raw)
    with pytest.raises(line_io.InvalidInputError, match="f 4"):
        line_io.read_integers_strict(lines)


def test_strict_read_of_clean_lines(spark):
    lines = spark.createDataFrame([("f", 1, "0042"), ("f", 2, " +7\r")], "source string, line_no long, line string")
    assert sorted(r["value"] for r in line_io.read_integers_strict(lines).collect()) == [7, 42]


def test_approx_quartiles_keep_large_integers(spark):
    got = stats.approx_percentiles(values(spark, [9007199254740993]), "value", by=["source"]).collect()
    assert [(r["p"], r["value"]) for r in got] == [(p, 9007199254740993) for p in (0.25, 0.5, 0.75)]


def test_outliers_lie_outside_the_fences(spark):
    rows = [("a", i, "x", float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 100])] + [("b", 1, "x", 7.0)]
    found = statistics.outliers(spark.createDataFrame(rows, "source string, line_no long, label string, value double")).collect()
    # Ranks 1.75 and 5.25 of six values: quartiles 1.75 and 28.75.
    assert [(r["value"], r["lower"], r["upper"]) for r in found] == [(100.0, -38.75, 69.25)]


def test_observation_number_rules(spark):
    raw = ["a 1", "a -2.5", "a +3e2", "a 1E-3", "a NaN", "a inf", "a Infinity", "a 1,5", "a 0x10",
           "a 12..4", "a --1", "a 1e999", "", "a", "ü-sensor \t 30.285", "a .5", "a 5."]
    lines = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(raw)], "source string, line_no long, line string")
    valid, _ = line_io.read_observations(lines)
    got = {r["line_no"]: (r["label"], r["value"]) for r in valid.collect()}
    assert got == {1: ("a", 1.0), 2: ("a", -2.5), 3: ("a", 300.0), 4: ("a", 0.001), 15: ("ü-sensor", 30.285)}


def test_approx_quartiles_within_rank_error(spark):
    import random

    rng = random.Random(3)
    xs = [int(rng.paretovariate(1.2)) for _ in range(5000)]
    df = values(spark, xs)
    xs.sort()
    for r in stats.approx_percentiles(df, "value", (0.25, 0.5, 0.75), ["source"]).collect():
        below = xs.index(r["value"])
        last = len(xs) - xs[::-1].index(r["value"])
        target = r["p"] * len(xs)
        assert below - 0.01 * len(xs) <= target <= last + 0.01 * len(xs)
