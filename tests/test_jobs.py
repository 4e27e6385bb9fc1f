"""Jobs that write files: the files hold what the returned rows say, in the stated layout."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from skylark.plans import corpus, statistics
from skylark.sources.lines import read_kv


def lines_of(pattern):
    out = []
    for path in sorted(glob.glob(pattern)):
        if os.path.basename(path).startswith("part-"):
            out += open(path, encoding="utf-8").read().splitlines()
    return out


def test_basic_report_one_folder_per_source(spark, data_dir):
    out = tempfile.mkdtemp(prefix="basic-") + "/run"
    rows = statistics.basic_stats_job(spark, f"{data_dir}/sf0.001", out).collect()
    sources = {r["source"] for r in rows}
    assert len(rows) == 8 * len(sources)
    for source in sources:
        report = lines_of(f"{out}/report/source={source}/*")
        assert [line.split("\t")[0] for line in report] == [
            "count", "max", "min", "sum", "mean", "variance", "deviation", "range"]
    assert os.path.isdir(f"{out}/quarantine")


def test_quartile_report_and_stored_moments(spark, data_dir):
    out = tempfile.mkdtemp(prefix="quart-") + "/run"
    rows = statistics.quartile_stats_job(spark, f"{data_dir}/sf0.001", out).orderBy("position").collect()
    assert [r["metric"] for r in rows] == ["count", "mean", "deviation", "min", "max", "range", "p25", "p50", "p75"]
    report = lines_of(f"{out}/report/*")
    assert [line.split("\t")[0] for line in report] == [r["metric"] for r in rows]
    stored = spark.read.parquet(f"{out}/moments")
    assert stored.agg({"n": "sum"}).first()[0] == rows[0]["value"]


def test_observation_reports_in_two_files(spark, data_dir):
    out = tempfile.mkdtemp(prefix="obs-") + "/run"
    rows = statistics.observation_stats_job(spark, f"{data_dir}/sf0.001", out).collect()
    assert sorted(r["position"] for r in rows) == list(range(1, 8))
    assert [line.split("\t")[0] for line in lines_of(f"{out}/totals/*")] == ["count", "max", "min", "sum", "sum_sq"]
    assert [line.split("\t")[0] for line in lines_of(f"{out}/mean_variance/*")] == ["mean", "variance"]


def test_tfidf_stages_are_readable_key_value_files(spark, data_dir):
    out = tempfile.mkdtemp(prefix="tfidf-") + "/run"
    rows = corpus.tfidf_job(spark, f"{data_dir}/sf0.001", out).collect()
    stage1 = lines_of(f"{out}/tf/*")
    stage2 = lines_of(f"{out}/df/*")
    stage3 = lines_of(f"{out}/tfidf/*")
    assert len(stage1) == len(stage2) == len(stage3) == len(rows)
    assert all(line.split("\t")[-1].isdigit() for line in stage1)
    assert all("/" in line.split("\t")[-1] for line in stage2)
    scores = Counter(line.rsplit("\t", 1)[1] for line in stage3)
    assert scores == Counter(r["score"] for r in rows)


def test_tfidf_keeps_awkward_file_names_and_terms(spark):
    names = ["a@b.txt", "tab\there", "50%40", "plain"]
    files = spark.createDataFrame([(name, f"x@y back\\\\slash\\t tab\tin \uffff {i}") for i, name in enumerate(names)], "file_name string, text string")
    out = tempfile.mkdtemp(prefix="tfidf-names-") + "/run"
    rows = corpus.tfidf_stages(spark, files, out).collect()
    want = {(term, name) for i, name in enumerate(names) for term in ("x@y", "back\\\\slash\\t", "tab\tin", "\uffff", str(i))}
    assert {(r["term"], r["doc_id"]) for r in rows} == want and len(rows) == len(want)


def test_tfidf_reads_the_lines_of_each_stage_once(spark, monkeypatch):
    files = spark.createDataFrame([("a", "x y x"), ("b", "x"), ("c", "")], "file_name string, text string")
    read, parsed = corpus.read_term_rows, spark.sparkContext.accumulator(0)

    def counted(spark, path):
        count = F.udf(lambda term: parsed.add(1) or term)
        valid, invalid = read(spark, path)
        return valid.withColumn("term", count("term")), invalid

    monkeypatch.setattr(corpus, "read_term_rows", counted)
    rows = corpus.tfidf_stages(spark, files, tempfile.mkdtemp(prefix="tfidf-once-") + "/run").collect()
    assert {(r["term"], r["doc_id"], r["n"], r["total"], r["doc_freq"]) for r in rows} == {
        ("x", "a", 2, 3, 2), ("y", "a", 1, 1, 1), ("x", "b", 1, 3, 2)}
    assert parsed.value == 2 * len(rows)


def test_tfidf_of_files_without_terms_is_empty(spark):
    for texts in ([], [("a", ""), ("b", " \n")]):
        files = spark.createDataFrame(texts, "file_name string, text string")
        assert corpus.tfidf_stages(spark, files, tempfile.mkdtemp(prefix="tfidf-none-") + "/run").collect() == []


def test_compaction_keeps_the_multiset_of_lines(spark, data_dir):
    out = tempfile.mkdtemp(prefix="compact-") + "/run"
    back = corpus.compact_corpus_lines(spark, f"{data_dir}/sf0.001", num_files=3, out_dir=out)
    written = [p for p in os.listdir(out) if p.startswith("part-")]
    assert 1 <= len(written) <= 3
    want = Counter(r["line"] for r in corpus.corpus_lines(spark, f"{data_dir}/sf0.001").collect())
    assert Counter(r["line"] for r in back.collect()) == want


def test_lines_are_tested_and_cut_once(spark):
    lines = spark.createDataFrame([("a@b\t1/2",), ("a@b\t3/2",), ("a@b",)], "value string")
    lines = lines.selectExpr("value AS line", "'f' AS file", "1L AS line_no").where("length(line) > 0")
    valid, invalid = read_kv(lines)
    assert [tuple(row) for row in valid.collect()] == [("f", 1, "a", "b", 1, 2)] and invalid.count() == 2
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
