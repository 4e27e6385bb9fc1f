"""Tokenising, word counts, TF-IDF and key/value hand-offs on small hand-built inputs."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from skylark.operators import text
from skylark.plans import corpus as corpus_jobs
from skylark.sources import lines as line_io

DOCS = [("d1", "cat cat dog\nfish"), ("d2", "cat  bird."), ("d3", "bird a@b.org"), ("d4", "")]


def docs(spark, rows=DOCS):
    return spark.createDataFrame(rows, "doc_id string, text string")


def test_word_count_keeps_case_and_punctuation(spark):
    lines = spark.createDataFrame(
        [("red red  Red\tred.",), ("",), (" blue-green :) red ",), (None,)], "text string"
    )
    got = {r["word"]: r["n"] for r in text.word_count(lines).collect()}
    assert got == {"red": 3, "Red": 1, "red.": 1, "blue-green": 1, ":)": 1}


def test_token_positions(spark):
    df = spark.createDataFrame([(1, " a\tb\r\nc "), (2, "   "), (3, "")], "status_id long, text string")
    got = [(r["status_id"], r["position"], r["token"]) for r in text.tokens(df, keep=("status_id",), with_position=True).collect()]
    assert sorted(got) == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c")]


def test_term_rules(spark):
    rows = [("x", "to To. to\tbe ^[a-zA-Z] a^[a-zA-Z]b   \x0b x\r\ny")]
    got = {r["term"]: r["n"] for r in text.term_counts(docs(spark, rows)).collect()}
    assert got == {"to": 1, "To.": 1, "to\tbe": 1, "ab": 1, "x": 1, "y": 1}


def test_letters_only_terms(spark):
    rows = [("x", "Cat. naïve a@b.org 123 !!")]
    got = {r["term"]: r["n"] for r in text.term_counts(docs(spark, rows), letters=True).collect()}
    assert got == {"Cat": 1, "nave": 1, "aborg": 1}


@pytest.mark.parametrize(
    "norm,expected",
    [
        ("term", {("cat", "d1"): 0.200687, ("cat", "d2"): 0.100343, ("dog", "d1"): 0.602060,
                  ("fish", "d1"): 0.602060, ("bird.", "d2"): 0.602060, ("bird", "d3"): 0.602060,
                  ("a@b.org", "d3"): 0.602060}),
        ("document", {("cat", "d1"): 0.150515, ("cat", "d2"): 0.150515, ("dog", "d1"): 0.150515,
                      ("fish", "d1"): 0.150515, ("bird.", "d2"): 0.301030, ("bird", "d3"): 0.301030,
                      ("a@b.org", "d3"): 0.301030}),
    ],
)
def test_tfidf_both_norms(spark, norm, expected):
    d = docs(spark)
    scored = text.tfidf(text.term_counts(d), text.corpus_size(d), norm=norm)
    got = {(r["term"], r["doc_id"]): r["tfidf"] for r in scored.collect()}
    assert got == pytest.approx(expected, abs=1e-6)


def test_tf_sums_to_one(spark):
    counts = text.term_counts(docs(spark))
    by_term = text.term_frequency(counts, "term").groupBy("term").agg(F.sum("tf").alias("s"))
    assert all(math.isclose(r["s"], 1.0) for r in by_term.collect())
    by_doc = text.term_frequency(counts, "document").groupBy("doc_id").agg(F.sum("tf").alias("s"))
    assert all(math.isclose(r["s"], 1.0) for r in by_doc.collect())


def test_term_in_every_document_scores_zero(spark):
    d = docs(spark, [("a", "x y"), ("b", "x")])
    scored = {(r["term"], r["doc_id"]): r["tfidf"] for r in text.tfidf(text.term_counts(d), text.corpus_size(d)).collect()}
    assert scored[("x", "a")] == 0.0 and scored[("x", "b")] == 0.0
    assert scored[("y", "a")] == pytest.approx(math.log10(2))


def test_corpus_lines_breaks(spark):
    files = spark.createDataFrame(
        [("a", "one\r\ntwo\rthree\n"), ("b", ""), ("c", "\n"), ("d", "x\n\ny"), ("e", "tab\there ")],
        "file_name string, text string",
    )
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in line_io.corpus_lines(files).collect())
    assert got == [("a", 1, "one"), ("a", 2, "two"), ("a", 3, "three"), ("c", 1, ""),
                   ("d", 1, "x"), ("d", 2, ""), ("d", 3, "y"), ("e", 1, "tab\there ")]


def test_term_rows_round_trip_with_tabs_and_at_signs(spark):
    out = tempfile.mkdtemp(prefix="kv-")
    counts = spark.createDataFrame(
        [("a\tb", "d1", 2), ("x@y.org", "d2", 1), ("back\\slash\\t", "d3", 5)], "term string, doc_id string, n long"
    )
    corpus_jobs.term_rows_lines(counts).write.mode("overwrite").text(f"{out}/rows")
    valid, invalid = corpus_jobs.read_term_rows(spark, f"{out}/rows")
    assert invalid.count() == 0
    assert sorted((r["term"], r["doc_id"], r["n"]) for r in valid.collect()) == sorted(
        (r["term"], r["doc_id"], r["n"]) for r in counts.collect()
    )


def test_kv_line_rules(spark):
    # Made-up hand-off lines: valid and malformed.
    raw = ["t@d\t3", "a@b.org@doc\t2/5", "t@d\t0", "t@d\t3/2", "t@d\t3/0", "no tab", "@d\t1", "t@\t1",
           "t@d\t-1", "t@d\t1/2/3", "t@d\tx", "x\ty@d\t1", "t\t@d\t1", "t@d\t99999999999999999999"]
    lines = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(raw)], "file string, line_no long, line string")
    valid, invalid = line_io.read_kv(lines)
    got = {r["line_no"]: (r["term"], r["doc_id"], r["n"], r["total"]) for r in valid.collect()}
    assert got == {1: ("t", "d", 3, None), 2: ("a@b.org", "doc", 2, 5)}
    assert valid.count() + invalid.count() == len(raw)


def test_kv_lines_are_cut_without_counting_characters(spark):
    # Made-up lines: wide characters, two slashes in a term, a null line, an empty one.
    raw = ["é✓/a/b@d€\t7/12", "😀@x@d\t3", "@@d\t1", None, "", "t@d\t5/", "t@d\t1\t2"]
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(raw)], "file string, line_no long, line string")
    valid, invalid = line_io.read_kv(lines)
    assert sorted((r["line_no"], r["term"], r["doc_id"], r["n"], r["total"]) for r in valid.collect()) == [
        (0, "é✓/a/b", "d€", 7, 12), (1, "😀@x", "d", 3, None), (2, "@", "d", 1, None)]
    assert sorted(r["line_no"] for r in invalid.collect()) == [3, 4, 5, 6]
    assert "instr(" not in valid._jdf.queryExecution().optimizedPlan().toString()


def test_word_count_files(spark):
    out = tempfile.mkdtemp(prefix="wc-")
    files = spark.createDataFrame([("b a a",), ("c\tb",), ("",)], "text string")
    corpus_jobs.word_count_job(spark, files, f"{out}/counts", replace=False)
    parts = sorted(p for p in os.listdir(f"{out}/counts") if p.startswith("part-"))
    assert len(parts) == 2
    seen = []
    for p in parts:
        words = [line.split("\t")[0] for line in open(f"{out}/counts/{p}", encoding="utf-8").read().splitlines()]
        assert words == sorted(words)
        seen += words
    assert sorted(seen) == ["a", "b", "c"]
    assert {r["word"]: r["n"] for r in corpus_jobs.read_word_counts(spark, f"{out}/counts").collect()} == {"a": 2, "b": 2, "c": 1}
    # An existing folder is refused and left unchanged.
    before = sorted(os.listdir(f"{out}/counts"))
    with pytest.raises(Exception, match="(?i)exists"):
        corpus_jobs.word_count_job(spark, files, f"{out}/counts", replace=False)
    assert sorted(os.listdir(f"{out}/counts")) == before


def test_word_count_takes_the_place_of_earlier_runs_and_deletes_nothing(spark):
    out = tempfile.mkdtemp(prefix="wc-runs-")
    read = lambda: {r["word"]: r["n"] for r in corpus_jobs.read_word_counts(spark, out).collect()}
    with open(f"{out}/_notes", "w", encoding="utf-8") as f:
        f.write("kept")
    corpus_jobs.word_count_job(spark, spark.createDataFrame([("old b",)], "text string"), out)
    assert read() == {"old": 1, "b": 1}
    first = set(os.listdir(out))
    corpus_jobs.word_count_job(spark, spark.createDataFrame([("b b",)], "text string"), out)
    assert read() == {"b": 2}
    assert first < set(os.listdir(out)) and "_notes" in first


def test_read_corpus_dir_keeps_empty_files(spark):
    d = tempfile.mkdtemp(prefix="corpus-")
    for name, body in {"a b.txt": "x y", "Empty.TXT": "", "c+1.md": "z"}.items():
        with open(os.path.join(d, name), "w", encoding="utf-8") as f:
            f.write(body)
    got = sorted((r["doc_id"], r["text"]) for r in line_io.read_corpus_dir(spark, d).collect())
    assert got == [("Empty.TXT", ""), ("a b.txt", "x y"), ("c+1.md", "z")]
