"""Line files in and out: reading lines, compacting many small files, report layouts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from skylark.operators import stats
from skylark.plans.statistics import BASIC_METRICS, report
from skylark.sources import lines as line_io
from skylark.sources.sinks import compact_text


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)


def test_read_lines_of_a_folder(spark):
    d = tempfile.mkdtemp(prefix="lines-")
    write_files(d, {"a.txt": "one\ntwo\n", "b.txt": "three"})
    got = sorted(r["line"] for r in line_io.read_lines(spark, d).collect())
    assert got == ["one", "three", "two"]


def test_compaction_keeps_lines_and_source(spark):
    root = tempfile.mkdtemp(prefix="compact-")
    files = {f"f{i}.txt": f"line {i}\nshared\n" for i in range(30)}
    write_files(f"{root}/src", files)
    compact_text(spark, f"{root}/src", f"{root}/dst", num_files=2)
    written = [p for p in os.listdir(f"{root}/dst") if p.startswith("part-")]
    assert len(written) <= 2
    got = Counter(r["line"] for r in line_io.read_lines(spark, f"{root}/dst").collect())
    assert got == Counter(line for body in files.values() for line in body.splitlines())
    assert sorted(os.listdir(f"{root}/src")) == sorted(files)


def test_basic_report_layout(spark):
    df = spark.createDataFrame([("s", v) for v in (1, 2, 3, 4)], "source string, value long")
    rows = report(stats.summarize(df, by=["source"], exact=True), BASIC_METRICS, ["source"]).collect()
    assert [(r["position"], r["metric"]) for r in rows] == [(i + 1, m) for i, (m, _) in enumerate(BASIC_METRICS)]
    assert {r["metric"]: r["value"] for r in rows}["range"] == 3.0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=1, max_size=60),
       st.sampled_from([0.05, 0.25, 0.5, 0.75, 0.95]))
def test_percentile_matches_brute_force(spark, xs, p):
    df = spark.createDataFrame([(x,) for x in xs], "value long")
    got = stats.percentiles(df, "value", (p,), buckets=3).first()["value"]
    ys = sorted(xs)
    n = len(ys)
    h = min(max(p * (n + 1), 1), n)
    lo, hi = int(h // 1), -int(-h // 1)
    want = ys[lo - 1] + (h - lo) * (ys[hi - 1] - ys[lo - 1])
    assert abs(got - want) <= 1e-9 * max(1.0, abs(want))
