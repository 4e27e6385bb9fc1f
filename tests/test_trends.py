"""City resolution, sliding windows, leaderboards and the live feed on hand-built posts.

The posts below are made up for the tests; each covers one branch of city resolution.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from skylark.functions.cities import city_of
from skylark.operators import ranking, windows
from skylark.plans import trends
from skylark.sources import versions
from skylark.streaming import outputs
from skylark.streaming import top_cities as live
from skylark.streaming.feed import POSTS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
NO_PLACE = None
NO_USER = "no user"
PLACE = {"id": "p", "full_name": None, "country_code": "XX", "place_type": "city"}

# (status_id, seconds after T0, place full name or None, user location / NO_USER, city)
STATUSES = [
    (1, 0, "Paris", "London", "Paris"),
    (2, 1, NO_PLACE, "London", "London"),
    (3, 1, "Kansas City, MO", "Paris", "Unknown"),
    (4, 3, NO_PLACE, "Paris", "Paris"),
    (5, 4, NO_PLACE, "", "Unknown"),
    (6, 5, NO_PLACE, NO_USER, "Unknown"),
    (7, 6, NO_PLACE, None, "Unknown"),
    (8, 7, NO_PLACE, "Zürich", "Unknown"),
    (9, 8, NO_PLACE, "London", "London"),
    (10, 9, NO_PLACE, "paris", "paris"),
    (11, 10, NO_PLACE, "Paris", "Paris"),
    (12, 59, NO_PLACE, "Tokyo", "Tokyo"),
]


def post_rows(statuses=STATUSES, delay_s=0.5):
    rows = []
    for sid, t, place, loc, _ in statuses:
        created = T0 + dt.timedelta(seconds=t)
        rows.append((
            sid, created, created + dt.timedelta(seconds=delay_s), f"post {sid}", "en",
            None if place is None else {**PLACE, "full_name": place},
            None if loc == NO_USER else {"id": sid, "screen_name": "u", "location": loc, "followers_count": 1},
        ))
    return rows


def posts(spark, statuses=STATUSES, delay_s=0.5):
    return spark.createDataFrame(post_rows(statuses, delay_s), POSTS_SCHEMA)


def secs(ts):
    return int((ts.replace(tzinfo=dt.timezone.utc) - T0).total_seconds())


def test_city_resolution(spark):
    got = {r["status_id"]: r["city"] for r in posts(spark).select("status_id", city_of().alias("city")).collect()}
    assert got == {s[0]: s[4] for s in STATUSES}


def test_odd_locations_are_unknown(spark):
    odd = ["Paris\n", " Paris", "Paris ", "Par is", "Zu​rich", "Tokyo🌧️", "Unknown", "ab12"]
    rows = [(i, 0, NO_PLACE, loc, None) for i, loc in enumerate(odd)]
    got = [r["city"] for r in posts(spark, rows).select(city_of().alias("city")).orderBy("status_id").collect()]
    assert got == ["Unknown"] * 6 + ["Unknown", "ab12"]


def test_sliding_windows_and_leaderboard(spark):
    counts = windows.sliding_counts(posts(spark).select("created_at", city_of().alias("city")), ["city"], "created_at")
    assert counts.agg(F.sum("n")).first()[0] == 5 * len(STATUSES)
    board = ranking.leaderboard(counts, k=20).filter(F.col("window_start") == F.lit(T0)).orderBy("rank").collect()
    assert [(r["rank"], r["city"], r["n"]) for r in board] == [
        (1, "Unknown", 5), (2, "London", 2), (3, "Paris", 2), (4, "paris", 1)]
    totals = {secs(r["window_start"]): (r["n_statuses"], r["n_cities"], r["n_groups"])
              for r in ranking.window_totals(counts).collect()}
    assert totals[0] == (10, 4, 3) and totals[2] == (8, 4, 3)
    groups = {(secs(r["window_start"]), r["n"]): r["cities"] for r in ranking.tie_groups(counts).collect()}
    assert groups[(0, 2)] == ["London", "Paris"]
    lines = {(secs(r["window_start"]), r["n"]): r["line"] for r in trends.snapshot_lines(counts).collect()}
    assert lines[(0, 2)] == "(2,LondonParis)"
    report = {(secs(r["window_start"]), r["line_no"]): r["line"] for r in trends.report_lines(counts).collect()}
    assert report[(0, 0)] == "These are the current top tweeting cities: (4 total):"
    assert report[(0, 1)] == "Unknown (5 tweets)"


def test_windows_start_on_multiples_of_the_slide(spark):
    counts = windows.sliding_counts(posts(spark).select("created_at", city_of().alias("city")), ["city"], "created_at")
    starts = {secs(r["window_start"]) for r in counts.collect()}
    assert min(starts) == -8 and all(s % 2 == 0 for s in starts)
    assert all((r["window_end"] - r["window_start"]).total_seconds() == 10 for r in counts.collect())


def test_late_rows_use_whole_milliseconds(spark):
    rows = post_rows([(1, 0, NO_PLACE, "A", "A")], delay_s=10.0) + post_rows([(2, 0, NO_PLACE, "A", "A")], delay_s=10.0005)
    df = spark.createDataFrame(rows, POSTS_SCHEMA)
    late = outputs.late_rows(df, 10).collect()
    assert [(r["status_id"], r["delay_ms"]) for r in late] == [(2, 10000)]


def test_snapshot_folders_are_replaced_per_window(spark):
    out = tempfile.mkdtemp(prefix="snap-")
    counts = windows.sliding_counts(posts(spark).select("created_at", city_of().alias("city")), ["city"], "created_at")
    lines = trends.snapshot_lines(counts)
    outputs.write_snapshots(lines, out)
    folders = sorted(f for f in os.listdir(out) if f.startswith("window="))
    assert len(folders) == counts.select("window_start").distinct().count()
    assert "window=20240101T000000" in folders
    first = lines.filter(F.col("window_start") == F.lit(T0))
    outputs.write_snapshots(first.withColumn("line", F.lit("(0,)")), out)
    assert sorted(f for f in os.listdir(out) if f.startswith("window=")) == folders
    back = outputs.read_snapshots(spark, out)
    assert {r["line"] for r in back.filter(F.col("window_start") == F.lit(T0)).collect()} == {"(0,)"}
    assert back.count() == lines.count() - first.count() + first.count()


def write_feed_file(spark, landing, rows):
    spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def run_stream(spark, landing, root):
    for q in live.start_city_stream(spark, landing, root, available_now=True, max_files_per_trigger=1):
        q.awaitTermination()


def test_stream_emits_closed_windows_once_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    landing, out = f"{root}/landing", f"{root}/out"
    write_feed_file(spark, landing, post_rows(STATUSES[:6]))
    write_feed_file(spark, landing, post_rows(STATUSES[6:]))
    run_stream(spark, landing, out)
    paths = live.CityStreamPaths(out)
    counts = live.read_counts(spark, out)
    assert counts.count() == 32
    assert sorted({secs(r["window_start"]) for r in counts.collect()}) == list(range(-8, 12, 2))
    board = live.read_leaderboard(spark, out).filter(F.col("window_start") == F.lit(T0))
    assert [(r["city"], r["n"]) for r in board.orderBy("rank").collect()] == [
        ("Unknown", 5), ("London", 2), ("Paris", 2), ("paris", 1)]
    report = {(secs(r["window_start"]), r["line_no"]): r["line"] for r in live.read_report(spark, out).collect()}
    assert report[(0, 0)] == "These are the current top tweeting cities: (4 total):"
    assert report[(0, 2)] == "London (2 tweets)"
    messages = {secs(r["window_start"]): r["message"] for r in outputs.read_outbox(spark, paths.outbox).collect()}
    assert messages[0] == "10 is the total number of tweets analyzed"
    assert live.read_snapshots(spark, paths.root).select("window_start").distinct().count() >= 10
    # A restart with a post whose windows are already closed adds nothing.
    write_feed_file(spark, landing, post_rows([(13, 2, NO_PLACE, "Paris", "Paris")]))
    run_stream(spark, landing, out)
    assert live.read_counts(spark, out).count() == 32
    totals = {secs(r["window_start"]): r["n_statuses"] for r in live.read_totals(spark, out).collect()}
    assert totals[0] == 10
    # A late arrival goes to the late table instead of the counts.
    write_feed_file(spark, landing, post_rows([(14, 60, NO_PLACE, "Oslo", "Oslo")], delay_s=30))
    run_stream(spark, landing, out)
    late = spark.read.parquet(paths.late).collect()
    assert [(r["status_id"], r["delay_ms"]) for r in late] == [(14, 30000)]


def test_stream_word_count_resumes_without_double_counting(spark):
    root = tempfile.mkdtemp(prefix="words-")
    landing, out = f"{root}/landing", f"{root}/out"
    write_feed_file(spark, landing, post_rows(STATUSES[:3]))
    live.start_word_count_stream(spark, landing, out, available_now=True).awaitTermination()
    write_feed_file(spark, landing, post_rows(STATUSES[3:]))
    live.start_word_count_stream(spark, landing, out, available_now=True).awaitTermination()
    got = {r["word"]: r["n"] for r in live.read_word_counts(spark, out).collect()}
    assert got["post"] == len(STATUSES)
    assert got["1"] == 1 and got["12"] == 1


def test_merged_word_counts_stay_current(spark):
    root = tempfile.mkdtemp(prefix="merged-")
    landing, out = f"{root}/landing", f"{root}/out"
    for rows in (STATUSES[:3], STATUSES[3:7], STATUSES[7:]):
        write_feed_file(spark, landing, post_rows(rows))
        live.start_word_count_stream(spark, landing, out, available_now=True, merge_every=2).awaitTermination()
    got = {r["word"]: r["n"] for r in live.read_word_counts(spark, out).collect()}
    assert got == {"post": len(STATUSES), **{str(s[0]): 1 for s in STATUSES}}
    merged = spark.read.parquet(versions.current_folder(spark, live.CityStreamPaths(out).merged_words))
    assert merged.where("word = 'post'").first()["n"] == 7


def test_stream_can_track_keywords(spark):
    root = tempfile.mkdtemp(prefix="tracked-")
    landing, out = f"{root}/landing", f"{root}/out"
    rows = post_rows(STATUSES)
    # Made-up post texts: only two mention the tracked term.
    rows = [(r[0], r[1], r[2], "Storm coming" if r[0] in (2, 9) else r[3], *r[4:]) for r in rows]
    write_feed_file(spark, landing, rows)
    for q in live.start_city_stream(spark, landing, out, available_now=True, keywords=["storm"]):
        q.awaitTermination()
    board = live.read_leaderboard(spark, out).filter(F.col("window_start") == F.lit(T0)).collect()
    assert [(r["city"], r["n"]) for r in board] == [("London", 2)]


def test_a_post_dated_ahead_closes_no_window(spark):
    root = tempfile.mkdtemp(prefix="ahead-")
    landing, out = f"{root}/landing", f"{root}/out"
    ahead = post_rows([(99, 86_400, NO_PLACE, "Oslo", "Oslo")], delay_s=-86_395)
    for rows in (post_rows(STATUSES[:4]) + ahead, post_rows(STATUSES[4:])):
        write_feed_file(spark, landing, rows)
    run_stream(spark, landing, out)
    totals = {secs(r["window_start"]): r["n_statuses"] for r in live.read_totals(spark, out).collect()}
    assert totals[0] == 10
    assert [(r["status_id"], r["delay_ms"]) for r in live.read_early(spark, out).collect()] == [(99, -86_395_000)]
    assert live.read_late(spark, out).count() == 0
