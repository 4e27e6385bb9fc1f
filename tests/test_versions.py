"""Stored tables that are replaced part by part: outputs, leaderboards and distinct posts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from skylark.plans import corpus, trends
from skylark.sources import sinks, versions
from skylark.streaming import distinct_posts
from skylark.streaming import top_cities as live
from skylark.streaming.feed import POSTS_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="versions-")


def test_rewritten_folders_replace_only_themselves(spark):
    out = fresh()
    lines = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3")], "part string, line string")
    sinks.write_partitioned_text(lines, out, "part")
    for text in ("4", "5"):  # twice in quick succession
        sinks.write_partitioned_text(spark.createDataFrame([("a", text)], "part string, line string"), out, "part")
    assert sorted(map(tuple, sinks.read_partitioned_text(spark, out, "part").collect())) == [("a", "5"), ("b", "3")]
    assert sorted(name for name in os.listdir(out) if name.startswith("part=")) == ["part=a", "part=b"]


def test_many_small_folders_take_few_tasks_and_one_file_each(spark):
    out, n = fresh(), 400
    lines = spark.range(2 * n).select((F.col("id") % n).cast("string").alias("part"), F.col("id").cast("string").alias("line"))
    sinks.write_partitioned_text(lines, out, "part")
    written = [name for at, _, names in os.walk(out) if "/part=" in at for name in names]
    assert len(written) == n  # no checksum files, each of which costs a process on a local disk
    context = spark.sparkContext
    context.setJobGroup(out, "read many folders")
    try:
        assert sinks.read_partitioned_text(spark, out, "part").count() == 2 * n
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(out) for stage in tracker.getJobInfo(job).stageIds}
    assert max(tracker.getStageInfo(stage).numTasks for stage in stages if tracker.getStageInfo(stage)) <= 4 * context.defaultParallelism


def test_folder_names_and_lines_are_the_same_in_every_file_system(spark, monkeypatch):
    # Made-up folder values with characters that are escaped in folder names or URIs.
    values = ["a b", "a+b", "50%", "%41", "a:b/c=d", "é✓", "x{y}[z]^'\"#*?\\", "tab\tend\n", "1.0"]
    rows = [(value, line) for value in values for line in ("", "é", "2 ")]
    lines = spark.createDataFrame([*rows, ("a b", None)], "part string, line string")
    folders = []
    for local in (True, False):
        if not local:
            monkeypatch.setattr(sinks, "_local_path", lambda spark, path: None)
        out = f"{fresh()}/with space"
        sinks.write_partitioned_text(lines, out, "part")
        assert sorted(map(tuple, sinks.read_partitioned_text(spark, out, "part").collect())) == sorted([*rows, ("a b", "")])
        folders.append(sorted(name for name in os.listdir(out) if name.startswith("part=")))
        sinks.write_partitioned_text(lines.limit(0), f"{out}/none", "part")
        assert sinks.read_partitioned_text(spark, f"{out}/none", "part").count() == 0
    assert folders[0] == folders[1]


def test_small_folders_are_read_whole_and_cut_into_the_same_lines(spark):
    out = fresh()
    # Made-up lines with breaks inside, which a line reader takes for several lines.
    rows = [("a", ""), ("a", "x\r"), ("a", "y\rz\n\nend"), ("b", ""), ("c", "\n"), ("d", "é ✓")]
    sinks.write_partitioned_text(spark.createDataFrame(rows, "part string, line string"), out, "part")
    found = sinks.read_partitioned_text(spark, out, "part")
    for part in "abcd":
        lines = sorted(row.value for row in spark.read.option("recursiveFileLookup", True).text(f"{out}/part={part}").collect())
        assert sorted(row.value for row in found.where(F.col("part") == part).collect()) == lines
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "binaryFile" in plan and "FileScan text" not in plan


def test_a_write_counts_only_once_published(spark):
    out = fresh()
    with pytest.raises(FileNotFoundError):
        versions.current_folder(spark, out)
    for text in ("a a b", "c"):
        corpus.word_count_job(spark, spark.createDataFrame([(text,)], "text string"), out)
    _, unfinished = versions.new_version(out)
    spark.createDataFrame([("x\t1",)], "value string").write.text(unfinished)
    found = corpus.read_word_counts(spark, versions.current_folder(spark, out)).collect()
    assert [(row.word, row.n) for row in found] == [("c", 1)]


def post(status_id: int, received: float, text: str = "", created: float = 0.0, city: str = "Oslo"):
    """A made-up post, with times in seconds."""
    user = {"id": 1, "screen_name": "u", "location": city, "followers_count": 1}
    return (status_id, T0 + dt.timedelta(seconds=created), T0 + dt.timedelta(seconds=received), text, None, None, user)


def test_distinct_posts_absorb_late_repeats_and_repeated_batches(spark):
    root, far = fresh(), 5 << distinct_posts.RANGE_BITS
    slices = [
        [post(1, 5, "later"), post(1, 2, "first"), post(2, 3), post(far, 4)],
        [post(3, 9)],
        [post(1, 200_000, "very late"), post(-7, 1), post(3, 8, "earlier"), post(far, 4)],
    ]
    for rows in slices:
        spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        distinct_posts.start_distinct_posts(spark, f"{root}/landing", root, available_now=True).awaitTermination()
    # A batch that is tried again after it was stored must not count twice.
    distinct_posts.absorb(spark.createDataFrame(slices[2], POSTS_SCHEMA), f"{root}/posts", 2)
    found = distinct_posts.read_distinct_posts(spark, f"{root}/posts").collect()
    assert {row.status_id: (row.text, row.deliveries) for row in found} == {
        1: ("first", 3), 2: ("", 1), 3: ("earlier", 2), -7: ("", 1), far: ("", 2)}
    assert len(found) == 5


def test_ranges_of_a_batch_are_looked_up_once(spark, monkeypatch):
    out, plans, publish = fresh(), [], versions.publish

    def keep_plan(spark, path, version, parts, batch_id):
        plans.append(parts._jdf.queryExecution().optimizedPlan().toString())
        publish(spark, path, version, parts, batch_id)

    monkeypatch.setattr(versions, "publish", keep_plan)
    for batch_id, rows in enumerate(([post(1, 5), post(1, 2)], [], [post(1, 9)])):
        distinct_posts.absorb(spark.createDataFrame(rows, POSTS_SCHEMA), out, batch_id)
    assert len(plans) == 3 and not any("InMemoryRelation" in plan for plan in plans)  # the batch is not read again
    assert [row.deliveries for row in distinct_posts.read_distinct_posts(spark, out).collect()] == [3]


def test_late_posts_correct_only_their_windows(spark, data_dir):
    boards = fresh()
    rows = [post(1, 1, city="Oslo"), post(2, 1, city="Rome"), post(3, 60, city="Rome"), post(4, 101, created=100, city="Oslo")]
    df = spark.createDataFrame(rows, POSTS_SCHEMA).select("created_at", "received_at", F.col("user.location").alias("city"))
    ranked = trends.both_rankings(df)
    live_board = ranked.where("live_rank <= 20").select("window_start", "window_end", F.col("live_rank").alias("rank"), "city", F.col("live_n").alias("n"))
    trends.store_board(live_board, boards)
    kept = {row.part: row.version for row in versions.current_versions(spark, boards).collect()}
    changes = {(row.city, row.live_n, row.live_rank, row.final_n, row.final_rank) for row in trends.correct_boards(ranked, boards).collect()}
    assert changes == {("Oslo", 1, 1, 1, 2), ("Rome", 1, 2, 2, 1)}
    stored = {(row.window_start.minute * 60 + row.window_start.second, row["rank"], row.city, row.n) for row in trends.read_boards(spark, boards).collect()}
    assert stored >= {(0, 1, "Rome", 2), (0, 2, "Oslo", 1), (100, 1, "Oslo", 1)} and len(stored) == 15
    now = {row.part: row.version for row in versions.current_versions(spark, boards).collect()}
    assert sum(kept[part] != version for part, version in now.items()) == 5


def test_a_window_published_twice_is_read_once(spark):
    paths = live.CityStreamPaths(fresh())
    batch = lambda city: spark.createDataFrame([(T0, T0 + dt.timedelta(seconds=10), city, 3)], "window_start timestamp, window_end timestamp, city string, n long")
    publish = live.publish_closed_windows(paths)
    publish(batch("Oslo"), 1)
    publish(batch("Rome"), 2)
    assert [row.city for row in live.read_leaderboard(spark, paths.root).collect()] == ["Rome"]
    assert [row.line for row in live.read_snapshots(spark, paths.root).collect()] == ["(3,Rome)"]
    assert sorted(row.line for row in live.read_report(spark, paths.root).collect()) == [
        "Rome (3 tweets)", "These are the current top tweeting cities: (1 total):"]
    assert live.read_totals(spark, paths.root).count() == 1
