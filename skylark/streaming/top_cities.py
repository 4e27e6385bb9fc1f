"""The continuous city leaderboard and the other live feed jobs.

``start_city_stream`` is the main job. Posts more than ``late_after_s`` after creation go
to a late-rows table, and so do posts dated more than ``EARLY_AFTER_S`` after their arrival,
since one of those would close all windows up to its date. The rest are counted per (10 s
window sliding by 2 s, city). The watermark on ``created_at`` lags by both bounds together.
Files arrive in ``received_at`` order, so it never drops an on-time post. In append mode each window is emitted once, in
the micro-batch after the watermark passes its end, with all of its cities together, so
ranking and totals are computed per micro-batch in ``foreachBatch``:

* ``ranked/``     every (window, city, n) with its rank in the window; the top-20
                   leaderboard is ``rank <= 20`` of it (``read_leaderboard``);
* ``outbox/``      one row per window: posts, distinct cities, distinct counts and the
                   summary message;
* ``report/``      the printable lines of every window's top 20 (``read_report``);
* ``snapshots/``   the tied-count leaderboard lines of every window (``read_snapshots``).

Tables are partitioned by micro-batch id and time of writing; of every window, readers take
the latest write, so publishing a window again replaces it alone. Structured Streaming
replays an unfinished micro-batch with the same id and data after a restart from the
checkpoint, so a replay takes the place of its first try and nothing is lost or repeated.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylark.functions.cities import city_of
from skylark.functions.text import whitespace_tokens
from skylark.operators import ranking, windows
from skylark.operators.keywords import mentions_any
from skylark.plans.trends import SUMMARY_MESSAGE, report_lines, snapshot_lines
from skylark.sources import versions
from skylark.streaming import outputs
from skylark.streaming.feed import read_feed

WINDOW_S = 10
SLIDE_S = 2
TRIGGER = "2 seconds"
# How far ahead of its arrival a post may be dated, for clocks that differ a little.
EARLY_AFTER_S = 5


@dataclass(frozen=True)
class CityStreamPaths:
    """Output and checkpoint folders of the feed jobs, all below ``root``."""

    root: str

    @property
    def ranked(self) -> str:
        return f"{self.root}/ranked"

    @property
    def outbox(self) -> str:
        return f"{self.root}/outbox"

    @property
    def report(self) -> str:
        return f"{self.root}/report"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def late(self) -> str:
        return f"{self.root}/late"

    @property
    def words(self) -> str:
        return f"{self.root}/words"

    @property
    def merged_words(self) -> str:
        return f"{self.root}/merged_words"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER)


def _write_batch_table(df: DataFrame, path: str, batch_id: int) -> None:
    """Add one micro-batch as its own partition; see ``_batch_table`` for repeated tries."""
    keys = {"batch_id": F.lit(batch_id), "written_ns": F.lit(time.time_ns())}
    df.withColumns(keys).write.mode("append").partitionBy(*keys).parquet(path)


def _batch_table(spark: SparkSession, path: str, after: int = -1) -> DataFrame:
    """A per-batch table with the last try of every micro-batch later than ``after``."""
    table = spark.read.parquet(path).where(F.col("batch_id") > after)
    last = table.groupBy("batch_id").agg(F.max("written_ns").alias("written_ns"))
    return table.join(last, ["batch_id", "written_ns"], "left_semi").drop("written_ns")


def _window_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of windows with the latest write of each."""
    table = spark.read.parquet(path)
    last = table.groupBy("window_start").agg(F.max("written_ns").alias("written_ns"))
    return table.join(last, ["window_start", "written_ns"], "left_semi").drop("written_ns", "batch_id")


def _stream_session(spark: SparkSession, state_partitions: int) -> SparkSession:
    """A session of its own for a stream, so that its partition count stays out of other work.

    The count is fixed when a stream first starts: state is stored per partition.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def closed_window_counts(feed: DataFrame, late_after_s: int = 10,
                         keywords: list[str] | None = None) -> DataFrame:
    """Streaming (window, city, n) counts of on-time posts, emitted once per closed window.

    With ``keywords`` (trimmed, lower-cased), only posts mentioning one of them count.
    Other posts are kept with a null city rather than filtered out: Spark would push a
    filter below the watermark, and event time would then advance only with tracked posts.
    The null-city counts are dropped when a closed window is published.
    """
    city = city_of()
    if keywords:
        city = F.when(mentions_any(F.col("text"), keywords), city)
    return windows.closed_sliding_counts(
        outputs.on_time(feed, late_after_s, EARLY_AFTER_S).select("created_at", city.alias("city")),
        ["city"], "created_at", WINDOW_S, SLIDE_S, late_after_s + EARLY_AFTER_S,
    )


def publish_closed_windows(paths: CityStreamPaths):
    """The ``foreachBatch`` function that ranks and publishes one micro-batch of windows."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter(F.col("city").isNotNull()).persist()
        try:
            ranked = ranking.leaderboard(batch).select(
                "window_start", "window_end", "rank", "city", "n"
            )
            _write_batch_table(ranked, paths.ranked, batch_id)
            totals = ranking.window_totals(batch).withColumn(
                "message", F.format_string(SUMMARY_MESSAGE, "n_statuses")
            )
            outputs.write_outbox(totals, paths.outbox)
            _write_batch_table(report_lines(batch), paths.report, batch_id)
            _write_batch_table(snapshot_lines(batch), paths.snapshots, batch_id)
        finally:
            batch.unpersist()

    return publish


def start_city_stream(spark: SparkSession, landing_dir: str, root: str, late_after_s: int = 10,
                      available_now: bool = False,
                      max_files_per_trigger: int | None = None,
                      keywords: list[str] | None = None,
                      state_partitions: int = 8) -> list[StreamingQuery]:
    """Start the leaderboard query and the late-rows query; returns both handles.

    ``keywords`` restricts the leaderboard to posts mentioning a tracked term.
    ``state_partitions`` is the number of tasks that hold window counts, and of files per
    batch and table; choose it for the busiest hour, as a started stream keeps it.
    """
    paths = CityStreamPaths(root)
    feed = read_feed(_stream_session(spark, state_partitions), landing_dir, max_files_per_trigger)
    board = _trigger(
        closed_window_counts(feed, late_after_s, keywords)
        .writeStream.outputMode("append")
        .foreachBatch(publish_closed_windows(paths))
        .option("checkpointLocation", f"{paths.checkpoints}/leaderboard"),
        available_now,
    ).start()
    late = _trigger(
        outputs.off_time(feed, late_after_s, EARLY_AFTER_S)
        .select("status_id", "created_at", "received_at", "delay_ms")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", paths.late)
        .option("checkpointLocation", f"{paths.checkpoints}/late"),
        available_now,
    ).start()
    return [board, late]


def start_word_count_stream(spark: SparkSession, landing_dir: str, root: str,
                            available_now: bool = False,
                            max_files_per_trigger: int | None = None,
                            state_partitions: int = 8, merge_every: int = 100) -> StreamingQuery:
    """Running count of every whitespace token of the feed; see ``read_word_counts``.

    Update mode emits only the tokens whose count changed in a micro-batch; each batch is
    stored as its own partition and the current count of a token is its latest row. After
    ``merge_every`` batches the current counts are written as one table, and earlier batches
    are read no more.
    """
    paths = CityStreamPaths(root)
    feed = read_feed(_stream_session(spark, state_partitions), landing_dir, max_files_per_trigger)
    counts = feed.select(F.explode(whitespace_tokens(F.col("text"))).alias("word")).groupBy(
        "word"
    ).agg(F.count(F.lit(1)).alias("n"))

    def store(batch: DataFrame, batch_id: int) -> None:
        _write_batch_table(batch, paths.words, batch_id)
        if batch_id % merge_every == merge_every - 1:
            merge_word_counts(spark, root, batch_id)

    return _trigger(
        counts.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", f"{paths.checkpoints}/words"),
        available_now,
    ).start()


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per (window, city) of every closed window."""
    return _window_table(spark, CityStreamPaths(root).ranked).drop("rank")


def read_leaderboard(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The top-k cities of every closed window."""
    return _window_table(spark, CityStreamPaths(root).ranked).filter(F.col("rank") <= k)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """Printable leaderboard lines of every closed window: a header, then the top 20."""
    return _window_table(spark, CityStreamPaths(root).report)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Tied-count leaderboard lines (``window_start, n, line``) of every closed window."""
    return _window_table(spark, CityStreamPaths(root).snapshots)


def read_late(spark: SparkSession, root: str) -> DataFrame:
    """The posts that arrived too late to count."""
    return spark.read.parquet(CityStreamPaths(root).late).where("delay_ms > 0")


def read_early(spark: SparkSession, root: str) -> DataFrame:
    """The posts held back because they are dated ahead of their arrival; a later batch run counts them."""
    return spark.read.parquet(CityStreamPaths(root).late).where("delay_ms < 0")


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Posts, distinct cities and distinct counts of every closed window."""
    return outputs.read_outbox(spark, CityStreamPaths(root).outbox, columns=(
        "window_start", "window_end", "n_statuses", "n_cities", "n_groups"))


def read_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The current count of every token: ``word, n``.

    Counts merged up to some batch are one table; only the batches after it are added.
    """
    paths = CityStreamPaths(root)
    merged = versions.last_batch(spark, paths.merged_words)
    rows = _batch_table(spark, paths.words, after=merged).select("word", "n", "batch_id")
    if merged >= 0:
        rows = rows.union(spark.read.parquet(versions.current_folder(spark, paths.merged_words)).select("word", "n", F.lit(merged)))
    return rows.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def merge_word_counts(spark: SparkSession, root: str, batch_id: int) -> None:
    """Write the counts as of ``batch_id`` as one table; batches up to it are read no more."""
    path = CityStreamPaths(root).merged_words
    version, folder = versions.new_version(path)
    read_word_counts(spark, root).write.parquet(folder)
    versions.publish(spark, path, version, batch_id=batch_id)
