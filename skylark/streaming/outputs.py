"""Outputs of the leaderboard jobs, written so that a replayed batch replaces, never adds.

* Outbox: one row per window (totals and summary message); the row written last counts.
* Snapshots: one text folder per window, named by the window start; a manifest names the
  current version of each.
* Late rows: posts that arrived after the lateness bound, set aside instead of counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylark.sources.sinks import read_partitioned_text, write_partitioned_text


def window_name(start: Column) -> Column:
    """The window start in UTC, e.g. 20260302T000040, whatever the session's time zone."""
    seconds = F.unix_seconds(start)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    rest = F.pmod(seconds, F.lit(86400))
    parts = [F.lpad(x.cast("int").cast("string"), 2, "0") for x in (F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60)]
    return F.concat(F.replace(day, F.lit("-"), F.lit("")), F.lit("T"), *parts)


def named_window(name: Column) -> Column:
    """Inverse of ``window_name``."""
    day = F.to_date(F.concat_ws("-", F.substring(name, 1, 4), F.substring(name, 5, 2), F.substring(name, 7, 2)))
    clock = [F.substring(name, at, 2).cast("int") for at in (10, 12, 14)]
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400 + clock[0] * 3600 + clock[1] * 60 + clock[2])


def _delay(created: str, received: str) -> Column:
    return F.unix_micros(F.col(received)) - F.unix_micros(F.col(created))


def late_rows(df: DataFrame, late_after_s: int, created: str = "created_at",
              received: str = "received_at") -> DataFrame:
    """Rows whose arrival came more than ``late_after_s`` after creation, with ``delay_ms``."""
    delay_us = _delay(created, received)
    return df.filter(delay_us > F.lit(late_after_s * 1_000_000)).withColumn(
        "delay_ms", F.floor(delay_us / F.lit(1000)).cast("bigint")
    )


def on_time(df: DataFrame, late_after_s: int, early_after_s: int, created: str = "created_at",
            received: str = "received_at") -> DataFrame:
    """Rows that arrived at most ``late_after_s`` seconds after creation and ``early_after_s`` before it."""
    return df.filter(_delay(created, received).between(-early_after_s * 1_000_000, late_after_s * 1_000_000))


def off_time(df: DataFrame, late_after_s: int, early_after_s: int, created: str = "created_at",
             received: str = "received_at") -> DataFrame:
    """The rows that ``on_time`` leaves out, with ``delay_ms``, which is negative for early ones."""
    delay = _delay(created, received)
    outside = (delay > late_after_s * 1_000_000) | (delay < -early_after_s * 1_000_000)
    return df.filter(outside).withColumn("delay_ms", F.floor(delay / 1000).cast("bigint"))


def write_outbox(messages: DataFrame, path: str) -> None:
    """Add window rows to the outbox; each replaces an earlier row of its window.

    Rows carry ``window_start``, ``window_end`` and ``message``, plus any other columns.
    They are appended with the time of writing, and ``read_outbox`` takes the latest row
    of each window, so writing a window again leaves the other windows as they are.
    """
    messages.withColumn("written_at", F.current_timestamp()).write.mode("append").parquet(path)


def read_outbox(spark: SparkSession, path: str,
                columns: tuple[str, ...] = ("window_start", "window_end", "message")) -> DataFrame:
    """The outbox as one row per window, the one written last."""
    latest = Window.partitionBy("window_start").orderBy(F.col("written_at").desc())
    return (
        spark.read.parquet(path)
        .withColumn("_r", F.row_number().over(latest))
        .filter("_r = 1")
        .select(*columns)
    )


def write_snapshots(lines: DataFrame, path: str) -> None:
    """Write ``window_start, n, line`` rows as one text folder per window, in place of earlier ones."""
    write_partitioned_text(
        lines.withColumn("window", window_name(F.col("window_start"))),
        path,
        folder="window",
        sort_by=("n",),
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshot folders back as ``window_start, n, line``."""
    return read_partitioned_text(spark, path, "window").select(
        named_window(F.col("window")).alias("window_start"),
        F.regexp_extract("value", r"^\((\d+),", 1).cast("bigint").alias("n"),
        F.col("value").alias("line"),
    )
