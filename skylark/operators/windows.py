"""Event-time window counts.

Sliding windows use Spark's ``window`` expression, the same one the streaming jobs use, so
batch and stream results are defined identically. Spark expands each row into the
windows containing it inside the scan stage and partially aggregates before the shuffle,
so a hot key leaves each map task as one row per window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000


def _window_columns(start_micros: Column, length_s: int) -> list[Column]:
    start = F.timestamp_micros(start_micros)
    return [
        start.alias("window_start"),
        F.timestamp_micros(start_micros + F.lit(length_s * MICROS)).alias("window_end"),
    ]


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    length_s: int = 10,
    slide_s: int = 2,
    count_col: str = "n",
) -> DataFrame:
    """Rows per key in every window ``[k*slide, k*slide + length)`` of ``ts`` that holds one.

    Windows start at every multiple of ``slide_s`` seconds since the Unix epoch and are
    half-open; each row counts in the ``length_s / slide_s`` windows containing it.
    Returns ``window_start, window_end, *keys, count_col``.
    """
    w = F.window(ts, f"{length_s} seconds", f"{slide_s} seconds")
    return (
        df.groupBy(w.alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            *keys,
            count_col,
        )
    )


def closed_sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    length_s: int = 10,
    slide_s: int = 2,
    lateness_s: int = 10,
    count_col: str = "n",
) -> DataFrame:
    """``sliding_counts`` for a stream: a watermark of ``lateness_s`` on ``ts`` bounds state.

    In append mode each (window, key) row is emitted once, after the watermark passes the
    window's end, and all keys of a window come out in the same micro-batch. State holds
    about ``(length + lateness) / slide`` windows per active key.
    """
    return sliding_counts(
        df.withWatermark(ts, f"{lateness_s} seconds"), keys, ts, length_s, slide_s, count_col
    )


def tumbling_counts(
    df: DataFrame, keys: Sequence[str], ts: str, length_s: int = 3600, count_col: str = "n"
) -> DataFrame:
    """Rows per key in fixed, non-overlapping windows of ``length_s`` seconds (epoch aligned)."""
    start = F.floor(F.unix_micros(F.col(ts)) / F.lit(length_s * MICROS)) * F.lit(length_s * MICROS)
    return (
        df.groupBy(start.alias("_w"), *keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(*_window_columns(F.col("_w"), length_s), *keys, count_col)
    )


def tumbling_window(ts: str, length_s: int = 3600) -> list[Column]:
    """``window_start`` and ``window_end`` of the fixed window holding ``ts``."""
    start = F.floor(F.unix_micros(F.col(ts)) / F.lit(length_s * MICROS)) * F.lit(length_s * MICROS)
    return _window_columns(start, length_s)
