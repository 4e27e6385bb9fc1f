"""Ranking inside groups: leaderboards, top-k, tie groups and group sizes.

Top-k filters on ``row_number``/``dense_rank`` are planned by Spark as a WindowGroupLimit,
which keeps only the best k rows per group in every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANKERS = {"rows": F.row_number, "groups": F.dense_rank}


def rank_within(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[Column],
    ties: str = "rows",
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: 1-based position within ``part`` by ``order``.

    ``ties='rows'`` gives every row its own rank (ties already broken by ``order``);
    ``ties='groups'`` gives equal keys the same dense rank.
    """
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn(name, RANKERS[ties]().over(w).cast("int"))


def top_k(
    df: DataFrame,
    part: Sequence[str],
    order: Sequence[Column],
    k: int,
    ties: str = "rows",
    name: str = "rank",
) -> DataFrame:
    """Rows whose rank within ``part`` is at most ``k``."""
    return rank_within(df, part, order, ties, name).filter(F.col(name) <= k)


def leaderboard(counts: DataFrame, key: str = "city", n: str = "n", k: int | None = None,
                ties: str = "rows", name: str = "rank",
                part: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """Rank keys within each window by count descending, then key ascending (code points)."""
    order = [F.col(n).desc(), F.col(key).asc()] if ties == "rows" else [F.col(n).desc()]
    ranked = rank_within(counts, list(part), order, ties, name)
    return ranked.filter(F.col(name) <= k) if k is not None else ranked


def tie_groups(counts: DataFrame, key: str = "city", n: str = "n",
               part: Sequence[str] = ("window_start", "window_end"),
               out: str = "cities") -> DataFrame:
    """For each window and count value, the sorted distinct keys that share that count."""
    return counts.groupBy(*part, n).agg(F.array_sort(F.collect_set(key)).alias(out))


def window_totals(counts: DataFrame, n: str = "n",
                  part: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """Per window: rows counted (``n_statuses``), keys (``n_cities``), distinct counts (``n_groups``).

    Computed from per-(window, count) group sizes, so no distinct aggregate is needed.
    """
    groups = counts.groupBy(*part, n).agg(F.count(F.lit(1)).alias("_keys"))
    return groups.groupBy(*part).agg(
        F.sum(F.col(n) * F.col("_keys")).alias("n_statuses"),
        F.sum("_keys").cast("bigint").alias("n_cities"),
        F.count(F.lit(1)).alias("n_groups"),
    )
