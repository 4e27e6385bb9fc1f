"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _store(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def components(links: DataFrame, folder: str) -> DataFrame:
    """Map every node of ``links`` (columns ``a`` and ``b``) to its component's least node.

    Returns ``node`` and ``root``, one row per node that has a link to another node. Each
    pass links every node's larger, then its smaller neighbours to its least neighbour,
    until each component is a star around its least node. The number of passes grows with
    the logarithm of a component's diameter. Neighbours are never gathered: minima are
    aggregated and joined back, so a node with very many links is split like any other
    key. Each pass is stored below ``folder``, which all executors must reach.
    """
    edges = links.where("a is not null and b is not null and a <> b").select("a", "b").distinct()
    edges, last, turn = _store(edges, f"{folder}/links-0"), None, 0
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select("v", "m")

        down = larger.select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v")).distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        smaller = down.join(least, "u").where("v <> m").select("v", "m")
        turn += 1
        edges = _store(smaller.union(least).toDF("a", "b").distinct(), f"{folder}/links-{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.union(edges.select("b", "b").distinct()).toDF("node", "root")
        last = state
