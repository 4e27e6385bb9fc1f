"""Packing tokenised documents into sequences of one length.

A document is cut into chunks of a full sequence; its rest, shorter than that, shares one
with others. Only the histogram of the rests' lengths decides how: lengths are placed
longest first, each into the sequences with most room left, many equal ones at a time. Where
no sequence has room for a whole rest, it is cut to fill one. This gives a short list of
rules "documents number i to j with a rest of this length go there", and every document
finds its own by its rank among the rests of its length.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylark.llm.batches import limit_batches
from skylark.session import new_run_dir

MAX_BROADCAST_ROWS = 500_000
RULES = "size long, first long, count long, start long, length long, sequence long, place long"


def plan_packs(histogram: dict[int, int], size: int) -> tuple[list[tuple], int]:
    """Rules that place all rests, given the number of rests of each length, without padding.

    Returns rules (rest length, first rank, count, start in the rest, length, first sequence,
    place in the sequence) and the number of sequences. Rank ``first + i`` goes to sequence
    ``sequence + i``. All sequences are full but the last few, whose lengths are the
    different powers of two that make up what is left over.
    """
    total = sum(length * count for length, count in histogram.items())
    # Negative lengths make the heaps give the longest rest and the emptiest sequences.
    pieces = [(-length, length, 0, count, 0) for length, count in histogram.items() if count]
    packs = [(-size, 0, total // size, 0)] if total >= size else []
    used = total // size
    for power in reversed(range((total % size).bit_length())):
        if total % size >> power & 1:
            packs.append((-(1 << power), used, 1, 0))
            used += 1
    heapq.heapify(pieces)
    heapq.heapify(packs)
    rules = []
    while pieces:
        length, rest, first, count, start = heapq.heappop(pieces)
        room, sequence, same, place = heapq.heappop(packs)
        many, taken = min(count, same), min(-length, -room)
        rules.append((rest, first, many, start, taken, sequence, place))
        if count > many:
            heapq.heappush(pieces, (length, rest, first + many, count - many, start))
        if same > many:
            heapq.heappush(packs, (room, sequence + many, same - many, place))
        if -length > taken:
            heapq.heappush(pieces, (length + taken, rest, first, many, start + taken))
        if -room > taken:
            heapq.heappush(packs, (room + taken, sequence, many, place + taken))
    return rules, used


def _preceding(stored: DataFrame) -> DataFrame:
    """For each task (``part``) and length: its first row, and how many such chunks earlier tasks hold."""
    counts = stored.groupBy("part", "size").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("part", "size", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a table that was counted and found small; else tokens are shuffled to meet it."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def pack(documents: DataFrame, size: int = 1024, id_column: str = "doc_id", tokens: str = "token_ids") -> DataFrame:
    """Deal the tokens of all documents out over sequences of ``size``, without padding.

    ``tokens`` holds ids as little-endian 32-bit integers. Returns one row per piece of a
    document: its id, ``start`` (tokens of the document before it), ``length``,
    ``doc_tokens`` (all tokens of the document), ``sequence_id``, ``offset`` (tokens before
    the piece in its sequence, which has no gaps) and ``ids``, the piece's tokens.

    All sequences are full but a few, at most one for each power of two below ``size``,
    which have that length. A document without tokens, or null ones, has no piece. Repeated
    rows are packed one by one, and rows without an id like all others. Tokens are stored
    once below ``spark.checkpoint.dir``.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    path = f"{new_run_dir(spark, 'packing')}/tokens"
    rows = documents.select(F.col(id_column).alias("id"), F.col(tokens).alias("ids")).withColumn("n", F.expr("octet_length(ids) div 4"))
    # Chunks are cut here, as each row of an exploded array would repeat all tokens. There is no
    # filter on ``n``: it would move below the column and have the tokens computed twice.
    numbers = F.when(F.col("n") > 0, F.sequence(F.lit(0), F.expr(f"(n - 1) div {size}")))
    chunks = F.transform(
        numbers, lambda k: F.struct((k * size).alias("start"), F.substring("ids", (k * size * 4 + 1).cast("int"), F.lit(size * 4)).alias("ids"))
    )
    cut = rows.select("id", "n", F.explode(chunks).alias("chunk")).select("id", "n", "chunk.*").withColumn("size", F.expr("octet_length(ids) div 4"))
    # Sorted by length, a task's chunks of one length are numbered by their rows.
    ordered = cut.sortWithinPartitions("size")
    ordered.select("*", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("part")).write.parquet(path)
    stored = spark.read.parquet(path)

    # One row for each length up to ``size``, whatever the number of documents.
    lengths = {row["size"]: row["count"] for row in stored.groupBy("size").count().collect()}
    full = lengths.pop(size, 0)
    rules, _ = plan_packs(lengths, size)
    rules = [(size, 0, full, 0, size, 0, 0), *((*rule[:5], rule[5] + full, rule[6]) for rule in rules)]
    by_length = spark.createDataFrame(rules, RULES).groupBy("size").agg(F.collect_list(F.struct("*")).alias("rules"))
    ranked = stored.join(_small(_preceding(stored)), ["part", "size"]).join(F.broadcast(by_length), "size")

    rank = F.col("row") - F.col("first") + F.col("before")
    own = F.filter("rules", lambda r: (rank >= r["first"]) & (rank < r["first"] + r["count"]))
    pieces = F.transform(
        own,
        lambda r: F.struct(
            (F.col("start") + r["start"]).alias("start"),
            r["length"].alias("length"),
            (r["sequence"] + rank - r["first"]).alias("sequence_id"),
            r["place"].alias("offset"),
            F.substring("ids", (r["start"] * 4 + 1).cast("int"), (r["length"] * 4).cast("int")).alias("ids"),
        ),
    )
    return ranked.select("id", F.col("n").alias("doc_tokens"), F.explode(pieces).alias("piece")).select(
        F.col("id").alias(id_column), "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids"
    )
