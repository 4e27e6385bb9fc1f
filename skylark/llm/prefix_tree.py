"""The tree of common beginnings of conversations, with totals of every subtree.

Conversations that start with the same turns share nodes, one for each number of turns.

1. Sorting puts the turns of each conversation in order. One pass over the sorted
   partitions gives every turn a hash of all turns up to it, which names its node. What a
   conversation that goes on in the next partition has reached is handed over, so even the
   longest one is spread over tasks.
2. A stretch of nodes that the same conversations pass through is handled as one.
3. Totals travel upwards in reverse level order: a stretch leaves its totals in a priority
   queue, where its parent, which comes later, finds them. Subtrees of up to a bounded
   number of conversations are shards, worked through in parallel. A last pass does the same
   for the few stretches above them, which get the sums of their shards' totals.
"""

from __future__ import annotations

import heapq
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.session import new_run_dir

#: Most conversations of a shard, and most totals that a task's queue holds in memory.
SHARD = 1000
QUEUE = 200_000

NODE = ["depth", "hash_1", "hash_2"]
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@dataclass(frozen=True)
class Reached:
    """How far a conversation has been read: turns, the two hashes and text bytes so far."""

    conv_id: int | None = None
    turns: int = 0
    hash_1: int = 0
    hash_2: int = 0
    size: int = 0

    def then(self, later: Reached) -> Reached:
        """The state after ``later``, which was read from nothing, follows this one."""
        shift = pow(_BASE, later.turns, 1 << 64)
        joined = [(mine * shift + theirs) & _MASK for mine, theirs in ((self.hash_1, later.hash_1), (self.hash_2, later.hash_2))]
        return Reached(later.conv_id, self.turns + later.turns, *joined, self.size + later.size)


def _advance(batch: pd.DataFrame, before: Reached) -> tuple[pd.DataFrame, Reached]:
    """The node of every turn of a sorted batch, and the state after its last one."""
    ids, at = batch["conv_id"].to_numpy(), np.arange(len(batch))
    new = np.concatenate([[ids[0] != before.conv_id], ids[1:] != ids[:-1]])
    start = np.maximum.accumulate(np.where(new, at, 0))
    carried = ~np.logical_or.accumulate(new)
    turns = at - start + 1
    factors = np.full((2, len(at) + 1), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    power, inverse = np.cumprod(factors, axis=1, dtype=np.uint64)

    out = {"conv_id": ids, "depth": turns + carried * before.turns}
    for name, reached in (("hash_1", before.hash_1), ("hash_2", before.hash_2)):
        sums = np.zeros(len(at) + 1, np.uint64)
        np.cumsum(batch[name].to_numpy().view(np.uint64) * inverse[:-1], out=sums[1:])
        so_far = power[at] * (sums[at + 1] - sums[start]) + carried * power[turns] * np.uint64(reached)
        parent = np.roll(so_far, 1)
        parent[0] = reached
        parent[new] = 0
        out |= {name: so_far.view(np.int64), f"parent_{name}": parent.view(np.int64)}
    sizes = np.concatenate([[0], np.cumsum(batch["size"].to_numpy())])
    out |= {"size": batch["size"].to_numpy(), "path_size": sizes[at + 1] - sizes[start] + carried * before.size}
    last = [int(out[name][-1]) for name in ("conv_id", "depth", "hash_1", "hash_2", "path_size")]
    return pd.DataFrame(out), Reached(last[0], last[1], last[2] & _MASK, last[3] & _MASK, last[4])


def _visits(turns: DataFrame) -> DataFrame:
    """The node that each turn leads to, one row per turn.

    Rows of the same turn number follow each other in an order that their content decides.
    """
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.xxhash64("role", "text").alias("hash_1"), F.xxhash64(F.lit(1), "role", "text").alias("hash_2"),
        F.octet_length("text").cast("long").alias("size"),
    )
    order = ["conv_id", "turn", "hash_1", "hash_2"]
    # The checkpoint keeps rows and partitions as they are for both passes.
    ordered = hashed.repartitionByRange(*order).sortWithinPartitions(*order).drop("turn").checkpoint()

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, state = None, Reached()
        for batch in batches:
            if len(batch):
                first = int(batch["conv_id"].iloc[0]) if first is None else first
                state = _advance(batch, state)[1]
        if first is not None:
            row = [TaskContext.get().partitionId(), first, state.conv_id, state.turns, f"{state.hash_1} {state.hash_2}", state.size]
            yield pd.DataFrame([row], columns=["part", "first", "conv_id", "turns", "hashes", "size"])

    # One row per partition, whatever its size.
    ends = ordered.mapInPandas(summarise, "part int, first long, conv_id long, turns long, hashes string, size long").collect()
    handed, state = {}, Reached()
    for row in sorted(ends, key=lambda row: row.part):
        if row.first == state.conv_id:
            handed[row.part] = state
        own = Reached(row.conv_id, row.turns, *map(int, row.hashes.split()), row["size"])
        state = state.then(own) if row.first == row.conv_id == state.conv_id else own

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = handed.get(TaskContext.get().partitionId(), Reached())
        for batch in batches:
            if len(batch):
                found, state = _advance(batch, state)
                yield found

    fields = "conv_id, depth, hash_1, parent_hash_1, hash_2, parent_hash_2, size, path_size"
    return ordered.mapInPandas(walk, fields.replace(",", " long,") + " long")


class SpillingQueue:
    """A priority queue of equally long tuples of integers; sorted runs beyond ``limit`` go to disk."""

    def __init__(self, limit: int) -> None:
        self._limit, self._heap, self._runs = limit, [], []

    def put(self, item: tuple[int, ...]) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._limit:
            run = tempfile.TemporaryFile()  # has no name, so it goes with the task
            np.array(sorted(self._heap), np.int64).tofile(run)
            run.seek(0)
            self._refill(len(self._runs), self._read(run, len(item)))
            self._heap = []

    @staticmethod
    def _read(run, width: int) -> Iterator[tuple[int, ...]]:
        while len(rows := np.fromfile(run, np.int64, 4096 * width)):
            yield from map(tuple, rows.reshape(-1, width).tolist())

    def _refill(self, number: int, run: Iterator[tuple[int, ...]]) -> None:
        if (item := next(run, None)) is not None:
            heapq.heappush(self._runs, (item, number, id(run), run))

    def take(self, key: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        """Remove and return all items that start with ``key``, which must be the least there."""
        while self._heap and self._heap[0][: len(key)] == key:
            yield heapq.heappop(self._heap)
        while self._runs and self._runs[0][0][: len(key)] == key:
            item, number, _, run = heapq.heappop(self._runs)
            self._refill(number, run)
            yield item


def _pass_up(stretches: DataFrame, limit: int) -> DataFrame:
    """Add up subtrees; partitions hold whole ones, sorted by falling ``end``, then ``conv_id``.

    ``children``, ``leaves`` and ``below`` come in with what subtrees elsewhere add. Where
    ``is_top`` is true, the totals stay in the row instead of going to the parent.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queue = SpillingQueue(limit)
        for batch in batches:
            totals = []
            names = ["end", "conv_id", "children", "leaves", "below", "saved", "top", "parent_conv_id", "is_top"]
            for end, conv, children, leaves, below, saved, top, parent, is_top in zip(*(batch[name].tolist() for name in names)):
                for _, _, more_leaves, more_saved in queue.take((-end, conv)):
                    children, leaves, below = children + 1, leaves + more_leaves, below + more_saved
                leaves = leaves or 1
                totals.append((children, leaves, below))
                if not is_top:
                    queue.put((1 - top, parent, leaves, below + saved))
            if totals:
                batch[["children", "leaves", "below"]] = totals
            yield batch

    return stretches.mapInPandas(add, stretches.schema)


def _stretches(nodes: DataFrame) -> DataFrame:
    """Runs of nodes with the same conversations, each with the least conversation of its parent.

    The run that starts at the root has no parent and names its own conversation instead.
    """
    top = F.min(F.struct("depth", "parent_hash_1", "parent_hash_2", (F.col("path_size") - F.col("size")).alias("before")))
    runs = nodes.groupBy("conv_id", "n_convs").agg(top.alias("first"), F.max("depth").alias("end"), F.max("path_size").alias("path_size"))
    runs = runs.select(
        "conv_id", "n_convs", "end", "path_size", F.col("first.depth").alias("top"), ((F.col("n_convs") - 1) * (F.col("path_size") - F.col("first.before"))).alias("saved"),
        (F.col("first.depth") - 1).alias("depth"), F.col("first.parent_hash_1").alias("hash_1"), F.col("first.parent_hash_2").alias("hash_2"),
    )
    parents = nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_convs"))
    linked = runs.join(parents, NODE, "left").drop(*NODE)
    return linked.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id"))


def _add_up(runs: DataFrame, visits: DataFrame, nodes: DataFrame, shard: int, limit: int, folder: str) -> DataFrame:
    """The stretches with the totals of their subtrees."""
    spark = runs.sparkSession
    small, none = F.col("n_convs") <= shard, F.lit(0).cast("long")
    is_top = F.coalesce(F.col("parent_convs") > shard, F.lit(True))
    runs = runs.withColumns({"is_top": is_top, "children": none, "leaves": none, "below": none}).drop("parent_convs")

    # Every conversation passes through one shard at most; its top names the shard.
    tops = runs.where(small & F.col("is_top")).select("conv_id", F.col("top").alias("depth"))
    tops = nodes.join(tops, ["conv_id", "depth"]).select(F.col("conv_id").alias("top_conv"), *NODE)
    members = visits.join(tops, NODE).select("conv_id", "top_conv")
    sharded = runs.where(small).join(members, "conv_id").repartition("top_conv").sortWithinPartitions(F.desc("end"), "conv_id").drop("top_conv")
    _pass_up(sharded, limit).write.parquet(f"{folder}/shards")
    done = spark.read.parquet(f"{folder}/shards")

    # Above the shards, each stretch has more than ``shard`` conversations, so they are few.
    handed = done.where("is_top and top > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("top") - 1).alias("end"))
    handed = handed.agg(F.count("*").alias("children"), F.sum("leaves").alias("leaves"), F.sum(F.col("below") + F.col("saved")).alias("below"))
    above = runs.where(~small).withColumn("is_top", F.col("top") == 0).drop("children", "leaves", "below")
    above = above.join(handed, ["conv_id", "end"], "left").fillna(0, ["children", "leaves", "below"])
    return done.unionByName(_pass_up(above.repartition(1).sortWithinPartitions(F.desc("end"), "conv_id"), limit))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD, queue: int = QUEUE) -> tuple[DataFrame, DataFrame]:
    """Build the tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns two tables. Nodes: ``conv_id`` (least conversation through the node), ``depth``
    (its number of turns; 0 for the root), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_bytes`` (text
    that the subtree's conversations repeat: each node's last text times the conversations
    through it but one) and ``hash_1`` and ``hash_2``, which name the node. Ends: the node
    of every conversation's last turn (``conv_id``, ``depth``, ``hash_1``, ``hash_2``).

    Turns are ordered by ``turn``, null first. Null roles and texts count as empty. Rows
    without a conversation id are left out; ids are whole numbers. ``conversations`` may
    name further ones (``conv_id``) that have no turn and end at the root. Without any
    conversation there is no node. Other columns are ignored. Intermediate tables lie below
    ``spark.checkpoint.dir``.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "prefix_tree")
    filled = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zeros = [F.lit(0).cast("long").alias(name) for name in ("depth", "hash_1", "hash_2", "size", "path_size")]
    roots = named.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().select("*", *zeros)
    _visits(filled).unionByName(roots, allowMissingColumns=True).write.parquet(f"{folder}/visits")
    visits = spark.read.parquet(f"{folder}/visits")

    same = [F.first(name).alias(name) for name in ("parent_hash_1", "parent_hash_2", "size", "path_size")]
    visits.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    _stretches(nodes).write.parquet(f"{folder}/runs")
    totals = _add_up(spark.read.parquet(f"{folder}/runs"), visits, nodes, shard, queue, folder)

    totals = totals.select("conv_id", "n_convs", "top", "end", "parent_conv_id", "children", "leaves", "below", F.col("path_size").alias("end_size"))
    inside = (F.col("n_convs") - 1) * (F.col("end_size") - F.col("path_size") + F.col("size"))
    parent = F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent_conv_id"))
    tree = nodes.join(totals, ["conv_id", "n_convs"]).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, parent).alias("parent_conv_id"), "n_convs",
        F.when(F.col("depth") == F.col("end"), F.col("children")).otherwise(1).alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("below") + inside).alias("saved_bytes"), "hash_1", "hash_2",
    )
    last = visits.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("conv_id", "last.*")
    return tree, last
