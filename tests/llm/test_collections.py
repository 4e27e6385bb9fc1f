"""Whitened vectors, prefix trees and packed sequences, against plain definitions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from plain import prefix_nodes
from pyspark.sql import functions as F

from skylark.llm import packing, prefix_tree, whitening


def talks(draw: random.Random, count: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up conversations that often start alike; some are copies, some have no turn."""
    found: dict[int, list] = {}
    for key in range(count):
        base = found[draw.randrange(key)] if key and draw.random() < 0.7 else []
        new = [(draw.choice(["user", "assistant", ""]), draw.choice(["", "yes", "naïve", "a b"])) for _ in range(draw.choice([0, 0, 1, 2, 5]))]
        found[key] = base[: draw.randrange(len(base) + 1)] + new
    return found


@pytest.mark.parametrize("shard, queue", [(1000, 200_000), (5, 3), (1, 1)])
def test_tree_equals_all_prefixes(spark, shard, queue):
    # Eight partitions, so that long conversations go on from one to the next.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(shard > 5).lower())
    said = talks(random.Random(shard), 150)
    said[700] = [("user", str(i % 7)) for i in range(400)]
    said[800] = said[700][:300] + [("user", "other")]
    rows = [(key, turn, role or None, text or None, 1) for key, turns in said.items() for turn, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "nobody", 1)], "conv_id int, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(key,) for key in said], "conv_id int")
    nodes, ends = prefix_tree.prefix_tree(table, ids, shard, queue)
    found = nodes.collect()
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    assert {(row.conv_id, row.depth): tuple(row[name] for name in columns) for row in found} == prefix_nodes(said)
    assert len(found) == len(prefix_nodes(said))
    assert {row.conv_id: row.depth for row in ends.collect()} == {key: len(turns) for key, turns in said.items()}


def vectors(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id int, embedding array<float>")


def test_whitened_vectors_equal_direct_calculation(spark):
    draw = np.random.default_rng(5)
    rows = (draw.normal(size=(300, 12)) * np.r_[[3.0] * 4, np.linspace(0.5, 2, 8)] + 7).astype(np.float32)
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf"), *[0.0] * 11]]
    table = vectors(spark, [*rows.tolist(), *odd, rows[0].tolist()]).withColumn("x", whitening.fixed_point(F.col("embedding")))
    model = whitening.fit_whitening(table, "x", components=10)
    found = table.select("vec_id", whitening.whiten(F.col("x"), model).alias("w")).select("vec_id", "w.*")
    assert whitening.identity_error(found) < 1e-12

    x = np.floor(64 * np.vstack([rows, rows[:1]]).astype(float)).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float) - 1_000_000, bias=True))
    got = {row.vec_id: row for row in found.collect()}
    assert all(got[at].whitened is None and got[at].deviation is None for at in range(300, 304))
    spread = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    white = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :10] / np.sqrt(values[::-1][:10])
    for at, row in enumerate([*range(300), 304]):
        assert got[row].deviation == spread[at]
        assert np.allclose(np.abs(got[row].whitened), np.abs(white[at]), atol=1e-7)
    assert model.total == pytest.approx(values.sum())


def test_axes_of_close_and_repeated_eigenvalues():
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    for values in (np.r_[[3.0] * 5, 1 + 1e-12 * np.arange(10), 1e-6 * np.arange(25)], np.zeros(40)):
        matrix = (basis * values) @ basis.T
        found, axes = whitening.principal_axes((matrix + matrix.T) / 2)
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-14)
        assert np.abs(axes.T @ axes - np.eye(40)).max() < 1e-14
        assert np.abs(matrix @ axes - axes * found).max() < 1e-14


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 3])
def test_vectors_that_do_not_vary_have_no_component(spark, rows):
    table = vectors(spark, rows).withColumn("x", whitening.fixed_point(F.col("embedding")))
    found = table.select(whitening.whiten(F.col("x"), whitening.fit_whitening(table, "x")).alias("w")).select("w.*")
    assert whitening.identity_error(found) == 0
    assert all(not row.whitened for row in found.collect())


@pytest.mark.parametrize("size, top", [(8, 40), (64, 100), (1024, 5000)])
def test_packed_sequences_hold_every_token_once(spark, size, top):
    draw = random.Random(size)
    texts = [draw.choices(range(60_000), k=draw.choice([0, 1, size, draw.randrange(top), 7])) for _ in range(400)]
    rows = [(at or None, np.array(ids, "<u4").tobytes(), "x") for at, ids in enumerate(texts)]
    table = spark.createDataFrame([*rows, (400, None, "x")], "doc_id int, token_ids binary, start string").repartition(5)
    pieces = packing.pack(table, size).collect()
    read: dict[int, list] = {}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        before = read.setdefault(piece.doc_id or 0, [])
        assert piece.start == len(before) and piece.length == len(ids) > 0 and piece.doc_tokens == len(texts[piece.doc_id or 0])
        before += ids
    assert read == {at: ids for at, ids in enumerate(texts) if ids}

    filled: Counter = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == filled[piece.sequence_id]
        filled[piece.sequence_id] += piece.length
    short = [length for length in filled.values() if length < size]
    assert len(set(short)) == len(short) and all(length & (length - 1) == 0 for length in short)
    assert max(filled.values()) <= size and sorted(filled) == list(range(len(filled)))


def test_packing_nothing(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id int, token_ids binary")).count() == 0


def test_tree_of_nothing(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_tree.prefix_tree(empty)
    assert nodes.count() == ends.count() == 0
