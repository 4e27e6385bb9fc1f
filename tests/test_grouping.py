"""Documents grouped by vocabulary, against centres and distances calculated directly."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from skylark.operators import grouping
from skylark.operators.grouping import group_documents
from skylark.session import new_run_dir


def test_groups_follow_subjects_and_distances_are_right(spark):
    # Made-up documents on three subjects, with a copy, an empty one and one of common words only.
    draw = random.Random(2)
    subjects = [[f"{name}{i}" for i in range(12)] for name in "abc"]
    texts = {f"d{i}": " ".join(["the", *draw.choices(subjects[i % 3], k=30)]) for i in range(45)}
    texts |= {"copy": texts["d0"], "empty": "", "gap": " \n"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    groups, labels = group_documents(rows, new_run_dir(spark, "groups"), k=3)
    found = {row.doc_id: row for row in groups.collect()}
    assert found.keys() == texts.keys()
    assert found["empty"].group_no is None and found["gap"].distance is None

    counts = {key: Counter(text.split()) for key, text in texts.items()}
    spread = Counter(word for words in counts.values() for word in words)
    words = sorted(spread)
    vectors = {key: np.array([n[word] * math.log10(len(texts) / spread[word]) for word in words]) for key, n in counts.items() if n}
    vectors = {key: vector / np.linalg.norm(vector) for key, vector in vectors.items()}
    centres = [np.mean([vector for key, vector in vectors.items() if found[key].group_no == g], axis=0) for g in range(3)]
    for key, vector in vectors.items():
        distances = [np.linalg.norm(vector - centre) for centre in centres]
        assert abs(found[key].distance - distances[found[key].group_no]) < 1e-7
        assert found[key].distance <= min(distances) + 1e-6
    assert labels.count() == 30 and {row["rank"] for row in labels.collect()} == set(range(1, 11))


def test_fewer_different_vectors_than_groups(spark):
    rows = spark.createDataFrame([("a", "x y"), ("b", "x y"), ("c", "z"), ("d", "")], "doc_id string, text string")
    groups, _ = group_documents(rows, new_run_dir(spark, "groups"))
    found = {row.doc_id: (row.group_no, row.distance) for row in groups.collect()}
    assert found["a"] == found["b"] != found["c"] and found["d"] == (None, None)
    nothing, labels = group_documents(rows.where("doc_id = 'd'"), new_run_dir(spark, "groups"))
    assert [tuple(row) for row in nothing.collect()] == [("d", None, None)] and labels.count() == 0


def test_first_rounds_read_a_part_of_the_documents(spark, monkeypatch):
    monkeypatch.setattr(grouping, "LEAST_PER_GROUP", 200)
    # Made-up documents whose subjects overlap, so that the groups take several rounds to settle.
    word = F.concat(F.lit("w"), F.floor(F.pmod(F.xxhash64("id", "i"), F.lit(30)) + F.pmod(F.col("id"), F.lit(3)) * 20).cast("string"))
    words = spark.range(6000).select("id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("i")).select("id", word.alias("word"))
    rows = words.groupBy(F.col("id").cast("string").alias("doc_id")).agg(F.array_join(F.collect_list("word"), " ").alias("text"))
    folder = new_run_dir(spark, "groups")
    groups, _ = group_documents(rows, folder, k=3)
    sizes = [spark.read.parquet(f"{folder}/{name}").count() for name in os.listdir(folder) if name.startswith("round-")]
    assert max(sizes) == groups.where("group_no is not null and distance is not null").count() == 6000
    assert sum(size < 1500 for size in sizes) > 2
