"""Groups of near-duplicate documents by one-permutation MinHash.

1. Every text becomes the set of its distinct runs of five words. Texts with equal sets
   form one class, so exact copies count once from here on.
2. One hash function deals the members of a set over bins and keeps the least of each
   bin. An empty bin copies a filled one that a fixed random order of its own picks
   (optimal densification), which keeps the chance of agreement equal to the similarity.
3. The bins are cut into bands; classes that agree in a whole band share a bucket.
4. In each bucket every class is first compared with two hubs only, the class that shares
   buckets with the most others and one drawn by hash: a star, not all pairs. Each such
   pair is confirmed on the full sets, and confirmed links are joined into components.
5. Where the classes of a bucket are still in several components, two of them may be alike
   though neither is like a hub. These classes are joined on their rarest members, which
   finds every pair above the limit, and the pairs are confirmed in the same way.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.llm.batches import limit_batches
from skylark.llm.graph import components
from skylark.llm.words import mix, shingles
from skylark.session import new_run_dir

BANDS = 32
BAND_ROWS = 6


@lru_cache(maxsize=1)
def _orders(bins: int) -> np.ndarray:
    """For each bin, the rank that it gives every bin when it looks for one to copy."""
    table = np.tile(np.arange(bins, dtype=np.int16), (bins, 1))
    return np.random.default_rng(11).permuted(table, axis=1)


def band_keys(members: np.ndarray, bands: int = BANDS, rows: int = BAND_ROWS) -> np.ndarray:
    """The bucket key of each band for a sorted, non-empty array of distinct hashes."""
    bins = bands * rows
    place = (((members >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    filled, least = place[first], members[first]
    values = np.zeros(bins, np.uint64)
    values[filled] = least
    if len(filled) < bins:
        vacant = np.ones(bins, bool)
        vacant[filled] = False
        values[vacant] = least[_orders(bins)[vacant][:, filled].argmin(axis=1)]
    factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    mixed = (values.reshape(bands, rows) * factors).sum(axis=1, dtype=np.uint64)
    return mix(mixed + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _digest(members: np.ndarray) -> bytes:
    return blake2b(members.tobytes(), digest_size=16).digest()


def _sketcher(words: int):
    @F.pandas_udf("n_shingles long, class binary, bands array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            members = shingles(text, words)
            some = len(members) > 0
            rows.append((len(members), _digest(members) if some else None, band_keys(members) if some else None))
        return pd.DataFrame(rows, columns=["n_shingles", "class", "bands"])

    return sketch


def _set_maker(words: int):
    @F.pandas_udf("class binary, members array<long>")
    def sets(texts: pd.Series) -> pd.DataFrame:
        found = [shingles(text, words) for text in texts]
        return pd.DataFrame({"class": [_digest(x) for x in found], "members": [x.view(np.int64) for x in found]})

    return sets


def _buckets(classes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The classes of each bucket that has several, and the two hubs of each bucket."""
    spark = classes.sparkSession
    rows = classes.select("class", "n_shingles", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    rows.join(shared, "bucket").write.parquet(f"{folder}/buckets")
    rows = spark.read.parquet(f"{folder}/buckets")

    reach = rows.groupBy("class").agg(F.sum("size").alias("reach"))
    who = F.struct("class", "n_shingles")
    hubs = (
        rows.join(reach, "class")
        .groupBy("bucket")
        .agg(
            F.max(F.struct("reach", who.alias("hub"))).alias("central"),
            F.min(F.struct(F.xxhash64("class", "bucket").alias("draw"), who.alias("hub"))).alias("drawn"),
        )
        .select("bucket", F.array("central.hub", "drawn.hub").alias("hubs"))
    )
    hubs.write.parquet(f"{folder}/hubs")
    return rows, spark.read.parquet(f"{folder}/hubs")


def _stars(rows: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes to confirm: the members of each bucket with its two hubs."""
    pairs = rows.join(hubs, "bucket").select("class", "n_shingles", F.explode("hubs").alias("hub"))
    fits = 100 * F.least("n_shingles", "hub.n_shingles") >= percent * F.greatest("n_shingles", "hub.n_shingles")
    return (
        pairs.where((F.col("class") != F.col("hub.class")) & fits)
        .select(F.least("class", "hub.class").alias("a"), F.greatest("class", "hub.class").alias("b"))
        .distinct()
    )


def _unsettled(rows: DataFrame, hubs: DataFrame, roots: DataFrame, folder: str) -> DataFrame:
    """Classes that share a bucket with one of another component and were not compared with it.

    Columns: ``class``, ``n_shingles``, ``root`` and ``stray``, which is false for classes
    that belong to the largest component of all their buckets. Of two classes of different
    components in one bucket, at least one is a stray.
    """
    spark = rows.sparkSession
    others = rows.where("size > 2").join(hubs, "bucket").where(~F.array_contains("hubs.class", F.col("class")))
    others.join(roots.withColumnRenamed("node", "class"), "class", "left").select(
        "bucket", "class", "n_shingles", F.coalesce("root", "class").alias("root")
    ).write.parquet(f"{folder}/others")
    others = spark.read.parquet(f"{folder}/others")
    parts = others.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    return (
        others.join(mixed, "bucket")
        .groupBy("class", "n_shingles", "root")
        .agg(F.max(F.col("root") != F.col("main.root")).alias("stray"))
    )


def _rare_pairs(unsettled: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs (a, b) of different components that may reach the limit, none left out.

    With members in one order for all sets, rarest first, the first common member of two
    sets bounds their common part by what follows it in either. Members of one set only
    take places but are never joined.
    """
    spark = unsettled.sparkSession
    # A document that is repeated gives its set more than once.
    single = sets.join(unsettled.select("class"), "class", "left_semi").dropDuplicates(["class"])
    members = single.select("class", F.explode("members").alias("member"))
    common = members.groupBy("member").agg(F.count("*").alias("n")).where("n > 1")
    ranked = members.join(common, "member").groupBy("class").agg(F.array_sort(F.collect_list(F.struct("n", "member"))).alias("ranked"))
    # ``rest`` counts the members from this one to the end of the set.
    placed = (
        ranked.join(unsettled, "class")
        .select("class", "n_shingles", "root", "stray", F.size("ranked").alias("shared"), F.posexplode("ranked").alias("place", "r"))
        .select("class", "n_shingles", "root", "stray", "r.member", (F.col("shared") - F.col("place")).alias("rest"))
    )
    placed.where(100 * F.col("rest") >= percent * F.col("n_shingles")).write.parquet(f"{folder}/rare")
    rare = spark.read.parquet(f"{folder}/rare")
    x, y = rare.where("stray").alias("x"), rare.alias("y")
    enough = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    return (
        x.join(y, (F.col("x.member") == F.col("y.member")) & (F.col("x.root") != F.col("y.root")) & enough)
        .select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets overlap by ``percent`` of their union."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def near_duplicates(
    documents: DataFrame, min_percent: int = 80, words: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose word-run sets overlap by ``min_percent`` of their union.

    Returns one row per input row: the id, ``text_hash`` (xxhash64 of the text),
    ``n_shingles`` (size of the set), ``component_id`` (the least id of its group) and
    ``kept`` (whether it is that document; if several texts of a group share the id, the
    one with the least hash). Other columns are not carried along; join on the id and
    ``text_hash``.

    A-Z are lower-cased. A text of fewer words has its word sequence as its only member. A
    null or blank text belongs to no group but its own. Rows without an id are kept with a
    null ``component_id``, and no other row is dropped for them. Repeated rows and copies
    of a text fall into one group and each get a row. Candidates come from buckets that
    two texts at 80 % miss with a chance below one in ten thousand.

    Intermediate tables are stored below ``spark.checkpoint.dir``.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    folder = new_run_dir(spark, "near_duplicates")
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    source.select("id", F.xxhash64("text").alias("text_hash"), _sketcher(words)("text").alias("s")).select(
        "id", "text_hash", "s.*"
    ).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    classes = (
        sketches.where("class is not null and id is not null")
        .groupBy("class")
        .agg(
            F.min(F.struct("id", "text_hash")).alias("first"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
        )
    )
    rows, hubs = _buckets(classes, folder)
    _stars(rows, hubs, min_percent).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    # The sets of the classes that share a bucket, made from one document of each.
    asked = rows.select("class").distinct()
    ids = sketches.where("id is not null").groupBy("class").agg(F.min("id").alias("id")).join(asked, "class", "left_semi")
    wanted = source.join(ids.select("id").distinct(), "id", "left_semi").where("text is not null")
    wanted.select(_set_maker(words)("text").alias("s")).select("s.*").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    stars = components(_confirmed(pairs, sets, min_percent), f"{folder}/stars")

    _unsettled(rows, hubs, stars, folder).write.parquet(f"{folder}/unsettled")
    unsettled = spark.read.parquet(f"{folder}/unsettled")
    found = _confirmed(_rare_pairs(unsettled, sets, min_percent, folder), sets, min_percent)
    part = unsettled.select("class", "root")
    bridges = found.join(part.toDF("a", "from"), "a").join(part.toDF("b", "to"), "b").select(F.col("from").alias("a"), F.col("to").alias("b"))
    merged = components(bridges, f"{folder}/bridges").toDF("root", "whole")

    groups = (
        classes.select("class", "first")
        .join(stars.withColumnRenamed("node", "class"), "class", "left")
        .select("class", "first", F.coalesce("root", "class").alias("root"))
        .join(merged, "root", "left")
        .select("class", "first", F.coalesce("whole", "root").alias("root"))
    )
    least = groups.groupBy("root").agg(F.min("first").alias("least"))
    labels = groups.join(least, "root").select("class", "least")
    component = F.when(F.col("id").isNotNull(), F.coalesce("least.id", "id"))
    is_least = F.struct("id", "text_hash") == F.col("least")
    return (
        sketches.drop("bands")
        .join(labels, "class", "left")
        .select(
            F.col("id").alias(id_column),
            "text_hash",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("id").isNull() | is_least, F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, min_percent: int = 80, words: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one document of every group, the one with the least id, with all its columns.

    Rows of the same id and text are one document repeated, and one of them is kept; so it
    is for rows without an id that have the same text.
    """
    folder = new_run_dir(documents.sparkSession, "drop_near_duplicates")
    found = near_duplicates(documents, min_percent, words, id_column, text_column)
    counted = found.groupBy(F.col(id_column).alias("id"), "text_hash").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    counted.where("not kept or n > 1").write.parquet(f"{folder}/marked")
    marked = documents.sparkSession.read.parquet(f"{folder}/marked")
    repeated = marked.where("kept")

    def same(keys: DataFrame) -> Column:
        return documents[id_column].eqNullSafe(keys["id"]) & (F.xxhash64(documents[text_column]) == keys["text_hash"])

    # Only repeated rows are shuffled to be merged; most texts stay where they are read.
    merged = documents.join(repeated, same(repeated), "left_semi").dropDuplicates([id_column, text_column])
    return documents.join(marked, same(marked), "left_anti").union(merged)
