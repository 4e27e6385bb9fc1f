"""Licence notices in documents, matched to templates by Dice similarity of word pairs.

The similarity of two word-pair sets is twice their common part over the sum of their
sizes. A template is compared with stretches of the text that are as long as it is, across
line ends. For a least similarity t, a stretch must hold t/(2-t) of the template's pairs.
So a document with fewer pairs than that, or without any of a few pairs that cannot all be
missing, is never compared. All of it is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylark.llm.licence_texts import NOTICES
from skylark.session import new_run_dir


def normal_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def word_pairs(words: Column) -> Column:
    """The pairs of neighbouring words in order, joined by a space; empty for fewer than two."""
    most = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, most), F.slice(words, 2, most), lambda a, b: F.concat_ws(" ", a, b))


def _templates(documents: DataFrame, notices: Mapping[str, Sequence[str]], least: float) -> DataFrame:
    """One row per template: its pair set, its ``width`` in pairs, the pairs ``needed`` and ``keys``.

    Every stretch that is similar enough holds one of ``keys``, the longest pairs.
    """
    rows = [(licence, notice) for licence in sorted(notices) for notice in notices[licence]]
    listed = documents.sparkSession.createDataFrame([(at, *row) for at, row in enumerate(rows)], "template int, licence string, notice string")
    pairs = listed.withColumn("all", word_pairs(normal_words(F.col("notice")))).where("size(all) > 0")
    sized = pairs.select("template", "licence", F.size("all").alias("width"), F.array_distinct("all").alias("pairs"))
    needed = sized.withColumn("needed", F.ceil(F.size("pairs") * least / (2 - least) - 1e-9).cast("int"))
    longest = F.reverse(F.array_sort(F.transform("pairs", lambda pair: F.struct(F.length(pair).alias("n"), pair.alias("pair")))))
    return needed.withColumn("keys", F.slice(longest, 1, F.size("pairs") - F.col("needed") + 1)["pair"])


def _candidates(documents: DataFrame, templates: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``text`` and ``pairs`` of the documents that hold a key pair of any template."""
    # The templates come from the program, so these lists are as small as it made them.
    keys = sorted({key for row in templates.select("keys").collect() for key in row["keys"]})
    fewest = templates.agg(F.min("needed")).first()[0] or 0
    words = sorted({max(key.split(" "), key=len) for key in keys})
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    array = lambda values: F.lit(values) if values else F.array().cast("array<string>")
    spoken = texts.where(F.arrays_overlap(normal_words(F.col("text")), array(words)))
    return spoken.withColumn("pairs", word_pairs(normal_words(F.col("text")))).where(
        (F.size("pairs") >= fewest) & F.arrays_overlap("pairs", array(keys))
    )


def _places(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Where stretches (``key``, ``template``, ``at``) hold enough of a template, the best of each surroundings."""
    said = candidates.select("key", F.posexplode("pairs").alias("at", "pair"))
    wanted = templates.select("template", "width", "needed", F.posexplode("pairs").alias("number", "pair"))
    # Measured in millionths of the template's length, every stretch is a frame of the same size.
    position = F.expr("at * 1000000L div width").alias("position")
    found = said.join(F.broadcast(wanted), "pair").select("key", "template", "at", "needed", "number", position)
    order = Window.partitionBy("key", "template").orderBy("position")
    met = found.withColumn("met", F.size(F.collect_set("number").over(order.rangeBetween(0, 999_999)))).where("met >= needed")
    rank = F.struct("met", (-F.col("at")).alias("first"))
    return met.withColumn("best", F.max(rank).over(order.rangeBetween(-500_000, 500_000))).where(rank == F.col("best")).select("key", "template", "at")


def scan_licences(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    least: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Licence notices found in whole texts, also inside longer lines or wrapped over several.

    Returns the id, ``line_no`` and ``last_line_no`` (from 0), ``notice`` (those lines),
    ``licence`` and ``similarity``. Where places of several templates overlap, the most
    similar counts, of equals the longest. Null and empty texts have no notice, and a
    repeated row gives its notices once. ``notices`` lists the wordings of each licence; it
    is a list that a program holds, so it is broadcast. The texts of documents with a
    possible notice are stored below ``spark.checkpoint.dir``.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "licences")
    templates = _templates(documents, notices, least)
    key = F.struct("id", F.xxhash64("text").alias("hash")).alias("key")
    _candidates(documents, templates, id_column, text_column).select(key, "text", "pairs").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    compared = templates.select("template", "licence", "width", F.col("pairs").alias("wanted"))
    places = _places(candidates, templates).join(F.broadcast(compared), "template")
    # A repeated document is compared once.
    stretch = F.array_distinct(F.slice("pairs", F.col("at") + 1, F.col("width")))
    similarity = 2 * F.size(F.array_intersect(stretch, "wanted")) / (F.size(stretch) + F.size("wanted"))
    similar = (
        places.join(candidates.select("key", "pairs"), "key")
        .select("key", "at", "width", "licence", similarity.alias("similarity"))
        .where(F.col("similarity") >= least)
        .distinct()
    )
    # Places that share more than their outer parts belong together.
    in_text = Window.partitionBy("key").orderBy("at", "width", "licence")
    reached = F.max(F.col("at") + least * F.col("width")).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("at") < reached, 0).otherwise(1)
    best = F.max(F.struct("similarity", "width", "licence", "at"))
    chosen = (
        similar.withColumn("begins", begins)
        .withColumn("place", F.sum("begins").over(in_text))
        .groupBy("key", "place")
        .agg(best.alias("best"))
        .groupBy("key")
        .agg(F.collect_list("best").alias("found"))
    )
    lines = F.split("text", "\n")
    numbers = F.flatten(F.transform(lines, lambda line, number: F.transform(normal_words(line), lambda word: number)))
    texts = candidates.select("key", "text").join(chosen, "key").dropDuplicates(["key"])
    numbered = texts.select("key", lines.alias("lines"), numbers.alias("numbers"), F.explode("found").alias("best"))
    first = F.get("numbers", F.col("best.at"))
    last = F.get("numbers", F.least(F.col("best.at") + F.col("best.width"), F.size("numbers") - 1))
    return numbered.select("key", "lines", "best", first.alias("line_no"), last.alias("last_line_no")).select(
        F.col("key.id").alias(id_column),
        "line_no",
        "last_line_no",
        F.array_join(F.slice("lines", F.col("line_no") + 1, F.col("last_line_no") - F.col("line_no") + 1), "\n").alias("notice"),
        "best.licence",
        "best.similarity",
    )
