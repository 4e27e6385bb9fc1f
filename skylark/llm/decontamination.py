"""Finding benchmark passages in training documents with a positional inverted index.

Every benchmark text is cut into windows of ten words. The corpus frequency of each
benchmark term is counted first; a window with a term that the corpus lacks cannot occur.
Of the other windows only the two rarest terms are looked up: their postings (text,
position) are stored, shifted by the term's offset in the window, and intersected. What is
left is compared word by word with the document. All of it is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylark.session import new_run_dir

MAX_BROADCAST_ROWS = 500_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def index_words(text: Column) -> Column:
    """The words of a text: runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _SMALL)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a table that was counted and found small; a larger one is shuffled."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def term_postings(documents: DataFrame, terms: DataFrame, text_column: str = "text") -> DataFrame:
    """``text_key``, ``position`` and ``term`` of every occurrence of the given terms.

    ``text_key`` is the text's 64-bit hash, so copies of a text share their postings.
    """
    words = documents.select(
        F.xxhash64(text_column).alias("text_key"), F.posexplode(index_words(F.col(text_column))).alias("position", "term")
    )
    return words.join(terms, "term", "left_semi")


def phrase_windows(phrases: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """Distinct windows (``words``) with the ``items`` they come from.

    A phrase of fewer words, but at least one, is one window.
    """
    words = phrases.select(F.col(id_column).cast("string").alias("item"), index_words(F.col(text_column)).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (
        words.where(F.size("all") > 0)
        .select("item", "all", F.explode(starts).alias("start"))
        .select("item", F.slice("all", F.col("start"), window).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item").alias("items"))
        .select(F.xxhash64("words").alias("window_id"), "words", "items")
    )


def _rarest_terms(documents: DataFrame, windows: DataFrame, count: int, text_column: str) -> DataFrame:
    """The ``count`` rarest terms of each window whose terms all occur in the corpus."""
    placed = windows.select("window_id", F.size("words").alias("length"), F.posexplode("words").alias("offset", "term"))
    terms = _small(placed.select("term").distinct())
    frequency = term_postings(documents, terms, text_column).groupBy("term").agg(F.count("*").alias("n"))
    ranked = placed.join(frequency, "term").groupBy("window_id", "length").agg(
        F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("ranked")
    )
    possible = ranked.where(F.size("ranked") == F.col("length"))
    needed = F.least("length", F.lit(count)).alias("needed")
    return possible.select("window_id", needed, F.explode(F.slice("ranked", 1, count)).alias("r")).select(
        "window_id", "needed", "r.offset", "r.term"
    )


def find_phrases(
    documents: DataFrame,
    phrases: DataFrame,
    window: int = 10,
    phrase_id: str = "item_id",
    text_column: str = "text",
    phrase_text: str = "text",
) -> DataFrame:
    """Add exact phrase matches to every document.

    New columns: ``n_words``; ``hits``, an array of (``start``, ``words``, ``items``) for
    each window found, ``start`` counting words from 0; ``n_hit``, the words inside any
    hit; ``items``, the ids of the phrases found, sorted as strings. A null text has no
    words. Every row is returned, repeated ones too; without phrases nothing is hit.

    The stored postings lie below ``spark.checkpoint.dir``.
    """
    folder = new_run_dir(documents.sparkSession, "decontamination")
    windows = _stored(phrase_windows(phrases, window, phrase_id, phrase_text), f"{folder}/windows")
    anchors = _stored(_rarest_terms(documents, windows, 2, text_column), f"{folder}/anchors")
    terms = _small(anchors.select("term").distinct())
    postings = _stored(term_postings(documents, terms, text_column), f"{folder}/postings")

    aligned = postings.join(_small(anchors), "term").select(
        "text_key", "window_id", "needed", "offset", (F.col("position") - F.col("offset")).alias("start")
    )
    matched = (
        aligned.where("start >= 0")
        .groupBy("text_key", "window_id", "start")
        .agg(F.count_distinct("offset").alias("met"), F.first("needed").alias("needed"))
        .where("met = needed")
    )
    candidates = (
        matched.join(_small(windows), "window_id")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("start", "words", "items")).alias("_found"))
    )
    joined = (
        documents.withColumn("text_key", F.xxhash64(text_column))
        .join(candidates, "text_key", "left")
        .drop("text_key")
        .withColumn("_words", index_words(F.col(text_column)))
    )
    real = F.filter("_found", lambda hit: F.slice("_words", hit.start + 1, F.size(hit.words)) == hit.words)
    places = F.transform("hits", lambda hit: F.sequence(hit.start, hit.start + F.size(hit.words) - 1))
    items = F.flatten(F.transform("hits", lambda hit: hit["items"]))
    return (
        joined.withColumns({"n_words": F.size("_words"), "hits": F.coalesce(real, F.array())})
        .withColumns({"n_hit": F.size(F.array_distinct(F.flatten(places))), "items": F.array_sort(F.array_distinct(items))})
        .drop("_words", "_found")
    )


def find_near(
    documents: DataFrame,
    phrases: DataFrame,
    reach: int = 30,
    terms_each: int = 10,
    share: float = 0.8,
    phrase_id: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Proximity matches: places where most of a phrase's rarest terms stand close together.

    The ``terms_each`` rarest different terms of a phrase count, of those that the documents
    hold at all. One of them matches where at least ``share`` of ``terms_each``, or of all
    terms if the phrase has fewer, stand within ``reach`` words on either side, in any order.
    Returns ``text_key`` (xxhash64 of the text), ``item`` and ``position``, one row per
    place: the first of the matches that follow each other by at most ``reach`` words.
    """
    folder = new_run_dir(documents.sparkSession, "proximity")
    words = phrases.select(
        F.col(phrase_id).cast("string").alias("item"), F.explode(F.array_distinct(index_words(F.col(text_column)))).alias("term")
    ).distinct()
    postings = term_postings(documents, _small(words.select("term").distinct()), text_column)
    frequency = _stored(postings.groupBy("term").agg(F.count("*").alias("n")), f"{folder}/frequency")
    ranked = (
        words.join(frequency, "term", "left")
        .groupBy("item")
        .agg(F.count("*").alias("terms"), F.array_sort(F.collect_list(F.when(F.col("n") > 0, F.struct("n", "term")))).alias("ranked"))
        .select("item", F.ceil(share * F.least("terms", F.lit(terms_each)) - 1e-9).alias("needed"), F.slice("ranked", 1, terms_each).alias("ranked"))
        .where(F.size("ranked") >= F.col("needed"))
    )
    wanted = _stored(ranked.select("item", "needed", F.explode("ranked.term").alias("term")), f"{folder}/wanted")
    # Copies of a text give the same postings, which count once.
    found = term_postings(documents, _small(wanted.select("term").distinct()), text_column).distinct()
    in_text = Window.partitionBy("text_key", "item").orderBy("position")
    around = in_text.rangeBetween(-reach, reach)
    return (
        found.join(_small(wanted), "term")
        .withColumn("met", F.size(F.collect_set("term").over(around)))
        .where("met >= needed")
        .withColumn("gap", F.col("position") - F.lag("position").over(in_text))
        .where(F.col("gap").isNull() | (F.col("gap") > reach))
        .select("text_key", "item", "position")
    )


def near_items(documents: DataFrame, phrases: DataFrame, window: int = 10) -> DataFrame:
    """``text_key`` and ``near_items``, the sorted ids of the phrases with a proximity match.

    This finds passages with a changed word in every window. Phrases of fewer than ``window``
    words are left to the exact search: their words also meet by chance. The rarest words of
    a long phrase stand far apart, so one of over 60 words is searched in overlapping parts
    of 40, each by its own rarest words.
    """
    words = phrases.select(F.col("item_id").cast("string").alias("item"), index_words(F.col("text")).alias("words"))
    size = F.size("words")
    starts = F.when(size <= 60, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), size - 20, F.lit(20)))
    parts = words.where(size >= window).select("item", "words", F.explode(starts).alias("start"))
    part = F.array_join(F.slice("words", F.col("start"), F.when(size <= 60, size).otherwise(40)), " ")
    # The part's number comes first, so that any item id can be read back.
    named = parts.select(F.concat_ws(" ", F.col("start").cast("string"), F.coalesce("item", F.lit(""))).alias("item_id"), part.alias("text"))
    item = F.expr("substring(item, instr(item, ' ') + 1)")
    found = find_near(documents, named).groupBy("text_key").agg(F.array_sort(F.collect_set(item)).alias("near_items"))
    return _small(_stored(found, new_run_dir(documents.sparkSession, "near_items")))


def drop_contaminated(documents: DataFrame, phrases: DataFrame, window: int = 10, text_column: str = "text") -> DataFrame:
    """The documents with neither a benchmark window nor a changed benchmark passage, columns as they were."""
    packed = documents.select(F.struct("*").alias("document"))
    text = f"document.{text_column}"
    exact = find_phrases(packed, phrases, window, text_column=text).where("n_hit = 0").select("document")
    near = near_items(documents.select(F.col(text_column).alias("text")), phrases, window)
    return exact.join(near, F.xxhash64(text) == near["text_key"], "left_anti").select("document.*")
