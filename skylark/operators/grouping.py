"""Grouping documents by vocabulary: k-means over sparse TF-IDF vectors kept as rows.

Vectors are rows (``doc_id``, ``term``, ``weight``) and centres one row per term, so neither
the vocabulary nor a group has to fit in one task. A round joins the two on the term and
adds up a document's products with all centres in one pass.

In large corpora most rounds run on a small part of the documents, where they find centres close to the final
ones; the part then grows until it holds every document, and the rounds end there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylark.operators import ranking, text

# Each part of the documents is so many times the one before; the first has at least so many for each group.
PART_GROWTH = 8
LEAST_PER_GROUP = 2000


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def unit_vectors(documents: DataFrame, folder: str) -> DataFrame:
    """``doc_id, term, weight`` of length 1: occurrences times ``log10(documents / documents with the term)``.

    Documents (``doc_id``, ``text``) without a term that tells them from others have no row.
    """
    # Dealt out by document once, texts are counted, weighted and scaled where they are.
    dealt = documents.where("doc_id is not null").repartition("doc_id")
    counts = text.word_count(dealt, by=("doc_id",)).withColumnRenamed("word", "term")
    idf = text.sent_if_small(_stored(text.term_idf(counts, text.corpus_size(documents)), f"{folder}/idf"))
    weighted = counts.join(idf, "term").select("doc_id", "term", (F.col("n") * F.col("idf")).alias("weight")).where("weight > 0")
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("doc_id")))
    return weighted.select("doc_id", "term", (F.col("weight") / length).alias("weight"))


def _centres(vectors: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """``term`` and ``centre``, the mean weight in each of the ``k`` groups of ``members`` (``doc_id``, ``group_no``)."""
    sizes = {row.group_no: row["count"] for row in members.groupBy("group_no").count().collect()}
    means = [F.coalesce(F.sum(F.when(F.col("group_no") == g, F.col("weight"))), F.lit(0.0)) / sizes.get(g, 1) for g in range(k)]
    return vectors.join(members, "doc_id").groupBy("term").agg(F.array(*means).alias("centre"))


def _distances(vectors: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """``doc_id`` and ``distances``, an array of ``k`` Euclidean distances to the centres."""
    squares = centres.agg(*[F.sum(F.col("centre")[g] ** 2) for g in range(k)]).first()
    products = [F.coalesce(F.sum(F.col("weight") * F.col("centre")[g]), F.lit(0.0)) for g in range(k)]
    distances = [F.sqrt(F.greatest(F.lit(0.0), 1 + squares[g] - 2 * products[g])) for g in range(k)]
    return vectors.join(text.sent_if_small(centres), "term", "left").groupBy("doc_id").agg(F.array(*distances).alias("distances"))


def _seeds(vectors: DataFrame, k: int) -> list:
    """Ids of up to ``k`` documents whose vectors differ, drawn by hash."""
    mark = F.sum(F.xxhash64("term", F.round("weight", 9)).cast("decimal(38,0)")).alias("mark")
    different = vectors.groupBy("doc_id").agg(mark).groupBy("mark").agg(F.min("doc_id").alias("doc_id"))
    return [row.doc_id for row in different.orderBy(F.xxhash64("mark"), "mark").limit(k).collect()]


def _parts(vectors: DataFrame, seeds: list, folder: str) -> list[DataFrame]:
    """The vectors of growing parts of the documents, drawn by hash; each holds the seeds, and the last is the whole."""
    parts, share = [vectors], PART_GROWTH
    n_documents = vectors.agg(F.count_distinct("doc_id")).first()[0]
    while n_documents >= share * LEAST_PER_GROUP * len(seeds):
        drawn = (F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0) | F.col("doc_id").isin(seeds)
        parts.insert(0, _stored(parts[0].where(drawn), f"{folder}/part-{share}"))
        share *= PART_GROWTH
    return parts


def group_documents(documents: DataFrame, folder: str, k: int = 10, settled: float = 0.995, rounds: int = 100) -> tuple[DataFrame, DataFrame]:
    """Divide documents (``doc_id``, ``text``) into ``k`` groups of similar vocabulary.

    Returns ``doc_id, group_no, distance``, the distance being that to the mean of the
    document's group, and ``group_no, rank, term, weight``, the ten heaviest terms of each
    mean. Rounds on a part of the documents, in the end on all of them, go on until at most a
    share of ``1 - settled`` is nearer to another mean, or ``rounds`` are over. Documents
    without a vector have no group. If fewer than ``k`` vectors differ, there are as many
    groups. Every round is stored below ``folder``.
    """
    vectors = _stored(unit_vectors(documents, folder), f"{folder}/vectors")
    seeds = _seeds(vectors, k)
    k, spark = len(seeds), documents.sparkSession
    if not k:
        nothing = documents.select("doc_id", F.lit(None).cast("int").alias("group_no"), F.lit(None).cast("double").alias("distance"))
        return nothing, spark.createDataFrame([], "group_no int, rank int, term string, weight double")
    schema = vectors.select("doc_id").withColumn("group_no", F.lit(0)).schema
    members = spark.createDataFrame(list(zip(seeds, range(k))), schema)
    for number, part in enumerate(_parts(vectors, seeds, folder)):
        for turn in range(rounds):
            centres = _stored(_centres(part, members, k), f"{folder}/centres-{number}-{turn}")
            nearest = (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
            found = _distances(part, centres, k).join(members, "doc_id", "left")
            found = found.select("doc_id", "group_no", F.get("distances", "group_no").alias("distance"), F.array_min("distances").alias("least"), nearest.alias("nearest"))
            found = _stored(found, f"{folder}/round-{number}-{turn}")
            # A tie, up to rounding, is no reason to move.
            stays = F.coalesce(F.col("distance") <= F.col("least") + 1e-9, F.lit(False))
            moved, total = found.agg(F.count_if(~stays), F.count("*")).first()
            if moved <= (1 - settled) * total:
                break
            members = found.select("doc_id", F.when(stays, F.col("group_no")).otherwise(F.col("nearest")).alias("group_no"), "least")
            empty = set(range(k)) - {row.group_no for row in members.select("group_no").distinct().collect()}
            if empty:  # each gets the document that fits worst where it is
                worst = members.where("least > 1e-6").orderBy(F.desc("least"), "doc_id").limit(len(empty)).collect()
                moves = spark.createDataFrame([(row.doc_id, g) for row, g in zip(worst, sorted(empty))], schema).withColumnRenamed("group_no", "other")
                members = members.join(F.broadcast(moves), "doc_id", "left").withColumn("group_no", F.coalesce("other", "group_no"))
            members = members.select("doc_id", "group_no")
    weights = centres.select("term", F.posexplode("centre").alias("group_no", "weight")).where("weight > 0")
    labels = ranking.top_k(weights, ["group_no"], [F.desc("weight"), F.asc("term")], 10).select("group_no", "rank", "term", "weight")
    return documents.select("doc_id").join(found.select("doc_id", "group_no", "distance"), "doc_id", "left"), labels
