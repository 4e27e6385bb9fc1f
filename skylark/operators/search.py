"""Ranked search in a stored index of terms.

The index is a table of (term, document, occurrences) sorted by term, so that a search reads
only the row groups that can hold its keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.operators import ranking, text


def write_index(documents: DataFrame, path: str, doc_id: str = "doc_id", column: str = "text") -> None:
    """Index the whitespace terms of every document, lower-cased, punctuation kept."""
    lowered = documents.select(F.col(doc_id).alias("doc_id"), F.lower(column).alias("text"))
    postings = text.word_count(lowered, by=("doc_id",)).withColumnRenamed("word", "term")
    postings.repartitionByRange("term", "doc_id").sortWithinPartitions("term", "doc_id").write.parquet(f"{path}/terms")
    text.corpus_size(documents).write.parquet(f"{path}/size")


def search(spark: SparkSession, path: str, keywords: DataFrame, by: str = "list_name", k: int = 10) -> DataFrame:
    """For each list of distinct keywords (``by``, ``keyword``), the k documents of most weight.

    Returns ``by, rank, doc_id, score, matched``. A keyword weighs its share of the term's
    occurrences in all documents times ``log10(documents / documents with it)``; ``score``
    adds up those of the list that the document has, rounded to 12 digits, and ``matched``
    is their number. Documents without weight do not rank. Ties go to the smaller id.
    """
    wanted = keywords.select(F.col("keyword").alias("term")).distinct()
    found = spark.read.parquet(f"{path}/terms").join(wanted, "term", "left_semi")
    weighted = text.tfidf(found, spark.read.parquet(f"{path}/size"))
    scored = (
        weighted.join(keywords.withColumnRenamed("keyword", "term"), "term")
        .groupBy(by, "doc_id")
        .agg(F.round(F.sum("tfidf"), 12).alias("score"), F.count("*").alias("matched"))
        .where("score > 0")
    )
    board = ranking.top_k(scored, [by], [F.desc("score"), F.asc("doc_id")], k)
    return board.select(by, "rank", "doc_id", "score", "matched")
