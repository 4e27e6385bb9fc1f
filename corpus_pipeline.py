"""From raw documents to tokens: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes the session, the documents that its predecessor kept and the folder of the
stored tables, and returns documents with the same columns; the last one adds the tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm import bpe, decontamination, near_duplicates, quality_model, quality_rules
from skylark.llm.queries import rank_file
from skylark.session import new_run_dir
from skylark.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """Each document as one column, so that what an operator adds replaces none of its own."""
    return docs.select(F.struct("*").alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted to the stored labels, finds unlikely to be good."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"])
    scored = quality_model.score_quality(_packed(docs), quality_model.fit_quality(docs, labels), "document.text")
    return scored.where(F.col("score") >= 0.3).select("document.*")


def keep_regular(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the limits on form or read unlike trusted text."""
    return quality_rules.judge_quality(_packed(docs), "document.text").where("kept").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, also with changed words."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``."""
    encoded = bpe.encode(docs, bpe.share_ranks(spark, rank_file()))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    folder, docs = new_run_dir(spark, "corpus_pipeline"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
