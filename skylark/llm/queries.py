"""The operators of this package applied to whole stored tables.

Each function takes a session and the folder of the tables, and returns one row per
document, page or conversation. Digest columns stand for long results, so that two runs
can be compared without moving texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skylark.llm import (
    bpe,
    chat_format,
    decontamination,
    language,
    licences,
    near_duplicates,
    packing,
    prefix_tree,
    quality_model,
    quality_rules,
    token_counts,
    url_rules,
    whitening,
)
from skylark.llm.batches import limit_batches
from skylark.sources.tables import read_table

URL_RULES = [
    url_rules.parse_rule("net/", "block"),
    url_rules.parse_rule("example.net/en/", "allow"),
    url_rules.parse_rule("example.com/de/", "block"),
    url_rules.parse_rule("org/fr/", "allow"),
]


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A byte-level vocabulary, the multilingual one by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts by the CRC-32 of its id."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(part == fold, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text", "lang"])
    held_out = _fold(4, 2)
    model = language.fit_languages(documents.where(~held_out))
    found = language.predict_language(F.col("text"), model)
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "url"])
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form statistics of every document and whether the quality rules keep it."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.judge_quality(documents).select(
        "doc_id", *[f"stats.{name}" for name in counts], "base_failed", "kept", "ratio"
    )


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the decoded bytes."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    ranks = bpe.share_ranks(spark, rank_file())
    encoded = bpe.encode(documents, ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ranks, F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    held_out = _fold(5, 0)
    labels = read_table(spark, base_dir, "labels", ["doc_id", "quality"]).where(~held_out)
    model = quality_model.fit_quality(documents.where(~held_out), labels)
    scored = quality_model.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at 85 % common five-word runs."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    found = near_duplicates.near_duplicates(documents, min_percent=85).drop("text_hash")
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the words inside ten-word benchmark windows and the items found.

    ``n_near_items`` and ``near_items_sha256`` tell the items whose rarest words stand close
    together, which also finds passages with changed words.
    """
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    benchmark = read_table(spark, base_dir, "benchmark", ["item_id", "text"])
    near = decontamination.near_items(documents, benchmark)
    found = decontamination.find_phrases(documents, benchmark).withColumn("text_key", F.xxhash64("text"))
    near_items = F.coalesce("near_items", F.array().cast("array<string>"))
    return found.join(near, "text_key", "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size(near_items).cast("long").alias("n_near_items"),
        F.sha2(F.array_join(near_items, ","), 256).alias("near_items_sha256"),
    )


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of a document that reads like a licence notice."""
    return licences.scan_licences(read_table(spark, base_dir, "documents", ["doc_id", "text"]))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``) and read them back.

    Each row answers the one before it in its conversation; rows of the same turn follow
    each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    messages = conversations.select(
        F.col("conv_id").alias("tree"), place.alias("node"), (place - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )
    written = chat_format.format_conversations(messages)
    read = written.withColumns(
        {"turns": chat_format.read_turns(F.col("formatted")), "masked": chat_format.read_masked(F.col("formatted"), F.col("loss_spans"))}
    )
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def edited_token_counts(documents: DataFrame) -> DataFrame:
    """Token counts before and after ``edits`` for rows of ``doc_id``, ``text`` and ``edits``."""
    limit_batches(documents.sparkSession)
    ranks = bpe.share_ranks(documents.sparkSession, rank_file())
    counted = documents.withColumn("tree", token_counts.build_counts(ranks, F.col("text")))
    edited = counted.withColumn("edited", token_counts.edit_counts(ranks, F.col("text"), F.col("tree"), F.col("edits")))
    return edited.select(
        "doc_id",
        token_counts.token_count(F.col("tree")).alias("n_tokens"),
        token_counts.token_count(F.col("edited")).alias("n_tokens_edited"),
        F.length("edited.text").cast("long").alias("n_chars_edited"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading whitened components of every complete embedding, one row per component."""
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    vectors = vectors.select("vec_id", whitening.fixed_point(F.col("embedding")).alias("vector")).where("vector is not null")
    model = whitening.fit_whitening(vectors)
    found = vectors.select("vec_id", whitening.whiten(F.col("vector"), model).alias("found")).select("vec_id", "found.*")
    error = whitening.identity_error(found)
    shares = F.lit((model.variances / (model.total or 1)).tolist()).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def packed_documents(spark: SparkSession, base_dir: str, size: int = 1024) -> DataFrame:
    """The tokens of all documents, each followed by id 0, dealt out over sequences."""
    documents = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    encoded = bpe.encode(documents, bpe.share_ranks(spark, rank_file("byte_bpe_50k.tiktoken")))
    ended = encoded.select("doc_id", F.concat("token_ids", F.lit(bytes(4))).alias("token_ids"))
    return packing.pack(ended, size).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _joined_digests(rows: DataFrame, by: list[str], number: str) -> DataFrame:
    """SHA-256 of the comma-joined, ascending numbers of each group, as ``digest``.

    A group is joined in pieces, and the pieces stream through the hash one by one.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = groupby(zip(*(batch[name].tolist() for name in (*by, number))), key=lambda row: row[:-1])
            pieces = [(*key, [row[-1] for row in group]) for key, group in groups]
            yield pd.DataFrame([(*key, ids[0], ",".join(map(str, ids))) for *key, ids in pieces], columns=[*by, number, "piece"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, piece in zip(*(batch[name].tolist() for name in (*by, "piece"))):
                if key != last:
                    done += [(*last, state.hexdigest())] if last else []
                    last, state = key, hashlib.sha256(piece.encode())
                else:
                    state.update(f",{piece}".encode())
            yield pd.DataFrame(done, columns=[*by, "digest"])
        if last:
            yield pd.DataFrame([(*last, state.hexdigest())], columns=[*by, "digest"])

    keys = "".join(f"{name} long, " for name in by)
    ordered = rows.select(*by, number).repartitionByRange(*by, number).sortWithinPartitions(*by, number)
    pieces = ordered.mapInPandas(join, f"{keys}{number} long, piece string")
    return pieces.repartition(*by).sortWithinPartitions(*by, number).mapInPandas(digest, f"{keys}digest string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix tree of conversations, with a digest of those that end at each node."""
    nodes, ends = prefix_tree.prefix_tree(turns, conversations)
    by = ["hash_1", "hash_2"]
    digests = _joined_digests(ends, by, "conv_id").withColumnRenamed("digest", "ends_sha256")
    return nodes.join(digests, by, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
