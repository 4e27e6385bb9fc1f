"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks.

The encoder first splits a text into pre-tokens by a pattern, then merges bytes within
each. A long text is cut into overlapping chunks that tasks pre-tokenise on their own.
Where the boundaries of two neighbours agree inside their overlap, both continue alike, so
the text is cut there and the pieces are encoded apart. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm.batches import limit_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def build_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding for a rank file's content: lines of a base64 token and its id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file, of fixed size, to all executors."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encode_column(ranks: Broadcast, text: Column) -> Column:
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoding = build_encoding(ranks.value)
        found = (encoding.encode_ordinary(text) for text in texts.fillna(""))
        return pd.Series([np.array(array("I", ids), "<u4").tobytes() for ids in found], dtype=object)

    # Else a filter on the ids would move below them, and every text be encoded twice.
    return encode.asNondeterministic()(text)


def decode(ranks: Broadcast, tokens: Column) -> Column:
    """The bytes of a token column as ``encode`` returns it; null gives no bytes."""

    @F.pandas_udf("binary")
    def join_bytes(rows: pd.Series) -> pd.Series:
        encoding = build_encoding(ranks.value)
        return pd.Series([encoding.decode_bytes(np.frombuffer(row or b"", "<u4").tolist()) for row in rows], dtype=object)

    return join_bytes(tokens)


def safe_boundaries(text: str) -> list[int]:
    """Starts of pre-tokens that follow a character other than white space.

    A cut there leaves the pre-tokens on both sides as they are.
    """
    starts = (found.start() for found in regex.finditer(PATTERN, text))
    return [at for at in starts if at and not text[at - 1].isspace()]


def _cuts(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """For each ``key``, the sorted positions where its text may be cut, 0 included."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                for start in range(0, len(text), chunk):
                    yield pd.DataFrame({"key": [key], "start": [start], "part": [text[start : start + chunk + overlap]]})

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, start, part in zip(batch["key"], batch["start"], batch["part"]):
                found = np.array([0, *safe_boundaries(part)]) + start
                head, tail = found[found <= start + overlap], found[found >= start + chunk]
                yield pd.DataFrame({"key": [key] * 2, "joint": [start, start + chunk], "head": [head, None], "tail": [None, tail]})

    parts = texts.mapInPandas(cut, "key string, start long, part string").repartition("key", "start")
    sides = parts.mapInPandas(meet, "key string, joint long, head array<long>, tail array<long>")
    joints = sides.groupBy("key", "joint").agg(F.max("head").alias("head"), F.max("tail").alias("tail"))
    at = F.when(F.col("joint") == 0, F.lit(0)).otherwise(F.array_min(F.array_intersect("head", "tail")))
    # Behind a joint without a common boundary, agreement no longer proves a boundary: the
    # rest of that text stays in one piece.
    return (
        joints.where("head is not null")
        .withColumn("at", at)
        .groupBy("key")
        .agg(
            F.min(F.when(F.col("at").isNull(), F.col("joint"))).alias("lost"),
            F.collect_list(F.when(F.col("at").isNotNull(), F.struct("joint", "at"))).alias("found"),
        )
        .select("key", F.expr("array_sort(transform(filter(found, x -> lost is null or x.joint < lost), x -> x.at))").alias("cuts"))
    )


def _encode_long(ranks: Broadcast, texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``key`` and ``token_ids`` for texts of more than one chunk."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, cuts in zip(batch["key"], batch["text"], batch["cuts"]):
                for start, end in zip(cuts, [*cuts[1:], len(text)]):
                    yield pd.DataFrame({"key": [key], "start": [start], "piece": [text[start:end]]})

    pieces = texts.join(_cuts(texts, chunk, overlap), "key").mapInPandas(split, "key string, start long, piece string")
    encoded = pieces.repartition("key", "start").select("key", "start", F.hex(_encode_column(ranks, F.col("piece"))).alias("ids"))
    ordered = encoded.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "ids"))).alias("parts"))
    return ordered.select("key", F.unhex(F.array_join("parts.ids", "")).alias("token_ids"))


def encode(
    documents: DataFrame, ranks: Broadcast, text_column: str = "text", chunk: int = 1 << 16, overlap: int = 1 << 9
) -> DataFrame:
    """Add ``token_ids``, the ids of the whole text as little-endian unsigned 32-bit integers.

    ``ranks`` comes from ``share_ranks``. Special tokens are not recognised: their strings
    are ordinary text. A null text counts as empty and gives no ids. Texts of up to
    ``chunk`` characters are encoded where they are; longer ones, each distinct text once,
    are cut as described above. Repeated rows are all returned.
    """
    limit_batches(documents.sparkSession)
    text = F.col(text_column)
    size = F.coalesce(F.length(text), F.lit(0))
    short = documents.where(size <= chunk).withColumn("token_ids", _encode_column(ranks, text))
    long = documents.where(size > chunk).withColumn("_key", F.sha2(text, 256))
    texts = long.groupBy(F.col("_key").alias("key")).agg(F.first(text).alias("text"))
    ids = _encode_long(ranks, texts, chunk, overlap).withColumnRenamed("key", "_key")
    return short.unionByName(long.drop("token_ids").join(ids, "_key").drop("_key"))
