"""Quality rules: plain limits on a text's form, then a log-likelihood ratio of its words.

The ratio follows importance resampling with hashed n-grams: words and word pairs are
hashed into buckets, and two multinomials over the buckets are fitted, one to trusted
documents and one to the whole corpus. A text's score is its mean log ratio per n-gram, so
long and short texts compare alike. Every text at or above the threshold is kept; nothing
is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylark.llm.batches import limit_batches
from skylark.llm.statistics import text_statistics
from skylark.llm.words import run_hashes, word_hashes

BUCKETS = 1 << 16
MIN_SCORE = -0.2


def _buckets(text: str | None) -> np.ndarray:
    words = word_hashes(text)
    return (np.concatenate([words, run_hashes(words, 2)]) % np.uint64(BUCKETS)).astype(np.int64)


def fit_ratio(documents: DataFrame, trusted: Column, text_column: str = "text") -> np.ndarray:
    """Log ratio of trusted to corpus probability for each n-gram bucket.

    Counts cover every document. Each task adds up its own counts before the shuffle; the
    result has a fixed size, whatever the corpus holds. Without trusted documents all
    ratios are 0, up to smoothing.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, chosen in zip(batch["text"], batch["trusted"]):
                found = np.bincount(_buckets(text), minlength=BUCKETS) if text else 0
                totals[0] += found
                if chosen:
                    totals[1] += found
        seen = np.flatnonzero(totals[0])
        yield pd.DataFrame({"bucket": seen, "corpus": totals[0][seen], "target": totals[1][seen]})

    rows = documents.select(F.col(text_column).alias("text"), F.coalesce(trusted, F.lit(False)).alias("trusted"))
    counted = rows.mapInPandas(count, "bucket long, corpus long, target long")
    table = counted.groupBy("bucket").agg(F.sum("corpus"), F.sum("target")).toPandas().to_numpy()
    totals = np.ones((2, BUCKETS))
    if len(table):
        totals[:, table[:, 0].astype(np.int64)] += table[:, 1:].T
    shares = totals / totals.sum(axis=1, keepdims=True)
    return np.log(shares[1]) - np.log(shares[0])


def ratio_score(ratios: np.ndarray, text: Column) -> Column:
    """Mean log ratio of a text's n-grams; 0 for a text without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = (_buckets(text) for text in texts)
        return pd.Series([float(ratios[x].mean()) if len(x) else 0.0 for x in found], dtype="float64")

    return score(text)


def fails_limits(stats: Column) -> Column:
    """Fewer than 50 words, or over half of the words in repeated runs of three."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def beyond_doubt(stats: Column) -> Column:
    """Plain running text: no repeats, hardly a symbol, mostly small letters."""
    return (
        ~fails_limits(stats)
        & (stats["n_dup_lines"] == 0)
        & (200 * stats["n_symbols"] <= stats["n_words"])
        & (5 * stats["n_capitals"] <= stats["n_small"])
    )


def judge_quality(documents: DataFrame, text_column: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``stats``, ``base_failed``, ``ratio`` and ``kept`` to every document.

    The trusted documents are those whose form is beyond doubt. The less of the corpus they
    make up, the higher all ratios lie; where most of it is junk, raise ``min_score``. A
    null or empty text has no words, fails the limits and is not kept. Repeated rows are
    judged alike; existing columns of these four names are replaced.
    """
    limit_batches(documents.sparkSession)
    stats = text_statistics(text_column)
    described = documents.select(F.col(text_column).alias("text"), stats.alias("stats"))
    ratios = fit_ratio(described, beyond_doubt(F.col("stats")))
    return (
        documents.withColumn("stats", stats)
        .withColumn("base_failed", fails_limits(F.col("stats")))
        .withColumn("ratio", ratio_score(ratios, F.col(text_column)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= min_score))
    )
