"""Language identification by known words, with character n-grams for the rest.

A word seen often enough in training scores its log frequency in each language. Any other
word backs off to its characters: at each position the longest known n-gram counts, from
four characters down to one, and the word scores their mean.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.llm.batches import limit_batches
from skylark.llm.words import blocks, mix, runs_of, span_hashes

LONGEST = 4
SLOTS = 1 << 16
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@dataclass
class Letters:
    """The words of a text as spans of character codes."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def words(self) -> np.ndarray:
        return span_hashes(self.codes, self.starts, self.ends)

    def grams(self, length: int, at: np.ndarray) -> np.ndarray:
        """Table slots of the n-grams of ``length`` characters at positions ``at``."""
        return (span_hashes(self.codes, at, at + length) % np.uint64(SLOTS)).astype(np.int64)


def read_words(text: str | None) -> Iterator[Letters]:
    """Runs of letters, lower-cased, block by block of the whole text."""
    for block in blocks(text):
        points = np.frombuffer(block.lower().encode("utf-32-le"), "<u4")
        starts, ends = runs_of(_letters()[points])
        if len(starts):
            yield Letters(mix(points.astype(np.uint64) + np.uint64(1)), starts, ends)


def _positions(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each character position of the spans, the characters left in its span, and the span's size."""
    sizes = ends - starts
    offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    size = np.repeat(sizes, sizes)
    return np.repeat(starts, sizes) + offset, size - offset, size


@dataclass
class LanguageModel:
    """Log frequencies per language of known words and of hashed character n-grams."""

    languages: list[str]
    words: np.ndarray  # sorted hashes
    word_logs: np.ndarray  # one row per word
    gram_logs: list[np.ndarray]  # for each length, one row per slot
    gram_known: list[np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without any letter."""
        if not self.languages:
            return UNKNOWN, 0.0
        total, seen = np.zeros(len(self.languages)), False
        for part in read_words(text):
            seen = True
            total += self._score(part)
        if not seen:
            return UNKNOWN, 0.0
        chances = np.exp(total - total.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())

    def _score(self, part: Letters) -> np.ndarray:
        total, hashes = np.zeros(len(self.languages)), part.words()
        known = np.zeros(len(hashes), bool)
        if len(self.words):
            row = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[row] == hashes
            total += self.word_logs[row[known]].sum(axis=0)
        at, left, size = _positions(part.starts[~known], part.ends[~known])
        for length in range(LONGEST, 0, -1):
            fits = np.flatnonzero(left >= length)
            slots = part.grams(length, at[fits])
            if length > 1:
                chosen = self.gram_known[length - 1][slots]
                fits, slots = fits[chosen], slots[chosen]
            total += (1 / size[fits]) @ self.gram_logs[length - 1][slots]
            rest = np.ones(len(at), bool)
            rest[fits] = False
            at, left, size = at[rest], left[rest], size[rest]
        return total


def _count(languages: list[str]):
    """Counts of one partition: words (kind 0) and n-gram slots (kind 1 to ``LONGEST``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = np.zeros((LONGEST, len(languages), SLOTS), np.int64)
        for batch in batches:
            for language, group in batch.groupby("language"):
                index, words = languages.index(language), [np.empty(0, np.uint64)]
                for part in (part for text in group["text"] for part in read_words(text)):
                    words.append(part.words())
                    at, left, _ = _positions(part.starts, part.ends)
                    for length in range(1, LONGEST + 1):
                        grams[length - 1, index] += np.bincount(part.grams(length, at[left >= length]), minlength=SLOTS)
                keys, counts = np.unique(np.concatenate(words), return_counts=True)
                yield pd.DataFrame({"kind": 0, "key": keys.view(np.int64), "language": index, "n": counts})
        kind, index, slot = np.nonzero(grams)
        yield pd.DataFrame({"kind": kind + 1, "key": slot, "language": index, "n": grams[kind, index, slot]})

    return count


def fit_languages(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_documents: int = 40_000,
    min_count: int = 5,
    max_words: int = 200_000,
) -> LanguageModel:
    """Learn a model from the rows with a language.

    Training uses about ``max_documents`` rows, chosen by a hash of all given columns, so
    its cost and the model's size are bounded. Words seen fewer than ``min_count`` times
    are left to the n-grams, as are those beyond the ``max_words`` most frequent.
    """
    limit_batches(labelled.sparkSession)
    rows = labelled.where(F.col(language_column).isNotNull())
    sizes = dict(sorted(rows.groupBy(language_column).count().collect()))
    languages, share = list(sizes), max_documents / max(1, sum(sizes.values()))
    drawn = F.pmod(F.xxhash64(*labelled.columns), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))
    chosen = rows.where(drawn).select(F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    counts = (
        chosen.mapInPandas(_count(languages), "kind int, key long, language int, n long")
        .groupBy("kind", "key")
        .pivot("language", list(range(len(languages))))
        .agg(F.sum("n"))
        .na.fill(0)
        if languages
        else None
    )
    if counts is None:
        return LanguageModel([], np.empty(0, np.uint64), np.zeros((0, 0)), [], [])
    total = sum((F.col(str(i)) for i in range(len(languages))), F.lit(0))
    words = counts.where((F.col("kind") == 0) & (total >= min_count)).orderBy(total.desc(), "key").limit(max_words)
    table = words.unionByName(counts.where("kind > 0")).toPandas().to_numpy(np.int64)

    def logs(found: np.ndarray, all_of: np.ndarray, kinds: int) -> np.ndarray:
        return np.log(found + 0.5) - np.log(all_of + 0.5 * kinds)

    known = table[table[:, 0] == 0]
    keys = known[:, 1].copy().view(np.uint64)
    order = np.argsort(keys)
    gram_counts = np.zeros((LONGEST, SLOTS, len(languages)))
    grams = table[table[:, 0] > 0]
    gram_counts[grams[:, 0] - 1, grams[:, 1]] = grams[:, 2:]
    letters = gram_counts[0].sum(axis=0)
    return LanguageModel(
        languages,
        keys[order],
        logs(known[order, 2:], known[:, 2:].sum(axis=0), len(known)),
        [logs(found, letters, SLOTS) for found in gram_counts],
        [found.sum(axis=1) > 0 for found in gram_counts],
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for every whole text.

    A null text, or one without a letter, gives ``und`` and 0.
    """

    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang", "score"])

    return predict(text)
