"""Counts that describe the form of a text: words, symbols, repeats, letter case."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skylark.llm.words import run_hashes, word_hashes

FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_small",
    "n_digits",
    "n_marks",
)
_GAPS = " \t\n\v\f\r"


def _places(characters: str) -> list[int]:
    return [ord(c) for c in characters]


def count_repeated_words(words: np.ndarray, length: int = 3) -> int:
    """Words inside runs of ``length`` words that occur at least twice, first ones included."""
    runs = run_hashes(words, length)
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    same = ranked[1:] == ranked[:-1]
    repeated = np.zeros(len(runs), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for offset in range(length):
        covered[offset : offset + len(runs)] |= repeated
    return int(covered.sum())


def describe(text: str | None) -> tuple[int, ...]:
    """The counts named in ``FIELDS``, over the whole text; all 0 for a null text.

    ``n_dup_lines`` counts lines that hold a word and equal an earlier line; ``n_marks``
    counts ASCII punctuation other than the symbols ``#*$%&|<>``.
    """
    text = text or ""
    words = word_hashes(text)
    bytes_ = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line.strip(_GAPS)]
    symbols = int(bytes_[_places("#*$%&|<>")].sum())
    return (
        len(words),
        len(text) - int(bytes_[_places(_GAPS)].sum()),
        symbols,
        len(lines) - len(set(lines)),
        count_repeated_words(words),
        len(lines),
        int(bytes_[65:91].sum()),
        int(bytes_[97:123].sum()),
        int(bytes_[48:58].sum()),
        int(bytes_[33:48].sum() + bytes_[58:65].sum() + bytes_[91:97].sum() + bytes_[123:127].sum()) - symbols,
    )


@F.pandas_udf(StructType([StructField(name, LongType()) for name in FIELDS]))
def text_statistics(texts: pd.Series) -> pd.DataFrame:
    """``describe`` for a column of texts, as a struct."""
    return pd.DataFrame([describe(text) for text in texts], columns=list(FIELDS))
