"""64-bit hashes of the words of a text and of runs of words, computed with NumPy.

A word is a longest run of characters other than the six ASCII white-space characters
(space and U+0009 to U+000D). Words are hashed without being cut out as strings: a prefix
sum of byte codes times powers of an odd constant gives the hash of any byte range.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_GAP = re.compile(r"[\x20\x09-\x0d]")
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20

_IS_GAP = np.zeros(256, bool)
_IS_GAP[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _codes(fold_case: bool) -> np.ndarray:
    """A pseudo-random code per byte; with ``fold_case``, A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        tables.append(np.cumprod(factors, dtype=np.uint64))
    return tables[0], tables[1]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``starts[i]:ends[i]`` of a sequence of codes; equal spans agree."""
    power, inverse = _powers(max(1 << 12, 1 << len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * power[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def runs_of(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of true values."""
    steps = np.diff(np.concatenate(([0], inside.view(np.int8), [0])).astype(np.int8))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def blocks(text: str | None) -> Iterator[str]:
    """The text in pieces of about a million characters that end before white space.

    Work on one piece at a time keeps memory from following the longest text.
    """
    text, start = text or "", 0
    while start < len(text):
        gap = _GAP.search(text, start + _BLOCK) if len(text) - start > _BLOCK else None
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def word_hashes(text: str | None, fold_case: bool = False) -> np.ndarray:
    """One hash per word of ``text``, in order; a null or blank text has none.

    ``fold_case`` hashes A-Z as a-z; other letters keep their case.
    """
    parts = [np.empty(0, np.uint64)]
    for block in blocks(text):
        data = np.frombuffer(block.encode(), np.uint8)
        parts.append(span_hashes(_codes(fold_case)[data], *runs_of(~_IS_GAP[data])))
    return np.concatenate(parts)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash per run of ``length`` consecutive words, in order of the runs' starts.

    Fewer words than ``length`` give no run.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = total * np.uint64(_BASE) + words[offset : offset + count]
    return mix(total + np.uint64(length))


def shingles(text: str | None, length: int) -> np.ndarray:
    """The sorted distinct hashes of the text's runs of ``length`` words, A-Z lower-cased.

    A text with fewer words, but at least one, has its whole word sequence as its only
    member; a text without words has none.
    """
    words = word_hashes(text, fold_case=True)
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words
