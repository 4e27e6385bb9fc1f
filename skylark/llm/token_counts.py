"""Token counts that follow edits without counting the whole text again.

A text is cut into segments at places where a pre-token ends whatever follows, and a tree
over the segments holds, per node, the characters and tokens below it. An edit finds its
segments by descending the character counts. Only these segments, and the ones that hold
the characters next to the edit, are encoded again; then the sums above them are updated.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from skylark.llm.bpe import build_encoding

TREE = "chars array<long>, tokens array<long>"
SEGMENT = 512

# White space after another character always starts a pre-token, and so does anything but a
# letter after a letter. The latter also cuts texts of languages without spaces.
_BREAK = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\s\p{L}])")


def _segments(text: str, size: int) -> list[str]:
    """The text in pieces that end at the first break after ``size`` characters."""
    cuts = [0]
    while found := _BREAK.search(text, cuts[-1] + size):
        cuts.append(found.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class CountTree:
    """Segment sums as a binary heap: node 1 is the whole text, the last half the segments."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray, encoding, segment: int = SEGMENT):
        self.chars, self.tokens, self.encoding, self.segment = chars, tokens, encoding, segment

    @classmethod
    def build(cls, text: str, encoding, segment: int = SEGMENT) -> CountTree:
        tree = cls(np.zeros(2, np.int64), np.zeros(2, np.int64), encoding, segment)
        tree._plant(*tree._measure(text))
        return tree

    def _measure(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of each segment of a text."""
        pieces = _segments(text, self.segment)
        return [len(piece) for piece in pieces], [len(self.encoding.encode_ordinary(piece)) for piece in pieces]

    def _plant(self, chars: Sequence[int], tokens: Sequence[int]) -> None:
        """Build all sums anew over the given segments."""
        width = 1 << (len(chars) - 1).bit_length()
        self.chars, self.tokens = np.zeros(2 * width, np.int64), np.zeros(2 * width, np.int64)
        self.chars[width : width + len(chars)] = chars
        self.tokens[width : width + len(tokens)] = tokens
        for node in range(width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _segment_at(self, position: int) -> tuple[int, int]:
        """The segment that holds a character, as a node, and the segment's start."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def replace(self, text: str, start: int, length: int, new: str) -> str:
        """Apply an edit to ``text``, which the tree describes, and return the new text."""
        end = start + length
        first, left = self._segment_at(max(0, start - 1))
        last, right = self._segment_at(min(end, len(text) - 1)) if text else (first, left)
        right += int(self.chars[last])
        region = text[left:start] + new + text[end:right]
        chars, tokens = self._measure(region)
        if len(chars) > last - first + 1:
            # More segments than there is room for: the others keep their counts.
            width = len(self.chars) // 2
            every = [np.concatenate((old[width:first], new, old[last + 1 :])) for old, new in ((self.chars, chars), (self.tokens, tokens))]
            used = every[0] > 0
            self._plant(every[0][used], every[1][used])
            return text[:start] + new + text[end:]
        self.chars[first : last + 1] = self.tokens[first : last + 1] = 0
        self.chars[first : first + len(chars)], self.tokens[first : first + len(chars)] = chars, tokens
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._add_up(node)
        return text[:start] + new + text[end:]


def build_counts(ranks: Broadcast, text: Column) -> Column:
    """The count tree of every text; a null text counts as empty."""

    @F.pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [CountTree.build(text or "", build_encoding(ranks.value)) for text in texts]
        return pd.DataFrame({"chars": [tree.chars for tree in trees], "tokens": [tree.tokens for tree in trees]})

    return build(text)


def edit_counts(ranks: Broadcast, text: Column, tree: Column, edits: Column) -> Column:
    """Apply edits to texts and their trees; returns a struct of ``text`` and the new tree.

    ``edits`` is an array of (``start``, ``length``, ``new``), applied in order, each to the
    text that the ones before it left. Positions beyond the text's end mean its end; null
    arrays and null strings change nothing and insert nothing.
    """

    @F.pandas_udf(f"text string, {TREE}")
    def apply(texts: pd.Series, trees: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        rows = []
        for text, chars, tokens, listed in zip(texts, trees["chars"], trees["tokens"], changes):
            text, state = text or "", CountTree(np.array(chars), np.array(tokens), build_encoding(ranks.value))
            for change in listed if listed is not None else ():
                start = min(max(int(change["start"]), 0), len(text))
                length = min(max(int(change["length"]), 0), len(text) - start)
                text = state.replace(text, start, length, change["new"] or "")
            rows.append((text, state.chars, state.tokens))
        return pd.DataFrame(rows, columns=["text", "chars", "tokens"])

    return apply(text, tree, edits)


def token_count(tree: Column) -> Column:
    """The tokens of the whole text: the sum at the root."""
    return F.element_at(tree["tokens"], 2)
