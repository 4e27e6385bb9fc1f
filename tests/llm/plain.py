"""Plain Python versions of the operators' definitions, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0d]+")
INDEX_WORD = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
CAPITALS = {code: code + 32 for code in range(65, 91)}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def form(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated runs of three."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def run_set(text: str | None, length: int = 5) -> frozenset:
    words = WORD.findall((text or "").translate(CAPITALS))
    return frozenset(tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))) if words else frozenset()


def groups(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    """The least id that each document is linked to, over all pairs."""
    sets = {key: run_set(text) for key, text in texts.items()}
    owners: dict[tuple, list[int]] = {}
    for key, members in sets.items():
        for member in members:
            owners.setdefault(member, []).append(key)
    parent = {key: key for key in texts}

    def root(key: int) -> int:
        while parent[key] != key:
            key = parent[key]
        return key

    common = Counter((a, b) for keys in owners.values() for i, a in enumerate(keys) for b in keys[i + 1 :])
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {key: root(key) for key in texts}


def phrase_hits(texts: dict, phrases: dict, window: int = 10) -> dict:
    """Words, words hit and sorted items for each text."""
    windows: dict[tuple, set[str]] = {}
    for item, text in phrases.items():
        words = INDEX_WORD.findall((text or "").translate(CAPITALS))
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(str(item))
    sizes = {len(words) for words in windows}
    found = {}
    for key, text in texts.items():
        words, hit, items = INDEX_WORD.findall((text or "").translate(CAPITALS)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if match := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    items |= match
        found[key] = (len(words), len(hit), sorted(items))
    return found


def prefix_nodes(turns: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    """For each node (least conversation, depth): parent, conversations, children, leaves, saved bytes."""
    members: dict[tuple, list[int]] = {}
    for key, said in turns.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(key)
    found, parents = {}, {other[:-1] for other in members if other}
    for path, keys in members.items():
        below = [other for other in members if other[: len(path)] == path]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        children = sum(len(other) == len(path) + 1 for other in below)
        parent = min(members[path[:-1]]) if path else None
        found[min(keys), len(path)] = parent, len(keys), children, sum(other not in parents for other in below), saved
    return found
