"""Allow and block rules for URLs, matched by a sorted sweep over reversed host names.

With its labels reversed, a host and all its subdomains form one interval of the sort
order: ``example.net`` covers everything from ``net.example.`` up to ``net.example/``. Rows
are sorted by that key within their partition and swept together with the sorted rules. A
stack holds the rules whose intervals cover the current key, inner ones on top.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with its subdomains and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def start(self) -> str:
        return host_key(self.host)

    @property
    def end(self) -> str:
        return self.start[:-1] + "/"


def parse_rule(text: str, verdict: str) -> UrlRule:
    """A rule from ``host/path``, for example ``example.net/en/``."""
    host, slash, path = text.partition("/")
    return UrlRule(host, slash + path, verdict)


def host_key(host: str) -> str:
    return ".".join(reversed(host.split("."))) + "."


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), _CAPITALS, _SMALL)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


class HostRules:
    """The rules of one host, sorted by path; each knows the longest other path it lies under."""

    def __init__(self, rules: list[UrlRule]):
        self.start, self.end = rules[0].start, rules[0].end
        best = {rule.path: rule for rule in sorted(rules, key=lambda rule: rule.verdict)}
        self.paths = sorted(best)
        self.rules, self.outer, inside = [best[path] for path in self.paths], [], []
        for at, path in enumerate(self.paths):
            while inside and not path.startswith(self.paths[inside[-1]]):
                inside.pop()
            self.outer.append(inside[-1] if inside else -1)
            inside.append(at)

    def find(self, path: str) -> UrlRule | None:
        """The rule with the longest path that ``path`` starts with."""
        at = bisect_right(self.paths, path) - 1
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.outer[at]
        return self.rules[at] if at >= 0 else None


class Sweep:
    """Finds the rule for keys that come in sorted order."""

    def __init__(self, rules: list[UrlRule]):
        ordered = sorted(rules, key=lambda rule: rule.start)
        self.rules = [HostRules(list(group)) for _, group in groupby(ordered, key=lambda rule: rule.start)]
        self.restart()

    def restart(self) -> None:
        self.stack: list[HostRules] = []
        self.next, self.last = 0, ""

    def find(self, key: str, path: str) -> UrlRule | None:
        if key < self.last:
            self.restart()
        self.last = key
        while self.next < len(self.rules) and self.rules[self.next].start <= key:
            rule = self.rules[self.next]
            self._leave(rule.start)
            self.stack.append(rule)
            self.next += 1
        self._leave(key)
        fitting = [rule for host in self.stack if (rule := host.find(path))]
        return max(fitting, key=lambda rule: (len(rule.text), len(rule.host), rule.verdict), default=None)

    def _leave(self, key: str) -> None:
        while self.stack and self.stack[-1].end <= key:
            self.stack.pop()


def judge_urls(pages: DataFrame, rules: list[UrlRule], url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting rule decides, at equal length the one with the longer host; of two
    equal rules that disagree, ``block`` wins. Without one, ``rule`` is null and
    ``verdict`` is ``default``; so it is for null and malformed URLs. Rules are sent to
    every task, so a list may hold at most ``MAX_RULES``. Rows stay in their partitions: a
    very common host needs no special care.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit in a task")

    @F.pandas_udf("rule string, verdict string")
    def sweep(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        state = Sweep(rules)
        for keys, paths in batches:
            found = [state.find(key, path) for key, path in zip(keys, paths)]
            yield pd.DataFrame(
                {"rule": [rule and rule.text for rule in found], "verdict": [rule.verdict if rule else default for rule in found]}
            )

    host, path = url_parts(F.col(url_column))
    keyed = pages.withColumns({"host": host, "path": path}).withColumn(
        "_key", F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    )
    return (
        keyed.sortWithinPartitions("_key")
        .withColumn("_found", sweep("_key", "path"))
        .withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")})
        .drop("_key", "_found")
    )
