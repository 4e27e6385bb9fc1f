"""Readers of the stored tables and line files, and writers of text outputs."""

from skylark.sources.tables import read_table
from skylark.sources.lines import (
    corpus_lines,
    read_corpus_dir,
    read_integers,
    read_kv,
    read_lines,
    read_observations,
)
from skylark.sources.sinks import compact_text, write_kv, write_partitioned_text

__all__ = [
    "read_table",
    "corpus_lines",
    "read_corpus_dir",
    "read_integers",
    "read_kv",
    "read_lines",
    "read_observations",
    "compact_text",
    "write_kv",
    "write_partitioned_text",
]
