"""Column expressions used across the jobs. All run inside the JVM (no Python UDFs)."""

from skylark.functions.cities import city_of, resolve_location, valid_or_unknown
from skylark.functions.numbers import parse_decimal_field, parse_integer_line, split_fields
from skylark.functions.text import (
    corpus_line_array,
    letters_only,
    strip_literal_pattern,
    term_pieces,
    whitespace_tokens,
)
from skylark.functions.formatting import escape_kv_term, format_score

__all__ = [
    "city_of",
    "resolve_location",
    "valid_or_unknown",
    "parse_decimal_field",
    "parse_integer_line",
    "split_fields",
    "corpus_line_array",
    "letters_only",
    "strip_literal_pattern",
    "term_pieces",
    "whitespace_tokens",
    "escape_kv_term",
    "format_score",
]
