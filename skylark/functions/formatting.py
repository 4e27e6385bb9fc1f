"""Text formats of report lines and key/value files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score format: comma thousands separators, at most twelve decimals (rounded half-even),
# no trailing zeros, e.g. 0.301029995664 or 0.
SCORE_PATTERN = "#,###,###.############"


def format_score(col: Column) -> Column:
    """A double as a human-readable score string (see SCORE_PATTERN)."""
    return F.call_function("format_number", col, F.lit(SCORE_PATTERN))


def escape_kv_term(col: Column) -> Column:
    """Escape a term for a ``key<TAB>value`` line: backslash doubles, tab becomes ``\\t``."""
    return F.replace(F.replace(col, F.lit("\\"), F.lit("\\\\")), F.lit("\t"), F.lit("\\t"))
