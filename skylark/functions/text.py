"""Tokenisers and line splitting for post text and corpus files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whitespace token is a maximal run of characters other than space, tab, LF, CR and
# form feed; case and punctuation stay.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# Corpus terms are cut at every space, CR and LF only, so tabs stay inside a term.
TERM_DELIMITER = r"[ \r\n]"

# The literal text removed from every term piece. It is matched as plain text, not as a
# regular expression, so it almost never changes a term.
TERM_LITERAL_REMOVED = "^[a-zA-Z]"

# A term piece is kept when it holds at least one character that is not Java whitespace
# (Character.isWhitespace), i.e. it is not blank.
NOT_BLANK = r"\P{javaWhitespace}"

# A line ends at LF, CR LF or a lone CR.
LINE_BREAK = r"\r\n|\r|\n"


def whitespace_tokens(text: Column) -> Column:
    """Array of the whitespace tokens of ``text`` in order; empty for empty or null text."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN), 0), F.array().cast("array<string>")
    )


def term_pieces(text: Column) -> Column:
    """Array of raw term pieces: ``text`` cut at every space, CR and LF (blank pieces kept)."""
    return F.split(text, TERM_DELIMITER, -1)


def strip_literal_pattern(piece: Column) -> Column:
    """Remove the literal substring '^[a-zA-Z]' from a term piece."""
    return F.replace(piece, F.lit(TERM_LITERAL_REMOVED), F.lit(""))


def letters_only(piece: Column) -> Column:
    """Keep only the ASCII letters of a term piece."""
    return F.regexp_replace(piece, "[^a-zA-Z]", "")


def corpus_line_array(text: Column) -> Column:
    """The lines of a file's text, as a line-oriented reader sees them.

    Lines end at LF, CR LF or a lone CR; a break at the very end does not open another
    line; an empty text has no line; empty lines in between are kept.
    """
    body = F.regexp_replace(text, r"(?:\r\n|\r|\n)\z", "")
    return F.when(
        text.isNull() | (text == F.lit("")), F.array().cast("array<string>")
    ).otherwise(F.split(body, LINE_BREAK, -1))
