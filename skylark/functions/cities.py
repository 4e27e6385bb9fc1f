"""Resolving a post to the city it is counted under."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# A city name is one or more ASCII letters or digits, nothing else. \A and \z anchor the
# whole string, so a trailing line break does not slip through as it would with $.
CITY_PATTERN = r"\A[a-zA-Z0-9]+\z"


def resolve_location(place: str = "place", user: str = "user") -> Column:
    """The place's full name when the post has a place, else the author's profile location.

    A post with a place never falls back to the user, even when the place name is null or
    empty. Null when neither is present.
    """
    return F.when(F.col(place).isNotNull(), F.col(f"{place}.full_name")).when(
        F.col(user).isNotNull(), F.col(f"{user}.location")
    )


def valid_or_unknown(col: Column, pattern: str = CITY_PATTERN) -> Column:
    """Keep ``col`` when it matches ``pattern`` in full; anything else, null included, is 'Unknown'."""
    return F.when(col.rlike(pattern), col).otherwise(F.lit(UNKNOWN))


def city_of(place: str = "place", user: str = "user", pattern: str = CITY_PATTERN) -> Column:
    """City of a post: the resolved location if it is a plain name, else 'Unknown'."""
    return valid_or_unknown(resolve_location(place, user), pattern)


def place_key(location: Column) -> Column:
    """What the spellings of a place have in common: its letters, digits and accents, lower-cased."""
    return F.regexp_replace(F.lower(location), r"[^\p{L}\p{Nd}\p{M}]|[\x{FE00}-\x{FE0F}]", "")
