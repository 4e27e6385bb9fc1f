"""Line-oriented inputs: text files, corpora, integer samples, readings, key/value files.

Each reader returns typed rows plus, where lines can be malformed, the same rows split into
valid and invalid so that bad input is set aside with its origin instead of failing a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylark.functions.numbers import parse_decimal_field, parse_integer_line, split_fields
from skylark.functions.text import corpus_line_array


class InvalidInputError(ValueError):
    """Raised by strict readers; names the first offending lines."""


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the text files at ``paths`` (files or folders): ``line``."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths)).withColumnRenamed(
        "value", "line"
    )


def read_corpus_dir(spark: SparkSession, path: str) -> DataFrame:
    """One row per file of a flat folder: ``doc_id`` (the file's base name) and ``text``.

    Empty files give no row from Spark's whole-text reader, so the file list is taken from
    the input listing and joined on the (URL-encoded) base name, keeping empty documents.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("_name"), F.col("value").alias("text")
    )
    names = [(p.rstrip("/").rsplit("/", 1)[-1],) for p in raw.inputFiles()]
    listing = spark.createDataFrame(names, "_name string")
    return listing.join(raw, "_name", "left").select(
        F.url_decode(F.replace(F.col("_name"), F.lit("+"), F.lit("%2B"))).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def corpus_lines(files: DataFrame, name: str = "file_name", text: str = "text") -> DataFrame:
    """Lines of each file: ``file_name``, ``line_no`` (1-based) and ``line``."""
    return files.select(
        F.col(name).alias("file_name"),
        F.posexplode(corpus_line_array(F.col(text))).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _split_valid(parsed: DataFrame, value_ok: Column, keep: Sequence[str], bad: Sequence[str]):
    valid = parsed.filter(value_ok).select(*keep)
    invalid = parsed.filter(~value_ok).select(*bad)
    return valid, invalid


def read_integers(
    lines: DataFrame, origin: Sequence[str] = ("source", "line_no"), line: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Parse one integer per line leniently.

    Returns ``(valid, invalid)``: ``valid`` holds the origin columns and ``value`` (bigint),
    ``invalid`` the origin columns and the unchanged ``line``. Every line lands in exactly one.
    """
    parsed = lines.select(*origin, line, parse_integer_line(F.col(line)).alias("value"))
    return _split_valid(
        parsed, F.col("value").isNotNull(), [*origin, "value"], [*origin, line]
    )


def read_integers_strict(
    lines: DataFrame, origin: Sequence[str] = ("source", "line_no"), line: str = "line"
) -> DataFrame:
    """Parse one integer per line; raise ``InvalidInputError`` naming bad lines if any exist.

    The check is a single distributed pass that looks for at most a few invalid lines.
    """
    return _all_valid(*read_integers(lines, origin, line), origin, "an integer line")


def _all_valid(valid: DataFrame, invalid: DataFrame, origin: Sequence[str], wanted: str) -> DataFrame:
    """The valid rows, once a pass over the lines has found no invalid one."""
    bad = invalid.limit(5).collect()
    if bad:
        where = ", ".join(" ".join(str(r[c]) for c in origin) for r in bad)
        raise InvalidInputError(f"not {wanted}: {where}")
    return valid


def read_observations_strict(
    lines: DataFrame, origin: Sequence[str] = ("source", "line_no"), line: str = "line"
) -> DataFrame:
    """Parse one reading per line; raise ``InvalidInputError`` naming bad lines if any exist."""
    return _all_valid(*read_observations(lines, origin, line), origin, "a reading")


def read_observations(
    lines: DataFrame, origin: Sequence[str] = ("source", "line_no"), line: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Parse ``label value [more fields]`` readings.

    Fields are split at runs of spaces, tabs and CRs; a leading run gives an empty label.
    Returns ``(valid, invalid)`` with ``label`` and ``value`` (double) on the valid side.
    """
    fields = split_fields(F.col(line))
    parsed = lines.select(
        *origin,
        line,
        fields.getItem(0).alias("label"),
        parse_decimal_field(F.get(fields, 1)).alias("value"),
    )
    return _split_valid(
        parsed, F.col("value").isNotNull(), [*origin, "label", "value"], [*origin, line]
    )


# Shape of a valid line: a non-empty term, '@', a non-empty document without '@', a tab,
# then n or n/total in ASCII digits. The term may itself contain '@'.
KV_LINE = r"\A[^\t]+@[^\t@]+\t[0-9]+(?:/[0-9]+)?\z"


def read_kv(lines: DataFrame, origin: Sequence[str] = ("file", "line_no"), line: str = "line"):
    """Parse ``term@doc<TAB>n`` and ``term@doc<TAB>n/total`` lines of earlier corpus stages.

    The line is split at its first tab and the key at its last '@'; term and document must
    be non-empty, n at least 1 and total, when given, at least n. Returns ``(valid,
    invalid)``: valid rows carry ``term``, ``doc_id``, ``n`` and ``total`` (null if absent).

    One anchored regular expression decides the shape first; the fields are then cut with
    plain string functions. The test is on the line itself, not on parsed columns: Spark would
    put the whole parser into the filter once for each column that the test names.
    """
    c = F.col(line)
    # A valid line has one tab. Cutting there needs no positions, for which characters are counted.
    key, value = F.substring_index(c, "\t", 1), F.substring_index(c, "\t", -1)
    doc = F.substring_index(key, "@", -1)
    n = F.substring_index(value, "/", 1).try_cast("bigint")
    has_total = F.contains(value, F.lit("/"))
    total = F.when(has_total, F.substring_index(value, "/", -1).try_cast("bigint"))
    ok = F.coalesce(c.rlike(KV_LINE) & (n >= 1) & (~has_total | (total >= n)), F.lit(False))
    term = F.substr(key, F.lit(1), F.length(key) - F.length(doc) - 1)
    valid = lines.filter(ok).select(*origin, term.alias("term"), doc.alias("doc_id"), n.alias("n"), total.alias("total"))
    return valid, lines.filter(~ok).select(*origin, line)
