"""Word counts and TF-IDF over a table of documents.

Term statistics are long-form tables: ``(term, doc_id, n)`` rows, one per term occurring
in a document. Per-term totals are computed with ``groupBy(term)`` (partially aggregated
before the shuffle) and joined back, rather than with a window over ``term``: a window
would send every document of a very common term to one task, whereas adaptive execution
can split a skewed join partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylark.functions.text import (
    NOT_BLANK,
    letters_only,
    strip_literal_pattern,
    term_pieces,
    whitespace_tokens,
)


# Stored tables of up to so many terms are sent to every task.
BROADCAST_TERMS = 1_000_000


def sent_if_small(per_term: DataFrame) -> DataFrame:
    """A stored table with a row per term, for a join: short ones are sent to every task.

    The larger table then stays where it is instead of being dealt out by term.
    """
    return F.broadcast(per_term) if per_term.count() <= BROADCAST_TERMS else per_term


def tokens(df: DataFrame, text: str = "text", keep: tuple[str, ...] = (), with_position: bool = False,
           out: str = "token") -> DataFrame:
    """One row per whitespace token of ``text`` (maximal runs of non space/tab/LF/CR/FF)."""
    if with_position:
        return df.select(
            *keep, F.posexplode(whitespace_tokens(F.col(text))).alias("_pos", out)
        ).select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), out)
    return df.select(*keep, F.explode(whitespace_tokens(F.col(text))).alias(out))


def word_count(df: DataFrame, text: str = "text", by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every whitespace token: ``*by, word, n``."""
    return (
        tokens(df, text, keep=by, out="word")
        .groupBy(*by, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def terms(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
          letters: bool = False) -> DataFrame:
    """One row per term occurrence: ``doc_id, term``.

    Text is cut at every space, CR and LF. By default the literal '^[a-zA-Z]' is removed
    from each piece and blank pieces are dropped (tabs stay inside terms). With
    ``letters=True`` every character that is not an ASCII letter is removed instead and
    pieces left empty are dropped.
    """
    pieces = df.select(
        F.col(doc_id).alias("doc_id"), F.explode(term_pieces(F.col(text))).alias("_piece")
    )
    if letters:
        return pieces.select("doc_id", letters_only(F.col("_piece")).alias("term")).filter(
            F.col("term") != ""
        )
    return pieces.select("doc_id", strip_literal_pattern(F.col("_piece")).alias("term")).filter(
        F.col("term").rlike(NOT_BLANK)
    )


def term_counts(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                letters: bool = False) -> DataFrame:
    """Occurrences of each term in each document: ``term, doc_id, n``."""
    return (
        terms(df, doc_id, text, letters)
        .groupBy("term", "doc_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def term_stats(counts: DataFrame) -> DataFrame:
    """Per term: ``total`` occurrences over all documents and ``doc_freq``, documents using it."""
    return counts.groupBy("term").agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("doc_freq")
    )


def document_frequency(counts: DataFrame) -> DataFrame:
    """Number of documents containing each term: ``term, doc_freq``."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def corpus_size(docs: DataFrame) -> DataFrame:
    """One row, ``n_docs``: documents in the corpus, empty ones included."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def with_corpus_size(df: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Attach the one-row corpus size to every row (a one-row broadcast, never larger)."""
    return df.crossJoin(F.broadcast(n_docs.select("n_docs")))


def idf(n_docs: str = "n_docs", doc_freq: str = "doc_freq"):
    """``log10(N / doc_freq)``; a zero ``doc_freq`` counts as one. No smoothing."""
    return F.log10(F.col(n_docs) / F.greatest(F.col(doc_freq), F.lit(1)))


def term_frequency(counts: DataFrame, norm: str = "term") -> DataFrame:
    """``term, doc_id, n, total, tf`` with ``tf = n / total``.

    ``norm='term'``: total is the term's occurrences over the whole corpus, so a term's tf
    values sum to 1 across documents. ``norm='document'``: total is the document's term
    count, so a document's tf values sum to 1.
    """
    if norm == "term":
        totals = counts.groupBy("term").agg(F.sum("n").alias("total"))
        joined = counts.join(totals, "term")
    elif norm == "document":
        totals = counts.groupBy("doc_id").agg(F.sum("n").alias("total"))
        joined = counts.join(totals, "doc_id")
    else:
        raise ValueError(f"norm must be 'term' or 'document', not {norm!r}")
    return joined.select(
        "term", "doc_id", "n", "total", (F.col("n") / F.col("total")).alias("tf")
    )


def term_idf(counts: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``term, doc_freq, idf`` for every term of the corpus."""
    return with_corpus_size(document_frequency(counts), n_docs).select(
        "term", "doc_freq", idf().alias("idf")
    )


def tfidf(counts: DataFrame, n_docs: DataFrame, norm: str = "term") -> DataFrame:
    """``term, doc_id, n, total, tf, doc_freq, idf, tfidf`` for every pair that occurs.

    Terms found in every document score 0; scores are not normalised per document.
    """
    if norm == "term":
        base = counts.join(term_stats(counts), "term")
    elif norm == "document":
        doc_totals = counts.groupBy("doc_id").agg(F.sum("n").alias("total"))
        # Filtering on the count keeps it in the plan, so all branches share one shuffle.
        doc_freq = document_frequency(counts.filter(F.col("n") > 0))
        same = F.col("doc_id").eqNullSafe(F.col("_doc"))
        base = counts.join(doc_freq, "term").join(doc_totals.withColumnRenamed("doc_id", "_doc"), same)
    else:
        raise ValueError(f"norm must be 'term' or 'document', not {norm!r}")
    scored = with_corpus_size(base, n_docs).select(
        "term",
        "doc_id",
        "n",
        "total",
        (F.col("n") / F.col("total")).alias("tf"),
        "doc_freq",
        idf().alias("idf"),
    )
    return scored.withColumn("tfidf", F.col("tf") * F.col("idf"))
