"""Corpus jobs: lines, word counts, term statistics, TF-IDF and key/value hand-offs.

A document is one row of ``corpus_files``; its ``file_name`` is the document id, so copies
under other names are separate documents and empty files still count in N.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skylark.functions.formatting import escape_kv_term, format_score
from skylark.operators import grouping, ranking, search, text
from skylark.operators.keywords import keyword_lists
from skylark.session import new_run_dir
from skylark.sources import lines as line_io
from skylark.sources import versions
from skylark.sources.sinks import write_kv, write_lines
from skylark.sources.tables import read_table

# Characters of a file name that would break a ``term@doc<TAB>n`` line, and how they are written.
NAME_ESCAPES = {"%": "%25", "@": "%40", "\t": "%09", "\n": "%0A", "\r": "%0D"}


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, text``: one document per stored corpus file."""
    return read_table(spark, base_dir, "corpus_files").select(F.col("file_name").alias("doc_id"), "text")


def corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every corpus file as numbered lines, as a line-oriented reader sees it."""
    return line_io.corpus_lines(read_table(spark, base_dir, "corpus_files", ["file_name", "text"]))


def compact_lines(files: DataFrame, out_path: str, num_files: int = 4) -> None:
    """Write all lines of all files as ``num_files`` text files (order not kept)."""
    write_lines(line_io.corpus_lines(files), out_path, num_files=num_files, mode="errorifexists")


def compact_corpus_lines(spark: SparkSession, base_dir: str, num_files: int = 4,
                         out_dir: str | None = None) -> DataFrame:
    """Rewrite the corpus's small files as a few large line files and read them back."""
    out = out_dir or new_run_dir(spark, "compact_corpus")
    compact_lines(read_table(spark, base_dir, "corpus_files", ["file_name", "text"]), out, num_files)
    return spark.read.text(out).select(F.col("value").alias("line"))


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each term in each corpus document."""
    return text.term_counts(corpus(spark, base_dir))


def letters_only_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts per document with terms reduced to their ASCII letters."""
    return text.term_counts(corpus(spark, base_dir), letters=True)


def document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of corpus documents containing each term."""
    return text.document_frequency(term_counts(spark, base_dir))


def corpus_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of corpus documents, empty ones included."""
    return text.corpus_size(corpus(spark, base_dir))


def term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """tf = a document's share of the term's occurrences over the corpus."""
    return text.term_frequency(term_counts(spark, base_dir), norm="term")


def term_frequency_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """tf = the term's share of its document's terms."""
    return text.term_frequency(term_counts(spark, base_dir), norm="document")


def term_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """``log10(N / doc_freq)`` of every corpus term."""
    docs = corpus(spark, base_dir)
    return text.term_idf(text.term_counts(docs), text.corpus_size(docs))


def tfidf_document_norm(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF with term frequency normalised by document length."""
    docs = corpus(spark, base_dir)
    scored = text.tfidf(text.term_counts(docs), text.corpus_size(docs), norm="document")
    return scored.select("term", "doc_id", "tf", "idf", "tfidf")


def top_terms_per_document(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k highest-scoring terms of every document (term-share tf)."""
    docs = corpus(spark, base_dir)
    scored = text.tfidf(text.term_counts(docs), text.corpus_size(docs))
    board = ranking.top_k(scored, ["doc_id"], [F.col("tfidf").desc(), F.col("term").asc()], k)
    return board.select("doc_id", "rank", "term", "tfidf")


def kv_key(term: str = "term", doc_id: str = "doc_id"):
    """``escaped term @ doc``: the key of a term row in key/value files."""
    return F.concat(escape_kv_term(F.col(term)), F.lit("@"), F.col(doc_id))


def unescape_kv_term(col):
    """Inverse of ``escape_kv_term``."""
    parts = F.split(col, r"\\\\")
    plain = F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\t"), F.lit("\t"))), "\\")
    return F.when(F.contains(col, F.lit("\\")), plain).otherwise(col)  # few terms have anything escaped


def escape_name(name):
    """A file name without the characters that end or split a key; ``unescape_name`` reverts it."""
    for plain, written in NAME_ESCAPES.items():
        name = F.replace(name, F.lit(plain), F.lit(written))
    return name


def unescape_name(name):
    for plain, written in reversed(NAME_ESCAPES.items()):
        name = F.replace(name, F.lit(written), F.lit(plain))
    return name


def term_rows_lines(counts: DataFrame) -> DataFrame:
    """``term@doc<TAB>n`` lines of a term-count table, terms escaped."""
    return counts.select(
        F.concat(kv_key(), F.lit("\t"), F.col("n").cast("string")).alias("line")
    )


def term_rows_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export term counts as key/value text files and return the lines written."""
    out = new_run_dir(spark, "term_rows")
    write_lines(term_rows_lines(term_counts(spark, base_dir)), out, mode="errorifexists")
    return spark.read.text(out).select(F.col("value").alias("line"))


def read_term_rows(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ``term@doc<TAB>n[/total]`` files back: ``(valid, invalid)`` typed rows."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    ).withColumn("line_no", F.lit(None).cast("bigint"))
    valid, invalid = line_io.read_kv(raw)
    return valid.withColumn("term", unescape_kv_term(F.col("term"))), invalid


def handoff_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the stored hand-off lines; malformed lines go to a quarantine table."""
    valid, invalid = line_io.read_kv(read_table(spark, base_dir, "handoff_lines"))
    invalid.write.mode("errorifexists").parquet(new_run_dir(spark, "handoff_quarantine"))
    return valid


def word_count_job(spark: SparkSession, files: DataFrame, out_path: str, replace: bool = True,
                   num_files: int = 2) -> None:
    """Count whitespace tokens of ``files.text`` and write ``word<TAB>n`` lines.

    With ``replace``, the files take the place of all earlier output at ``out_path``: they go
    to a folder of their own, which a manifest then names as the current one. Without it,
    they go to ``out_path`` itself, and the job fails before writing anything when that
    exists. Each word lands in one of ``num_files`` files, sorted by word within the file.
    """
    counts = text.word_count(files.select("text"))
    if not replace:
        write_kv(counts, out_path, "word", "n", num_files=num_files)
        return
    version, folder = versions.new_version(out_path)
    write_kv(counts, folder, "word", "n", num_files=num_files)
    versions.publish(spark, out_path, version)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>n`` files back as ``word, n``; of several runs, the current one."""
    try:
        path = versions.current_folder(spark, path)
    except FileNotFoundError:
        pass  # a job that replaces nothing wrote to the path itself
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(parts.getItem(0).alias("word"), parts.getItem(1).cast("bigint").alias("n"))


def word_count_local(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The word count job over the stored corpus, taking the place of earlier output."""
    out = out_dir or new_run_dir(spark, "word_count")
    word_count_job(spark, read_table(spark, base_dir, "corpus_files", ["text"]), out)
    return read_word_counts(spark, out)


def word_count_no_clobber(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The word count job that refuses to write to an existing output folder."""
    out = out_dir or new_run_dir(spark, "word_count_no_clobber")
    word_count_job(spark, read_table(spark, base_dir, "corpus_files", ["text"]), out, replace=False)
    return read_word_counts(spark, out)


@contextmanager
def parsed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows of text files for two uses, a sum and a join with it: kept on the executors' disks, they are read and parsed once."""
    kept = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def tfidf_stages(spark: SparkSession, files: DataFrame, out_dir: str,
                 num_files: int | None = None) -> DataFrame:
    """Three-stage TF-IDF, each stage written as key/value text and read by the next.

    1. ``tf/``:    ``term@doc<TAB>n``, occurrences of the term in the document.
    2. ``df/``:    ``term@doc<TAB>n/total``, total being the term's corpus-wide count.
    3. ``tfidf/``: ``term@doc<TAB>score``, score = n/total * log10(N/doc_freq), formatted;
       ``scores/`` holds the same rows typed, with every intermediate value.

    ``totals/`` and ``doc_freq/`` hold the per-term sums of stages 2 and 3. Each stage sums up
    its input first and then joins the sums to it, so that its rows can stay where they are.

    File names are escaped in the text files (see ``escape_name``). Every stage has one line
    per term and document; the job fails if any got lost between the first and the last.
    Returns the rows of ``scores/``.
    """
    docs = files.select(escape_name(F.col("file_name")).alias("doc_id"), "text")
    n_docs = text.corpus_size(docs)

    def per_term(sums: DataFrame, name: str) -> DataFrame:
        sums.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        return text.sent_if_small(spark.read.parquet(f"{out_dir}/{name}"))

    # Dealt out by document, texts are counted where they are.
    written = Observation()
    counts = text.term_counts(docs.repartition("doc_id")).observe(written, F.count(F.lit(1)).alias("rows"))
    write_kv(counts, f"{out_dir}/tf", kv_key(), "n", num_files=num_files, mode="errorifexists", distinct_keys=True)

    with parsed_once(read_term_rows(spark, f"{out_dir}/tf")[0].select("term", "doc_id", "n")) as stage1:
        totals = per_term(stage1.groupBy("term").agg(F.sum("n").alias("sum")), "totals")
        write_kv(stage1.join(totals, "term"), f"{out_dir}/df", kv_key(),
                 F.concat(F.col("n").cast("string"), F.lit("/"), F.col("sum").cast("string")),
                 num_files=num_files, mode="errorifexists", distinct_keys=True)

    with parsed_once(read_term_rows(spark, f"{out_dir}/df")[0].select("term", "doc_id", "n", "total")) as stage2:
        doc_freq = per_term(text.document_frequency(stage2), "doc_freq")
        scored = (
            text.with_corpus_size(stage2.join(doc_freq, "term"), n_docs)
            .select(
                "term", "doc_id", "n", "total",
                (F.col("n") / F.col("total")).alias("tf"),
                "doc_freq",
                text.idf().alias("idf"),
            )
            .withColumn("tfidf", F.col("tf") * F.col("idf"))
            .withColumn("score", format_score(F.col("tfidf")))
        )
        # The typed scores are written once as a table; the stage-3 text files and the returned
        # rows both read that table, so the scoring plan runs a single time.
        read_back = Observation()
        scored.observe(read_back, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{out_dir}/scores")
    scored = spark.read.parquet(f"{out_dir}/scores")
    n_written, n_read = written.get["rows"], read_back.get["rows"]
    if n_written != n_read:
        raise line_io.InvalidInputError(f"{n_written - n_read} of {n_written} stage lines cannot be read back")
    write_kv(scored, f"{out_dir}/tfidf", kv_key(), "score", num_files=num_files,
             mode="errorifexists", distinct_keys=True)
    return scored.withColumn("doc_id", unescape_name(F.col("doc_id")))


def tfidf_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three-stage TF-IDF job over the stored corpus."""
    files = read_table(spark, base_dir, "corpus_files", ["file_name", "text"])
    return tfidf_stages(spark, files, out_dir or new_run_dir(spark, "tfidf"))


def corpus_search(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Index the stored corpus, then find the k files most relevant to each tracked keyword list."""
    index = new_run_dir(spark, "term_index")
    search.write_index(corpus(spark, base_dir), index)
    keywords = keyword_lists(read_table(spark, base_dir, "track_terms", ["list_name", "keyword"]))
    return search.search(spark, index, keywords, k=k).withColumnRenamed("doc_id", "file_name")


def corpus_groups(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Group the stored corpus by vocabulary; the groups' heaviest terms are written beside it as ``labels``."""
    folder = new_run_dir(spark, "corpus_groups")
    groups, labels = grouping.group_documents(corpus(spark, base_dir), folder, k)
    labels.write.parquet(f"{folder}/labels")
    return groups.withColumnRenamed("doc_id", "file_name")
