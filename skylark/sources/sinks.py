"""Text outputs: key/value part files, per-window folders and small-file compaction."""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator, Sequence

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skylark.functions.text import corpus_line_array
from skylark.sources import versions


def write_kv(
    df: DataFrame,
    path: str,
    key: str | Column,
    value: str | Column,
    num_files: int | None = 2,
    mode: str = "errorifexists",
    distinct_keys: bool = False,
) -> None:
    """Write ``key<TAB>value`` lines as ``num_files`` text files.

    Rows are hash-partitioned by key, so each key lands in exactly one file, and sorted by
    key within a file. ``num_files=None`` lets adaptive execution size the files. ``mode``
    is Spark's save mode; by default an existing folder is left alone and the write fails.
    With ``distinct_keys`` no key comes twice in ``df``, so that without ``num_files`` rows
    need not move to share a file with others of their key.
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    lines = df.select(k.alias("_k"), v.cast("string").alias("_v"))
    if num_files or not distinct_keys:
        lines = lines.repartition(*([num_files] if num_files else []), "_k")
    (
        lines.sortWithinPartitions("_k")
        .select(F.concat_ws("\t", "_k", "_v").alias("value"))
        .write.mode(mode)
        .text(path)
    )


def write_lines(df: DataFrame, path: str, line: str = "line", num_files: int | None = None,
                mode: str = "errorifexists") -> None:
    """Write one column of strings as text files, optionally as ``num_files`` files."""
    out = df.select(F.col(line).alias("value"))
    if num_files:
        out = out.repartition(num_files)
    out.write.mode(mode).text(path)


def compact_text(spark: SparkSession, src: str | Sequence[str], dst: str, num_files: int = 1) -> None:
    """Rewrite the many small text files at ``src`` as ``num_files`` files at ``dst``.

    The source stays unchanged; the multiset of lines is kept, their order is not.
    """
    spark.read.text(src if isinstance(src, str) else list(src)).repartition(num_files).write.mode(
        "errorifexists"
    ).text(dst)


def _local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None if it lies in another file system."""
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    plain = re.sub(r"\Afile:(//)?(?=/)", "", path)
    return plain if plain.startswith("/") and (plain != path or default.startswith("file:")) else None


def _write_local_folders(lines: DataFrame, path: str, folder: str, version: str) -> None:
    """Write rows of folder value and text, sorted by folder, where Spark's partitioned writer would.

    That writer starts a process for each folder and file on a local disk, to set its
    permissions, which takes far longer than writing a few lines.
    """

    def write(rows: Iterator[Row]) -> None:
        task = TaskContext.get()
        for value, group in itertools.groupby(rows, key=lambda row: row[0] or ""):
            name = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", value)
            target = f"{path}/{folder}={name or '__HIVE_DEFAULT_PARTITION__'}/version={version}"
            os.makedirs(target, exist_ok=True)
            # Readers skip names with a dot, so they see a file whole, also if a task is tried again.
            file = f"part-{task.partitionId():05d}.txt"
            unfinished = f"{target}/.{file}.{task.taskAttemptId()}"
            with open(unfinished, "w", encoding="utf-8", newline="") as out:
                out.writelines(f"{row[1] or ''}\n" for row in group)
            os.replace(unfinished, f"{target}/{file}")

    lines.foreachPartition(write)


def write_partitioned_text(
    df: DataFrame, path: str, folder: str, line: str = "line", sort_by: Sequence[str] = (),
    num_tasks: int | None = None,
) -> None:
    """Write text lines into one sub-folder per value of ``folder``, a string column.

    Rows are hash-partitioned by folder value over ``num_tasks`` writers (default: twice
    the default parallelism), so each folder gets exactly one file and the folders are
    created in parallel; an explicit count keeps adaptive execution from merging the small
    input into a single writing task. Writing a folder value again replaces its lines for
    ``read_partitioned_text`` and leaves all other folders alone; nothing is deleted.
    """
    spark = df.sparkSession
    tasks = num_tasks or 2 * spark.sparkContext.defaultParallelism
    version, _ = versions.new_version(path)
    lines = df.select(folder, *sort_by, F.col(line).alias("value")).persist()
    try:
        placed = lines.repartition(tasks, folder).sortWithinPartitions(folder, *sort_by).select(folder, "value")
        if local := _local_path(spark, path):
            _write_local_folders(placed, local, folder, version)
        else:
            written = placed.withColumn("version", F.lit(version)).write.mode("append").partitionBy(folder, "version")
            written.text(path, compression="none")  # files are read back as they are
        versions.publish(spark, path, version, lines.select(folder))
    finally:
        lines.unpersist()


def _unescaped(name: Column) -> Column:
    """A folder value from its part of a file's URI, where it is escaped twice: as a folder name and as a URI."""
    for _ in range(2):
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return name


def _many_files_session(spark: SparkSession) -> SparkSession:
    """A session that lists and reads very many small files in a few tasks per core, not one for every few files."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.files.openCostInBytes", "64k")
    return session


def read_partitioned_text(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The current lines (``folder, value``) of every folder of ``path``.

    A folder has few lines, so its file is read whole and then cut into lines: Spark's line
    reader spends most of its time on preparing to read each small file. Folder values are taken
    from the file names: Spark's own discovery of partition columns takes time that grows with
    the square of the number of folders.
    """
    files = _many_files_session(spark).read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    at = F.split("_metadata.file_path", "/")
    lines = files.select(
        _unescaped(F.substring(F.get(at, F.size(at) - 3), len(folder) + 2, 1 << 30)).alias(folder),
        F.substring(F.get(at, F.size(at) - 2), len("version=") + 1, 1 << 30).alias("version"),
        F.explode(corpus_line_array(F.col("content").cast("string"))).alias("value"),
    )
    current = versions.current_versions(spark, path).withColumnRenamed("part", folder)
    return current.join(lines, [folder, "version"]).select(folder, "value")
