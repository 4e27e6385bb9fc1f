"""Stored tables whose parts are replaced one by one, without deleting or overwriting files.

Every write goes to folders of its own. A manifest names the current write of each part (a
window, a range of keys) or of the whole table. It changes last, by one new file, so readers
see a write whole or not at all, and one that failed half-way is never seen. Of two jobs that
change a table at the same time, one fails.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRIES = "part string, version string, batch_id long"


def new_version(path: str) -> tuple[str, str]:
    """A name for the next write to the table at ``path``, and the folder to write to."""
    version = f"v{uuid.uuid4().hex}"  # never looks like a number
    return version, f"{path}/version={version}"


def _manifest(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """The number of the latest manifest, 0 if there is none, and its entries."""
    try:
        files = spark.read.schema(ENTRIES).parquet(f"{path}/_manifest").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    if not files:
        return 0, spark.createDataFrame([], ENTRIES)
    number = max(int(file.split("/number=")[-1].split("/")[0]) for file in files)
    return number, spark.read.schema(ENTRIES).parquet(f"{path}/_manifest/number={number}")


def publish(spark: SparkSession, path: str, version: str, parts: DataFrame | None = None, batch_id: int | None = None) -> None:
    """Make a finished write current for ``parts`` (one string column), or for the whole table.

    ``batch_id`` marks the micro-batch that the write belongs to; see ``last_batch``.
    """
    number, entries = _manifest(spark, path)
    named = parts.toDF("part").distinct() if parts is not None else spark.createDataFrame([(None,)], "part string")
    new = named.select("part", F.lit(version).alias("version"), F.lit(batch_id).cast("long").alias("batch_id"))
    if parts is not None:
        # ``new`` stands in the plan once: Spark would compute a second use again, cached or not.
        both = entries.withColumn("later", F.lit(False)).union(new.withColumn("later", F.lit(True)))
        latest = both.groupBy("part").agg(F.max_by(F.struct("version", "batch_id"), "later").alias("entry"))
        new = latest.select("part", "entry.version", "entry.batch_id")
    new.repartition(1).write.parquet(f"{path}/_manifest/number={number + 1}")


def last_batch(spark: SparkSession, path: str) -> int:
    """The latest micro-batch that has been published, -1 if there is none; another try of it can be left out."""
    last = _manifest(spark, path)[1].agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def current_versions(spark: SparkSession, path: str) -> DataFrame:
    """``part`` and ``version`` of all that is current; a null part stands for all parts not named."""
    return _manifest(spark, path)[1].select("part", "version")


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder of the current write of the whole table."""
    row = current_versions(spark, path).where("part is null").first()
    if row is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    return f"{path}/version={row.version}"
