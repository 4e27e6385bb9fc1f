"""Batch sizes for reading whole texts and handing them to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

_ROWS = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let a batch hold at most ``rows`` rows from now on, if the session allows more.

    Spark's defaults of 4,096 rows read and 10,000 handed over suit numbers. With whole documents in every row, batches of
    that size fill the memory beside the executor's heap. Results do not depend on it.
    """
    for setting in _ROWS:
        if not 0 < int(spark.conf.get(setting)) <= rows:
            spark.conf.set(setting, str(rows))
