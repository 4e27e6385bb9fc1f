"""The shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Outputs of the jobs and streaming checkpoints live below it, so every executor can
    read what another one wrote and a restarted job finds its state.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/skylark/{job}/{uuid.uuid4().hex}"
