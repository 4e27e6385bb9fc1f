"""Stored Parquet tables, one file or folder per table under a base folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``base_dir``; selecting ``columns`` prunes the Parquet scan."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
