"""The post feed as a stream: Parquet files landing in a folder, read in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fixed schema of a delivered post; a stream never infers its schema from the files.
POSTS_SCHEMA = (
    "status_id bigint, created_at timestamp, received_at timestamp, text string, lang string, "
    "place struct<id: string, full_name: string, country_code: string, place_type: string>, "
    "user struct<id: bigint, screen_name: string, location: string, followers_count: bigint>"
)


def read_feed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the post files of ``landing_dir``, oldest file first.

    Files are expected to be written in arrival (``received_at``) order; each micro-batch
    takes the next ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(POSTS_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)
