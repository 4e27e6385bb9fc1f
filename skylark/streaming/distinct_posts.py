"""A clean table of posts from a feed that delivers some of them repeatedly.

The table holds one row per post. It is stored in ranges of post ids. Ids follow time, so a
micro-batch touches the latest ranges and the few that its late repeats belong to. Those are
read, merged with the batch and written anew; all other ranges stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylark.sources import versions
from skylark.streaming.feed import POSTS_SCHEMA, read_feed

#: Ids that agree above this bit share a range. Ids count milliseconds in their bits from 22
#: on, so a range covers about 70 minutes.
RANGE_BITS = 44

TRIGGER = "1 minute"

STORED_SCHEMA = f"{POSTS_SCHEMA}, deliveries bigint"


def id_range(status_id: Column) -> Column:
    """The range of ids that a post is stored in."""
    return F.shiftright(status_id, RANGE_BITS).cast("string")


def merge_deliveries(posts: DataFrame) -> DataFrame:
    """One row per ``status_id``: that of the earliest delivery, with ``deliveries`` added up."""
    values = [name for name in posts.columns if name not in ("status_id", "deliveries")]
    first = F.min_by(F.struct(*values), F.col("received_at")).alias("first")
    merged = posts.groupBy("status_id").agg(first, F.sum("deliveries").alias("deliveries"))
    return merged.select("status_id", "first.*", "deliveries")


def read_distinct_posts(spark: SparkSession, path: str, ranges: set[str] | None = None) -> DataFrame:
    """The stored posts, or those in the given ranges, as of the last batch.

    Only the folders of the ranges' current versions are read; there is one range per hour or so.
    """
    current = versions.current_versions(spark, path).collect()
    wanted = [row for row in current if ranges is None or row.part in ranges]
    folders = [f"{path}/version={row.version}/id_range={row.part}" for row in wanted]
    if not folders:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(*folders)


def absorb(batch: DataFrame, path: str, batch_id: int) -> None:
    """Merge a micro-batch of deliveries into the table; a batch that is tried again counts once."""
    spark = batch.sparkSession
    if batch_id <= versions.last_batch(spark, path):
        return
    batch = batch.persist()
    try:
        # The ranges are looked up once, one for each hour or so. That job ends before the next one
        # needs the batch; two at a time would both read the feed, each on executors of its own.
        ranges = batch.select(id_range(F.col("status_id")).alias("part")).distinct().collect()
        stored = read_distinct_posts(spark, path, {row.part for row in ranges if row.part is not None})
        merged = merge_deliveries(batch.withColumn("deliveries", F.lit(1).cast("long")).unionByName(stored))
        version, folder = versions.new_version(path)
        merged.withColumn("id_range", id_range(F.col("status_id"))).write.partitionBy("id_range").parquet(folder)
        versions.publish(spark, path, version, spark.createDataFrame(ranges, "part string"), batch_id)
    finally:
        batch.unpersist()


def start_distinct_posts(spark: SparkSession, landing_dir: str, root: str, available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the table ``<root>/posts`` up to date with the feed; read it with ``read_distinct_posts``.

    A repeat counts however late it comes, since no state expires: the table is the state.
    It belongs to the checkpoint beside it; a new checkpoint needs a new ``root``.
    """
    feed = read_feed(spark, landing_dir, max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(lambda batch, batch_id: absorb(batch, f"{root}/posts", batch_id))
    writer = writer.option("checkpointLocation", f"{root}/checkpoints/posts")
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": TRIGGER})).start()
