"""Running hashtag counts over captured posts arriving as a stream.

Posts are de-duplicated across batches on a digest of the ten columns the
reports share (state grows with distinct posts, not with their size), tags
are exploded and lower-cased, and counts are kept as streaming aggregation
state. Each batch appends only the totals that changed (update mode), so the
work per batch follows the batch, not the vocabulary; readers take each tag's
largest published total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.plans.posts import POSTS_SCHEMA
from tidepool.session import scratch_path
from tidepool.streaming.common import (
    content_key,
    file_stream,
    read_batches,
    run,
    state_partitions,
    table_stream,
    write_batch,
)

COUNT_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("n", T.LongType())])
POST_KEY_COLUMNS = ["createdAt", "screenName", "id", "text", "source", "lang", "inReplyToScreenName",
                    "hashtagEntities", "userMentionEntities", "mediaEntities"]


def hashtag_uses_of(post_stream: DataFrame, min_length: int = 3) -> DataFrame:
    """Lower-cased tag uses of distinct posts; repeats of a post add nothing."""
    projected = post_stream.select(
        "createdAt", F.col("user.screenName").alias("screenName"), "id", "text", "source", "lang",
        "inReplyToScreenName", "hashtagEntities", "userMentionEntities", "mediaEntities",
    )
    distinct = projected.withColumn("_key", content_key(*POST_KEY_COLUMNS)).dropDuplicates(["_key"])
    tags = distinct.select(F.explode(F.col("hashtagEntities.text")).alias("t")).select(F.lower("t").alias("item"))
    return tags.where(F.col("item").isNotNull() & (F.length("item") >= min_length))


def start_hashtag_counts(post_stream: DataFrame, target: str, checkpoint: str, min_length: int = 3,
                         available_now: bool = True, processing_time: str | None = None,
                         snapshot: bool = False):
    """Start the running count.

    By default (update mode) each batch appends only the tags whose totals
    changed, under ``target/batch_id=<id>`` (a rerun replaces it); read them
    with ``current_counts``. With ``snapshot`` (complete mode) each batch
    rewrites ``target/current`` with every total instead: constant storage,
    but each batch writes the whole vocabulary."""
    counts = hashtag_uses_of(post_stream, min_length).groupBy("item").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if snapshot:
            batch.write.mode("overwrite").parquet(f"{target}/current")
        else:
            write_batch(batch, target, batch_id)

    mode = "complete" if snapshot else "update"
    writer = counts.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, target: str, min_occurs: int = 2, snapshot: bool = False) -> DataFrame:
    """The running counts as of the last batch: totals only grow, so each tag's
    current total is its largest published one."""
    if snapshot:
        return spark.read.parquet(f"{target}/current").where(F.col("n") >= min_occurs)
    published = read_batches(spark, target, COUNT_SCHEMA)
    latest = published.groupBy("item").agg(F.max("n").alias("n"))
    return latest.where(F.col("n") >= min_occurs)


def hashtag_counts_stream_from(spark: SparkSession, source: str | DataFrame, work: str, min_occurs: int = 2,
                               min_length: int = 3, max_files_per_trigger: int | None = None,
                               partitions: int | None = None) -> DataFrame:
    """Process everything under ``source`` (a folder or a post stream) and return the current counts."""
    stream = source if isinstance(source, DataFrame) else file_stream(spark, source, POSTS_SCHEMA, max_files_per_trigger)
    with state_partitions(spark, partitions):
        query = start_hashtag_counts(stream, f"{work}/counts", f"{work}/checkpoint", min_length)
    run(query)
    return current_counts(spark, f"{work}/counts", min_occurs)


def hashtag_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running hashtag counts over the posts table replayed as a stream."""
    stream = table_stream(spark, root, "posts", POSTS_SCHEMA)
    return hashtag_counts_stream_from(spark, stream, scratch_path(spark, "hashtag_counts_stream"))
