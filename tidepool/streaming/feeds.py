"""News-feed items parsed as lines arrive.

Lines are de-duplicated per file day across batches on a digest of the line
(the state keeps 32 bytes per distinct line, not the line), each batch is
parsed once and split into items and rejects, and both are written under a
folder named by the batch id, so a rerun of a batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.plans.feeds import ITEM_COLUMNS, parse_feed_lines_of
from tidepool.session import scratch_path
from tidepool.streaming.common import file_stream, read_batches, run, state_partitions, table_stream, write_batch

FEED_LINES_SCHEMA = T.StructType([T.StructField("file_date", T.DateType()), T.StructField("line", T.StringType())])
ITEMS_SCHEMA = T.StructType(
    [T.StructField("file_date", T.DateType())]
    + [T.StructField(c, T.DateType() if c == "pub_date" else T.StringType()) for c in ITEM_COLUMNS[1:]]
)
REJECTS_SCHEMA = FEED_LINES_SCHEMA


def distinct_day_lines_of(line_stream: DataFrame, retention: str | None = None) -> DataFrame:
    """Lines de-duplicated per file day across batches.

    Without ``retention`` every day's digests stay in state, so a repeat is
    caught however late it arrives. With a retention such as ``"3 days"`` the
    state of a day is dropped once files more than that much newer have
    arrived, bounding state for endless streams; lines of such a day arriving
    later are then ignored as late."""
    keyed = line_stream.select("file_date", "line", F.unhex(F.sha2("line", 256)).alias("_digest"))
    if retention is None:
        return keyed.dropDuplicates(["file_date", "_digest"]).drop("_digest")
    timed = keyed.withColumn("_day_ts", F.col("file_date").cast("timestamp")).withWatermark("_day_ts", retention)
    return timed.dropDuplicates(["_day_ts", "file_date", "_digest"]).drop("_digest", "_day_ts")


def start_feed_items(line_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None, retention: str | None = None):
    """Append parsed items to ``target/items`` and malformed lines to ``target/rejects``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed_lines_of(batch).persist()
        write_batch(parsed.where("ok").select(*ITEM_COLUMNS), f"{target}/items", batch_id)
        write_batch(parsed.where(~F.col("ok")).select("file_date", "line"), f"{target}/rejects", batch_id)
        parsed.unpersist()

    writer = distinct_day_lines_of(line_stream, retention).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def feed_items_stream_from(spark: SparkSession, source: str | DataFrame, work: str,
                           max_files_per_trigger: int | None = None, partitions: int | None = None) -> DataFrame:
    """Process everything under ``source`` (a folder or a line stream); returns all items appended so far."""
    stream = source if isinstance(source, DataFrame) else file_stream(spark, source, FEED_LINES_SCHEMA, max_files_per_trigger)
    with state_partitions(spark, partitions):
        query = start_feed_items(stream, work, f"{work}/checkpoint")
    run(query)
    return read_batches(spark, f"{work}/items", ITEMS_SCHEMA)


def feed_rejects_stream_table(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/rejects", REJECTS_SCHEMA)


def feed_items_stream(spark: SparkSession, root: str) -> DataFrame:
    """Clean items appended while the feed lines table is replayed as a stream."""
    stream = table_stream(spark, root, "feed_lines", FEED_LINES_SCHEMA)
    return feed_items_stream_from(spark, stream, scratch_path(spark, "feed_items_stream"))
