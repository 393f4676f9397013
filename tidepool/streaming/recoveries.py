"""How long alerting machine signals stay down, as a stream.

Lines wait until no line from before them can arrive any more: until the end of
their ten-second window is 20 minutes older than the newest event time. Each
batch thus completes one stretch of time, in order. Its bursts of bad readings
join those that still wait for a normal reading, and a burst is emitted in the
batch that completes the time of its first normal reading.

The waiting lines and bursts are kept beside the output, in two folders that
batches use in turn. A batch that fails and runs again finds its predecessor's
state as it was and replaces its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.asof import as_of
from tidepool.operators.lookup import small_side
from tidepool.plans.sensors import (
    DEFAULT_MIN_OCCURS, DEFAULT_TOLERANCE, DEFAULT_WINDOW, baseline_lookup, compact, fields_again, is_bad, is_normal, load_baselines,
    load_muted, muted_lookup, parse_lines_of, signal_readings_of, unmuted_of, with_baselines_of,
)
from tidepool.session import scratch_path, settle
from tidepool.streaming.common import read_batches, run, table_stream, write_batch
from tidepool.streaming.sensors import (
    DEFAULT_LATENESS, END_OF_INPUT, SIGNAL_LINES_SCHEMA, keep_newest, last_batch, moment, newest_before_of, newest_event, state_path, timely_of,
)

BURST_SCHEMA = T.StructType([
    T.StructField("machine", T.LongType()), T.StructField("signal", T.IntegerType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("bad_from", T.TimestampType()), T.StructField("bad_to", T.TimestampType()),
])
RECOVERY_SCHEMA = T.StructType([*BURST_SCHEMA, T.StructField("recovered_at", T.TimestampType()), T.StructField("down_ms", T.LongType())])
#: Normal readings are searched in slices of this many microseconds.
SLICE = 600_000_000


def recoveries_of(lines: DataFrame, waiting: DataFrame, baselines: DataFrame, muted: DataFrame, window: str = DEFAULT_WINDOW,
                  min_occurs: int = DEFAULT_MIN_OCCURS, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """The bursts in ``lines`` and the earlier ones in ``waiting``, each with the first normal
    reading in ``lines`` after its last bad one (null: none yet).

    ``lines`` are accepted lines and hold whole windows; both lookups are prepared and size-checked."""
    readings = with_baselines_of(signal_readings_of(lines), baselines, checked=True)
    bad = unmuted_of(readings.where(is_bad(F.col("raw"), F.col("value"), F.col("baseline"), tolerance)), muted, checked=True)
    bursts = bad.groupBy("machine", "signal", F.window("event_time", window).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("bad_from"), F.max("event_time").alias("bad_to"),
    ).where(F.col("n") > min_occurs)
    down = settle(bursts.withColumn("window_start", F.col("w.start")).select(*BURST_SCHEMA.names).unionByName(waiting))

    pair = F.struct("machine", "signal")
    normal = readings.where(is_normal(F.col("value"), F.col("baseline"), tolerance)).join(down, ["machine", "signal"], "left_semi")
    times = normal.select(pair.alias("key"), F.unix_micros("event_time").alias("at")).withColumn("value", F.lit(True))
    found = as_of(down, pair, F.unix_micros("bad_to") + 1, times, "normal", SLICE, later=True)
    recovered = F.timestamp_micros("normal.at")
    lasted = F.unix_millis(recovered) - F.unix_millis("bad_from")
    return found.select(*BURST_SCHEMA.names, recovered.alias("recovered_at"), lasted.alias("down_ms"))


def is_settled(spark: SparkSession, target: str, batch_id: int, lateness: dt.timedelta) -> F.Column:
    """Whether every further line of a line's window would be late after a batch."""
    return F.col("window_end") <= moment(newest_event(spark, target, batch_id)) - F.lit(lateness)


def kept_lines(spark: SparkSession, target: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(state_path(target, "lines", batch_id))


def waiting_bursts(spark: SparkSession, target: str, batch_id: int) -> DataFrame:
    """Bursts without a normal reading up to and including a batch."""
    if batch_id < 0:
        return spark.createDataFrame([], BURST_SCHEMA)
    stored = spark.read.schema(RECOVERY_SCHEMA).parquet(state_path(target, "bursts", batch_id))
    return stored.where("recovered_at is null").select(*BURST_SCHEMA.names)


def start_signal_recoveries(line_stream: DataFrame, baselines: DataFrame, muted: DataFrame, target: str, checkpoint: str,
                            available_now: bool = True, processing_time: str = "10 seconds", lateness: dt.timedelta = DEFAULT_LATENESS,
                            window: str = DEFAULT_WINDOW, min_occurs: int = DEFAULT_MIN_OCCURS, tolerance: float = DEFAULT_TOLERANCE):
    """Start the stream: recovered bursts are written under ``target/recoveries``.

    Batches must follow the order of arrival; within a batch lines may have any order."""
    lookups = (small_side(baseline_lookup(baselines)), small_side(muted_lookup(muted)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = compact(parse_lines_of(batch)).persist()
        accepted = fields_again(parsed)
        seen = newest_event(spark, target, batch_id - 1)
        lines = timely_of(accepted, newest_before_of(accepted, seen), lateness)
        lines = lines.select("*", F.window("event_time", window).alias("w")).select(*lines.columns, F.col("w.end").alias("window_end"))
        if batch_id > 0:
            lines = lines.unionByName(kept_lines(spark, target, batch_id - 1).where(~is_settled(spark, target, batch_id - 1, lateness)))
        lines.write.mode("overwrite").parquet(state_path(target, "lines", batch_id))
        keep_newest(accepted, seen, target, batch_id)
        parsed.unpersist()

        settled = kept_lines(spark, target, batch_id).where(is_settled(spark, target, batch_id, lateness))
        bursts = recoveries_of(settled, waiting_bursts(spark, target, batch_id - 1), *lookups, window, min_occurs, tolerance)
        bursts.write.mode("overwrite").parquet(state_path(target, "bursts", batch_id))
        stored = spark.read.schema(RECOVERY_SCHEMA).parquet(state_path(target, "bursts", batch_id))
        write_batch(stored.where("recovered_at is not null"), f"{target}/recoveries", batch_id)

    w = line_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def release_bursts(spark: SparkSession, baselines: DataFrame, muted: DataFrame, target: str, lateness: dt.timedelta = DEFAULT_LATENESS,
                   window: str = DEFAULT_WINDOW, min_occurs: int = DEFAULT_MIN_OCCURS, tolerance: float = DEFAULT_TOLERANCE) -> None:
    """Emit all bursts that still wait, recovered or not: for an input that has ended.

    If lines arrive after all, run this again after them: the rows written here are replaced."""
    last = last_batch(spark, target)
    if last is not None:
        lines = kept_lines(spark, target, last).where(~is_settled(spark, target, last, lateness))
        lookups = (small_side(baseline_lookup(baselines)), small_side(muted_lookup(muted)))
        bursts = recoveries_of(lines, waiting_bursts(spark, target, last), *lookups, window, min_occurs, tolerance)
        write_batch(bursts, f"{target}/recoveries", END_OF_INPUT)


def signal_recoveries_to_the_end(line_stream: DataFrame, baselines: DataFrame, muted: DataFrame, work: str) -> DataFrame:
    """Process all lines there are and release every burst; returns all rows so far."""
    run(start_signal_recoveries(line_stream, baselines, muted, work, f"{work}/checkpoint"))
    release_bursts(line_stream.sparkSession, baselines, muted, work)
    return read_batches(line_stream.sparkSession, f"{work}/recoveries", RECOVERY_SCHEMA)


def signal_recovery_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """When each alerting machine signal was back to normal, and how long it was down."""
    lines = table_stream(spark, root, "signal_lines", SIGNAL_LINES_SCHEMA)
    work = work or scratch_path(spark, "signal_recovery_stream")
    return signal_recoveries_to_the_end(lines, load_baselines(spark, root), load_muted(spark, root), work)
