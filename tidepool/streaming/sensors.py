"""Continuous burst alerts on sensor lines.

Lines are parsed as they arrive; malformed ones go to a rejects table. A line
more than 20 minutes older than the newest event time received before it is
late and ignored, line by line: also within one micro-batch. Readings are
melted, compared with broadcast baselines, filtered by a broadcast anti-join on
muted pairs and counted per ten-second event-time window. A window's alert is
emitted once, when every line that could still fall into it would be late. Each
batch's alerts are written under a folder named by the batch id (a rerun
replaces them) and the first ten are printed.

Between batches the job keeps two small tables beside its outputs: the newest
event time so far, and the bad readings of the last batch and of the windows
open before it. Each has two folders that batches use in turn, so a batch that
fails and runs again finds its predecessor's state as it was.

``start_socket_batch_alerts`` keeps the original way of running: a socket of
lines grouped per ten-second processing batch, with no state across batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.lookup import small_side
from tidepool.plans.sensors import (
    DEFAULT_MIN_OCCURS,
    DEFAULT_TOLERANCE,
    DEFAULT_WINDOW,
    alerts_of,
    bad_readings_of,
    baseline_lookup,
    compact,
    fields_again,
    load_baselines,
    load_muted,
    muted_lookup,
    parse_lines_of,
    per_batch_alerts_of,
    signal_readings_of,
    unmuted_of,
)
from tidepool.session import scratch_path
from tidepool.sources.tables import read_if_there
from tidepool.streaming.common import read_batches, run, table_stream, write_batch

SIGNAL_LINES_SCHEMA = T.StructType(
    [T.StructField("received_at", T.TimestampType()), T.StructField("line", T.StringType())]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("machine", T.LongType()),
        T.StructField("signal", T.IntegerType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField(
            "readings",
            T.ArrayType(T.StructType([T.StructField("date_time", T.StringType()), T.StructField("value", T.StringType())])),
        ),
    ]
)
FRONTIER_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("newest", T.LongType())])
OPEN_COLUMNS = ["machine", "signal", "date_time", "event_time", "raw"]
DEFAULT_LATENESS = dt.timedelta(minutes=20)
# Where the alerts of windows that only the end of the input closes are kept.
END_OF_INPUT = -1


def moment(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def newest_before_of(accepted: DataFrame, newest: int | None = None) -> DataFrame:
    """``(received_at, seen)``: the greatest event time among accepted lines received
    earlier, or ``newest`` (that of previous batches, in microseconds) where it is greater.

    Event times are combined per arrival time, then per minute of arrival. Only
    the minutes, one row each, are run through in one task."""
    arrivals = accepted.where(F.col("received_at").isNotNull()).groupBy("received_at").agg(
        F.max("event_time").alias("latest")
    ).withColumn("minute", F.date_trunc("minute", "received_at"))
    minutes = arrivals.groupBy("minute").agg(F.max("latest").alias("latest"))
    before = minutes.select(
        "minute", F.max("latest").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)).alias("before")
    )
    within = Window.partitionBy("minute").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    joined = arrivals.select("minute", "received_at", F.max("latest").over(within).alias("within")).join(before, "minute")
    return joined.select("received_at", F.greatest("within", "before", moment(newest)).alias("seen"))


def timely_of(rows: DataFrame, newest_before: DataFrame, lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """``rows`` whose event time is at most ``lateness`` older than what was seen before them.
    Rows without an arrival time have nothing before them and are kept."""
    joined = rows.join(newest_before, "received_at", "left")
    late = F.col("event_time") < F.col("seen") - F.lit(lateness)
    return joined.where(~F.coalesce(late, F.lit(False))).select(*rows.columns)


def start_signal_alerts(line_stream: DataFrame, baselines: DataFrame, muted: DataFrame, target: str,
                        checkpoint: str, available_now: bool = True, processing_time: str = "10 seconds",
                        show_rows: int = 10, lateness: dt.timedelta = DEFAULT_LATENESS, window: str = DEFAULT_WINDOW,
                        min_occurs: int = DEFAULT_MIN_OCCURS, tolerance: float = DEFAULT_TOLERANCE):
    """Start the alert stream: alerts under ``target/alerts``, malformed lines under ``target/rejects``.

    Batches must follow the order of arrival; within a batch lines may have any order."""
    lookups = (small_side(baseline_lookup(baselines)), small_side(muted_lookup(muted)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = compact(parse_lines_of(batch)).persist()
        write_batch(parsed.where(~F.col("ok")).select("received_at", "line"), f"{target}/rejects", batch_id)
        accepted = fields_again(parsed)

        seen = newest_event(spark, target, batch_id - 1)
        bad = bad_readings_of(signal_readings_of(accepted), lookups[0], tolerance,
                              keep=["received_at", *OPEN_COLUMNS], checked=True)
        timely = timely_of(unmuted_of(bad, lookups[1], checked=True), newest_before_of(accepted, seen), lateness)
        readings = timely.select(*OPEN_COLUMNS, F.window("event_time", window).alias("w")).select(
            *OPEN_COLUMNS, F.col("w.end").alias("window_end"))
        if batch_id > 0:
            readings = readings.unionByName(open_readings(spark, target, batch_id - 1, lateness))
        readings.write.mode("overwrite").parquet(state_path(target, "readings", batch_id))
        keep_newest(accepted, seen, target, batch_id)
        parsed.unpersist()

        closed = spark.read.parquet(state_path(target, "readings", batch_id)).where(
            F.col("window_end") <= moment(newest_event(spark, target, batch_id)) - F.lit(lateness))
        publish_alerts(alerts_of(closed, "event_time", window, min_occurs), target, batch_id, show_rows)

    w = line_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def publish_alerts(alerts: DataFrame, target: str, batch_id: int, show_rows: int) -> None:
    write_batch(alerts, f"{target}/alerts", batch_id)
    if show_rows:
        written = alerts.sparkSession.read.parquet(f"{target}/alerts/batch_id={batch_id}")
        written.orderBy("window_start", "machine", "signal").show(show_rows, truncate=False)


def state_path(target: str, table: str, batch_id: int) -> str:
    return f"{target}/state/{table}/{batch_id % 2}"


def keep_newest(accepted: DataFrame, seen: int | None, target: str, batch_id: int) -> None:
    """Store the newest event time after a batch, ``seen`` being that before it."""
    newest = F.greatest(F.unix_micros(F.max("event_time")), F.lit(seen).cast("bigint"))
    accepted.agg(newest.alias("newest")).select(F.lit(batch_id).cast("bigint").alias("batch"), "newest").write.mode(
        "overwrite").parquet(state_path(target, "newest", batch_id))


def last_batch(spark: SparkSession, target: str) -> int | None:
    """The number of the last batch with stored state (None: no batch yet)."""
    stored = [read_if_there(spark, state_path(target, "newest", i), FRONTIER_SCHEMA) for i in (0, 1)]
    return max((table.first().batch for table in stored if table is not None), default=None)


def newest_event(spark: SparkSession, target: str, batch_id: int) -> int | None:
    """The newest accepted event time up to and including a batch, in microseconds (None: no line yet)."""
    if batch_id < 0:
        return None
    return spark.read.schema(FRONTIER_SCHEMA).parquet(state_path(target, "newest", batch_id)).first().newest


def open_readings(spark: SparkSession, target: str, batch_id: int, lateness: dt.timedelta) -> DataFrame:
    """Bad readings of the windows that a batch left open."""
    stored = spark.read.parquet(state_path(target, "readings", batch_id))
    return stored.where(F.col("window_end") > moment(newest_event(spark, target, batch_id)) - F.lit(lateness))


def close_windows(spark: SparkSession, target: str, lateness: dt.timedelta = DEFAULT_LATENESS,
                  window: str = DEFAULT_WINDOW, min_occurs: int = DEFAULT_MIN_OCCURS, show_rows: int = 10) -> None:
    """Emit the alerts of all windows still open: for an input that has ended.

    If lines arrive after all, run this again after them: their batches emit the
    windows they close, and the alerts written here are replaced."""
    last = last_batch(spark, target)
    if last is not None:
        readings = open_readings(spark, target, last, lateness)
        publish_alerts(alerts_of(readings, "event_time", window, min_occurs), target, END_OF_INPUT, show_rows)


def signal_alerts_to_the_end(line_stream: DataFrame, baselines: DataFrame, muted: DataFrame, work: str,
                             lateness: dt.timedelta = DEFAULT_LATENESS, window: str = DEFAULT_WINDOW,
                             min_occurs: int = DEFAULT_MIN_OCCURS, tolerance: float = DEFAULT_TOLERANCE,
                             show_rows: int = 10) -> DataFrame:
    """Process all lines there are and close every window; returns all alerts so far."""
    run(start_signal_alerts(line_stream, baselines, muted, work, f"{work}/checkpoint", show_rows=show_rows,
                            lateness=lateness, window=window, min_occurs=min_occurs, tolerance=tolerance))
    close_windows(line_stream.sparkSession, work, lateness, window, min_occurs, show_rows)
    return read_batches(line_stream.sparkSession, f"{work}/alerts", ALERT_SCHEMA)


def signal_alert_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Burst alerts of the sensor lines read as a stream, late lines left out."""
    lines = table_stream(spark, root, "signal_lines", SIGNAL_LINES_SCHEMA)
    work = work or scratch_path(spark, "signal_alert_stream")
    return signal_alerts_to_the_end(lines, load_baselines(spark, root), load_muted(spark, root), work)


def signal_rejects_table(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/rejects", SIGNAL_LINES_SCHEMA)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket, stamped with their arrival time (not replayable)."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.current_timestamp().alias("received_at"), F.col("value").alias("line"))


def start_batch_alerts(line_stream: DataFrame, baselines: DataFrame, muted: DataFrame, target: str,
                       checkpoint: str, processing_time: str = "10 seconds", available_now: bool = False,
                       show_rows: int = 10):
    """Alerts per processing batch of any line stream (a socket in the original
    set-up): each batch is grouped on its own and written under its batch id."""
    lookups = (small_side(baseline_lookup(baselines)), small_side(muted_lookup(muted)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        alerts = per_batch_alerts_of(batch, *lookups, F.lit(batch_id).cast("bigint"), checked=True)
        alerts = alerts.withColumnRenamed("batch", "batch_id").persist()
        write_batch(alerts, target, batch_id)
        if show_rows:
            alerts.show(show_rows, truncate=False)
        alerts.unpersist()

    w = line_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def start_socket_batch_alerts(spark: SparkSession, host: str, port: int, baselines: DataFrame, muted: DataFrame,
                              target: str, checkpoint: str, processing_time: str = "10 seconds"):
    """The original deployment: a live socket, alerts per ten-second processing batch."""
    return start_batch_alerts(socket_lines(spark, host, port), baselines, muted, target, checkpoint, processing_time)
