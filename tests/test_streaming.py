"""Streams replayed from files equal the batch queries over the same rows."""

import bisect
import os
import tempfile
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tidepool.plans import feeds, posts
from tidepool.streaming import feeds as feed_stream
from tidepool.streaming import posts as post_stream
from tidepool.streaming import recoveries
from tidepool.streaming import sensors as sensor_stream
from tidepool.streaming.common import file_stream
from tests.compare import spark_rows


def split_table(table: pa.Table, folder: str, chunks: int, start: int = 0, stop: int | None = None) -> None:
    """Write rows in order as numbered files, one micro-batch each."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    size = -(-n // chunks)
    for i in range(start, chunks if stop is None else stop):
        part = table.slice(i * size, size)
        if part.num_rows:
            pq.write_table(part, os.path.join(folder, f"part-{i:05d}.parquet"))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tidepool-stream-")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hashtag_stream_restarts_without_double_counting(spark, data_dir, work, sf):
    root = os.path.join(data_dir, sf)
    table = pq.read_table(os.path.join(root, "posts.parquet"))
    src = os.path.join(work, "src")
    split_table(table, src, 6, 0, 3)
    post_stream.hashtag_counts_stream_from(spark, src, work, max_files_per_trigger=1)
    split_table(table, src, 6, 3)
    got = post_stream.hashtag_counts_stream_from(spark, src, work, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(posts.hashtag_counts(spark, root))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feed_stream_equals_batch(spark, data_dir, work, sf):
    root = os.path.join(data_dir, sf)
    table = pq.read_table(os.path.join(root, "feed_lines.parquet"))
    src = os.path.join(work, "src")
    split_table(table, src, 5, 0, 2)
    feed_stream.feed_items_stream_from(spark, src, work, max_files_per_trigger=1)
    split_table(table, src, 5, 2)
    items = feed_stream.feed_items_stream_from(spark, src, work, max_files_per_trigger=1)
    assert spark_rows(items) == spark_rows(feeds.feed_items(spark, root))
    rejects = feed_stream.feed_rejects_stream_table(spark, work)
    assert spark_rows(rejects) == spark_rows(feeds.feed_rejects(spark, root))


def _late_free_lines(df: pd.DataFrame) -> pd.DataFrame:
    """Drop lines more than 20 minutes older than the latest event time received before them."""
    fields = df.line.str.split(",")
    event = pd.to_datetime(fields.str[1], format="%Y-%m-%d %H:%M:%S.%f", errors="coerce", utc=True)
    newest = event.groupby(df.received_at).max().sort_index().cummax().shift(1)
    late = event < df.received_at.map(newest) - pd.Timedelta(minutes=20)
    return df[~late.fillna(False)]


def _stage(folder: str, parts, start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start):
        pq.write_table(pa.Table.from_pandas(part.reset_index(drop=True), preserve_index=False),
                       os.path.join(folder, f"part-{i:05d}.parquet"), coerce_timestamps="us")


def _iso_rows(df) -> Counter:
    return Counter(tuple(v.isoformat() if hasattr(v, "isoformat") else v for v in row) for row in df.collect())


@pytest.mark.parametrize("start", [sensor_stream.signal_alert_stream, recoveries.signal_recovery_stream])
def test_signal_streams_keep_no_readings_beside_their_lines(spark, data_dir, work, monkeypatch, start):
    """What a batch keeps in memory is read whole by each task, so it must stay near the size of the lines."""
    kept, persist = [], DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: kept.append(df.schema) or persist(df, *level))
    assert start(spark, os.path.join(data_dir, "sf0.01"), work).count() and kept
    assert not any(f.dataType.typeName() == "array" for schema in kept for f in schema)


def test_feed_stream_with_retention_on_ordered_days(spark, data_dir, work):
    root = os.path.join(data_dir, "sf0.01")
    table = pq.read_table(os.path.join(root, "feed_lines.parquet"))
    src = os.path.join(work, "src")
    split_table(table, src, 4)
    stream = feed_stream.file_stream(spark, src, feed_stream.FEED_LINES_SCHEMA, 1)
    feed_stream.run(feed_stream.start_feed_items(stream, work, os.path.join(work, "ckpt"), retention="2 days"))
    items = feed_stream.read_batches(spark, os.path.join(work, "items"), feed_stream.ITEMS_SCHEMA)
    assert spark_rows(items) == spark_rows(feeds.feed_items(spark, root))


def test_hashtag_stream_snapshot_mode(spark, data_dir, work):
    root = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(root, "posts.parquet"))
    src = os.path.join(work, "src")
    split_table(table, src, 3)
    stream = post_stream.file_stream(spark, src, post_stream.POSTS_SCHEMA, 1)
    target = os.path.join(work, "counts")
    post_stream.run(post_stream.start_hashtag_counts(stream, target, os.path.join(work, "ckpt"), snapshot=True))
    got = post_stream.current_counts(spark, target, snapshot=True)
    assert spark_rows(got) == spark_rows(posts.hashtag_counts(spark, root))
