"""Shared pieces of the streaming jobs: sources, runs and per-batch outputs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidepool.sources.tables import read_if_there


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A replayable stream of the Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the table ``<root>/<name>.parquet``, which may be one file or a folder of files."""
    # a stream takes a single file only where its path is a pattern
    return file_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", schema, max_files_per_trigger)


def content_key(*cols: str) -> F.Column:
    """A 256-bit digest of the values of ``cols``: de-duplication state keeps this
    instead of whole rows, so it stays small when rows are long."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``path/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batches written by ``write_batch`` (an empty table before the first)."""
    found = read_if_there(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` run and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start a stream with ``n`` state partitions (fixed by its first checkpoint)."""
    if not n:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
