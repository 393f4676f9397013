"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source; the rank
divided by the source's size spreads every source evenly over 0 to 1. Sorting
by this fraction interleaves the sources in proportion, so any cut into equal
runs gives shards that match the whole mixture. Both rankings use range
partitioning with offsets, so a source that holds a third of all rows is still
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.ranks import rank_within
from tidepool.operators.ordering import with_positions
from tidepool.sources.tables import read_table

SHARDS = 24


def interleave_shards(rows: DataFrame, shards: int, stratum: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    Shard sizes differ by one row at most, and so do a source's rows beyond its
    exact share, for each source. The order depends on the seed and the rows'
    values alone; equal rows are interchangeable. Rows with a null stratum form
    a stratum of their own, an empty table gives an empty result, and columns
    already called ``shard`` or ``slot`` are replaced."""
    kept = rows.drop("shard", "slot")
    packed = kept.select(
        F.struct(*kept.columns).alias("row"), F.col(stratum).alias("stratum"),
        F.xxhash64(F.lit(seed), *kept.columns).alias("draw"),
    )
    ranked = rank_within(packed, "stratum", [F.col("draw")])
    spread = ranked.select("row", "stratum", "draw", ((F.col("rank") + 0.5) / F.col("group_size")).alias("fraction"))
    placed = with_positions(spread, [F.col("fraction"), F.col("stratum").asc_nulls_first(), F.col("draw")], "place")
    total = placed.count()
    shard = F.expr(f"(place - 1) * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("place") - 1 - first).cast("bigint"))
        .select("row.*", "shard", "slot")
    )


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows that have ``shard`` and ``slot`` as one folder per shard, each file in slot order."""
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes when the corpus is cut into 24 shards of equal row counts.

    ``size`` is the text's UTF-8 bytes plus 8 for its header; a null text has none."""
    docs = read_table(spark, root, "documents")
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        "source",
    )
    placed = interleave_shards(rows, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
