"""Frequency reports: count rows per value with thresholds, filters before the shuffle.

Every report aggregates with ``groupBy().count()``, which Spark plans as a
partial aggregation per input partition followed by a final one after the
shuffle, so a hot value ships one row per partition, not one per use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, item: Column | str, min_occurs: int = 1) -> DataFrame:
    """``(item, n)`` per value of ``item``; NULL and '' are groups of their own."""
    item = F.col(item) if isinstance(item, str) else item
    counts = df.select(item.alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_occurs) if min_occurs > 1 else counts


def frequent_items(
    df: DataFrame, item: Column | str, min_occurs: int = 2, min_length: int = 3
) -> DataFrame:
    """``(item, n)`` for non-NULL items of at least ``min_length`` characters seen
    at least ``min_occurs`` times. The length filter runs before the shuffle."""
    item = F.col(item) if isinstance(item, str) else item
    items = df.select(item.alias("item")).where(F.col("item").isNotNull())
    if min_length > 0:
        items = items.where(F.length("item") >= min_length)
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_occurs) if min_occurs > 1 else counts


def count_pairs(df: DataFrame, a: str, b: str, min_occurs: int = 3) -> DataFrame:
    """``(a, b, n)`` per two-part key with ``n >= min_occurs``; no length filter."""
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_occurs)
