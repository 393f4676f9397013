"""Row-level operators shared by the jobs: required fields, exclusions, pairs and one winner per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_fields(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or ''; blank values such as '  ' pass."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(""))
    return df.where(cond)


def exclude_containing(df: DataFrame, col: str, text: str) -> DataFrame:
    """Drop rows whose ``col`` contains ``text`` (case-sensitive); NULL rows are dropped too."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).contains(text))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One whole row per key: the first in ``order``.

    Spark plans the rank filter as a group limit applied before and after the
    shuffle, so a key with millions of rows ships one candidate per partition."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_tp_rank", F.row_number().over(w)).where(F.col("_tp_rank") == 1).drop("_tp_rank")


def explode_pairs(df: DataFrame, array_col: str, a: str = "a", b: str = "b") -> DataFrame:
    """One row for every two positions of ``array_col``, ordered so ``a <= b``; a value
    at two positions pairs with itself. The positions are exploded one after the
    other, so a row's pairs are never in memory together: no join, no shuffle."""
    values = df.select(F.col(array_col).alias("_values"))
    firsts = values.where(F.size("_values") > 1).select("_values", F.posexplode("_values").alias("_at", "_one"))
    later = F.slice("_values", F.col("_at") + 2, F.size("_values"))
    both = firsts.select("_one", F.explode(later).alias("_other"))
    return both.select(F.least("_one", "_other").alias(a), F.greatest("_one", "_other").alias(b))
