"""As-of lookup: the value that held at a given moment, found by windows instead of a range join.

Time is cut into slices. Within a slice of a key, moments and values are read in
order; what held before a slice comes from one row per slice. So a key with a
large share of all rows is spread over as many tasks as it has slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, key: Column, at: Column, values: DataFrame, name: str, width: int, later: bool = False) -> DataFrame:
    """Add ``name`` to ``rows``: the latest of ``values`` (``key``, ``at``, ``value``) with their ``key`` at or before
    ``at``, as a struct of ``at`` and ``value``; with ``later`` the earliest one at or after it. Null where there is none.

    Times are whole numbers, ``width`` is a slice's length in the same unit. Of several values
    at one moment the greatest holds."""
    sign = -1 if later else 1
    asked = rows.select(key.alias("key"), (at * sign).alias("time"), F.struct(*rows.columns).alias("row"))
    known = values.where("key is not null and at is not null and value is not null").groupBy("key", "at").agg(F.max("value").alias("value"))
    known = known.select("key", (F.col("at") * sign).alias("time"), F.struct("at", "value").alias("known"))
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("slice", F.floor(F.col("time") / width))
    in_order = Window.partitionBy("key", "slice").orderBy("time", F.col("known").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    inside = both.withColumn("found", F.last("known", ignorenulls=True).over(in_order)).where("row is not null")
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = both.groupBy("key", "slice").agg(F.max_by("known", F.when(F.col("known").isNotNull(), F.col("time"))).alias("last"))
    before = slices.select("key", "slice", F.last("last", ignorenulls=True).over(earlier).alias("before")).where("before is not null")
    return inside.join(before, ["key", "slice"], "left").select("row.*", F.coalesce("found", "before").alias(name))
