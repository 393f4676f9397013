"""Ordered outputs: top-k with ranks, and 1-based positions over a global order.

``with_positions`` numbers rows in a global order without moving every row to
one task: it range-partitions and sorts, tags rows with
``monotonically_increasing_id`` (partition index in the high bits, row index
in the low bits), counts rows per partition, and adds each partition's offset
from a table with one row per partition, a bound fixed by the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import materialize

_ROW_BITS = 33


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k (a bounded top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order`` (distributed)."""
    tagged = materialize(df.orderBy(*order).withColumn("_tp_id", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("_tp_id"), _ROW_BITS)
    per_part = tagged.groupBy(pid.alias("_tp_pid")).agg(F.count(F.lit(1)).alias("_tp_n"))
    offsets = per_part.select(
        "_tp_pid",
        F.coalesce(
            F.sum("_tp_n").over(
                Window.orderBy("_tp_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_tp_off"),
    )
    local = F.col("_tp_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    joined = tagged.join(F.broadcast(offsets), pid == F.col("_tp_pid"))
    return joined.withColumn(name, (F.col("_tp_off") + local + 1).cast("bigint")).drop(
        "_tp_id", "_tp_pid", "_tp_off"
    )
