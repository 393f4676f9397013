"""Ranks within groups that stay distributed when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.lookup import small_side
from tidepool.operators.ordering import with_positions


def rank_within(df: DataFrame, group: str, order: list[Column], rank: str = "rank", size: str = "group_size") -> DataFrame:
    """Add each row's 0-based ``rank`` in its group by ``order``, and the group's ``size``.

    Rows get positions in one global order that starts with the group, from
    which the group's first position is taken: no task holds a whole group.
    Rows with a null group form a group of their own."""
    placed = with_positions(df, [F.col(group).asc_nulls_first(), *order], "_position")
    firsts = placed.groupBy(F.col(group).alias("_group")).agg(
        F.min("_position").alias("_first"), F.count(F.lit(1)).alias(size)
    )
    joined = placed.join(small_side(firsts), F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn(rank, F.col("_position") - F.col("_first")).drop("_position", "_first", "_group")
