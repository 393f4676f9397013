"""Influence scores of a weighted vote graph (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import materialize, settle


def influence_scores(votes: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """``(node, score)`` for ``votes (src, dst, n)``; the scores sum to 1.

    A node passes ``damping`` of its score on, split by its votes; the rest, and
    all of a node without votes, is spread evenly. That even part is the same
    for every node, so the scores are the sum of the shares that arrive over
    walks of every length, scaled to 1. Each round adds the walks that are one
    vote longer. If a round's additions lie between ``low`` and ``high`` times
    those of the round before, at every node, so do all later ones: this bounds
    what is missing, and the loop ends once the bounds are within ``tolerance``
    of each score. Where votes go to and fro, the ratio may never settle; then the
    loop ends when all that can still arrive anywhere is within ``tolerance``, as it
    shrinks by ``damping`` each round. One row of bounds reaches the driver per round."""
    given = votes.groupBy("src").agg(F.sum("n").alias("given"))
    shares = materialize(votes.join(given, "src").select("src", "dst", (damping * F.col("n") / F.col("given")).alias("share")))
    nodes = shares.select(F.col("src").alias("node")).union(shares.select("dst")).distinct()
    state = settle(nodes.select("node", F.lit(1.0).alias("total"), F.lit(1.0).alias("step")))
    while True:
        arriving = shares.join(state.where("step > 0"), F.col("src") == F.col("node")).groupBy("dst").agg(
            F.sum(F.col("share") * F.col("step")).alias("arrived"))
        step = F.coalesce("arrived", F.lit(0.0))
        state = settle(state.join(arriving, F.col("node") == F.col("dst"), "left").select(
            "node", (F.col("total") + step).alias("total"), step.alias("step"),
            F.when(F.col("step") > 0, step / F.col("step")).alias("ratio")))
        low, high, part, added = state.agg(
            F.min("ratio"), F.max("ratio"), F.max(F.col("step") / F.col("total")), F.sum("step")).first()
        if not part or added * damping / (1 - damping) <= tolerance:  # every total is at least 1
            rest = 0.0
            break
        if high < 1:
            least, most = low / (1 - low), high / (1 - high)
            rest = (least + most) / 2
            if part * (most - least) / 2 <= tolerance:
                break
    scores = state.select("node", (F.col("total") + rest * F.col("step")).alias("score"))
    whole = scores.agg(F.sum("score")).first()[0]
    return scores.select("node", (F.col("score") / F.lit(whole)).alias("score"))
