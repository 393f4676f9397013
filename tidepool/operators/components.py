"""Connected components of an undirected edge list, as iterated DataFrame joins.

Every node keeps a parent, at first its smallest neighbour or itself. A round
passes each node's grandparent over the edges and gives the smallest one seen
both to the node and to the node's parent, then lets every node jump to its
parent's parent. Because a parent also learns what its children see, whole
trees join at once and the number of rounds grows with the logarithm of the
number of nodes, whatever the shape of the graph. Each round's parents are
written as a table, so lineage stays one round long and a lost executor only
recomputes the current round. A checkpoint would not do: it hands on the size
that Spark guesses for the round's joins, a number whose length doubles with
every round and fills the driver on large graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import materialize


def settle(parents: DataFrame) -> DataFrame:
    """A round's result as a table of known size."""
    return materialize(parents, "parents")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component, size)``: component is the smallest node of the node's
    connected component (by the ordering of the node type), size its node count.

    Self-loops and repeated edges are ignored, and so are edges with a null end;
    an empty edge list gives an empty table."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = materialize(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    parents = settle(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("parent")))
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        known = parents.join(up, "parent").select("node", "parent", "grand")
        seen = (
            both.join(known.select(F.col("node").alias("b"), "grand"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("grand").alias("seen"))
        )
        best = known.join(seen, "node").select("node", "parent", F.least("grand", "seen").alias("best"))
        hooked = (
            best.select("node", "best", F.col("parent").alias("old"))
            .unionByName(best.select(F.col("parent").alias("node"), "best", F.lit(None).cast(best.schema["parent"].dataType).alias("old")))
            .groupBy("node").agg(F.min("best").alias("parent"), F.max("old").alias("old"))
        )
        parents_now = settle(hooked)
        changed = parents_now.where(F.col("parent") != F.col("old")).limit(1).count()
        parents = parents_now.select("node", "parent")
        if changed == 0:
            break
    sizes = parents.groupBy("parent").agg(F.count(F.lit(1)).alias("size"))
    return parents.join(sizes, "parent").select("node", F.col("parent").alias("component"), "size")
