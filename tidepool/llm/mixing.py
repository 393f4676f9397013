"""Mix sources to target weights by Poisson replication.

Every source gets a repetition rate: its target weight times the target size,
divided by what it holds. A document is repeated as often as a Poisson draw
with that mean says; the draw inverts the distribution at a number hashed from
the document, so it needs no shared state, comes out alike on a retry, and
keeps each source's expected share exact. The copies are then shuffled
globally by a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.lookup import small_side
from tidepool.sources.tables import read_table

TEMPERATURE = 0.7


def source_bytes(docs: DataFrame) -> DataFrame:
    """``(source, bytes)``: UTF-8 bytes of each source's texts, one more per document so none is 0."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return docs.groupBy("source").agg(F.sum(size.cast("double")).alias("bytes"))


def tempered_weights(sizes: DataFrame, power: float = TEMPERATURE) -> DataFrame:
    """Target weights in proportion to ``bytes ** power``: small sources are raised, large ones held back."""
    return sizes.select("source", F.pow("bytes", F.lit(power)).alias("weight"))


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... for a mean of ``rate``,
    as far as they matter in double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(rate) - F.log(k.cast("double"))
        total = acc["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda acc: acc["steps"])


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, growth: float = 1.0, seed: int = 0, number: str | None = "copy"
) -> DataFrame:
    """The documents repeated so that sources hold bytes in proportion to ``weights``
    (``source``, ``weight``; the tempered sizes where none are given), with the
    copy's number in the column ``number`` (no such column if None), in a shuffled order.

    The whole mixture is expected to hold ``growth`` times the input's bytes. A
    source without a weight, or with one of 0 or less, is left out, as its
    target asks; a null source is matched by a null one. Equal rows get equal
    draws. Null texts count like empty ones, an empty table gives an empty one,
    and a column already called ``number`` is replaced."""
    kept = docs if number is None else docs.drop(number)
    sizes = source_bytes(docs)
    targets = (tempered_weights(sizes) if weights is None else weights).where("weight > 0")
    targets = targets.groupBy("source").agg(F.sum("weight").alias("weight"))
    s, t = sizes.alias("s"), targets.alias("t")
    both = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select("s.source", "bytes", "weight")
    total = sizes.agg(F.sum("bytes").alias("all")).crossJoin(both.agg(F.sum("weight").alias("weights")))
    steps = both.join(F.broadcast(total)).select(
        F.col("source").alias("of"),
        poisson_steps(F.lit(float(growth)) * F.col("all") * F.col("weight") / F.col("weights") / F.col("bytes")).alias("steps"),
    )
    draw = F.shiftrightunsigned("own", 11) / F.lit(float(1 << 53))
    # the documents travel as one column, so that theirs cannot clash with the ones used here
    packed = kept.select(
        F.struct(*kept.columns).alias("row"), F.col("source").alias("from"),
        F.xxhash64(F.lit(seed), *[c for c in ("doc_id", "source", "text") if c in kept.columns]).alias("own"),
    )
    drawn = packed.join(small_side(steps), F.col("from").eqNullSafe(F.col("of"))).withColumn("times", F.size(F.filter("steps", lambda p: p <= draw)))
    copies = drawn.where("times > 0").select("row", "own", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("number"))
    shuffled = copies.select("row", "number", F.xxhash64("own", "number").alias("order")).repartition("order").sortWithinPartitions("order")
    return shuffled.select("row.*", *([] if number is None else [F.col("number").alias(number)]))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus mixed so that sources count with the power 0.7 of their size."""
    return mix_sources(read_table(spark, root, "documents"))
