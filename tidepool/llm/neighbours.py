"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors become 64-bit codes: principal axes, rotated so that signs keep as much
of the vectors as possible. Each code is cut into eight bytes and indexed by
every one of them. Two codes within a Hamming radius must be close in at least
one byte (pigeonhole), so probing the bytes near the query's finds every code
within the radius; these are then ranked by their original vectors. Vectors are
indexed in blocks of bounded size, each built once; all queries stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import materialize
from tidepool.sources.tables import read_table

NEAREST = 20
QUERY_EVERY = 20
#: The codes are learned from at most about this many vectors, picked by a hash of their ids.
SAMPLE = 20_000
#: The radius is set so that it holds this share of the sample's true neighbours.
REACH = 0.985
#: Vectors in one block of the index.
INDEX_BLOCK = 8192

_BYTES = np.arange(256)
_NEAR = [np.flatnonzero(np.bitwise_count(_BYTES) <= d) for d in range(9)]


class Coder(NamedTuple):
    """A learned map from vectors to 64-bit codes, and the Hamming radius to search."""

    centre: np.ndarray
    axes: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.centre) @ self.axes > 0
        return np.packbits(bits, axis=1)


def learn_codes(sample: np.ndarray, k: int = NEAREST, reach: float = REACH, seed: int = 3) -> Coder:
    """Fit centre, axes and rotation to a sample, and the radius to its true neighbours."""
    draw = np.random.default_rng(seed)
    centre = sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])
    centred = sample - centre
    _, _, axes = np.linalg.svd(centred.T @ centred)
    axes = axes[:64].T
    flat = centred @ axes
    turn = np.linalg.qr(draw.normal(size=(axes.shape[1], 64)).T)[0].T if axes.shape[1] < 64 else np.linalg.qr(draw.normal(size=(64, 64)))[0]
    for _ in range(30 if axes.shape[1] == 64 else 0):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn))
        turn = left @ right
    coder = Coder(centre, axes @ turn, 64)
    if len(sample) <= k + 1:
        return coder
    codes = coder.encode(sample)
    distances = []
    for q in draw.choice(len(sample), min(300, len(sample)), replace=False):
        near = np.argpartition(-(sample @ sample[q]), k)[:k + 1]
        distances.append(np.bitwise_count(codes[near[near != q]] ^ codes[q]).sum(axis=1))
    return coder._replace(radius=int(np.quantile(np.concatenate(distances), reach)))


class CodeIndex:
    """Codes indexed by each of their eight bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = [np.argsort(codes[:, b], kind="stable") for b in range(8)]
        self.starts = [np.searchsorted(codes[r, b], np.arange(257)) for b, r in enumerate(self.rows)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The rows of all codes within the radius."""
        whole, more = divmod(min(radius, 63), 8)
        seen = np.zeros(len(self.codes), bool)
        for b in range(8):
            reach = whole if b <= more else whole - 1  # the eight reaches plus 8 add up to radius + 1
            if reach < 0:
                continue
            rows, starts = self.rows[b], self.starts[b]
            values = _NEAR[reach] ^ code[b]
            for low, high in zip(starts[values].tolist(), starts[values + 1].tolist(), strict=True):
                seen[rows[low:high]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, without null or non-finite components, not all zeros."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = NEAREST) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that ``queries`` picks, its ``k`` nearest other
    rows by inner product: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id.

    Vectors that are not ``usable`` or whose length is not the most common one take no part, nor do rows
    with a null id. A block with fewer than ``k`` codes in the radius is searched whole, so nothing is
    missing for want of candidates."""
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asked"),
        F.monotonically_increasing_id().alias("row"),
    )
    good = materialize(good, "vectors")
    lengths = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 1
    good = good.where(F.size("vector") == length)
    share = min(1.0, SAMPLE / max(good.count(), 1))
    sample = good.where(F.pmod(F.xxhash64(F.lit(5), "row"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").orderBy("vector").toPandas()
    coder = learn_codes(np.stack(sample["vector"].to_numpy()) if len(sample) else np.zeros((0, length)), k)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come block by block, first the vectors to index, then all queries."""
        at, held, index = None, [], None
        for batch in batches:
            block, asking, row, vec_id = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(4))
            vector = batch.column(4).flatten().to_numpy().reshape(-1, length)
            cuts = np.flatnonzero(np.diff(block * 2 + asking)) + 1
            for low, high in pairwise([0, *cuts.tolist(), len(block)]):
                if low == high:
                    continue
                if block[low] != at:
                    at, held, index = block[low], [], None
                part = row[low:high], vec_id[low:high], vector[low:high]
                if not asking[low]:
                    held.append(part)
                elif held:
                    if index is None:
                        rows, ids, vectors = (np.concatenate(x) for x in zip(*held, strict=True))
                        index = CodeIndex(coder.encode(vectors))
                    out = []
                    for own, name, q, code in zip(*part, coder.encode(part[2]), strict=True):
                        found = index.within(code, coder.radius)
                        found = found[rows[found] != own]
                        if len(found) < k:
                            found = np.flatnonzero(rows != own)
                        scores = (vectors[found] * q).sum(axis=1)
                        best = np.lexsort((ids[found], -scores))[:k]
                        out.append((np.full(len(best), own), np.full(len(best), name), ids[found[best]], scores[best]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["own", "query_id", "vec_id", "score"])

    blocks = max(-(-good.count() // INDEX_BLOCK), 1)
    place = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    indexed = good.select(place.alias("block"), F.lit(0).alias("asking"), "row", "vec_id", "vector")
    asked = good.where("asked").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("asking"), "row", "vec_id", "vector")
    meeting = indexed.unionByName(asked).repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asking")
    found = meeting.mapInArrow(search, "own bigint, query_id bigint, vec_id bigint, score double")
    place = F.row_number().over(Window.partitionBy("own").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, root, "embeddings"), F.coalesce(F.col("vec_id") % QUERY_EVERY == 0, F.lit(False)))
