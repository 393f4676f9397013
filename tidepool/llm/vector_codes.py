"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks come from k-means in exact whole numbers. Most vectors keep their
entries from round to round, which bounds prove without looking at all entries.
When a part is scanned, it notes its distance to the nearest entry, the distance
to the second nearest, and the round. The codebooks of all rounds are kept, so
later rounds know how far each entry has moved since then on balance. That net
way is shorter than the sum of the entry's steps, so the bounds stay tight. Only
parts whose bounds overlap are compared with entries again, exactly.

Each round reads and writes the vectors once, together with what they noted and
with each partition's sums for the next codebooks. The driver holds codebooks
only, whose size the data does not change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.operators.lookup import small_side
from tidepool.session import materialize
from tidepool.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
#: Components beyond this count as this much, which keeps squared distances exact.
LARGEST = 1 << 24
#: Covers the rounding of square roots: bounds must differ by this share to prove anything.
SLACK = 1e-9

NOTED = "near array<int>, seen array<int>, high array<double>, low array<double>"


def whole_numbers(vector: Column) -> Column:
    """Each component as ``floor(SCALE * x)``."""
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))


def complete(vector: Column) -> Column:
    """Whether a vector takes part: not null and without null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances over the last axis."""
    return ((parts - entries) ** 2).sum(axis=-1)


class Nearest:
    """What each part of some vectors knows of its nearest entry: its number, the round ``seen``, and bounds on
    the distances to it (``high``) and to any other entry (``low``) in that round. One row per vector."""

    def __init__(self, near: np.ndarray, seen: np.ndarray, high: np.ndarray, low: np.ndarray):
        self.near, self.seen, self.high, self.low = near, seen, high, low

    @classmethod
    def unknown(cls, vectors: int, parts: int) -> Nearest:
        """Bounds that prove nothing, so every part is scanned."""
        shape = (vectors, parts)
        return cls(np.zeros(shape, np.int32), np.zeros(shape, np.int32), np.full(shape, np.inf), np.zeros(shape))

    def update(self, vectors: np.ndarray, history: list[np.ndarray]) -> int:
        """Find the nearest entries of the last codebooks in ``history`` (parts x entries x length each) for
        ``vectors`` (vectors x parts x length); ties go to the lower number. Returns how many parts were scanned."""
        now, last = len(history) - 1, history[-1]
        scanned = 0
        for p in range(last.shape[0]):
            near, seen = self.near[:, p], self.seen[:, p]
            moved = np.sqrt(np.stack([squares(last[p], old[p]) for old in history]).astype(float))  # net, since each round
            order = np.argsort(moved, axis=1)
            farthest = order[:, -1]
            second = order[:, -2] if last.shape[1] > 1 else farthest
            other = np.where(farthest[seen] == near, moved[seen, second[seen]], moved[seen, farthest[seen]])
            high, low = self.high[:, p] + moved[seen, near], self.low[:, p] - other
            open_ = np.flatnonzero(high * (1 + SLACK) + SLACK >= low)
            exact = np.sqrt(squares(vectors[open_, p], last[p][near[open_]]).astype(float))
            open_ = open_[exact * (1 + SLACK) + SLACK >= low[open_]]
            if not len(open_):
                continue
            scanned += len(open_)
            found = np.stack([squares(vectors[open_, p], entry) for entry in last[p]], axis=1)
            best = found.argmin(axis=1)
            rows = np.arange(len(open_))
            self.near[open_, p], self.seen[open_, p], self.high[open_, p] = best, now, np.sqrt(found[rows, best])
            found[rows, best] = np.iinfo(np.int64).max
            self.low[open_, p] = np.sqrt(found.min(axis=1).astype(float))
        return scanned


def _lists(values: np.ndarray) -> pa.Array:
    """One list per row of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).flatten().to_numpy().reshape(batch.num_rows, -1)


def _vectors(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    flat = _matrix(batch, "vector").astype(np.int64)
    return flat.reshape(len(flat), parts, -1)


def _schema(df: DataFrame, kept: list[str], added: str) -> StructType:
    return StructType([df.schema[c] for c in kept] + StructType.fromDDL(added).fields)


def _round(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The state after one assignment to the last codebooks; the last row of each partition has only ``sums``:
    for every part and entry the count of its vectors and the sum of their components."""
    parts, entries, length = history[-1].shape
    fresh = "near" not in state.columns
    kept = ["vec_id", "label", "vector"]
    schema = _schema(state, kept, f"{NOTED}, sums array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, 1 + length), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _vectors(batch, parts)
            known = Nearest.unknown(len(vectors), parts) if fresh else Nearest(*(_matrix(batch, c).copy() for c in ("near", "seen", "high", "low")))
            known.update(vectors, history)
            for p in range(parts):
                order = np.argsort(known.near[:, p], kind="stable")
                hit, start = np.unique(known.near[order, p], return_index=True)
                sums[p, hit, 0] += np.diff(np.append(start, len(order)))
                sums[p, hit, 1:] += np.add.reduceat(vectors[order, p], start, axis=0)
            noted = [_lists(x) for x in (known.near, known.seen, known.high, known.low)]
            old = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*old, *noted, pa.nulls(len(vectors), pa.list_(pa.int64()))], names=[*kept, "near", "seen", "high", "low", "sums"])
            empty = [pa.nulls(1, x.type) for x in (*old, *noted)]
        if sums.any():
            yield pa.RecordBatch.from_arrays([*empty, _lists(sums.reshape(1, -1))], names=[*kept, "near", "seen", "high", "low", "sums"])

    return state.mapInArrow(run, schema)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks (parts x entries x length).

    One row per vector that is ``complete``: ``vec_id``, ``label``, ``codes`` (one
    entry number per part) and ``error``, the sum of squared distances in units
    of ``1 / SCALE``. The first codebooks are the vectors with the smallest ids
    (null ids come last, equal ids are ordered by their vectors). Fewer vectors
    than ``entries`` give smaller codebooks, none give empty ones. Vectors whose
    length is not the most common one are left out; where the length is no
    multiple of ``parts``, zeros are added at the end."""
    good = vectors.where(complete(F.col("embedding"))).select("vec_id", "label", whole_numbers(F.col("embedding")).alias("vector"))
    common = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else 0
    short = -length % parts
    good = good.where(F.size("vector") == length)
    if short:
        good = good.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), short)))
    first = good.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first or not length:
        return good.limit(0).select("vec_id", "label", F.lit(None).cast("array<int>").alias("codes"), F.lit(0).cast("bigint").alias("error")), np.zeros((parts, 0, 0), np.int64)
    start = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, -1)
    history = [np.ascontiguousarray(start.transpose(1, 0, 2))]
    state = good
    for _ in range(rounds):
        state = materialize(_round(state, history), "assigned")
        added = state.where("sums is not null").select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
        sums = np.array([r["value"] for r in added.orderBy("at").collect()], np.int64).reshape(parts, len(first), -1)
        used = sums[:, :, :1]
        history.append(np.where(used > 0, sums[:, :, 1:] // np.maximum(used, 1), history[-1]))
        state = state.where("sums is null").drop("sums")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _vectors(batch, parts)
                known = Nearest.unknown(len(values), parts) if not rounds else Nearest(*(_matrix(batch, c).copy() for c in ("near", "seen", "high", "low")))
                known.update(values, history)
                error = sum(squares(values[:, p], history[-1][p][known.near[:, p]]) for p in range(parts))
                old = [batch.column(batch.schema.get_field_index(c)) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*old, _lists(known.near), pa.array(error)], names=["vec_id", "label", "codes", "error"])

    return state.mapInArrow(finish, _schema(good, ["vec_id", "label"], "codes array<int>, error bigint")), history[-1]


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as eight entry numbers in hexadecimal, with its error, its label's error and the codebooks' digest."""
    coded, codebooks = compress(read_table(spark, root, "embeddings"))
    coded = materialize(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(small_side(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", digits.alias("code"), "error", "label_error",
        F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256).alias("codebooks_sha256"),
    )
