"""The trie of conversations: which openings several conversations share, and what sharing them saves.

Every first part of a conversation has a digest. A count-min sketch of all
digests shows which ones are certainly unique: its estimates are never too low,
so an estimate of one is a proof. Unique nodes are complete as they stand and
never leave their task; only what may be shared is shuffled and grouped exactly.
The sketch has a bounded size. If it is crowded it proves less and more rows are
shuffled, but the result stays the same.

No step goes through the trie level by level. A node belongs to its smallest
member, and the nodes of a conversation are then the last ones on its path. So
the children, leaves and saved tokens below a node are plain sums over its
members, each of which only needs to know where its own nodes begin.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.ranks import rank_within
from tidepool.session import materialize
from tidepool.sources.tables import read_table

#: Turns of one conversation that a task reads in a row; longer ones are read in several stretches.
STRETCH = 1024
#: Cells per digest in the sketch, the least and largest size of each of its two rows as powers of two, and cells merged at once.
ROOMY, LEAST_BITS, MOST_BITS, SLICE = 8, 10, 25, 1 << 20
#: Tasks that fill a sketch each.
FILLERS = 64
#: Conversation ids whose digits are joined at once, as a power of two.
JOINED_BITS = 12


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``n_turns``, two digests of each turn's role and text, and ``size`` in code points.

    Turns are in order of ``turn``, null first; turns with the same number are in
    order of their digests. A null role or text is empty. Rows without a
    ``conv_id`` belong to no conversation and are left out."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(F.lit(0), role, text).alias("one"),
        F.xxhash64(F.lit(1), role, text).alias("two"), F.length(text).cast("bigint").alias("size"),
    )
    ranked = rank_within(turns, "conv_id", [F.col("turn").asc_nulls_first(), F.col("one"), F.col("two")], "place", "n_turns")
    return materialize(ranked.select("conv_id", "place", "n_turns", "one", "two", "size"), "turns")


def share_openings(turns: DataFrame, block: int = 100, most: int = 6) -> tuple[DataFrame, DataFrame]:
    """Let each conversation begin like the first one of its block of ``block`` ids.

    Conversation c takes over the first h turns of conversation ``c - c % block``
    (fewer if it has fewer), followed by its own turns after its first h, where h
    is a hash of c below ``most``. Returns the turns, and ``(conv_id, n_turns)`` of every
    conversation, also of those left without turns."""
    number = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(most))
    convs = turns.where("place = 0").select("conv_id", "n_turns", number.alias("h"), (F.col("conv_id") - F.col("conv_id") % block).alias("base"))
    bases = convs.where("conv_id = base").select("base", F.col("n_turns").alias("base_turns"))
    taken = F.least("h", F.coalesce("base_turns", F.lit(0)))
    convs = materialize(convs.join(bases, "base", "left").select(
        "conv_id", "base", "h", taken.alias("taken"), (taken + F.greatest(F.col("n_turns") - F.col("h"), F.lit(0))).alias("n_turns")
    ), "conversations")
    openings = turns.where(F.col("place") < most - 1).select(F.col("conv_id").alias("base"), "place", "one", "two", "size")
    taken_over = openings.join(convs, "base").where("place < h").select("conv_id", "place", "n_turns", "one", "two", "size")
    own = turns.drop("n_turns").join(convs, "conv_id").where("place >= h")
    own = own.select("conv_id", (F.col("place") - F.col("h") + F.col("taken")).alias("place"), "n_turns", "one", "two", "size")
    return taken_over.unionByName(own), convs.select("conv_id", "n_turns")


def prefixes(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """Every first part of every conversation: ``conv_id``, ``depth``, ``n_turns``, its digest (``a``, ``b``) and that of
    the part one turn shorter (``up_a``, ``up_b``), and the code points ``before`` and ``after`` its last turn."""
    place = F.col("place")
    mixed = turns.select("conv_id", "place", "n_turns", "size", F.xxhash64(place, "one").alias("x"), F.xxhash64(place, "two").alias("y"),
                         F.floor(place / STRETCH).alias("stretch"))
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    sums = lambda w: [F.bit_xor("x").over(w).alias("a"), F.bit_xor("y").over(w).alias("b"), F.sum("size").over(w).alias("after")]
    within = mixed.select("*", *sums(so_far))
    stretches = mixed.groupBy("conv_id", "stretch").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.select("conv_id", "stretch", *(c.alias(f"off_{n}") for c, n in zip(sums(earlier), ("a", "b", "after"), strict=True)))
    joined = within.join(offsets.where("stretch > 0"), ["conv_id", "stretch"], "left")
    plus = lambda c: F.col(c).bitwiseXOR(F.coalesce(F.col(f"off_{c}"), F.lit(0)))
    after = F.col("after") + F.coalesce("off_after", F.lit(0))
    found = joined.select("conv_id", (place + 1).alias("depth"), "n_turns", plus("a").alias("a"), plus("b").alias("b"), "x", "y", "size", after.alias("after"))
    found = found.select("conv_id", "depth", "n_turns", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"), F.col("b").bitwiseXOR(F.col("y")).alias("up_b"),
                         (F.col("after") - F.col("size")).alias("before"), "after")
    zero = F.lit(0).cast("bigint")
    roots = convs.select("conv_id", zero.alias("depth"), "n_turns", *(zero.alias(c) for c in ("a", "b", "up_a", "up_b", "before", "after")))
    return found.unionByName(roots)


def _cells(digests: np.ndarray, bits: int) -> np.ndarray:
    return (digests.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def count_min(digests: DataFrame, bits: int) -> np.ndarray:
    """Two rows of ``2 ** bits`` cells, packed into bits: whether more than one digest fell into a cell.

    Each of the columns ``a`` and ``b`` picks the cells of one row. Cells stop
    counting at two, so a sketch takes a byte per cell and merges by adding."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << bits), np.uint8)
        for batch in batches:
            for row in range(2):
                cells, n = np.unique(_cells(batch.column(row).to_numpy(), bits), return_counts=True)
                counts[row, cells] = np.minimum(counts[row, cells] + np.minimum(n, 2), 2)
        for row in range(2):
            for begin in range(0, 1 << bits, SLICE):
                part = pa.Codec("zstd").compress(counts[row, begin:begin + SLICE], asbytes=True)
                yield pa.RecordBatch.from_pydict({"row": pa.array([row]), "begin": pa.array([begin]), "cells": pa.array([part], pa.binary())})

    def merge(parts: pa.Table) -> pa.Table:
        total = np.zeros(min(SLICE, 1 << bits), np.uint8)
        for part in parts["cells"]:
            total = np.minimum(total + np.frombuffer(pa.Codec("zstd").decompress(part.as_py(), len(total), asbytes=True), np.uint8), 2)
        return pa.table({"row": parts["row"][:1], "begin": parts["begin"][:1], "cells": pa.array([np.packbits(total > 1).tobytes()], pa.binary())})

    schema = "row bigint, begin bigint, cells binary"
    merged = digests.select("a", "b").coalesce(FILLERS).mapInArrow(fill, schema).groupBy("row", "begin").applyInArrow(merge, schema)
    rows = merged.orderBy("row", "begin").collect()  # at most 2 * 2 ** MOST_BITS bits
    return np.frombuffer(b"".join(r["cells"] for r in rows), np.uint8).reshape(2, -1) if rows else np.zeros((2, (1 << bits) // 8), np.uint8)


def screen(found: DataFrame, crowded: np.ndarray, bits: int) -> DataFrame:
    """Add ``single`` and ``up_single``: whether the sketch proves that no other conversation has this part, or the one above."""

    def alone(batch: pa.RecordBatch, names: tuple[str, str]) -> np.ndarray:
        single = np.zeros(batch.num_rows, bool)
        for row, name in enumerate(names):
            cells = _cells(batch.column(batch.schema.get_field_index(name)).to_numpy(), bits)
            single |= (crowded[row, cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 0
        return single

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = batch.column(batch.schema.get_field_index("depth")).to_numpy() == 0
            marks = [pa.array(alone(batch, ("a", "b"))), pa.array(alone(batch, ("up_a", "up_b")) & ~top)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], names=[*batch.schema.names, "single", "up_single"])

    return found.mapInArrow(run, StructType(found.schema.fields + StructType.fromDDL("single boolean, up_single boolean").fields))


def joined_digests(members: DataFrame) -> DataFrame:
    """For each (``a``, ``b``) the SHA-256 of its conversation ids, ascending and comma-joined, as ``ends_sha256``.

    Runs of ids are joined where they are, so the task that reads a large group
    in order gets a few long strings, one after the other."""
    digits = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    runs = members.groupBy("a", "b", F.shiftright("conv_id", JOINED_BITS).alias("run")).agg(digits.alias("digits"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, sha = None, None
        for batch in batches:
            done = {"a": [], "b": [], "ends_sha256": []}
            for a, b, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) == last:
                    sha.update(b",")
                else:
                    if last:
                        for name, value in zip(done, (*last, sha.hexdigest()), strict=True):
                            done[name].append(value)
                    last, sha = (a, b), hashlib.sha256()
                sha.update(text.encode())
            if done["a"]:
                yield pa.RecordBatch.from_pydict(done)
        if last:
            yield pa.RecordBatch.from_pydict({"a": [last[0]], "b": [last[1]], "ends_sha256": [sha.hexdigest()]})

    ordered = runs.repartition("a", "b").sortWithinPartitions("a", "b", "run").select("a", "b", "digits")
    return ordered.mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, convs: DataFrame, bits: int | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (see ``number_turns``) of the conversations ``convs``.

    A node stands for all conversations that begin alike for ``depth`` turns. It
    has its smallest member ``conv_id``, its parent's (``parent_conv_id``, null at
    the root), ``n_convs`` members, ``n_children``, ``n_leaves`` below it or itself, and
    ``saved_tokens``: over its subtree, each node's last text in code points
    times all members but one. ``ends_sha256`` digests the ids of the conversations
    that end there. No conversations give no rows. ``bits`` sets the sketch's size."""
    found = materialize(prefixes(turns, convs), "prefixes")
    if bits is None:
        bits = min(max((ROOMY * found.count()).bit_length(), LEAST_BITS), MOST_BITS)
    marked = materialize(screen(found, count_min(found, bits), bits), "screened")
    shared, single, ends = marked.where("not single"), marked.where("single"), F.col("depth") == F.col("n_turns")
    same = lambda *names: [F.first(c).alias(c) for c in names]
    nodes = materialize(shared.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.max("n_turns").alias("longest"), *same("depth", "before")
    ), "nodes")

    # Where each conversation's own nodes begin, and whether the last of them is a leaf.
    starts = nodes.select("conv_id", "depth", "before", (F.col("longest") == F.col("depth")).alias("leaf")).unionByName(
        single.where("not up_single").select("conv_id", "depth", "before", F.lit(True).alias("leaf"))
    ).unionByName(marked.where(ends).select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("after").alias("before"), F.lit(False).alias("leaf")))
    own = starts.groupBy("conv_id").agg(F.min(F.struct("depth", "before")).alias("own"), F.max("leaf").alias("leaf"))

    below = F.col("depth") + 1
    counted = shared.join(own, "conv_id").groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.count_if((F.col("own.depth") <= below) & (below <= F.col("n_turns"))).alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("own.before") - F.col("before"), F.lit(0))).alias("saved_tokens"), *same("depth", "up_a", "up_b", "up_single"),
    )
    nothing = F.sha2(F.lit(""), 256)
    counted = counted.join(joined_digests(shared.where(ends)), ["a", "b"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).drop("a", "b")
    one = F.lit(1).cast("bigint")
    unique = single.select(
        "conv_id", one.alias("n_convs"), F.when(ends, 0).otherwise(one).alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_tokens"),
        "depth", "up_a", "up_b", F.when(ends, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(nothing).alias("ends_sha256"), "up_single",
    )
    rows = counted.unionByName(unique)
    asking = rows.where("not up_single")
    parents = nodes.where("depth > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    smallest = convs.agg(F.min("conv_id")).first()[0]  # the root's
    result = lambda df, parent: df.select(
        "conv_id", "depth", parent.cast("bigint").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
    return (
        result(rows.where("up_single"), F.col("conv_id"))
        .unionByName(result(asking.where("depth > 1").join(parents, ["up_a", "up_b"]), F.col("parent_conv_id")))
        .unionByName(result(asking.where("depth <= 1"), F.when(F.col("depth") == 1, F.lit(smallest))))
    )


def conversation_trie(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations, after each took over the opening of its block's first one."""
    return prefix_trie(*share_openings(number_turns(read_table(spark, root, "conversations"))))
