"""Near copies by SimHash: documents whose 64-bit fingerprints differ in a few bits.

A fingerprint has a bit set where most hashes of the text's word n-grams have it
set, so texts that share most n-grams differ in few bits. All close pairs are
found by joining a binary trie of the fingerprints with itself: pairs of nodes
go down together, one bit at a time, adding up the bits in which they differ,
and a pair is dropped once these exceed the budget.

To split the work, the bits are also read from other starting points, as many
as the budget plus one: two close fingerprints agree in the whole first stretch
of at least one of these orders, so each task joins subtries below one such
stretch. A subtrie that is too large for a task is opened further by Spark, as
pairs of its own subtries that are still within the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import append_columns
from tidepool.operators.components import connected_components
from tidepool.operators.lookup import small_side
from tidepool.session import materialize
from tidepool.sources.tables import read_table

#: Fingerprints that one task joins; larger subtries are opened further.
MOST = 16_384
#: Bits by which Spark opens a large subtrie at a time.
STEP = 6
#: Pairs of nodes that go down together, and pairs of fingerprints below which two nodes are compared directly.
FRONT, FEW = 1 << 17, 16
SEED = 42


def fingerprint(text: str | None, words: int, block: int = 1 << 16) -> int:
    """The SimHash of the text's ``words``-word n-grams, repeats included, A-Z as a-z.

    A shorter text is one n-gram as a whole; without any word the result is 0."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    grams = max(len(found) - words + 1, 1)
    ones = np.zeros(64, np.int64)
    for begin in range(0, grams, block):
        hashes = [xxhash.xxh64_intdigest(b" ".join(found[i:i + words]), SEED) for i in range(begin, min(begin + block, grams))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > grams, bitorder="little").view("<u8")[0])


def close_pairs(codes: np.ndarray, pairs: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``codes`` that differ in at most ``budget`` bits, by trie traversal.

    ``pairs`` has four columns, two ranges of positions in each row: the tries to
    join, each sorted and without repeats. A trie may be joined with itself."""
    zeros: dict[int, np.ndarray] = {}
    todo = [(63, np.column_stack((pairs, np.zeros(len(pairs), np.int64))))]
    while todo:
        bit, front = todo.pop()
        a, a_end, b, b_end, _ = front.T
        area = (a_end - a) * (b_end - b)
        few = area <= FEW
        if few.any():
            size, wide = area[few], (b_end - b)[few]
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            i, j = np.repeat(a[few], size) + place // np.repeat(wide, size), np.repeat(b[few], size) + place % np.repeat(wide, size)
            near = (i != j) & (np.bitwise_count(codes[i] ^ codes[j]) <= budget)
            yield i[near], j[near]
        front = front[~few]
        if not len(front):
            continue
        if bit not in zeros:
            zeros[bit] = np.concatenate(([0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1) == 0)))
        a, a_end, b, b_end, spent = front.T
        a_cut, b_cut = a + zeros[bit][a_end] - zeros[bit][a], b + zeros[bit][b_end] - zeros[bit][b]
        other = a != b  # below a node joined with itself, the two mixed pairs are the same
        down = np.concatenate((
            np.column_stack((a, a_cut, b, b_cut, spent)), np.column_stack((a_cut, a_end, b_cut, b_end, spent)),
            np.column_stack((a, a_cut, b_cut, b_end, spent + 1)), np.column_stack((a_cut, a_end, b, b_cut, spent + 1))[other],
        ))
        down = down[(down[:, 0] < down[:, 1]) & (down[:, 2] < down[:, 3]) & (down[:, 4] <= budget)]
        todo += [(bit - 1, down[k:k + FRONT]) for k in range(0, len(down), FRONT)]


def unite(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of each ``i`` and ``j``; ``parent`` has the smallest member of every element's group."""
    while True:
        a, b = parent[i], parent[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def join_tries(rows: pa.Table, budget: int) -> pa.Table:
    """Links ``src``, ``dst`` that connect all close fingerprints of a task: rows of one ``trie`` join with
    each other (``side`` 0), or those on side 1 with those on side 2."""
    trie, side, turned = (rows[c].to_numpy() for c in ("trie", "side", "turned"))
    turned = turned.view(np.uint64)
    order = np.lexsort((turned, side, trie))
    trie, side, turned = trie[order], side[order], turned[order]
    codes, who = np.unique(rows["code"].to_numpy()[order], return_inverse=True)
    starts = np.flatnonzero(np.concatenate(([True], (trie[1:] != trie[:-1]) | (side[1:] != side[:-1]))))
    ends = np.append(starts[1:], len(trie))
    alone, left = side[starts] == 0, np.flatnonzero(side[starts] == 1)
    left = left[(left + 1 < len(starts))]
    left = left[(side[starts[left + 1]] == 2) & (trie[starts[left + 1]] == trie[starts[left]])]
    runs = np.column_stack((starts, ends))
    pairs = np.concatenate((np.column_stack((runs[alone], runs[alone])), np.column_stack((runs[left], runs[left + 1]))))
    parent = np.arange(len(codes))
    for i, j in close_pairs(turned, pairs, budget):
        unite(parent, who[i], who[j])
    linked = np.flatnonzero(parent != np.arange(len(codes)))
    return pa.table({"src": codes[linked], "dst": codes[parent[linked]]})


def close_codes(codes: DataFrame, budget: int, most: int = MOST) -> DataFrame:
    """Links ``(src, dst)`` that connect the values of ``code`` (each once) that differ in at most ``budget`` bits.

    Not every close pair is returned, but every one is connected by links."""
    stretch = 64 // (budget + 1)
    turn = lambda k: F.struct(F.lit(k).alias("turn"), F.shiftleft("code", k * stretch).bitwiseOR(
        F.shiftrightunsigned("code", 64 - k * stretch) if k else F.lit(0)).alias("turned"))
    turned = materialize(codes.select("code", F.inline(F.array(*(turn(k) for k in range(budget + 1))))), "turned")
    head = lambda depth: F.shiftrightunsigned("turned", 64 - depth) if depth < 64 else F.col("turned")
    tasks = turned.count() // most + 1
    name = lambda depth, a, b: F.xxhash64("turn", F.lit(depth), a, b)
    columns = ["code", "turned", "trie", "side"]

    def sizes(depth: int, rows: DataFrame) -> DataFrame:
        return rows.groupBy("turn", head(depth).alias("node")).agg(F.count(F.lit(1)).alias("n"))

    depth = stretch
    large = materialize(sizes(depth, turned).where(F.col("n") > most).select("turn", F.col("node").alias("a"), F.col("node").alias("b")), "subtries")
    held = small_side(large.select("turn", F.col("a").alias("node")))
    parts = [turned.withColumn("node", head(depth)).join(held, ["turn", "node"], "left_anti").select(
        "code", "turned", name(depth, F.col("node"), F.col("node")).alias("trie"), F.lit(0).alias("side"))]
    while large.limit(1).count():
        above, depth = depth, min(depth + STEP, 64)
        opened = small_side(large.select("turn", F.col("a").alias("above")).union(large.select("turn", "b")).distinct())
        inside = turned.withColumn("above", head(above)).join(opened, ["turn", "above"], "left_semi")
        nodes = materialize(sizes(depth, inside).withColumn("above", F.shiftright("node", depth - above)), "subtries")
        # shifting a 64-bit node keeps its sign, which its parent lacks
        nodes = nodes.withColumn("above", F.col("above").bitwiseAND(F.lit((1 << above) - 1)))
        side = lambda x: nodes.select("turn", F.col("above").alias(x), F.col("node").alias(f"{x}_node"), F.col("n").alias(f"{x}_n"))
        met = large.join(side("a"), ["turn", "a"]).join(side("b"), ["turn", "b"]).where(
            ((F.col("a") != F.col("b")) | (F.col("a_node") <= F.col("b_node")))
            & (F.bit_count(F.col("a_node").bitwiseXOR(F.col("b_node"))) <= budget)
        )
        met = materialize(met.select("turn", F.col("a_node").alias("a"), F.col("b_node").alias("b"), (F.col("a_n") + F.col("b_n")).alias("n")), "subtries")
        fits = (F.col("n") <= 2 * most) | F.lit(depth == 64)
        done = met.where(fits).withColumn("trie", name(depth, F.col("a"), F.col("b")))
        sides = done.select("turn", "trie", F.inline(F.when(F.col("a") == F.col("b"), F.array(_side("a", 0))).otherwise(F.array(_side("a", 1), _side("b", 2)))))
        parts.append(turned.withColumn("node", head(depth)).join(sides, ["turn", "node"]).select(*columns))
        large = met.where(~fits).select("turn", "a", "b")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(F.pmod("trie", F.lit(tasks)).alias("task")).applyInArrow(lambda found: join_tries(found, budget), "src bigint, dst bigint")


def _side(node: str, number: int) -> Column:
    return F.struct(F.col(node).alias("node"), F.lit(number).alias("side"))


def link_fingerprints(docs: DataFrame, words: int = 5, budget: int = 3, most: int = MOST) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose fingerprints differ in at most ``budget`` bits.

    One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable by links. Null, empty and blank
    texts have fingerprint 0, which links like any other. Repeated ids stay rows
    of their own; a null id never names a group unless all its ids are null.
    Other columns are ignored, and an empty table gives an empty one."""

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part.column(part.schema.get_field_index("text"))
        return [pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))]

    prints = materialize(append_columns(docs.select("doc_id", "text"), "code bigint", compute, ["doc_id"]), "fingerprints")
    codes = materialize(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    links = materialize(close_codes(codes.select("code"), budget, most), "links")
    groups = connected_components(links).select(F.col("node").alias("code"), "component")
    named = codes.join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = prints.join(named.join(smallest, "component").select("code", "component_id"), "code")
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word n-grams differ in at most two bits."""
    return link_fingerprints(read_table(spark, root, "documents"), words=3, budget=2)
