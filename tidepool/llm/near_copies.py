"""Similarity join of documents on word n-grams, by T-occurrence search.

Two documents link when their n-gram sets overlap enough, so at most a small
share of either's n-grams is missing from the other. This first rules out,
with counts alone, every document with too many n-grams that nobody shares.
What remains falls into clusters that share n-grams; inside each, inverted
lists are searched for documents that occur in at least T of a query's lists:
the shorter lists are merged, the longest are only probed by binary search for
the documents that can still reach T (DivideSkip). All links count; clusters
too large for one task are searched block against block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import append_columns, find_words, free_name, mix, power_sums
from tidepool.operators.components import connected_components
from tidepool.session import materialize
from tidepool.sources.tables import read_table

#: Sets up to this size are compared by all their n-grams when ruling out documents,
#: larger ones by the n-grams in this share of the hash range.
SMALL = 256
SHARE = 0.25
#: n-grams in one block of the search, which bounds a task's memory.
BLOCK = 1_000_000
#: How often documents that cannot link are ruled out anew.
ROUNDS = 4
#: How eagerly long lists are left out of merging.
SKIP = 0.3


def needed(n, percent: int):
    """The least overlap that a set of ``n`` n-grams has with any set it links to."""
    return -(-percent * n // 100)


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A fingerprint of each text's words in order (even numbers), and its distinct ``k``-word n-grams
    as sorted hashes. A text with fewer words has one n-gram, one without words none."""
    words = find_words(texts)
    h, ends = words.hashes, np.cumsum(words.counts)
    whole = mix(power_sums(h, ends - words.counts, ends) + words.counts.astype(np.uint64))
    grams = np.zeros(max(len(h) - k + 1, 0), np.uint64)
    for j in range(k):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + h[j:j + len(grams)]
    grams = mix(grams)
    sets = []
    for end, count, own in zip(ends.tolist(), words.counts.tolist(), whole, strict=True):
        sets.append(np.unique(grams[end - count:end - k + 1]) if count >= k else np.array([own] if count else [], np.uint64))
    return (whole & ~np.uint64(1)).view(np.int64), sets


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))


def _marks(s: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes by which a set is compared with small sets, and with large ones (marked by their lowest bit)."""
    n, none = len(s), s[:0]
    small = s & ~np.uint64(1) if n <= SMALL else none
    if n < SMALL * percent // 100:
        return small, none
    some = max(n - needed(n, percent) + 1, int(np.searchsorted(s, np.uint64(int(SHARE * 2 ** 64)))))
    return small, s[:some] | np.uint64(1)


def possible_links(sketched: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(src, dst)`` of set ids whose connections include every link.

    ``sketched`` has ``print``, ``n``, ``misses`` (how many n-grams a link may miss)
    and the two lists of marks. A set can only link if at most ``misses`` of its
    marks occur nowhere else; dropping the others makes more marks unique, so this
    is repeated on the shrunken table. Of what is left, a set shares one of its
    rarest marks with each set it links to, so only sets of like size that share
    one of these are paired, each with the next larger one."""
    one = sketched.where("n > 0").groupBy("print").agg(F.first(F.struct("n", "misses", "small", "large")).alias("x"))
    sides = one.select("print", "x.n", "x.misses", F.explode(F.array("x.small", "x.large")).alias("marks")).where(F.size("marks") > 0)
    rows = sides.select(
        "print", F.col("n").cast("int").alias("n"), (F.size("marks") - F.col("misses")).cast("int").alias("need"), F.explode("marks").alias("mark")
    )
    for _ in range(ROUNDS):
        shared = rows.selectExpr("print", "n", "need", "mark", "count(1) over (partition by mark) as holders").where("holders > 1")
        rows = materialize(shared.selectExpr("*", "count(1) over (partition by print, mark & 1) as common").where("common >= need"), "marks")
    rare = rows.selectExpr("*", "row_number() over (partition by print, mark & 1 order by holders, mark) as place").where("place <= common - need + 1")
    following = rare.selectExpr("print as dst", "n", "lag(struct(print, n)) over (partition by mark order by n, print) as before")
    return following.where(F.col("before.n") >= F.ceil(F.col("n") * percent / 100)).select(F.col("before.print").alias("src"), "dst").distinct()


class InvertedLists:
    """For each n-gram of some sets, the sorted numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        grams = np.concatenate(sets)
        order = np.argsort(grams, kind="stable")
        self.members = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.grams, starts = np.unique(grams[order], return_index=True)
        self.starts = np.append(starts, len(grams))

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """The numbers of all sets that link to ``query``."""
        need = needed(len(query), percent)
        at = np.minimum(np.searchsorted(self.grams, query), len(self.grams) - 1)
        at = at[self.grams[at] == query]
        if len(at) < need:
            return at[:0]
        lengths = self.starts[at + 1] - self.starts[at]
        order = np.argsort(lengths, kind="stable")
        at, lengths = at[order], lengths[order]
        longest = int(min(need - 1, need / (SKIP * np.log2(lengths[-1] + 1) + 1)))
        merged, probed = at[:len(at) - longest], at[len(at) - longest:]
        hits = np.bincount(np.concatenate([self.members[self.starts[i]:self.starts[i + 1]] for i in merged.tolist()]), minlength=len(self.sizes))
        found = np.flatnonzero(hits >= need - longest)
        overlap = hits[found]
        for i in probed.tolist():
            if not len(found):
                break
            members = self.members[self.starts[i]:self.starts[i + 1]]
            overlap = overlap + (members[np.minimum(np.searchsorted(members, found), len(members) - 1)] == found)
        return found[100 * overlap >= percent * (len(query) + self.sizes[found] - overlap)]


def search_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """All links from the rows that are queries to the rows that are indexed: for each query its links to
    other sets, counted in documents, and one linked set for each group of linked ones."""
    prints, copies = rows["print"].to_numpy(), rows["copies"].to_numpy()
    sets = [np.asarray(s, np.int64) for s in rows["grams"]]
    indexed, queries = np.flatnonzero(rows["indexed"]), np.flatnonzero(rows["queried"])
    if not len(indexed) or not len(queries):
        return pd.DataFrame({"print": prints[:0], "other": prints[:0], "links": copies[:0]})
    lists = InvertedLists([sets[i] for i in indexed])
    parent = np.arange(len(rows))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    out: list[tuple[int, int, int]] = []
    for q in queries.tolist():
        found = indexed[lists.search(sets[q], percent)]
        found = found[prints[found] != prints[q]]
        if len(found):
            out.append((prints[q], prints[found[0]], int(copies[found].sum())))
            for i in found.tolist():
                a, b = root(q), root(i)
                if a != b:
                    parent[a] = b
                    out.append((prints[q], prints[i], 0))
    return pd.DataFrame(out, columns=["print", "other", "links"])


def _blocks(members: DataFrame) -> DataFrame:
    """Add ``task``, ``indexed`` and ``queried`` to the members of clusters, so that every two sets of a
    cluster meet: small clusters share a task, large ones are cut into blocks that meet in pairs."""
    weight = members.groupBy("component").agg(F.sum("n").alias("weight"))
    total = weight.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    tasks = total // BLOCK * 2 + 8
    placed = members.join(weight, "component").withColumn("blocks", F.ceil(F.col("weight") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    name = lambda a, b: F.concat_ws(":", F.col("component"), a, b)
    role = lambda task, indexed, queried: F.struct(task.alias("task"), F.lit(indexed).alias("indexed"), F.lit(queried).alias("queried"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.concat(
        F.transform(others, lambda j: role(name(own, j), True, False)), F.transform(others, lambda j: role(name(j, own), False, True))
    )
    alone = F.array(role(F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("string"), True, True))
    return placed.select("print", "copies", F.inline(F.when(F.col("blocks") > 1, pairs).otherwise(alone)))


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) that link when ``100 * overlap >= percent * union``
    over their distinct ``words``-word n-grams (A-Z as a-z).

    One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable by links) and ``n_links`` (linked documents). A text
    with fewer words is one n-gram as a whole; one without words links with
    nothing. Repeated ids stay rows of their own; extra columns are ignored."""

    def sketch(part: pa.RecordBatch) -> list[pa.Array]:
        prints, sets = shingle_sets(part.column(part.schema.get_field_index("text")), words)
        n = np.array([len(s) for s in sets], np.int64)
        small, large = zip(*(_marks(s, percent) for s in sets), strict=True)
        return [pa.array(prints), pa.array(n), pa.array(n - needed(n, percent)), _lists(list(small)), _lists(list(large))]

    texts = docs.select("doc_id", "text")
    sketched = materialize(append_columns(
        texts, "print bigint, n bigint, misses bigint, small array<bigint>, large array<bigint>", sketch, ["doc_id"]
    ), "sketches")
    classes = materialize(sketched.where("n > 0").groupBy("print").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n")
    ), "classes")
    clusters = connected_components(possible_links(sketched, percent)).select(F.col("node").alias("print"), "component")
    members = materialize(classes.join(clusters, "print"), "members")

    def whole(part: pa.RecordBatch) -> list[pa.Array]:
        prints, sets = shingle_sets(part.column(part.schema.get_field_index("text")), words)
        return [pa.array(prints), _lists(sets)]

    wanted = members.select(F.col("first_id").alias("wanted")).distinct()
    read = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    grams = append_columns(read, "print bigint, grams array<bigint>", whole, []).groupBy("print").agg(F.first("grams").alias("grams"))
    found = materialize(
        _blocks(members).join(grams, "print").groupBy("task").applyInPandas(
            lambda rows: search_block(rows, percent), "print bigint, other bigint, links bigint"
        ), "links",
    )
    groups = connected_components(found, "print", "other").select(F.col("node").alias("print"), F.col("component").alias("group"))
    links = found.groupBy("print").agg(F.sum("links").alias("links"))
    named = classes.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    result = named.join(smallest, "group").join(links, "print", "left").select(
        "print", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    joined = sketched.select("doc_id", "n", F.when(F.col("n") > 0, F.col("print")).alias("print")).join(result, "print", "left")
    return joined.select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams with a member."""
    return link_documents(read_table(spark, root, "documents"), words=4, percent=85)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group that ``link_documents`` finds: that with the smallest id, a null id last.

    Ids may be null or repeated, as rows are told apart by id and text. All rows without words stay."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    groups = link_documents(docs.select(key.alias("doc_id"), "text"), words, percent)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct()
    blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^ \t\n\x0B\f\r]")
    own, alone, other = (free_name(c, docs) for c in ("key", "blank", "gone"))
    rows = docs.withColumns({own: key, alone: F.when(blank, F.monotonically_increasing_id())})
    kept = rows.join(gone.withColumnRenamed("gone", other), F.col(own) == F.col(other), "left_anti")
    return kept.dropDuplicates([own, alone]).drop(own, alone)
