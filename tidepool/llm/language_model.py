"""Language-model scores from the n-grams of the whole corpus.

Every n-gram of the training documents counts, however rare. They form a
weighted automaton: a state is the last words read, and an arc leads on by a
next word that was seen there. Each text is read once from left to right,
carrying the state. Where a state has no arc for a word, its failure arc leads
to the next shorter state at the price of its backoff weight. An arc's chance
rests on the n-gram's count and on the shorter state's chance, so that with the
backoff weights the chances after each state add up to one.

No machine holds the whole model. Documents are packed into blocks; each block
asks for the counts of just the n-grams in its texts. The questions are dealt
out by fingerprint, which also adds up the counts, and the answers go back to
the blocks, which is all of the automaton that its texts can reach. All texts are
read by the same model, so equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.calibration import holdout_fold
from tidepool.llm.words import find_words, mix, slices
from tidepool.session import materialize
from tidepool.sources.tables import read_table

ORDER = 3
#: How many sightings of a history the shorter history's chances are worth.
PRIOR = 4.0
#: Bytes of text in a block, and n-grams counted by one task; they bound a task's memory.
BLOCK, SHARE = 4 << 20, 4_000_000
#: Bytes of text whose words are looked for at once.
SLICE = 512 << 10

END = np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KEY_BITS = 57


def squeeze(values: np.ndarray) -> bytes:
    """64-bit values, byte plane by byte plane, so that equal high bytes take no room."""
    planes = np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def expand(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], 8 * n, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).reshape(n)


def pack_rows(docs: DataFrame) -> DataFrame:
    """``docs`` in blocks of whole rows: ``block``, ``rows`` (an Arrow stream), ``tokens`` (at most so many),
    and ``learnt``, the tokens of the rows that are learnt from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for part in held:
                    out.write_batch(part)
            sizes = np.concatenate([find_words(part.column("text")).counts + 1 for part in held])
            learn = np.concatenate([part.column("_learn").to_numpy(zero_copy_only=False) for part in held])
            return pa.RecordBatch.from_pydict({
                "block": pa.array([block]), "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                "tokens": pa.array([int(sizes.sum())]), "learnt": pa.array([int(sizes[learn].sum())]),
            })

        for batch in batches:
            for part in slices(batch, "text", SLICE):
                held.append(part)
                size += part.column("text").nbytes
                if size >= BLOCK:
                    yield row()
                    block, held, size = block + 1, [], 0
        if held:
            yield row()

    return docs.mapInArrow(run, "block bigint, rows binary, tokens bigint, learnt bigint")


class Block(NamedTuple):
    """The n-grams of a block's texts: ``keys`` are the distinct ones in order, ``at[k]`` has the number in
    ``keys`` of the (k+1)-gram that ends at each token, or -1 where it would begin before the text."""

    rows: pa.RecordBatch
    learn: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    at: np.ndarray


def open_block(data: bytes, order: int) -> Block:
    rows = pa.ipc.open_stream(data).read_all().combine_chunks().to_batches()[0]
    hashes, counts = [], []
    for part in slices(rows, "text", SLICE):
        words = find_words(part.column("text"))
        hashes.append(words.hashes)
        counts.append(words.counts)
    counts = np.concatenate(counts)
    tokens = np.insert(np.concatenate(hashes), np.cumsum(counts), END)
    sizes = counts + 1
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = mix(tokens)
    found = [(whole >> np.uint64(64 - _KEY_BITS)) | np.uint64(1)]  # single words have odd keys
    for _ in range(1, order):
        whole = np.concatenate((whole[:1], mix(whole[:-1] * _STEP + tokens[1:])))
        found.append((whole >> np.uint64(64 - _KEY_BITS)) & ~np.uint64(1))
    inside = np.stack([place >= k for k in range(order)])
    keys, back = np.unique(np.stack(found)[inside].view(np.int64), return_inverse=True)
    at = np.full(inside.shape, -1)
    at[inside] = back
    return Block(rows, rows.column("_learn").to_numpy(zero_copy_only=False), sizes, keys, at)


def ask(blocks: DataFrame, shares: int, order: int) -> DataFrame:
    """For each block and share of the keys: the block's n-grams and how often its learnt rows have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("block").to_pylist(), batch.column("rows"), strict=True):
                block = open_block(data.as_py(), order)
                used = block.at[:, np.repeat(block.learn, block.sizes)]
                n = np.bincount(used[used >= 0], minlength=len(block.keys))
                limits = [-(-(s << _KEY_BITS) // shares) for s in range(shares + 1)]
                cuts = np.searchsorted(block.keys, np.array(limits, np.int64)).tolist()
                rows = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
                yield pa.RecordBatch.from_pydict({
                    "share": pa.array([s for s, _, _ in rows], pa.int64()), "block": pa.array([number] * len(rows), pa.int64()),
                    "keys": pa.array([squeeze(np.diff(block.keys[a:b], prepend=0)) for _, a, b in rows], pa.binary()),
                    "n": pa.array([squeeze(n[a:b]) for _, a, b in rows], pa.binary()),
                })

    return blocks.select("block", "rows").mapInArrow(run, "share bigint, block bigint, keys binary, n binary")


def answer(asked: pa.Table) -> pa.Table:
    """The counts over all blocks for each block's n-grams, and (in one row) the number of different words learnt."""
    keys = [np.cumsum(expand(k.as_py())) for k in asked["keys"]]
    distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
    n = np.bincount(back, np.concatenate([expand(k.as_py()) for k in asked["n"]]), len(distinct)).astype(np.int64)
    types = int(((distinct & 1 == 1) & (n > 0)).sum())
    parts = np.split(n[back], np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({
        "share": asked["share"], "block": asked["block"], "n": pa.array([squeeze(p) for p in parts], pa.binary()),
        "types": pa.array([types] + [0] * (len(parts) - 1), pa.int64()),
    })


class Automaton(NamedTuple):
    """The part of the model that a block's texts can reach, by the numbers of the block's n-grams.

    ``arcs`` has the log10 chance of each n-gram's last word after its others, or
    ``MISSING`` if the n-gram was never seen; ``failures`` has the log10 backoff weight of
    each n-gram as a state, which its failure arc to the state without its first word costs."""

    arcs: np.ndarray
    failures: np.ndarray


MISSING = 1.0  # no logarithm of a chance is positive


def build_automaton(block: Block, n: np.ndarray, tokens: int, types: int) -> Automaton:
    """From the counts ``n`` of the block's n-grams among ``tokens`` learnt tokens of ``types`` different words."""
    chance = np.zeros(len(n))
    for k, at in enumerate(block.at):
        grams, first = np.unique(at, return_index=True)
        grams, first = grams[grams >= 0], first[grams >= 0]
        if k:
            state, shorter = n[block.at[k - 1][first - 1]], chance[block.at[k - 1][first]]
            chance[grams] = (n[grams] + PRIOR * shorter) / (state + PRIOR)
        else:
            chance[grams] = (n[grams] + 1) / (tokens + types + 1)
    words = np.zeros(len(n), bool)
    words[block.at[0]] = True  # the empty state has an arc for every word
    with np.errstate(divide="ignore"):
        return Automaton(np.where(words | (n > 0), np.log10(chance), MISSING), np.log10(PRIOR / (n + PRIOR)))


def read_text(arcs: list[list[float]], failures: list[list[float]]) -> float:
    """The log10 chance of a text. For each token, ``arcs[k]`` is the arc by it from the state of the ``k`` words
    before, and ``failures[k]`` the failure arc of the state of the last ``k + 1`` words."""
    total, length, state = 0.0, 0, []
    for arc, after in zip(arcs, failures, strict=True):
        while arc[length] == MISSING:
            length -= 1
            total += state[length]
        total += arc[length]
        length, state = min(length + 1, len(after)), after
    return total


def read_texts(block: Block, n: np.ndarray, tokens: int, types: int) -> list[np.ndarray]:
    """Tokens, known tokens, base score and score of each text, from the counts ``n`` of the block's n-grams."""
    owner = np.repeat(np.arange(len(block.sizes)), block.sizes)
    total = lambda values: np.bincount(owner, values, len(block.sizes))
    single = n[block.at[0]]
    base = np.log10((single + 1) / (tokens + types + 1))
    model = build_automaton(block, n, tokens, types)
    ends = np.cumsum(block.sizes)
    scores = []
    for begin, end in zip((ends - block.sizes).tolist(), ends.tolist(), strict=True):
        at = block.at[:, begin:end].T
        scores.append(read_text(np.where(at >= 0, model.arcs[at], MISSING).tolist(), model.failures[at[:, :-1]].tolist()))
    return [block.sizes, total(single > 0).astype(np.int64), total(base), np.array(scores)]


def score(docs: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``n_tokens`` (the text's words and its end), ``n_known``,
    ``train_tokens``, ``base_score`` (each token by its own smoothed count) and ``score`` (the log10 probability
    by a model of the rows where ``learn`` holds). A null text counts as empty, and no documents give no rows."""
    names = [c for c in docs.columns if c != "text"]
    blocks = materialize(pack_rows(docs.withColumn("_learn", F.coalesce(learn, F.lit(False)))), "blocks")
    sums = blocks.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "learnt"))).first()
    asked = ask(blocks, sums["tokens"] * order // SHARE + 8, order)
    answers = materialize(asked.groupBy("share").applyInArrow(answer, "share bigint, block bigint, n binary, types bigint"), "counts")
    types = answers.agg(F.coalesce(F.sum("types"), F.lit(0))).first()[0]
    tokens = sums["learnt"]
    added = StructType.fromDDL("n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    schema = StructType([docs.schema[c] for c in names] + added.fields)

    def judge(packed: pa.Table, counts: pa.Table) -> pa.Table:
        block = open_block(packed["rows"][0].as_py(), order)
        parts = counts["n"].take(pa.array(np.argsort(counts["share"].to_numpy())))
        size, known, base, found = read_texts(block, np.concatenate([expand(p.as_py()) for p in parts]), tokens, types)
        return pa.table(
            [*(block.rows.column(c) for c in names), pa.array(size), pa.array(known), pa.array(np.full(len(size), tokens)), pa.array(base), pa.array(found)],
            names=schema.fieldNames(),
        )

    return blocks.select("block", "rows").groupBy("block").cogroup(answers.select("block", "share", "n").groupBy("block")).applyInArrow(judge, schema)


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of each whole document; a seventh of the ids is never learnt from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", holdout_fold(F.col("doc_id"), 7, 2))
    return score(docs, ~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
