"""Pack documents into training sequences, in order and with few cuts.

The token stream of a partition is cut into windows of at most ``limit``
tokens. Dynamic programming picks the cuts: every end of a document or sentence
is a candidate, a window costs its padding, and a cut inside a document costs a
penalty. The best start of each window is the minimum over a sliding range,
kept in a monotone queue, so the work is linear in the number of candidates.
Documents stream through in blocks; the last window of a block stays open.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidepool.llm.tokens import WordEncoder
from tidepool.llm.words import slices
from tidepool.sources.tables import read_table

LIMIT = 4096
END = 2
#: What a cut costs, in tokens of padding: at the end of a sentence, or elsewhere in a document.
SENTENCE_CUT, FORCED_CUT = 16, 256
#: Where sentences are longer than this many tokens, cuts inside them are candidates too.
LONGEST = 512

_STOPS = np.isin(np.arange(256), list(b".!?"))


def best_cuts(at: np.ndarray, penalty: np.ndarray, limit: int) -> list[int]:
    """Which candidates to cut at, so that padding plus penalties is least.

    ``at`` holds the candidates' positions in order, from the stream's start to
    its end, no two neighbours further apart than ``limit``; both ends are cut."""
    places, costs = at.tolist(), penalty.tolist()
    best = [0.0] * len(places)
    back = [0] * len(places)
    queue: deque[int] = deque([0])
    for j in range(1, len(places)):
        while places[j] - places[queue[0]] > limit:
            queue.popleft()
        i = queue[0]
        best[j] = best[i] + places[i] + limit - places[j] + costs[j]
        back[j] = i
        value = best[j] + places[j]
        while queue and best[queue[-1]] + places[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(j)
        j = back[j]
    return cuts[::-1]


class Run(NamedTuple):
    """A document, or what is left of one: its ids from ``start`` on and where sentences end in them."""

    doc_id: int | None
    start: int
    ids: bytes
    stops: np.ndarray
    total: int


class Piece(NamedTuple):
    """A stretch of a document's ids with its place in a sequence."""

    doc_id: int | None
    start: int
    ids: bytes
    total: int
    sequence: int
    offset: int


def pack_runs(runs: list[Run], limit: int, sequence: int, last: bool) -> tuple[list[Piece], list[Run], int]:
    """Pack some runs. Unless it is the ``last`` block, the last window is not closed:
    its runs are returned to go before the next ones."""
    sizes = np.array([len(r.ids) // 4 for r in runs], np.int64)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    at = np.concatenate([[0], *(b + np.append(r.stops, n) for r, b, n in zip(runs, begins, sizes, strict=True))]).astype(np.int64)
    penalty = np.where(np.isin(at, ends), 0, SENTENCE_CUT)
    gaps = np.flatnonzero(np.diff(at) > min(LONGEST, limit))
    if len(gaps):
        more = np.concatenate([np.arange(at[g] + min(LONGEST, limit), at[g + 1], min(LONGEST, limit)) for g in gaps])
        at, penalty = np.concatenate((at, more)), np.concatenate((penalty, np.full(len(more), FORCED_CUT)))
        order = np.argsort(at, kind="stable")
        at, penalty = at[order], penalty[order]
    cuts = at[best_cuts(at, penalty, limit)]
    pieces: list[Piece] = []
    left: list[Run] = []
    k, begin = 0, 0
    for number, end in enumerate(cuts.tolist()):
        open_window = not last and number == len(cuts) - 1
        while k < len(runs) and begins[k] < end:
            run = runs[k]
            low, high = max(begin, begins[k]) - begins[k], min(end, ends[k]) - begins[k]
            ids = run.ids[4 * low:4 * high]
            if open_window:
                left.append(Run(run.doc_id, run.start + int(low), ids, run.stops[run.stops > low] - low, run.total))
            else:
                pieces.append(Piece(run.doc_id, run.start + int(low), ids, run.total, sequence, int(max(begin, begins[k]) - begin)))
            if ends[k] > end:
                break
            k += 1
        begin = end
        sequence += not open_window
    return pieces, left, sequence


def document_runs(part: pa.RecordBatch, encoder: WordEncoder, end: int) -> list[Run]:
    """The token ids of each row's text, closed by ``end``; a null text has ``end`` alone."""
    words, ids, which = encoder.texts(part.column(part.schema.get_field_index("text")))
    doc_ids = part.column(part.schema.get_field_index("doc_id")).to_pylist()
    lengths = np.array([len(x) // 4 for x in ids], np.int64)[which]
    stop = _STOPS[words.data[words.ends - 1]] if len(which) else np.zeros(0, bool)
    close = np.array([end], "<u4").tobytes()
    which = which.tolist()
    runs, first = [], 0
    for doc_id, count in zip(doc_ids, words.counts.tolist(), strict=True):
        own = slice(first, first + count)
        text = b"".join([ids[k] for k in which[own]]) + close
        places = np.cumsum(lengths[own])
        runs.append(Run(doc_id, 0, text, np.unique(places[stop[own]]), len(text) // 4))
        first += count
    return runs


def pack_documents(docs: DataFrame, limit: int = LIMIT, end: int = END, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``limit``, in the order of ``docs``.

    One row per piece of a document: ``doc_id``, ``start`` and ``length`` in its
    ids, ``ids_crc32`` and (``with_ids``) the ``ids`` themselves, ``doc_tokens``,
    and the piece's ``sequence_id`` and ``offset``. Each id lies in exactly one
    piece. Sequences do not span partitions. An empty table gives no rows;
    further columns are ignored, and documents may share an id."""
    schema = StructType.fromDDL(
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
        + (", ids array<int>" if with_ids else "")
    )
    encoder = WordEncoder(tokenizer)

    def rows(pieces: list[Piece]) -> pa.RecordBatch:
        lengths = [len(p.ids) // 4 for p in pieces]
        columns = [
            pa.array([p.doc_id for p in pieces], pa.int64()), pa.array([p.start for p in pieces], pa.int64()),
            pa.array(lengths, pa.int64()), pa.array([zlib.crc32(p.ids) for p in pieces], pa.int64()),
            *(pa.array([getattr(p, name) for p in pieces], pa.int64()) for name in ("total", "sequence", "offset")),
        ]
        if with_ids:
            ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(p.ids for p in pieces), "<i4"))))
        return pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        left: list[Run] = []
        for batch in batches:
            for part in slices(batch, "text"):
                pieces, left, sequence = pack_runs(left + document_runs(part, encoder, end), limit, sequence, False)
                if pieces:
                    yield rows(pieces)
        if left:
            yield rows(pack_runs(left, limit, sequence, True)[0])

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens go in sequences of 4096."""
    return pack_documents(read_table(spark, root, "documents"), with_ids=False)
