"""Words of whole Arrow batches as 64-bit fingerprints, found with array operations.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z. Texts are handled in slices
of a few megabytes, so memory stays bounded whatever a batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 512 << 10

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix(folded * np.uint64(_BASE) + np.uint64(1))


_VALUES = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the base (or of its inverse) modulo 2**64."""
    key = "inverse" if inverse else "base"
    table = _powers.get(key)
    if table is None or len(table) < n:
        step = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        table = np.full(max(n, SLICE_BYTES + 1), step, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= SLICE_BYTES + 1:
            _powers[key] = table
    return table[:n]


def power_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for each run ``values[start:end]`` that depends on the values and their order."""
    n = len(values)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _power(n), dtype=np.uint64)))
    return (total[ends] - total[starts]) * _power(n + 1, inverse=True)[starts]


class Words(NamedTuple):
    """The words of some texts in order: fingerprint and byte range of each, words per text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    data: np.ndarray

    def owners(self) -> np.ndarray:
        """The text's position of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def text(self, i: int) -> str:
        """The ``i``-th word as written."""
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode()


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes and the offset where each begins (one more than texts); null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def find_words(texts: pa.Array) -> Words:
    data, at = raw_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts), np.int64), data)
    word = ~_BLANK[data]
    first = np.zeros(n + 1, bool)
    first[at] = True  # a text's first byte always begins a word, if it is in one
    first = first[:n]
    before = np.concatenate(([False], word[:-1]))
    starts = np.flatnonzero(word & (first | ~before))
    after = np.concatenate((word[1:] & ~first[1:], [False]))
    ends = np.flatnonzero(word & ~after) + 1
    hashes = mix(power_sums(_VALUES[data], starts, ends) + (ends - starts).astype(np.uint64))
    counts = np.diff(np.searchsorted(starts, at))
    return Words(hashes, starts, ends, counts, data)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about ``limit`` bytes of text each (one row at least)."""
    if not batch.num_rows:
        return
    _, at = raw_bytes(batch.column(batch.schema.get_field_index(column)))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def free_name(name: str, df: DataFrame) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def append_columns(
    df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list[pa.Array]],
    keep: list[str] | None = None, text: str = "text",
) -> DataFrame:
    """Add the columns that ``compute`` makes from slices of ``df``.

    ``schema`` names and types them; columns of the same name are replaced.
    Only the columns in ``keep`` (all by default) travel back from Python."""
    added = StructType.fromDDL(schema)
    names = [c for c in (df.columns if keep is None else keep) if c not in added.fieldNames()]
    sides = StructType([df.schema[c] for c in names] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                old = [part.column(part.schema.get_field_index(c)) for c in names]
                yield pa.RecordBatch.from_arrays([*old, *compute(part)], names=sides.fieldNames())

    return df.mapInArrow(run, sides)
