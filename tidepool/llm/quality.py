"""A quality classifier on document statistics.

Every whole text is measured by a few statistics (shares of capitals, digits
and symbols, word lengths, repeated phrases and so on). Random Fourier features
of these approximate a Gaussian kernel, so a linear fit on them bends like a
kernel machine but needs only sums: each partition adds up its part of the
normal equations, and the driver solves one small system. Isotonic regression
on labelled documents that the fit has not seen turns the scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.calibration import fit_calibration, holdout_fold
from tidepool.llm.words import append_columns, find_words, free_name, mix, raw_bytes
from tidepool.session import materialize
from tidepool.sources.tables import read_table

#: The classifier learns from at most about this many labelled documents, picked by a hash of their ids.
MAX_LABELLED = 200_000
FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-3
#: Documents scored below this are rejected.
CUTOFF = 0.3

_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~_=+\\", b"|", b"!?", b".,;:", b"\n", b"\"'()[]{}", b"/",
    bytes(range(128, 256)),
]
STATISTICS = len(_CLASSES) + 7


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers per text; an empty or null text has zeros."""
    data, at = raw_bytes(texts)
    words = find_words(texts)
    n = np.maximum(np.diff(at), 1)
    columns = []
    for members in _CLASSES:
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        total = np.concatenate(([0], np.cumsum(table[data])))
        columns.append((total[at[1:]] - total[at[:-1]]) / n)
    count = np.maximum(words.counts, 1)
    owner, length = words.owners(), words.ends - words.starts
    per_text = lambda x: np.bincount(owner, x, len(texts))
    mean = per_text(length) / count
    columns += [
        np.log1p(words.counts), np.minimum(mean, 50), np.sqrt(np.maximum(per_text(length ** 2) / count - mean ** 2, 0)).clip(0, 50),
        per_text(length > 20) / count,
    ]
    h = words.hashes
    third = mix(h[:-2] * np.uint64(3) + h[1:-1] * np.uint64(5) + h[2:]) if len(h) > 2 else h[:0]
    inside = owner[:-2] == owner[2:] if len(h) > 2 else np.zeros(0, bool)
    for keys, whose in ((h, owner), (third[inside], owner[:-2][inside] if len(h) > 2 else owner[:0])):
        distinct = np.unique(mix(keys + whose.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        columns.append(1 - np.bincount(whose[distinct], minlength=len(texts)) / np.maximum(np.bincount(whose, minlength=len(texts)), 1))
    columns.append((words.counts < 20).astype(float))
    return np.stack(columns, axis=1)


class Model(NamedTuple):
    """A fitted classifier: scaling, Fourier directions, weights and calibration points."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    at: np.ndarray
    probability: np.ndarray

    def expand(self, statistics: np.ndarray) -> np.ndarray:
        x = ((statistics - self.centre) / self.scale).clip(-5, 5)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.concatenate((np.ones((len(x), 1)), x, waves), axis=1)

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.expand(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.at, self.probability).clip(0, 1)


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns in ``keep`` and ``statistics``, an array of numbers per document."""

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        values = text_statistics(part.column(part.schema.get_field_index("text")))
        ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * STATISTICS)
        return [pa.ListArray.from_arrays(ends, pa.array(values.ravel()))]

    return append_columns(docs, "statistics array<double>", compute, keep)


def _sums(rows: DataFrame, expand) -> tuple[np.ndarray, np.ndarray]:
    """``Z'Z`` and ``Z'y`` of the labelled rows: one pair of small matrices per partition, added up."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, target = 0.0, 0.0
        for batch in batches:
            if len(batch):
                z = expand(np.stack(batch["statistics"].to_numpy()))
                gram, target = gram + z.T @ z, target + z.T @ batch["label"].to_numpy(float)
        if np.ndim(gram):
            yield pd.DataFrame({"gram": [gram.tobytes()], "target": [target.tobytes()]})

    parts = rows.select("statistics", "label").coalesce(16).mapInPandas(add_up, "gram binary, target binary").collect()
    if not parts:
        return np.zeros((0, 0)), np.zeros(0)
    target = sum(np.frombuffer(p["target"]) for p in parts)
    return sum(np.frombuffer(p["gram"]) for p in parts).reshape(len(target), -1), target


def sample_labels(labels: DataFrame, seed: int = 7) -> DataFrame:
    """``(doc_id, label)`` of about ``MAX_LABELLED`` documents at most, whatever the size of ``labels``."""
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.avg("label").alias("label"))
    share = min(1.0, MAX_LABELLED / max(known.count(), 1))
    return known.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))


def fit(measured: DataFrame, labels: DataFrame, seed: int = 7) -> Model:
    """Fit the classifier on ``measured`` documents that ``labels`` (``doc_id``, ``label`` of 0 or 1) covers.

    Contradicting labels of one document count by their mean, null labels not at
    all. A quarter of the labelled documents calibrates the scores. Without any
    labels every score is 0.5."""
    rows = materialize(
        measured.join(sample_labels(labels, seed), "doc_id").select(
            "statistics", "label", (F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(4)) == 0).alias("calibrates")
        ), "labelled",
    )
    ones = lambda s: np.concatenate((np.ones((len(s), 1)), s), axis=1)
    moments, _ = _sums(rows, ones)
    draw = np.random.default_rng(seed)
    directions = draw.normal(size=(STATISTICS, FEATURES)) / WIDTH
    phases = draw.uniform(0, 2 * np.pi, FEATURES)
    flat = np.array([0.0, 1.0]), np.array([0.5, 0.5])
    n = moments[0, 0] if len(moments) else 0
    centre = moments[0, 1:] / n if n else np.zeros(STATISTICS)
    spread = np.sqrt(np.maximum(np.diag(moments)[1:] / n - centre ** 2, 0)) if n else np.ones(STATISTICS)
    model = Model(centre, np.where(spread > 1e-9, spread, 1.0), directions, phases, np.zeros(1 + STATISTICS + FEATURES), *flat)
    gram, target = _sums(rows.where("not calibrates"), model.expand)
    if not len(target):
        return model
    model = model._replace(weights=np.linalg.solve(gram + RIDGE * max(gram[0, 0], 1) * np.eye(len(gram)), target))

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"raw": model.raw(np.stack(batch["statistics"].to_numpy())), "label": batch["label"]})

    checked = rows.where("calibrates").select("statistics", "label").mapInPandas(raw, "raw double, label double")
    at, probability = fit_calibration(checked, "raw", "label", -0.5, 1.5)
    return model._replace(at=at, probability=probability)


def score(measured: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability of label 1, to rows with ``statistics`` (which are dropped)."""
    names = [c for c in measured.columns if c not in ("statistics", "score")]
    schema = measured.select(*names, F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(batch.schema.get_field_index("statistics")).flatten().to_numpy().reshape(-1, STATISTICS)
            old = [batch.column(batch.schema.get_field_index(c)) for c in names]
            yield pa.RecordBatch.from_arrays([*old, pa.array(model.score(values))], names=[*names, "score"])

    return measured.mapInArrow(run, schema)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the ids is never learnt from."""
    measured = materialize(measure(read_table(spark, root, "documents").select("doc_id", "text"), ["doc_id"]), "statistics")
    labels = read_table(spark, root, "labels").where(~holdout_fold(F.col("doc_id"), 5, 0))
    model = fit(measured, labels.select("doc_id", F.col("quality").alias("label")))
    return score(measured, model).select(
        "doc_id", holdout_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score",
        (F.col("score") >= CUTOFF).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a classifier fitted on ``labels`` (``doc_id``, ``label``) does not reject, with all their columns.

    Only the sampled documents are measured for the fit; all are then measured and judged in one pass."""
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels)), "doc_id", "left_semi")
    model = fit(materialize(measure(labelled, ["doc_id"]), "statistics"), labels)
    name = free_name("score", docs)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(model.score(text_statistics(part.column(part.schema.get_field_index("text")))))]

    return append_columns(docs, f"{name} double", compute).where(F.col(name) >= CUTOFF).drop(name)
