"""Scores turned into probabilities by isotonic regression on counted cells."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 400


def holdout_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from (by its id's checksum)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def isotonic(hits: np.ndarray, counts: np.ndarray, rate: float) -> np.ndarray:
    """Rates that never fall from cell to cell, by pooling neighbours that would fall.

    Each pool's rate is smoothed by one more example with the overall ``rate``."""
    pools: list[list[float]] = []
    for h, n in zip(hits.tolist(), counts.tolist(), strict=True):
        pools.append([h, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    values = [(h + rate) / (n + 1) for h, n, _ in pools]
    return np.maximum.accumulate(np.repeat(values, [int(p[2]) for p in pools]))


def fit_calibration(scored: DataFrame, score: str, label: str, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Points ``(score, probability of label 1)`` to interpolate between, from labelled scores.

    Scores from ``low`` to ``high`` are counted in ``CELLS`` cells, so the
    result of the distributed count is small whatever the number of rows."""
    cell = F.least(F.greatest(F.floor((F.col(score) - low) / (high - low) * CELLS), F.lit(0)), F.lit(CELLS - 1))
    rows = (
        scored.groupBy(cell.alias("cell"))
        .agg(F.avg(score).alias("at"), F.sum(F.col(label).cast("double")).alias("hits"), F.count(F.lit(1)).alias("n"))
        .orderBy("cell").collect()
    )
    if not rows:
        return np.array([low, high]), np.array([0.5, 0.5])
    at, hits, n = (np.array([r[k] for r in rows], float) for k in ("at", "hits", "n"))
    return at, isotonic(hits, n, hits.sum() / n.sum())
