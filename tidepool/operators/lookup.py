"""Joins against small lookup tables.

A lookup is broadcast only after its row count is checked against a bound;
a larger table falls back to a regular shuffle join, which AQE may still
turn into a broadcast from runtime statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach(rows: DataFrame, lookup: DataFrame, keys: list[str], max_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join a lookup on ``keys``: no row is lost or repeated when keys are unique in it.
    ``max_rows=None`` joins the lookup as given (its size already checked by the caller)."""
    side = lookup if max_rows is None else small_side(lookup, max_rows)
    joined = rows.join(side, keys, "left")
    return joined.select(*rows.columns, *[c for c in lookup.columns if c not in keys])


def suppress(rows: DataFrame, muted: DataFrame, keys: list[str], max_rows: int | None = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows whose ``keys`` are not listed in ``muted``. An anti-join ignores how
    often a key is listed, so ``muted`` needs no de-duplication (and no shuffle).
    ``max_rows=None`` joins ``muted`` as given (its size already checked by the caller)."""
    pairs = muted.select(*keys)
    side = pairs if max_rows is None else small_side(pairs, max_rows)
    kept = rows.join(side, keys, "left_anti")
    return kept.select(*rows.columns)
