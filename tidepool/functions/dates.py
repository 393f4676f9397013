"""Date conversions that never depend on a machine's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def epoch_ms_to_day(c: Column | str) -> Column:
    """Calendar day (UTC) of an epoch-milliseconds value, by integer arithmetic."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).try_cast("int"))


def day_text(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("date").cast("string")
