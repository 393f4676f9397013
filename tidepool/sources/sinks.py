"""Text sinks: tab-separated lines and headerless CSV.

Every sink fails when its target already exists (Spark's ``errorifexists``),
so a rerun never mixes old and new parts. Ordered single-file reports gather
their rows into one task only at the very end, after all aggregation;
row-level exports are written by every task in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import TAB_AND_BREAKS, blank_characters


def tsv_line(*cols: Column | str) -> Column:
    """Join values with tabs: NULL prints empty and tab, LF, CR inside a value become spaces."""
    parts = [
        F.coalesce(blank_characters(F.col(c) if isinstance(c, str) else c, TAB_AND_BREAKS).cast("string"), F.lit(""))
        for c in cols
    ]
    return F.concat_ws("\t", *parts)


def csv_field(c: Column | str) -> Column:
    """One CSV field: quoted (inner quotes doubled) when it holds a comma, quote or
    line break, ``""`` for the empty string, nothing at all for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(c.isNull(), F.lit(""))
        .when(c == F.lit(""), F.lit('""'))
        .when(c.rlike('[,"\r\n]'), quoted)
        .otherwise(c)
    )


def write_lines(df: DataFrame, line: Column, path: str, order: list[Column] | None = None, one_file: bool = False) -> None:
    """Write the text ``line`` of each row of ``df`` under ``path``.

    ``order`` may use any column of ``df``. With ``one_file`` the lines land in a
    single part in that order; otherwise each task writes its own part (in
    global order across parts when ``order`` is given)."""
    out = df.withColumn("_tp_line", line)
    if one_file:
        out = out.repartition(1)
        if order:
            out = out.sortWithinPartitions(*order)
    elif order:
        out = out.orderBy(*order)
    out.select("_tp_line").write.mode("errorifexists").text(path)


def write_tsv(df: DataFrame, path: str, columns: list[str], order: list[Column] | None = None, one_file: bool = False) -> None:
    """Unquoted, headerless tab-separated lines of ``columns`` (NULL as empty)."""
    write_lines(df, tsv_line(*columns), path, order=order, one_file=one_file)


def write_csv(df: DataFrame, path: str, order: list[Column] | None = None, one_file: bool = False) -> None:
    """Headerless CSV text of all columns, quoting only where needed."""
    fields = [csv_field(F.col(c).cast("string")) for c in df.columns]
    line = F.concat_ws(",", *fields) if len(fields) > 1 else fields[0]
    write_lines(df, line, path, order=order, one_file=one_file)
