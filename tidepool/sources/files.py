"""File readers for the raw inputs: delimited feeds, JSON lines and daily text files.

All readers are plain Spark readers; none infers a schema when one is given,
and the delimited readers fail when files do not share one header line.
"""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.functions.catalog import csv_values
from tidepool.operators.lookup import small_side


def read_headed_lines(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """The header line that all files under ``path`` share, and every non-empty line after it as ``line``, unparsed.

    Each file's first line is its header. Headers are compared character by
    character; reading fails when two files differ in any. Files without a line
    are ignored, but there must be one with a header."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at")
    )
    # Splits are read in order, so a file's first line has the smallest number in the split that starts it.
    firsts = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min("at").alias("at"), F.min_by("line", "at").alias("header"))
    headers = [r["header"] for r in firsts.select("header").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError(f"files under {path} {'disagree on the header' if headers else 'have no header'}")
    return headers[0], lines.join(small_side(firsts.select("at")), "at", "left_anti").where("line <> ''").select("line")


def read_delimited(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Headered delimited files (a folder, file or glob) as string columns named by their common header.

    Every line is a record of its own. Quoted fields may hold the delimiter; an
    empty unquoted field is NULL, and so are fields that a short line lacks."""
    header, lines = read_headed_lines(spark, path)
    names = next(csv.reader([header], delimiter=sep))
    values = lines.select(csv_values("line", F.lit(sep)).alias("values"))
    return values.select(*[F.get("values", F.lit(k)).alias(name) for k, name in enumerate(names)])


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines, plain or gzip, by path or glob; the schema is inferred only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def daily_file_path(root: str, day: dt.date) -> str:
    """``root/yyyy/mm/dd.gz``: where one day's feed file lives."""
    return f"{root.rstrip('/')}/{day:%Y}/{day:%m}/{day:%d}.gz"


def read_daily_text(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The lines of one day's gzip text file as ``(file_date, line)``; the day
    defaults to yesterday (UTC). A gzip file is read by one task; the
    de-duplication shuffle that follows spreads the lines out again."""
    day = day or (dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=1)).date()
    lines = spark.read.text(daily_file_path(root, day))
    return lines.select(F.lit(day).alias("file_date"), F.col("value").alias("line"))
