"""News-feed items: daily files of one XML item per line.

Lines are de-duplicated per file day before parsing, so repeats cost one
shuffle of raw lines and are parsed once. Parsing yields seven plain strings
per line; malformed lines go to a rejects table. Cleaning (tag stripping,
character blanking) and publication dates are native expressions. Reports are
partial-then-final aggregations over the parsed items.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import blank_characters, strip_tags
from tidepool.functions.xml import parse_xml_item
from tidepool.operators.counting import value_counts
from tidepool.session import materialize, scratch_path
from tidepool.sources.files import read_daily_text
from tidepool.sources.sinks import tsv_line, write_lines
from tidepool.sources.tables import read_table

NEWS_COLUMNS = ["language", "source", "category", "pub_date", "title", "link", "description"]
ITEM_COLUMNS = ["file_date"] + NEWS_COLUMNS
# Report folder -> item column.
REPORTS = {"language": "language", "source": "source", "category": "category", "pubDate": "pub_date"}
TITLE_BLANKED = "\t\n'\""
PUB_DATE_FORMAT = "d MMM yyyy"


def load_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def yesterday_utc() -> dt.date:
    return (dt.datetime.now(dt.timezone.utc) - dt.timedelta(days=1)).date()


def run_day(day: dt.date | str | None) -> dt.date:
    """The day to process: a date, an ISO ``yyyy-MM-dd`` text, or yesterday (UTC) when absent."""
    if day is None:
        return yesterday_utc()
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def pub_date(raw: Column, file_date: Column) -> Column:
    """Characters 6-16 of an RSS date, trimmed, read as ``d MMM yyyy``; the file's
    day when empty; NULL when unreadable (the weekday, time and zone are ignored)."""
    text = F.trim(F.substring(raw, 6, 11))
    return F.when(text == F.lit(""), file_date).otherwise(F.try_to_date(text, PUB_DATE_FORMAT))


def day_lines_of(feed_lines: DataFrame) -> DataFrame:
    """Distinct (file_date, line): a line repeated within its day counts once."""
    return feed_lines.select("file_date", "line").distinct()


def parse_feed_lines_of(day_lines: DataFrame) -> DataFrame:
    """``file_date``, ``line``, ``ok`` and the seven clean item columns."""
    parsed = day_lines.select("file_date", "line", parse_xml_item("line").alias("x"))
    return parsed.select(
        "file_date",
        "line",
        F.col("x.ok").alias("ok"),
        F.col("x.rss_language").alias("language"),
        F.col("x.rss_source").alias("source"),
        F.col("x.rss_category").alias("category"),
        pub_date(F.col("x.pubDate"), F.col("file_date")).alias("pub_date"),
        blank_characters(F.col("x.title"), TITLE_BLANKED).alias("title"),
        F.col("x.link").alias("link"),
        blank_characters(strip_tags(F.col("x.description")), TITLE_BLANKED).alias("description"),
    )


def feed_items_of(feed_lines: DataFrame) -> DataFrame:
    return parse_feed_lines_of(day_lines_of(feed_lines)).where("ok").select(*ITEM_COLUMNS)


def feed_rejects_of(feed_lines: DataFrame) -> DataFrame:
    return parse_feed_lines_of(day_lines_of(feed_lines)).where(~F.col("ok")).select("file_date", "line")


def feed_report_of(items: DataFrame, report: str) -> DataFrame:
    """``(item, n)`` for one report; every value counts, '' and NULL included."""
    column = REPORTS[report]
    item = F.col(column).cast("string") if column == "pub_date" else F.col(column)
    return value_counts(items, item, min_occurs=1)


def news_line(items: DataFrame) -> Column:
    """The seven news columns joined by tabs: NULL empty, tabs and line breaks blanked."""
    return tsv_line(*[F.col(c).cast("string") for c in NEWS_COLUMNS])


def feed_items(spark: SparkSession, root: str) -> DataFrame:
    """Clean items of every well-formed distinct line per file day."""
    return feed_items_of(load_feed_lines(spark, root))


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines per day that are not one well-formed XML element."""
    return feed_rejects_of(load_feed_lines(spark, root))


def feed_day_lines(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Distinct raw lines of one day's file (default: yesterday, UTC)."""
    day = run_day(day)
    lines = load_feed_lines(spark, root).where(F.col("file_date") == F.lit(day))
    return day_lines_of(lines).select(F.lit(day).alias("run_date"), "line")


def _report_query(report: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return feed_report_of(feed_items(spark, root), report)

    return query


feed_language_counts = _report_query("language")
feed_language_counts.__doc__ = "Feed items per language code."
feed_source_counts = _report_query("source")
feed_source_counts.__doc__ = "Feed items per source."
feed_category_counts = _report_query("category")
feed_category_counts.__doc__ = "Feed items per category."
feed_date_counts = _report_query("pubDate")
feed_date_counts.__doc__ = "Feed items per publication day."


def source_daily_trend_of(items: DataFrame) -> DataFrame:
    """Items per source and publication day, with the source's previous day that
    had items and its count. Items are counted per (source, day) first, so the
    per-source ordering runs over at most one row per day, however many items a
    source publishes."""
    per_day = items.where(F.col("pub_date").isNotNull()).groupBy("source", "pub_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("source").orderBy("pub_date")
    return per_day.select(
        "source", "pub_date", "n",
        F.lag("pub_date").over(w).alias("prev_date"),
        F.lag("n").over(w).alias("prev_n"),
    )


def feed_source_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Items per source and publication day beside the source's previous active day,
    to see which sources slowed down or went quiet."""
    return source_daily_trend_of(feed_items(spark, root))


def duplicate_titles_of(items: DataFrame) -> DataFrame:
    """Titles that at least two sources publish on one day, with these sources and all links."""
    titled = items.where(F.col("pub_date").isNotNull() & (F.col("source") != F.lit("")) & (F.trim("title") != F.lit("")))
    shared = titled.groupBy("pub_date", "title").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_set(F.when(F.col("link") != F.lit(""), F.col("link")))).alias("links"),
    ).where(F.size("sources") >= 2)
    return shared.select("pub_date", "title", F.size("sources").cast("bigint").alias("n_sources"), "sources", "links")


def feed_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """News that several sources, agencies' outlets included, publish under one title on the same day."""
    lines = load_feed_lines(spark, root).unionByName(read_table(spark, root, "agency_lines"))
    return duplicate_titles_of(feed_items_of(lines))


def export_news(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The cleaned news items as tab-separated lines; with ``target``, also
    written to ``target/news``, one item per line."""
    items = feed_items(spark, root)
    lines = items.select(news_line(items).alias("line"))
    if target is None:
        return lines
    lines = materialize(lines)
    write_lines(lines, F.col("line"), f"{target}/news")
    return lines


def report_order() -> list[Column]:
    return [F.col("n").desc(), F.col("item").asc_nulls_first()]


def daily_feed_job_of(feed_lines: DataFrame, day: dt.date, target: str) -> DataFrame:
    """One day's run: parse the day's distinct lines once, quarantine malformed
    ones to ``target/rejects``, write the four reports and the news lines.
    Each output folder must not exist yet. Returns the day's news rows."""
    lines = feed_lines.where(F.col("file_date") == F.lit(day))
    parsed = materialize(parse_feed_lines_of(day_lines_of(lines)))
    items = parsed.where("ok")
    rejects = parsed.where(~F.col("ok"))
    rejects.select("file_date", "line").write.parquet(f"{target}/rejects")
    for folder in REPORTS:
        report = feed_report_of(items, folder)
        write_lines(report, tsv_line(F.col("n").cast("string"), "item"), f"{target}/{folder}", order=report_order())
    write_lines(items, news_line(items), f"{target}/news")
    return items.select(*NEWS_COLUMNS)


def daily_feed_job(spark: SparkSession, root: str, day: dt.date | str | None = None, target: str | None = None) -> DataFrame:
    """Process one day's news-feed file (default: yesterday, UTC)."""
    day = run_day(day)
    target = target or scratch_path(spark, f"daily_feed_job-{day.isoformat()}")
    return daily_feed_job_of(load_feed_lines(spark, root), day, target)


def daily_feed_files_job(spark: SparkSession, source_root: str, target: str, day: dt.date | str | None = None) -> DataFrame:
    """The daily job over the raw layout ``source_root/yyyy/mm/dd.gz`` (one gzip
    text file per day, one item per line; default day: yesterday, UTC)."""
    day = run_day(day)
    return daily_feed_job_of(read_daily_text(spark, source_root, day), day, target)


def output_files(spark: SparkSession, target: str, days: list[str]) -> set[str]:
    """Paths of the files written so far under ``target`` for these run days (only listed, not read)."""
    try:
        folders = f"{target}/run_date={{{','.join(days)}}}"
        return set(spark.read.option("recursiveFileLookup", "true").text(folders).inputFiles())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def feed_backfill_job_of(feed_lines: DataFrame, target: str) -> DataFrame:
    """The daily job for every day present, each day on its own.

    De-duplication and the publication-date fallback are keyed by the file
    day, so one pass over all days gives each day's own results: the four
    reports of every day come from one aggregation. Outputs land in
    ``target/run_date=<day>/output=<name>/`` (report lines count descending
    across the part files; rejects are Parquet, which keeps their exact text).
    The write replaces only the days it contains (dynamic partition overwrite),
    so rerunning one day leaves the others untouched; an output that a day no
    longer has is emptied."""
    spark = feed_lines.sparkSession
    parsed = materialize(parse_feed_lines_of(day_lines_of(feed_lines)).withColumn("run_date", F.col("file_date")))
    days = [str(row.run_date) for row in parsed.select("run_date").distinct().collect()]
    earlier = output_files(spark, target, days)
    items = parsed.where("ok")
    entries = F.array(*[
        F.struct(F.lit(folder).alias("output"), F.col(column).cast("string").alias("item"))
        for folder, column in REPORTS.items()
    ])
    counts = items.select("run_date", F.inline(entries)).groupBy("run_date", "output", "item").agg(
        F.count(F.lit(1)).alias("n")
    )
    order = [F.col("run_date"), F.col("output"), F.col("n").desc(), F.col("item").asc_nulls_first()]
    line = tsv_line(F.col("n").cast("string"), "item")
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    (
        counts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("run_date", "output", line.alias("value"))
        .write.options(**writer_opts).mode("overwrite").partitionBy("run_date", "output").text(target)
    )
    news = items.select("run_date", F.lit("news").alias("output"), news_line(items).alias("value"))
    news.write.options(**writer_opts).mode("overwrite").partitionBy("run_date", "output").text(target)
    rejects = parsed.where(~F.col("ok")).select("run_date", F.lit("rejects").alias("output"), "file_date", "line")
    rejects.write.options(**writer_opts).mode("overwrite").partitionBy("run_date", "output").parquet(target)

    stale = earlier & output_files(spark, target, days) if earlier else set()
    for day, output in {tuple(path.split("/")[-3:-1]) for path in stale}:
        rows, kind = (rejects.select("file_date", "line"), "parquet") if output == "output=rejects" else (news.select("value"), "text")
        rows.limit(0).write.mode("overwrite").format(kind).save(f"{target}/{day}/{output}")
    return items.select("run_date", *NEWS_COLUMNS)


def feed_backfill_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the daily job for every day present in the feed files."""
    target = target or scratch_path(spark, "feed_backfill_job")
    return feed_backfill_job_of(load_feed_lines(spark, root), target)
