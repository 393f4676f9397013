"""News stories across outlets, and brands in posts and news.

Outlets rewrite titles and openings but keep most of an agency's text, so items
belong to one story when they share a run of words. Runs are compared by their
hashes, grouped before anything is joined: each item is linked to one other
holder of a run only, never to all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.components import connected_components
from tidepool.operators.lookup import small_side
from tidepool.plans.catalog import brand_dictionary
from tidepool.plans.feeds import day_lines_of, feed_items_of, load_feed_lines, parse_feed_lines_of
from tidepool.plans.posts import load_posts
from tidepool.session import materialize, scratch_path
from tidepool.sources.tables import read_table

#: Words in a row that two items must share to tell the same story.
RUN = 12


def load_all_news_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the outlets' own feeds and of the agency feeds."""
    return load_feed_lines(spark, root).unionByName(read_table(spark, root, "agency_lines"))


def word_runs_of(items: DataFrame, run: int = RUN) -> DataFrame:
    """``(link, h0, h1)``: 128-bit digests of all runs of ``run`` space-separated words of each description, in lower case."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words")
            owner = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy(zero_copy_only=False))
            if len(owner) < run:
                continue
            whole = owner[:len(owner) - run + 1] == owner[run - 1:]
            coded = words.flatten().dictionary_encode()
            known, at = coded.dictionary.to_numpy(zero_copy_only=False), coded.indices.to_numpy()
            found = []
            for key in ("first half of it", "other half of it"):  # any two keys of 16 bytes
                hashes = pd.util.hash_array(known, hash_key=key, categorize=False)[at]
                sums = np.zeros(len(whole), np.uint64)
                for j in range(run):
                    sums = sums * np.uint64(0x9E3779B97F4A7C15) + hashes[j:j + len(whole)]
                found.append(pa.array(sums[whole].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("link").take(pa.array(owner[:len(whole)][whole])), *found], ["link", "h0", "h1"])

    words = F.filter(F.split(F.lower(F.coalesce("description", F.lit(""))), " "), lambda w: w != "")
    return items.select("link", words.alias("words")).mapInArrow(digests, f"link {items.schema['link'].dataType.simpleString()}, h0 bigint, h1 bigint")


def story_links_of(items: DataFrame, run: int = RUN) -> DataFrame:
    """``(src, dst)``: links of items whose descriptions share a run of words, each with the smallest link that has it."""
    runs = materialize(word_runs_of(items, run), "word-runs")
    shared = runs.groupBy("h0", "h1").agg(F.min("link").alias("dst"), F.max("link").alias("last")).where("dst <> last")
    return runs.join(shared.drop("last"), ["h0", "h1"]).select(F.col("link").alias("src"), "dst").where("src <> dst").distinct()


def stories_of(items: DataFrame) -> DataFrame:
    """One row per story that at least two sources carry; ``items`` need a day, a source and a link.

    ``story`` is the smallest link, ``title`` the smallest one of the first day, and
    ``first_sources`` are those that published on that day."""
    usable = items.where("pub_date is not null and source <> '' and link <> ''")
    usable = materialize(usable.select("link", "source", "pub_date", "title", "description").distinct(), "news-items")
    # links are numbered, as runs and their joins would otherwise repeat each link for every word
    names = materialize(usable.select("link").distinct().withColumn("node", F.monotonically_increasing_id()), "news-links")
    texts = usable.select("link", "description").distinct().join(names, "link").select(F.col("node").alias("link"), "description")
    groups = names.join(connected_components(story_links_of(texts)), "node")
    first = groups.groupBy("component").agg(F.min("link").alias("first_link"))
    told = usable.join(groups.join(first, "component").select("link", "first_link"), "link", "left").withColumn("story", F.coalesce("first_link", "link"))
    days = told.groupBy("story", "pub_date").agg(
        F.array_sort(F.collect_set("source")).alias("day_sources"), F.min(F.when(F.col("title") != "", F.col("title"))).alias("title")
    )
    links = told.select("story", "link").distinct().groupBy("story").agg(F.count(F.lit(1)).alias("n_links"))
    stories = days.groupBy("story").agg(
        F.min(F.struct("pub_date", "title", "day_sources")).alias("first"), F.max("pub_date").alias("last_date"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("day_sources")))).alias("sources"),
    ).where(F.size("sources") >= 2)
    return stories.join(links, "story").select(
        "story", "first.title", F.col("first.pub_date").alias("first_date"), "last_date",
        F.col("first.day_sources").alias("first_sources"), "sources", "n_links",
    )


def news_story_job_of(lines: DataFrame, target: str) -> DataFrame:
    """Parse news lines, write malformed ones with their day to ``target/rejects`` and the stories to ``target/stories``."""
    parsed = materialize(parse_feed_lines_of(day_lines_of(lines)), "parsed-news")
    parsed.where(~F.col("ok")).select("file_date", "line").write.mode("errorifexists").parquet(f"{target}/rejects")
    stories_of(parsed.where("ok")).write.mode("errorifexists").parquet(f"{target}/stories")
    return lines.sparkSession.read.parquet(f"{target}/stories")


def news_story_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Who published each story first, who followed, and for how long."""
    return news_story_job_of(load_all_news_lines(spark, root), target or scratch_path(spark, "news_story_job"))


def name_words(text: Column) -> Column:
    """The runs of letters and decimal digits of a text in upper case."""
    return F.regexp_extract_all(F.upper(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1)


def phrases(text: Column, lengths: list[int]) -> Column:
    """All different runs of so many words of a text, joined by spaces; none for a NULL text."""

    def runs(words: Column, n: int) -> Column:
        at = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.array_join(F.slice(words, i, n), " "))

    found = F.transform(F.array(name_words(F.coalesce(text, F.lit("")))), lambda words: F.concat(*(runs(words, n) for n in lengths)))
    return F.array_distinct(F.flatten(found))


def brand_mentions_of(posts: DataFrame, items: DataFrame, brands: DataFrame) -> DataFrame:
    """For each day and ``brand`` the different posts and the news items that name it."""
    names = materialize(brands.select(name_words(F.col("brand")).alias("words")).where(F.size("words") > 0).distinct(), "brand-names")
    lengths = [r["n"] for r in names.select(F.size("words").alias("n")).distinct().orderBy("n").collect()]  # a few word counts
    if not lengths:
        return names.select(F.lit(None).cast("date").alias("day"), F.lit("").alias("brand"), F.lit(0).cast("bigint").alias("posts"), F.lit(0).cast("bigint").alias("news")).limit(0)
    names = small_side(names.select(F.array_join("words", " ").alias("brand")))
    day = F.to_date(F.timestamp_millis("createdAt"))
    texts = posts.where("createdAt is not null").select("id", day.alias("day"), "text").distinct()
    in_posts = texts.select("day", "id", F.explode(phrases(F.col("text"), lengths)).alias("brand")).join(names, "brand")
    in_news = items.where("pub_date is not null").select(
        F.col("pub_date").alias("day"), F.explode(F.array_union(phrases(F.col("title"), lengths), phrases(F.col("description"), lengths))).alias("brand")
    ).join(names, "brand")
    zero = F.lit(0).cast("bigint")
    counted = in_posts.distinct().groupBy("day", "brand").agg(F.count(F.lit(1)).alias("posts")).withColumn("news", zero).unionByName(
        in_news.groupBy("day", "brand").agg(F.count(F.lit(1)).alias("news")).withColumn("posts", zero)
    )
    return counted.groupBy("day", "brand").agg(F.sum("posts").alias("posts"), F.sum("news").alias("news"))


def brand_monitor_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """How often the brands of the catalogue feeds are named each day, written as a table to ``target/mentions``."""
    target = target or scratch_path(spark, "brand_monitor_job")
    items = feed_items_of(load_all_news_lines(spark, root))
    report = brand_mentions_of(load_posts(spark, root), items, brand_dictionary(spark, root))
    report.write.mode("errorifexists").parquet(f"{target}/mentions")
    return spark.read.parquet(f"{target}/mentions")
