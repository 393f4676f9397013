"""Long quoted fields, near-JSON lines, stray markup, folder tables, long paths and tied profiles."""

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidepool.functions.catalog import csv_values
from tidepool.functions.xml import parse_item
from tidepool.operators.components import connected_components
from tidepool.plans import catalog, feeds, posts, profiles
from tidepool.sources.tables import read_if_there, read_table
from tidepool.streaming import feeds as feed_stream
from tidepool.streaming import posts as post_stream


def test_long_quoted_field(spark):
    value = 'a;""b' * 10_000
    row = spark.createDataFrame([(f'x;"{value}";y',)], "line string").select(csv_values("line", F.lit(";")).alias("v")).first()
    assert row.v == ["x", value.replace('""', '"'), "y"]


@pytest.mark.parametrize("line, ok", [
    ('{"id":"1"}', True), (' {"id":null} ', True), ('{"id":"1"} trailing', False), ('{"id":"1"}{"id":"2"}', False),
    ('{"id":"1"},{"id":"2"}', False), ("{'id':'1'}", False), ('{"id":NaN}', False), ("NaN", False), ("[]", False), ("", False), ('{"id":"1"', False),
])
def test_only_one_json_object_is_an_offer(spark, line, ok):
    assert catalog.parse_offers_of(spark.createDataFrame([("s", line)], "shop string, line string")).first().ok is ok


@pytest.mark.parametrize("line, ok", [
    ("<item/>", True), (" <item><title>a</title></item>\n", True), ("<!-- c --><item/>", False), ("<item/><!-- c -->", False),
    ('<?xml version="1.0"?><item/>', False), ("<!DOCTYPE a><item/>", False), ("<item/><?a b?>", False), ("<item/>text", False),
])
def test_only_one_xml_element_is_an_item(line, ok):
    assert parse_item(line)[0] is ok


def test_streams_read_folder_tables(spark, data_dir, tmp_out):
    source = os.path.join(data_dir, "sf0.01")
    for name in ("posts", "feed_lines"):
        read_table(spark, source, name).repartition(3).write.parquet(f"{tmp_out}/{name}.parquet")
    tags = post_stream.hashtag_counts_stream(spark, tmp_out)
    assert {tuple(r) for r in tags.collect()} == {tuple(r) for r in posts.hashtag_counts(spark, source).collect()} != set()
    assert feed_stream.feed_items_stream(spark, tmp_out).count() == feeds.feed_items(spark, source).count() > 0


def test_only_a_missing_table_reads_as_none(spark, tmp_out):
    assert read_if_there(spark, f"{tmp_out}/nothing") is None
    os.makedirs(f"{tmp_out}/empty")
    with pytest.raises(AnalysisException):
        read_if_there(spark, f"{tmp_out}/empty")


def test_long_path_settles_in_few_rounds(spark, monkeypatch):
    import tidepool.operators.components as components

    rounds = []
    monkeypatch.setattr(components, "settle", lambda df, real=components.settle: (rounds.append(1), real(df))[1])
    path = [0, *range(399, 0, -1)]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
    found = connected_components(edges).collect()
    assert len(found) == 400 and {(r.component, r.size) for r in found} == {(0, 400)}
    assert len(rounds) < 20


def test_tied_profiles_compare_captured_text(spark, data_dir, tmp_out):
    base = read_table(spark, os.path.join(data_dir, "sf0.01"), "posts").where("user is not null and createdAt is not null").limit(1)
    named = lambda name: base.withColumn("user", F.col("user").withField("name", F.lit(name)))
    table = f"{tmp_out}/profiles"
    for name in ("a b", "a\nz"):
        merged = profiles.upsert_profiles(spark, table, named(name))
    whole = posts.user_profiles_of(named("a b").unionByName(named("a\nz")))
    assert [r.name for r in merged.collect()] == [r.name for r in whole.collect()]


def test_daily_report_lines_and_exact_rejects(spark, tmp_out):
    day = dt.date(2024, 3, 4)
    rows = [(day, "<item><rss_category>a&#10;b</rss_category></item>"), (day, "not\txml")]
    feeds.daily_feed_job_of(spark.createDataFrame(rows, "file_date date, line string"), day, tmp_out + "/run")
    assert [r.line for r in spark.read.parquet(tmp_out + "/run/rejects").collect()] == ["not\txml"]
    folder = next(k for k, v in feeds.REPORTS.items() if "category" in v)
    assert [r.value for r in spark.read.text(f"{tmp_out}/run/{folder}").collect()] == ["1\ta b"]
