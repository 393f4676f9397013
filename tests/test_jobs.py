import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tidepool.plans import catalog, feeds, posts, profiles
from tests.compare import spark_rows


def _lines(path):
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    out = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_post_statistics_job_writes_every_report(spark, tmp_out):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    target = os.path.join(tmp_out, "stats")
    result = posts.post_statistics_job(spark, root, target=target, export=True)
    dp = posts.distinct_posts(spark, root)
    for name in posts.REPORTS:
        want = spark_rows(posts.report_of(dp, name).select("item", "n"))
        got = spark_rows(result.where(F.col("report") == name).select("item", "n"))
        assert got == want, name
        lines = _lines(os.path.join(target, "reports", f"report={name}"))
        assert len(lines) == sum(want.values())
        counts = [int(line.split("\t")[0]) for line in lines]
        assert counts == sorted(counts, reverse=True)
    assert len(_lines(os.path.join(target, "users_details"))) == posts.user_profiles(spark, root).count()
    assert len(_lines(os.path.join(target, "posts"))) == posts.export_posts(spark, root).count()
    with pytest.raises(Exception):
        posts.post_statistics_job(spark, root, target=target)


def test_related_hashtags_job_orders_keys_descending(spark, tmp_out):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    posts.related_hashtags_job(spark, root, target=tmp_out, min_occurs=0)
    lines = _lines(os.path.join(tmp_out, "related_hashtags"))
    keys = [tuple(line.split("\t")[:2]) for line in lines]
    assert keys == sorted(keys, reverse=True)
    assert len(lines) == posts.related_hashtags(spark, root, 3).count()


def test_user_hashtags_job(spark, tmp_out):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    posts.user_hashtags_job(spark, root, target=tmp_out)
    lines = _lines(os.path.join(tmp_out, "users_hashtags"))
    keys = [tuple(line.split("\t")[:2]) for line in lines]
    assert keys == sorted(keys, reverse=True)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_profile_upsert_equals_full_recompute(spark, tmp_out, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    all_posts = posts.load_posts(spark, root).where(F.col("createdAt").isNotNull())
    day = dt.date(2024, 3, 20)
    table = os.path.join(tmp_out, "profiles")
    profiles.upsert_profiles(spark, table, profiles.posts_before(all_posts, day))
    merged = profiles.upsert_profiles(spark, table, profiles.posts_of_day(all_posts, day))
    want = posts.user_profiles_of(profiles.posts_before(all_posts, day + dt.timedelta(days=1)))
    assert spark_rows(merged) == spark_rows(want)
    again = profiles.upsert_profiles(spark, table, profiles.posts_of_day(all_posts, day))
    assert spark_rows(again) == spark_rows(want)


def test_daily_feed_job_writes_reports_and_news(spark, tmp_out):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    day = dt.date(2024, 3, 5)
    news = feeds.daily_feed_job(spark, root, day=day, target=tmp_out)
    items = feeds.feed_items(spark, root).where(F.col("file_date") == F.lit(day))
    assert spark_rows(news) == spark_rows(items.select(*feeds.NEWS_COLUMNS))
    assert len(_lines(os.path.join(tmp_out, "news"))) == items.count()
    for folder in feeds.REPORTS:
        counts = [int(x.split("\t")[0]) for x in _lines(os.path.join(tmp_out, folder))]
        assert counts == sorted(counts, reverse=True) and sum(counts) == items.count()
    with pytest.raises(Exception):
        feeds.daily_feed_job(spark, root, day=day, target=tmp_out)


def test_feed_backfill_job_reruns_one_day(spark, tmp_out):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = feeds.load_feed_lines(spark, root)
    rows = feeds.feed_backfill_job_of(lines, tmp_out)
    items = feeds.feed_items(spark, root)
    assert spark_rows(rows.drop("run_date")) == spark_rows(items.select(*feeds.NEWS_COLUMNS))
    days = sorted(os.listdir(tmp_out))
    one = [d for d in days if d.startswith("run_date=")][0]
    other = [d for d in days if d.startswith("run_date=")][1]
    before = os.path.getmtime(os.path.join(tmp_out, other))
    day = dt.date.fromisoformat(one.split("=")[1])
    feeds.feed_backfill_job_of(lines.where(F.col("file_date") == F.lit(day)), tmp_out)
    assert os.path.getmtime(os.path.join(tmp_out, other)) == before
    written = set(os.listdir(os.path.join(tmp_out, one)))
    assert {"output=language", "output=source", "output=category", "output=pubDate", "output=news"} <= written
    day_items = items.where(F.col("file_date") == F.lit(day))
    for folder, column in feeds.REPORTS.items():
        lines = _lines(os.path.join(tmp_out, one, f"output={folder}"))
        counts = [int(x.split("\t")[0]) for x in lines]
        assert counts == sorted(counts, reverse=True)
        want = {(r[0] or "", r[1]) for r in day_items.groupBy(F.col(column).cast("string")).count().collect()}
        assert {(x.split("\t")[1], int(x.split("\t")[0])) for x in lines} == want


def test_feed_backfill_rerun_leaves_no_stale_output(spark, tmp_out):
    day, other = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    bad = "no\txml <"  # made up: a line that is rejected
    item = "<item><title>t</title></item>"
    schema = "file_date date, line string"
    feeds.feed_backfill_job_of(spark.createDataFrame([(day, bad), (day, item), (other, bad)], schema), tmp_out)

    def rejects(d):
        return [r.line for r in spark.read.parquet(os.path.join(tmp_out, f"run_date={d}", "output=rejects")).collect()]

    assert rejects(day) == rejects(other) == [bad]
    feeds.feed_backfill_job_of(spark.createDataFrame([(day, item)], schema), tmp_out)
    assert rejects(day) == [] and rejects(other) == [bad]
    feeds.feed_backfill_job_of(spark.createDataFrame([(day, bad)], schema), tmp_out)
    assert rejects(day) == [bad]
    for output in [*feeds.REPORTS, "news"]:
        assert _lines(os.path.join(tmp_out, f"run_date={day}", f"output={output}")) == []


def test_brand_feed_job_writes_sorted_dictionary(spark, tmp_out):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    result = catalog.brand_feed_job(spark, root, target=tmp_out)
    lines = _lines(os.path.join(tmp_out, "brand"))
    assert len(lines) == result.count()
    assert lines == sorted(lines)
    with pytest.raises(Exception):
        catalog.brand_feed_job(spark, root, target=tmp_out)


def test_offer_cleaning_job(spark, tmp_out):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = catalog.offer_cleaning_job(spark, root, target=tmp_out)
    assert out.columns == catalog.CLEAN_OFFER_COLUMNS
    rejects = spark.read.parquet(os.path.join(tmp_out, "rejects"))
    assert rejects.count() == catalog.offer_rejects(spark, root).count()
    assert out.where(F.col("country") != "IT").count() == 0


def test_query_writers(spark, tmp_out):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lines = posts.hashtag_report_lines(spark, root, target=tmp_out)
    written = _lines(os.path.join(tmp_out, "hashtags"))
    assert len(glob.glob(os.path.join(tmp_out, "hashtags", "part-*"))) == 1
    assert written == [r.line for r in lines.orderBy("position").collect()]
    pair_lines = posts.related_hashtags_lines(spark, root, target=tmp_out)
    assert _lines(os.path.join(tmp_out, "related_hashtags")) == [r.line for r in pair_lines.orderBy("position").collect()]
    dict_lines = catalog.brand_dictionary_lines(spark, root, target=tmp_out)
    assert _lines(os.path.join(tmp_out, "brand")) == [r.line for r in dict_lines.orderBy("position").collect()]
    news = feeds.export_news(spark, root, target=tmp_out)
    assert sorted(_lines(os.path.join(tmp_out, "news"))) == sorted(r.line for r in news.collect())
    profiles = posts.user_profiles(spark, root, target=tmp_out)
    assert len(_lines(os.path.join(tmp_out, "users_details"))) == profiles.count()
    exported = posts.export_posts(spark, root, target=tmp_out)
    assert len(_lines(os.path.join(tmp_out, "posts"))) == exported.count()
    with pytest.raises(Exception):
        posts.hashtag_report_lines(spark, root, target=tmp_out)


def test_command_line_runs_a_job(spark, tmp_out):
    from tidepool import cli
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cli.main(["user-hashtags", "--root", root, "--target", tmp_out])
    assert len(_lines(os.path.join(tmp_out, "users_hashtags"))) == posts.user_hashtags(spark, root).count()


def test_daily_feed_job_on_raw_gzip_files(spark, tmp_out):
    import gzip
    from tidepool.sources.files import daily_file_path
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    day = dt.date(2024, 3, 7)
    lines = [r.line for r in feeds.load_feed_lines(spark, root).where(F.col("file_date") == F.lit(day)).collect()]
    path = daily_file_path(os.path.join(tmp_out, "raw"), day)
    os.makedirs(os.path.dirname(path))
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    news = feeds.daily_feed_files_job(spark, os.path.join(tmp_out, "raw"), os.path.join(tmp_out, "out"), day)
    want = feeds.feed_items(spark, root).where(F.col("file_date") == F.lit(day)).select(*feeds.NEWS_COLUMNS)
    assert all("\n" not in line and "\r" not in line for line in lines)
    assert spark_rows(news) == spark_rows(want)
    assert news.count() > 0


def test_registered_upsert_matches_sql(spark):
    from tests.compare import assert_same, duck
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(profiles.user_profiles_upsert(spark, root), duck(root), profiles.USER_PROFILES_UPSERT_SQL)
