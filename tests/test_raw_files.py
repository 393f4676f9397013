"""Jobs that start from raw files; all file contents are made up."""

import gzip
import json
import os

import pytest

from tidepool import cli
from tidepool.plans import catalog, posts


def write(path, lines, pack=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if pack else open)(path, "wt", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")


def test_posts_from_plain_and_gzip_files(spark, tmp_out):
    post = lambda i: json.dumps({"id": i, "createdAt": 1709500000000, "lang": "en", "user": {"id": 5, "screenName": "someone"}})
    write(f"{tmp_out}/in/a.json", [post(1), post(2), post(3) + " trailing"])
    write(f"{tmp_out}/in/b.json.gz", [post(2), post(4), "[]"], pack=True)
    got = posts.post_files_job(spark, f"{tmp_out}/in/*.json*", f"{tmp_out}/out").collect()
    assert {tuple(r) for r in got} == {("days", "2024-03-03", 3), ("langs", "en", 3), ("users", "someone", 3)}
    assert {r.line for r in spark.read.parquet(f"{tmp_out}/out/rejects").collect()} == {post(3) + " trailing", "[]"}


def test_brands_from_files_with_their_own_delimiters(spark, tmp_out):
    write(f"{tmp_out}/in/one/a.csv", ["Id;Hersteller", '1;"x; y"', "2; acme ", "3;"])
    write(f"{tmp_out}/in/two/b.csv", ["Hersteller|Id", "ACME|7", '"open|8'])
    formats = spark.createDataFrame([("one", ";"), ("two", "|")], "feed string, sep string")
    got = catalog.brand_files_job(spark, f"{tmp_out}/in", formats, f"{tmp_out}/out").collect()
    assert {r.brand for r in got} == {"X; Y", "ACME", None, '"OPEN'}


def test_brand_files_and_brand_lines_agree(spark, tmp_out):
    """A line of blanks is a record whose only field is blank, in files as in the table."""
    lines = ["Hersteller;Id", "   ", "", "ACME;7"]
    write(f"{tmp_out}/in/one/a.csv", lines)
    formats = spark.createDataFrame([("one", ";", "de")], "feed string, sep string, country string")
    table = spark.createDataFrame([("one", "a", k, x) for k, x in enumerate(lines, 1)], "feed string, file string, line_no long, line string")
    from_files = catalog.brand_files_job(spark, f"{tmp_out}/in", formats, f"{tmp_out}/out").collect()
    assert {r.brand for r in from_files} == {"", "ACME"}
    assert sorted(from_files) == sorted(catalog.brand_feed_job_of(table, formats, f"{tmp_out}/out2").collect())


def test_files_of_a_feed_must_share_their_header(spark, tmp_out):
    write(f"{tmp_out}/in/one/a.csv", ["Id;Hersteller", "1;x"])
    write(f"{tmp_out}/in/one/b.csv", ["ID;Hersteller", "1;x"])
    formats = spark.createDataFrame([("one", ";")], "feed string, sep string")
    with pytest.raises(Exception, match="(?i)header"):
        catalog.brand_files_job(spark, f"{tmp_out}/in", formats, f"{tmp_out}/out")


def test_offers_from_one_folder_per_shop(spark, tmp_out):
    offer = json.dumps({"id": "MPN: 1", "brand": "b", "size": "s", "price": "1,00 €", "product": "p", "description": "d"})
    write(f"{tmp_out}/in/{catalog.ATTRIBUTE_SHOP}/a.json", [offer, "{"])
    write(f"{tmp_out}/in/{catalog.SIZE_TEXT_SHOP}/a.json.gz", [offer, offer], pack=True)
    got = catalog.offer_files_job(spark, f"{tmp_out}/in", f"{tmp_out}/out").collect()
    assert sorted((r.shop, r.id) for r in got) == [(catalog.ATTRIBUTE_SHOP, "1")] + [(catalog.SIZE_TEXT_SHOP, "1")] * 2
    assert spark.read.parquet(f"{tmp_out}/out/rejects").count() == 1


def test_command_line_starts_from_raw_files(spark, tmp_out):
    write(f"{tmp_out}/in/one/a.csv", ["Id;Hersteller", "1;acme", "2;Bolt"])
    write(f"{tmp_out}/in/two/b.csv.gz", ["Hersteller|Id", "ACME|7"], pack=True)
    cli.main(["brand-files", "--source", f"{tmp_out}/in", "--sep", "one=;", "--sep", "two=|", "--target", f"{tmp_out}/brands"])
    assert [r.value for r in spark.read.text(f"{tmp_out}/brands/brand").collect()] == ["ACME", "BOLT"]
    item = "<item><title>a</title><rss_source>s</rss_source></item>"
    write(f"{tmp_out}/feeds/2024/03/05.gz", [item, item, "no item"], pack=True)
    cli.main(["daily-feed-files", "--source", f"{tmp_out}/feeds", "--day", "2024-03-05", "--target", f"{tmp_out}/news"])
    assert os.path.isdir(f"{tmp_out}/news")
