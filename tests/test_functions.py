"""Golden cases for the column rules, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tidepool.functions import catalog as cf
from tidepool.functions import dates, text
from tidepool.functions.xml import parse_item
from tidepool.plans import catalog, feeds, posts


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("price,norm,amount", [
    ("89,90 €", "89.90", "89.90"), ("1.234,50 €", "1.234.50", None), ("89,90€", "89.90€", None), ("89.90", "89.90", "89.90"),
])
def test_price(spark, price, norm, amount):
    assert one(spark, cf.normalize_price, price) == norm
    got = one(spark, lambda c: cf.price_amount(cf.normalize_price(c)), price)
    assert (str(got) if got is not None else None) == amount


@pytest.mark.parametrize("size,xl", [("205/55 R16 XL MFS chiodato", "XL"), ("205/55 R16 RFT", "RF"), ("205/55 R16", "")])
def test_size_flags(spark, size, xl):
    row = spark.createDataFrame([(size,)], "size string").select(*cf.size_flags("size")).first()
    assert row.xl == xl
    if "chiodato" in size:
        assert row.mfs == "MFS" and row.studded == "chiodato" and row.studdable == ""


@pytest.mark.parametrize("title,clean", [
    ("PNEUMATICO ICE 7 (CHIODATO) MFS", "ICE 7"), ("GRIP CON BORDO", "GRIP"), ("GRIP *BMW", "GRIP"),
    ("GRIP SCT", "GRIP"), ("A DOPPIE INDICAZIONI B", "A B"), ("NORDICA", "A"), (None, None),
])
def test_product_title(spark, title, clean):
    assert one(spark, cf.clean_product_title, title) == clean


def test_post_text_cleaning(spark):
    assert one(spark, text.clean_post_text, "a    b") == "a  b"
    assert one(spark, text.clean_post_text, 'say "hi"\tnow') == "say hi now"


@pytest.mark.parametrize("raw,words", [
    ("New #Tyres, 205/55! @Bob", ["new", "tyres", "bob"]),
    ("a;b snow_tyre", ["a;b", "snow_tyre"]),
    ("see http://a.io/x now", ["see", "now"]),
    ("see https://a.io/x now", ["see", "now"]),
    ("no break", ["no", "break"]),
])
def test_words(spark, raw, words):
    assert one(spark, lambda c: text.split_words(text.normalize_for_words(c)), raw) == words


def test_anchor_and_tags(spark):
    assert one(spark, text.anchor_text, '<a href="http://x.io" rel="nofollow">Web App</a>') == "Web App"
    assert one(spark, text.anchor_text, '<a href="u"><b>App</b> Pro</a>') == " Pro"
    for whole in ("web", '<a href="u"><b>App</b></a>', '<a href="u"></a>'):
        assert one(spark, text.anchor_text, whole) == whole
    cleaned = one(spark, lambda c: text.blank_characters(text.strip_tags(c), "\t\n'\""), "<p>It's <b>new</b> &amp; ok</p>")
    assert cleaned == "It s new &amp; ok"


def test_epoch_days(spark):
    assert one(spark, dates.epoch_ms_to_day, 1420070399999, "bigint") == dt.date(2014, 12, 31)
    assert one(spark, dates.epoch_ms_to_day, 1420070400000, "bigint") == dt.date(2015, 1, 1)


@pytest.mark.parametrize("raw,want", [
    ("Mon, 05 Jan 2015 23:30:00 -0800", dt.date(2015, 1, 5)),
    ("Mon, 5 Jan 2015 10:00:00 GMT", dt.date(2015, 1, 5)),
    ("2015-01-05T10:00:00Z", None),
    ("", dt.date(2024, 2, 1)),
])
def test_pub_date(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "v string").select(
        feeds.pub_date(F.col("v"), F.lit(dt.date(2024, 2, 1))).alias("d")).first().d
    assert got == want


def test_xml_items():
    ok, title, *_ = parse_item("<item><title>a</title><title>b</title></item>")
    assert ok and title == "a"
    assert parse_item("<item><title>a</item>")[0] is False
    assert parse_item("<item/> trailing")[0] is False
    assert parse_item("")[0] is False
    ok, title, link, desc, *_ = parse_item("<entry><title>Foo <b>bar</b> baz</title><link>x?a=1&amp;b=2</link>"
                                           "<description><![CDATA[<p>x</p>]]></description></entry>")
    assert (title, link, desc) == ("Foo bar baz", "x?a=1&b=2", "<p>x</p>")


def _tags(*names):
    return [Row(start=0, end=1, text=n) for n in names]


def test_hashtag_pairs(spark):
    rows = [(1, _tags("b", "a", "b")), (2, _tags("z")), (3, []), (4, None)]
    df = spark.createDataFrame(rows, "id bigint, hashtagEntities array<struct<start:int,end:int,text:string>>")
    pairs = sorted(tuple(r) for r in posts.hashtag_pairs_of(df).collect())
    assert pairs == [("a", "b"), ("a", "b"), ("b", "b")]


def _post(pid, author, created, tags, followers=0):
    user = Row(id=hash(author) % 1000, name=author, screenName=author, location=None, description="x\ny",
               followersCount=followers, friendsCount=0, favouritesCount=0, statusesCount=followers, lang="en",
               biggerProfileImageURLHttps=None)
    return Row(id=pid, createdAt=created, text="t", source="web", lang="en", inReplyToScreenName=None, user=user,
               hashtagEntities=_tags(*tags), userMentionEntities=[], mediaEntities=[])


def test_post_golden_case(spark):
    data = [
        _post(1, "ann", 1420070399999, ["Spark", "Data"]),
        _post(1, "ann", 1420070399999, ["Spark", "Data"], followers=5),  # re-capture with newer counters
        _post(2, "ann", 1420070400000, ["data", "spark", "spark"]),
        _post(3, "bob", 1420070400001, ["ai"]),
        _post(4, "ann", 1420156800000, []),
    ]
    df = spark.createDataFrame(data, posts.POSTS_SCHEMA)
    dp = posts.distinct_posts_of(df)
    assert {tuple(r) for r in posts.report_of(dp, "days").collect()} == {("2015-01-01", 2)}
    assert {tuple(r) for r in posts.report_of(dp, "hashtags").collect()} == {("spark", 3), ("data", 2)}
    assert {tuple(r) for r in posts.report_of(dp, "users").collect()} == {("ann", 3)}
    profiles = {r.screenName: (r.post_id, r.description) for r in posts.user_profiles_of(df).collect()}
    assert profiles == {"ann": (4, "x y"), "bob": (3, "x y")}
    assert [tuple(r) for r in posts.related_hashtags_of(df).collect()] == [("data", "spark", 3)]
    assert [tuple(r) for r in posts.user_hashtags_of(df).collect()] == [("ann", "spark", 3)]


def test_brand_golden_case(spark):
    formats = spark.createDataFrame([("f1", ";", "DE"), ("f2", ";", "DE"), ("f3", ";", "IT")], "feed string, sep string, country string")
    lines = []
    for feed, brands in [("f1", ["Acme", "acme"]), ("f2", ["ACME ", "Bolt"]), ("f3", ["acme", "bolt"])]:
        lines.append((feed, f"{feed}/a.csv", 1, "Id;Hersteller"))
        lines += [(feed, f"{feed}/a.csv", i + 2, f"{i};{b}") for i, b in enumerate(brands)]
    bl = spark.createDataFrame(lines, "feed string, file string, line_no bigint, line string")
    values = catalog.brand_values_of(bl, formats)
    assert {tuple(r) for r in catalog.brand_coverage_of(values).collect()} == {("ACME", 2), ("BOLT", 2), ("ACME ", 1)}
    assert sorted(r.brand for r in catalog.brand_dictionary_of(values).collect()) == ["ACME", "BOLT"]


def test_feed_profile_fails_on_header_mismatch(spark):
    formats = spark.createDataFrame([("f1", ";", "DE")], "feed string, sep string, country string")
    bl = spark.createDataFrame(
        [("f1", "a.csv", 1, "Id;Hersteller"), ("f1", "b.csv", 1, "Hersteller;Id"), ("f1", "a.csv", 2, "1;X")],
        "feed string, file string, line_no bigint, line string")
    with pytest.raises(Exception):
        catalog.feed_profiles_of(bl, formats).collect()
    with pytest.raises(ValueError):
        catalog.check_headers(bl, formats)


BASE = [83, 57, 37, 57, 45, 19, -223, 20.50, 20.42, 20.48, 20.24, 20.22, 20.43, 20, 20.44, 20.39, 20.36, 20.25, 1675]


def _line(machine, second, signal=None, raw=None):
    vals = [repr(float(b)) for b in BASE]
    if signal is not None:
        vals[signal - 1] = raw
    return f"{machine},2024-03-04 10:00:{second:06.3f}," + ",".join(vals)


def test_row_operators(spark):
    from tidepool.operators import rows
    df = spark.createDataFrame(
        [("a", "x", 1), ("", "y", 2), (None, "z", 3), ("  ", "rinnovati", 4), ("b", None, 5), ("b", "w", 6)],
        "id string, size string, k int")
    assert [r.k for r in rows.require_fields(df, ["id"]).orderBy("k").collect()] == [1, 4, 5, 6]
    assert [r.k for r in rows.exclude_containing(df, "size", "rinnovati").orderBy("k").collect()] == [1, 2, 3, 6]
    latest = rows.latest_per_key(df.where(F.col("id").isNotNull()), ["id"], [F.col("k").desc()])
    assert sorted((r.id, r.k) for r in latest.collect()) == [("", 2), ("  ", 4), ("a", 1), ("b", 6)]


def test_report_file_is_one_ordered_part(spark, tmp_out):
    import glob
    import os
    report = spark.createDataFrame([("b", 2), ("a", 2), ("c", 9), ("d", 1)], "item string, n bigint").repartition(3)
    posts.write_report_file(report, os.path.join(tmp_out, "hashtags"))
    parts = glob.glob(os.path.join(tmp_out, "hashtags", "part-*"))
    assert len(parts) == 1
    assert open(parts[0]).read().split("\n")[:-1] == ["9\tc", "2\ta", "2\tb", "1\td"]


def test_connected_components_on_paths_and_stars(spark):
    from tidepool.operators.components import connected_components
    path = [(f"p{i:02d}", f"p{i + 1:02d}") for i in range(30)]
    star = [("hub", f"s{i}") for i in range(5)]
    edges = spark.createDataFrame(path + star + [("x", "x"), ("y", "z"), ("z", "y")], "src string, dst string")
    got = {r.node: (r.component, r.size) for r in connected_components(edges).collect()}
    assert got["p30"] == ("p00", 31) and got["p15"] == ("p00", 31)
    assert got["s3"] == ("hub", 6) and got["hub"] == ("hub", 6)
    assert got["z"] == ("y", 2)
    assert "x" not in got


def test_connected_components_equal_a_plain_search(spark):
    import random

    from tidepool.operators.components import connected_components
    draw = random.Random(4)
    pairs = [(draw.randrange(-300, 300), draw.randrange(-300, 300)) for _ in range(330)] + [(7, None), (None, None)]
    near = {}
    for a, b in pairs:
        if b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected, seen = set(), set()
    for start in near:
        group, todo = set(), [start]
        while todo and start not in seen:
            node = todo.pop()
            if node not in group:
                group.add(node)
                todo += near[node]
        seen |= group
        expected |= {(node, min(group), len(group)) for node in group}
    found = connected_components(spark.createDataFrame(pairs, "src long, dst long"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []


def test_connected_components_keep_the_size_estimate_short(spark):
    """Each round joins the last one's table, whose guessed size must not enter the next guess."""
    from tidepool.operators.components import connected_components

    path = spark.range(300).selectExpr("xxhash64(id) as src", "xxhash64(id + 1) as dst")
    found = connected_components(path)
    assert found.select("component").distinct().count() == 1
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10 ** 20
