"""Jobs that link records over time, shops and outlets, against plain Python versions or SQL."""

import datetime as dt
import itertools
from collections import defaultdict
from decimal import Decimal

import regex

from tests.compare import assert_same
from tidepool.plans import accounts, catalog, feeds, posts, prices, stories, tyres


def groups(items, keys_of):
    """Items connected through common keys, as lists."""
    parent = list(range(len(items)))

    def root(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    first = {}
    for i, item in enumerate(items):
        for key in keys_of(item):
            parent[root(i)] = root(first.setdefault(key, i))
    found = defaultdict(list)
    for i, item in enumerate(items):
        found[root(i)].append(item)
    return list(found.values())


def test_mention_gains(spark, root, con):
    assert_same(accounts.mention_gains(spark, root), con, accounts.MENTION_GAINS_SQL)


def plain_drift(readings):
    """``readings``: (machine, signal, baseline, time, text, value) inside the band, each line once."""
    out = set()
    for (machine, signal), own in itertools.groupby(sorted(readings, key=lambda r: (r[0], r[1], r[3], r[5])), key=lambda r: r[:2]):
        own = list(own)
        base = Decimal(str(own[0][2]))
        for direction, sign in (("up", 1), ("down", -1)):
            total, since, run = Decimal(0), None, None
            for *_, time, text, _ in own:
                before, total = total, max(Decimal(0), total + sign * (Decimal(text.strip()) - base) - abs(base) / 4)
                since = time if before == 0 < total else since
                if total > abs(base):
                    run = run or [since, time, time, 0, Decimal(0)]
                    run[2:] = [time, run[3] + 1, max(run[4], total)]
                elif run:
                    out.add((machine, signal, direction, *run[:4], round(float(run[4] / abs(base)), 9)))
                    run = None
            if run:
                out.add((machine, signal, direction, *run[:4], round(float(run[4] / abs(base)), 9)))
    return out


def test_tyre_catalogue(spark, root, tmp_out):
    lines = catalog.load_offer_lines(spark, root).select("shop", "line").unionByName(prices.load_offer_captures(spark, root).select("shop", "line"))
    offers = catalog.clean_offers_of(catalog.parse_offers_by_shop(lines)).collect()
    filled = lambda x: (x or "").strip(" ") != ""
    expected = set()
    for own in groups(offers, lambda r: [("part", r.brand, r.id)] + [("ean", r.ean)] * filled(r.ean)):
        values = lambda c, own=own: tuple(sorted({r[c] for r in own if filled(r[c])}))
        expected.add((*min((r.brand, r.id) for r in own), *map(values, ("ean", "size", "product", "shop"))))
    found = tyres.tyre_catalogue_job(spark, root, f"{tmp_out}/out").collect()
    assert {(r.brand, r.id, *map(tuple, r[2:])) for r in found} == expected and len(found) == len(expected)
    assert sorted(spark.read.parquet(f"{tmp_out}/out/rejects").collect()) == sorted(catalog.offer_rejects_of(lines).collect())


def test_offers_meet_through_other_offers(spark):
    """Made-up offers: the first and the last share nothing but a third one."""
    rows = [("a", "B", "1", "900", "s", "p"), ("b", "B", "2", "900", "s", " "), ("b", "B", "2", None, "t", None), ("b", "B", "3", "  ", "s", "p"), ("a", "C", "3", "  ", "s", "p")]
    found = tyres.tyres_of(spark.createDataFrame(rows, "shop string, brand string, id string, ean string, size string, product string")).collect()
    assert sorted(map(tuple, found)) == [
        ("B", "1", ["900"], ["s", "t"], ["p"], ["a", "b"]), ("B", "3", [], ["s"], ["p"], ["b"]), ("C", "3", [], ["s"], ["p"], ["a"]),
    ]


def test_word_runs_are_short_rows_that_agree_across_items(spark):
    """Made-up texts: the first two share thirteen words in a row, the third only eleven of them."""
    words = [f"Wört{i}" for i in range(13)]
    texts = ["vor  " + " ".join(words), " ".join(words).upper() + " nach", " ".join(words[:11]) + " anders", "kurz", "", None]
    runs = stories.word_runs_of(spark.createDataFrame(list(enumerate(texts)), "link long, description string").coalesce(1)).collect()
    held = defaultdict(set)
    for r in runs:
        held[r.h0, r.h1].add(r.link)
    assert sorted(map(sorted, held.values())) == [[0], [0, 1], [0, 1], [1], [2]] and len(runs) == 7


def test_news_stories(spark, root):
    items = feeds.feed_items_of(stories.load_all_news_lines(spark, root)).collect()
    items = [r for r in items if r.pub_date and r.source and r.link]

    def keys(item):
        words = [w for w in item.description.lower().split(" ") if w]
        return [("link", item.link)] + [tuple(words[i:i + 12]) for i in range(len(words) - 11)]

    expected = set()
    for own in groups(items, keys):
        first = [r for r in own if r.pub_date == min(x.pub_date for x in own)]
        sources = lambda rows: tuple(sorted({r.source for r in rows}))
        if len(sources(own)) > 1:
            expected.add((min(r.link for r in own), min((r.title for r in first if r.title), default=None), first[0].pub_date,
                          max(r.pub_date for r in own), sources(first), sources(own), len({r.link for r in own})))
    found = {(r.story, r.title, r.first_date, r.last_date, tuple(r.first_sources), tuple(r.sources), r.n_links) for r in stories.news_story_job(spark, root).collect()}
    assert found == expected and expected


def test_brand_monitor(spark, root):
    words = lambda text: tuple(regex.findall(r"[\p{L}\p{Nd}]+", (text or "").upper()))
    brands = {words(r.brand) for r in catalog.brand_dictionary(spark, root).collect()} - {()}
    longest = max(map(len, brands))

    def named(*texts):
        found = [words(t) for t in texts]
        return {w[i:i + n] for w in found for n in range(1, longest + 1) for i in range(len(w) - n + 1)} & brands

    in_posts, in_news = defaultdict(set), defaultdict(int)
    for r in posts.load_posts(spark, root).select("id", "createdAt", "text").collect():
        for brand in named(r.text) if r.createdAt is not None else ():
            in_posts[dt.datetime.fromtimestamp(r.createdAt / 1000, dt.timezone.utc).date(), brand].add(r.id)
    for r in feeds.feed_items_of(stories.load_all_news_lines(spark, root)).collect():
        for brand in named(r.title, r.description) if r.pub_date else ():
            in_news[r.pub_date, brand] += 1
    expected = {(day, " ".join(brand), len(in_posts[day, brand]), in_news[day, brand]) for day, brand in {*in_posts, *in_news}}
    assert {tuple(r) for r in stories.brand_monitor_job(spark, root).collect()} == expected and expected
