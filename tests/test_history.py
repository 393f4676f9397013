"""Trends, influence, histories and derived baselines against plain Python versions."""

import datetime as dt
import json
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidepool.operators.influence import influence_scores
from tidepool.plans import accounts, baselines, catalog, feeds, posts, prices


def solved_scores(votes):
    """The same scores from a dense linear system."""
    nodes = sorted({x for a, b, _ in votes for x in (a, b)})
    at = {x: i for i, x in enumerate(nodes)}
    passed = np.zeros((len(nodes), len(nodes)))
    for a, b, n in votes:
        passed[at[b], at[a]] += n
    given = passed.sum(axis=0)
    passed = np.where(given > 0, passed / np.where(given > 0, given, 1), 1 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * passed, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores))


RANDOM = random.Random(3)
GRAPHS = {
    "random": [(a, b, RANDOM.randint(1, 4)) for a in range(30) for b in RANDOM.sample(range(60), 4) if a != b],
    "two that vote for each other": [(1, 2, 1), (2, 1, 3)],
    "chain": [(i, i + 1, 1) for i in range(12)],
    "star that votes back": [(i, 0, 1) for i in range(1, 9)] + [(0, 1, 1)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_influence_equals_the_solved_system(spark, name):
    votes = GRAPHS[name]
    got = {r.node: r.score for r in influence_scores(spark.createDataFrame(votes, "src long, dst long, n long")).collect()}
    want = solved_scores(votes)
    assert got.keys() == want.keys()
    assert all(abs(got[v] - want[v]) <= 1e-3 * want[v] for v in want)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_no_votes_no_scores(spark):
    assert influence_scores(spark.createDataFrame([], "src long, dst long, n long")).count() == 0


@pytest.mark.parametrize("slices", [2, 7, 200])
def test_medians_are_exact(spark, slices):
    pick = random.Random(slices)
    groups = {1: [pick.gauss(0, 5) for _ in range(501)], 2: [float(pick.randint(0, 3)) for _ in range(400)],
              3: [7.5], 4: [1.0, 2.0], 5: [1.0] * 50 + [9.0] * 50}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k int, v double")
    got = {r.k: (r.n, r.median) for r in baselines.medians_of(rows, "k", "v", slices).collect()}
    assert got == {k: (len(vs), statistics.median(vs)) for k, vs in groups.items()}


def test_replacement_baselines_keep_signals_without_readings(spark, tmp_out):
    line = "1,2024-03-04 06:00:00.000,5.0," + "," * 17  # made up: only the first signal has a value
    when = dt.datetime(2024, 3, 4)
    lines = spark.createDataFrame([(when, line), (when, line), (when, line.replace("5.0", "8.0"))],
                                  "received_at timestamp, line string")
    present = spark.createDataFrame([(1, 4.0), (2, 3.0)], "signal int, baseline double")
    rows = baselines.signal_baseline_job_of(lines, present, f"{tmp_out}/run").collect()
    assert len(rows) == 19
    assert {tuple(r) for r in rows if r.signal < 4} == {(1, 2, 6.5, 4.0), (2, 0, None, 3.0), (3, 0, None, None)}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_out}/run/baselines").collect()} == {(1, 6.5), (2, 3.0)}


@pytest.mark.parametrize("slices", [1, 5, 1000])
def test_profile_history_equals_one_pass_over_each_users_posts(spark, root, slices):
    table = posts.load_posts(spark, root)
    chosen = posts.latest_profiles(posts.profile_rows_of(table), by=("user_id", "post_id")).collect()
    want = []
    for r in sorted(chosen, key=lambda r: (r.user_id, r.post_id)):
        profile = tuple(r[c] for c in posts.PROFILE_STRINGS)
        if want and want[-1][0] == r.user_id and want[-1][3] == profile:
            want[-1][2], want[-1][5] = r.post_id, r.followersCount
        else:
            want.append([r.user_id, r.post_id, r.post_id, profile, r.followersCount, r.followersCount])
    blank = lambda s: s and s.replace("\n", " ").replace("\r", " ")
    got = accounts.profile_history_of(table, slices).collect()
    assert Counter(map(tuple, got)) == Counter((u, a, b, *map(blank, p), f, t) for u, a, b, p, f, t in want)
    latest = {r.user_id: (r.to_post_id, r.name, r.followers_to) for r in sorted(got, key=lambda r: r.to_post_id)}
    assert latest == {r.user_id: (r.post_id, r.name, r.followersCount) for r in posts.user_profiles(spark, root).collect()}


def test_hashtag_trends_equal_a_count_per_day(spark, root):
    used = Counter()
    for r in posts.distinct_posts(spark, root).select("createdAt", "hashtagEntities.text").collect():
        if r.createdAt is not None:
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.createdAt)).date()
            used.update((day, t.lower()) for t in r.text or [] if t)
    rising = defaultdict(list)
    for (day, tag), n in used.items():
        before = sum(used.get((day - dt.timedelta(days=i), tag), 0) for i in range(1, 8))
        if 7 * n > before:
            rising[day].append((before - 7 * n, tag, n, before))
    want = {(day, i + 1, tag, n, before, -fall) for day, tags in rising.items()
            for i, (fall, tag, n, before) in enumerate(sorted(tags)[:10])}
    assert {tuple(r) for r in posts.hashtag_trends(spark, root).collect()} == want


def offer(price, number="1", ean="9"):  # a made-up offer
    return json.dumps({"id": f"MPN: {number}", "ean": f"EAN: {ean}", "brand": "b", "size": "s", "price": price, "product": "p",
                       "description": "d"})


def test_prices_that_return_start_a_new_period(spark, tmp_out):
    day = lambda d: dt.date(2024, 3, d)
    a, b = catalog.ATTRIBUTE_SHOP, catalog.SIZE_TEXT_SHOP
    lines = [(day(1), a, offer("10,00 €")), (day(1), a, offer("12,00 €")), (day(2), a, offer("10,00 €")),
             (day(4), a, offer("10,00 €")), (day(5), a, offer("9,00 €")), (day(6), a, offer(None)),
             (day(7), a, offer("10,00 €")), (day(1), b, offer("10,00 €")), (day(1), b, offer("8,00 €", ean=" ")), (day(3), a, "{bad")]
    captures = spark.createDataFrame(lines + lines[:2], "capture_date date, shop string, line string")
    got = prices.offer_price_history_job_of(captures, f"{tmp_out}/run").where(f"shop = '{a}'").orderBy("first_date").collect()
    assert [(r.first_date.day, r.last_date.day, float(r.amount), r.days, r.change and float(r.change)) for r in got] == [
        (1, 4, 10.0, 3, None), (5, 5, 9.0, 1, -1.0), (7, 7, 10.0, 1, 1.0)]
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_out}/run/rejects").collect()] == [(day(3), a, "{bad")]
    offers = catalog.clean_offers_of(catalog.parse_offers_by_shop(captures, prices.DAY), prices.DAY)
    first = prices.price_comparison_of(offers).where("capture_date = '2024-03-01'").collect()
    assert [(r.ean, r.shops, float(r.low), float(r.high), r.cheapest) for r in first] == [("9", 2, 10.0, 10.0, [a, b])]


def test_titles_count_once_per_source(spark):
    day = dt.date(2024, 3, 1)
    items = [(day, "T", "b", "l2"), (day, "T", "a", "l1"), (day, "T", "a", ""), (day, "t", "a", "l1"), (day, "U", "a", "l"),
             (day, "U", "a", "m"), (day, "  ", "a", "l"), (day, "  ", "b", "l"), (None, "V", "a", "l"), (None, "V", "b", "l"),
             (day, "U", "", "l")]
    got = feeds.duplicate_titles_of(spark.createDataFrame(items, "pub_date date, title string, source string, link string"))
    assert [tuple(r) for r in got.collect()] == [(day, "T", 2, ["a", "b"], ["l1", "l2"])]
