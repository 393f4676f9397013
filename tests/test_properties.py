"""Properties of the post reports on generated (made-up) posts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tidepool.plans import posts
from tests.compare import spark_rows

TAGS = st.lists(st.sampled_from(["Snow", "snow", "Tyre", "rim", "ÉTÉ", "x"]), max_size=5)
POST = st.tuples(st.integers(1, 40), st.sampled_from(["ann", "bob", "Cy"]), TAGS,
                 st.sampled_from(["winter tyres #Snow", "see https://t.example/a now", "a;b  snow_tyre", None]))


def _frame(spark, rows):
    data = [
        Row(id=pid, createdAt=1709251200000 + pid * 3_600_000, text=text, source="web", lang="it",
            inReplyToScreenName=None,
            user=Row(id=hash(name) % 97, name=name, screenName=name, location=None, description=None,
                     followersCount=1, friendsCount=1, favouritesCount=1, statusesCount=1, lang="it",
                     biggerProfileImageURLHttps=None),
            hashtagEntities=[Row(start=i, end=i + 1, text=t) for i, t in enumerate(tags)],
            userMentionEntities=[], mediaEntities=[])
        for pid, name, tags, text in rows
    ]
    return spark.createDataFrame(data, posts.POSTS_SCHEMA)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(POST, min_size=1, max_size=12))
def test_repeats_and_partitioning_change_no_report(spark, rows):
    base = _frame(spark, rows)
    doubled = base.unionByName(base).repartition(3)
    for report in ["hashtags", "words", "users", "days"]:
        want = spark_rows(posts.report_of(posts.distinct_posts_of(base), report, 1, 1))
        got = spark_rows(posts.report_of(posts.distinct_posts_of(doubled), report, 1, 1))
        assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TAGS, min_size=1, max_size=6))
def test_k_tags_give_k_choose_2_pairs(spark, tag_lists):
    rows = [(i + 1, "ann", tags, None) for i, tags in enumerate(tag_lists)]
    pairs = posts.hashtag_pairs_of(_frame(spark, rows)).count()
    assert pairs == sum(len(t) * (len(t) - 1) // 2 for t in tag_lists)
