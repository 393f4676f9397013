import pytest

from tidepool.plans import posts
from tests.compare import assert_same

CASES = [
    ("distinct_posts", posts.distinct_posts, posts.DISTINCT_POSTS_SQL),
    ("posts_by_day", posts.posts_by_day, posts.POSTS_BY_DAY_SQL),
    ("hashtag_counts", posts.hashtag_counts, posts.HASHTAG_COUNTS_SQL),
    ("language_counts", posts.language_counts, posts.LANGUAGE_COUNTS_SQL),
    ("reply_counts", posts.reply_counts, posts.REPLY_COUNTS_SQL),
    ("client_counts", posts.client_counts, posts.CLIENT_COUNTS_SQL),
    ("word_counts", posts.word_counts, posts.WORD_COUNTS_SQL),
    ("mention_counts", posts.mention_counts, posts.MENTION_COUNTS_SQL),
    ("media_counts", posts.media_counts, posts.MEDIA_COUNTS_SQL),
    ("author_counts", posts.author_counts, posts.AUTHOR_COUNTS_SQL),
    ("export_posts", posts.export_posts, posts.EXPORT_POSTS_SQL),
    ("user_profiles", posts.user_profiles, posts.USER_PROFILES_SQL),
    ("related_hashtags", posts.related_hashtags, posts.RELATED_HASHTAGS_SQL),
    ("user_hashtags", posts.user_hashtags, posts.USER_HASHTAGS_SQL),
    ("top_hashtags", posts.top_hashtags, posts.TOP_HASHTAGS_SQL),
    ("hashtag_report_lines", posts.hashtag_report_lines, posts.HASHTAG_REPORT_LINES_SQL),
    ("related_hashtags_lines", posts.related_hashtags_lines, posts.RELATED_HASHTAGS_LINES_SQL),
    ("hashtag_components", posts.hashtag_components, posts.HASHTAG_COMPONENTS_SQL),
    ("mention_pairs", posts.mention_pairs, posts.MENTION_PAIRS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_post_query_matches_sql(spark, root, con, name, query, sql):
    assert_same(query(spark, root), con, sql)


def test_approximate_word_counts_meet_their_bounds(spark, root, con):
    exact = dict(con.execute(posts._frequent_sql(posts._WORDS_ITEMS_SQL, 3, 1)).fetchall())
    total = sum(exact.values())
    phi = 0.001
    got = {r.item: r.n_est for r in posts.approx_word_counts(spark, root, phi).collect()}
    for word, c in exact.items():
        if c >= phi * total:
            assert word in got and abs(got[word] - c) <= 0.01 * c
        if c < phi * total / 2:
            assert word not in got


def test_approximate_authors_within_five_percent(spark, root, con):
    exact = dict(con.execute(
        'SELECT CAST(DATE \'1970-01-01\' + CAST(floor(createdAt / 86400000.0) AS INTEGER) AS DATE) AS day, '
        'count(DISTINCT "user".id) FROM posts WHERE createdAt IS NOT NULL AND "user".id IS NOT NULL GROUP BY 1'
    ).fetchall())
    got = {r.day: r.authors for r in posts.approx_authors_by_day(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
