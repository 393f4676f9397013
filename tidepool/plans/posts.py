"""Social-post statistics.

All frequency reports count the same de-duplicated post table: posts reduced
to distinct rows over ten projected columns, so a post captured twice counts
once while two genuinely different rows with the same id both count. Each
report extracts its items with native expressions (explode, regexp, lower),
filters NULLs and short items before the shuffle, and aggregates with a
map-side partial count. Nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.dates import day_text, epoch_ms_to_day
from tidepool.functions.json import with_json_record
from tidepool.functions.text import (
    TAB_AND_BREAKS,
    anchor_text,
    blank_characters,
    clean_post_text,
    normalize_for_words,
    split_words,
)
from tidepool.operators.components import connected_components
from tidepool.operators.counting import count_pairs, frequent_items
from tidepool.operators.ordering import top_k, with_positions
from tidepool.operators.rows import explode_pairs
from tidepool.session import materialize, scratch_path
from tidepool.sources.sinks import write_lines, write_tsv
from tidepool.sources.tables import read_table

USER_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screenName", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("followersCount", T.LongType()),
        T.StructField("friendsCount", T.LongType()),
        T.StructField("favouritesCount", T.LongType()),
        T.StructField("statusesCount", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("biggerProfileImageURLHttps", T.StringType()),
    ]
)
HASHTAG_TYPE = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)
MENTION_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screenName", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
    ]
)
MEDIA_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("mediaURLHttps", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)
# Declared schema of captured posts; reads never infer it.
POSTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("createdAt", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("inReplyToScreenName", T.StringType()),
        T.StructField("user", USER_TYPE),
        T.StructField("hashtagEntities", T.ArrayType(HASHTAG_TYPE)),
        T.StructField("userMentionEntities", T.ArrayType(MENTION_TYPE)),
        T.StructField("mediaEntities", T.ArrayType(MEDIA_TYPE)),
    ]
)

PROFILE_STRINGS = ["name", "screenName", "location", "description", "lang", "biggerProfileImageURLHttps"]
PROFILE_COUNTS = ["followersCount", "friendsCount", "favouritesCount", "statusesCount"]
PROFILE_COLUMNS = ["user_id", "post_id", "name", "screenName", "location", "description",
                   "followersCount", "friendsCount", "favouritesCount", "statusesCount",
                   "lang", "biggerProfileImageURLHttps"]

# Report name -> default minimum item length (languages keep two-letter codes).
REPORTS = {
    "days": 3,
    "hashtags": 3,
    "langs": 1,
    "reply_to_user": 3,
    "sources": 3,
    "words": 3,
    "users_mentions": 3,
    "media": 3,
    "users": 3,
}


def load_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts", POSTS_SCHEMA)


def distinct_posts_of(posts: DataFrame) -> DataFrame:
    """Posts as distinct rows over the ten columns the reports share.

    Other user fields are left out before de-duplicating, so a re-capture
    with newer follower counters is the same post."""
    return posts.select(
        "createdAt",
        F.col("user.screenName").alias("screenName"),
        "id",
        "text",
        "source",
        "lang",
        "inReplyToScreenName",
        "hashtagEntities",
        "userMentionEntities",
        "mediaEntities",
    ).distinct()


def report_values() -> tuple[dict[str, Column], dict[str, Column]]:
    """What each report counts: one value per post, or an array of them."""
    single = {
        "days": day_text(epoch_ms_to_day("createdAt")),
        "langs": F.col("lang"),
        "reply_to_user": F.col("inReplyToScreenName"),
        "sources": anchor_text("source"),
        "users": F.col("screenName"),
    }
    several = {
        "hashtags": F.transform(F.col("hashtagEntities.text"), F.lower),
        "words": split_words(normalize_for_words("text")),
        "users_mentions": F.col("userMentionEntities.screenName"),
        "media": F.col("mediaEntities.mediaURLHttps"),
    }
    return single, several


def report_items(distinct_posts: DataFrame, report: str) -> DataFrame:
    """One ``item`` row per use of a value in the named report (NULLs included)."""
    single, several = report_values()
    if report in single:
        return distinct_posts.select(single[report].alias("item"))
    items = distinct_posts.select(F.explode(several[report]).alias("item"))
    return items.where(F.col("item") != F.lit("")) if report == "words" else items


def _tagged(report: str, values: Column) -> Column:
    """``values`` (an array, NULL as empty) as ``(report, item)`` structs."""
    empty = F.array().cast("array<string>")
    return F.transform(F.coalesce(values, empty), lambda v: F.struct(F.lit(report).alias("report"), v.alias("item")))


def all_report_items(distinct_posts: DataFrame) -> DataFrame:
    """``(report, item)`` rows of all nine reports from one pass over the posts."""
    single, several = report_values()
    arrays = {name: F.array(value) for name, value in single.items()} | several
    items = distinct_posts.select(F.inline(F.concat(*[_tagged(name, values) for name, values in arrays.items()])))
    return items.where((F.col("report") != F.lit("words")) | (F.col("item") != F.lit("")))


def all_reports_of(distinct_posts: DataFrame, min_occurs: int = 2, min_length: int = 3) -> DataFrame:
    """``(report, item, n)`` of the nine reports in one aggregation (one shuffle);
    languages keep their minimum length of 1."""
    items = all_report_items(distinct_posts)
    length = F.when(F.col("report") == F.lit("langs"), F.lit(1)).otherwise(F.lit(min_length))
    kept = items.where(F.col("item").isNotNull() & (F.length("item") >= length))
    counts = kept.groupBy("report", "item").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_occurs)


def report_of(distinct_posts: DataFrame, report: str, min_occurs: int = 2, min_length: int | None = None) -> DataFrame:
    """``(item, n)`` of one post report over de-duplicated posts."""
    length = REPORTS[report] if min_length is None else min_length
    return frequent_items(report_items(distinct_posts, report), "item", min_occurs, length)


def _report_query(report: str):
    def query(spark: SparkSession, root: str, min_occurs: int = 2, min_length: int | None = None) -> DataFrame:
        return report_of(distinct_posts_of(load_posts(spark, root)), report, min_occurs, min_length)

    return query


posts_by_day = _report_query("days")
posts_by_day.__doc__ = "Number of distinct posts per UTC calendar day (``yyyy-MM-dd``)."
hashtag_counts = _report_query("hashtags")
hashtag_counts.__doc__ = "Uses of each lower-cased hashtag over distinct posts."
language_counts = _report_query("langs")
language_counts.__doc__ = "Distinct posts per language code (two-letter codes kept)."
reply_counts = _report_query("reply_to_user")
reply_counts.__doc__ = "Replies received per screen name, case kept."
client_counts = _report_query("sources")
client_counts.__doc__ = "Posts per client application, the text of the HTML link in ``source``."
word_counts = _report_query("words")
word_counts.__doc__ = "Uses of each normalised word of post texts (no stop words, no stemming)."
mention_counts = _report_query("users_mentions")
mention_counts.__doc__ = "Mentions received per screen name, case kept."
media_counts = _report_query("media")
media_counts.__doc__ = "Shares of each media link over distinct posts."
author_counts = _report_query("users")
author_counts.__doc__ = "Distinct posts per author screen name."


def distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated post table that all post reports share."""
    return distinct_posts_of(load_posts(spark, root))


def export_posts_of(posts: DataFrame) -> DataFrame:
    """Distinct (author, id, text) with quotes and line breaks blanked in the text."""
    triples = posts.select(F.col("user.screenName").alias("screenName"), "id", "text").distinct()
    return triples.select(clean_post_text("text").alias("text"), "screenName", "id")


def export_posts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each distinct post text with its author and id, cleaned for a line-based export;
    with ``target``, also written as tab-separated lines to ``target/posts``."""
    rows = export_posts_of(load_posts(spark, root))
    if target is None:
        return rows
    rows = materialize(rows)
    write_tsv(rows, f"{target}/posts", ["text", "screenName", "id"])
    return rows


def _desc_key(c: Column) -> list[Column]:
    # Greatest first, NULL last, as an ascending key; bitwise NOT reverses order without overflow.
    return [c.isNull(), F.bitwise_not(c)]


def _asc_key(c: Column) -> list[Column]:
    # Smallest first, NULL last.
    return [c.isNull(), c]


def profile_rows_of(posts: DataFrame) -> DataFrame:
    """Profile-shaped rows ``(user_id, post_id, fields...)`` of posts with a user id."""
    u = posts.where(F.col("user").isNotNull() & F.col("user.id").isNotNull())
    return u.select(
        F.col("user.id").alias("user_id"),
        F.col("id").alias("post_id"),
        *[F.col(f"user.{c}").alias(c) for c in PROFILE_COLUMNS[2:]],
    )


def latest_profiles(rows: DataFrame, keep: list[str] = (), by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """One row per ``user_id`` (or per ``by``): the highest post id, then the greatest statuses,
    followers, favourites and friends counts (NULL lowest), then the smallest
    string fields (NULL last).

    The winner is picked with ``min_by`` over one ordering key, an aggregate
    with map-side partial results, so a user with millions of posts ships one
    candidate per partition instead of all its rows."""
    key_parts = _desc_key(F.col("post_id"))
    for c in ["statusesCount", "followersCount", "favouritesCount", "friendsCount"]:
        key_parts += _desc_key(F.col(c))
    for c in PROFILE_STRINGS:
        key_parts += _asc_key(F.col(c))
    carried = [c for c in PROFILE_COLUMNS if c not in by] + list(keep)
    best = rows.groupBy(*by).agg(
        F.min_by(F.struct(*[F.col(c) for c in carried]), F.struct(*key_parts)).alias("p")
    )
    return best.select(*by, *[F.col(f"p.{c}").alias(c) for c in carried])


def clean_profile_strings(profiles: DataFrame) -> DataFrame:
    """Each LF and CR inside a string field becomes a space."""
    return profiles.withColumns({c: blank_characters(F.col(c), "\n\r") for c in PROFILE_STRINGS})


def user_profiles_of(posts: DataFrame) -> DataFrame:
    """One row per user id from that user's most recent post, line breaks blanked."""
    return clean_profile_strings(latest_profiles(profile_rows_of(posts))).select(*PROFILE_COLUMNS)


def user_profiles(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Latest profile fields per user id, line breaks blanked; with ``target``, also
    written as tab-separated lines to ``target/users_details``."""
    profiles = user_profiles_of(load_posts(spark, root))
    if target is None:
        return profiles
    profiles = materialize(profiles)
    write_tsv(profiles, f"{target}/users_details", PROFILE_COLUMNS)
    return profiles


def _effective_min_occurs(min_occurs: int) -> int:
    return 3 if min_occurs is None or min_occurs <= 0 else int(min_occurs)


def _lower_tags(entities: Column) -> Column:
    return F.filter(F.transform(entities, lambda e: F.lower(e["text"])), lambda t: t.isNotNull())


def hashtag_pairs_of(posts: DataFrame) -> DataFrame:
    """``(tag_a, tag_b)`` for every two positions of each distinct (id, tags) row,
    built inside each row with array functions (no self-join)."""
    rows = posts.select("id", "hashtagEntities").distinct()
    tagged = rows.select(_lower_tags(F.col("hashtagEntities")).alias("tags"))
    return explode_pairs(tagged, "tags", "tag_a", "tag_b")


def related_hashtags_of(posts: DataFrame, min_occurs: int = 3) -> DataFrame:
    """Co-occurrence counts of lower-cased tag pairs with ``n >= min_occurs``."""
    return count_pairs(hashtag_pairs_of(posts), "tag_a", "tag_b", _effective_min_occurs(min_occurs))


def related_hashtags(spark: SparkSession, root: str, min_occurs: int = 3) -> DataFrame:
    """Pairs of hashtags used together in a post, with how often."""
    return related_hashtags_of(load_posts(spark, root), min_occurs)


def user_hashtags_of(posts: DataFrame, min_occurs: int = 3) -> DataFrame:
    """``(screen_name, tag, n)``: uses of each lower-cased tag per author over distinct posts."""
    rows = posts.select("id", F.col("user.screenName").alias("screen_name"), "hashtagEntities").distinct()
    uses = rows.where(F.col("screen_name").isNotNull()).select(
        "screen_name", F.explode(_lower_tags(F.col("hashtagEntities"))).alias("tag")
    )
    return count_pairs(uses, "screen_name", "tag", _effective_min_occurs(min_occurs))


def user_hashtags(spark: SparkSession, root: str, min_occurs: int = 3) -> DataFrame:
    """How often each author used each hashtag, above a threshold."""
    return user_hashtags_of(load_posts(spark, root), min_occurs)


def mention_pairs_of(posts: DataFrame, min_occurs: int = 3) -> DataFrame:
    """``(screen_name, mentioned, n)``: how often each author mentions each screen
    name over distinct (id, author, mentions) rows, case kept, ``n >= min_occurs``."""
    rows = posts.select("id", F.col("user.screenName").alias("screen_name"), "userMentionEntities").distinct()
    uses = rows.where(F.col("screen_name").isNotNull()).select(
        "screen_name", F.explode(F.col("userMentionEntities.screenName")).alias("mentioned")
    ).where(F.col("mentioned").isNotNull())
    return count_pairs(uses, "screen_name", "mentioned", _effective_min_occurs(min_occurs))


def mention_pairs(spark: SparkSession, root: str, min_occurs: int = 3) -> DataFrame:
    """Who mentions whom, and how often, above a threshold."""
    return mention_pairs_of(load_posts(spark, root), min_occurs)


def top_hashtags_of(posts: DataFrame, k: int = 20) -> DataFrame:
    counts = report_of(distinct_posts_of(posts), "hashtags", min_occurs=1, min_length=1)
    ranked = top_k(counts, k, [F.col("n").desc(), F.col("item").asc()])
    return ranked.select("rank", "item", "n")


def top_hashtags(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most used hashtags, ranked by uses then tag."""
    return top_hashtags_of(load_posts(spark, root), k)


def hashtag_trends_of(posts: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """Each day's ``k`` tags that rose most: uses that day, times ``days``, less the uses of the
    ``days`` calendar days before.

    Uses are counted per tag and day first, so a tag's history is one row per
    day; the rank limit applies before the shuffle by day as well as after."""
    tags = distinct_posts_of(posts).select(
        epoch_ms_to_day("createdAt").alias("day"), F.explode("hashtagEntities.text").alias("tag"))
    used = tags.where(F.col("day").isNotNull() & (F.length("tag") >= 1)).groupBy("day", F.lower("tag").alias("tag")).agg(
        F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    rising = used.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("bigint"))
    rising = rising.withColumn("rise", days * F.col("n") - F.col("before")).where("rise > 0")
    ranks = Window.partitionBy("day").orderBy(F.col("rise").desc(), F.col("tag").asc())
    ranked = rising.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "tag", "n", "before", "rise")


def hashtag_trends(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The hashtags that rose most on each day against the seven days before."""
    return hashtag_trends_of(load_posts(spark, root), k)


def report_order() -> list[Column]:
    """File order of a count report: count descending, then item by code point."""
    return [F.col("n").desc(), F.col("item").asc()]


def pair_order(a: str = "tag_a", b: str = "tag_b") -> list[Column]:
    """File order of a pair report: both keys descending; counts do not matter."""
    return [F.col(a).desc(), F.col(b).desc()]


def report_line(report: DataFrame) -> Column:
    """``n<TAB>item`` with tab and line breaks inside the item blanked."""
    return F.concat_ws("\t", F.col("n").cast("string"), F.coalesce(blank_characters(F.col("item"), TAB_AND_BREAKS), F.lit("")))


def pair_line(a: str, b: str) -> Column:
    return F.concat_ws(
        "\t",
        F.coalesce(blank_characters(F.col(a), TAB_AND_BREAKS), F.lit("")),
        F.coalesce(blank_characters(F.col(b), TAB_AND_BREAKS), F.lit("")),
        F.col("n").cast("string"),
    )


def hashtag_report_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The hashtag report as numbered text lines in file order; with ``target``,
    also written as one part file under ``target/hashtags``."""
    report = materialize(report_of(distinct_posts_of(load_posts(spark, root)), "hashtags"))
    if target is not None:
        write_report_file(report, f"{target}/hashtags")
    lines = report.withColumn("line", report_line(report))
    return with_positions(lines, report_order()).select("position", "line")


def related_hashtags_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The co-occurrence report as numbered text lines, pairs descending; with
    ``target``, also written as one part file under ``target/related_hashtags``."""
    pairs = materialize(related_hashtags_of(load_posts(spark, root)))
    if target is not None:
        write_lines(pairs, pair_line("tag_a", "tag_b"), f"{target}/related_hashtags", order=pair_order(), one_file=True)
    lines = pairs.withColumn("line", pair_line("tag_a", "tag_b"))
    return with_positions(lines, pair_order()).select("position", "line")


def approx_authors_by_day_of(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per UTC day, with HyperLogLog++ sketches merged
    across partitions (bounded state per day, repeats change nothing)."""
    rows = posts.where(F.col("createdAt").isNotNull() & F.col("user.id").isNotNull())
    return rows.groupBy(epoch_ms_to_day("createdAt").alias("day")).agg(
        F.approx_count_distinct("user.id", rsd).cast("double").alias("authors")
    )


def approx_authors_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct authors posting on each day."""
    return approx_authors_by_day_of(load_posts(spark, root))


def approx_word_counts_of(posts: DataFrame, phi: float = 0.0001) -> DataFrame:
    """Words whose count reaches ``phi`` of all word uses, with their counts.

    Counting combines per partition before the shuffle, so the exchanged data
    is bounded by the vocabulary per partition rather than by the number of
    uses. The counts are materialised once (a table the size of the
    vocabulary) and the total is a scalar subquery over them. The estimates
    are the exact counts, well inside the allowed error."""
    counts = materialize(report_of(distinct_posts_of(posts), "words", min_occurs=1, min_length=3))
    total = counts.select(F.sum("n").cast("double") * F.lit(phi)).scalar()
    return counts.where(F.col("n") >= total).select("item", F.col("n").cast("double").alias("n_est"))


def approx_word_counts(spark: SparkSession, root: str, phi: float = 0.0001) -> DataFrame:
    """Frequent words with their counts, above a share ``phi`` of all uses."""
    return approx_word_counts_of(load_posts(spark, root), phi)


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what each post query returns; the tests compare the Spark results with them.
_DISTINCT_POSTS_CTE = """
WITH dp AS (
  SELECT DISTINCT createdAt, "user".screenName AS screenName, id, text, source, lang,
         inReplyToScreenName, hashtagEntities, userMentionEntities, mediaEntities
  FROM posts
)"""


def _frequent_sql(item_sql: str, min_length: int = 3, min_occurs: int = 2) -> str:
    return f"""{_DISTINCT_POSTS_CTE},
items AS ({item_sql})
SELECT item, count(*)::BIGINT AS n FROM items
WHERE item IS NOT NULL AND length(item) >= {min_length}
GROUP BY item HAVING count(*) >= {min_occurs}"""


_WORDS_ITEMS_SQL = r"""
  SELECT unnest(regexp_split_to_array(
    regexp_replace(lower(translate(regexp_replace(text, 'https?://[^\s\pZ\x{85}]*', '', 'g'),
                                   '"''' || chr(10) || chr(9) || chr(13), '     ')),
                   '[0-9"''(),\-./:!?#@\\]', ' ', 'g'),
    '[\s\pZ\x{85}]+')) AS item FROM dp"""

DISTINCT_POSTS_SQL = _DISTINCT_POSTS_CTE + "\nSELECT * FROM dp"
POSTS_BY_DAY_SQL = _frequent_sql(
    "SELECT CAST(DATE '1970-01-01' + CAST(floor(createdAt / 86400000.0) AS INTEGER) AS VARCHAR) AS item FROM dp"
)
HASHTAG_COUNTS_SQL = _frequent_sql("SELECT lower(unnest(hashtagEntities).text) AS item FROM dp")
LANGUAGE_COUNTS_SQL = _frequent_sql("SELECT lang AS item FROM dp", min_length=1)
REPLY_COUNTS_SQL = _frequent_sql("SELECT inReplyToScreenName AS item FROM dp")
CLIENT_COUNTS_SQL = _frequent_sql(r"SELECT regexp_replace(source, '<a href=.+>([^>\n]+)</a>', '\1', 'g') AS item FROM dp")
WORD_COUNTS_SQL = _frequent_sql(_WORDS_ITEMS_SQL)
MENTION_COUNTS_SQL = _frequent_sql("SELECT unnest(userMentionEntities).screenName AS item FROM dp")
MEDIA_COUNTS_SQL = _frequent_sql("SELECT unnest(mediaEntities).mediaURLHttps AS item FROM dp")
AUTHOR_COUNTS_SQL = _frequent_sql("SELECT screenName AS item FROM dp")

EXPORT_POSTS_SQL = """
SELECT replace(translate(text, '"''' || chr(10) || chr(9) || chr(13), '     '), '  ', ' ') AS text,
       screenName, id
FROM (SELECT DISTINCT "user".screenName AS screenName, id, text FROM posts)"""

def user_profiles_sql(condition: str = "") -> str:
    """Latest profiles over the posts meeting ``condition`` (all posts when empty)."""
    where = f"{condition} AND " if condition else ""
    return f"""
SELECT user_id, post_id,
       translate(name, chr(10) || chr(13), '  ') AS name,
       translate(screenName, chr(10) || chr(13), '  ') AS screenName,
       translate(location, chr(10) || chr(13), '  ') AS location,
       translate(description, chr(10) || chr(13), '  ') AS description,
       followersCount, friendsCount, favouritesCount, statusesCount,
       translate(lang, chr(10) || chr(13), '  ') AS lang,
       translate(biggerProfileImageURLHttps, chr(10) || chr(13), '  ') AS biggerProfileImageURLHttps
FROM (
  SELECT "user".id AS user_id, id AS post_id, "user".name AS name, "user".screenName AS screenName,
         "user".location AS location, "user".description AS description,
         "user".followersCount AS followersCount, "user".friendsCount AS friendsCount,
         "user".favouritesCount AS favouritesCount, "user".statusesCount AS statusesCount,
         "user".lang AS lang, "user".biggerProfileImageURLHttps AS biggerProfileImageURLHttps,
         row_number() OVER (PARTITION BY "user".id ORDER BY id DESC,
             "user".statusesCount DESC NULLS LAST, "user".followersCount DESC NULLS LAST,
             "user".favouritesCount DESC NULLS LAST, "user".friendsCount DESC NULLS LAST,
             "user".name ASC NULLS LAST, "user".screenName ASC NULLS LAST,
             "user".location ASC NULLS LAST, "user".description ASC NULLS LAST,
             "user".lang ASC NULLS LAST, "user".biggerProfileImageURLHttps ASC NULLS LAST) AS rn
  FROM posts WHERE {where}"user" IS NOT NULL AND "user".id IS NOT NULL
) WHERE rn = 1"""


USER_PROFILES_SQL = user_profiles_sql()

_TAGS_CTE = """
WITH rows AS (SELECT DISTINCT id, hashtagEntities FROM posts),
tags AS (
  SELECT id, hashtagEntities,
         list_filter(list_transform(hashtagEntities, lambda e: lower(e.text)), lambda t: t IS NOT NULL) AS tags
  FROM rows
),
pos AS (
  SELECT id, hashtagEntities, tags, unnest(range(1, len(tags) + 1)) AS i FROM tags
),
pairs AS (
  SELECT least(tags[i], tags[j]) AS tag_a, greatest(tags[i], tags[j]) AS tag_b
  FROM (SELECT tags, i, unnest(range(i + 1, len(tags) + 1)) AS j FROM pos)
)"""

RELATED_HASHTAGS_SQL = _TAGS_CTE + """
SELECT tag_a, tag_b, count(*)::BIGINT AS n FROM pairs GROUP BY tag_a, tag_b HAVING count(*) >= 3"""

USER_HASHTAGS_SQL = """
WITH rows AS (SELECT DISTINCT id, "user".screenName AS screen_name, hashtagEntities FROM posts),
uses AS (SELECT screen_name, lower(unnest(hashtagEntities).text) AS tag FROM rows WHERE screen_name IS NOT NULL)
SELECT screen_name, tag, count(*)::BIGINT AS n FROM uses WHERE tag IS NOT NULL
GROUP BY screen_name, tag HAVING count(*) >= 3"""

MENTION_PAIRS_SQL = """
WITH rows AS (SELECT DISTINCT id, "user".screenName AS screen_name, userMentionEntities FROM posts),
uses AS (SELECT screen_name, unnest(userMentionEntities).screenName AS mentioned FROM rows WHERE screen_name IS NOT NULL)
SELECT screen_name, mentioned, count(*)::BIGINT AS n FROM uses WHERE mentioned IS NOT NULL
GROUP BY screen_name, mentioned HAVING count(*) >= 3"""

TOP_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, item ASC) AS INTEGER) AS rank, item, n
FROM ({_frequent_sql("SELECT lower(unnest(hashtagEntities).text) AS item FROM dp", 1, 1)})
ORDER BY n DESC, item ASC LIMIT 20"""

HASHTAG_REPORT_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, item ASC) AS position,
       CAST(n AS VARCHAR) || chr(9) || translate(item, chr(9) || chr(10) || chr(13), '   ') AS line
FROM ({HASHTAG_COUNTS_SQL})"""

RELATED_HASHTAGS_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY tag_a DESC, tag_b DESC) AS position,
       translate(tag_a, chr(9) || chr(10) || chr(13), '   ') || chr(9) ||
       translate(tag_b, chr(9) || chr(10) || chr(13), '   ') || chr(9) || CAST(n AS VARCHAR) AS line
FROM ({RELATED_HASHTAGS_SQL})"""


# Jobs that write their outputs.

def write_report_file(report: DataFrame, path: str) -> None:
    """One report as a single ordered part file of ``n<TAB>item`` lines (fails if ``path`` exists)."""
    write_lines(report, report_line(report), path, order=report_order(), one_file=True)


def write_reports(reports: DataFrame, target: str) -> None:
    """Write ``(report, item, n)`` as ``n<TAB>item`` lines, one folder per report
    (``target/report=<name>``), count descending then item ascending.

    One range-partitioned write covers all reports: each task writes one
    slice of the global order, so no report is funnelled through one task and
    the part files of a folder read in order."""
    order = [F.col("report"), F.col("n").desc(), F.col("item").asc()]
    lines = reports.repartitionByRange(*order).sortWithinPartitions(*order)
    (
        lines.select("report", report_line(lines).alias("value"))
        .write.mode("errorifexists")
        .partitionBy("report")
        .text(target)
    )


def post_statistics_job_of(posts: DataFrame, target: str, min_occurs: int = 2, min_length: int = 3,
                           export: bool = False) -> DataFrame:
    """All post reports from one de-duplicated post table.

    The distinct table feeds one aggregation that computes all nine reports
    together (one shuffle), materialised once; the reports are written by one
    ordered write under ``target/reports`` and returned as ``(report, item,
    n)``. Latest profiles go to ``target/users_details``; the cleaned text
    export to ``target/posts`` only when asked. Each folder must not exist yet."""
    reports = materialize(all_reports_of(distinct_posts_of(posts), min_occurs, min_length))
    write_reports(reports, f"{target}/reports")
    write_tsv(user_profiles_of(posts), f"{target}/users_details", PROFILE_COLUMNS)
    if export:
        write_tsv(export_posts_of(posts), f"{target}/posts", ["text", "screenName", "id"])
    return reports


def post_statistics_job(spark: SparkSession, root: str, target: str | None = None, min_occurs: int = 2,
                        min_length: int = 3, export: bool = False) -> DataFrame:
    """Nine post frequency reports, latest user profiles and an optional text export."""
    target = target or scratch_path(spark, "post_statistics_job")
    return post_statistics_job_of(load_posts(spark, root), target, min_occurs, min_length, export)


def post_files_job(spark: SparkSession, pattern: str, target: str, min_occurs: int = 2,
                   min_length: int = 3, export: bool = False) -> DataFrame:
    """The statistics job over raw captures: JSON lines, plain or gzip, in all files that match ``pattern``.

    Lines that are not one JSON object go to ``target/rejects``. Captures are
    parsed once into a stored table, which all outputs share."""
    lines = spark.read.text(pattern).select(F.col("value").alias("line"))
    parsed = materialize(with_json_record(lines, POSTS_SCHEMA).withColumn("line", F.when(~F.col("ok"), F.col("line"))))
    parsed.where(~F.col("ok")).select("line").write.mode("errorifexists").parquet(f"{target}/rejects")
    return post_statistics_job_of(parsed.where("ok").select("record.*"), target, min_occurs, min_length, export)


def related_hashtags_job_of(posts: DataFrame, target: str, min_occurs: int = 3) -> DataFrame:
    """Write ``tag_a<TAB>tag_b<TAB>n`` lines to ``target/related_hashtags``, both tags
    descending; the order runs across the part files, each written by its own task."""
    pairs = materialize(related_hashtags_of(posts, min_occurs))
    write_lines(pairs, pair_line("tag_a", "tag_b"), f"{target}/related_hashtags", order=pair_order())
    return pairs


def related_hashtags_job(spark: SparkSession, root: str, target: str | None = None, min_occurs: int = 3) -> DataFrame:
    """The hashtag co-occurrence report, written with its threshold."""
    target = target or scratch_path(spark, "related_hashtags_job")
    return related_hashtags_job_of(load_posts(spark, root), target, min_occurs)


def user_hashtags_job_of(posts: DataFrame, target: str, min_occurs: int = 3) -> DataFrame:
    """Write ``screen_name<TAB>tag<TAB>n`` lines to ``target/users_hashtags``, both keys descending."""
    uses = materialize(user_hashtags_of(posts, min_occurs))
    write_lines(uses, pair_line("screen_name", "tag"), f"{target}/users_hashtags",
                order=pair_order("screen_name", "tag"))
    return uses


def user_hashtags_job(spark: SparkSession, root: str, target: str | None = None, min_occurs: int = 3) -> DataFrame:
    """How often each author used each hashtag, written above a threshold."""
    target = target or scratch_path(spark, "user_hashtags_job")
    return user_hashtags_job_of(load_posts(spark, root), target, min_occurs)


def hashtag_components_of(posts: DataFrame, min_occurs: int = 3) -> DataFrame:
    """Tags connected through pairs that co-occur at least ``min_occurs`` times;
    each tag with the smallest tag of its group and the group's size."""
    pairs = related_hashtags_of(posts, min_occurs).where(F.col("tag_a") != F.col("tag_b"))
    comps = connected_components(pairs, "tag_a", "tag_b")
    return comps.select(F.col("node").alias("tag"), "component", F.col("size").cast("bigint"))


def hashtag_components(spark: SparkSession, root: str, min_occurs: int = 3) -> DataFrame:
    """Groups of hashtags connected through frequent co-occurrence."""
    return hashtag_components_of(load_posts(spark, root), min_occurs)


HASHTAG_COMPONENTS_SQL = f"""
WITH RECURSIVE pairs AS ({RELATED_HASHTAGS_SQL}),
e AS (SELECT tag_a AS a, tag_b AS b FROM pairs WHERE tag_a <> tag_b
      UNION SELECT tag_b, tag_a FROM pairs WHERE tag_a <> tag_b),
reach(src, dst) AS (
  SELECT DISTINCT a, a FROM e
  UNION
  SELECT reach.src, e.b FROM reach JOIN e ON reach.dst = e.a
)
SELECT src AS tag, min(dst) AS component, count(*) AS size FROM reach GROUP BY src"""

_REPORT_SQL = {
    "days": POSTS_BY_DAY_SQL, "hashtags": HASHTAG_COUNTS_SQL, "langs": LANGUAGE_COUNTS_SQL,
    "reply_to_user": REPLY_COUNTS_SQL, "sources": CLIENT_COUNTS_SQL, "words": WORD_COUNTS_SQL,
    "users_mentions": MENTION_COUNTS_SQL, "media": MEDIA_COUNTS_SQL, "users": AUTHOR_COUNTS_SQL,
}
POST_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, item, n FROM ({sql})" for name, sql in _REPORT_SQL.items()
)
