"""Accounts behind the posts: who is listened to, and how profiles changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.text import blank_characters
from tidepool.operators.asof import as_of
from tidepool.operators.influence import influence_scores
from tidepool.plans.posts import PROFILE_STRINGS, latest_profiles, load_posts, profile_rows_of
from tidepool.session import materialize

HISTORY_COLUMNS = ["user_id", "from_post_id", "to_post_id", *PROFILE_STRINGS, "followers_from", "followers_to"]


def mention_votes_of(posts: DataFrame) -> DataFrame:
    """``(src, dst, n)``: how often each account mentions each other one, over distinct
    (id, author, mentions) rows; accounts do not vote for themselves."""
    rows = posts.select("id", F.col("user.id").alias("src"), "userMentionEntities").distinct()
    votes = rows.select("src", F.explode("userMentionEntities.id").alias("dst"))
    return votes.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def author_influence_of(posts: DataFrame) -> DataFrame:
    """Mentions received and influence score of every account that mentions or is mentioned."""
    votes = materialize(mention_votes_of(posts))
    received = votes.groupBy(F.col("dst").alias("node")).agg(F.sum("n").alias("mentions"))
    return influence_scores(votes).join(received, "node", "left").select(
        F.col("node").alias("user_id"), F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"), "score")


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Accounts scored by who mentions them; mentions by influential accounts weigh more."""
    return author_influence_of(load_posts(spark, root))


def merge_periods(periods: DataFrame, by: list[str]) -> DataFrame:
    """Join neighbouring periods of equal profile, in post order, within each ``by`` group."""
    in_order = Window.partitionBy(*by).orderBy("from_post_id")
    profile = F.struct(*PROFILE_STRINGS)
    starts = periods.withColumn("_starts", (~F.lag(profile).over(in_order).eqNullSafe(profile)).cast("int"))
    merged = starts.withColumn("_period", F.sum("_starts").over(in_order)).groupBy(*by, "_period").agg(
        F.min_by(F.struct("from_post_id", *PROFILE_STRINGS, "followers_from"), "from_post_id").alias("first"),
        F.max_by(F.struct("to_post_id", "followers_to"), "to_post_id").alias("last"),
    )
    return merged.select(*by, "first.*", "last.*")


def profile_history_of(posts: DataFrame, slices: int = 1000) -> DataFrame:
    """One row per period in which a user's profile stayed the same, with the followers at both ends.

    The range of post ids is cut into ``slices``. Periods are found within each
    slice of a user's posts first and then joined across slices, so that an
    account with a large share of all posts is spread over many tasks."""
    rows = materialize(latest_profiles(profile_rows_of(posts), by=("user_id", "post_id")))
    lowest, highest = rows.agg(F.min("post_id"), F.max("post_id")).first()
    width = max(1, ((highest or 0) - (lowest or 0)) // slices + 1)
    single = rows.select(
        "user_id", F.floor((F.col("post_id") - F.lit(lowest or 0)) / F.lit(width)).alias("slice"),
        F.col("post_id").alias("from_post_id"), F.col("post_id").alias("to_post_id"), *PROFILE_STRINGS,
        F.col("followersCount").alias("followers_from"), F.col("followersCount").alias("followers_to"),
    )
    history = merge_periods(merge_periods(single, ["user_id", "slice"]), ["user_id"])
    return history.withColumns({c: blank_characters(F.col(c), "\n\r") for c in PROFILE_STRINGS}).select(*HISTORY_COLUMNS)


def user_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """How each user's profile changed over time."""
    return profile_history_of(load_posts(spark, root))


HOUR, DAY = 3_600_000, 86_400_000


def mention_gains_of(posts: DataFrame) -> DataFrame:
    """Every mention of another account with that account's followers at the time and at least a day later.

    Followers are known from the account's own posts; what is not known is NULL.
    Repeated captures and names repeated in a post count once."""
    author = F.col("user.id")
    mentions = posts.select(
        F.col("id").alias("post_id"), "createdAt", author.alias("author_id"), F.explode("userMentionEntities.id").alias("mentioned_id")
    ).where("createdAt is not null and author_id <> mentioned_id").distinct()
    counts = materialize(posts.select(author.alias("key"), F.col("createdAt").alias("at"), F.col("user.followersCount").alias("value")).distinct(), "followers")
    mentioned, at = F.col("mentioned_id"), F.col("createdAt")
    found = as_of(as_of(mentions, mentioned, at, counts, "before", HOUR), mentioned, at + DAY, counts, "after", HOUR, later=True)
    return found.select(
        "post_id", "author_id", "mentioned_id", F.timestamp_millis("createdAt").alias("mentioned_at"),
        F.col("before.value").alias("followers_before"), F.col("after.value").alias("followers_after"),
        F.timestamp_millis("after.at").alias("after_at"), (F.col("after.value") - F.col("before.value")).alias("gain"),
    )


def mention_gains(spark: SparkSession, root: str) -> DataFrame:
    """What each mention did for the mentioned account's followers within a day."""
    return mention_gains_of(load_posts(spark, root))


MENTION_GAINS_SQL = """
WITH m AS (
  SELECT DISTINCT id AS post_id, createdAt AS at, "user".id AS author_id, unnest(userMentionEntities).id AS mentioned_id FROM posts
), c AS (
  SELECT "user".id AS account, createdAt AS at, max("user".followersCount) AS n FROM posts
  WHERE "user".id IS NOT NULL AND createdAt IS NOT NULL AND "user".followersCount IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT m.*, c.n AS before FROM m ASOF LEFT JOIN c ON m.mentioned_id = c.account AND m.at >= c.at
  WHERE m.at IS NOT NULL AND author_id <> mentioned_id
)
SELECT post_id, author_id, mentioned_id, epoch_ms(b.at) AS mentioned_at, before AS followers_before, c.n AS followers_after,
       epoch_ms(c.at) AS after_at, c.n - before AS gain
FROM b ASOF LEFT JOIN c ON b.mentioned_id = c.account AND b.at + 86400000 <= c.at"""
