"""A stored table of latest user profiles, updated in place one day at a time.

The table is Parquet partitioned by a hash bucket of ``user_id``. A merge
picks each batch user's winner, reads only the stored buckets that hold batch
users (partition pruning), picks the winner again over old and new rows with
the same rule as ``user_profiles``, materialises the result in the checkpoint
folder and overwrites just those buckets (dynamic partition overwrite).
Merging is idempotent: rerunning the same day leaves the table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.dates import epoch_ms_to_day
from tidepool.operators.lookup import small_side
from tidepool.plans.posts import (
    PROFILE_COLUMNS,
    clean_profile_strings,
    latest_profiles,
    load_posts,
    profile_rows_of,
    user_profiles_sql,
)
from tidepool.session import materialize, scratch_path
from tidepool.sources.tables import read_if_there

DEFAULT_BUCKETS = 64


def _bucketed(profiles: DataFrame, buckets: int) -> DataFrame:
    return profiles.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int"))


def upsert_profiles(spark: SparkSession, table: str, batch_posts: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge the latest profiles of ``batch_posts`` into the table at ``table``.

    A batch user replaces the stored row when its post is newer, or equally new
    and preferred by the profile tie rule; other users stay as they are and
    new users are added. Strings are stored as captured, so that later ties compare
    what a full run would; the returned table has them cleaned."""
    batch = _bucketed(latest_profiles(profile_rows_of(batch_posts)).select(*PROFILE_COLUMNS), buckets)
    stored = read_if_there(spark, table)
    if stored is None:
        merged = batch
    else:
        touched = batch.select("bucket").distinct()
        old = stored.join(small_side(touched, buckets), "bucket", "left_semi").select(*batch.columns)
        merged = latest_profiles(old.unionByName(batch), keep=["bucket"]).select(*batch.columns)
    merged = materialize(merged)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table)
    )
    return clean_profile_strings(spark.read.parquet(table)).select(*PROFILE_COLUMNS)


def posts_of_day(posts: DataFrame, day: dt.date) -> DataFrame:
    return posts.where(epoch_ms_to_day("createdAt") == F.lit(day))


def posts_before(posts: DataFrame, day: dt.date) -> DataFrame:
    return posts.where(epoch_ms_to_day("createdAt") < F.lit(day))


def latest_post_day(posts: DataFrame) -> dt.date | None:
    return posts.where(F.col("createdAt").isNotNull()).select(F.max(epoch_ms_to_day("createdAt"))).first()[0]


def user_profiles_upsert(spark: SparkSession, root: str, day: dt.date | str | None = None,
                         table: str | None = None) -> DataFrame:
    """Store the profiles of all posts before ``day`` (default: the last day with
    posts), then merge that day's posts into the stored table."""
    posts = load_posts(spark, root).where(F.col("createdAt").isNotNull())
    day = dt.date.fromisoformat(day) if isinstance(day, str) else (day or latest_post_day(posts))
    table = table or scratch_path(spark, "user_profiles")
    upsert_profiles(spark, table, posts_before(posts, day))
    return upsert_profiles(spark, table, posts_of_day(posts, day))


# Reference SQL (DuckDB): merging the last day into the profiles of all earlier days
# gives the profiles of every post that has a creation time.
USER_PROFILES_UPSERT_SQL = user_profiles_sql("createdAt IS NOT NULL")
