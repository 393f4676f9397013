"""Command line for the writing jobs: ``python -m tidepool <job> --root ... --target ...``
(or the same arguments after ``spark-submit tidepool/cli.py``).

``--root`` is a folder of ``<table>.parquet`` files. Jobs whose names end in ``-files`` start
from raw files instead, plain or gzip, which ``--source`` names. ``--target`` receives the
outputs and must not hold them yet (jobs refuse to overwrite), except for the
backfill, which replaces the days it processes.
"""

from __future__ import annotations

import argparse
import datetime as dt

from tidepool.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidepool")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, source: str | None = None) -> argparse.ArgumentParser:
        j = sub.add_parser(name, help=help_text)
        if source:
            j.add_argument("--source", required=True, help=source)
        else:
            j.add_argument("--root", required=True, help="folder of <table>.parquet inputs")
        j.add_argument("--target", required=True, help="output folder")
        return j

    for j in (
        job("post-stats", "nine post reports, latest profiles and an optional text export"),
        job("post-files", "the same from raw captures", "path or pattern of JSON-line files"),
    ):
        j.add_argument("--min-occurs", type=int, default=2)
        j.add_argument("--min-length", type=int, default=3)
        j.add_argument("--posts", action="store_true", help="also export the cleaned post texts")
    job("related-hashtags", "hashtag co-occurrence report").add_argument("--min-occurs", type=int, default=3)
    job("user-hashtags", "author x hashtag report").add_argument("--min-occurs", type=int, default=3)
    for j in (job("daily-feed", "one day's news-feed items"), job("daily-feed-files", "one day's news-feed file", "folder of yyyy/mm/dd.gz files")):
        j.add_argument("--day", type=dt.date.fromisoformat, default=None, help="default: yesterday (UTC)")
    job("feed-backfill", "the daily feed job for every day present")
    job("brands", "brand coverage and the brand dictionary")
    job("brand-files", "the same from raw catalogue files", "folder with one folder per feed").add_argument(
        "--sep", action="append", required=True, metavar="FEED=SEP", help="a feed and its delimiter; repeat for each feed")
    job("offers", "both shops' offers cleaned into one table")
    job("offer-files", "the same from raw JSON-line files", "folder with one folder per shop")
    job("tyres", "one catalogue of tyres from all offers")
    job("stories", "news stories and the outlets that carry them")
    job("brand-mentions", "catalogue brands named in posts and news each day")
    job("profiles-upsert", "merge one day's posts into a stored profile table").add_argument(
        "--day", type=dt.date.fromisoformat, required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"tidepool-{args.job}")
    from tidepool.plans import catalog, feeds, posts, profiles, stories, tyres

    if args.job == "post-stats":
        posts.post_statistics_job(spark, args.root, args.target, args.min_occurs, args.min_length, args.posts)
    elif args.job == "post-files":
        posts.post_files_job(spark, args.source, args.target, args.min_occurs, args.min_length, args.posts)
    elif args.job == "related-hashtags":
        posts.related_hashtags_job(spark, args.root, args.target, args.min_occurs)
    elif args.job == "user-hashtags":
        posts.user_hashtags_job(spark, args.root, args.target, args.min_occurs)
    elif args.job == "daily-feed":
        feeds.daily_feed_job(spark, args.root, args.day, args.target)
    elif args.job == "daily-feed-files":
        feeds.daily_feed_files_job(spark, args.source, args.target, args.day)
    elif args.job == "feed-backfill":
        feeds.feed_backfill_job(spark, args.root, args.target)
    elif args.job == "brands":
        catalog.brand_feed_job(spark, args.root, args.target)
    elif args.job == "brand-files":
        formats = spark.createDataFrame([tuple(x.split("=", 1)) for x in args.sep], "feed string, sep string")
        catalog.brand_files_job(spark, args.source, formats, args.target)
    elif args.job == "offer-files":
        catalog.offer_files_job(spark, args.source, args.target)
    elif args.job == "tyres":
        tyres.tyre_catalogue_job(spark, args.root, args.target)
    elif args.job == "stories":
        stories.news_story_job(spark, args.root, args.target)
    elif args.job == "brand-mentions":
        stories.brand_monitor_job(spark, args.root, args.target)
    elif args.job == "offers":
        catalog.offer_cleaning_job(spark, args.root, args.target)
    elif args.job == "profiles-upsert":
        all_posts = posts.load_posts(spark, args.root)
        profiles.upsert_profiles(spark, args.target, profiles.posts_of_day(all_posts, args.day))


if __name__ == "__main__":
    main()
