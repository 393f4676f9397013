"""Physical plans: no Python outside XML parsing, no pair-producing joins, broadcast lookups,
filters and column pruning reaching the Parquet scan."""

import os

import pytest

from tidepool.plans import catalog, feeds, posts


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture()
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("query", [ catalog.brand_values])
def test_lookups_are_broadcast(spark, sf, capsys, query):
    plan = plan_of(query(spark, sf), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_feed_parse_runs_once_after_deduplication(spark, sf, capsys):
    plan = plan_of(feeds.feed_items(spark, sf), capsys)
    assert plan.count("ArrowEvalPython (") == 1
    assert plan.index("ArrowEvalPython") < plan.index("HashAggregate")


def test_scans_read_only_needed_columns(spark, sf, capsys):
    plan = plan_of(posts.user_profiles(spark, sf), capsys)
    assert "ReadSchema: struct<id:bigint,user:struct<" in plan and "hashtagEntities" not in plan
    plan = plan_of(catalog.brand_values(spark, sf), capsys)
    assert "GreaterThan(line_no,1)" in plan
    plan = plan_of(feeds.feed_day_lines(spark, sf), capsys)
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date," in plan
