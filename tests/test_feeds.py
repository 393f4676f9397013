"""Feed queries against a plain-Python version built on xml.dom.minidom."""

import datetime as dt
import os
import re
from collections import Counter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pandas as pd
import pytest

from tidepool.plans import feeds
from tests.compare import norm, spark_rows

MONTHS = {m: i + 1 for i, m in enumerate(
    ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"])}


def _text(node):
    out = []
    for c in node.childNodes:
        if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE):
            out.append(c.data)
        elif c.nodeType == c.ELEMENT_NODE:
            out.append(_text(c))
    return "".join(out)


def _child(root, name):
    for c in root.childNodes:
        if c.nodeType == c.ELEMENT_NODE and c.tagName == name:
            return _text(c)
    return ""


def _date(raw, file_date):
    s = raw[5:16].strip(" ")
    if s == "":
        return file_date
    m = re.fullmatch(r"(\d{1,2}) ([A-Za-z]{3}) (\d{4})", s)
    if not m or m.group(2).lower() not in MONTHS:
        return None
    try:
        return dt.date(int(m.group(3)), MONTHS[m.group(2).lower()], int(m.group(1)))
    except ValueError:
        return None


def _blank(s):
    return re.sub("[\t\n'\"]", " ", s)


def brute_items(root):
    df = pd.read_parquet(os.path.join(root, "feed_lines.parquet")).drop_duplicates(["file_date", "line"])
    items, rejects = [], []
    for fd, line in zip(df.file_date, df.line):
        fd = fd.date() if hasattr(fd, "date") else fd
        try:
            doc = minidom.parseString(line.encode("utf-8"))
        except (ExpatError, ValueError):
            rejects.append((fd, line))
            continue
        r = doc.documentElement
        items.append((fd, _child(r, "rss_language"), _child(r, "rss_source"), _child(r, "rss_category"),
                      _date(_child(r, "pubDate"), fd), _blank(_child(r, "title")), _child(r, "link"),
                      _blank(re.sub(r"<[^>]*>", "", _child(r, "description")))))
    return items, rejects


@pytest.fixture()
def brute(root):
    return brute_items(root)


def test_feed_items(spark, root, brute):
    assert spark_rows(feeds.feed_items(spark, root)) == Counter(norm(r) for r in brute[0])


def test_feed_rejects(spark, root, brute):
    assert spark_rows(feeds.feed_rejects(spark, root)) == Counter(norm(r) for r in brute[1])


@pytest.mark.parametrize("report,pos", [("language", 1), ("source", 2), ("category", 3), ("pubDate", 4)])
def test_feed_reports(spark, root, brute, report, pos):
    query = {"language": feeds.feed_language_counts, "source": feeds.feed_source_counts,
             "category": feeds.feed_category_counts, "pubDate": feeds.feed_date_counts}[report]
    want = Counter()
    for r in brute[0]:
        v = r[pos]
        want[v.isoformat() if isinstance(v, dt.date) else v] += 1
    assert spark_rows(query(spark, root)) == Counter(norm((k, n)) for k, n in want.items())


def test_export_news_has_seven_fields(spark, root, brute):
    lines = [r.line for r in feeds.export_news(spark, root).collect()]
    assert len(lines) == len(brute[0])
    assert all(line.count("\t") == 6 and "\n" not in line and "\r" not in line for line in lines)


def test_source_daily_trend(spark, root, brute):
    per_day = Counter((r[2], r[4]) for r in brute[0] if r[4] is not None)
    want = Counter()
    for source in {s for s, _ in per_day}:
        days = sorted(d for s, d in per_day if s == source)
        prev = (None, None)
        for d in days:
            want[norm((source, d, per_day[(source, d)], prev[0], prev[1]))] += 1
            prev = (d, per_day[(source, d)])
    assert spark_rows(feeds.feed_source_daily_trend(spark, root)) == want


def test_feed_day_lines_for_a_given_day(spark, root):
    import os
    lines = pd.read_parquet(os.path.join(root, "feed_lines.parquet"))
    day = sorted(lines.file_date.unique())[3]
    day = day.date() if hasattr(day, "date") else day
    want = Counter((day, line) for line in set(lines[lines.file_date == day].line))
    got = feeds.feed_day_lines(spark, root, day)
    assert spark_rows(got) == Counter(norm(k) for k in want.elements())
