"""Parse one-element XML lines into named child texts.

Spark's ``from_xml`` keeps the raw markup of mixed content and accepts text
after the root element, so it cannot tell a well-formed item from a line with
trailing junk or give a child's full text content. This Arrow-batched pandas
UDF runs the standard library's expat parser once per line and returns only
plain strings; every other step (de-duplication, cleaning, dates, counting)
stays in native Spark expressions.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A line that begins and ends with an element: no comment, declaration or document type beside it.
ONE_ELEMENT = re.compile(r"\A\s*<[^?!](?s:.*)(?:/>|</[^<>]*>)\s*\Z")

# Children read from a news item, by name.
ITEM_CHILDREN = ["title", "link", "description", "pubDate", "rss_source", "rss_language", "rss_category"]

PARSED_ITEM_TYPE = T.StructType(
    [T.StructField("ok", T.BooleanType(), False)]
    + [T.StructField(name, T.StringType()) for name in ITEM_CHILDREN]
)


def parse_item(line: str | None) -> tuple:
    """``(ok, child texts...)``: ok when the line is exactly one XML element
    (surrounding whitespace allowed); each child text is the whole text of the
    first direct child of that name, '' when missing or empty."""
    if line is None or not ONE_ELEMENT.search(line):
        return (False,) + (None,) * len(ITEM_CHILDREN)
    try:
        root = ET.fromstring(line)
    except ET.ParseError:
        return (False,) + (None,) * len(ITEM_CHILDREN)
    texts = []
    for name in ITEM_CHILDREN:
        child = root.find(name)
        texts.append("" if child is None else "".join(child.itertext()))
    return (True, *texts)


@F.pandas_udf(PARSED_ITEM_TYPE)
def _parse_items(lines: pd.Series) -> pd.DataFrame:
    rows = [parse_item(line) for line in lines]
    return pd.DataFrame(rows, columns=["ok"] + ITEM_CHILDREN)


# Marked non-deterministic only so the optimizer evaluates it where it is
# written (after de-duplication) instead of copying it into pushed-down filters.
_parse_items_once = _parse_items.asNondeterministic()


def parse_xml_item(line: Column | str) -> Column:
    """Struct of ``ok`` and the seven item children of an XML line."""
    return _parse_items_once(F.col(line) if isinstance(line, str) else line)
