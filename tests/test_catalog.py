import pytest

from tidepool.plans import catalog
from tests.compare import assert_same

CASES = [
    ("brand_values", catalog.brand_values, catalog.BRAND_VALUES_SQL),
    ("feed_brand_sets", catalog.feed_brand_sets, catalog.FEED_BRAND_SETS_SQL),
    ("brand_coverage", catalog.brand_coverage, catalog.BRAND_COVERAGE_SQL),
    ("top_brand_coverage", catalog.top_brand_coverage, catalog.TOP_BRAND_COVERAGE_SQL),
    ("brand_dictionary", catalog.brand_dictionary, catalog.BRAND_DICTIONARY_SQL),
    ("brand_dictionary_lines", catalog.brand_dictionary_lines, catalog.BRAND_DICTIONARY_LINES_SQL),
    ("catalog_feed_profile", catalog.catalog_feed_profile, catalog.CATALOG_FEED_PROFILE_SQL),
    ("offer_records", catalog.offer_records, catalog.OFFER_RECORDS_SQL),
    ("offer_rejects", catalog.offer_rejects, catalog.OFFER_REJECTS_SQL),
    ("normalize_offers", catalog.normalize_offers, catalog.NORMALIZE_OFFERS_SQL),
    ("normalize_attribute_offers", catalog.normalize_attribute_offers, catalog.NORMALIZE_ATTRIBUTE_OFFERS_SQL),
    ("normalize_size_text_offers", catalog.normalize_size_text_offers, catalog.NORMALIZE_SIZE_TEXT_OFFERS_SQL),
    ("product_titles", catalog.product_titles, catalog.PRODUCT_TITLES_SQL),
    ("offer_cleaning_job", catalog.offer_cleaning_job, catalog.OFFER_CLEANING_SQL),
    ("offer_brand_coverage", catalog.offer_brand_coverage, catalog.OFFER_BRAND_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_catalog_query_matches_sql(spark, root, con, name, query, sql):
    assert_same(query(spark, root), con, sql)


def test_brand_values_match_python_csv(spark, root):
    import csv
    import os

    import pandas as pd
    lines = pd.read_parquet(os.path.join(root, "brand_lines.parquet"))
    formats = pd.read_parquet(os.path.join(root, "feed_formats.parquet"))
    seps = dict(zip(formats.feed, formats.sep))
    headers = {r.file: next(csv.reader([r.line], delimiter=seps[r.feed]))
               for r in lines[lines.line_no == 1].itertuples()}
    want = {}
    for r in lines[(lines.line_no > 1) & (lines.line != "")].itertuples():
        row = next(csv.reader([r.line], delimiter=seps[r.feed]))
        header = headers.get(r.file, [])
        i = header.index("Hersteller") if "Hersteller" in header else None
        value = row[i] if i is not None and i < len(row) else None
        want[(r.file, r.line_no)] = value if value != "" else None
    got = {(r.file, r.line_no): r.brand for r in catalog.brand_values(spark, root).collect()}
    assert got == want


def test_offer_records_match_python_json(spark, root):
    import json
    import os

    import pandas as pd
    lines = pd.read_parquet(os.path.join(root, "offer_lines.parquet"))
    keys = ["id", "ean", "brand", "size", "price", "product", "description", "season", "stock"]
    want = []
    for shop, line in zip(lines.shop, lines.line):
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict):
            want.append((shop, *[None if obj.get(k) is None else str(obj.get(k)) for k in keys]))
    got = [tuple(r) for r in catalog.offer_records(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
