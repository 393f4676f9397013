"""Product-catalogue work: supplier brand feeds and shop offers.

Brand feeds arrive as raw lines of headered delimited files, each feed with
its own delimiter and column layout. Lines are tokenised with one native
regular expression per row (quotes honoured), each data line takes the
manufacturer column named by its own file's header, and coverage counts
de-duplicate (feed, brand) before the shuffle so a brand listed on millions
of lines ships one row per partition.

Shop offers arrive as JSON lines parsed against a declared schema; lines that
are not one JSON object are quarantined. Shop rules run before the common
upper-casing, whose rules would otherwise defeat the lower-case patterns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.catalog import (
    RETREAD_WORD,
    TITLE_NOISE,
    clean_product_title,
    csv_fields,
    csv_value,
    csv_values,
    normalize_brand,
    normalize_price,
    price_amount,
    size_flags,
    strip_label,
    upper_all,
)
from tidepool.functions.json import with_json_record
from tidepool.functions.text import canonical_key
from tidepool.operators.lookup import small_side
from tidepool.operators.ordering import top_k, with_positions
from tidepool.operators.rows import exclude_containing, require_fields
from tidepool.session import materialize, scratch_path
from tidepool.sources.files import read_headed_lines
from tidepool.sources.sinks import csv_field, write_lines
from tidepool.sources.tables import read_table

MANUFACTURER_COLUMN = "Hersteller"
MAX_HEADER_BROADCAST_ROWS = 200_000


def load_brand_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brand_lines")


def load_feed_formats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_formats")


def _with_sep(brand_lines: DataFrame, feed_formats: DataFrame) -> DataFrame:
    return brand_lines.join(small_side(feed_formats.select("feed", "sep")), "feed")


def brand_values_of(brand_lines: DataFrame, feed_formats: DataFrame, column: str = MANUFACTURER_COLUMN) -> DataFrame:
    """``(feed, file, line_no, brand)`` for each non-empty data line: the field under
    ``column`` in its file's header, unquoted, untrimmed, NULL when the line is short."""
    lines = _with_sep(brand_lines, feed_formats)
    headers = lines.where(F.col("line_no") == 1).select(
        "feed", "file", F.array_position(csv_values("line", "sep"), column).alias("pos")
    )
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit("")))
    joined = data.join(small_side(headers, MAX_HEADER_BROADCAST_ROWS), ["feed", "file"], "left")
    field = F.get(csv_fields("line", "sep"), (F.col("pos") - 1).cast("int"))
    brand = F.when(F.col("pos") > 0, csv_value(field))
    return joined.select("feed", "file", "line_no", brand.alias("brand"))


def feed_profiles_of(brand_lines: DataFrame, feed_formats: DataFrame) -> DataFrame:
    """Per feed: number of files, data rows and header columns; fails if its files
    disagree on the header instead of aligning columns by position."""
    lines = _with_sep(brand_lines, feed_formats)
    is_data = (F.col("line_no") > 1) & (F.col("line") != F.lit(""))
    per_file = lines.groupBy("feed", "file").agg(
        F.count(F.when(is_data, F.lit(1))).alias("n"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.first("sep").alias("sep"),
    )
    per_feed = per_file.groupBy("feed").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").alias("n_rows"),
        F.count_distinct("header").alias("n_headers"),
        F.min_by("header", "file").alias("header"),
        F.first("sep").alias("sep"),
    )
    columns = F.when(
        F.col("n_headers") > 1,
        F.raise_error(F.concat(F.lit("files of feed "), F.col("feed"), F.lit(" disagree on the header"))),
    ).otherwise(F.split(F.col("header"), F.concat(F.lit(r"\Q"), F.col("sep"), F.lit(r"\E")), -1))
    return per_feed.select(
        "feed", F.col("files").cast("bigint"), F.col("n_rows").cast("bigint"),
        columns.cast("array<string>").alias("columns"),
    )


def check_headers(brand_lines: DataFrame, feed_formats: DataFrame) -> None:
    """Raise when the files of a feed do not share one header line."""
    headers = brand_lines.where(F.col("line_no") == 1).groupBy("feed").agg(
        F.count_distinct("line").alias("n")
    )
    bad = [r.feed for r in headers.where(F.col("n") > 1).select("feed").limit(100).collect()]
    if bad:
        raise ValueError(f"files of feeds {sorted(bad)} disagree on the header")


def feed_brand_sets_of(values: DataFrame) -> DataFrame:
    """Distinct (feed, upper-cased untrimmed brand); NULL is one value per feed."""
    return values.select("feed", canonical_key("brand", "upper").alias("brand")).distinct()


def brand_coverage_of(values: DataFrame) -> DataFrame:
    """Number of feeds carrying each upper-cased, untrimmed brand (NULL is a group)."""
    return feed_brand_sets_of(values).groupBy("brand").agg(F.count(F.lit(1)).alias("feeds"))


def coverage_order():
    return [F.col("feeds").desc(), F.col("brand").asc_nulls_last()]


def top_brand_coverage_of(values: DataFrame, k: int = 20) -> DataFrame:
    return top_k(brand_coverage_of(values), k, coverage_order()).select("rank", "brand", "feeds")


def brand_dictionary_of(values: DataFrame) -> DataFrame:
    """Distinct brands upper-cased and stripped of spaces at both ends."""
    return values.select(canonical_key("brand", "upper", trim=True).alias("brand")).distinct()


def dictionary_order():
    return [F.col("brand").asc_nulls_first()]


def brand_dictionary_lines_of(values: DataFrame) -> DataFrame:
    lines = brand_dictionary_of(values).withColumn("line", csv_field("brand"))
    return with_positions(lines, dictionary_order()).select("position", "line")


def _brand_values(spark: SparkSession, root: str) -> DataFrame:
    return brand_values_of(load_brand_lines(spark, root), load_feed_formats(spark, root))


def brand_values(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue data line's manufacturer, exactly as parsed."""
    return _brand_values(spark, root)


def catalog_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Files, data rows and columns of each catalogue feed."""
    return feed_profiles_of(load_brand_lines(spark, root), load_feed_formats(spark, root))


def feed_brand_sets(spark: SparkSession, root: str) -> DataFrame:
    """The upper-cased manufacturer values carried by each feed."""
    return feed_brand_sets_of(_brand_values(spark, root))


def brand_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each upper-cased manufacturer, the number of feeds that carry it."""
    return brand_coverage_of(_brand_values(spark, root))


def top_brand_coverage(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` manufacturers carried by the most feeds."""
    return top_brand_coverage_of(_brand_values(spark, root), k)


def write_dictionary(dictionary: DataFrame, target: str) -> None:
    """The dictionary as headerless CSV sorted ascending under ``target/brand`` (fails if it exists)."""
    write_lines(dictionary, csv_field("brand"), f"{target}/brand", order=dictionary_order())


def brand_dictionary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Sorted distinct manufacturer names, upper-cased and trimmed; with ``target``,
    also written as headerless CSV under ``target/brand``."""
    dictionary = brand_dictionary_of(_brand_values(spark, root))
    if target is None:
        return dictionary
    dictionary = materialize(dictionary)
    write_dictionary(dictionary, target)
    return dictionary


def brand_dictionary_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The brand dictionary as numbered headerless CSV lines; with ``target``, the
    same lines are written under ``target/brand``."""
    if target is None:
        return brand_dictionary_lines_of(_brand_values(spark, root))
    dictionary = materialize(brand_dictionary_of(_brand_values(spark, root)))
    write_dictionary(dictionary, target)
    lines = dictionary.withColumn("line", csv_field("brand"))
    return with_positions(lines, dictionary_order()).select("position", "line")


def deliver_brands(values: DataFrame, target: str, show: int = 20) -> DataFrame:
    """Show the brands carried by the most feeds and write the sorted dictionary as
    headerless CSV to ``target/brand`` (fails if it exists); both follow from the
    feeds' brand sets, which are computed once."""
    sets = materialize(feed_brand_sets_of(values))
    top_brand_coverage_of(sets, show).show(show, truncate=False)
    dictionary = materialize(brand_dictionary_of(sets))
    write_dictionary(dictionary, target)
    return dictionary


def brand_feed_job_of(brand_lines: DataFrame, feed_formats: DataFrame, target: str, show: int = 20) -> DataFrame:
    """Check headers, then show brand coverage and write the dictionary (see ``deliver_brands``)."""
    check_headers(brand_lines, feed_formats)
    return deliver_brands(brand_values_of(brand_lines, feed_formats), target, show)


def brand_files_job(spark: SparkSession, source_root: str, feed_formats: DataFrame, target: str, show: int = 20) -> DataFrame:
    """The brand job over raw files: each feed's headered files lie in ``source_root/<feed>`` and
    are read with the feed's own delimiter. Files of one feed that disagree on the header make it fail."""
    values = None
    for feed in feed_formats.select("feed", "sep").collect():  # one row per feed
        header, lines = read_headed_lines(spark, f"{source_root}/{feed.feed}")
        lines = lines.select("line", F.lit(feed.sep).alias("sep"), F.lit(header).alias("header"))
        position = F.array_position(csv_values("header", "sep"), MANUFACTURER_COLUMN)
        field = F.get(csv_fields("line", "sep"), (position - 1).cast("int"))
        rows = lines.select(F.lit(feed.feed).alias("feed"), F.when(position > 0, csv_value(field)).alias("brand"))
        values = rows if values is None else values.unionByName(rows)
    return deliver_brands(values, target, show)


def brand_feed_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Brand coverage across the feeds and the written brand dictionary."""
    target = target or scratch_path(spark, "brand_feed_job")
    return brand_feed_job_of(load_brand_lines(spark, root), load_feed_formats(spark, root), target)


# Offers.

OFFER_KEYS = ["id", "ean", "brand", "size", "price", "product", "description", "season", "stock"]
ATTRIBUTE_FIELDS = ["Pneumatici Runflat:", "Pneumatici chiodati:"]
# Attribute columns of the attribute shop and their common names.
ATTRIBUTE_KEYS = {"season": "stagione", "Pneumatici Runflat:": "runflat", "Pneumatici chiodati:": "chiodabile"}
ATTRIBUTE_SHOP = "pneushop_it"
SIZE_TEXT_SHOP = "ruotaveloce_it"
# The keys each shop writes into its offer objects.
SHOP_KEYS = {
    ATTRIBUTE_SHOP: ["id", "ean", "brand", "size", "price", "product", "description", "season"] + ATTRIBUTE_FIELDS,
    SIZE_TEXT_SHOP: ["id", "ean", "brand", "size", "price", "product", "stock"],
}
LOCALE = {"country": "IT", "currency": "EUR"}


OFFER_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in OFFER_KEYS + ATTRIBUTE_FIELDS])


def load_offer_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offer_lines")


def parse_offers_of(offer_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line as ``shop``, ``line``, ``ok`` (true for exactly one JSON object) and one column
    per key; ``keep`` names further input columns to carry along."""
    parsed = with_json_record(offer_lines.select("shop", "line", *keep), OFFER_SCHEMA)
    return parsed.select("shop", "line", *keep, "ok", *[F.col("record")[k].alias(k) for k in OFFER_SCHEMA.names])


def parse_offers_by_shop(offer_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line parsed once; keys that its shop never writes are NULL."""
    parsed = parse_offers_of(offer_lines, keep)
    foreign = lambda k: [shop for shop, keys in SHOP_KEYS.items() if k not in keys]
    return parsed.select("shop", "line", *keep, "ok", *[
        F.when(~F.coalesce(F.col("shop").isin(foreign(k)), F.lit(False)), F.col(k)).alias(k) if foreign(k) else F.col(k)
        for k in OFFER_SCHEMA.names
    ])


def _records(parsed: DataFrame, extra: list[str] = ()) -> DataFrame:
    return parsed.where("ok").select("shop", *OFFER_KEYS, *extra)


def offer_records_of(offer_lines: DataFrame) -> DataFrame:
    return _records(parse_offers_of(offer_lines))


def offer_rejects_of(offer_lines: DataFrame) -> DataFrame:
    return parse_offers_of(offer_lines).where(~F.col("ok")).select("shop", "line")


def normalize_offers_of(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Common rules: required id, brand and size; upper case (but for ``keep``); brand separators;
    price text and amount."""
    upper = require_fields(records, ["id", "brand", "size"]).select(*upper_all(records.columns, keep=("shop", *keep)))
    out = upper.withColumn("brand", normalize_brand("brand")).withColumn("price", normalize_price("price"))
    out = out.withColumn("amount", price_amount("price"))
    ordered = [c for c in out.columns if c != "amount"]
    ordered.insert(ordered.index("price") + 1, "amount")
    return out.select(*ordered)


def _strip_codes(df: DataFrame) -> DataFrame:
    return df.withColumn("id", strip_label("id", "MPN: ")).withColumn("ean", strip_label("ean", "EAN: "))


def _stamp_locale(df: DataFrame) -> DataFrame:
    return df.withColumns({k: F.lit(v) for k, v in LOCALE.items()})


def attribute_shop_rules(records: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Drop retreads by description, strip code labels, stamp locale, rename
    attributes (``renames``, default ``ATTRIBUTE_KEYS``; columns absent from the
    records are ignored)."""
    kept = _strip_codes(exclude_containing(records, "description", RETREAD_WORD))
    return _stamp_locale(kept).withColumnsRenamed(ATTRIBUTE_KEYS if renames is None else renames)


def size_text_shop_rules(records: DataFrame) -> DataFrame:
    """Drop retreads by size, strip code labels, derive tyre flags from the size text, stamp locale."""
    kept = _strip_codes(exclude_containing(records, "size", RETREAD_WORD))
    return _stamp_locale(kept.select("*", *size_flags("size")))


ATTRIBUTE_COLUMNS = ["id", "ean", "brand", "size", "price", "product", "description",
                     "stagione", "runflat", "chiodabile", "country", "currency"]
SIZE_TEXT_COLUMNS = ["id", "ean", "brand", "size", "price", "product", "stock",
                     "mfs", "xl", "studded", "studdable", "country", "currency"]
CLEAN_OFFER_COLUMNS = ["shop", "id", "ean", "brand", "size", "price", "amount", "product", "country", "currency"]


def _shop(parsed: DataFrame, shop: str, extra: list[str] = ()) -> DataFrame:
    return _records(parsed.where(F.col("shop") == shop), extra)


def normalize_attribute_offers_of(offer_lines: DataFrame) -> DataFrame:
    records = _shop(parse_offers_of(offer_lines), ATTRIBUTE_SHOP, ATTRIBUTE_FIELDS)
    return attribute_shop_rules(records).select(*ATTRIBUTE_COLUMNS)


def normalize_size_text_offers_of(offer_lines: DataFrame) -> DataFrame:
    records = _shop(parse_offers_of(offer_lines), SIZE_TEXT_SHOP)
    return size_text_shop_rules(records).select(*SIZE_TEXT_COLUMNS)


def product_titles_of(records: DataFrame) -> DataFrame:
    return records.select("shop", "id", "product", clean_product_title("product").alias("title"))


def clean_offers_of(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shop rules, then the common rules, then clean product titles: one offer table from one pass.

    Each shop names retreads in a text of its own; offers of other shops have
    neither retread marks nor code labels."""
    shop = F.col("shop")
    retread_text = F.when(shop == ATTRIBUTE_SHOP, F.col("description")).when(shop == SIZE_TEXT_SHOP, F.col("size"))
    marked = _records(parsed, keep).withColumn("_retread_text", retread_text.otherwise(F.lit("")))
    kept = exclude_containing(marked, "_retread_text", RETREAD_WORD)
    labelled = shop.isin(ATTRIBUTE_SHOP, SIZE_TEXT_SHOP)
    stripped = kept.withColumns({
        "id": F.when(labelled, strip_label("id", "MPN: ")).otherwise(F.col("id")),
        "ean": F.when(labelled, strip_label("ean", "EAN: ")).otherwise(F.col("ean")),
    })
    fields = _stamp_locale(stripped).select(*keep, *[c for c in CLEAN_OFFER_COLUMNS if c != "amount"])
    common = normalize_offers_of(fields, keep)
    return common.withColumn("product", clean_product_title("product")).select(*keep, *CLEAN_OFFER_COLUMNS)


def offer_cleaning_job_of(offer_lines: DataFrame, target: str) -> DataFrame:
    """Parse each shop's lines once against its declared keys, quarantine bad
    lines to ``target/rejects`` and write the cleaned offers to
    ``target/offers`` (Parquet); returns the written offers."""
    parsed = materialize(parse_offers_by_shop(offer_lines))
    parsed.where(~F.col("ok")).select("shop", "line").write.mode("errorifexists").parquet(f"{target}/rejects")
    clean_offers_of(parsed).write.mode("errorifexists").parquet(f"{target}/offers")
    return offer_lines.sparkSession.read.parquet(f"{target}/offers")


def offer_records(spark: SparkSession, root: str) -> DataFrame:
    """Both shops' JSON offer lines as typed columns."""
    return offer_records_of(load_offer_lines(spark, root))


def offer_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Offer lines that are not one JSON object."""
    return offer_rejects_of(load_offer_lines(spark, root))


def normalize_offers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning common to all shops, with a numeric amount."""
    return normalize_offers_of(offer_records(spark, root))


def normalize_attribute_offers(spark: SparkSession, root: str) -> DataFrame:
    """Rules of the shop with attribute columns."""
    return normalize_attribute_offers_of(load_offer_lines(spark, root))


def normalize_size_text_offers(spark: SparkSession, root: str) -> DataFrame:
    """Rules of the shop that writes attributes into the size text."""
    return normalize_size_text_offers_of(load_offer_lines(spark, root))


def product_titles(spark: SparkSession, root: str) -> DataFrame:
    """Clean tyre product titles."""
    return product_titles_of(offer_records(spark, root))


def offer_cleaning_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Both shops' offers cleaned into one written table, bad lines quarantined."""
    target = target or scratch_path(spark, "offer_cleaning_job")
    return offer_cleaning_job_of(load_offer_lines(spark, root), target)


def offer_files_job(spark: SparkSession, source_root: str, target: str,
                    shops: tuple[str, ...] = (ATTRIBUTE_SHOP, SIZE_TEXT_SHOP)) -> DataFrame:
    """The offer job over raw JSON-line files, plain or gzip, one folder ``source_root/<shop>`` per shop."""
    lines = None
    for shop in shops:
        found = spark.read.text(f"{source_root}/{shop}").select(F.lit(shop).alias("shop"), F.col("value").alias("line"))
        lines = found if lines is None else lines.unionByName(found)
    return offer_cleaning_job_of(lines, target)


# Reference SQL (DuckDB) for the catalogue queries.
def _unquote_sql(f: str) -> str:
    return (f"CASE WHEN {f} LIKE '\"%\"' AND length({f}) >= 2 THEN replace(substring({f}, 2, length({f}) - 2), '\"\"', '\"') "
            f"WHEN {f} = '' THEN NULL ELSE {f} END")


_BRAND_VALUES_CTE = f"""
WITH l AS (SELECT b.feed, b.file, b.line_no, b.line, f.sep FROM brand_lines b JOIN feed_formats f ON b.feed = f.feed),
t AS (
  SELECT feed, file, line_no, line,
         CASE sep WHEN ';' THEN regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1)
                  WHEN '|' THEN regexp_extract_all('|' || line, '\\|("(?:[^"]|"")*"|[^|]*)', 1)
                  ELSE regexp_extract_all(chr(9) || line, '\\t("(?:[^"]|"")*"|[^\\t]*)', 1) END AS raw
  FROM l
),
h AS (
  SELECT file, list_position(list_transform(raw, lambda f: {_unquote_sql('f')}), 'Hersteller') AS pos
  FROM t WHERE line_no = 1
),
v AS (
  SELECT t.feed, t.file, t.line_no, CASE WHEN h.pos > 0 THEN {_unquote_sql('t.raw[h.pos]')} END AS brand
  FROM t LEFT JOIN h ON t.file = h.file WHERE t.line_no > 1 AND t.line <> ''
)"""

BRAND_VALUES_SQL = _BRAND_VALUES_CTE + "\nSELECT * FROM v"
FEED_BRAND_SETS_SQL = _BRAND_VALUES_CTE + "\nSELECT DISTINCT feed, upper(brand) AS brand FROM v"
BRAND_COVERAGE_SQL = _BRAND_VALUES_CTE + """
SELECT brand, count(*) AS feeds FROM (SELECT DISTINCT feed, upper(brand) AS brand FROM v) GROUP BY brand"""
TOP_BRAND_COVERAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY feeds DESC, brand ASC NULLS LAST) AS INTEGER) AS rank, brand, feeds
FROM ({BRAND_COVERAGE_SQL}) ORDER BY feeds DESC, brand ASC NULLS LAST LIMIT 20"""
BRAND_DICTIONARY_SQL = _BRAND_VALUES_CTE + "\nSELECT DISTINCT trim(upper(brand), ' ') AS brand FROM v"
BRAND_DICTIONARY_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY brand ASC NULLS FIRST) AS position,
       CASE WHEN brand IS NULL THEN '' WHEN brand = '' THEN '""'
            WHEN regexp_matches(brand, '[,"\\r\\n]') THEN '"' || replace(brand, '"', '""') || '"'
            ELSE brand END AS line
FROM ({BRAND_DICTIONARY_SQL})"""
CATALOG_FEED_PROFILE_SQL = """
WITH l AS (SELECT b.feed, b.file, b.line_no, b.line, f.sep FROM brand_lines b JOIN feed_formats f ON b.feed = f.feed),
per_feed AS (
  SELECT feed, any_value(sep) AS sep, count(DISTINCT file) AS files,
         count(*) FILTER (WHERE line_no > 1 AND line <> '') AS n_rows,
         min(line) FILTER (WHERE line_no = 1) AS header
  FROM l GROUP BY feed
)
SELECT feed, files, n_rows, string_split(header, sep) AS columns FROM per_feed"""

_OFFER_RECORDS_CTE = """
WITH p AS (
  SELECT shop, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok
  FROM offer_lines
),
r AS (
  SELECT shop,
         json_extract_string(line, '$.id') AS id, json_extract_string(line, '$.ean') AS ean,
         json_extract_string(line, '$.brand') AS brand, json_extract_string(line, '$.size') AS size,
         json_extract_string(line, '$.price') AS price, json_extract_string(line, '$.product') AS product,
         json_extract_string(line, '$.description') AS description, json_extract_string(line, '$.season') AS season,
         json_extract_string(line, '$.stock') AS stock,
         json_extract_string(line, '$."Pneumatici Runflat:"') AS runflat,
         json_extract_string(line, '$."Pneumatici chiodati:"') AS chiodabile
  FROM p WHERE ok
)"""

OFFER_RECORDS_SQL = _OFFER_RECORDS_CTE + """
SELECT shop, id, ean, brand, size, price, product, description, season, stock FROM r"""
OFFER_REJECTS_SQL = _OFFER_RECORDS_CTE + "\nSELECT shop, line FROM p WHERE NOT ok"

_PRICE_SQL = "replace(replace(upper(price), ' €', ''), ',', '.')"
NORMALIZE_OFFERS_SQL = _OFFER_RECORDS_CTE + f"""
SELECT shop, upper(id) AS id, upper(ean) AS ean, translate(upper(brand), '-_', '  ') AS brand, upper(size) AS size,
       {_PRICE_SQL} AS price,
       CASE WHEN regexp_full_match({_PRICE_SQL}, '[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({_PRICE_SQL} AS DECIMAL(12,2)) END AS amount,
       upper(product) AS product, upper(description) AS description, upper(season) AS season, upper(stock) AS stock
FROM r WHERE id IS NOT NULL AND id <> '' AND brand IS NOT NULL AND brand <> '' AND size IS NOT NULL AND size <> ''"""

NORMALIZE_ATTRIBUTE_OFFERS_SQL = _OFFER_RECORDS_CTE + """
SELECT trim(replace(id, 'MPN: ', ''), ' ') AS id, trim(replace(ean, 'EAN: ', ''), ' ') AS ean, brand, size, price, product,
       description, season AS stagione, runflat, chiodabile, 'IT' AS country, 'EUR' AS currency
FROM r WHERE shop = 'pneushop_it' AND description IS NOT NULL AND NOT contains(description, 'rinnovati')"""

NORMALIZE_SIZE_TEXT_OFFERS_SQL = _OFFER_RECORDS_CTE + """
SELECT trim(replace(id, 'MPN: ', ''), ' ') AS id, trim(replace(ean, 'EAN: ', ''), ' ') AS ean, brand, size, price, product,
       stock,
       regexp_extract(size, '(MFS|FSL|bordo di protezione|bordino di protezione)', 1) AS mfs,
       regexp_extract(size, ' (XL|RF)', 1) AS xl,
       regexp_extract(size, ' (chiodato)', 1) AS studded,
       regexp_extract(size, ' (chiodabile)', 1) AS studdable,
       'IT' AS country, 'EUR' AS currency
FROM r WHERE shop = 'ruotaveloce_it' AND size IS NOT NULL AND NOT contains(size, 'rinnovati')"""


def _title_sql(c: str) -> str:
    out = c
    for noise in TITLE_NOISE:
        out = f"replace({out}, '{noise}', '')"
    out = f"regexp_replace({out}, '(?s) CON .*', '')"
    out = f"regexp_replace({out}, ' DOPPIA INDENTIFICAZIONE ', ' ', 'g')"
    out = f"regexp_replace({out}, ' DOPPIE INDICAZIONI ', ' ', 'g')"
    out = f"regexp_replace({out}, '(?s) \\*.*', ' ')"
    out = f"regexp_replace({out}, ' SCT+$', ' ')"
    out = f"regexp_replace({out}, ' +', ' ', 'g')"
    return f"trim({out}, ' ')"


PRODUCT_TITLES_SQL = _OFFER_RECORDS_CTE + f"""
SELECT shop, id, product, {_title_sql('product')} AS title FROM r"""

OFFER_CLEANING_SQL = _OFFER_RECORDS_CTE + f""",
shop_rules AS (
  SELECT shop, trim(replace(id, 'MPN: ', ''), ' ') AS id, trim(replace(ean, 'EAN: ', ''), ' ') AS ean,
         brand, size, price, product
  FROM r
  WHERE (shop = 'pneushop_it' AND description IS NOT NULL AND NOT contains(description, 'rinnovati'))
     OR (shop = 'ruotaveloce_it' AND size IS NOT NULL AND NOT contains(size, 'rinnovati'))
  UNION ALL
  SELECT shop, id, ean, brand, size, price, product FROM r WHERE shop NOT IN ('pneushop_it', 'ruotaveloce_it')
)
SELECT shop, upper(id) AS id, upper(ean) AS ean, translate(upper(brand), '-_', '  ') AS brand, upper(size) AS size,
       {_PRICE_SQL} AS price,
       CASE WHEN regexp_full_match({_PRICE_SQL}, '[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({_PRICE_SQL} AS DECIMAL(12,2)) END AS amount,
       {_title_sql('upper(product)')} AS product, 'IT' AS country, 'EUR' AS currency
FROM shop_rules
WHERE id IS NOT NULL AND id <> '' AND brand IS NOT NULL AND brand <> '' AND size IS NOT NULL AND size <> ''"""


def _brand_key(c):
    return F.trim(normalize_brand(F.upper(c)))


def offer_brand_coverage_of(offer_lines: DataFrame, brand_lines: DataFrame, feed_formats: DataFrame) -> DataFrame:
    """Offers per cleaned brand and whether any supplier feed lists that brand.

    Offer brands are cleaned as in the offer table (upper case, '-' and '_' as
    spaces, trimmed); feed brands the same way. Offers are counted per brand
    first (partial aggregation), so the join sees one row per brand on each side."""
    records = _records(parse_offers_of(offer_lines))
    offers = records.where(F.col("brand").isNotNull() & (F.col("brand") != F.lit(""))).groupBy(
        _brand_key(F.col("brand")).alias("brand")
    ).agg(F.count(F.lit(1)).alias("offers"))
    listed = brand_values_of(brand_lines, feed_formats).where(F.col("brand").isNotNull()).select(
        _brand_key(F.col("brand")).alias("brand")
    ).distinct().withColumn("in_catalogue", F.lit(True))
    joined = offers.join(listed, "brand", "left")
    return joined.select("brand", "offers", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"))


def offer_brand_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Offers per cleaned brand, flagged when no supplier feed lists the brand."""
    return offer_brand_coverage_of(load_offer_lines(spark, root), load_brand_lines(spark, root), load_feed_formats(spark, root))


OFFER_BRAND_COVERAGE_SQL = _BRAND_VALUES_CTE + """,
""" + _OFFER_RECORDS_CTE.replace("WITH p AS", "p AS", 1) + """,
offers AS (
  SELECT trim(translate(upper(brand), '-_', '  '), ' ') AS brand, count(*) AS offers
  FROM r WHERE brand IS NOT NULL AND brand <> '' GROUP BY 1
),
listed AS (SELECT DISTINCT trim(translate(upper(brand), '-_', '  '), ' ') AS brand FROM v WHERE brand IS NOT NULL)
SELECT o.brand, o.offers, l.brand IS NOT NULL AS in_catalogue FROM offers o LEFT JOIN listed l ON o.brand = l.brand"""
