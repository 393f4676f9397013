"""Column rules for catalogue feeds and shop offers (all native expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_fields(line: Column | str, sep: Column | str) -> Column:
    """Raw fields of a delimited line, split on ``sep`` outside double quotes.

    Each field is matched after its leading separator (the line gets one in
    front): a quoted field runs to its closing quote (``""`` stays inside),
    any other field runs to the next separator. A missing last field is ''."""
    sep = _col(sep)
    pattern = F.concat(
        F.lit(r"(?s)\Q"), sep, F.lit(r'\E("[^"]*+(?:""[^"]*+)*+"|(?:(?!\Q'), sep, F.lit(r"\E).)*)")
    )
    return F.regexp_extract_all(F.concat(sep, _col(line)), pattern, 1)


def csv_value(field: Column) -> Column:
    """A raw CSV field as a value: quotes removed (``""`` -> ``"``), empty unquoted -> NULL."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .when(field == F.lit(""), F.lit(None).cast("string"))
        .otherwise(field)
    )


def csv_values(line: Column | str, sep: Column | str) -> Column:
    return F.transform(csv_fields(line, sep), csv_value)


def upper_all(columns: list[str], keep: tuple[str, ...] = ()) -> list[Column]:
    """Upper-case every column except ``keep``; non-string atomic columns become strings."""
    return [F.col(c) if c in keep else F.upper(F.col(c).cast("string")).alias(c) for c in columns]


def normalize_brand(c: Column | str) -> Column:
    """Each '-' and '_' becomes a space."""
    return F.translate(_col(c), "-_", "  ")


# Price text as written by the shops: a space and euro sign are dropped and a decimal comma becomes a point.
PRICE_SUFFIX = " €"
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def normalize_price(c: Column | str) -> Column:
    """Delete every ' €', then turn every ',' into '.'."""
    return F.replace(F.replace(_col(c), F.lit(PRICE_SUFFIX), F.lit("")), F.lit(","), F.lit("."))


def price_amount(price: Column | str) -> Column:
    """``decimal(12,2)`` of a normalised price made of digits with an optional
    '.' and one or two decimals; anything else is NULL."""
    p = _col(price)
    return F.when(p.rlike(AMOUNT_PATTERN), p.try_cast("decimal(12,2)"))


def strip_label(c: Column | str, label: str, trim: bool = True) -> Column:
    """Delete every occurrence of ``label`` (then trim spaces)."""
    out = F.replace(_col(c), F.lit(label), F.lit(""))
    return F.trim(out) if trim else out


# Size-text flags: the first match of each pattern, '' when absent (case-sensitive).
MFS_PATTERN = r"(MFS|FSL|bordo di protezione|bordino di protezione)"
XL_PATTERN = r" (XL|RF)"
STUDDED_PATTERN = r" (chiodato)"
STUDDABLE_PATTERN = r" (chiodabile)"


def size_flags(size: Column | str) -> list[Column]:
    s = _col(size)
    return [
        F.regexp_extract(s, MFS_PATTERN, 1).alias("mfs"),
        F.regexp_extract(s, XL_PATTERN, 1).alias("xl"),
        F.regexp_extract(s, STUDDED_PATTERN, 1).alias("studded"),
        F.regexp_extract(s, STUDDABLE_PATTERN, 1).alias("studdable"),
    ]


# Noise deleted from product titles, in this order, each over the whole text.
TITLE_NOISE = [
    "PNEUMATICO", "CHIODABILE", "CHIODATO", "RINNOVATI", "(", ")",
    "MFS", "FSL", "NORDIC", "STREET CAR", "COMPOUND",
]
# Then these rewrites, in order: (pattern, replacement).
TITLE_REWRITES = [
    (r"(?s) CON .*", ""),
    (r" DOPPIA INDENTIFICAZIONE ", " "),
    (r" DOPPIE INDICAZIONI ", " "),
    (r"(?s) \*.*", " "),
    (r" SCT+\z", " "),
    (r" +", " "),
]


def clean_product_title(c: Column | str) -> Column:
    """Remove marketing and attribute noise from an upper-case tyre title; NULL stays NULL."""
    out = _col(c)
    for noise in TITLE_NOISE:
        out = F.replace(out, F.lit(noise), F.lit(""))
    for pattern, replacement in TITLE_REWRITES:
        out = F.regexp_replace(out, pattern, replacement)
    return F.trim(out)


# Retreaded tyres are dropped wherever this word appears (case-sensitive).
RETREAD_WORD = "rinnovati"

