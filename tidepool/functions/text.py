"""Text cleaning for posts and feed items, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A link: http:// or https:// and the non-whitespace characters after it.
LINK_PATTERN = r"(?U)https?://\S*"
# Characters blanked before counting words: digits and " ' ( ) , - . / : ! ? # @ \
WORD_PUNCTUATION_PATTERN = r"[0-9\"'(),\-./:!?#@\\]"
# Unicode whitespace (no-break space included) separates words.
WHITESPACE_PATTERN = r"(?U)\s+"
# A client given as an HTML link keeps only the text between the last tags; a link without such text stays whole.
ANCHOR_PATTERN = r"(?d)<a href=.+>([^>\n]+)</a>"
# An HTML or XML tag: the shortest span from '<' to the next '>'.
TAG_PATTERN = r"<[^>]*>"

QUOTES_AND_BREAKS = "\"'\n\t\r"
TAB_AND_BREAKS = "\t\n\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_characters(c: Column | str, chars: str) -> Column:
    """Turn each of ``chars`` into a space, one for one, without collapsing."""
    return F.translate(_col(c), chars, " " * len(chars))


def canonical_key(c: Column | str, case: str = "lower", trim: bool = False) -> Column:
    """Fold case (``lower`` or ``upper``) and optionally strip spaces at both ends."""
    out = F.lower(_col(c)) if case == "lower" else F.upper(_col(c))
    return F.trim(out) if trim else out


def clean_post_text(c: Column | str) -> Column:
    """Blank quotes, LF, tab and CR, then turn each non-overlapping pair of spaces into one."""
    return F.replace(blank_characters(c, QUOTES_AND_BREAKS), F.lit("  "), F.lit(" "))


def normalize_for_words(c: Column | str, link_pattern: str = LINK_PATTERN) -> Column:
    """Prepare post text for word counting: drop links (``link_pattern``), blank
    quotes and breaks, lower-case, blank digits and punctuation (``;`` and ``_``
    stay inside words)."""
    no_links = F.regexp_replace(_col(c), link_pattern, "")
    lowered = F.lower(blank_characters(no_links, QUOTES_AND_BREAKS))
    return F.regexp_replace(lowered, WORD_PUNCTUATION_PATTERN, " ")


def split_words(c: Column | str) -> Column:
    """Array of the whitespace-separated tokens of a text; whitespace at either end gives an empty token there."""
    return F.split(_col(c), WHITESPACE_PATTERN, -1)


def anchor_text(c: Column | str) -> Column:
    """Replace an HTML link with its text; any other value is unchanged."""
    return F.regexp_replace(_col(c), ANCHOR_PATTERN, "$1")


def strip_tags(c: Column | str) -> Column:
    """Delete every tag span; entities and the text between tags remain."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")
