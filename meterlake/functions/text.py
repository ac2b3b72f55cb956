"""String trimming and normalization of names to entity codes."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def non_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def non_blank(text: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return non_empty(strip(text))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return text.rlike("|".join(re.escape(substring) for substring in substrings))


def nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalization using Spark's bundled ICU library. Null becomes an empty string."""
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    return F.reflect(
        normalizer, F.lit("compose"), F.coalesce(text, F.lit("")), F.lit(True)
    )


def _normalize_code(name: Column | str) -> Column:
    # Java's \W is ASCII-only and would replace Cyrillic letters, so use explicit Unicode classes.
    return F.regexp_replace(nfkc(strip(name)), r"[^\p{L}\p{N}_]+", "_")


def entity_code(name: Column | str) -> Column:
    """Normalize a building or ITP name to an uppercase code. Return null if the name is blank."""
    return F.when(strip(name) != "", F.upper(_normalize_code(name)))


def meter_code(name: Column | str) -> Column:
    """Normalize a meter name to a lowercase code. Return null if the name is blank."""
    return F.when(strip(name) != "", F.lower(_normalize_code(name)))
