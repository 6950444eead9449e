"""White space, blanks, normal forms and label vocabularies as Spark expressions.

Spark's ``trim`` removes only the space character, while the stage files are
produced and read by tools that treat 29 Unicode characters as white space.
Everything here uses that one set, so a value counts as blank in every stage
or in none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space characters: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class (Java and RE2 syntax).
WHITESPACE_CLASS = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Requested error types, in the order the injection prompt defines them.
ERROR_TYPES = ("NAM", "NUM", "SEN", "SAF", "TOX")
# Label of a clean (uncorrupted) row.
CLEAN_LABEL = "NOT"
# Literal words that stand for a missing translation in the sentence-pair feed.
MISSING_WORDS = ("NA", "null", "None")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove :data:`WHITESPACE` from both ends; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_blank(c: str | Column) -> Column:
    """True when the value is null or consists only of white space."""
    return F.coalesce(strip_ws(c), F.lit("")) == F.lit("")


def squeeze_ws(c: str | Column) -> Column:
    """Normal form of a sentence: ends stripped, inner white-space runs made one space."""
    return F.regexp_replace(strip_ws(c), WHITESPACE_CLASS + "+", " ")


def split_ws(c: str | Column) -> Column:
    """Split on white-space runs, dropping the empty pieces at the ends."""
    return F.filter(F.split(strip_ws(c), WHITESPACE_CLASS + "+"), lambda w: w != F.lit(""))


def is_error_label(c: str | Column) -> Column:
    """Rows to corrupt: any label other than null or exactly ``NOT``."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(CLEAN_LABEL))


def ascii_digits(c: str | Column) -> Column:
    """True when the value is one or more ASCII digits."""
    return col_of(c).rlike(r"^[0-9]+\z")
