"""Parse a judge reply into five 1-5 ratings with native expressions.

A reply is stripped, then split on tab if it holds one, else on comma, else
on white-space runs; each part is stripped.  Exactly five parts that each
match ``^+?0*[1-5]$`` (ASCII digits) give the five ratings in order;
anything else gives five nulls.  A reply that does not parse is data to
review, not an error, so nothing here raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from errata.functions.text import WHITESPACE_CLASS, col_of, strip_ws

# The five rating scales, in the order the judge is asked to reply.
RATING_COLUMNS = ("error_obviousness", "error_severity", "localization_complexity",
                  "contextual_dependency", "adequacy_deviation")

VALID_PART = r"^[+]?0*[1-5]$"
INTEGER_PART = r"^[+-]?[0-9]+$"


def rating_parts(reply: str | Column) -> Column:
    """The stripped parts of a reply; ``[]`` for an empty reply, null for null."""
    s = strip_ws(col_of(reply))
    parts = (F.when(s == "", F.array().cast("array<string>"))
             .when(F.instr(s, "\t") > 0, F.split(s, "\t", -1))
             .when(F.instr(s, ",") > 0, F.split(s, ",", -1))
             .otherwise(F.split(s, WHITESPACE_CLASS + "+", -1)))
    return F.transform(parts, lambda p: strip_ws(p))


def ratings_valid(parts: Column) -> Column:
    return (F.size(parts) == 5) & F.forall(parts, lambda p: p.rlike(VALID_PART))


def parse_ratings(reply: str | Column) -> list[Column]:
    """Five integer columns named as :data:`RATING_COLUMNS`, all set or all null."""
    parts = rating_parts(reply)
    ok = F.coalesce(ratings_valid(parts), F.lit(False))
    return [F.when(ok, F.get(parts, i).try_cast("int")).alias(name)
            for i, name in enumerate(RATING_COLUMNS)]


def parse_failure(reply: str | Column) -> tuple[Column, Column]:
    """``(n_parts, reason)`` for a reply; reason is null when the reply parses.

    Reasons: ``part_count`` (not five parts), ``not_integer`` (a part is not a
    signed decimal integer), ``out_of_range`` (an integer outside 1-5).
    """
    parts = rating_parts(reply)
    n = F.size(parts)
    reason = (F.when(parts.isNull(), F.lit("part_count"))
              .when(n != 5, F.lit("part_count"))
              .when(~F.forall(parts, lambda p: p.rlike(INTEGER_PART)), F.lit("not_integer"))
              .when(~F.forall(parts, lambda p: p.rlike(VALID_PART)), F.lit("out_of_range")))
    return F.coalesce(n, F.lit(0)).cast("int"), reason
