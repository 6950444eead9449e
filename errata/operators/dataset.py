"""Dataset assembly operators: split, blank checks, promotion, union, id blocking.

All of them are native projections, filters, unions and joins; none leaves
the JVM.  Row order is never part of a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errata.functions.joins import lookup
from errata.functions.text import is_blank, is_error_label, strip_ws
from errata.sources.tables import PAIR_COLUMNS


def split_inject_and_clean(pairs: DataFrame, label: str = "target_err") -> DataFrame:
    """Tag each sentence pair ``to_inject`` (label set and not exactly ``NOT``) or ``clean``.

    Labels are compared exactly, so ``nam`` or ``ERR`` are corrupted too.  The
    result keeps every input row once, with a ``part`` column in front.
    """
    part = F.when(is_error_label(label), F.lit("to_inject")).otherwise(F.lit("clean"))
    return pairs.select(part.alias("part"), *PAIR_COLUMNS)


def to_inject_rows(pairs: DataFrame, label: str = "target_err") -> DataFrame:
    """The rows to corrupt, with the four pair columns."""
    return pairs.where(is_error_label(label)).select(*PAIR_COLUMNS)


def clean_rows(pairs: DataFrame, label: str = "target_err") -> DataFrame:
    """The rows kept as they are: label ``NOT`` or null."""
    return pairs.where(~F.coalesce(is_error_label(label), F.lit(False))).select(*PAIR_COLUMNS)


def blank_rows(df: DataFrame, col: str = "mt_de_injected") -> DataFrame:
    """Rows whose ``col`` is null or only white space."""
    return df.where(is_blank(col))


def filled_rows(df: DataFrame, col: str = "mt_de_injected") -> DataFrame:
    """Exact complement of :func:`blank_rows`; kept values are not stripped."""
    return df.where(~is_blank(col))


def promote_injected(df: DataFrame) -> DataFrame:
    """Dataset rows from corrupted rows: the injected translation replaces ``mt_de``."""
    return df.select("rid", "src_en", F.col("mt_de_injected").alias("mt_de"), "target_err")


def project_clean(df: DataFrame) -> DataFrame:
    """Clean rows reduced to the four dataset columns."""
    return df.select(*PAIR_COLUMNS)


def assemble_dataset(repaired: DataFrame, clean: DataFrame, drop_blank: bool = False) -> DataFrame:
    """Corrupted rows with their injected text, plus the clean rows; nothing deduplicated.

    Rows still blank after repair enter with ``mt_de = ""`` and their error
    label unless ``drop_blank`` leaves them out.
    """
    if drop_blank:
        repaired = filled_rows(repaired)
    return promote_injected(repaired).unionByName(project_clean(clean))


def merge_repaired(kept: DataFrame, retried: DataFrame) -> DataFrame:
    """Good first-pass rows plus retried rows, matched by name; missing columns become null."""
    return kept.unionByName(retried, allowMissingColumns=True)


def ids_from_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Distinct ids from raw id-file lines: stripped, empty lines dropped, text kept as is."""
    rid = strip_ws(col)
    return lines.select(rid.alias("rid")).where(F.col("rid") != "").distinct()


def block_ids(df: DataFrame, ids: DataFrame, key: str = "rid") -> DataFrame:
    """Drop rows whose ``key`` equals a listed id as text; null keys and repeats stay."""
    return lookup(df, ids.select(F.col("rid").alias(key)), key, "left_anti")


def keep_ids(df: DataFrame, ids: DataFrame, key: str = "rid") -> DataFrame:
    """The rows :func:`block_ids` removes: ``key`` equals a listed id; each row once."""
    return lookup(df, ids.select(F.col("rid").alias(key)), key, "left_semi")


def as_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast the given columns to strings (null stays null)."""
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def order_columns(df: DataFrame, first: list[str]) -> DataFrame:
    """Put ``first`` in front, keeping every other column after them in its order."""
    return df.select(*first, *[c for c in df.columns if c not in first])


def preview_order() -> tuple[Column, ...]:
    """Stage-table order: arrival time, then id as text, then the two texts (nulls last)."""
    return (F.col("added_at").asc(), F.col("rid").asc_nulls_last(),
            F.col("src_en").asc_nulls_last(), F.col("mt_de").asc_nulls_last())


def preview(df: DataFrame, n: int = 10, order_by: tuple[Column, ...] | None = None) -> DataFrame:
    """First ``n`` rows in a stated order (a distributed top-n, not a full sort)."""
    return df.orderBy(*(order_by or preview_order())).limit(n)


def cap_rows(df: DataFrame, n: int = 0, order_by: tuple[Column, ...] | None = None) -> DataFrame:
    """First ``n`` rows by ``order_by`` when ``n > 0``; every row otherwise."""
    return preview(df, n, order_by) if n > 0 else df
