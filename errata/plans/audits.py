"""Audits of the sentence-pair feed: ids, validity, repetition, lengths, leakage.

These read ``segments`` (and the held-out list) and report what would skew
or leak a dataset built from it: ids that repeat or appear in several
zero-padded forms, rows that would waste a model call, boilerplate that
repeats thousands of times, pages that dominate, long texts that overflow a
prompt budget, and held-out sentences that reappear in training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errata.functions.joins import lookup
from errata.functions.text import (CLEAN_LABEL, ERROR_TYPES, MISSING_WORDS, ascii_digits,
                                   is_blank, split_ws, squeeze_ws)
from errata.operators import dataset as ds
from errata.operators import profile
from errata.operators.similar_sentences import similar_pairs, word_shingles
from errata.plans.sqltext import blank_sql, squeeze_sql, strip_sql
from errata.plans.stages import StageStore
from errata.plans.training import LogBuild
from errata.session import work_dir
from errata.sources.tables import SCHEMAS, load


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "segments")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact label, largest first; null labels left out."""
    return profile.label_distribution(_segments(spark, data_dir))


LABEL_DISTRIBUTION_SQL = """
SELECT target_err, count(*) AS count FROM segments WHERE target_err IS NOT NULL
GROUP BY target_err ORDER BY count DESC, target_err
"""


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per segments column, for columns that have any."""
    return profile.missing_counts(_segments(spark, data_dir))


MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) "
    f"AS n_missing FROM segments) WHERE n_missing > 0"
    for f in SCHEMAS["segments"])


SHAPE_TABLES = ("segments", "model_calls", "web_pages", "heldout_ids", "site_profiles")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, column count and column names of each stored input table."""
    out = None
    for name in SHAPE_TABLES:
        df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
        part = profile.table_shape(name, df)
        out = part if out is None else out.unionByName(part)
    return out


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS n_columns,
       (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
        WHERE table_name = '{t}') AS column_names"""
    for t in SHAPE_TABLES)


def duplicate_rids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on two or more rows, with the number of distinct versions among them."""
    version = F.struct("src_en", "mt_de", "target_err", "source", "doc_url", "added_at")
    out = (_segments(spark, data_dir).where(F.col("rid").isNotNull()).groupBy("rid")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(version).alias("n_versions"))
           .where(F.col("n_rows") >= 2))
    return out.withColumn("conflicting", F.col("n_versions") > 1)


DUPLICATE_RIDS_SQL = """
SELECT rid, count(*) AS n_rows,
       count(DISTINCT (src_en, mt_de, target_err, source, doc_url, added_at)) AS n_versions,
       count(DISTINCT (src_en, mt_de, target_err, source, doc_url, added_at)) > 1 AS conflicting
FROM segments WHERE rid IS NOT NULL GROUP BY rid HAVING count(*) >= 2
"""


def rid_padding_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids written in several zero-padded forms across the feed and the block list."""
    seg = _segments(spark, data_dir)
    ids = LogBuild(spark, data_dir, materialize=False).ids
    forms = (seg.where(ascii_digits("rid")).select("rid", F.lit(1).alias("_seg"),
                                                   F.lit(False).alias("_listed"))
             .unionByName(ids.where(ascii_digits("rid")).select(
                 "rid", F.lit(0).alias("_seg"), F.lit(True).alias("_listed")))
             .groupBy("rid").agg(F.sum("_seg").alias("_seg"), F.bool_or("_listed").alias("_listed")))
    norm = F.regexp_replace("rid", "^0+", "")
    forms = forms.withColumn("norm_rid", F.when(norm == "", F.lit("0")).otherwise(norm))
    out = forms.groupBy("norm_rid").agg(
        F.sort_array(F.collect_list("rid")).alias("forms"),
        F.sum("_seg").cast("bigint").alias("n_segment_rows"),
        F.sort_array(F.collect_list(F.when(F.col("_listed"), F.col("rid")))).alias("listed_forms"))
    return out.where(F.size("forms") >= 2)


RID_PADDING_CONFLICTS_SQL = f"""
WITH ids AS (SELECT DISTINCT {strip_sql('line')} AS rid FROM heldout_ids WHERE {strip_sql('line')} <> ''),
u AS (SELECT rid, 1 AS seg, false AS listed FROM segments WHERE regexp_full_match(rid, '[0-9]+')
      UNION ALL SELECT rid, 0, true FROM ids WHERE regexp_full_match(rid, '[0-9]+')),
f AS (SELECT rid, sum(seg) AS seg, bool_or(listed) AS listed,
             CASE WHEN ltrim(rid, '0') = '' THEN '0' ELSE ltrim(rid, '0') END AS norm_rid
      FROM u GROUP BY rid)
SELECT norm_rid, list_sort(list(rid)) AS forms, CAST(sum(seg) AS BIGINT) AS n_segment_rows,
       list_sort(coalesce(list(rid) FILTER (WHERE listed), []::VARCHAR[])) AS listed_forms
FROM f GROUP BY norm_rid HAVING count(*) >= 2
"""


def validation_reason(df: DataFrame) -> DataFrame:
    """``valid`` and the first rule each sentence pair breaks."""
    reason = (F.when(F.col("rid").isNull(), "null_rid")
              .when(~ascii_digits("rid"), "bad_rid")
              .when(is_blank("src_en"), "blank_src")
              .when(is_blank("mt_de") | F.col("mt_de").isin(*MISSING_WORDS), "blank_mt")
              .when(~F.coalesce(F.col("target_err").isin(*ERROR_TYPES, CLEAN_LABEL), F.lit(False)),
                    "bad_label"))
    return df.select("rid", "src_en", "mt_de", "target_err",
                     reason.isNull().alias("valid"), reason.alias("reason"))


def validate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair with the first rule it breaks; valid rows and the quarantine are written apart."""
    checked = validation_reason(_segments(spark, data_dir))
    store = StageStore(spark, work_dir(spark, "validate_segments"))
    # One write, split by folder: part=valid is the clean feed, part=quarantine
    # holds the rejected rows with their reasons.
    part = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine"))
    saved = store.save("checked", checked.withColumn("part", part), partition_by="part")
    return saved.select("rid", "src_en", "mt_de", "target_err", "valid", "reason")


VALIDATE_SEGMENTS_SQL = f"""
SELECT rid, src_en, mt_de, target_err, reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN rid IS NULL THEN 'null_rid'
                 WHEN NOT regexp_full_match(rid, '[0-9]+') THEN 'bad_rid'
                 WHEN {blank_sql('src_en')} THEN 'blank_src'
                 WHEN {blank_sql('mt_de')} OR mt_de IN ('NA', 'null', 'None') THEN 'blank_mt'
                 WHEN target_err IS NULL OR target_err NOT IN ('NAM', 'NUM', 'SEN', 'SAF', 'TOX', 'NOT')
                   THEN 'bad_label' END AS reason
  FROM segments)
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` sentence pairs by arrival time, id, source and translation."""
    return ds.preview(_segments(spark, data_dir), n)


PREVIEW_ORDER_SQL = "added_at, rid NULLS LAST, src_en NULLS LAST, mt_de NULLS LAST"
PREVIEW_ROWS_SQL = f"SELECT * FROM segments ORDER BY {PREVIEW_ORDER_SQL} LIMIT 10"


def cap_rows(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` pairs in preview order when ``n > 0``; every pair otherwise."""
    return ds.cap_rows(_segments(spark, data_dir), n)


CAP_ROWS_SQL = f"SELECT * FROM segments ORDER BY {PREVIEW_ORDER_SQL} LIMIT 1000"


def approx_distinct_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct source sentences per label, from one sketch per label.

    The sketch (HyperLogLog, 2^16 registers) has a standard error of about
    0.3 % and counts small groups exactly.
    """
    sketch = F.hll_sketch_agg("src_en", F.lit(16))
    return _segments(spark, data_dir).groupBy("target_err").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("approx_distinct"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th-percentile length of source and translation per label."""
    seg = _segments(spark, data_dir).where(F.col("src_en").isNotNull() & F.col("mt_de").isNotNull())
    qs = [0.5, 0.99]
    out = seg.groupBy("target_err").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.length("src_en"), qs, 10000).alias("_src"),
        F.percentile_approx(F.length("mt_de"), qs, 10000).alias("_mt"))
    return out.select("target_err", "n",
                      F.col("_src")[0].cast("int").alias("p50_src"),
                      F.col("_src")[1].cast("int").alias("p99_src"),
                      F.col("_mt")[0].cast("int").alias("p50_mt"),
                      F.col("_mt")[1].cast("int").alias("p99_mt"))


def frequent_sentences(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most repeated normalised source sentences, with rows and pages."""
    seg = _segments(spark, data_dir).where(F.col("src_en").isNotNull())
    counts = seg.groupBy(squeeze_ws("src_en").alias("src_norm")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("doc_url").alias("n_docs"))
    top = counts.orderBy(F.desc("n_rows"), F.asc("src_norm")).limit(k)
    # The window runs over the k rows left after the distributed top-k.
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("src_norm")))
    return top.select(rank.cast("int").alias("rank"), "src_norm", "n_rows", "n_docs")


FREQUENT_SENTENCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, src_norm) AS INTEGER) AS rank, src_norm, n_rows, n_docs
FROM (SELECT {squeeze_sql('src_en')} AS src_norm, count(*) AS n_rows, count(DISTINCT doc_url) AS n_docs
      FROM segments WHERE src_en IS NOT NULL GROUP BY 1)
ORDER BY n_rows DESC, src_norm LIMIT 20
"""


def source_page_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per source page, corrupted pairs among them, and the page's share of all rows."""
    seg = _segments(spark, data_dir)
    total = seg.select(F.count(F.lit(1))).scalar()
    per_page = seg.groupBy("doc_url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("target_err").isNotNull() & (F.col("target_err") != CLEAN_LABEL))
        .alias("n_err"))
    return per_page.withColumn("share", F.col("n_rows") / total)


SOURCE_PAGE_CONCENTRATION_SQL = """
SELECT doc_url, count(*) AS n_rows,
       count(*) FILTER (WHERE target_err IS NOT NULL AND target_err <> 'NOT') AS n_err,
       count(*) / (SELECT count(*) FROM segments) AS share
FROM segments GROUP BY doc_url
"""


def sentence_length_profile(spark: SparkSession, data_dir: str, budget: int = 1000) -> DataFrame:
    """Mean and longest source and translation per label, and rows over a length budget."""
    src, mt = F.length("src_en"), F.length("mt_de")
    return _segments(spark, data_dir).groupBy("target_err").agg(
        F.avg(src).alias("mean_src"), F.max(src).cast("bigint").alias("max_src"),
        F.avg(mt).alias("mean_mt"), F.max(mt).cast("bigint").alias("max_mt"),
        F.count_if((src > budget) | (mt > budget)).alias("over_1000"))


SENTENCE_LENGTH_PROFILE_SQL = """
SELECT target_err, avg(length(src_en)) AS mean_src, CAST(max(length(src_en)) AS BIGINT) AS max_src,
       avg(length(mt_de)) AS mean_mt, CAST(max(length(mt_de)) AS BIGINT) AS max_mt,
       count(*) FILTER (WHERE length(src_en) > 1000 OR length(mt_de) > 1000) AS over_1000
FROM segments GROUP BY target_err
"""


# --- near-duplicate leakage -----------------------------------------------------

def _tagged_sentences(spark: SparkSession, data_dir: str):
    """Final rows tagged with the held-out flag and a word signature, and the distinct signatures."""
    b = LogBuild(spark, data_dir, materialize=False)
    rows = b.final.where(F.col("src_en").isNotNull())
    tagged = lookup(rows, b.ids.withColumn("_held", F.lit(True)), "rid").select(
        "rid", "src_en", F.coalesce(F.col("_held"), F.lit(False)).alias("_held"),
        F.array_join(split_ws(F.lower(F.col("src_en"))), " ").alias("_sig"))
    tagged = b.store.save("near_duplicate_tagged", tagged)
    sets = (tagged.select("_sig", "_held").distinct()
            .withColumn("_words", F.split(F.col("_sig"), " "))
            .select("_sig", "_held", word_shingles(F.col("_words")).alias("_sh")))
    return tagged, b.store.save("near_duplicate_sets", sets)


def near_duplicate_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose source nearly matches a held-out source (word-trigram Jaccard >= 0.9).

    The final dataset is tagged once with the held-out flag and a signature
    (the lower-cased words); the similarity join runs on distinct signatures
    only, so a sentence repeated thousands of times is compared once.
    """
    tagged, sets = _tagged_sentences(spark, data_dir)
    flagged = similar_pairs(sets.where(~F.col("_held")), sets.where(F.col("_held"))).select(
        F.col("_l").alias("_sig")).distinct()
    train = tagged.where(~F.col("_held"))
    out = lookup(train, flagged.withColumn("_hit", F.lit(True)), "_sig")
    return out.select("rid", "src_en", F.coalesce(F.col("_hit"), F.lit(False)).alias("near_dup"))


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training sentence that nearly matches held-out ones (Jaccard >= 0.9), with its best match.

    One row per distinct word signature of the training rows: an example
    sentence of both sides, their similarity, how many training and held-out
    rows carry them, and ``n_matches``, the distinct held-out signatures that
    match.  Of equally similar ones the greatest signature is shown.
    """
    tagged, sets = _tagged_sentences(spark, data_dir)
    pairs = similar_pairs(sets.where(~F.col("_held")), sets.where(F.col("_held")))
    best = pairs.groupBy("_l").agg(
        F.max(F.struct("similarity", "_r")).alias("_best"), F.count(F.lit(1)).alias("n_matches")).select(
        "_l", "_best.*", "n_matches")
    per_sig = tagged.groupBy("_sig", "_held").agg(
        F.count(F.lit(1)).alias("_n"), F.min("src_en").alias("_example"))
    left = per_sig.where(~F.col("_held")).select(
        F.col("_sig").alias("_l"), F.col("_n").alias("train_rows"), F.col("_example").alias("train_src"))
    right = per_sig.where(F.col("_held")).select(
        F.col("_sig").alias("_r"), F.col("_n").alias("heldout_rows"), F.col("_example").alias("heldout_src"))
    out = best.join(left, "_l").join(right, "_r")
    return out.select("train_src", "heldout_src", "similarity", "train_rows", "heldout_rows", "n_matches")
