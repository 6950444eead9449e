"""The training-set build replayed from the stored model log, and its audits.

Stages (each written once as a stage table, see :class:`LogBuild`)::

    segments --split--> to_inject, clean
    to_inject + log(inject, 1) ----> injected          (first pass)
    injected blanks + log(reinject, 2) -> repaired      (one repair pass)
    repaired (promoted) + clean ----> final             (assembly)
    final - held-out ids -----------> train             (blocking)

Every job below is a function of ``(spark, data_dir)`` over the stored tables.
The ``*_SQL`` constants state the same results in DuckDB SQL over tables
registered under their own names; the tests compare the two.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errata.functions.joins import lookup
from errata.functions.text import is_blank, squeeze_ws, strip_ws
from errata.operators import calls as log_ops
from errata.operators import dataset as ds
from errata.operators.heldout import select_heldout
from errata.operators.profile import label_distribution
from errata.operators.sampling import draw_by_label
from errata.operators.verify import error_signals
from errata.operators.word_alignment import ROUNDS, learn_translations, untranslated_words
from errata.plans.sqltext import blank_sql, squeeze_sql, strip_sql, with_build
from errata.plans.stages import StageStore
from errata.session import work_dir
from errata.sources.tables import INJECTED_COLUMNS, PAIR_COLUMNS, load

log = logging.getLogger(__name__)


class LogBuild:
    """The training-set build over ``data_dir``, one stage table per step.

    With ``materialize=True`` (the build itself) stages are computed on first
    use and stored under ``out_dir`` (a fresh folder under the shared
    checkpoint folder by default), so each is computed once however many later
    steps read it, and its row counts are observed while it is written.

    Read-only reports over the build use ``materialize=False``: every stage
    is then a lazy plan and the report is one Spark job, in which identical
    sub-plans (the resolved requests read by both passes, the first pass read
    by both sides of the repair split) share their shuffle output; only the
    final dataset is stored, and only for reports that read it more than once.
    Nothing in the build is random, so both modes give the same rows.

    ``tables`` replaces stored input tables by name, for a build over part of
    the data or over tables that a stream has landed.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 materialize: bool = True, tables: Mapping[str, DataFrame] | None = None):
        self.tables = tables or {}
        self.spark = spark
        self.data_dir = data_dir
        self.materialize = materialize
        self.store = StageStore(spark, out_dir or work_dir(spark, "training-build"))

    def _stage(self, name: str, df: DataFrame, metrics: dict | None = None,
               partition_by: str | None = None) -> DataFrame:
        if not self.materialize:
            return df
        return self.store.save(name, df, metrics=metrics, partition_by=partition_by)

    # inputs -----------------------------------------------------------------
    def _table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else load(self.spark, self.data_dir, name)

    @cached_property
    def segments(self) -> DataFrame:
        return self._table("segments")

    @cached_property
    def calls(self) -> DataFrame:
        return self._table("model_calls")

    @cached_property
    def ids(self) -> DataFrame:
        """The held-out ids; fails when the list is missing."""
        return ds.ids_from_lines(self._table("heldout_ids"))

    # stages -----------------------------------------------------------------
    @cached_property
    def requests(self) -> DataFrame:
        """Resolved requests of the deduplicated log (read by both model passes)."""
        return self._stage("requests", log_ops.resolve_requests(log_ops.dedupe_calls(self.calls)))

    @cached_property
    def split(self) -> DataFrame:
        part = F.col("part")
        return self._stage(
            "split", ds.split_inject_and_clean(self.segments),
            metrics={"rows_in": F.count(F.lit(1)),
                     "to_inject": F.count_if(part == "to_inject"),
                     "clean": F.count_if(part == "clean")},
            partition_by="part")

    @property
    def to_inject(self) -> DataFrame:
        return self.split.where(F.col("part") == "to_inject").select(*PAIR_COLUMNS)

    @property
    def clean(self) -> DataFrame:
        return self.split.where(F.col("part") == "clean").select(*PAIR_COLUMNS)

    @cached_property
    def injected(self) -> DataFrame:
        return self._stage(
            "injected", log_ops.injections_from_log(self.to_inject, self.requests),
            metrics=_counts("mt_de_injected"))

    @cached_property
    def repaired_with_status(self) -> DataFrame:
        """Repair pass over the stored first pass.

        ``was_blank`` marks rows the first pass left blank; ``retry_status`` is the
        outcome of their repair request (null on good first-pass rows).
        """
        kept = ds.filled_rows(self.injected).withColumn("was_blank", F.lit(False))
        retried = log_ops.repair_from_log(ds.blank_rows(self.injected), self.requests,
                                          with_status=True).withColumn("was_blank", F.lit(True))
        return self._stage("repaired", ds.merge_repaired(kept, retried),
                           metrics=_counts("mt_de_injected"))

    @property
    def repaired(self) -> DataFrame:
        return self.repaired_with_status.select(*INJECTED_COLUMNS)

    @property
    def assembled(self) -> DataFrame:
        """The final dataset as a plan, for reports that read it once."""
        return ds.assemble_dataset(self.repaired, self.clean)

    @cached_property
    def final(self) -> DataFrame:
        # Stored in both modes: the training split and the held-out rows are both read from it.
        return self.store.save("final", self.assembled, metrics=_counts("mt_de"))

    @cached_property
    def train(self) -> DataFrame:
        return self._stage("train", ds.block_ids(self.final, self.ids),
                           metrics=_counts("mt_de"))

    @property
    def heldout(self) -> DataFrame:
        return ds.keep_ids(self.final, self.ids)

    def run(self, export_tsv: bool = True) -> DataFrame:
        """Compute every stage; optionally also hand each off as a headed TSV file."""
        train = self.train
        if export_tsv:
            self.store.export_tsv("injected")
            self.store.export_tsv("repaired", self.repaired)
            self.store.export_tsv("final")
            self.store.export_tsv("train")
        return train

    def stage_counts(self) -> DataFrame:
        """Rows in and out of each stage, taken while the stages were written."""
        if not self.materialize:
            raise ValueError("stage counts are observed while stages are stored; "
                             "use LogBuild(..., materialize=True)")
        self.run(export_tsv=False)
        m = {k: self.store.metrics(k) for k in ("split", "injected", "repaired", "final", "train")}
        rows = [
            ("split", m["split"]["rows_in"], m["split"]["to_inject"], None),
            ("inject", m["split"]["to_inject"], m["injected"]["rows"], m["injected"]["blank"]),
            ("repair", m["injected"]["rows"], m["repaired"]["rows"], m["repaired"]["blank"]),
            ("assemble", m["repaired"]["rows"] + m["split"]["clean"], m["final"]["rows"],
             m["final"]["blank"]),
            ("block", m["final"]["rows"], m["train"]["rows"], m["train"]["blank"]),
        ]
        return self.spark.createDataFrame(
            rows, "stage string, rows_in bigint, rows_out bigint, blank_out bigint")


def _counts(col: str) -> dict:
    return {"rows": F.count(F.lit(1)), "blank": F.count_if(is_blank(col))}


# --- jobs over (spark, data_dir) -------------------------------------------------

def split_inject_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence pairs tagged ``to_inject`` or ``clean``; both parts are written as tables."""
    return LogBuild(spark, data_dir).split.select("part", *PAIR_COLUMNS)


SPLIT_INJECT_AND_CLEAN_SQL = """
SELECT CASE WHEN target_err IS NOT NULL AND target_err <> 'NOT' THEN 'to_inject' ELSE 'clean' END
         AS part, rid, src_en, mt_de, target_err
FROM segments
"""


def injections_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-pass injected table rebuilt from the log, also written as headed TSV."""
    b = LogBuild(spark, data_dir)
    b.store.export_tsv("injected", b.injected)
    return b.injected


INJECTIONS_FROM_LOG_SQL = with_build("SELECT * FROM injected")


def blank_injections(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-pass rows whose injected text is missing or white space: the repair input."""
    return ds.blank_rows(LogBuild(spark, data_dir, materialize=False).injected)


BLANK_INJECTIONS_SQL = with_build(f"SELECT * FROM injected WHERE {blank_sql('mt_de_injected')}")


def filled_injections(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-pass rows with real injected text, the complement of :func:`blank_injections`."""
    return ds.filled_rows(LogBuild(spark, data_dir, materialize=False).injected)


FILLED_INJECTIONS_SQL = with_build(
    f"SELECT * FROM injected WHERE NOT {blank_sql('mt_de_injected')}")


def repair_blanks_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank first-pass rows filled from stored second-pass replies; written as TSV."""
    b = LogBuild(spark, data_dir)
    b.store.export_tsv("repaired", b.repaired)
    return b.repaired


REPAIR_BLANKS_FROM_LOG_SQL = with_build(
    "SELECT rid, src_en, mt_de, target_err, mt_de_injected FROM repaired")


def merge_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good first-pass rows plus repaired rows, with the retry outcome on repaired rows."""
    return LogBuild(spark, data_dir, materialize=False).repaired_with_status.select(*INJECTED_COLUMNS, "retry_status")


MERGE_REPAIRED_SQL = with_build(
    "SELECT rid, src_en, mt_de, target_err, mt_de_injected, retry_status FROM repaired")


def promote_injected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired rows as dataset rows: injected text in place of the correct one."""
    return ds.promote_injected(LogBuild(spark, data_dir, materialize=False).repaired)


PROMOTE_INJECTED_SQL = with_build(
    "SELECT rid, src_en, mt_de_injected AS mt_de, target_err FROM repaired")


def assemble_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final four-column dataset, written as headed TSV, with its row count logged and its label counts stored."""
    b = LogBuild(spark, data_dir)
    b.store.export_tsv("final", b.final)
    b.store.save("final_labels", label_distribution(b.final))
    log.info("final dataset: %d rows; rows per label in %s", b.store.metrics("final")["rows"],
             b.store.path("final_labels"))
    return b.final


ASSEMBLE_DATASET_SQL = with_build("SELECT * FROM final")


def block_heldout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training split: final rows whose id is not on the held-out list."""
    b = LogBuild(spark, data_dir)
    b.store.export_tsv("train", b.train)
    log.info("held-out blocking: %d rows before, %d after", b.store.metrics("final")["rows"],
             b.store.metrics("train")["rows"])
    return b.train


BLOCK_HELDOUT_ROWS_SQL = with_build("SELECT * FROM train")


def heldout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rows whose id is on the held-out list (the side blocking removes)."""
    return LogBuild(spark, data_dir, materialize=False).heldout


HELDOUT_ROWS_SQL = with_build("SELECT * FROM heldout")


def read_heldout_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct held-out ids from the raw id lines."""
    return LogBuild(spark, data_dir, materialize=False).ids


READ_HELDOUT_IDS_SQL = with_build("SELECT rid FROM ids")


def build_training_set_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole build from stored replies; every stage table is written once."""
    return LogBuild(spark, data_dir).run(export_tsv=True)


BUILD_TRAINING_SET_FROM_LOG_SQL = BLOCK_HELDOUT_ROWS_SQL


def training_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per label and how many of them still lack a translation."""
    b = LogBuild(spark, data_dir, materialize=False)
    return label_blank_summary(ds.block_ids(b.assembled, b.ids))


def label_blank_summary(train: DataFrame) -> DataFrame:
    return (train.where(F.col("target_err").isNotNull()).groupBy("target_err")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(is_blank("mt_de")).alias("n_blank")))


TRAINING_LABEL_SUMMARY_SQL = with_build(f"""
SELECT target_err, count(*) AS n_rows, count(*) FILTER (WHERE {blank_sql('mt_de')}) AS n_blank
FROM train WHERE target_err IS NOT NULL GROUP BY target_err
""")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows entering and leaving each build stage, counted while the stages ran."""
    return LogBuild(spark, data_dir).stage_counts()


STAGE_ROW_COUNTS_SQL = with_build(f"""
SELECT 'split' AS stage, (SELECT count(*) FROM segments) AS rows_in,
       (SELECT count(*) FROM to_inject) AS rows_out, CAST(NULL AS BIGINT) AS blank_out
UNION ALL
SELECT 'inject', (SELECT count(*) FROM to_inject), (SELECT count(*) FROM injected),
       (SELECT count(*) FROM injected WHERE {blank_sql('mt_de_injected')})
UNION ALL
SELECT 'repair', (SELECT count(*) FROM injected), (SELECT count(*) FROM repaired),
       (SELECT count(*) FROM repaired WHERE {blank_sql('mt_de_injected')})
UNION ALL
SELECT 'assemble', (SELECT count(*) FROM repaired) + (SELECT count(*) FROM clean),
       (SELECT count(*) FROM final), (SELECT count(*) FROM final WHERE {blank_sql('mt_de')})
UNION ALL
SELECT 'block', (SELECT count(*) FROM final), (SELECT count(*) FROM train),
       (SELECT count(*) FROM train WHERE {blank_sql('mt_de')})
""")


def repair_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested error type: rows, first-pass blanks, blanks the repair filled, still blank."""
    r = LogBuild(spark, data_dir, materialize=False).repaired_with_status
    first_blank = F.col("was_blank")
    return r.groupBy("target_err").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(first_blank).alias("blank_first"),
        F.count_if(first_blank & ~is_blank("mt_de_injected")).alias("filled_by_repair"),
        F.count_if(is_blank("mt_de_injected")).alias("still_blank"),
    )


REPAIR_EFFECTIVENESS_SQL = with_build(f"""
SELECT target_err, count(*) AS n_rows,
       count(*) FILTER (WHERE was_blank) AS blank_first,
       count(*) FILTER (WHERE was_blank AND NOT {blank_sql('mt_de_injected')}) AS filled_by_repair,
       count(*) FILTER (WHERE {blank_sql('mt_de_injected')}) AS still_blank
FROM repaired GROUP BY target_err
""")


def unchanged_injections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupted rows whose injected text equals the correct one after stripping."""
    r = LogBuild(spark, data_dir, materialize=False).repaired
    return r.where(~is_blank("mt_de_injected") & (strip_ws("mt_de_injected") == strip_ws("mt_de")))


UNCHANGED_INJECTIONS_SQL = with_build(f"""
SELECT rid, src_en, mt_de, target_err, mt_de_injected FROM repaired
WHERE NOT {blank_sql('mt_de_injected')} AND {strip_sql('mt_de_injected')} = {strip_sql('mt_de')}
""")


def edit_distance(left: str, right: str) -> Column:
    """The Levenshtein distance in code points.

    Comparing every character with every other takes long for long texts, of which an injection
    changes a few words.  What both texts start and end with never adds to the distance, so it is
    cut off first, in pieces of halving length.
    """
    longest = F.floor(F.log2(F.greatest(F.least(F.length(left), F.length(right)), F.lit(1)))).cast("int")
    pieces = F.transform(F.sequence(longest, F.lit(0), F.lit(-1)), lambda i: F.pow(F.lit(2), i).cast("int"))

    def pair(a: Column, b: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"))

    def cut(texts: Column, n: Column) -> Column:
        same = F.substring(texts["a"], F.lit(1), n) == F.substring(texts["b"], F.lit(1), n)
        return F.when(same, pair(F.substr(texts["a"], n + 1), F.substr(texts["b"], n + 1))).otherwise(texts)

    ends = F.aggregate(pieces, pair(F.col(left), F.col(right)), cut, lambda t: pair(F.reverse(t["a"]), F.reverse(t["b"])))
    return F.when(F.col(left).isNotNull() & F.col(right).isNotNull(),
                  F.aggregate(pieces, ends, cut, lambda t: F.levenshtein(t["a"], t["b"])))


def injection_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levenshtein distance (code points) between each correct and injected translation."""
    r = LogBuild(spark, data_dir, materialize=False).repaired
    return (r.where(F.col("mt_de").isNotNull() & ~is_blank("mt_de_injected"))
            .select("rid", "target_err",
                    edit_distance("mt_de", "mt_de_injected").alias("edit_chars"),
                    F.length("mt_de").alias("len_mt")))


def attach_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence pair with its stored first-pass injection reply and outcome."""
    b = LogBuild(spark, data_dir, materialize=False)
    rows = b.segments.select(*PAIR_COLUMNS)
    return log_ops.attach_replies(rows, b.requests, "inject", 1).select(
        *PAIR_COLUMNS, "reply", "outcome")


ATTACH_REPLIES_SQL = with_build("""
SELECT s.rid, s.src_en, s.mt_de, s.target_err, r.reply, r.outcome
FROM segments s
LEFT JOIN (SELECT rid, reply, outcome FROM resolved
           WHERE task = 'inject' AND pass = 1 AND rid IS NOT NULL) r ON r.rid = s.rid
""")


def resume_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to corrupt whose injection request has not finished: the restart work list."""
    b = LogBuild(spark, data_dir, materialize=False)
    return log_ops.unfinished_rows(b.to_inject, b.requests)


RESUME_INJECTION_SQL = with_build("""
SELECT t.rid, t.src_en, t.mt_de, t.target_err, CAST(coalesce(r.attempts, 0) AS INTEGER) AS done_attempts
FROM to_inject t
LEFT JOIN (SELECT rid, outcome, attempts FROM resolved
           WHERE task = 'inject' AND pass = 1 AND rid IS NOT NULL) r ON r.rid = t.rid
WHERE r.outcome IS NULL OR r.outcome = 'unfinished'
""")


def heldout_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts of the training split against the held-out rows."""
    b = LogBuild(spark, data_dir, materialize=False)
    # Counted before the lookup: no text is shuffled there, and rows without an id become one row per label.
    rows = b.assembled.groupBy("rid", "target_err").agg(F.count(F.lit(1)).alias("_n"))
    flagged = lookup(rows, b.ids.withColumn("_held", F.lit(True)), "rid")
    held = F.coalesce(F.col("_held"), F.lit(False))
    out = flagged.groupBy("target_err").agg(
        F.sum(F.when(held, 0).otherwise(F.col("_n"))).alias("n_train"),
        F.sum(F.when(held, F.col("_n")).otherwise(0)).alias("n_heldout"))
    return out.withColumn(
        "heldout_share", F.col("n_heldout") / (F.col("n_train") + F.col("n_heldout")))


HELDOUT_LABEL_BALANCE_SQL = with_build("""
SELECT target_err, count(*) FILTER (WHERE side = 't') AS n_train,
       count(*) FILTER (WHERE side = 'h') AS n_heldout,
       count(*) FILTER (WHERE side = 'h') / count(*) AS heldout_share
FROM (SELECT target_err, 't' AS side FROM train UNION ALL SELECT target_err, 'h' FROM heldout)
GROUP BY target_err
""")


def text_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose normalised source sentence also occurs among held-out rows."""
    b = LogBuild(spark, data_dir, materialize=False)
    # Aggregate the held-out side to one row per normal form before joining,
    # so a sentence repeated thousands of times is one lookup row.
    held = (b.heldout.select(squeeze_ws("src_en").alias("_norm")).where(F.col("_norm").isNotNull())
            .groupBy("_norm").agg(F.count(F.lit(1)).alias("n_heldout")))
    train = b.train.withColumn("_norm", squeeze_ws("src_en"))
    return lookup(train, held, "_norm", "inner").select("rid", "src_en", "target_err", "n_heldout")


TEXT_LEAKAGE_SQL = with_build(f"""
SELECT t.rid, t.src_en, t.target_err, h.n_heldout
FROM train t
JOIN (SELECT {squeeze_sql('src_en')} AS norm, count(*) AS n_heldout FROM heldout
      WHERE src_en IS NOT NULL GROUP BY 1) h
  ON h.norm = {squeeze_sql('t.src_en')}
""")


def verify_injected_error_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repaired row with the error signals found in its injected text and a verdict."""
    r = LogBuild(spark, data_dir, materialize=False).repaired
    return error_signals(r).select("rid", "target_err", "mt_de", "mt_de_injected", "detected",
                                   "verdict")


def verification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired rows per requested error type and verification verdict, with their share."""
    checked = verify_injected_error_type(spark, data_dir)
    counts = checked.groupBy("target_err", "verdict").agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the aggregated counts: a few verdicts per label.
    total = F.sum("n_rows").over(Window.partitionBy("target_err"))
    return counts.select("target_err", "verdict", "n_rows", (F.col("n_rows") / total).alias("share"))


def find_untranslated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source words that each injected translation no longer renders, to locate its error.

    Word translations are learnt from all clean rows and stored with their
    chances; the folder is logged.
    """
    b = LogBuild(spark, data_dir, materialize=False)
    chances = learn_translations(b.clean, b.store)
    log.info("word translations: %s", b.store.path(f"word_translations_{ROUNDS - 1}"))
    return untranslated_words(b.repaired, chances, b.store)


def select_heldout_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new held-out set for the stored sentence pairs: every pair, its group's size and its side.

    The held-out ids are written as text, one per line, as the build reads them, and the label
    counts of both sides as a table; their folders are logged.
    """
    store = StageStore(spark, work_dir(spark, "heldout-set"))
    rows = store.save("sides", select_heldout(load(spark, data_dir, "segments"), store))
    rows.where("heldout").select("rid").distinct().write.text(store.path("heldout_ids"))
    store.save("label_counts", rows.groupBy("target_err", "heldout").agg(F.count(F.lit(1)).alias("n_rows")))
    log.info("held-out ids: %s, label counts: %s", store.path("heldout_ids"), store.path("label_counts"))
    return rows


def choose_rows_to_rate(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 0) -> DataFrame:
    """The ``n`` rows of the final dataset to send to the judge, as many of each label, with weights."""
    return draw_by_label(LogBuild(spark, data_dir, materialize=False).final, n, seed)
