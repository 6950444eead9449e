"""Quality of error scores against the labels, overall and per error type.

The area under the curve is exact: error and clean rows are counted per distinct score, and
scores are cut into ranges whose sums carry over, so no task orders all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from errata.functions.text import is_error_label

#: Ranges that the scores 0 to 1 are cut into.
RANGES = 1000


def evaluate_scores(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1, Matthews correlation and AUC of ``score`` (0 to 1) per ``target_err``.

    Each error label is compared with all clean rows; the row with a null label takes all error
    rows together.  A measure whose denominator is 0 is null.
    """
    error = F.coalesce(is_error_label("target_err"), F.lit(False))
    counts = scored.groupBy(F.when(error, F.col("target_err")).alias("_label"), "score").agg(
        F.count(F.lit(1)).alias("_n")).withColumn("_range", F.floor(F.col("score") * RANGES))

    clean = counts.where(F.col("_label").isNull())
    by_range = Window.orderBy("_range")
    below = counts.groupBy("_range").agg(F.sum(F.when(F.col("_label").isNull(), F.col("_n")).otherwise(0)).alias("_sum"))
    below = below.select("_range", (F.sum("_sum").over(by_range) - F.col("_sum")).alias("_lower"))
    # Clean rows with a lower score count whole, those with an equal one half.
    here = F.when(F.col("_label").isNull(), F.col("_n")).otherwise(0)
    per_score = counts.groupBy("_range", "score").agg(
        F.sum(here).alias("_equal"), F.collect_list(F.when(F.col("_label").isNotNull(), F.struct("_label", "_n"))).alias("_errors"))
    within = Window.partitionBy("_range").orderBy("score")
    wins = per_score.join(below, "_range").select(
        "score", "_errors", (F.col("_lower") + F.sum("_equal").over(within) - F.col("_equal") / 2).alias("_beaten"))
    errors = wins.select("score", "_beaten", F.explode("_errors").alias("_e")).select(
        "score", "_beaten", F.col("_e._n").alias("_n"),
        F.explode(F.array(F.col("_e._label"), F.lit(None).cast("string"))).alias("target_err"))

    hit = F.col("score") >= threshold
    per_label = errors.groupBy("target_err").agg(
        F.sum("_n").alias("n_error"), F.sum(F.when(hit, F.col("_n")).otherwise(0)).alias("_tp"),
        F.sum(F.col("_n") * F.col("_beaten")).alias("_won"))
    # The row of all errors is there even without any.
    totals = clean.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_clean"),
                       F.coalesce(F.sum(F.when(hit, F.col("_n"))), F.lit(0)).alias("_fp"))
    none = totals.select(F.lit(None).cast("string").alias("target_err"), F.lit(0).alias("n_error"),
                         F.lit(0).alias("_tp"), F.lit(0.0).alias("_won"))
    per_label = per_label.unionByName(none).groupBy("target_err").agg(
        *[F.sum(c).alias(c) for c in ("n_error", "_tp", "_won")])
    one_row = per_label.withColumn("_all", F.lit(1)).join(totals.withColumn("_all", F.lit(1)), "_all")

    tp, fp = F.col("_tp").cast("double"), F.col("_fp").cast("double")
    fn, tn = F.col("n_error") - tp, F.col("n_clean") - fp
    return one_row.select(
        "target_err", "n_error", "n_clean",
        F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.try_divide(tp * tn - fp * fn, F.sqrt(tp + fp) * F.sqrt(tp + fn) * F.sqrt(tn + fp) * F.sqrt(tn + fn)).alias("mcc"),
        F.try_divide(F.col("_won"), F.col("n_error").cast("double") * F.col("n_clean")).alias("auc"))
