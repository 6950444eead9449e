"""A critical-error detector: logistic regression over the words of a translation and its source.

A translated word that also stands in the source (a name, a number) is only
marked as copied, so that a name or number without counterpart stands out.
Single words and neighbouring pairs are hashed, which bounds the model's size
whatever the vocabulary; all of it runs in the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errata.functions.text import is_error_label
from errata.operators.verify import words

N_FEATURES = 1 << 18


def with_tokens(df: DataFrame) -> DataFrame:
    """Add ``_tokens``: words and word pairs of ``mt_de``, and numbers of ``src_en`` that it lacks.

    Null texts count as empty.
    """
    df = df.withColumns({"_src": words(F.col("src_en")), "_mt": words(F.col("mt_de"))})
    number = r"^\p{N}+$"
    marked = F.transform("_mt", lambda w: F.when(F.array_contains("_src", w), F.lit("<copied>"))
                         .when(w.rlike(number), F.lit("<number>")).otherwise(w))
    df = df.withColumn("_marked", F.concat(F.array(F.lit("<start>")), marked, F.array(F.lit("<end>"))))
    after = F.slice("_marked", F.lit(2), F.size("_marked") - 1)
    pairs = F.zip_with(F.slice("_marked", F.lit(1), F.size("_marked") - 1), after,
                       lambda a, b: F.concat_ws(" ", a, b))
    lost = F.transform(F.filter(F.array_except("_src", "_mt"), lambda w: w.rlike(number)), lambda w: F.lit("<lost>"))
    return df.withColumn("_tokens", F.concat("_marked", pairs, lost)).drop("_src", "_mt", "_marked")


def fit_detector(train: DataFrame, path: str, max_iter: int = 60, regularisation: float = 1e-4) -> PipelineModel:
    """Learn from all rows of ``train``; any label but ``NOT`` and null is an error.

    The model is stored in the new folder ``path`` and read back: a stored model leaves out the
    training summary, which tasks cannot carry.
    """
    rows = with_tokens(train).select("_tokens", is_error_label("target_err").cast("double").alias("_error"))
    hashing = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=N_FEATURES, binary=True)
    learner = LogisticRegression(featuresCol="_features", labelCol="_error", probabilityCol="_probability",
                                 rawPredictionCol="_raw", predictionCol="_predicted", family="binomial",
                                 maxIter=max_iter, regParam=regularisation)
    PipelineModel([hashing, learner.fit(hashing.transform(rows))]).write().save(path)
    return PipelineModel.load(path)


def score_errors(df: DataFrame, model: PipelineModel) -> DataFrame:
    """``df`` with ``score`` (0 to 1, higher for a likelier error) and ``predicted_error`` (0.5 or more)."""
    scored = model.transform(with_tokens(df)).withColumn("score", vector_to_array("_probability")[1])
    return scored.select(*df.columns, "score", (F.col("score") >= 0.5).alias("predicted_error"))
