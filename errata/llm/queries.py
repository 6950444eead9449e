"""The operators of this subpackage applied to whole stored tables.

Every job is a function of ``(spark, data_dir)``.  Tokenizer files are read
from the folder that the environment variable ``TOKENIZER_DIR`` names, unless
the caller gives another.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from errata.llm import (bpe, centroids, chat, decontamination, near_duplicates, periodic_runs, personal_data,
                        quality, repeated_passages, secrets, sharding, token_files, toxicity)
from errata.session import work_dir

#: Shards of the document corpus.
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_dir(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), "doc_id", SHARDS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are 85 % alike, directly or over other documents."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), size=3, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its alignment score."""
    return decontamination.find_benchmark_items(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is made of passages that occur more than once, and a digest of the rest."""
    return repeated_passages.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never sees the labels of the held-out third."""
    docs, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def _named(spans: F.Column) -> F.Column:
    """kind:start:end of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data each pattern finds, a digest of its places, and all spans."""
    docs, found = _table(spark, data_dir, "documents"), F.col("found")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data.find_personal_data(docs, personal_data.train_field(docs)).select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(_named(F.filter(found, lambda s: s["kind"].isin(*personal_data.KINDS))), 256).alias("base_sha256"),
        _named(found).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets each pattern finds, a digest of their places, and all spans."""
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_named(F.filter(spans, lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        _named(spans).alias("spans"), count("novel"))


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and report what is read back: place, length and checksum."""
    with open(f"{_tokenizer_dir(tokenizer_dir)}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    folder = work_dir(spark, "token-ids")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, definition, end_id=0)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether rules and line model keep it."""
    docs = _table(spark, data_dir, "documents")
    return quality.judge_quality(docs, quality.train_line_model(docs, _table(spark, data_dir, "labels")))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report what is read back from the formatted texts."""
    said = chat.read_turns(F.col("formatted"))
    lines = F.array_join(F.transform(said, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = chat.learnt_text(F.col("segments"))
    return chat.format_chats(turns).select(
        "conv_id", F.size(said).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number and digest of its token ids, and a digest of the bytes they decode to."""
    ranks = bpe.read_ranks(f"{_tokenizer_dir(tokenizer_dir)}/byte_bpe_50k.tiktoken")
    return bpe.encode_documents(_table(spark, data_dir, "documents"), ranks, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    run = F.col("longest")
    # The greatest length wins, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.concat(listed, F.when(F.size("runs") > 0, "\n").otherwise(""))
    start, length, period = -run["back"], run["length"], -run["short"]
    return periodic_runs.collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored vectors with their cluster, their distance to its centroid and a digest of that centroid."""
    found = centroids.cluster_vectors(_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
