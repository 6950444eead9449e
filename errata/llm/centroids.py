"""Clustering of vectors around centroids, by tables of scalar squared differences.

Vectors become whole numbers once.  They are stored in blocks that hold, for
every dimension, the values that occur in the block and one code per vector.
Each round tabulates the squared difference of every occurring value to every
centroid; the distance of a vector is then a sum of table entries.  Whole
numbers make sums exact, so neither the order of the rows nor their place in
the cluster changes a centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from errata.session import ship_package, work_dir

#: Vectors in one block.
BLOCK_ROWS = 4096
#: Greatest whole number of a component; squared distances of up to 256 dimensions then fit 64 bits.
LARGEST = 1 << 26


def encode(vectors: np.ndarray) -> dict[str, bytes]:
    """A block of whole-number vectors: values per dimension, how many there are, and codes, dimension by dimension."""
    values, codes = zip(*(np.unique(column, return_inverse=True) for column in vectors.T), strict=True)
    return {"sizes": np.array([len(v) for v in values], np.int32).tobytes(),
            "values": np.concatenate(values).astype(np.int64).tobytes(),
            "codes": np.stack(codes).astype(np.uint16).tobytes()}


def decode(sizes: bytes, values: bytes, codes: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    """The occurring values and the codes of every dimension of a block."""
    n = np.frombuffer(sizes, np.int32)
    return np.split(np.frombuffer(values, np.int64), np.cumsum(n)[:-1]), np.frombuffer(codes, np.uint16).reshape(len(n), -1)


def distances(values: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector of a block to every centroid."""
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for value, code, centre in zip(values, codes, centroids.T, strict=True):
        table = (value[:, None] - centre) ** 2
        total += table[code]
    return total


def _sums(values: list[np.ndarray], codes: np.ndarray, cluster: np.ndarray, clusters: int) -> np.ndarray:
    """Per cluster and dimension, the sum of the components of its vectors."""
    order = np.argsort(cluster, kind="stable")
    present, first = np.unique(cluster[order], return_index=True)
    out = np.zeros((clusters, len(values)), np.int64)
    for d, (value, code) in enumerate(zip(values, codes, strict=True)):
        out[present, d] = np.add.reduceat(value[code[order]], first)
    return out


def _usable(dimensions: int) -> F.Column:
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (F.size("vector") == dimensions) & finite


def _scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a component is greater than {LARGEST / scale}")
    return scaled.astype(np.int64)


def _blocks(rows: DataFrame, dimensions: int, scale: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                ids, vectors = batch.slice(at, BLOCK_ROWS).columns
                block = encode(_scaled(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions), scale))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(ids)], ids), *(pa.array([v]) for v in block.values())],
                    names=["ids", *block])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.where(_usable(dimensions)).mapInArrow(pack, f"ids array<{kind}>, sizes binary, values binary, codes binary")


def _next_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean, rounded down, of the vectors nearest to each centroid; one without vectors stays."""
    k, dimensions = centroids.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for packed in zip(batch["sizes"], batch["values"], batch["codes"], strict=True):
                block = decode(*packed)
                nearest = distances(*block, centroids).argmin(axis=1)
                total += _sums(*block, nearest, k)
                count += np.bincount(nearest, minlength=k)
        yield pd.DataFrame({"cluster": np.repeat(np.arange(k), dimensions), "dimension": np.tile(np.arange(dimensions), k),
                            "total": total.ravel(), "n": np.repeat(count, dimensions)})

    # A few hundred rows, whatever the number of vectors.
    sums = blocks.select("sizes", "values", "codes").mapInPandas(add, "cluster int, dimension int, total bigint, n bigint") \
        .groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
    moved = centroids.copy()
    for row in sums.collect():
        moved[row.cluster, row.dimension] = row.total // row.n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: id, cluster, distance, cluster_inertia, inertia and centroid.

    Components are multiplied by ``scale`` and rounded down.  The first
    centroids are the vectors whose ids, after ``seed`` and a colon, have the
    smallest SHA-256; there are fewer if there are fewer vectors.  ``distance``
    is the squared distance to the centroid, and the inertias add it up over
    the cluster and over all vectors.  Equally near centroids: the first one.

    Vectors that are null, have another number of components or one that is
    null or not finite are left out.  Repeated rows count as often as they
    come, a null id hashes like an empty one, other columns are ignored, and an
    empty table gives no row.  A component beyond :data:`LARGEST` raises.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "centroids")
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector"))
    _blocks(rows, dimensions, scale).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    centroids = _first_centroids(rows, clusters, dimensions, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        moved = _next_centroids(blocks, centroids)
        if np.array_equal(moved, centroids):
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, *packed in zip(*batch.columns, strict=True):
                away = distances(*decode(*(x.as_py() for x in packed)), centroids)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(away.argmin(axis=1), pa.int32()), pa.array(away.min(axis=1))],
                    names=["id", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    blocks.mapInArrow(assign, f"id {kind}, cluster int, distance bigint").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    found = spark.createDataFrame([(i, inertia[i], sum(inertia.values()), c) for i, c in enumerate(centroids.tolist()) if i in inertia],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # One row per cluster.
    return assigned.join(F.broadcast(found), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _first_centroids(rows: DataFrame, clusters: int, dimensions: int, scale: int, seed: int) -> np.ndarray:
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = rows.where(_usable(dimensions)).orderBy(name, "vector").limit(clusters).select("vector").collect()
    return _scaled(np.array([r.vector for r in chosen], np.float64).reshape(-1, dimensions), scale)
