"""Centroid clustering of integer vectors, each assigned by an Orchard search.

Every centroid keeps a list of the others, nearest first.  A search walks the
list of the closest centroid so far and jumps to another's list as soon as that
one is closer; centroids already met are marked and skipped.  It stops where
the list goes strictly beyond twice the current distance: nothing further on
can be as close.

Vectors are assigned where they lie.  Each task returns sums per centroid only,
so what is shuffled and gathered depends on the number of centroids, not of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import named, read_table
from starmart.session import cut_lineage

SLICE_ROWS = 4096
# Components stay below this, so that every squared distance fits 64 bits at up to 2^14 dimensions.
LARGEST = 1 << 23


@dataclass(frozen=True)
class Neighbours:
    """Centroids, and for each the others by ascending squared distance."""

    centroids: np.ndarray
    order: np.ndarray
    distance: np.ndarray

    @staticmethod
    def of(centroids: np.ndarray) -> Neighbours:
        apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        np.fill_diagonal(apart, -1)  # each is first in its own list
        order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        return Neighbours(centroids, order, np.take_along_axis(apart, order, axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector (of equally near ones the first) and its squared distance."""
        n, others = len(vectors), self.order.shape[1]
        best, at = np.zeros(n, np.int64), np.zeros(n, np.int64)
        least = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        met = np.zeros((n, others + 1), bool)
        met[:, 0] = True
        open_rows = np.arange(n if others else 0)
        while len(open_rows):
            here, place = best[open_rows], at[open_rows]
            # Twice a distance is four times its square.
            going = self.distance[here, place] <= 4 * least[open_rows]
            open_rows, candidate = open_rows[going], self.order[here[going], place[going]]
            at[open_rows] += 1
            new = ~met[open_rows, candidate]
            rows, candidate = open_rows[new], candidate[new]
            met[rows, candidate] = True
            found = ((vectors[rows] - self.centroids[candidate]) ** 2).sum(axis=1)
            closer = (found < least[rows]) | ((found == least[rows]) & (candidate < best[rows]))
            rows = rows[closer]
            best[rows], least[rows], at[rows] = candidate[closer], found[closer], 0
            open_rows = open_rows[at[open_rows] < others]
        return best, least


def _matrix(vectors: pa.Array, size: int, scale: float) -> np.ndarray:
    """Whole-numbered vectors: the floor of ``scale`` times each component."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"a component times {scale} reaches {LARGEST}; use a smaller scale")
    return values.astype(np.int64).reshape(-1, size)


def _sums(vectors: DataFrame, lists: Neighbours, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the vectors nearest to each centroid."""
    k = len(lists.centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                found = _matrix(batch["vector"].slice(start, SLICE_ROWS), size, scale)
                cluster, _ = lists.nearest(found)
                count += np.bincount(cluster, minlength=k)
                np.add.at(total, cluster, found)
        column, place = np.indices((k, size)).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"cluster": column, "place": place, "n": np.repeat(count, size), "total": total.ravel()})

    parts = vectors.select("vector").mapInArrow(run, "cluster long, place long, n long, total long")
    rows = parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
    count, total = np.zeros((k, size), np.int64), np.zeros((k, size), np.int64)
    count[rows["cluster"], rows["place"]], total[rows["cluster"], rows["place"]] = rows["n"], rows["total"]
    return count, total


def _assigned(vectors: DataFrame, lists: Neighbours, size: int, scale: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                cluster, distance = lists.nearest(_matrix(part["vector"], size, scale))
                yield pa.RecordBatch.from_pydict({"id": part["id"], "cluster": pa.array(cluster, pa.int32()), "distance": distance})

    return vectors.mapInArrow(run, "id long, cluster int, distance long")


def cluster_vectors(
    df: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: float = 64, seed: int = 1,
    vec_id: str = "vec_id", embedding: str = "embedding",
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` of every usable vector.

    Usable vectors have exactly ``size`` components, none of them null or
    non-finite; the others are left out.  Components become the floor of
    ``scale`` times their value, and all distances are squares of whole
    numbers.  Centroids start at the vectors whose ids hash lowest with
    ``seed`` and move ``rounds`` times to the floor of their vectors' mean;
    one without vectors stays.  Of equally near centroids the lower
    number wins.  With fewer vectors than ``clusters`` there are fewer centroids.
    A vector without an id is clustered but starts no centroid unless too few have one; repeated
    rows count each time; other columns are ignored; an empty table gives an empty result.
    """
    usable = (F.size("vector") == size) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = df.select(named(vec_id).cast("long").alias("id"), named(embedding).alias("vector")).where(F.coalesce(usable, F.lit(False)))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(hashed.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()
    output = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first.num_rows:
        return df.sparkSession.createDataFrame([], output).withColumnRenamed("id", vec_id)
    centroids = _matrix(first["vector"].combine_chunks(), size, scale)
    for _ in range(rounds):
        count, total = _sums(vectors, Neighbours.of(centroids), size, scale)
        centroids = np.where(count > 0, total // np.maximum(count, 1), centroids)
    assigned = cut_lineage(_assigned(vectors, Neighbours.of(centroids), size, scale))
    # One row per centroid.
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = [(i, inertia[i], sum(inertia.values()), digests[i]) for i in inertia]
    totals = df.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
