"""Exact k-means over integer vectors, with centroids filtered by a bound in rotated coordinates.

A rotation to the principal axes puts most of a vector into few coordinates.
Each vector keeps these and the norm of the rest.  The distance of the leading
coordinates plus the squared difference of the rest norms is never over the
squared distance, so it rules most centroids out.  Those left are compared in
integers, and the result doesn't depend on the rotation.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.session import materialize

DIMENSIONS, SCALE = 64, 1024
CENTROIDS, ROUNDS = 8, 10
#: Rotated coordinates that are kept, and the vectors that the rotation is fitted on.
LEADING, SAMPLE_VECTORS = 12, 4096
#: Largest absolute component after scaling; all sums and distances then fit in 64 bits.
LARGEST = 1 << 27
#: Vectors compared at once, and the share by which rounding may raise a bound.
ROWS_AT_ONCE, ROUNDING = 8192, 1e-9


class Rotation:
    """Principal axes of a sample; :meth:`leading` gives coordinates along the first ones and the norm of the rest."""

    def __init__(self, sample: np.ndarray):
        centred = sample - sample.mean(axis=0)
        self.axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :LEADING]

    def leading(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float64)
        near = vectors @ self.axes
        rest = np.sqrt(np.maximum(0, (vectors**2).sum(axis=1) - (near**2).sum(axis=1)))
        return np.column_stack((near, rest))


def nearest(vectors: np.ndarray, leading: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Each integer vector's nearest centroid, of equal ones the first, and its squared distance."""
    own = rotation.leading(centroids)
    square = (leading**2).sum(axis=1)[:, None] + (own**2).sum(axis=1)
    bound = square - 2 * leading @ own.T - ROUNDING * (square + 1)

    def distance(rows, cells):
        return ((vectors[rows] - centroids[cells]) ** 2).sum(axis=1)

    rows = np.arange(len(vectors))
    likely = bound.argmin(axis=1)
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    exact[rows, likely] = distance(rows, likely)
    open_ = bound <= exact[rows, likely][:, None]
    open_[rows, likely] = False
    exact[open_] = distance(*np.nonzero(open_))
    cluster = exact.argmin(axis=1)
    return cluster, exact[rows, cluster]


def _integer_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), -1).astype(np.int64)


def _assigned(batches, centroids: np.ndarray, rotation: Rotation):
    """Vectors of each part of a batch with their clusters and distances."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(first, ROWS_AT_ONCE)
            vectors = _integer_rows(part.column("vector"))
            leading = np.frombuffer(b"".join(part.column("leading").to_pylist()), "<f8").reshape(len(vectors), -1)
            yield part, vectors, *nearest(vectors, leading, centroids, rotation)


def _next_centroids(stored: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """Floored means of the vectors nearest to each centroid; one without vectors stays."""
    k, width = centroids.shape

    def total(batches):
        sums = np.zeros((k, width + 1), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, centroids, rotation):
            for c in np.unique(cluster):
                own = vectors[cluster == c]
                sums[c] += np.append(own.sum(axis=0), len(own))
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], ["at", "total"])

    summed = stored.mapInArrow(total, "at long, total long").groupBy("at").agg(F.sum("total")).collect()  # k * (width + 1) rows at most
    sums = np.zeros(k * (width + 1), np.int64)
    for at, value in summed:
        sums[at] = value
    sums, out = sums.reshape(k, -1), centroids.copy()
    used = sums[:, -1] > 0
    out[used] = sums[used, :-1] // sums[used, -1:]
    return out


def cluster_vectors(
    embeddings: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", dimensions: int = DIMENSIONS,
    k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 3,
) -> DataFrame:
    """k-means clusters of all usable vectors, the same at every partitioning; one row per row with such a vector.

    Components are scaled by :data:`SCALE` and floored.  Vectors of another
    length, null ones, and those with a null, non-finite or larger component
    than :data:`LARGEST` after scaling are left out.  The first centroids are
    the ``k`` vectors whose ids have the smallest SHA-256 of ``seed:id``; with
    fewer vectors there are fewer.  Repeated ids count as often as they occur,
    and a null id never starts a centroid while others are left.  Columns:
    ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``, the digest of the final centroid.
    """
    rows = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("v"))
    usable = (F.size("v") == dimensions) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / SCALE))
    rows = rows.where(F.coalesce(usable, F.lit(False)))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample = rows.orderBy(order.asc_nulls_last(), "v").limit(max(SAMPLE_VECTORS, k)).select("v").toArrow().column(0).combine_chunks()
    sample = np.floor(SCALE * sample.flatten().to_numpy().reshape(-1, dimensions)).astype(np.int64)
    if not len(sample):
        sample = np.zeros((1, dimensions), np.int64)  # no row will ask for it
    rotation, centroids = Rotation(sample), sample[:k]

    def rotated(batches):
        for batch in batches:
            vectors = np.floor(SCALE * batch.column(1).flatten().to_numpy().reshape(-1, dimensions)).astype(np.int64)
            packed = ([r.tobytes() for r in a] for a in (vectors.astype("<i4"), rotation.leading(vectors).astype("<f8")))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(p, pa.binary()) for p in packed)], ["vec_id", "vector", "leading"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    stored = materialize(rows.mapInArrow(rotated, f"vec_id {id_type}, vector binary, leading binary"))
    for _ in range(rounds):
        centroids = _next_centroids(stored, centroids, rotation)

    def placed(batches):
        for part, _, cluster, distance in _assigned(batches, centroids, rotation):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    found = materialize(stored.mapInArrow(placed, f"vec_id {id_type}, cluster int, distance long"))
    totals = {c: t for c, t in found.groupBy("cluster").agg(F.sum("distance")).collect()}  # one row per centroid
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = [(c, totals[c], sum(totals.values()), digests[c]) for c in sorted(totals)]
    summary = rows.sparkSession.createDataFrame(per_cluster, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
