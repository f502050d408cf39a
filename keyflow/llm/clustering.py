"""Cluster integer vectors around exact centroids, updating distances only where centroids moved."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import run_dir

LARGEST = 1 << 27  # squared distances between larger components could leave 64 bits


def to_grid(vectors: DataFrame, column: str, size: int, scale: int, id_col: str = "vec_id") -> DataFrame:
    """The vectors of ``size`` components, each component multiplied by ``scale`` and rounded down.

    Vectors that are null, of another size or with a null, NaN, infinite or, after scaling, larger component
    than ``LARGEST`` are left out. Returns the id column and ``vector``.
    """
    fits = F.forall(F.col(column), lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    scaled = F.transform(F.col(column), lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where((F.size(column) == size) & fits).select(id_col, scaled.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _assign(change: np.ndarray, norms: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bring the dot products up to date with the centroids' changed components, then pick the nearest centroid."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors, dots = _matrix(batch.column("vector")), _matrix(batch.column("dots")).copy()
        for c in np.flatnonzero(change.any(1)):
            moved = np.flatnonzero(change[c])
            dots[:, c] += vectors[:, moved] @ change[c, moved]
        distances = (vectors * vectors).sum(1)[:, None] - 2 * dots + norms
        cluster = distances.argmin(1)  # the first of equal ones
        ends = pa.array(np.arange(0, dots.size + 1, dots.shape[1]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("vector"), pa.ListArray.from_arrays(ends, pa.array(dots.ravel())),
             pa.array(cluster.astype(np.int32)), pa.array(distances[np.arange(len(cluster)), cluster])],
            ["id", "vector", "dots", "cluster", "distance"])


def _sums(shape: tuple[int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of a partition's vectors in each cluster, a row for each component."""
    total, n = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    for batch in batches:
        if batch.num_rows:
            vectors, cluster = _matrix(batch.column("vector")), batch.column("cluster").to_numpy()
            for c in np.unique(cluster):
                total[c] += vectors[cluster == c].sum(0)
                n[c] += np.count_nonzero(cluster == c)
    cluster, place = np.nonzero(n)
    yield pa.RecordBatch.from_arrays(
        [pa.array(cluster), pa.array(place), pa.array(total[cluster, place]), pa.array(n[cluster, place])],
        ["cluster", "place", "total", "n"])


def cluster(vectors: DataFrame, count: int = 16, rounds: int = 3, seed: int = 1, id_col: str = "vec_id") -> DataFrame:
    """Assign each integer vector to one of ``count`` centroids, after ``rounds`` rounds of moving them.

    The first centroids are the vectors whose ``seed:id`` has the smallest SHA-256, as hexadecimal text; rows without
    an id come last and equal ids go by vector. A round assigns all vectors to the nearest centroid, the first of
    equally near ones, and moves each centroid to the rounded-down mean of its vectors; one without vectors stays.
    Every vector's dot products with all centroids are kept from round to round in a written table,
    and only the components in which a centroid moved change them.

    Returns the id column, ``cluster``, ``distance`` (squared), ``centroid``, and ``cluster_inertia`` and ``inertia``, the
    distances added over the cluster and over all (null beyond 64 bits). With fewer vectors than ``count`` there are fewer
    centroids. Every row counts, whatever its id.
    """
    spark, out = vectors.sparkSession, run_dir(vectors.sparkSession, "clustering")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    seeds = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    centroids = np.array([r.vector for r in seeds], np.int64).reshape(len(seeds), len(seeds[0].vector) if seeds else 0)
    change = centroids
    state = vectors.select(F.col(id_col).alias("id"), "vector", F.array_repeat(F.lit(0).cast("long"), len(seeds)).alias("dots"))
    kind = vectors.schema[id_col].dataType.simpleString()
    for i in range(rounds + 1):
        state.select("id", "vector", "dots").mapInArrow(
            functools.partial(_assign, change, (centroids * centroids).sum(1)),
            f"id {kind}, vector array<int>, dots array<long>, cluster int, distance long").write.parquet(f"{out}/{i}")
        state = spark.read.parquet(f"{out}/{i}")
        if i == rounds:
            break
        sums = state.select("vector", "cluster").mapInArrow(
            functools.partial(_sums, centroids.shape), "cluster long, place long, total long, n long"
        ).groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()  # one for each component
        moved, at = centroids.copy(), (sums["cluster"].to_numpy(), sums["place"].to_numpy())
        moved[at] = sums["total"].to_numpy() // sums["n"].to_numpy()
        centroids, change = moved, moved - centroids

    inertia = state.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = state.agg(F.try_sum("distance")).first()[0]
    places = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return state.join(F.broadcast(places.join(inertia, "cluster")), "cluster").select(  # at most ``count`` rows
        F.col("id").alias(id_col), "cluster", "distance", "centroid", "cluster_inertia", F.lit(whole).cast("long").alias("inertia"))
