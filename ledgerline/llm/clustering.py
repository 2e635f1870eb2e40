"""Clustering of vectors around centroids in exact integers, with most distances ruled out by bounds."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize

# Most pivots whose distances are kept for every vector.
PIVOTS = 12
# A further pivot must rise above the simplex of the others by this share of the largest distance.
LEAST_HEIGHT = 0.1
# Share of the squared distances by which rounding may move a bound.
ROUNDING = 1e-6
# Larger components could overflow a squared distance.
LARGEST_COMPONENT = (1 << 27) - 1
FARTHEST = np.iinfo(np.int64).max


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """The exact squared Euclidean distance of every integer vector to one point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


class Simplex:
    """Places points by nothing but their distances to a few pivots.

    The pivots are the corners of a simplex. A point becomes the apex over it:
    its foot in the simplex's space and its height above. The distance between
    two apexes on the same side of the simplex is a lower bound of the points'
    distance, and that with one of them on the other side is an upper bound.
    """

    def __init__(self, candidates: np.ndarray):
        """Choose pivots among the candidates, each the highest above the simplex of those before."""
        self.pivots, self.corners = candidates[:1], np.zeros((1, 0))
        reach = np.sqrt(squared_distances(candidates, candidates[0]).max())
        while len(self.pivots) < PIVOTS:
            apexes = self.apexes(candidates)
            highest = int(apexes[:, -1].argmax())
            if apexes[highest, -1] <= LEAST_HEIGHT * reach:
                return
            self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apexes[highest]])
            self.pivots = np.vstack([self.pivots, candidates[highest]])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """The apex of every vector: its foot's coordinates, then its height."""
        squares = np.stack([squared_distances(vectors, pivot) for pivot in self.pivots], axis=1).astype(float)
        offsets = (squares[:, :1] - squares[:, 1:] + (self.corners[1:] ** 2).sum(axis=1)) / 2
        foot = np.linalg.solve(self.corners[1:], offsets.T).T if len(self.pivots) > 1 else offsets
        height = np.sqrt(np.maximum(squares[:, 0] - (foot ** 2).sum(axis=1), 0))
        return np.column_stack([foot, height])


class Centroids:
    """Centroids with their apexes, to find the nearest one of many vectors."""

    def __init__(self, points: np.ndarray, simplex: Simplex):
        self.points, self.simplex = points, simplex

    @cached_property
    def apexes(self) -> np.ndarray:
        return self.simplex.apexes(self.points)

    def possible(self, apexes: np.ndarray) -> np.ndarray:
        """Whether each centroid can be the nearest one of each vector, by the bounds alone."""
        foot, height = apexes[:, None, :-1], apexes[:, -1:]
        level = ((foot - self.apexes[:, :-1]) ** 2).sum(axis=2)
        slack = ROUNDING * ((apexes ** 2).sum(axis=1)[:, None] + (self.apexes ** 2).sum(axis=1))
        lower = level + (height - self.apexes[:, -1]) ** 2 - slack
        upper = level + (height + self.apexes[:, -1]) ** 2 + slack
        return lower <= upper.min(axis=1, keepdims=True)

    def nearest(self, vectors: np.ndarray, apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
        possible = self.possible(apexes)
        squares = np.full(possible.shape, FARTHEST)
        for k, point in enumerate(self.points):
            rows = np.flatnonzero(possible[:, k])
            squares[rows, k] = squared_distances(vectors[rows], point)
        chosen = squares.argmin(axis=1)
        return chosen, squares[np.arange(len(chosen)), chosen]


def whole_components(vector: Column, scale: int) -> Column:
    """Every component as the integer ``floor(scale * component)``."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    outsized = F.exists(whole, lambda x: F.abs(x) > LARGEST_COMPONENT)
    return F.when(outsized, F.raise_error(F.lit(f"a scaled component exceeds {LARGEST_COMPONENT}"))).otherwise(whole)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def cluster_vectors(vectors: DataFrame, size: int, clusters: int = 16, rounds: int = 3, scale: int = 64,
                    seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign integer vectors to the centroids that some rounds of exact k-means give.

    Vectors with exactly ``size`` components, none null, infinite or NaN, are
    kept; others are left out. The first centroids are the vectors with the
    smallest SHA-256 of ``<seed>:<id>``; a null id comes last. Each round
    assigns every vector to its nearest centroid, the smaller number of equally
    near ones, and moves each centroid with vectors to their mean, rounded down.

    Returns one row per kept vector: the id, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia``, its sums over the cluster and over all,
    and ``centroid``, the cluster's last centroid. Repeated rows stay repeated,
    other columns are left out, and fewer vectors than ``clusters`` give fewer
    centroids. Only centroids and their sums reach the driver.
    """
    spark = vectors.sparkSession
    source = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = source.where((F.size("vector") == size) & finite).select("id", whole_components(F.col("vector"), scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    id_type = whole.schema["id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"{id_col} {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<bigint>")
    points = np.array([row["vector"] for row in first], np.int64)
    simplex = Simplex(points)
    width = len(simplex.pivots)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column("vector"), size))
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(apexes)], ["id", "vector", "apex"])

    placed = materialize(whole.mapInArrow(project, f"id {id_type}, vector array<bigint>, apex array<double>"))

    def assigned(batches: Iterator[pa.RecordBatch], centroids: Centroids) -> Iterator[tuple]:
        for batch in batches:
            members = _matrix(batch.column("vector"), size)
            yield batch, members, *centroids.nearest(members, _matrix(batch.column("apex"), width))

    for _ in range(rounds):
        centroids = Centroids(points, simplex)

        def add_up(batches: Iterator[pa.RecordBatch], centroids=centroids) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids.points), size + 1), np.int64)
            for _, members, chosen, _ in assigned(batches, centroids):
                for k in np.unique(chosen):
                    own = members[chosen == k]
                    sums[k] += [len(own), *own.sum(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), _lists(sums)],
                                             ["cluster", "sums"])

        parts = placed.mapInArrow(add_up, "cluster int, sums array<bigint>").select("cluster", F.posexplode("sums"))
        totals = parts.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).collect()
        total = {(row["cluster"], row["pos"]): int(row["total"]) for row in totals}
        points = np.array([[total[k, i + 1] // total[k, 0] for i in range(size)] if total[k, 0] else point
                           for k, point in enumerate(points)], np.int64)

    last = Centroids(points, simplex)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, chosen, distance in assigned(batches, last):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(chosen.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    labelled = materialize(placed.mapInArrow(label, f"id {id_type}, cluster int, distance long"))
    inertia = {row["cluster"]: row["inertia"] for row in
               labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = spark.createDataFrame(
        [(k, value, sum(inertia.values()), points[k].tolist()) for k, value in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<bigint>")
    # One row per centroid, so the broadcast is bounded by their number.
    return labelled.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
