"""K-means clustering of embeddings, in integer arithmetic for reproducibility on any Spark cluster.

Each vector is materialized once with its apex projection over a few pivots (see
:mod:`leadloom.llm.simplex`). Each iteration of Lloyd's algorithm scans that table, prunes centroids
whose lower bound exceeds another centroid's upper bound or exact distance, and computes exact
distances for the rest. Only partial sums per task and centroid are shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    expr,
    floor,
    forall,
    lit,
    raise_error,
    sha2,
    size,
    struct,
    transform,
    when,
)

from leadloom.errors import InputError
from leadloom.llm.documents import temp_column_name, expand_struct
from leadloom.llm.simplex import Simplex, distance_bounds, squared_distances
from leadloom.sources.scratch import materialize

CLUSTER_SCHEMA = (
    "cluster int, centroid array<bigint>, n_vectors bigint, cluster_inertia bigint"
)

# Twice the squared distance between two vectors with this norm still fits in a bigint.
_MAX_VECTOR_NORM = 1_070_000_000

# Number of (vector, centroid) pairs for which a task computes distance bounds at a time.
_PAIRS_PER_BATCH = 1 << 20


class ClusteringResult(NamedTuple):
    """The valid rows with their ``cluster`` and squared ``distance``, and per-cluster summaries."""

    members: DataFrame
    clusters: DataFrame


class Centroids:
    """The centroids of one iteration and their apex projections."""

    def __init__(self, points: np.ndarray, simplex: Simplex):
        self.points = points
        self._apexes = simplex.apexes(points)

    def shortlist(
        self, points: np.ndarray, apexes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Estimate each point's nearest centroid from the distance bounds.

        Return that centroid, its exact squared distance, and a mask of the remaining candidates.
        """
        lower, upper = distance_bounds(apexes, self._apexes)
        estimated_nearest = (lower + upper).argmin(axis=1)
        distances = squared_distances(points, self.points[estimated_nearest])
        candidates = lower <= np.minimum(upper.min(axis=1), distances)[:, None]
        candidates[np.arange(len(points)), estimated_nearest] = False
        return estimated_nearest, distances, candidates

    def nearest(
        self, points: np.ndarray, apexes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties) and its squared distance."""
        clusters = np.empty(len(points), np.int32)
        distances = np.empty(len(points), np.int64)
        batch_size = max(_PAIRS_PER_BATCH // len(self.points), 1)
        for start in range(0, len(points), batch_size):
            batch = slice(start, start + batch_size)
            clusters[batch], distances[batch], candidates = self.shortlist(
                points[batch], apexes[batch]
            )
            for candidate in np.flatnonzero(candidates.any(axis=0)):
                rows = start + np.flatnonzero(candidates[:, candidate])
                exact = squared_distances(points[rows], self.points[candidate])
                is_better = exact < distances[rows] + (candidate < clusters[rows])
                clusters[rows[is_better]], distances[rows[is_better]] = (
                    candidate,
                    exact[is_better],
                )
        return clusters, distances


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    n_clusters: int,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
    n_pivots: int = 48,
) -> ClusteringResult:
    """Cluster the rows of ``vectors (vec_id, embedding)`` by squared Euclidean distance.

    Each component ``x`` is quantized to ``floor(scale * x)``. The initial centroids are the vectors
    with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration updates a centroid to the mean
    of its vectors, rounded down, or leaves it unchanged if its cluster is empty. A final pass then
    assigns the vectors to the resulting centroids.

    A row is dropped unless its embedding has exactly ``dimensions`` components, all finite and
    non-null. Duplicate rows are kept, including as initial centroids. During initialization, null
    ids sort last and vectors with the same id sort by their components. Distance ties go to the
    lowest centroid index. With fewer vectors than ``n_clusters`` there is one centroid per vector,
    and with no vectors both outputs are empty. Other columns pass through, unless they are named
    ``cluster`` or ``distance``. The job fails if a distance could overflow a bigint.
    """
    if min(dimensions, n_clusters, scale, n_pivots) < 1 or rounds < 0:
        raise InputError("dimensions, n_clusters, scale and n_pivots must be positive")
    spark = vectors.sparkSession
    temp_col = temp_column_name(vectors)
    valid_df = vectors.where(_is_valid_embedding(dimensions)).withColumn(
        temp_col, _quantize_embedding(scale)
    )
    sample = _sample_points_by_hash(
        valid_df.select("vec_id", temp_col), seed, max(n_clusters, n_pivots)
    )
    if not len(sample):
        null_assignment = lit(None).cast("struct<cluster: int, distance: bigint>")
        members = expand_struct(valid_df, null_assignment).drop(temp_col)
        return ClusteringResult(members, spark.createDataFrame([], CLUSTER_SCHEMA))

    simplex = Simplex(sample[:n_pivots])
    projected = struct(
        col(temp_col).alias("point"),
        _project_to_apex(simplex, col(temp_col)).alias("apex"),
    )
    projected_df = materialize(valid_df.withColumn(temp_col, projected))
    centroids = Centroids(sample[:n_clusters], simplex)
    for _ in range(rounds):
        updated_points = _update_centroids(
            projected_df.select(f"{temp_col}.*"), centroids
        )
        if np.array_equal(updated_points, centroids.points):
            break
        centroids = Centroids(updated_points, simplex)

    members = materialize(
        expand_struct(
            projected_df, _assign_nearest_centroid(centroids, col(temp_col))
        ).drop(temp_col)
    )
    return ClusteringResult(members, _summarize_clusters(members, centroids))


def _is_valid_embedding(dimensions: int) -> Column:
    # Spark orders NaN above infinity, so one comparison rejects both.
    all_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return (size("embedding") == dimensions) & all_finite


def _quantize_embedding(scale: int) -> Column:
    squared_norm = (
        expr("aggregate(embedding, 0D, (total, x) -> total + double(x) * x)") * scale**2
    )
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    overflow_error = raise_error(
        lit(f"a scaled vector must lie within {_MAX_VECTOR_NORM} of zero")
    )
    return when(squared_norm <= _MAX_VECTOR_NORM**2, quantized).otherwise(
        overflow_error
    )


def _sample_points_by_hash(points: DataFrame, seed: int, n_points: int) -> np.ndarray:
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample_df = (
        points.toDF("vec_id", "point")
        .orderBy(id_hash.asc_nulls_last(), "point")
        .limit(n_points)
    )
    return np.array([row.point for row in sample_df.collect()], np.int64)


def _project_to_apex(simplex: Simplex, point: Column) -> Column:
    @arrow_udf("array<double>")
    def project(points: pa.Array) -> pa.Array:
        apexes = simplex.apexes(_to_matrix(points))
        offsets = np.arange(0, apexes.size + 1, apexes.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, apexes.ravel())

    return project(point)


def _assign_nearest_centroid(centroids: Centroids, projected: Column) -> Column:
    @arrow_udf("cluster int, distance bigint")
    def assign(points: pa.Array, apexes: pa.Array) -> pa.Array:
        assignments = centroids.nearest(_to_matrix(points), _to_matrix(apexes))
        return pa.StructArray.from_arrays(assignments, ["cluster", "distance"])

    return assign(projected.point, projected.apex)


def _update_centroids(projected_df: DataFrame, centroids: Centroids) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm and return the updated centroids."""
    totals = (
        projected_df.mapInArrow(
            partial(_compute_partial_sums, centroids),
            "cell bigint, total bigint, n bigint",
        )
        .groupBy("cell")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .toArrow()
    )
    cells, sums, counts = (column.to_numpy() for column in totals.columns)
    means = centroids.points.copy()
    means.flat[cells] = sums // counts
    return means


def _compute_partial_sums(
    centroids: Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sum and count per ``cell``, the flat index of one centroid component."""
    sums = np.zeros_like(centroids.points)
    counts = np.zeros_like(centroids.points)
    for batch in batches:
        points = _to_matrix(batch["point"])
        clusters, _ = centroids.nearest(points, _to_matrix(batch["apex"]))
        np.add.at(sums, clusters, points)
        counts += np.bincount(clusters, minlength=len(counts))[:, None]
    cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": cells, "total": sums.flat[cells], "n": counts.flat[cells]}
    )


def _summarize_clusters(members: DataFrame, centroids: Centroids) -> DataFrame:
    stats_rows = members.groupBy("cluster").agg(count("*"), F.sum("distance")).collect()
    stats = {
        cluster: (n_vectors, inertia) for cluster, n_vectors, inertia in stats_rows
    }
    cluster_ids = range(len(centroids.points))
    n_vectors, inertias = zip(
        *(stats.get(cluster, (0, 0)) for cluster in cluster_ids), strict=True
    )
    columns = {
        "cluster": cluster_ids,
        "centroid": centroids.points.tolist(),
        "n_vectors": n_vectors,
        "cluster_inertia": inertias,
    }
    return members.sparkSession.createDataFrame(pa.table(columns), CLUSTER_SCHEMA)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
