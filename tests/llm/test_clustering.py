import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from leadloom import InputError
from leadloom.llm import queries
from leadloom.llm.clustering import Centroids, cluster_vectors
from leadloom.llm.simplex import Simplex, distance_bounds
from tests import plain
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, dimensions, n_clusters, seed=0):
    """Run ten iterations of Lloyd's algorithm.

    Return each valid row's ID, cluster and squared distance, along with the final centroids.
    """
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector and len(vector) == dimensions
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        (sha256(f"{seed}:{n}") if n is not None else "z", point) for n, point in points
    )
    centroids = [point for _, point in shuffled[:n_clusters]]

    def find_nearest(point):
        distances = [
            sum((a - b) ** 2 for a, b in zip(point, c, strict=True)) for c in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(10):
        members = [[] for _ in centroids]
        for _, point in points:
            members[find_nearest(point)[0]].append(point)
        means = (
            [sum(values) // len(values) for values in zip(*cluster)]
            for cluster in members
        )
        centroids = [
            mean or previous for mean, previous in zip(means, centroids, strict=True)
        ]
    return [(vec_id, *find_nearest(point)) for vec_id, point in points], centroids


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 999),
    st.integers(1, 12),
    st.integers(1, 12),
    st.sampled_from([1, 9, 2**22]),
)
def test_distance_bounds_hold_for_low_rank_points_at_any_scale(
    seed, rank, n_pivots, scale
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-scale, scale + 1, (40, rank)) @ rng.integers(
        -1, 2, (rank, 12)
    )
    points[-5:] += rng.integers(-1, 2, (5, 12))
    apexes = Simplex(points[:n_pivots]).apexes(points)
    lower, upper = distance_bounds(apexes, apexes)
    exact = ((points[:, None] - points) ** 2).sum(axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()


def test_bounds_prune_to_one_centroid_for_well_separated_clusters():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (8, 64))
    points = centres[np.arange(2_000) % 8] + rng.integers(-150, 150, (2_000, 64))
    simplex = Simplex(points[:16])
    best_candidates, _, other_candidates = Centroids(centres, simplex).shortlist(
        points, simplex.apexes(points)
    )
    assert (
        best_candidates == np.arange(2_000) % 8
    ).all() and not other_candidates.any()


def test_edge_cases_match_reference_kmeans(spark):
    grid = np.random.default_rng(2).integers(-2, 3, (90, 3)) / 1024
    rows = [
        *enumerate(grid.tolist()),
        *[(7, [0.5, -0.25, 0.0])] * 60,
        (None, [-0.5, 100.0, 3.0]),
        *(
            (100, invalid)
            for invalid in (None, [], [1.0, 2.0], [1.0] * 4, [1.0, None, 2.0])
        ),
        *(
            (101, [0.0, 1.0, non_finite])
            for non_finite in (math.nan, math.inf, -math.inf)
        ),
    ]
    vectors = corpus.with_extra_columns(
        plain.create_df(spark, rows, VECTOR_SCHEMA)
    ).withColumn("Cluster", lit(9))
    members, clusters = cluster_vectors(
        vectors.repartition(5), dimensions=3, n_clusters=6
    )
    expected, centroids = reference_kmeans(rows, 3, 6)
    actual = corpus.to_multiset(
        corpus.collect_and_check_columns(members), "vec_id", "cluster", "distance"
    )
    assert actual == Counter(expected)
    assert [row.centroid for row in clusters.collect()] == centroids


def test_identical_vectors_join_first_cluster_and_empty_clusters_keep_centroids(spark):
    vectors = plain.create_df(
        spark, [(n, [0.5, -1e-9]) for n in range(3)], VECTOR_SCHEMA
    )
    _, clusters = cluster_vectors(vectors, dimensions=2, n_clusters=5)
    assert plain.rows(clusters) == [
        (n, [512, -1], size, 0) for n, size in enumerate((3, 0, 0))
    ]


def test_handles_null_vectors_and_rejects_zero_clusters_and_overflow(spark):
    members, clusters = cluster_vectors(
        plain.create_df(spark, [(1, None)], VECTOR_SCHEMA), 2, 3
    )
    assert (
        members.select("vec_id", "cluster", "distance").collect()
        == clusters.collect()
        == []
    )
    out_of_range_df = plain.create_df(spark, [(1, [1e30, 0.0])], VECTOR_SCHEMA)
    with pytest.raises(InputError):
        cluster_vectors(out_of_range_df, 2, 0)
    with pytest.raises(Exception, match="must lie within"):
        cluster_vectors(out_of_range_df, 2, 1)


def test_query_matches_reference_kmeans(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    members, centroids = reference_kmeans(
        [(row["vec_id"], row["embedding"]) for row in rows], 64, 8, seed=3
    )
    inertias = [
        sum(distance for _, cluster, distance in members if cluster == n)
        for n in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    assert plain.rows(queries.centroid_clusters(spark, sample_dir)) == sorted(expected)
