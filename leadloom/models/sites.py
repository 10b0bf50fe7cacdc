"""Branch site selection using weighted k-means over company locations."""

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    from_json,
    inline,
    least,
    lit,
    posexplode,
)

from leadloom.sources.scratch import materialize

SiteCoordinates = list[tuple[float, float]]

# A run has converged once updating its centroids would cut its cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3


def propose_branch_sites(
    companies: DataFrame, n_sites: int = 10, starts: int = 4
) -> DataFrame:
    """Assign each company, located at its ZIP centroid, to the nearest of ``n_sites`` new sites.

    Sites minimize the squared distance in degrees and are numbered from west to east. ``starts``
    is the number of k-means runs. Each iteration of Lloyd's algorithm is a single aggregation over
    all runs, and only the sites are collected to the driver. The first run is initialized from
    equal-width longitude bands, so the result is never worse than that baseline. The lowest-cost
    solution is used.
    """
    companies = materialize(companies)
    points = materialize(
        companies.groupBy("lat", "lon").agg(count("*").alias("weight"))
    )
    n_points, min_lon, max_lon = points.agg(
        count("*"), F.min("lon"), F.max("lon")
    ).first()
    sites: SiteCoordinates = []
    if n_points:
        scaled_lon = (col("lon") - min_lon) / (max_lon - min_lon or 1)
        band = least(floor(n_sites * scaled_lon), lit(n_sites - 1))
        band_centroids = sorted(
            tuple(row.centre)
            for row in points.groupBy(band).agg(_weighted_centroid()).collect()
        )
        sites = _fit_kmeans(
            points,
            [band_centroids, *[band_centroids[:1]] * (starts - 1)],
            min(n_sites, n_points),
        )
    sorted_sites = _sites_to_literal([sorted(sites, key=lambda site: site[::-1])])[0]
    assigned = companies.withColumn("sites", sorted_sites).withColumn(
        "site", _nearest_site().site
    )
    return assigned.selectExpr(
        *companies.columns,
        "site + 1 site_id",
        "sites[site][0] site_lat",
        "sites[site][1] site_lon",
    )


def _fit_kmeans(
    points: DataFrame, starts: list[SiteCoordinates], n_sites: int
) -> SiteCoordinates:
    """Run k-means to convergence from each initialization and return the lowest-cost sites.

    A run with too few sites adds one per iteration, sampling a point in proportion to its weight
    times its squared distance, as in k-means++ (Arthur and Vassilvitskii, 2007).
    """
    solutions = []
    while any(starts):
        for run_index, clusters in _summarize_clusters(points, starts).items():
            sites, cost = starts[run_index], sum(row.cost for row in clusters)
            cost_reduction = sum(
                row.mass * math.dist(row.centre, sites[row.site]) ** 2
                for row in clusters
            )
            starts[run_index] = [tuple(row.centre) for row in clusters]
            if len(clusters) < n_sites:
                starts[run_index].append(max(row.drawn for row in clusters)[1:])
            elif cost_reduction <= _CONVERGENCE_TOLERANCE * cost:
                solutions.append((cost, sites))
                starts[run_index] = []
    return min(solutions)[1]


def _summarize_clusters(
    points: DataFrame, starts: list[SiteCoordinates]
) -> dict[int, list[Row]]:
    """Assign points to their nearest site and return per-cluster statistics for each run."""
    exponential_sample = (
        "-ln((pmod(xxhash64(lat, lon, start, size(sites)), 1000000) + 0.5D) / 1000000)"
    )
    summaries = (
        points.select(
            "*", posexplode(_sites_to_literal(starts)).alias("start", "sites")
        )
        .where("size(sites) > 0")
        .select("*", inline(array(_nearest_site())))
        .groupBy("start", "site")
        .agg(
            _weighted_centroid(),
            expr("sum(weight) AS mass"),
            expr("sum(weight * distance) AS cost"),
            expr(f"max((weight * distance / {exponential_sample}, lat, lon)) AS drawn"),
        )
    )
    clusters_by_run = defaultdict(list)
    for row in sorted(summaries.collect()):
        clusters_by_run[row.start].append(row)
    return clusters_by_run


def _nearest_site() -> Column:
    return expr(
        "array_min(transform(sites, (at, site) ->"
        " (pow(lat - at[0], 2) + pow(lon - at[1], 2) AS distance, site AS site)))"
    )


def _weighted_centroid() -> Column:
    means = (
        f"round(sum(weight * {axis}) / sum(weight), 10)" for axis in ("lat", "lon")
    )
    return expr(f"array({', '.join(means)}) AS centre")


def _sites_to_literal(starts: list[SiteCoordinates]) -> Column:
    return from_json(lit(json.dumps(starts)), "array<array<array<double>>>")
