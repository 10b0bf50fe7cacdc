"""Spatial joins to branches. Distances are computed between ZIP centroids, never per person."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from leadloom.functions.geo import MAX_DISTANCE_MILES, Grid, Point, haversine_miles
from leadloom.functions.text import clean_zip
from leadloom.rules import DEFAULT_RULES
from leadloom.sources.scratch import materialize

PERSON_AND_HQ_ZIP_COLUMNS = ("zip", "hq_zip")

_ZIP_COORDINATE_COLUMNS = ("lat", "lon")
_BRANCH_COORDINATE_COLUMNS = ("branch_lat", "branch_lon")

_SEARCH_RADII_MILES = (250, 1000, MAX_DISTANCE_MILES)


def locate(
    rows: DataFrame, zip_centroids: DataFrame, zip_column: str, point: Point
) -> DataFrame:
    """Add the centroid of a normalized ZIP column as the ``point`` columns; null if unknown."""
    centroids = zip_centroids.select("zip", *_ZIP_COORDINATE_COLUMNS).toDF(
        zip_column, *point
    )
    return rows.join(centroids, zip_column, "left")


def compute_branch_coverage(
    branches: DataFrame,
    zip_centroids: DataFrame,
    miles: float = DEFAULT_RULES.radius_miles,
) -> DataFrame:
    """Return one row per branch and ``zip`` within ``miles`` (inclusive), with their distance."""
    grid = Grid.for_radius(miles)
    return (
        zip_centroids.withColumn("cell", grid.cell(_ZIP_COORDINATE_COLUMNS))
        .join(_explode_branch_grid_cells(branches, zip_centroids, grid, miles), "cell")
        .select(
            "branch_id",
            "zip",
            haversine_miles(_BRANCH_COORDINATE_COLUMNS, _ZIP_COORDINATE_COLUMNS).alias(
                "miles"
            ),
        )
        .where(col("miles") <= miles)
    )


def build_coverage_lookup(
    branches: DataFrame,
    zip_centroids: DataFrame,
    miles: float = DEFAULT_RULES.radius_miles,
) -> DataFrame:
    """Build a lookup table from ``zip`` to arrays of ``branches`` and ``miles``, nearest first.

    Its size depends only on the numbers of ZIP codes and branches.
    """
    return materialize(
        compute_branch_coverage(branches, zip_centroids, miles)
        .groupBy("zip")
        .agg(expr("sort_array(collect_list((miles, branch_id))) AS near"))
        .selectExpr("zip", "near.branch_id AS branches", "near.miles AS miles")
    )


def with_nearby_branches(
    rows: DataFrame,
    reach: DataFrame,
    zip_columns: Sequence[str] = PERSON_AND_HQ_ZIP_COLUMNS,
) -> DataFrame:
    """Add ``branch_ids``, the distinct branches that cover any of a row's normalized ZIP columns.

    Also adds ``<column>_branches`` and ``<column>_miles`` from the coverage lookup ``reach``.
    """
    for column in zip_columns:
        lookup = reach.toDF(column, f"{column}_branches", f"{column}_miles")
        rows = rows.join(lookup, column, "left")
    branch_arrays = ", ".join(
        f"coalesce({column}_branches, array())" for column in zip_columns
    )
    return rows.withColumn(
        "branch_ids", expr(f"array_distinct(concat({branch_arrays}))")
    )


def join_branches_within_radius(
    rows: DataFrame,
    reach: DataFrame,
    zip_columns: Sequence[str] = PERSON_AND_HQ_ZIP_COLUMNS,
) -> DataFrame:
    """Join each row to every ``branch_id`` that covers any of its normalized ZIP columns."""
    # With a plain explode, the optimizer would infer a size filter that builds each array twice.
    return (
        with_nearby_branches(rows, reach, zip_columns)
        .withColumn("branch_id", explode_outer("branch_ids"))
        .where("branch_id IS NOT NULL")
        .drop("branch_ids")
    )


def miles_to_branch(zip_column: str) -> Column:
    """Return the distance from the row's branch to a ZIP column, or null if outside the radius.

    Use after :func:`join_branches_within_radius`.
    """
    position = f"int(array_position({zip_column}_branches, branch_id))"
    return expr(f"get({zip_column}_miles, {position} - 1)")


def nearest_covering_branch(
    zip_columns: Sequence[str] = PERSON_AND_HQ_ZIP_COLUMNS,
) -> Column:
    """Return the minimum ``(miles, branch_id)``, or null if no branch covers the row.

    Use after :func:`with_nearby_branches`.
    """
    nearest_exprs = (
        f"nvl2({name}_miles, ({name}_miles[0] AS miles, {name}_branches[0] AS branch_id), NULL)"
        for name in zip_columns
    )
    return expr(f"array_min(array({', '.join(nearest_exprs)}))")


def with_nearest_branch(
    zips: DataFrame, branches: DataFrame, zip_centroids: DataFrame
) -> DataFrame:
    """Add ``nearest_branch_id`` and ``miles``, at any distance, to rows with a unique ``zip``.

    The search radius expands in steps, and each step only searches for ZIPs that are still
    unmatched. Ties are broken by the lowest branch id.
    """
    result = locate(zips, zip_centroids, "zip", _ZIP_COORDINATE_COLUMNS)
    group_columns = result.columns
    result = result.withColumn(
        "nearest", lit(None).cast("struct<miles:double,branch_id:bigint>")
    )
    distance = haversine_miles(_BRANCH_COORDINATE_COLUMNS, _ZIP_COORDINATE_COLUMNS)
    for miles in _SEARCH_RADII_MILES:
        grid = Grid.for_radius(miles)
        branch_in_range = when(
            distance <= miles, struct(distance.alias("miles"), "branch_id")
        )
        result = (
            result.withColumn(
                "cell", when(isnull("nearest"), grid.cell(_ZIP_COORDINATE_COLUMNS))
            )
            .join(
                _explode_branch_grid_cells(branches, zip_centroids, grid, miles),
                "cell",
                "left",
            )
            .groupBy(*group_columns)
            .agg(F.min(coalesce("nearest", branch_in_range)).alias("nearest"))
        )
    return result.select(
        *zips.columns,
        col("nearest.branch_id").alias("nearest_branch_id"),
        "nearest.miles",
    )


def _explode_branch_grid_cells(
    branches: DataFrame, zip_centroids: DataFrame, grid: Grid, miles: float
) -> DataFrame:
    branch_zips = branches.select("branch_id", clean_zip("branch_zip").alias("zip"))
    geocoded = locate(
        branch_zips, zip_centroids, "zip", _BRANCH_COORDINATE_COLUMNS
    ).where("branch_lat IS NOT NULL")
    cell = explode(grid.cells_around(_BRANCH_COORDINATE_COLUMNS, miles))
    return geocoded.select("branch_id", *_BRANCH_COORDINATE_COLUMNS, cell.alias("cell"))
