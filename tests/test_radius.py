import random

import pytest

from leadloom.operators import radius
from tests import plain

# Test points are clustered around a city, both poles, the antimeridian and the origin.
CENTRES = [
    (42.0, -71.0),
    (89.6, 0.0),
    (-89.6, 90.0),
    (52.0, 180.0),
    (0.0, 0.0),
    (75.0, -179.0),
]


@pytest.fixture(scope="module")
def points():
    rng = random.Random(7)

    def add_jitter(lat, lon):
        lon += rng.uniform(-180, 180) if abs(lat) > 89 else rng.uniform(-3, 3)
        return max(-90.0, min(90.0, lat + rng.uniform(-1, 1))), (lon + 180) % 360 - 180

    return {f"{n:05d}": add_jitter(*CENTRES[n % len(CENTRES)]) for n in range(600)}


@pytest.fixture
def centroids(table, points):
    return table(
        "zip_centroids", *(dict(zip=z, lat=p[0], lon=p[1]) for z, p in points.items())
    )


def create_branches_df(table, branch_ids):
    geocoded = [dict(branch_id=n, branch_zip=f"{n}.0") for n in branch_ids]
    return table(
        "branches",
        *geocoded,
        dict(branch_id=-1),
        dict(branch_id=-2, branch_zip="99999"),
    )


@pytest.mark.parametrize("miles", [0, 10, 50, 700, 13_000])
def test_coverage_matches_brute_force(table, points, centroids, miles):
    coverage = radius.compute_branch_coverage(
        create_branches_df(table, range(18)), centroids, miles
    )
    distances = {
        (branch, zip_code): plain.miles(points[f"{branch:05d}"], point)
        for branch in range(18)
        for zip_code, point in points.items()
    }
    expected = sorted(
        (*pair, pytest.approx(d)) for pair, d in distances.items() if d <= miles
    )
    assert plain.rows(coverage) == expected


@pytest.mark.parametrize("numbers", [[0], [1, 3, 6, 9, 12]])
def test_nearest_branch_matches_brute_force(table, points, centroids, numbers):
    branches = create_branches_df(table, numbers)
    result = radius.with_nearest_branch(centroids.select("zip"), branches, centroids)
    expected = [
        (zip_code, min(numbers, key=lambda n: plain.miles(points[f"{n:05d}"], point)))
        for zip_code, point in points.items()
    ]
    assert plain.rows(result, "zip", "nearest_branch_id") == expected


def test_nearest_branch_is_null_without_geocoded_branches(table, centroids):
    result = radius.with_nearest_branch(
        centroids.select("zip"), create_branches_df(table, []), centroids
    )
    assert set(plain.rows(result, "nearest_branch_id", "miles")) == {(None, None)}


def test_contact_matching_on_both_zips_is_not_duplicated(spark, table, centroids):
    contacts = plain.create_df(
        spark,
        [
            (1, "00000", "00000"),
            (2, "00001", "00000"),
            (3, "00000", None),
            (4, None, "00001"),
        ],
        "id int, zip string, hq_zip string",
    )
    nearby = radius.join_branches_within_radius(
        contacts,
        radius.build_coverage_lookup(create_branches_df(table, [0]), centroids),
    )
    assert plain.rows(nearby, "id", "branch_id") == [(1, 0), (2, 0), (3, 0)]
