"""Great-circle distances and a spatial grid that turns distance joins into equi-joins."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_MILES = 3958.8
MAX_DISTANCE_MILES = math.ceil(math.pi * EARTH_RADIUS_MILES)

# Pad every search area slightly so floating-point error cannot exclude a point on the boundary.
_MARGIN_MILES = 0.001

Point = tuple[str, str]
"""Latitude and longitude column names. Both columns are in degrees."""


def haversine_miles(start: Point, end: Point) -> Column:
    """Return the haversine distance in miles: exactly 0 for equal points, null if either is null."""
    (lat1, lon1), (lat2, lon2) = start, end
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    angle = f"2 * atan2(sqrt({haversine}), sqrt(abs(1 - ({haversine}))))"
    return expr(f"{EARTH_RADIUS_MILES}D * {angle}")


def find_points_within_radius(
    points: np.ndarray, lat: float, lon: float, radius_miles: float
) -> np.ndarray:
    """Return a boolean mask of the ``(lat, lon)`` rows within a radius. Runs on executors.

    ``points`` must be sorted by latitude. Uses the same formula as :func:`haversine_miles`,
    evaluated only for the latitude band that can be in range.
    """
    lat_delta = math.degrees((radius_miles + _MARGIN_MILES) / EARTH_RADIUS_MILES)
    band = slice(*np.searchsorted(points[:, 0], [lat - lat_delta, lat + lat_delta]))
    hav_lat, hav_lon = np.sin(np.radians(points[band] - (lat, lon)) / 2).T ** 2
    haversine = (
        hav_lat
        + math.cos(math.radians(lat)) * np.cos(np.radians(points[band, 0])) * hav_lon
    )
    angles = 2 * np.arctan2(np.sqrt(haversine), np.sqrt(np.abs(1 - haversine)))
    in_radius = np.zeros(len(points), bool)
    in_radius[band] = EARTH_RADIUS_MILES * angles <= radius_miles
    return in_radius


@dataclass(frozen=True)
class Grid:
    """A global grid with ``rows`` latitude bands and twice as many longitude bands."""

    rows: int

    @classmethod
    def for_radius(cls, radius_miles: float) -> "Grid":
        """Create a grid with cells about ``radius_miles`` high, with a minimum of one mile."""
        return cls(math.ceil(MAX_DISTANCE_MILES / max(radius_miles, 1.0)))

    def cell(self, point: Point) -> Column:
        """Return the id of the cell containing a point."""
        lat, lon = point
        return expr(self._number(self._band(lat), self._band(lon)))

    def cells_around(self, point: Point, radius_miles: float | str) -> Column:
        """Return the distinct ids of the cells that may be within ``radius_miles`` of a point.

        The radius is a number or a column name. The bounding box widens towards the poles, spans
        all longitudes once it reaches a pole, and wraps around the antimeridian.
        """
        lat, lon = point
        angle = f"((greatest(double({radius_miles}), 0D) + {_MARGIN_MILES}D) / {EARTH_RADIUS_MILES}D)"
        lat_delta = f"degrees({angle})"
        lon_delta = (
            f"if(abs({lat}) + {lat_delta} >= 90, 180D,"
            f" degrees(asin(least(1D, sin({angle}) / cos(radians({lat}))))))"
        )
        south = self._band(f"greatest({lat} - {lat_delta}, -90D)")
        north = self._band(f"least({lat} + {lat_delta}, 90D)")
        west = self._band(f"{lon} - {lon_delta}")
        east = self._band(f"{lon} + {lon_delta}")
        return expr(
            f"array_distinct(flatten(transform(sequence({south}, {north}), grid_row ->"
            f" transform(sequence({west}, {east}), grid_column ->"
            f" {self._number('grid_row', 'grid_column')}))))"
        )

    def _band(self, degrees: str) -> str:
        return f"floor(({degrees}) * {self.rows} / 180)"

    def _number(self, row: str, column: str) -> str:
        return f"{row} * {2 * self.rows} + pmod({column}, {2 * self.rows})"
