"""Exact contact and company counts per search, using bitmap indexes instead of a row per match.

The directory is sorted by industry, headquarters and company, and split into fixed-size *segments*.
Each search probes the segments that contain someone matching its name, area and industry. Within a
segment, each criterion is a bitmap over people, and intersecting the bitmaps gives the counts.
Counts are additive across segments, except that a segment's first and last company may span
adjacent segments, so these boundary companies are reported by id. A very large company simply
spans many segments.

Segments that no search probes are never built. Hot segments are replicated and their searches are
hash-distributed across the replicas, so no single task handles a large share of the searches.
"""

import operator
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    posexplode_outer,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.functions.geo import find_points_within_radius
from leadloom.operators.accounts import (
    CENTRE_COLUMNS,
    DETAIL_COLUMNS,
    SEARCH_JOIN_KEY,
    COORDINATE_COLUMNS_BY_ZIP,
    AccountSearches,
)
from leadloom.operators.rows import distinct_keys, union_batches
from leadloom.sources.scratch import materialize, materialize_with_metrics

PEOPLE_PER_SEGMENT = 1 << 16
SEARCHES_PER_REPLICA = 1 << 16

_SEGMENT_COUNTS_SCHEMA = (
    "search_id bigint, n_contacts bigint, n_inner_companies bigint, "
    "edge_companies array<bigint>, first_contact_id bigint"
)
_LOCATION_COLUMNS = (
    *COORDINATE_COLUMNS_BY_ZIP,
    *COORDINATE_COLUMNS_BY_ZIP["zip"],
    *COORDINATE_COLUMNS_BY_ZIP["hq_zip"],
)
_PERSON_COLUMNS = (
    "contact_id",
    "company_id",
    "codes",
    "parts",
    *DETAIL_COLUMNS,
    *_LOCATION_COLUMNS,
)
_AREA_COLUMNS = ("wanted_zip", "radius_miles", *CENTRE_COLUMNS)
_CRITERIA_COLUMNS = (
    "wanted_codes",
    "wanted_titles",
    *(f"wanted_{name}" for name in DETAIL_COLUMNS),
)

_BITMAP_CACHE_SIZE = 1024


def count_matches(
    searches: AccountSearches,
    people: DataFrame,
    people_per_segment: int = PEOPLE_PER_SEGMENT,
) -> DataFrame:
    """Return ``n_contacts``, ``n_companies`` and ``first_contact_id`` for each search with a match.

    ``people`` must hold distinct searchable people, each with a company and title parts.
    """
    segment_counts = count_matches_per_segment(searches, people, people_per_segment)
    exploded = segment_counts.select(
        "*", posexplode_outer("edge_companies").alias("edge", "company_id")
    )
    first_row_filter = "FILTER (WHERE coalesce(edge, 0) = 0)"
    return exploded.groupBy("search_id").agg(
        expr(f"sum(n_contacts) {first_row_filter} AS n_contacts"),
        expr(
            f"sum(n_inner_companies) {first_row_filter} + count(DISTINCT company_id) AS n_companies"
        ),
        F.min("first_contact_id").alias("first_contact_id"),
    )


def count_matches_per_segment(
    searches: AccountSearches,
    people: DataFrame,
    people_per_segment: int = PEOPLE_PER_SEGMENT,
    visits_per_copy: int = SEARCHES_PER_REPLICA,
) -> DataFrame:
    """Return mergeable partial counts for each search and segment with at least one match."""
    sort_columns = ("codes", "hq_zip", "company_id", "contact_id")
    # Range boundaries are sampled, so materialize the segments before they are read twice.
    sorted_people = people.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    sorted_people = materialize(
        sorted_people.withColumn("place", monotonically_increasing_id())
    )
    sorted_people = sorted_people.withColumn(
        "segment", expr(f"place div {people_per_segment}")
    )

    probes = materialize(
        distinct_keys(searches.listings(sorted_people), [*SEARCH_JOIN_KEY, "segment"])
        .join(searches.keys, SEARCH_JOIN_KEY)
        .select(
            "segment",
            struct(*_AREA_COLUMNS, *_CRITERIA_COLUMNS, "search_id").alias("search"),
        )
        .distinct()
    )
    n_replicas = ceil(count("*") / visits_per_copy).cast("int")
    replica_counts = probes.groupBy("segment").agg(n_replicas.alias("n_copies"))
    replica_counts, n_tasks = materialize_with_metrics(
        replica_counts, F.sum("n_copies")
    )
    segments = (
        sorted_people.join(replica_counts, "segment")
        .groupBy("segment", "n_copies")
        .agg(collect_list(struct("place", *_PERSON_COLUMNS)).alias("people"))
        .selectExpr("segment", "explode(sequence(0, n_copies - 1)) AS copy", "people")
    )
    probes = probes.join(replica_counts, "segment").selectExpr(
        "segment", "pmod(hash(search.search_id), n_copies) AS copy", "search"
    )
    max_tasks = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sort each segment replica immediately before the searches that probe it.
    interleaved = (
        union_batches(segments, probes)
        .repartition(min(n_tasks or 1, max_tasks), "segment", "copy")
        .sortWithinPartitions("segment", "copy", "search")
    )
    schema = StructType.fromDDL(_SEGMENT_COUNTS_SCHEMA)
    result_type = pa.struct(to_arrow_schema(schema))
    return interleaved.mapInArrow(
        lambda batches: _count_batch_matches(batches, result_type), schema
    )


class BitmapSegment:
    """A bitmap index over people stored contiguously by company. Bit ``n`` is person ``n``."""

    def __init__(self, people: pa.StructArray):
        self._everyone = (1 << len(people)) - 1
        self._having = {
            name: _build_inverted_index(people.field(name))
            for name in (*DETAIL_COLUMNS, *COORDINATE_COLUMNS_BY_ZIP)
        }
        self._listing = {
            name: _build_inverted_index(people.field(name))
            for name in ("codes", "parts")
        }

        self._companies = people.field("company_id").to_numpy()
        self._company_ends = _pack_bitmap(
            np.append(self._companies[1:] != self._companies[:-1], True)
        )
        boundary_ids = set(self._companies[[0, -1]].tolist())
        self._edges = {
            company_id: _pack_bitmap(self._companies == company_id)
            for company_id in boundary_ids
        }

        self._ids, ranks = np.unique(
            people.field("contact_id").to_numpy(), return_inverse=True
        )
        bit_positions = reversed(range(len(people).bit_length()))
        self._lower_halves = [
            _pack_bitmap((ranks >> bit) & 1 == 0) for bit in bit_positions
        ]

        coordinates = [
            np.column_stack(
                [
                    people.field(column).fill_null(np.inf).to_numpy()
                    for column in coordinate_columns
                ]
            )
            for coordinate_columns in COORDINATE_COLUMNS_BY_ZIP.values()
        ]
        self._points, point_indices = np.unique(
            np.vstack(coordinates), axis=0, return_inverse=True
        )
        self._own_points, self._hq_points = point_indices.reshape(2, -1)
        self._last_area = (None, 0)

    def tally(self, search: dict) -> tuple[int, int, list[int], int] | None:
        """Return contact count, inner company count, boundary company ids and lowest contact id."""
        matches = self._fitting(search)
        if not matches:
            return None
        # Adding ones to all but a company's last bit carries into that bit if any other is set.
        carry_mask = self._everyone ^ self._company_ends
        company_bits = (
            ((matches & carry_mask) + carry_mask) | matches
        ) & self._company_ends
        boundary_ids = [
            company_id for company_id, bitmap in self._edges.items() if matches & bitmap
        ]
        return (
            matches.bit_count(),
            company_bits.bit_count() - len(boundary_ids),
            boundary_ids,
            self._first(matches),
        )

    def _fitting(self, search: dict) -> int:
        matches = self._everyone
        for name in DETAIL_COLUMNS:
            if (value := search[f"wanted_{name}"]) is not None:
                matches &= self._having[name](value) if value else 0
        for criterion, name in (("wanted_codes", "codes"), ("wanted_titles", "parts")):
            if search[criterion]:
                matches &= reduce(
                    operator.or_, map(self._listing[name], search[criterion])
                )
        if not matches or search["wanted_zip"] is None:
            return matches
        area = tuple(search[name] for name in _AREA_COLUMNS)
        if area != self._last_area[0]:
            self._last_area = (area, self._in_area(*area))
        return matches & self._last_area[1]

    def _in_area(
        self, zip_code: str, radius_miles: int | None, lat: float | None, lon: float
    ) -> int:
        if radius_miles is None:
            return self._having["zip"](zip_code) | self._having["hq_zip"](zip_code)
        if lat is None:
            return 0
        in_radius = find_points_within_radius(self._points, lat, lon, radius_miles)
        return _pack_bitmap(in_radius[self._own_points] | in_radius[self._hq_points])

    def _first(self, bitmap: int) -> int:
        """Return the lowest contact id in the bitmap by binary search over the bits of its rank."""
        rank = 0
        for lower_half in self._lower_halves:
            lower_matches = bitmap & lower_half
            bitmap = lower_matches or bitmap
            rank = 2 * rank + (not lower_matches)
        return int(self._ids[rank])


def _count_batch_matches(
    batches: Iterator[pa.RecordBatch], result_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    segment = None
    for batch in batches:
        results = []
        for row_index, search in enumerate(batch["search"].to_pylist()):
            if search is None:
                segment = BitmapSegment(
                    batch["people"][row_index].values.sort(by="place")
                )
            elif counts := segment.tally(search):
                results.append((search["search_id"], *counts))
        yield pa.RecordBatch.from_struct_array(pa.array(results, result_type))


def _build_inverted_index(values: pa.Array) -> Callable[[str], int]:
    """Return a cached lookup from a value to the bitmap of rows that equal or contain it."""
    n_people, row_indices = len(values), np.arange(len(values))
    if pa.types.is_list(values.type):
        values, row_indices = (
            values.flatten(),
            pc.list_parent_indices(values).to_numpy(),
        )
    encoded = values.dictionary_encode(null_encoding="encode")
    code_by_value = {
        value: code for code, value in enumerate(encoded.dictionary.to_pylist())
    }
    codes = encoded.indices.to_numpy()

    @lru_cache(_BITMAP_CACHE_SIZE)
    def get_bitmap(value: str) -> int:
        mask = np.zeros(n_people, bool)
        mask[row_indices[codes == code_by_value.get(value, -1)]] = True
        return _pack_bitmap(mask)

    return get_bitmap


def _pack_bitmap(mask: np.ndarray) -> int:
    return int.from_bytes(np.packbits(mask, bitorder="little").tobytes(), "little")
