"""Matching of directory contacts against the optional search criteria of an account list.

An "is null or equal" join condition would compare every search with every contact. Instead,
searches are grouped into a few *kinds* by the criteria they specify, and each contact is exploded
into one row per join key that a search of each kind could use: name, location, industry and title.
This allows a single equi-join, after which all criteria are checked on the candidate pairs.

Contacts with the same join key and ZIP match the same searches, so only the top-ranked one is
joined. The number of pairs per search is therefore bounded by the number of locations and the
vocabulary size, regardless of the size of the directory.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leadloom.functions.geo import Grid, haversine_miles
from leadloom.functions.text import clean_zip, comma_items, digits, match_key, words
from leadloom.operators.industries import is_industry_accepted
from leadloom.operators.key_filter import apply_bloom_filter
from leadloom.operators.radius import locate
from leadloom.operators.ranking import SortOrder, top_per_group
from leadloom.operators.rows import distinct_keys
from leadloom.session import run_in_parallel
from leadloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    hint_shuffle_if_large,
)

DETAIL_COLUMNS = ("email", "phone", "full_name", "company_name")
CENTRE_COLUMNS = ("centre_lat", "centre_lon")
COORDINATE_COLUMNS_BY_ZIP = {
    "zip": ("own_lat", "own_lon"),
    "hq_zip": ("hq_lat", "hq_lon"),
}

SEARCH_JOIN_KEY = ["kind", "named", "spot", "code", "title_key"]

# `kind` is a bitmask of the criteria in the join key. Email, phone and full name are selective
# enough on their own, so a search that uses any of them sets no other flags.
_DETAIL_FLAGS = dict(zip(DETAIL_COLUMNS, (1, 2, 4, 8), strict=True))
_PERSONAL = 7
_BY_ZIP = 16
_BY_FINE_CELL = 32
_BY_COARSE_CELL = 64
_BY_CODE = 128
_BY_TITLE = 256

# Searches with a radius above this limit use the coarse grid.
_FINE_GRID_MILES = 400
_GRIDS = {
    _BY_FINE_CELL: Grid.for_radius(25),
    _BY_COARSE_CELL: Grid.for_radius(_FINE_GRID_MILES),
}


class AccountSearches:
    """The deduplicated searches of an account list, each identified by a ``search_id``.

    ``keys`` has one row per search, ``wanted_title`` and ``SEARCH_JOIN_KEY``. ``contacts`` must
    include the job title of every contact to be searched. With ``rough``, keys use coarse grid
    cells and omit the title, so each search has only a few of them.
    """

    def __init__(
        self,
        account_list: DataFrame,
        contacts: DataFrame,
        zip_centroids: DataFrame,
        rough: bool = False,
    ):
        self._list_rows = account_list.select(
            "list_row_id", _normalize_criteria().alias("asked")
        )
        searches = (
            self._list_rows.groupBy("asked")
            .agg(F.min("list_row_id").alias("search_id"))
            .select("search_id", "asked", "asked.*")
            .transform(locate, zip_centroids, "wanted_zip", CENTRE_COLUMNS)
            .withColumn("kind", _join_key_flags(rough))
        )
        self._searches, self._kinds = materialize_with_metrics(
            searches, collect_set("kind")
        )
        (self.keys, self._n_keys), self._title_parts = run_in_parallel(
            account_list.sparkSession,
            lambda: materialize_with_metrics(
                _explode_search_keys(self._searches.drop("asked")), count("*")
            ),
            lambda: materialize(_find_title_substrings(self._searches, contacts)),
        )

    def with_title_parts(self, contacts: DataFrame) -> DataFrame:
        """Add ``parts``, the requested titles contained in each job title, and ``exact_parts``.

        An exact part matches whole words of the job title, and therefore scores 100.
        """
        return contacts.join(self._title_parts, "job_title", "left")

    def listings(self, contacts: DataFrame) -> DataFrame:
        """Explode contacts into one row per ``SEARCH_JOIN_KEY`` and ``site``.

        The input must come from :func:`prepare_searchable_contacts` and :meth:`with_title_parts`.
        ``site`` is the contact or headquarters ZIP from which the location key is derived.
        """
        sites = ", ".join(
            f"({name} AS zip, {lat} AS lat, {lon} AS lon)"
            for name, (lat, lon) in COORDINATE_COLUMNS_BY_ZIP.items()
        )
        uses_location = _has_flags(_BY_ZIP + sum(_GRIDS))
        location_key = when(expr(f"NOT {uses_location}"), 0)
        location_key = location_key.when(
            expr(_has_flags(_BY_ZIP)), xxhash64("site.zip")
        )
        for flag, grid in _GRIDS.items():
            location_key = location_key.when(
                expr(_has_flags(flag)), grid.cell(("site.lat", "site.lon"))
            )
        kinds = ", ".join(map(str, sorted(self._kinds)))
        return (
            contacts.withColumn(
                "kind", expr(f"explode(CAST(array({kinds}) AS array<int>))")
            )
            .withColumn("title_key", _explode_if_flag(_BY_TITLE, "parts"))
            .withColumn(
                "site",
                expr(f"explode_outer(if({uses_location}, array({sites}), NULL))"),
            )
            .withColumns({"named": _build_detail_key(""), "spot": location_key})
            .withColumn("code", _explode_if_flag(_BY_CODE, "codes"))
        )

    def asked_for(
        self, keys: DataFrame, contacts: DataFrame, within: Sequence[str] = ()
    ) -> DataFrame:
        """Return the contacts with a join key in ``keys``. No others can match in :meth:`meet`."""
        join_columns = [*SEARCH_JOIN_KEY, *within]
        matched = self._listings_near(keys, contacts, join_columns).join(
            self._shuffled(keys), join_columns, "left_semi"
        )
        return contacts.join(
            matched.select("contact_id").hint("merge"), "contact_id", "left_semi"
        )

    def meet(
        self,
        keys: DataFrame,
        contacts: DataFrame,
        dedup_key: Column,
        order: SortOrder,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``keys`` to the top-ranked contacts that satisfy all of their search criteria.

        Among :meth:`listings` with the same join key, site and ``dedup_key``, only the first by
        ``order`` is joined. ``dedup_key`` may reference ``is_exact``, which marks titles guaranteed
        to get the maximum score. A pair that matches in several ways appears once for each.
        ``within`` lists additional join columns.
        """
        join_columns = [*SEARCH_JOIN_KEY, *within]
        # Keys of personal-detail searches omit the other criteria, so rank those per contact.
        site_or_contact = expr(
            f"if({_has_flags(_PERSONAL)}, string(contact_id), site.zip)"
        )
        candidates = self._listings_near(keys, contacts, join_columns)
        candidates = candidates.withColumn("is_exact", _is_exact("title_key"))
        top_ranked = top_per_group(
            candidates, [*join_columns, site_or_contact, dedup_key], order, 1, "rank"
        )
        pairs = filter_by_criteria(
            top_ranked.drop("rank").join(self._shuffled(keys), join_columns)
        )
        return pairs.withColumn("is_exact", _is_exact("wanted_title"))

    def per_list_row(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Join the results of each ``search_id`` back to every ``list_row_id`` with that search."""
        searches = self._shuffled(self._searches.select("search_id", "asked"))
        search_results = self._shuffled(searches.join(results, "search_id"))
        return self._list_rows.join(search_results, "asked", how).drop(
            "asked", "search_id"
        )

    def _listings_near(
        self, keys: DataFrame, contacts: DataFrame, join_columns: list[str]
    ) -> DataFrame:
        """Prefilter listings with a Bloom filter on ``keys``, which may leave false positives.

        The unfiltered listings are far too large to shuffle.
        """
        return apply_bloom_filter(
            self.listings(contacts), keys, join_columns, self._n_keys
        )

    def _shuffled(self, df: DataFrame) -> DataFrame:
        """Hint a shuffle join for large account lists, to keep ``df`` off the driver."""
        return hint_shuffle_if_large(df, self._n_keys)


def prepare_searchable_contacts(
    contacts: DataFrame, zip_centroids: DataFrame
) -> DataFrame:
    """Normalize the details of contacts joined with their employer, and geocode both ZIPs."""
    contacts = contacts.withColumns(_normalize_details())
    for zip_column, coordinate_columns in COORDINATE_COLUMNS_BY_ZIP.items():
        contacts = locate(contacts, zip_centroids, zip_column, coordinate_columns)
    return contacts


def filter_by_criteria(pairs: DataFrame) -> DataFrame:
    """Keep the search-contact pairs that satisfy every specified criterion.

    Unspecified criteria are ignored. A missing value fails a specified criterion, and a phone
    number without digits never matches.
    """
    details_match = " AND ".join(
        f"(wanted_{name} IS NULL OR (wanted_{name} = {name} AND {name} != ''))"
        for name in DETAIL_COLUMNS
    )
    title_matches = "(wanted_title = '' OR array_contains(parts, wanted_title))"
    radius = col("radius_miles")
    own_in_radius, hq_in_radius = (
        haversine_miles(CENTRE_COLUMNS, point) <= radius
        for point in COORDINATE_COLUMNS_BY_ZIP.values()
    )
    in_zip = expr("wanted_zip IS NULL OR wanted_zip IN (zip, hq_zip)")
    in_area = when(isnull(radius), in_zip).otherwise(own_in_radius | hq_in_radius)
    # Nesting the conditions ensures that the cheap predicates are evaluated first.
    return pairs.where(
        when(
            expr(f"{details_match} AND {title_matches}") & is_industry_accepted(),
            in_area,
        )
    )


def _normalize_criteria() -> Column:
    """Normalize a list row's criteria into a struct, so that equivalent searches compare equal."""
    zip_code = clean_zip("zip")
    # Title scoring is case-insensitive for ASCII letters only.
    titles = f"translate(titles, '{ascii_uppercase}', '{ascii_lowercase}')"
    return struct(
        *(
            value.alias(f"wanted_{name}")
            for name, value in _normalize_details().items()
        ),
        zip_code.alias("wanted_zip"),
        when(isnotnull(zip_code), col("radius_miles")).alias("radius_miles"),
        sort_array(comma_items("industry_codes")).alias("wanted_codes"),
        sort_array(comma_items(titles)).alias("wanted_titles"),
    )


def _normalize_details() -> dict[str, Column]:
    return {
        name: digits(name) if name == "phone" else match_key(name)
        for name in DETAIL_COLUMNS
    }


def _join_key_flags(rough: bool) -> Column:
    detail_flags = " + ".join(
        f"nvl2(wanted_{name}, {flag}, 0)" for name, flag in _DETAIL_FLAGS.items()
    )
    uses_fine_grid = f"NOT {rough} AND radius_miles <= {_FINE_GRID_MILES} AND wanted_company_name IS NULL"
    return expr(
        f"""if(({detail_flags}) & {_PERSONAL} != 0, ({detail_flags}) & {_PERSONAL}, {detail_flags}
            + CASE WHEN wanted_zip IS NULL THEN 0 WHEN radius_miles IS NULL THEN {_BY_ZIP}
                   WHEN {uses_fine_grid} THEN {_BY_FINE_CELL} ELSE {_BY_COARSE_CELL} END
            + if(size(wanted_codes) > 0, {_BY_CODE}, 0)
            + if(size(wanted_titles) > 0 AND NOT {rough}, {_BY_TITLE}, 0))"""
    )


def _explode_search_keys(searches: DataFrame) -> DataFrame:
    return (
        searches.withColumn("wanted_title", explode_outer("wanted_titles"))
        .withColumns(
            {
                "wanted_title": coalesce("wanted_title", lit("")),
                "title_key": expr(f"if({_has_flags(_BY_TITLE)}, wanted_title, '')"),
                "named": _build_detail_key("wanted_"),
            }
        )
        .withColumn("spot", explode_outer(_wanted_location_keys()))
        .withColumn("code", _explode_if_flag(_BY_CODE, "wanted_codes"))
    )


def _has_flags(flags: int) -> str:
    return f"(kind & {flags} != 0)"


def _build_detail_key(prefix: str) -> Column:
    """Concatenate the detail columns flagged in ``kind`` into a single join key."""
    key_parts = (
        f"if({_has_flags(flag)}, {prefix}{name}, '')"
        for name, flag in _DETAIL_FLAGS.items()
    )
    return expr(f"concat({', '.join(key_parts)})")


def _explode_if_flag(flag: int, array_column: str) -> Column:
    return expr(f"explode(if({_has_flags(flag)}, {array_column}, array('')))")


def _is_exact(title_column: str) -> Column:
    return expr(
        f"({title_column} = '' OR array_contains(exact_parts, {title_column})) IS TRUE"
    )


def _wanted_location_keys() -> Column:
    location_keys = (
        when(expr(f"NOT {_has_flags(_BY_ZIP + sum(_GRIDS))}"), expr("array(0L)"))
        .when(expr(_has_flags(_BY_ZIP)), array(xxhash64("wanted_zip")))
        .when(isnull(CENTRE_COLUMNS[0]), None)
    )
    for flag, grid in _GRIDS.items():
        location_keys = location_keys.when(
            expr(_has_flags(flag)), grid.cells_around(CENTRE_COLUMNS, "radius_miles")
        )
    return location_keys


def _find_title_substrings(searches: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return ``parts`` and ``exact_parts`` for each distinct ``job_title`` that has a match."""
    # Join each requested title on its leading n-gram, using the longest of these lengths that fits.
    ngram_lengths = "array(1, 3, 8, 16)"
    prefix = f"left(part, array_max(filter({ngram_lengths}, n -> n <= length(part))))"
    requested_titles = (
        searches.select(explode("wanted_titles").alias("wanted_title"))
        .distinct()
        .selectExpr("wanted_title", "lower(wanted_title) AS part", f"{prefix} AS gram")
        .withColumn("words", words("wanted_title"))
    )
    is_exact = (size("words") > 0) & (
        size(array_except("words", words("job_title"))) == 0
    )
    return (
        distinct_keys(contacts, ["job_title"])
        .selectExpr(
            "job_title",
            "lower(job_title) AS lower_title",
            f"explode({ngram_lengths}) AS n",
        )
        .where("n <= length(lower_title)")
        .withColumn("start", expr("explode(sequence(1, length(lower_title) - n + 1))"))
        .withColumn("gram", expr("substr(lower_title, start, n)"))
        .join(requested_titles, "gram")
        .where("contains(lower_title, part)")
        .groupBy("job_title")
        .agg(
            collect_set("wanted_title").alias("parts"),
            collect_set(when(is_exact, col("wanted_title"))).alias("exact_parts"),
        )
    )
