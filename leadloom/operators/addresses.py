"""Fuzzy joins on addresses.

Two addresses match if they share a normalized ZIP and first word and their token-set score meets
a threshold. ZIP and first word form the blocking key used for the join. Addresses are deduplicated
first, so a million rows at one address cost one comparison. When an address has several candidates,
its sketch is computed once and used as a prefilter, so only pairs that could match leave the JVM
to be scored.

A *place* is a row with a normalized ``zip`` and a raw ``address``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from leadloom.functions.score_bounds import build_letter_sketch, score_upper_bound
from leadloom.functions.text import clean_zip, first_word, quoted
from leadloom.operators.columns import score_pairs
from leadloom.operators.rows import distinct_keys, repartition_for_fanout
from leadloom.rules import DEFAULT_RULES
from leadloom.session import run_in_parallel
from leadloom.sources.scratch import materialize, materialize_with_metrics

PLACE = ["zip", "address"]
BLOCK = ["zip", "first_word"]

TILE_SIZE = 64

# A sketch costs about as much as two scores, so it pays off from this average block size upward.
SKETCHED_BLOCK_SIZE = 4

_MATCH = ("known_address", "score")


def to_places(
    df: DataFrame, zip_column: str, address_column: str, *extra_columns: str
) -> DataFrame:
    """Select ``extra_columns``, the normalized ``zip`` and the raw ``address``."""
    return df.select(
        *extra_columns, clean_zip(quoted(zip_column)), address_column
    ).toDF(*extra_columns, *PLACE)


def spellings(places: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate places and add the ``first_word`` of each address."""
    return distinct_keys(places, [*PLACE, *extra_columns]).withColumn(
        "first_word", first_word("address")
    )


class AddressIndex:
    """A materialized index of known places for repeated fuzzy lookups.

    ``label_columns`` split the places into separate groups, such as customers and prospects. A
    block with more than ``tile_size`` distinct addresses in a group, such as a city's PO boxes, is
    skewed and is salted into *tiles* of about that size. This limits the fan-out of each join key
    and spreads the work for a skewed block across the cluster.

    For a single-use index, pass the query places as ``near`` to index only their blocks.
    """

    def __init__(
        self,
        places: DataFrame,
        label_columns: Sequence[str] = (),
        tile_size: int = TILE_SIZE,
        near: DataFrame | None = None,
    ):
        self._labels = list(label_columns)
        if near is not None:
            query_blocks = near.select("zip", first_word("address").alias("first_word"))
            places = places.withColumn("first_word", first_word("address"))
            places = places.join(query_blocks, BLOCK, "left_semi")
        with_ids = spellings(places, *label_columns).withColumn(
            "id", monotonically_increasing_id()
        )
        self.spellings = materialize(
            with_ids.where("zip IS NOT NULL AND first_word != ''")
        )
        entries = self.spellings.withColumnsRenamed(
            {"address": "known_address", "id": "known_id"}
        )

        block_key = [*BLOCK, *label_columns]
        block_sizes = entries.groupBy(*block_key).count()
        self.has_crowded_blocks, self._is_sketched = block_sizes.selectExpr(
            f"(max(count) > {tile_size}) IS TRUE",
            f"(avg(count) >= {SKETCHED_BLOCK_SIZE}) IS TRUE",
        ).collect()[0]
        self._first_tiles = entries
        if self.has_crowded_blocks:
            tile_counts = block_sizes.selectExpr(
                *block_key, f"ceil(count / {tile_size}) AS n_tiles"
            )
            self._crowded = materialize(tile_counts.where("n_tiles > 1"))
            salt = expr("coalesce(pmod(xxhash64(known_address), n_tiles), 0)")
            salted = entries.join(self._crowded, block_key, "left").withColumn(
                "tile", salt
            )
            self._first_tiles = salted.where("tile = 0").select(*entries.columns)
            self._later_tiles = salted.where("tile > 0").drop("n_tiles")

    def matches(self, places: DataFrame, threshold: int) -> DataFrame:
        """Return each distinct place with every matching ``known_address`` and its ``score``."""
        queries = spellings(places)
        matched = self.first_tile_matches(queries, threshold)
        if self.has_crowded_blocks:
            matched = matched.unionByName(self.later_tile_matches(queries, threshold))
        return matched.select(*PLACE, *self._labels, *_MATCH, "known_id")

    def hits(self, places: DataFrame, threshold: int, enough: int) -> DataFrame:
        """Return matches that include each place's best per group, or one scoring ``enough``.

        A place that scores at least ``enough`` in the first tile skips the remaining tiles, so a
        building with many similar addresses costs one tile per address.
        """
        queries = spellings(places)
        keys = [*PLACE, *self._labels]
        matched = self.first_tile_matches(queries, threshold).select(*keys, *_MATCH)
        if not self.has_crowded_blocks:
            return matched
        best_match = expr(
            "min_by((known_address, score), (-score, known_address)) AS best"
        )
        matched = materialize(
            matched.groupBy(*keys).agg(best_match).select(*keys, "best.*")
        )
        later_matches = self.later_tile_matches(
            queries, threshold, matched.where(col("score") >= enough)
        )
        return matched.unionByName(later_matches.select(*keys, *_MATCH))

    def first_tile_matches(self, queries: DataFrame, threshold: int) -> DataFrame:
        """Match queries against their block's first tile, which is the whole block if unskewed."""
        if self._is_sketched:
            pairs = _join_candidate_pairs(
                _with_letter_sketch(queries), self._first_tiles, BLOCK, threshold
            )
            return _score_and_filter_pairs(pairs, threshold)
        return _score_and_filter_pairs(
            queries.join(self._first_tiles, BLOCK), threshold
        )

    def later_tile_matches(
        self, queries: DataFrame, threshold: int, resolved: DataFrame | None = None
    ) -> DataFrame:
        """Match queries not in ``resolved`` against the remaining tiles of skewed blocks."""
        # The optimizer pushes the semi-join down to the scan, so other ZIPs aren't shuffled again.
        pending = queries.join(self._crowded, "zip", "left_semi").join(
            self._crowded, BLOCK
        )
        if resolved is not None:
            pending = pending.join(resolved, [*PLACE, *self._labels], "left_anti")
        probes = _with_letter_sketch(pending).withColumn(
            "tile", expr("explode(sequence(1, n_tiles - 1))")
        )
        salted_key = [*BLOCK, *self._labels, "tile"]
        pairs = _join_candidate_pairs(
            repartition_for_fanout(probes, *salted_key),
            self._later_tiles,
            salted_key,
            threshold,
        )
        return _score_and_filter_pairs(pairs.drop("n_tiles", "tile"), threshold)


def address_match_pairs(
    left: DataFrame, right: DataFrame, threshold: int = DEFAULT_RULES.address_threshold
) -> DataFrame:
    """Fuzzy join two tables of places, renaming the right ``address`` to ``known_address``.

    Right-side rows with a hot address are also salted, so the pairs for an address that is hot on
    both sides are generated across many tasks.
    """
    known = right.withColumnRenamed("address", "known_address")
    address_key = ["zip", "known_address"]
    tile_counts = known.groupBy(*address_key).agg(
        expr(f"ceil(count(*) / {TILE_SIZE}) AS n_tiles")
    )
    matches, (hot_keys, n_hot_keys) = run_in_parallel(
        left.sparkSession,
        lambda: materialize(AddressIndex(right).matches(left, threshold)),
        lambda: materialize_with_metrics(tile_counts.where("n_tiles > 1"), count("*")),
    )
    if not n_hot_keys:
        return left.join(matches, PLACE).join(known, address_key)
    n_tiles = coalesce("n_tiles", lit(1))
    salted_key = [*address_key, "tile"]
    probes = left.join(matches.join(hot_keys, address_key, "left"), PLACE)
    probes = probes.withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
    salt = pmod(xxhash64(*known.columns), n_tiles)
    salted = known.join(hot_keys, address_key, "left").withColumn("tile", salt)
    return (
        repartition_for_fanout(probes, *salted_key)
        .join(salted, salted_key)
        .drop("tile", "n_tiles")
    )


def _with_letter_sketch(places: DataFrame) -> DataFrame:
    return places.withColumn("sketch", build_letter_sketch("address"))


def _join_candidate_pairs(
    sketched_queries: DataFrame, known: DataFrame, join_keys: list[str], threshold: int
) -> DataFrame:
    pairs = sketched_queries.join(
        known.withColumn("known_sketch", build_letter_sketch("known_address")),
        join_keys,
    )
    sketch_columns = ("sketch", "known_sketch")
    return pairs.where(score_upper_bound(*sketch_columns) >= threshold).drop(
        *sketch_columns
    )


def _score_and_filter_pairs(pairs: DataFrame, threshold: int) -> DataFrame:
    return score_pairs(pairs, "address", "known_address").where(
        col("score") >= threshold
    )
