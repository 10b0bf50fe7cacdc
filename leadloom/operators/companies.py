"""Resolution of company names to vendor company ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lower,
    regexp_replace,
    zeroifnull,
)

from leadloom.functions.score_bounds import build_bit_sketch, may_reach_threshold
from leadloom.functions.similarity import token_set_score
from leadloom.functions.text import match_key, words
from leadloom.operators.columns import with_industry_keyword
from leadloom.operators.key_filter import apply_bloom_filter
from leadloom.operators.rows import distinct_keys
from leadloom.rules import DEFAULT_RULES
from leadloom.session import run_in_parallel
from leadloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    hint_shuffle_if_large,
)

NAME_MATCH_THRESHOLD = 90

TILE_SIZE = 64

_TILES_PER_BUCKET = 64

# Hashes of the name with at most one letter deleted, to catch a typo or a misplaced space.
_TYPO_SIGNATURES = """transform(sequence(0, length(letters)),
    at -> xxhash64(concat(left(letters, at), substr(letters, at + 2))))"""

# All words and word pairs of a name. These include the rarest words of any subset of the name.
_WORD_PAIR_SIGNATURES = """flatten(transform(words, (word, at) ->
    transform(slice(words, at + 1, size(words)), other -> array_distinct(array(word, other)))))"""

# MinHash: the five lowest bigram hashes in each of 48 bands. Names a few typos apart share a band.
_BIGRAM_HASHES = """array_distinct(flatten(transform(words, word ->
    transform(sequence(1, length(word) + 1), at -> hash(substr(' ' || word || ' ', at, 2))))))"""
_MINHASH_SIGNATURES = """transform(sequence(1, 48), band ->
    xxhash64(slice(sort_array(transform(grams, gram -> xxhash64(gram, band))), 1, 5)))"""


def filter_active_companies(
    companies: DataFrame, country: str = DEFAULT_RULES.country
) -> DataFrame:
    """Return the companies in ``country`` that are not marked as defunct."""
    return companies.where(col("country") == country).where("is_defunct IS NOT TRUE")


def resolve_company_ids(
    names: DataFrame, companies: DataFrame, country: str = DEFAULT_RULES.country
) -> DataFrame:
    """Add the ``company_id`` for each row's ``company_name`` and ``industry``.

    Among the ``n_candidates`` active companies with that name, select the lowest id that matches
    the industry ``keyword``, falling back to the lowest id overall. ``matched_by`` records the rule
    used: ``keyword``, ``name`` or ``none``. Each distinct name and keyword is looked up once.
    """
    name_key = match_key("company_name").alias("name")
    candidates = (
        filter_active_companies(companies, country)
        .groupBy(name_key, lower("industry_keywords").alias("described_as"))
        .agg(count("*").alias("n"), F.min("company_id").alias("id"))
    )
    normalized_keyword = expr("lower(coalesce(keyword, '')) AS sought")
    queries = with_industry_keyword(names).select("*", name_key, normalized_keyword)
    has_keyword = "sought != '' AND contains(described_as, sought)"
    resolved = (
        distinct_keys(queries, ["name", "sought"])
        .join(candidates, "name")
        .groupBy("name", "sought")
        .agg(
            F.sum("n").alias("n"),
            F.min("id").alias("by_name"),
            expr(f"min(id) FILTER (WHERE {has_keyword}) AS by_keyword"),
        )
    )
    return queries.join(materialize(resolved), ["name", "sought"], "left").select(
        *names.columns,
        "keyword",
        zeroifnull("n").alias("n_candidates"),
        coalesce("by_keyword", "by_name").alias("company_id"),
        expr(
            "nvl2(by_keyword, 'keyword', nvl2(by_name, 'name', 'none')) AS matched_by"
        ),
    )


def suggest_companies(
    names: DataFrame,
    companies: DataFrame,
    country: str = DEFAULT_RULES.country,
    threshold: int = NAME_MATCH_THRESHOLD,
) -> DataFrame:
    """Return rows whose ``company_name`` fuzzy matches an active company, with id and ``score``.

    Only names that share a blocking signature are compared, so a match can be missed, but every
    score is exact. Signatures for single typos and added or dropped words resolve most names. The
    rest fall back to MinHash over character bigrams. No candidate is skipped while a name is still
    unmatched.
    """
    companies_by_name = filter_active_companies(companies, country).groupBy(
        "company_name"
    )
    known, queries = run_in_parallel(
        names.sparkSession,
        lambda: _tokenize_names(
            companies_by_name.agg(F.min("company_id").alias("company_id")), threshold
        ),
        lambda: _tokenize_names(distinct_keys(names, ["company_name"]), threshold),
    )
    word_counts = materialize(
        known.select(explode("words").alias("word")).groupBy("word").count()
    )

    def with_edit_signatures(df: DataFrame, side: str, other_side: str) -> DataFrame:
        subset_signatures = (
            f"array_compact(array(nvl2(rarest, xxhash64('{side}', rarest), NULL)))"
        )
        superset_signatures = f"transform({_WORD_PAIR_SIGNATURES}, pair -> xxhash64('{other_side}', pair))"
        signatures_expr = (
            f"concat({_TYPO_SIGNATURES}, {subset_signatures}, {superset_signatures})"
        )
        return _with_signatures(_with_rarest_words(df, word_counts), signatures_expr)

    def with_minhash_signatures(df: DataFrame) -> DataFrame:
        return _with_signatures(
            df.withColumn("grams", expr(_BIGRAM_HASHES)), _MINHASH_SIGNATURES
        )

    matches = _search(
        with_edit_signatures(queries, "asked", "known"),
        with_edit_signatures(known, "known", "asked"),
        threshold,
    )
    unmatched = queries.join(matches, "company_name", "left_anti")
    matches = matches.unionByName(
        _search(
            with_minhash_signatures(unmatched),
            with_minhash_signatures(known),
            threshold,
        )
    )
    return names.join(matches, "company_name").select(
        *names.columns, "company_id", "score"
    )


def _tokenize_names(names: DataFrame, threshold: int) -> DataFrame:
    letters = lower(regexp_replace("company_name", r"\W+", ""))
    valid_names = names.where(col("company_name").rlike(r"\w"))
    valid_names = valid_names.withColumn(
        "bits", build_bit_sketch("company_name", threshold)
    )
    return materialize(
        valid_names.withColumns({"words": words("company_name"), "letters": letters})
    )


def _with_rarest_words(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Add the two ``rarest`` known words, or null if known words cover under 75% of the letters."""
    rarest_expr = """if(4 * sum(length(word)) FILTER (WHERE count > 0) >= 3 * sum(length(word)),
        sort_array(slice(sort_array(collect_list((count, word)) FILTER (WHERE count > 0)).word,
                         1, 2)), NULL) AS rarest"""
    name_words = names.select("company_name", explode("words").alias("word"))
    rarest_words = (
        name_words.join(word_counts, "word", "left")
        .groupBy("company_name")
        .agg(expr(rarest_expr))
    )
    return names.join(rarest_words.hint("merge"), "company_name")


def _with_signatures(names: DataFrame, signatures_expr: str) -> DataFrame:
    exploded = names.withColumn(
        "signature", expr(f"explode(array_distinct({signatures_expr}))")
    )
    return exploded.drop("words", "letters", "rarest", "grams")


def _search(queries: DataFrame, known: DataFrame, threshold: int) -> DataFrame:
    """Find a matching company for each query name among those that share a signature with it.

    Companies with a hot signature are salted into tiles. Only names left unmatched by the first
    tiles probe the rest. Those tiles are grouped into buckets, capped at the partition count, so
    the replication of a name doesn't grow with the number of companies. Only the few pairs that
    pass the sketch prefilter are shuffled.
    """
    queries, n_queries = materialize_with_metrics(queries, count("*"))
    known = known.withColumnsRenamed(
        {"company_name": "known_name", "bits": "known_bits"}
    )
    known = materialize(apply_bloom_filter(known, queries, ["signature"], n_queries))
    tile_counts = known.groupBy("signature").agg(
        expr(f"ceil(count(*) / {TILE_SIZE}) AS n_tiles")
    )
    hot_signatures = materialize(tile_counts.where("n_tiles > 1"))
    salt = expr("coalesce(pmod(hash(company_id), n_tiles), 0)")
    salted = known.join(hot_signatures, "signature", "left").withColumn("tile", salt)
    first_tile_matches = hint_shuffle_if_large(queries, n_queries).join(
        salted.where("tile = 0"), "signature"
    )
    first_tile_matches = _select_best_matches(first_tile_matches, threshold)

    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = f"least(ceil(n_tiles / {_TILES_PER_BUCKET}), {n_partitions})"
    bucket_key = ["signature", "lot"]
    bucketed = salted.where("tile > 0").withColumn("lot", expr(f"tile % {n_buckets}"))
    probes = (
        queries.join(hot_signatures, "signature")
        .join(first_tile_matches, "company_name", "left_anti")
        .withColumn("lot", expr(f"explode(sequence(0, {n_buckets} - 1))"))
        .repartition(n_partitions, *bucket_key)
    )
    later_tile_pairs = hint_shuffle_if_large(probes, n_queries).join(
        bucketed, bucket_key
    )
    return first_tile_matches.unionByName(
        _select_best_matches(later_tile_pairs, threshold)
    )


def _select_best_matches(pairs: DataFrame, threshold: int) -> DataFrame:
    candidates = pairs.where(may_reach_threshold("bits", "known_bits", threshold))
    return materialize(
        distinct_keys(candidates, ["company_name", "known_name", "company_id"])
        .withColumn("score", token_set_score("company_name", "known_name"))
        .where(col("score") >= threshold)
        .groupBy("company_name")
        .agg(
            expr("min_by(company_id, (-score, company_id)) AS company_id"),
            F.max("score").alias("score"),
        )
    )
