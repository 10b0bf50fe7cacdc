"""Fuzzy matching of job titles. Titles are deduplicated before scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    explode_outer,
    expr,
    isnull,
    length,
    lit,
    size,
    split,
    xxhash64,
)

from leadloom.functions.score_bounds import (
    bigram_at,
    min_shared_bigrams,
    can_use_bigram_filter,
    pad_normalized_text,
)
from leadloom.functions.similarity import token_set_score
from leadloom.functions.text import comma_items
from leadloom.operators.rows import (
    distinct_keys,
    estimate_parallelism,
    repartition_for_fanout,
)
from leadloom.rules import DEFAULT_RULES
from leadloom.sources.scratch import materialize

MAX_INLINE_TITLES = 500


def match_titles(
    df: DataFrame, threshold: int = DEFAULT_RULES.title_threshold
) -> DataFrame:
    """Keep rows whose ``job_title`` fuzzy-matches an entry in their comma-separated ``titles``.

    Adds the best score as ``title_score``. Rows that list no titles are kept with a null score.
    """
    join_keys = {
        "held": expr("coalesce(job_title, '')"),
        "listed": expr("coalesce(titles, '')"),
    }
    keyed = df.withColumns(join_keys)
    scores = (
        distinct_keys(keyed, list(join_keys))
        .withColumn("wanted_title", explode_outer(comma_items("listed")))
        .withColumn("score", token_set_score("wanted_title", "held"))
        .groupBy(*join_keys)
        .agg(expr("max(score) FILTER (WHERE wanted_title IS NOT NULL) AS title_score"))
        .where(isnull("title_score") | (col("title_score") >= threshold))
    )
    return keyed.join(materialize(scores), list(join_keys)).select(
        *df.columns, "title_score"
    )


def score_all_titles(
    contacts: DataFrame, targets: DataFrame, max_inline: int = MAX_INLINE_TITLES
) -> DataFrame:
    """Score every distinct ``job_title`` against every ``wanted_title`` in the targeting sheet.

    Up to ``max_inline`` wanted titles are inlined in the query plan as a literal. Longer lists are
    hashed into one bucket per partition, and each job title is replicated to every bucket.
    """
    job_titles, wanted_titles = _distinct_titles(contacts, targets)
    collected_titles = [title for (title,) in wanted_titles.take(max_inline + 1)]
    if len(collected_titles) <= max_inline:
        title_array = array_remove(split(lit(",".join(collected_titles)), ","), "")
        pairs = job_titles.withColumn("wanted_title", explode(title_array))
    else:
        n_buckets = estimate_parallelism(job_titles)
        pairs = job_titles.withColumn(
            "share", expr(f"explode(sequence(0, {n_buckets - 1}))")
        ).join(
            wanted_titles.withColumn(
                "share", expr(f"pmod(hash(wanted_title), {n_buckets})")
            ),
            "share",
        )
    score = token_set_score("wanted_title", "job_title")
    return pairs.select("job_title", "wanted_title", score.alias("score"))


def find_title_candidates(
    contacts: DataFrame, targets: DataFrame, threshold: int
) -> DataFrame:
    """Return the ``job_title`` and ``wanted_title`` pairs that share enough bigrams to match.

    Builds an inverted index from each bigram to its count in each wanted title. Summing those
    counts over a job title's distinct bigrams gives an upper bound on the overlap. There are no
    false negatives if :func:`~leadloom.functions.score_bounds.can_use_bigram_filter` is true for
    the threshold.
    """
    job_titles, wanted_titles = _distinct_titles(contacts, targets)
    bigram_index = (
        _explode_bigrams(wanted_titles, "wanted_title")
        .groupBy("bigram", "wanted_title", col("length").alias("wanted_length"))
        .count()
    )
    return (
        _explode_bigrams(job_titles, "job_title")
        .where("instr(padded, substr(padded, place, 2)) = place")
        .join(bigram_index, "bigram")
        .groupBy("lot", "job_title", "length", "wanted_title", "wanted_length")
        .agg(F.sum("count").alias("shared"))
        .where(
            col("shared") >= min_shared_bigrams("length", "wanted_length", threshold)
        )
        .select("job_title", "wanted_title")
    )


def find_similar_titles(
    contacts: DataFrame, targets: DataFrame, threshold: int
) -> DataFrame:
    """Return title pairs scoring at least ``threshold``, prefiltering by bigrams when possible."""
    if can_use_bigram_filter(threshold):
        pairs = find_title_candidates(contacts, targets, threshold)
        scored = pairs.withColumn("score", token_set_score("wanted_title", "job_title"))
    else:
        scored = score_all_titles(contacts, targets)
    return scored.where(col("score") >= threshold)


def match_any_wanted_title(
    contacts: DataFrame,
    targets: DataFrame,
    threshold: int = DEFAULT_RULES.title_threshold,
) -> DataFrame:
    """Keep contacts whose job title fuzzy-matches a wanted title of any target.

    Adds the best ``title_score`` and its ``wanted_title``, breaking ties alphabetically.
    """
    best_matches = (
        find_similar_titles(contacts, targets, threshold)
        .groupBy("job_title")
        .agg(
            expr("min_by(wanted_title, (-score, wanted_title)) AS wanted_title"),
            F.max("score").alias("title_score"),
        )
    )
    return contacts.join(materialize(best_matches), "job_title")


def build_title_match_lookup(
    contacts: DataFrame,
    targets: DataFrame,
    threshold: int = DEFAULT_RULES.title_threshold,
) -> DataFrame:
    """Build a lookup table from ``job_title`` to the targets with a matching wanted title.

    ``fitting_targets`` and ``fit_scores`` are parallel arrays sorted by descending score. Join the
    lookup to contacts before they fan out to requests to avoid shuffling the expanded rows.
    """
    return materialize(
        find_similar_titles(contacts, targets, threshold)
        .join(_explode_wanted_titles(targets), "wanted_title")
        .groupBy("job_title")
        .agg(expr("sort_array(collect_list((score, target_id)), false) AS fits"))
        .selectExpr(
            "job_title", "fits.target_id AS fitting_targets", "fits.score AS fit_scores"
        )
    )


def with_target_title_score(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each row's title score for its ``target_id``.

    ``df`` must have the columns from :func:`build_title_match_lookup`. ``title_score`` is null if
    no wanted title matches. ``has_wanted_title`` is true if one matches or the target lists no
    titles. Rows with an unknown target are dropped.
    """
    score_expr = "get(fit_scores, int(array_position(fitting_targets, target_id)) - 1)"
    title_counts = targets.select(
        "target_id", size(comma_items("titles")).alias("n_wanted")
    )
    return (
        df.withColumn("title_score", expr(score_expr))
        .join(title_counts, "target_id")
        .withColumn("has_wanted_title", expr("n_wanted = 0 OR title_score IS NOT NULL"))
        .drop("fitting_targets", "fit_scores", "n_wanted")
    )


def _explode_wanted_titles(targets: DataFrame) -> DataFrame:
    return targets.select(
        "target_id", explode(comma_items("titles")).alias("wanted_title")
    )


def _distinct_titles(
    contacts: DataFrame, targets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct job titles, repartitioned by their ``lot`` hash, and wanted titles."""
    job_titles = distinct_keys(contacts.where("job_title IS NOT NULL"), ["job_title"])
    # Repartitioning on the title itself would be optimized away as a repeat of the prior shuffle.
    job_titles = repartition_for_fanout(
        job_titles.withColumn("lot", xxhash64("job_title")), "lot"
    )
    return job_titles, distinct_keys(_explode_wanted_titles(targets), ["wanted_title"])


def _explode_bigrams(titles: DataFrame, column: str) -> DataFrame:
    # explode_outer stops the optimizer from inferring a non-empty filter that would normalize
    # each title again.
    return (
        titles.withColumn("padded", pad_normalized_text(column))
        .withColumn("length", length("padded") - 2)
        .withColumn("place", expr("explode_outer(sequence(1, length + 1))"))
        .withColumn("bigram", bigram_at("padded", "place"))
    )
