"""Filter, route and aggregate buying-intent signals, and detect weekly surges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, trunc, unix_date

from leadloom.operators.quotas import REQUEST_KEY
from leadloom.operators.ranking import top_per_group
from leadloom.operators.search import prepare_employers, route_to_requests
from leadloom.rules import DEFAULT_RULES, Rules

_DAYS_PER_WEEK = 7


def deduplicate_signals(signals: DataFrame) -> DataFrame:
    """Return one row per ``signal_id``. Rows that share an id are assumed to be identical."""
    return signals.dropDuplicates(["signal_id"])


def is_strong_signal(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate for signals that meet the audience strength and score requirements."""
    return col("audience_strength").isin(*rules.strengths) & (
        col("signal_score") >= rules.min_signal_score
    )


def qualifying_signals(signals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the deduplicated strong signals within the campaign's topics and date range."""
    in_campaign = col("topic").isin(*rules.topics) & col("signal_date").between(
        rules.signal_start, rules.signal_end
    )
    return deduplicate_signals(signals.where(in_campaign & is_strong_signal(rules)))


def route_signals(
    signals: DataFrame,
    requests: DataFrame,
    companies: DataFrame,
    reach: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join each domestic company's signals to every request that covers its headquarters."""
    domestic_signals = signals.join(
        _filter_domestic_employers(companies, rules), "company_id"
    )
    return route_to_requests(domestic_signals, requests, reach, ["hq_zip"])


def build_company_routes(
    requests: DataFrame,
    companies: DataFrame,
    reach: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Map each ``company_id`` to the requests that :func:`route_signals` routes its signals to."""
    routed = route_to_requests(
        _filter_domestic_employers(companies, rules), requests, reach, ["hq_zip"]
    )
    return routed.select(*REQUEST_KEY, "company_id")


def select_top_signals(
    routed_signals: DataFrame, k: int = DEFAULT_RULES.signals_per_request
) -> DataFrame:
    """Return the ``k`` highest-scoring signals per request, ranked in ``signal_rank``."""
    sort_order = [desc("signal_score"), "signal_id"]
    return top_per_group(routed_signals, REQUEST_KEY, sort_order, k, "signal_rank")


def search_intent(
    requests: DataFrame,
    signals: DataFrame,
    companies: DataFrame,
    reach: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each request's top qualifying signals from nearby companies in its industry."""
    routed = route_signals(
        qualifying_signals(signals, rules), requests, companies, reach, rules
    )
    return select_top_signals(routed, rules.signals_per_request)


def summarize_interest(signals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the signal count, highest score and latest date by ``keys``."""
    return signals.groupBy(*keys).agg(
        F.count("*").alias("n_signals"),
        F.max("signal_score").alias("best_score"),
        F.max("signal_date").alias("last_signal_date"),
    )


def detect_weekly_surges(
    signals: DataFrame, min_signals: int = 3, prior_weeks: int = 4, factor: int = 2
) -> DataFrame:
    """Find weeks where a company's signals on a topic reach ``factor`` times their trailing mean.

    Weeks start on Monday, and a week without signals counts as 0. Signals are pre-aggregated by
    week, so each window partition has at most one row per week regardless of signal volume.
    """
    valid_signals = signals.dropna(subset=["company_id", "topic", "signal_date"])
    weekly_stats = (
        deduplicate_signals(valid_signals)
        .groupBy(
            "company_id", "topic", trunc("signal_date", "week").alias("week_start")
        )
        .agg(F.count("*").alias("n_signals"), F.max("signal_score").alias("best_score"))
    )
    trailing_window = (
        Window.partitionBy("company_id", "topic")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-_DAYS_PER_WEEK * prior_weeks, -_DAYS_PER_WEEK)
    )
    count = col("n_signals")
    return (
        weekly_stats.withColumn(
            "n_prior", coalesce(F.sum(count).over(trailing_window), lit(0))
        )
        .where(
            (count >= min_signals) & (count * prior_weeks >= col("n_prior") * factor)
        )
        .select(
            "company_id", "topic", "week_start", "n_signals", "n_prior", "best_score"
        )
    )


def _filter_domestic_employers(companies: DataFrame, rules: Rules) -> DataFrame:
    return prepare_employers(companies.where(col("country") == rules.country))
