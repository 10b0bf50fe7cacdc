"""Bootstrap training labels for the URL classifier from page content and handwritten seed lists."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    expr,
    lit,
    size,
    sqrt,
    zeroifnull,
)

from leadloom.llm.segmentation import extract_alpha_tokens
from leadloom.llm.urls import split_url, strip_markup
from leadloom.sources.scratch import materialize_with_metrics

# Synthetic hostnames typical of gambling, adult, pharmacy, loan, piracy and advertising sites.
UNWANTED_HOSTS = """
    online-casino casino-bonus lucky-casino-slots jackpot-slots mega-jackpot free-spins-bonus
    poker-room poker-cash sports-betting betting-odds live-bets easy-bets-win gambling-tips
    adult-videos adult-cams adult-dating xxx-tube xxx-cams porn-clips hot-porn escort-girls
    cheap-viagra viagra-pills diet-pills pills-discount payday-loans instant-payday-cash
    warez-download crack-keygen-warez replica-watches buy-followers cheap-backlinks link-farm
    popup-ads ads-click banner-ads-tracker click-tracking spam-mailer bulk-spam claim-prize
""".split()

# Synthetic hostnames of benign sites. Some reuse words from the list above in a harmless sense.
ORDINARY_HOSTS = """
    adult-learning free-software free-library sports-club girls-school live-music hot-springs
    diet-research family-farm online-courses online-dictionary reading-room cooking-tips
    easy-recipes garden-tips issue-tracker science-videos student-loans peace-prize cheap-flights
    city-council city-library county-records state-university university-press open-education
    education-news daily-news local-weather world-history history-museum art-gallery art-school
    public-health health-clinic medical-journal science-journal physics-notes math-forum
    language-school travel-guide travel-diary hiking-trails national-park nature-society
    bird-watching garden-design home-repair kitchen-recipes book-review poetry-magazine
    film-archive music-theory chess-club community-center community-college legal-aid law-review
    tax-office software-manual developer-docs code-examples data-portal climate-research
    energy-agency transport-authority railway-history parish-church animal-shelter farmers-market
    business-news career-advice teacher-resources parents-forum photo-gallery radio-station
""".split()

THIN_PAGE_WORDS = 20


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Return ``(url, blocked)`` labels for the synthetic hosts, which cover the obvious cases."""
    urls = [f"http://{host}" for host in (*UNWANTED_HOSTS, *ORDINARY_HOSTS)]
    blocked = [True] * len(UNWANTED_HOSTS) + [False] * len(ORDINARY_HOSTS)
    return spark.createDataFrame(pa.table({"url": urls, "blocked": blocked}))


def label_hosts(
    pages: DataFrame, unwanted: Column, min_deviations: float = 4.0
) -> DataFrame:
    """Return ``(url, blocked)`` for hosts with an unusually high or low ``unwanted`` page rate.

    ``unwanted`` is any predicate on page content, such as :func:`is_thin_page` or the result of the
    toxicity or quality rules. A host's count must be more than ``min_deviations`` binomial standard
    deviations from the count expected at the corpus rate, so hosts with few pages or a typical rate
    are not labelled. Pages where ``unwanted`` is null are ignored.
    """
    hosts = pages.groupBy(
        split_url("url").host.alias("host"), unwanted.alias("unwanted")
    ).count()
    hosts = hosts.groupBy("host").agg(
        expr("zeroifnull(sum(count) FILTER (WHERE unwanted)) AS n_unwanted"),
        expr("sum(count) FILTER (WHERE unwanted IS NOT NULL) AS n_pages"),
    )
    hosts, rate = materialize_with_metrics(
        hosts, zeroifnull(F.sum("n_unwanted") / F.sum("n_pages"))
    )
    excess = col("n_unwanted") - rate * col("n_pages")
    is_outlier = F.abs(excess) > min_deviations * sqrt(
        rate * (1 - rate) * col("n_pages")
    )
    url = concat(lit("http://"), "host").alias("url")
    return hosts.where(is_outlier).select(url, (excess > 0).alias("blocked"))


def is_thin_page(html: Column | str) -> Column:
    """Check for fewer than ``THIN_PAGE_WORDS`` distinct visible words, typical of doorway pages."""
    return (
        size(array_distinct(extract_alpha_tokens(strip_markup(html)))) < THIN_PAGE_WORDS
    )
