"""Filter pages by URL using allow/block rules, falling back to a host and path word classifier."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    log,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from leadloom.errors import InputError
from leadloom.llm.documents import DOCUMENT_KEY, join_results
from leadloom.llm.segmentation import extract_alpha_tokens, segment_names
from leadloom.llm.words import lower_ascii
from leadloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^>]*>?|&#?\w+;"


class UrlModel(NamedTuple):
    """Multinomial naive Bayes model: the prior log odds of blocking and a ``weight`` per ``word``."""

    prior: float
    weights: DataFrame


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    word_counts: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Add a ``verdict`` for each ``url`` from its matching ``rule``, or else from the classifier.

    ``rules`` maps a host and path, such as ``example.com/de/``, to ``allow`` or ``block``. A rule
    matches its host and all subdomains when the URL path starts with the rule's path. The longest
    matching rule wins, and ties go to the first one listed.

    The host and path are segmented into ``words`` using ``word_counts``, for example from
    :func:`count_page_words`. The classifier is trained only on ``labels (url, blocked)``, for
    example from :mod:`leadloom.llm.url_labels`. It blocks a URL if ``block_score``, the log odds,
    is above 0.

    Also adds ``host`` (ASCII-lowercased) and ``path``. Both are empty if the URL is null or has no
    ``://``, in which case the score is the prior. URLs are never truncated, and duplicate rows are
    preserved. Labels containing a null are ignored. Labels for the same host and path are
    deduplicated, and count as blocked if any of them is blocked. Without labels, only rules can
    block. Empty input gives empty output. Other columns pass through unless their names collide
    with an added column.
    """
    if set(rules.values()) - {ALLOW, BLOCK}:
        raise InputError(f"a rule must be {ALLOW} or {BLOCK}")
    # Segment labelled and unlabelled URLs in a single pass, then train on the labelled ones only.
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("blocked"))
    urls = unlabelled.union(labels.select("url", "blocked").dropna())
    urls = urls.groupBy(split_url("url").alias(DOCUMENT_KEY)).agg(
        expr("max(blocked) blocked")
    )
    urls = _add_url_words(urls, word_counts)
    examples = urls.where("blocked IS NOT NULL")

    matched_rule = lit(None).cast("string")
    rule_verdict = lit(None).cast("string")
    for pattern in reversed(sorted(rules, key=len, reverse=True)):
        matched_rule = when(_matches_rule(pattern), pattern).otherwise(matched_rule)
        rule_verdict = when(col("rule") == pattern, rules[pattern]).otherwise(
            rule_verdict
        )
    model_verdict = when(col("block_score") > 0, BLOCK).otherwise(ALLOW)
    classified = (
        _add_block_score(urls, fit_url_model(examples))
        .select(
            DOCUMENT_KEY,
            f"{DOCUMENT_KEY}.host",
            f"{DOCUMENT_KEY}.path",
            "words",
            "block_score",
        )
        .withColumn("rule", matched_rule)
        .withColumn("verdict", coalesce(rule_verdict, model_verdict))
    )
    return join_results(pages, materialize(classified), split_url("url"))


def count_page_words(pages: DataFrame) -> DataFrame:
    """Return ``(word, count)`` for the words in the pages' ``html``, excluding markup.

    Hyphenated DNS labels of each distinct host are also counted, as hyphens mark word boundaries.
    """
    page_texts = pages.select(strip_markup("html").alias("text"))
    hosts = pages.select(split_url("url").host.alias("host")).distinct()
    dns_labels = hosts.select(explode(split("host", r"\.")).alias("text"))
    texts = page_texts.union(dns_labels.where(col("text").contains("-")))
    words = texts.select(explode(extract_alpha_tokens("text")).alias("word"))
    return materialize(words.groupBy("word").count())


def strip_markup(html: Column | str) -> Column:
    """Replace each HTML tag, entity, script and style block with a space."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def split_url(url: Column | str) -> Column:
    """Parse a URL into a struct of ASCII-lowercased ``host`` and ``path``. Neither is ever null."""
    url = coalesce(url, lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return struct(lower_ascii(host).alias("host"), path.alias("path"))


def fit_url_model(examples: DataFrame, smoothing: float = 1.0) -> UrlModel:
    """Fit a naive Bayes model to all ``examples (words, blocked)``.

    Each class gets a pseudocount of ``smoothing`` per word, scaled by the class's share of all
    words. Equal pseudocounts would make any rare word look like evidence for the minority class.
    """
    counts = materialize(
        examples.select("blocked", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if("blocked").alias("bad"), count_if(~col("blocked")).alias("good"))
    )
    n_blocked, n_allowed, n_blocked_words, n_allowed_words = examples.selectExpr(
        "1 + count_if(blocked)",
        "1 + count_if(NOT blocked)",
        "1 + zeroifnull(sum(size(words)) FILTER (WHERE blocked))",
        "1 + zeroifnull(sum(size(words)) FILTER (WHERE NOT blocked))",
    ).first()
    epsilon = smoothing / (n_blocked_words + n_allowed_words)
    weight = log(col("bad") / n_blocked_words + epsilon) - log(
        col("good") / n_allowed_words + epsilon
    )
    return UrlModel(
        math.log(n_blocked / n_allowed), counts.select("word", weight.alias("weight"))
    )


def _matches_rule(rule: str) -> Column:
    domain, slash, path_prefix = rule.partition("/")
    dotted_host = concat(lit("."), col("host"))
    return dotted_host.endswith(f".{domain}") & col("path").startswith(
        slash + path_prefix
    )


def _hash_address() -> Column:
    """Hash the host and path into a fixed-size key, so long URLs are not copied to per-word rows."""
    return unhex(md5(to_json(DOCUMENT_KEY)))


def _add_url_words(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Add ``words``, the host's words followed by the path's words."""
    urls = materialize(urls)
    tokens = posexplode(
        concat(
            extract_alpha_tokens(f"{DOCUMENT_KEY}.host"),
            extract_alpha_tokens(f"{DOCUMENT_KEY}.path"),
        )
    )
    url_tokens = urls.withColumn("digest", _hash_address()).select(
        "digest", tokens.alias("at", "name")
    )
    ordered_words = flatten(sort_array(collect_list(struct("at", "words"))).words)
    segmented = (
        url_tokens.join(materialize(segment_names(url_tokens, word_counts)), "name")
        .groupBy(col("digest").alias(DOCUMENT_KEY))
        .agg(ordered_words.alias("words"))
    )
    urls_with_words = join_results(urls, segmented, _hash_address())
    return materialize(urls_with_words.withColumn("words", coalesce("words", array())))


def _add_block_score(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``block_score``. Out-of-vocabulary words do not affect the score."""
    # Sum as decimals so that the score does not depend on row order.
    total_weight = F.sum(col("weight").cast("decimal(18, 9)")).cast("double")
    scores = (
        urls.select(_hash_address().alias(DOCUMENT_KEY), "words")
        .select(DOCUMENT_KEY, explode("words").alias("word"))
        .join(model.weights, "word")
        .groupBy(DOCUMENT_KEY)
        .agg(total_weight.alias("block_score"))
    )
    scored = join_results(urls, scores, _hash_address())
    return scored.withColumn("block_score", model.prior + zeroifnull("block_score"))
