"""Source mixing to target weights, using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
cumulative word count of its queue, including the document itself, divided by the source's target.
Sorting by finish time interleaves the queues, so every contiguous range of the mix has the target
proportions. The mix is truncated at the word budget.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leadloom.errors import InputError
from leadloom.llm.documents import DOCUMENT_KEY, join_results, document_key
from leadloom.llm.running import add_prefix_sums
from leadloom.llm.words import words
from leadloom.sources.scratch import materialize


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled, and its positions in the mix.

    The word budget is ``budget_share`` times the corpus word count, allocated across ``source``
    values by the table ``weights (source, weight)``. Each source is read at most ``max_epochs``
    times, and any shortfall is redistributed to the other sources by weight. Adds these columns:

    * ``size`` and ``source_size``: word counts of the document and of its source
    * ``target``: number of words allocated to the document's source
    * ``offsets``: word offset in the mix for each time the document is sampled
    * ``taken``: number of words the document contributes. Documents are never split.

    A null source is treated like any other. Sources without a positive weight are excluded, and
    duplicate weight rows are summed. Texts with no words are never sampled. Duplicate rows all
    count and are sampled together. Ties in finish time are broken by source, so the mix is
    deterministic for the same rows and seed.
    """
    if budget_share < 0 or max_epochs < 1:
        raise InputError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    key = document_key("source")
    # Wrap the source in a struct to make the join key null-safe.
    queue_key = struct("source").alias("queue")
    doc_sizes = materialize(
        docs.select(
            key.alias(DOCUMENT_KEY),
            queue_key,
            size(words("text")).cast("bigint").alias("size"),
        )
        .groupBy(DOCUMENT_KEY, "queue", "size")
        .agg(F.sum("size").alias("words"))
    )
    weights = weights.groupBy(queue_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("queue").agg(F.sum("words").alias("source_size"))
    sources = materialize(sources.join(weights, "queue", "left"))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    doc_sizes = doc_sizes.join(
        materialize(_allocate_source_budgets(sources, budget, max_epochs)), "queue"
    )

    sample_offsets = (
        _schedule_samples(doc_sizes, budget, max_epochs, seed)
        .groupBy(DOCUMENT_KEY)
        .agg(sort_array(collect_list("offset")).alias("offsets"))
    )
    results = (
        doc_sizes.join(sample_offsets, DOCUMENT_KEY, "left")
        .withColumn("offsets", coalesce("offsets", array().cast("array<bigint>")))
        .withColumn("taken", col("size") * size("offsets"))
    )
    return join_results(docs, results.drop("queue", "words"), key)


def explode_sampled_documents(mixed_df: DataFrame) -> DataFrame:
    """Return one row for each time a document is sampled, with its ``offset`` in the mix."""
    return mixed_df.withColumn("offset", explode("offsets")).drop("offsets")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with null last."""
    sources = docs.select("source").distinct()
    ranked_sources = add_prefix_sums(
        sources, [], [asc_nulls_last("source")], {"rank": lit(1)}
    )
    weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def _allocate_source_budgets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each queue's ``target`` in proportion to its weight, capped at its capacity.

    This is water-filling: sources are exhausted in order of capacity per unit of weight. Treating
    any prefix but the correct one as exhausted underestimates the words per unit of weight, so the
    maximum over all prefixes is the true rate.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    active_sources = sources.where(weight > 0)
    total_weight = active_sources.agg(F.sum(weight)).first()[0] or 0.0
    sum_columns = {"dry_supply": capacity, "dry_weight": weight}
    cumulative_df = add_prefix_sums(
        active_sources, [], [capacity / weight, "queue"], sum_columns
    )
    candidate_rate = (budget - col("dry_supply")) / greatest(
        total_weight - col("dry_weight"), weight
    )
    words_per_weight = cumulative_df.agg(F.max(candidate_rate)).first()[0] or 0.0
    target = when(weight > 0, least(capacity, weight * words_per_weight)).otherwise(0.0)
    return sources.select("queue", "source_size", target.alias("target"))


def _schedule_samples(
    doc_sizes: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return the samples that fit within the budget, each with its ``offset`` in the mix."""
    candidates = (
        doc_sizes.where("words > 0 AND target > 0")
        .select(DOCUMENT_KEY, "queue", "words", "target")
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
        .withColumn("lot", xxhash64(lit(seed), "epoch", DOCUMENT_KEY))
    )
    queued_df = add_prefix_sums(
        candidates, ["queue"], ["epoch", "lot", DOCUMENT_KEY], {"served": col("words")}
    )
    finish_times = queued_df.selectExpr(
        DOCUMENT_KEY, "queue", "words", "(served + words) / target AS finish"
    )
    interleaved_df = add_prefix_sums(
        finish_times, [], ["finish", "queue"], {"offset": col("words")}
    )
    return interleaved_df.where(col("offset") + col("words") <= budget)
