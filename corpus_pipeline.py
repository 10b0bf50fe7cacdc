"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage can also run standalone on any documents. Stages never truncate text, treat null text as
having no words, sort null ids last, and return an empty result for empty input. Extra columns pass
through unchanged regardless of name, except that the last stage overwrites the three it adds.
Tie-breaking is documented on each stage's operator.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadloom.llm.decontamination import find_contamination
from leadloom.llm.documents import filter_preserving_columns, file_order_key
from leadloom.llm.mixing import explode_sampled_documents
from leadloom.llm.quality import apply_quality_rules
from leadloom.llm.queries import N_SHARDS, production_mix, read_table
from leadloom.llm.sharding import assign_shards
from leadloom.llm.simhash import drop_near_duplicates
from leadloom.sources.scratch import materialize_steps


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows are kept or dropped together, and a null language is treated as its own group.
    """
    return filter_preserving_columns(
        docs, lambda df: apply_quality_rules(df).where("kept")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Identical rows also count as duplicates, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with the benchmark is 5% or more.

    Texts with no words are kept, and duplicate rows are kept or dropped together.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return filter_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark_df).where("NOT contaminated")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row for each time a document is sampled into the mix (zero, one or two).

    Rows are sorted in mix order, so any contiguous range has the target proportions. Texts with no
    words are dropped, duplicate rows are sampled together, and a null source is its own group.
    """
    return filter_preserving_columns(
        docs, lambda df: explode_sampled_documents(production_mix(df)).sort("offset")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add size, shard and slot columns. Identical texts share a shard, as do all null texts.

    When the input is read from Parquet, slots within each shard preserve the file order, which is
    the mix order.
    """
    return assign_shards(docs, N_SHARDS, order=file_order_key(docs))


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet.

    Only the last stage's table is retained after the run. Nulls, ties and duplicate rows are
    handled as documented on each operator, and empty input returns an empty result.
    """
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(read_table(spark, sf_dir, "documents"), stages)
