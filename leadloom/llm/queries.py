"""Queries that run each corpus operator with production settings on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from leadloom.llm.clustering import cluster_vectors
from leadloom.llm.decontamination import find_contamination
from leadloom.llm.lines import remove_repeated_lines
from leadloom.llm.mixing import assign_round_robin_weights, mix_sources
from leadloom.llm.quality import apply_quality_rules
from leadloom.llm.segmentation import add_tokenizer_vocabulary
from leadloom.llm.sharding import assign_shards
from leadloom.llm.simhash import group_near_duplicates
from leadloom.llm.substrings import remove_repeated_passages
from leadloom.llm.token_counts import count_tokens
from leadloom.llm.toxicity import (
    fit_severity_model,
    score_toxicity,
    sample_training_examples,
)
from leadloom.llm.url_labels import is_thin_page, label_hosts, build_seed_labels
from leadloom.llm.urls import ALLOW, BLOCK, count_page_words, filter_urls
from leadloom.llm.warc import read_warc, write_warc
from leadloom.llm.words import words
from leadloom.sources.scratch import scratch_folder

# Minimum abusive term counts for severity grades 2 and 3. Other flagged documents get grade 1.
SEVERITY_STEPS = (5, 15)

N_SHARDS = 24

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity (0 to 3) with a model fit on the toxic labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_severity_model(sample_training_examples(docs, labels), SEVERITY_STEPS)
    return score_toxicity(docs, model).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts.

    ``law`` names the balancing metric. ``grown_shard`` is null for byte-balanced shards, because
    adding a shard reassigns all groups.
    """
    docs = read_table(spark, data_dir, "documents")
    with_checksum = docs.withColumn("text_crc32", crc32(coalesce("text", lit(""))))
    return assign_shards(with_checksum, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and fertility bands."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    results = apply_quality_rules(docs).drop("text", "lang")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mixed = production_mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def production_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with weights 5, 2, 1, a budget of 1.5x the corpus and at most 2 epochs each."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, with the deciding rule or score."""
    pages = read_table(spark, data_dir, "pages")
    labels = label_hosts(pages, is_thin_page("html")).union(build_seed_labels(spark))
    results = filter_urls(
        pages, URL_RULES, add_tokenizer_vocabulary(count_page_words(pages)), labels
    )
    words_col = array_join("words", " ").alias("words")
    return results.select(
        "page_id", "host", "path", "rule", "verdict", words_col, "block_score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, returning each document's word counts and a digest of what remains."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    kept_digest = sha2(array_join(words("text"), " "), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", kept_digest)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen three-line windows removed."""
    deduped = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "n_lines", "n_removed", "text")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ID in its near-duplicate group."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return grouped.select("doc_id", fingerprint_hex, "component_id")


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters, with per-cluster and total inertia."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    assignments, clusters = cluster_vectors(
        vectors, dimensions=64, n_clusters=8, seed=3
    )
    (inertia,) = clusters.agg(F.sum("cluster_inertia")).first()
    centroid_csv = array_join(col("centroid").cast("array<string>"), ",")
    cluster_stats = clusters.select(
        "cluster",
        "cluster_inertia",
        lit(inertia).cast("bigint").alias("inertia"),
        sha2(centroid_csv, 256).alias("centroid_sha256"),
    )
    with_stats = assignments.join(broadcast(cluster_stats), "cluster")
    return with_stats.select(
        "vec_id", "cluster", "distance", *cluster_stats.columns[1:]
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and return the records read back from them."""
    warc_dir = scratch_folder(spark)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records, gaps = read_warc(spark, warc_dir, payloads=False)
    if gap := gaps.first():
        raise OSError(
            f"{gap.path} was damaged in storage: {gap.problem} at byte {gap.start}"
        )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
