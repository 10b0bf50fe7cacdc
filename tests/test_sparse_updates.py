"""Sparse upserts copy unchanged profiles without shuffling them."""

from leadloom import Tables
from leadloom.operators.key_filter import sparse_left_join
from leadloom.operators.rows import union_batches
from leadloom.plans import saved
from leadloom.sources.scratch import materialize
from tests import plain


def test_unchanged_profiles_are_not_shuffled(
    spark, odd_dir, tmp_path, session_settings, most_moved
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = Tables(spark, odd_dir)
    unchanged_df = spark.range(10**15, 10**15 + 30_000).selectExpr(
        "id AS contact_id", "'Ely' AS city"
    )
    profiles = union_batches(tables.profiles, unchanged_df)
    merged = materialize(
        saved.upsert_profiles(profiles, tables.saved_responses, str(tmp_path))
    )
    assert merged.where("city = 'Ely' AND action = 'kept'").count() == 30_000
    assert not merged.where("action = 'updated'").isEmpty()
    assert most_moved["shuffle"] < 3_000


def test_sparse_join_matches_left_join_with_null_and_duplicate_keys(spark):
    large_df = spark.range(5_000).selectExpr("id", "nullif(id % 2000, 3) AS key")
    small_df = spark.range(60).selectExpr(
        "int(nullif(id % 40, 5)) AS key", "id AS value"
    )
    expected = large_df.join(small_df, "key", "left")
    joined = sparse_left_join(large_df, small_df, ["key"], 60)
    assert joined.columns == expected.columns
    assert plain.bag(joined.toArrow()) == plain.bag(expected.toArrow())
