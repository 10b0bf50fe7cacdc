"""A large account list stays off the driver, and contact rows are filtered before the shuffle."""

import pytest

from leadloom import Tables
from leadloom.operators.key_filter import apply_bloom_filter
from leadloom.operators.rows import union_batches
from leadloom.plans import accounts
from leadloom.sources.scratch import materialize
from tests import plain

N_UNMATCHED_ACCOUNTS = 60_000


@pytest.fixture
def long_list(spark, town_dir, table):
    """Tables whose account list has one row without criteria and many with unmatched emails."""
    unmatched_df = spark.range(N_UNMATCHED_ACCOUNTS).selectExpr(
        "id + 2 list_row_id", "id || '@a.test' email"
    )
    accounts_df = union_batches(
        table("account_list", dict(list_row_id=1)), unmatched_df
    )
    return Tables(spark, town_dir, account_list=accounts_df)


def test_search_criteria_are_not_broadcast(spark, town_dir, long_list, most_moved):
    leads = materialize(accounts.account_list_leads(long_list))
    assert most_moved["broadcast"] < 1_000
    short_list = Tables(
        spark, town_dir, account_list=long_list.account_list.where("email IS NULL")
    )
    assert plain.column(leads, "list_row_id") == [1]
    assert plain.rows(leads) == plain.rows(accounts.account_list_leads(short_list))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("id", "string(nullif(id % 7, 0)) AS name")
    keys_df = df.where("id % 10 = 0").selectExpr("int(id) AS id", "name")
    retained_ids = set(
        plain.column(apply_bloom_filter(df, keys_df, ["id", "name"], 10_000), "id")
    )
    assert retained_ids >= set(range(0, 100_000, 10))
    assert len(retained_ids) < 11_000
    assert apply_bloom_filter(df, keys_df.limit(0), ["id", "name"], 0).isEmpty()


def test_unmatched_rows_are_not_broadcast(
    spark, long_list, tmp_path, most_moved, monkeypatch
):
    original_write = accounts.write_leads_csv
    monkeypatch.setattr(
        accounts,
        "write_leads_csv",
        lambda df, *args: original_write(materialize(df), *args),
    )
    result = accounts.deliver_account_list(long_list, str(tmp_path))
    assert most_moved["broadcast"] < 1_000
    outcomes = plain.rows(result.groupBy("outcome").count())
    assert outcomes == [("delivered", 1), ("no_match", N_UNMATCHED_ACCOUNTS)]
    assert (
        spark.read.csv(f"{tmp_path}/unanswered/version-*", header=True).count()
        == N_UNMATCHED_ACCOUNTS
    )
