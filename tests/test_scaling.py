"""Query plan checks that guard job scalability on large and skewed tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from leadloom import Tables
from leadloom.catalog import QUERIES
from leadloom.operators import matchback, titles
from leadloom.operators.addresses import AddressIndex, address_match_pairs
from leadloom.operators.search import filter_eligible_contacts
from leadloom.operators.selection import select_top_per_company
from leadloom.plans.pull import territory_leads
from leadloom.sources.scratch import materialize
from tests import plain


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet table that a job writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "monthly_pull_legacy_rules",
        "account_list_leads",
        "account_criteria_matches",
        "link_customers_to_companies",
        "companies_in_industries",
        "uncovered_markets",
        "fuzzy_company_lookup",
    ],
)
def test_plans_avoid_cartesian_joins_forced_broadcasts_and_row_udfs(
    spark, town_dir, session_settings, written_plans, name
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    final_plan = get_executed_plan(QUERIES[name](spark, town_dir))
    for plan in [*written_plans, final_plan]:
        assert not re.search("Cartesian|Broadcast|BatchEvalPython", plan)


def test_eligibility_filters_are_pushed_down_and_unused_columns_pruned(
    town, session_settings
):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        filter_eligible_contacts(town.contacts, town.companies).select("contact_id")
    )
    assert "EqualTo(department,Operations)" in plan
    assert "GreaterThanOrEqual(revenue,1000000)" in plan
    assert not re.search("email|job_title|industry_codes", plan)


def test_top_per_company_applies_partial_limit_before_shuffle(spark):
    candidates = spark.range(9).selectExpr(
        "id contact_id", "id % 2 company_id", "id title_score"
    )
    plan = get_executed_plan(select_top_per_company(candidates, []))
    assert re.search("(?s)Exchange.*WindowGroupLimit.*Partial", plan)


@pytest.fixture
def lopsided(spark, large_sample_dir, session_settings):
    """Return skewed tables in which a third of the contacts share a company, title and address.

    Spark's size thresholds are scaled down so that it treats the sample tables as large.
    """
    session_settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )

    def add_skew(df, **hot_values):
        is_hot = col("contact_id") % 3 == 0
        overrides = {
            name: when(is_hot, v).otherwise(col(name)) for name, v in hot_values.items()
        }
        return df.repartition(8, "contact_id").withColumns(overrides)

    base_tables = Tables(spark, large_sample_dir)
    contacts = add_skew(base_tables.contacts, company_id=1, job_title="Plant Manager")
    profiles = add_skew(base_tables.profiles, zip="02134", street="100 Main St")
    return Tables(spark, large_sample_dir, contacts=contacts, profiles=profiles)


@pytest.mark.parametrize(
    "join",
    [
        pytest.param(
            lambda t: filter_eligible_contacts(t.contacts, t.companies), id="company"
        ),
        pytest.param(
            lambda t: titles.match_any_wanted_title(t.contacts, t.targets), id="title"
        ),
        pytest.param(
            lambda t: matchback.suppress_prospects(t.profiles, t.prospects),
            id="address",
        ),
    ],
)
def test_hot_key_triggers_adaptive_skew_join(lopsided, join):
    result = join(lopsided).select("contact_id")
    result.collect()
    assert "skew=true" in get_executed_plan(result)


def test_near_duplicate_addresses_short_circuit_on_first_tile(spark):
    suites = spark.range(3_000).selectExpr(
        "'02134' zip", "'1 Tower Plaza Suite ' || id address"
    )
    hits = AddressIndex(suites).hits(suites, threshold=75, enough=75)
    assert hits.count() == 3_000


def test_address_skewed_on_both_sides_adds_tile_to_join_key(spark):
    addresses_df = materialize(
        spark.range(500).selectExpr("id", "'02134' zip", "'100 Main St' address")
    )
    pairs = address_match_pairs(
        addresses_df, addresses_df.withColumnRenamed("id", "other")
    )
    assert re.search(
        r"Join \[zip#\d+, known_address#\d+, tile#", get_executed_plan(pairs)
    )
    assert pairs.selectExpr("count(*)", "count(DISTINCT id, other)").first() == (
        250_000,
        250_000,
    )


def test_contacts_are_prefiltered_before_matchback(spark, town_dir, table, monkeypatch):
    captured_inputs = []
    with_address_hits = matchback.with_address_hits

    def capture_inputs(people, address_index, *args):
        captured_inputs.append(plain.column(people, "contact_id"))
        captured_inputs.append(plain.column(address_index.spellings, "address"))
        return with_address_hits(people, address_index, *args)

    monkeypatch.setattr(matchback, "with_address_hits", capture_inputs)
    streets = ("7 Dock Ln", "14 Elm Road", "999 Far Lane")
    prospects = table(
        "prospects", *(dict(zip="02134", street=street) for street in streets)
    )
    territory_leads(Tables(spark, town_dir, prospects=prospects))
    assert captured_inputs == [
        [11, 12, 13, 21, 22, 31, 32],
        ["100 Main Street", "7 Dock Ln"],
    ]


def test_monthly_pull_collects_counts_during_writes(spark, town_dir, monkeypatch):
    def guarded_take(df):
        assert "quota" not in get_executed_plan(df) and "pick" not in df.columns
        return take(df, 1)

    df_class = type(spark.range(0))
    take = df_class.take
    monkeypatch.setattr(df_class, "isEmpty", lambda df: not guarded_take(df))
    monkeypatch.setattr(
        df_class, "first", lambda df: next(iter(guarded_take(df)), None)
    )
    assert QUERIES["monthly_lead_pull"](spark, town_dir).count() == 4
