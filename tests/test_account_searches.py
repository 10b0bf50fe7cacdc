"""Test that ranked retrieval and bitmap counts match the reference search with far less work."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, spark_partition_id

from leadloom import Rules, Tables
from leadloom.operators.accounts import AccountSearches, prepare_searchable_contacts
from leadloom.operators.bitmaps import count_matches, count_matches_per_segment
from leadloom.operators.retrieval import find_first_winners, build_growing_id_ranges
from leadloom.operators.search import filter_eligible_contacts
from leadloom.plans import screening
from leadloom.plans.accounts import AccountPull
from leadloom.queries.matching_sql import with_title_score
from leadloom.queries.pulls_sql import ACCOUNT_LIST_LEADS
from leadloom.queries.searches_sql import (
    ACCOUNT_CRITERIA_MATCHES,
    ACCOUNT_CONTACT_MATCHES,
)
from leadloom.sources.schemas import TABLES
from leadloom.sources.scratch import materialize
from tests import plain

JOB_TITLES = (
    "Plant Manager",
    "Plant Managers",
    "Plant Managerial",
    "Site Lead",
    "Cook",
)


def prepare_searches(tables, rough=False):
    searches = AccountSearches(
        tables.account_list, tables.contacts, tables.zip_centroids, rough
    )
    contacts_df = prepare_searchable_contacts(
        filter_eligible_contacts(tables.contacts, tables.companies),
        tables.zip_centroids,
    )
    return searches, materialize(searches.with_title_parts(contacts_df))


def county(spark, n_contacts, **search_overrides):
    """Generate tables for 400 ZIPs, with one company per 5 contacts and one search per 20."""

    def generate_table(name, n_rows, **exprs):
        columns = (
            f"({exprs.get(c, 'NULL')})::{dtype} AS {c}"
            for c, dtype in TABLES[name].items()
        )
        return spark.range(n_rows).selectExpr(*columns)

    def choice_expr(salt, *choices):
        return f"array{choices}[pmod(hash(id, {salt}), {len(choices)})]"

    def zip_expr(salt):
        return f"10000 + pmod(hash(id, {salt}), 400)"

    contact = dict(
        contact_id="if(id % 2 = 0, id * id * id, -id)",
        company_id=f"if(id % 3 = 0, 0, pmod(hash(id), {n_contacts // 5}))",
        job_title=choice_expr(1, *JOB_TITLES),
        department="'Operations'",
        management_level="'manager'",
        accuracy_score=90,
        country="'US'",
        zip=zip_expr(2),
        has_email="true",
    )
    address = "id || ' Mill Road'"
    profile = dict(contact_id=contact["contact_id"], street=address, zip=contact["zip"])
    site = dict(customer_id="id", service_address=address, service_zip=contact["zip"])
    company = dict(
        company_id="id",
        company_name="'C' || id",
        industry_codes=choice_expr(5, "a", "b", "b,c"),
        hq_zip=zip_expr(3),
        revenue=10**7,
    )
    search = dict(
        list_row_id="id",
        zip=zip_expr(4),
        radius_miles="10 + id % 23",
        industry_codes=choice_expr(6, "a", "b", "a,c"),
    )
    centroid = dict(zip="10000 + id", lat="40 + id % 20 / 10", lon="id / 200")
    return Tables(
        spark,
        zip_centroids=generate_table("zip_centroids", 400, **centroid),
        companies=generate_table("companies", n_contacts // 5, **company),
        contacts=generate_table("contacts", n_contacts, **contact),
        profiles=generate_table("profiles", n_contacts, **profile),
        customer_sites=generate_table("customer_sites", n_contacts, **site).where(
            "customer_id % 7 = 0"
        ),
        prospects=generate_table("prospects", 0),
        account_list=generate_table(
            "account_list", n_contacts // 20, **search | search_overrides
        ),
    )


@pytest.fixture(scope="module")
def county_dir(spark, odd_dir, tmp_path_factory):
    """Write county tables whose searches also use company names and inexact title prefixes."""
    titles_expr = (
        "array('plant manager', 'Plant Manage', 'lead, Manager', 'Man', NULL)[id % 5]"
    )
    company_name_expr = "if(id % 4 = 0, 'c' || id % 12, NULL)"
    tables = county(spark, 4_000, titles=titles_expr, company_name=company_name_expr)
    output_dir = tmp_path_factory.mktemp("county")
    for name in TABLES:
        if name in ("zip_centroids", "companies", "contacts", "account_list"):
            plain.write_table(tables[name], output_dir / f"{name}.parquet")
        else:
            (output_dir / f"{name}.parquet").symlink_to(f"{odd_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture
def meetings(monkeypatch):
    """Record the search-contact pairs returned by each ``AccountSearches.meet`` call."""
    pair_dfs, original_meet = [], AccountSearches.meet

    def spy(*args, **kwargs):
        pair_dfs.append(original_meet(*args, **kwargs))
        return pair_dfs[-1]

    monkeypatch.setattr(AccountSearches, "meet", spy)
    return pair_dfs


@pytest.fixture
def screened(monkeypatch):
    """Record the ID of every contact whose profile and address are looked up for screening."""
    contact_ids = []
    original_screen = screening.screen

    def spy(contacts_df, *args):
        contact_ids.extend(plain.column(contacts_df, "contact_id"))
        return original_screen(contacts_df, *args)

    monkeypatch.setattr(screening, "screen", spy)
    return contact_ids


@pytest.mark.parametrize(
    ("folder", "order", "order_sql"),
    [
        ("odd_dir", "score", "title_score DESC, contact_id"),
        ("county_dir", "score", "title_score DESC, contact_id"),
        ("county_dir", "last_seen", "contact_id DESC"),
    ],
)
def test_retrieval_over_small_id_ranges_matches_brute_force(
    spark, request, folder, order, order_sql
):
    folder = request.getfixturevalue(folder)
    matches_sql = f"SELECT f.*, titles FROM ({ACCOUNT_CONTACT_MATCHES}) f JOIN account_list USING (list_row_id)"
    expected_sql = f"""
        SELECT list_row_id, contact_id, company_id, title_score
        FROM (FROM ({with_title_score(matches_sql)}) WHERE coalesce(title_score >= 75, true)
              QUALIFY row_number() OVER (PARTITION BY list_row_id, company_id
                                         ORDER BY {order_sql}) = 1)
        QUALIFY row_number() OVER (PARTITION BY list_row_id ORDER BY contact_id) = 1"""
    searches, contacts_df = prepare_searches(Tables(spark, folder))
    ranges = build_growing_id_ranges(contacts_df, first_size=16, growth=6)
    winners_df = find_first_winners(
        searches, contacts_df, Rules(company_order=order), ranges
    )
    assert len(ranges) >= 3
    actual = searches.per_list_row(winners_df).toArrow()
    assert plain.bag(actual) == plain.bag(plain.run_sql(folder, expected_sql))


def test_id_ranges_grow_geometrically_with_skewed_ids(spark):
    contacts_df = spark.range(50_000).selectExpr(
        "if(id % 2 = 0, id * id * id, -id) AS contact_id"
    )
    ranges = build_growing_id_ranges(contacts_df, first_size=160, growth=10)
    sizes = contacts_df.select(*map(count_if, ranges)).first()
    assert sum(sizes) == 50_000
    assert sizes[:3] == pytest.approx((160, 1_440, 14_400), rel=0.6)


def test_resolved_searches_stop_early_and_pair_count_scales_linearly(spark, meetings):
    def count_pairs(n_contacts):
        meetings.clear()
        searches, contacts_df = prepare_searches(
            county(spark, n_contacts, titles="'cook'")
        )
        find_first_winners(
            searches,
            contacts_df,
            ranges=build_growing_id_ranges(contacts_df, first_size=64, growth=8),
        )
        search_id_sets = [
            set(plain.column(pairs_df, "search_id")) for pairs_df in meetings
        ]
        assert (
            sum(map(len, search_id_sets))
            == len(set().union(*search_id_sets))
            > 0.8 * n_contacts / 20
        )
        return sum(pairs_df.count() for pairs_df in meetings)

    assert count_pairs(40_000) < 13 * count_pairs(4_000)


def test_lazy_screening_returns_same_leads_and_failure_reasons(
    spark, odd_dir, screened
):
    tables = Tables(spark, odd_dir)
    eager_pull = AccountPull(tables, tables.contacts)
    eager_ids = set(screened)
    screened.clear()
    lazy_pull = AccountPull(
        tables, tables.contacts, first_range=16, max_screened_whole=0
    )
    assert len(screened) == len(set(screened)) and set(screened) < eager_ids

    columns = ["list_row_id", "contact_id", "company_id", "title_score"]
    expected = plain.run_sql(
        odd_dir, f"SELECT {', '.join(columns)} FROM ({ACCOUNT_LIST_LEADS})"
    )
    actual_df = lazy_pull.searches.per_list_row(lazy_pull.picks).select(*columns)
    assert plain.bag(actual_df.toArrow()) == plain.bag(expected)
    assert plain.rows(lazy_pull.failures()) == plain.rows(eager_pull.failures()) != []


def test_screening_cost_does_not_scale_with_contact_count(spark, screened):
    def count_screened(n_contacts):
        screened.clear()
        tables = county(
            spark, n_contacts, zip="10000 + id % 20", radius_miles=60, titles="'cook'"
        )
        pull = AccountPull(
            tables, tables.contacts, first_range=512, max_screened_whole=0
        )
        assert pull.picks.count() >= 55
        return len(screened)

    assert count_screened(100_000) < 3 * count_screened(4_000) < 1_000


def test_empty_account_list_screens_no_contacts(spark, odd_dir, table, screened):
    tables = Tables(spark, odd_dir, account_list=table("account_list"))
    pull = AccountPull(tables, tables.contacts, first_range=16, max_screened_whole=0)
    assert pull.picks.collect() == pull.failures().collect() == screened == []


def test_searches_join_only_first_contact_of_large_company(town, table, meetings):
    contacts_df = town.contacts.where("contact_id = 11")
    contacts_df = contacts_df.withColumn(
        "contact_id", expr("explode(sequence(1L, 5000L))")
    )
    account_rows = (
        dict(list_row_id=n, zip="02134", radius_miles=10 * n) for n in range(100)
    )
    inputs = dict(
        companies=town.companies, zip_centroids=town.zip_centroids, contacts=contacts_df
    )
    tables = Tables(
        town.spark, account_list=table("account_list", *account_rows), **inputs
    )
    winners_df = find_first_winners(*prepare_searches(tables))
    assert plain.rows(winners_df, "search_id", "contact_id") == [
        (n, 1) for n in range(100)
    ]
    assert [pairs_df.count() for pairs_df in meetings] == [100]


@pytest.mark.parametrize(
    ("folder", "segment_people"), [("odd_dir", 1), ("odd_dir", 7), ("county_dir", 300)]
)
def test_counts_are_correct_when_companies_span_segments(
    spark, request, folder, segment_people
):
    folder = request.getfixturevalue(folder)
    searches, contacts_df = prepare_searches(Tables(spark, folder), rough=True)
    counts_df = searches.per_list_row(
        count_matches(searches, contacts_df, segment_people)
    )
    expected = plain.run_sql(
        folder, f"FROM ({ACCOUNT_CRITERIA_MATCHES}) WHERE n_contacts > 0"
    )
    assert plain.bag(counts_df.toArrow()) == plain.bag(expected)


def test_counting_does_not_materialize_search_company_pairs(spark):
    def measure_rows_and_companies(n_contacts):
        counts_df = count_matches_per_segment(
            *prepare_searches(county(spark, n_contacts), rough=True)
        )
        return (
            plain.get_max_plan_rows(counts_df),
            counts_df.agg(F.sum("n_inner_companies")).first()[0],
        )

    (small_rows, small_companies), (large_rows, large_companies) = map(
        measure_rows_and_companies, (4_000, 40_000)
    )
    assert large_companies > 80 * small_companies
    assert large_rows < 11 * small_rows


def test_searches_on_hot_segment_are_spread_across_partitions(town, table):
    account_rows = (
        dict(list_row_id=n, zip="02134", radius_miles=n) for n in range(400)
    )
    tables = Tables(
        town.spark,
        account_list=table("account_list", *account_rows),
        companies=town.companies,
        contacts=town.contacts.where("contact_id = 11"),
        zip_centroids=town.zip_centroids,
    )
    counts_df = count_matches_per_segment(
        *prepare_searches(tables, rough=True), visits_per_copy=10
    )
    rows = plain.rows(counts_df, "search_id", "n_contacts", spark_partition_id())
    assert [row[:2] for row in rows] == [(n, 1) for n in range(400)]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 200
