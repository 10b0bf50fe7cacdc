"""Test queries against hand-computed results. All people, companies and responses are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest

from leadloom import InputError, Rules, Tables
from leadloom.catalog import QUERIES
from leadloom.plans import saved
from leadloom.plans.accounts import deliver_account_list
from leadloom.plans.branch import run_branch_pull
from leadloom.plans.history import load_profile_history
from leadloom.plans.pull import pull_all_leads
from leadloom.queries.pulls_sql import ACCOUNT_LIST_LEADS
from leadloom.sources.lasting import VersionedOutput
from leadloom.sources.schemas import PROFILE_FIELDS, validate_schema
from tests import plain
from tests.town import BUDGET, FAR, HERE, TOWN_TABLES

SIGNAL = TOWN_TABLES["intent_signals"][0]
COMPANY = TOWN_TABLES["companies"][0]


def make_response(response_id, day, data, endpoint="enrich", **overrides):
    body = json.dumps(
        {"data": {"result": [{"data": data}]} if endpoint == "enrich" else data}
    )
    fetched_at = datetime(2022, 11, day, 23, tzinfo=UTC)
    defaults = dict(
        branch_id=1, target_id=1, fetched_at=fetched_at, status_code=200, body=body
    )
    return dict(defaults, response_id=response_id, endpoint=endpoint, **overrides)


def make_contact_record(contact_id, title="Plant Manager"):
    return dict(
        id=contact_id, jobTitle=title, hasEmail=True, company={"id": contact_id}
    )


def test_campaign_date_range_is_inclusive(ask):
    dates = [
        date(2022, 8, 20),
        date(2022, 8, 21),
        date(2022, 10, 31),
        date(2022, 11, 1),
        None,
    ]
    signals = [
        dict(SIGNAL, signal_id=n, signal_date=day) for n, day in enumerate(dates)
    ]
    qualifying = ask("qualifying_signals", intent_signals=signals * 2)
    assert plain.column(qualifying, "signal_id") == [1, 2]


def test_top_signals_break_ties_at_cutoff_by_lowest_signal_id(ask):
    signals = [
        dict(SIGNAL, signal_id=n, signal_score=90 + n // 251) for n in range(252)
    ]
    top_signals = ask("top_request_signals", intent_signals=signals)
    assert plain.column(top_signals, "signal_id") == [*range(249), 251]


def test_company_name_resolves_by_keyword_with_fallback_to_first_active_company(ask):
    variants = [(True, "milk"), (None, "steel"), (False, "Milk,cheese")]
    companies = [
        dict(
            COMPANY,
            company_id=n,
            company_name="Acme",
            is_defunct=is_defunct,
            industry_keywords=keywords,
        )
        for n, (is_defunct, keywords) in enumerate(variants)
    ]
    cases = [
        (" ACME", "Food,milk"),
        ("acme", "Food,fish"),
        ("Acme", "milk"),
        ("Acne", None),
    ]
    lookups = [
        dict(row_num=n, company_name=name, industry=industry)
        for n, (name, industry) in enumerate(cases)
    ]
    resolved = ask("resolve_company_ids", companies=companies, company_lookups=lookups)
    expected = [(0, 2, "keyword"), (1, 1, "name"), (2, 1, "name"), (3, None, "none")]
    assert plain.rows(resolved, "row_num", "company_id", "matched_by") == expected


def test_candidates_are_ranked_within_company_by_title_score_and_last_seen(ask):
    ranks = plain.rows(
        ask("ranked_candidates"), "contact_id", "score_rank", "last_seen_rank"
    )
    assert ranks == [
        (11, 3, 3),
        (12, 1, 2),
        (13, 2, 1),
        (22, 1, 1),
        (32, 1, 1),
        (41, 1, 1),
    ]


def test_runners_up_are_other_eligible_contacts_at_selected_leads_company(ask):
    assert plain.column(ask("runners_up"), "contact_id") == [11, 13]


def test_prospects_match_lead_zips_on_normalized_zip(ask):
    zips = ["2134", " 02134 ", "02134-1000", FAR, None]
    prospects = [dict(prospect_id=n, zip=zip_code) for n, zip_code in enumerate(zips)]
    assert plain.column(
        ask("prospects_in_lead_zips", prospects=prospects), "prospect_id"
    ) == [0, 1]


def test_converted_prospects_must_match_customer_street_number_and_zip(ask):
    addresses = [
        (HERE, "100 Main St"),
        (HERE, "101 Main Street"),
        (FAR, "100 Main Street"),
    ]
    prospects = [
        dict(prospect_id=n, zip=zip_code, street=street)
        for n, (zip_code, street) in enumerate(addresses)
    ]
    assert plain.column(
        ask("converted_prospects", prospects=prospects), "prospect_id"
    ) == [0]


def test_nested_company_id_takes_precedence_over_top_level_field(ask):
    records = [
        dict(id=1, company={"id": 7}, companyId=8, zipCode=2134),
        dict(id=2, company={"id": None}, companyId=8, zipCode=" 501.0"),
    ]
    flattened = ask(
        "flatten_enrich_responses", saved_responses=[make_response(1, 1, records)]
    )
    assert plain.rows(flattened, "position", "company_id", "zip") == [
        (1, 7, "02134"),
        (2, 8, "00501"),
    ]


def test_backlog_contains_targeted_contacts_without_successful_enrichment(ask):
    responses = [
        make_response(
            1,
            1,
            [
                make_contact_record(1),
                make_contact_record(2),
                make_contact_record(3, "Cook"),
            ],
            "contact_search",
        ),
        make_response(
            2, 2, [make_contact_record(2), make_contact_record(2)], "contact_search"
        ),
        make_response(3, 3, [{"id": 1}]),
        make_response(4, 3, [{"id": 2}], status_code=429),
    ]
    backlog = ask("enrichment_backlog", saved_responses=responses)
    assert plain.rows(backlog, "contact_id", "n_responses") == [(2, 2)]


def test_jurisdiction_flag_in_saved_response_excludes_contact(spark, town_dir, table):
    responses = table(
        "saved_responses",
        make_response(
            1, 1, [make_contact_record(1), make_contact_record(2)], "contact_search"
        ),
        make_response(
            2, 1, [{"id": 1, "withinEu": True}, {"id": 2, "withinEu": False}]
        ),
    )
    tables = Tables(spark, town_dir, saved_responses=responses)
    leads = saved.SavedResponsePull(tables, Rules(screen_consent=True)).leads()
    assert plain.column(leads, "contact_id") == [2]


def test_rebuilt_profile_table_has_latest_typed_values(
    spark, town_dir, table, tmp_path, ask
):
    latest_record = dict(
        id=12,
        firstName=7,
        city="Bo\u0161ton",
        withinEu="true",
        zipCode=2134,
        company={"id": 1, "name": None},
        companyName="Flat",
        managementLevel=[],
        hashedEmails="x",
        employmentHistory=[
            {"companyName": "Old", "fromYear": "2001", "toYear": 2005},
            3,
        ],
    )
    responses = [
        make_response(2, 1, [dict(id=12, email="old@town.example")]),
        make_response(1, 2, [latest_record, {}]),
    ]
    profiles_df = saved.rebuild_profile_table(
        table("saved_responses", *responses), str(tmp_path)
    )
    validate_schema(profiles_df, "profiles")
    validate_schema(profiles_df, "profile_details")
    (profile,) = profiles_df.collect()
    assert {
        name: value for name, value in profile.asDict().items() if value is not None
    } == dict(
        response_id=1,
        contact_id=12,
        city="Bo\u0161ton",
        zip="02134",
        company_id=1,
        company_name="Flat",
        management_level=[],
        employment_history=[("Old", None, None, 2005), None],
    )
    assert plain.column(
        pull_all_leads(Tables(spark, town_dir, profiles=profiles_df)), "contact_id"
    ) == [12]
    assert plain.column(
        ask("rebuild_profile_table", saved_responses=responses), "n_filled"
    ) == [7]


def test_late_arriving_response_splits_version_and_reload_is_idempotent(
    table, tmp_path
):
    def load_batch(*records):
        responses = (
            make_response(n, day, [dict(id=contact_id, jobTitle=title)])
            for n, day, contact_id, title in records
        )
        history = load_profile_history(
            table("saved_responses", *responses), str(tmp_path)
        )
        with_duration = history.selectExpr(
            "*", "timestampdiff(DAY, valid_from, valid_to) AS days"
        )
        return plain.rows(
            with_duration, "contact_id", "version_no", "job_title", "n_seen", "days"
        )

    unchanged_row = (2, 1, None, 1, None)
    assert load_batch((1, 1, 1, "A"), (2, 9, 1, "A"), (3, 1, 2, None)) == [
        (1, 1, "A", 2, None),
        unchanged_row,
    ]
    expected = [
        (1, 1, "A", 1, 3),
        (1, 2, "a", 1, 5),
        (1, 3, "A", 1, None),
        unchanged_row,
    ]
    for _ in range(2):
        assert load_batch((4, 4, 1, "B"), (5, 4, 1, "a")) == expected


def test_spend_audit_counts_each_call_under_first_matching_waste_reason(ask):
    responses = [
        make_response(1, 1, [dict(id=1)]),
        make_response(2, 1, [dict(id=1)]),
        make_response(3, 1, [dict(id=2, street="100 Main St", zipCode=2134)]),
        make_response(4, 1, [dict(id=3)], status_code=401),
        make_response(
            5, 2, [dict(id=3, street="7 Dock Lane", zipCode=HERE), dict(id=4)]
        ),
        make_response(6, 2, [dict(id=1, street="100 Main St", zipCode=HERE)]),
        make_response(7, 2, []),
        make_response(8, 2, [{}, dict(id=5)]),
        make_response(9, 3, [make_contact_record(1)], "contact_search"),
    ]
    assert plain.rows(ask("enrichment_spend_audit", saved_responses=responses)) == [
        (date(2022, 11, 1), 3, 1, 0, 0, 1, 0, 1),
        (date(2022, 11, 2), 4, 0, 2, 1, 0, 1, 0),
    ]


def test_undelivered_account_row_reports_filter_that_removed_last_candidate(
    spark, town_dir, table, tmp_path
):
    named_contacts = (
        dict(contact, full_name=f"P{contact['contact_id']}")
        for contact in TOWN_TABLES["contacts"]
    )
    account_rows = [
        dict(list_row_id=n, full_name=f"p{n}") for n in (10, 12, 20, 21, 31, 41)
    ]
    account_rows += [
        dict(list_row_id=1, titles="lant"),
        dict(list_row_id=2, company_name="Company 2"),
    ]
    tables = Tables(
        spark,
        town_dir,
        contacts=table("contacts", *named_contacts),
        account_list=table("account_list", *account_rows),
        profile_details=table(
            "profile_details", dict(contact_id=12, metro_area="Boston")
        ),
    )
    outcomes = deliver_account_list(tables, str(tmp_path))
    assert plain.rows(
        outcomes, "list_row_id", "outcome", "contact_id", "metro_area"
    ) == [
        (1, "wrong_title", None, None),
        (2, "delivered", 22, None),
        (10, "unreachable", None, None),
        (12, "delivered", 12, "Boston"),
        (20, "no_profile", None, None),
        (21, "customer", None, None),
        (31, "prospect", None, None),
        (41, "no_match", None, None),
    ]
    leads, unanswered = (
        spark.read.csv(
            VersionedOutput(spark, f"{tmp_path}/{name}").current(), header=True
        )
        for name in ("leads", "unanswered")
    )
    assert leads.count() == 2 and {"list_row_id", *PROFILE_FIELDS} <= set(leads.columns)
    assert unanswered.count() == 6 and {"titles", "outcome"} <= set(unanswered.columns)


def test_delivered_rows_match_account_list_leads(spark, odd_dir):
    delivered = QUERIES["account_list_delivery"](spark, odd_dir).where(
        "outcome = 'delivered'"
    )
    columns = ["list_row_id", "contact_id", "email", "zip"]
    expected = plain.run_sql(odd_dir, ACCOUNT_LIST_LEADS).select(columns)
    assert plain.bag(delivered.select(*columns).toArrow()) == plain.bag(expected)


def test_single_branch_pull_supports_intent_and_territory(ask, town):
    leads = plain.rows(ask("branch_lead_pull"), "branch_id", "pull", "contact_id")
    assert leads == [(1, "intent", 41), *((1, "territory", n) for n in (12, 22, 32))]
    run = run_branch_pull(town, 2, "territory", Rules(budget=BUDGET))
    assert plain.rows(run.fulfilment, "target_id", "requested", "delivered") == [
        (2, 2, 2)
    ]
    with pytest.raises(InputError, match="no branch 9"):
        run_branch_pull(town, 9, "intent")


def test_customer_expansion_sites_include_contact_and_branch(ask):
    locations = [
        (11, 1, FAR, "100 Main St"),
        (10, 1, HERE, "1 Elm Road"),
        (12, 1, "2134", "7 Dock Lane"),
        (13, 1, HERE, None),
        (14, 1, "99999", None),
        (21, 2, HERE, None),
    ]
    profiles = [
        dict(contact_id=n, company_id=c, zip=z, street=s) for n, c, z, s in locations
    ]
    sites = [dict(customer_id=1, billing_zip=FAR, billing_address="100 Main Street")]
    result = ask("customer_expansion_sites", profiles=profiles, customer_sites=sites)
    assert plain.rows(result) == [(1, HERE, 1, 3, True, 13, 1)]


def test_former_customer_staff_requires_unambiguous_company_name(ask):
    def make_profile(contact_id, company_id, street, *jobs):
        history = [dict(company_name=name, to_year=year) for name, year in jobs]
        fields = dict(zip=HERE, street=street, employment_history=history)
        return dict(fields, contact_id=contact_id, company_id=company_id)

    profiles = [
        *(make_profile(100 + n, n, "100 Main St") for n in (2, 4, 5, 6)),
        make_profile(
            11, 1, None, (" COMPANY 2", None), ("Company 6", 2019), ("Company 5", 2019)
        ),
        make_profile(12, 1, None, ("Company 4", 2020), ("Company 3", 2020)),
        make_profile(13, 1, "7 Dock Lane", ("Company 2", 2020)),
        make_profile(10, 1, None, ("Company 2", 2020)),
        make_profile(22, 2, None, ("Company 5", 2020)),
    ]
    companies = [
        *TOWN_TABLES["companies"],
        dict(COMPANY, company_id=7, company_name="company 4"),
    ]
    result = ask("former_customer_staff", profiles=profiles, companies=companies)
    columns = ("contact_id", "former_company_id", "left_year", "n_former")
    assert plain.rows(result, *columns) == [(11, 5, 2019, 3)]
