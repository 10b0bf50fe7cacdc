from dataclasses import replace

import pytest

from leadloom import InputError, Rules, Tables
from leadloom.operators.profiles import enrich_contacts
from leadloom.plans.accounts import account_list_leads
from leadloom.plans.pull import LEAD_COLUMNS, LeadPull, pull_all_leads
from leadloom.plans.pull_reports import build_selection_funnel
from leadloom.sources.schemas import PROFILE_FIELDS
from tests import plain
from tests.town import BUDGET, INTENT_LEADS

RULES = Rules(budget=BUDGET)


def test_leads_include_request_company_and_profile_columns(town):
    leads = pull_all_leads(town, RULES)
    assert leads.dtypes == list(LEAD_COLUMNS.items())
    assert plain.rows(
        leads, "branch_id", "pull", "pick", "contact_id", "company_id", "zip"
    ) == [
        (1, "territory", 1, 12, 1, "02134"),
        (1, "territory", 2, 22, 2, "02134"),
        (2, "intent", 1, 41, 4, "02134"),
    ]


@pytest.mark.parametrize(
    ("change", "territory_leads"),
    [
        ({"budget": 60}, [12, 22, 32]),
        ({"matchback": False}, [12, 21]),
        ({"company_order": "last_seen"}, [13, 22]),
        ({"honour_contacts_per_site": True}, [12, 13]),
    ],
    ids=str,
)
def test_rule_overrides_change_lead_selection(town, change, territory_leads):
    leads = pull_all_leads(town, replace(RULES, **change))
    assert plain.column(leads, "contact_id") == territory_leads + INTENT_LEADS


def test_consent_screening_selects_next_contact_and_nulls_do_not_call_phones(town):
    leads = pull_all_leads(town, replace(RULES, screen_consent=True))
    phones = plain.rows(leads, "contact_id", "phone")
    assert phones == [(13, "555-0100"), (22, None), (41, "555-0100")]


def test_selection_funnel_counts_each_stage(town):
    assert plain.rows(build_selection_funnel(LeadPull(town, RULES))) == [
        (1, 1, "territory", 2, 10, 9, 8, 7, 6, 5, 3, 2),
        (2, 2, "intent", 2, 1, 1, 1, 1, 1, 1, 1, 1),
        (3, 3, "territory", 2, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_each_account_row_gets_top_contact_of_first_company(spark, town_dir, table):
    account_list = table(
        "account_list",
        dict(list_row_id=1),
        dict(list_row_id=2, titles="plant m", email=" "),
        dict(list_row_id=3, titles="Plant Manager, plant mg"),
        dict(list_row_id=4, company_name=" COMPANY 2"),
        dict(list_row_id=5, zip="90210.0", radius_miles=5),
        dict(list_row_id=6, industry_codes="care,farm"),
        dict(list_row_id=7, company_name="Company 4"),
        dict(list_row_id=8, phone="n/a"),
    )
    leads = account_list_leads(Tables(spark, town_dir, account_list=account_list))
    expected = [(1, 11), (2, 11), (3, 12), (4, 22), (5, 22), (6, 61)]
    assert plain.rows(leads, "list_row_id", "contact_id") == expected


def test_enrichment_returns_all_fields_and_prefers_profile_values(town):
    contacts = town.contacts.where("contact_id IN (11, 20)").select(
        "contact_id", "company_id"
    )
    enriched = enrich_contacts(contacts, town.profiles)
    assert enriched.dtypes == list(PROFILE_FIELDS.items())
    assert len(PROFILE_FIELDS) == 61
    assert plain.rows(enriched, "contact_id", "company_id", "company_fax") == [
        (11, 99, None)
    ]
    with pytest.raises(InputError, match="shoe_size"):
        enrich_contacts(contacts, town.profiles, ["shoe_size"])
