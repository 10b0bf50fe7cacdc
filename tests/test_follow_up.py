"""Tests for the jobs downstream of a lead pull, using hand-computed expected rows."""

import json
from datetime import UTC, datetime

from leadloom import Rules, Tables
from leadloom.plans.refresh import refresh_leads
from leadloom.sources.csv_files import read_leads_csv
from leadloom.sources.lasting import VersionedOutput
from tests import plain
from tests.town import BUDGET, HERE, TOWN_TABLES


def test_refresh_withdraws_adds_and_updates_leads_idempotently(
    spark, town_dir, table, tmp_path
):
    def make_response(contact_id, street, phone="555-0100"):
        email = f"p{contact_id}@town.example"
        record = dict(
            id=contact_id, street=street, zipCode=HERE, phone=phone, email=email
        )
        body = json.dumps({"data": {"result": [{"data": [record]}]}})
        metadata = dict(status_code=200, fetched_at=datetime(2022, 11, 1, tzinfo=UTC))
        return dict(response_id=contact_id, endpoint="enrich", body=body, **metadata)

    responses = table(
        "saved_responses",
        make_response(12, "100 Main St"),
        make_response(41, "41 Elm Road", None),
    )
    tables = Tables(spark, town_dir, saved_responses=responses)
    path = str(tmp_path)
    changes = refresh_leads(tables, path, Rules(budget=BUDGET))
    assert plain.rows(changes, "contact_id", "change", "changed_fields", "street") == [
        (12, "withdrawn", [], "12 Elm Road"),
        (13, "added", [], "13 Elm Road"),
        (41, "updated", ["phone"], "41 Elm Road"),
    ]
    exported = read_leads_csv(spark, f"{path}/changes", changes.schema)
    assert plain.rows(exported) == plain.rows(changes)

    version_path = VersionedOutput(spark, f"{path}/leads").current()
    leads = plain.rows(spark.read.parquet(version_path), "contact_id", "phone")
    assert leads == [(13, "555-0100"), (22, "555-0100"), (41, None)]
    assert refresh_leads(tables, path, Rules(budget=BUDGET)).isEmpty()
    assert VersionedOutput(spark, f"{path}/leads").current() == version_path


def test_call_list_selects_top_contact_and_excludes_converted_prospects(ask):
    streets = {
        11: "7 Dock Lane",
        **dict.fromkeys((12, 13, 14), "7 Dock Ln"),
        21: "100 Main St",
    }
    profiles = [
        dict(contact_id=n, company_id=4, street=s, zip=HERE) for n, s in streets.items()
    ]
    prospects = [
        *TOWN_TABLES["prospects"] * 2,
        dict(prospect_id=2, zip="2134", street="100 Main St"),
    ]
    calls = ask("prospect_call_list", profiles=profiles, prospects=prospects)
    assert plain.rows(calls) == [(1, HERE, 1, 3, 12, 100, 4, None, None, None, None, 1)]


def test_customer_linking_ranks_by_address_count_then_contact_count(ask):
    employees = [
        (1, "1 Oak St"),
        (1, "2 Elm Rd"),
        *[(2, "1 Oak Street")] * 3,
        *[(99, "1 Oak St")] * 9,
    ]
    profiles = [
        dict(contact_id=n, company_id=company_id, street=street, zip=HERE)
        for n, (company_id, street) in enumerate(employees)
    ]
    service_fields = dict(service_zip=HERE, service_address="1 Oak St")
    sites = [
        dict(
            service_fields,
            customer_id=1,
            billing_zip="2134",
            billing_address="2 Elm Road",
        ),
        *(dict(service_fields, customer_id=n) for n in (2, 2, 3)),
        dict(customer_id=4),
    ]
    links = ask("link_customers_to_companies", profiles=profiles, customer_sites=sites)
    assert plain.rows(links.drop("company_name", "industry_codes", "revenue")) == [
        (1, 2, 1, 2, 2),
        (2, 2, 2, 1, 3),
        (3, 2, 2, 1, 3),
        (4, 0, None, 0, 0),
    ]
