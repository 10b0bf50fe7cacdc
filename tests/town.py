"""Synthetic test dataset for one town, small enough to compute every pull's result by hand.

Branch 1 pulls by territory and branch 2 by intent; branch 3 has no contacts in its territory. With
a budget of 6, each of their three requests has a quota of 2.
"""

from datetime import UTC, date, datetime

BUDGET = 6
HERE, FAR, EMPTY = "02134", "90210", "59001"

TERRITORY_LEADS = [12, 22]
INTENT_LEADS = [41]


def _make_company(company_id, **overrides):
    defaults = dict(
        industry_codes="food", country="US", hq_zip="2134", revenue=5_000_000
    )
    return dict(
        defaults,
        company_id=company_id,
        company_name=f"Company {company_id}",
        **overrides,
    )


def _make_contact(contact_id, **overrides):
    defaults = dict(
        company_id=contact_id // 10,
        job_title="Plant Manager",
        department="Operations",
        management_level="manager",
        accuracy_score=90,
        country="US",
        zip=HERE,
        has_email=True,
    )
    return dict(defaults, contact_id=contact_id, **overrides)


def _make_profile(contact_id, **overrides):
    defaults = dict(
        company_id=99, phone="555-0100", street=f"{contact_id} Elm Road", zip="2134.0"
    )
    return dict(
        defaults,
        contact_id=contact_id,
        email=f"p{contact_id}@town.example",
        **overrides,
    )


def _make_signal(signal_id, company_id, score):
    return dict(
        signal_id=signal_id,
        company_id=company_id,
        topic="Office Pest Control",
        signal_score=score,
        audience_strength="A",
        signal_date=date(2022, 9, 1),
        published_at=datetime(2022, 9, 1, tzinfo=UTC),
    )


_TARGET_DEFAULTS = dict(
    industry_codes="food", titles="Plant Manager", pct=100.0, contacts_per_site=2
)

TOWN_TABLES = {
    "zip_centroids": [
        dict(zip=HERE, lat=42.35, lon=-71.13),
        dict(zip=FAR, lat=34.09, lon=-118.41),
        dict(zip=EMPTY, lat=45.5, lon=-109.5),
    ],
    "branches": [
        dict(branch_id=n, region_id=n, branch_zip=zip_code, am_count=1)
        for n, zip_code in ((1, HERE), (2, HERE), (3, EMPTY))
    ],
    "targets": [
        dict(_TARGET_DEFAULTS, target_id=n, region_id=n, pull_type=pull_type)
        for n, pull_type in ((1, "MHA"), (2, "Intent"), (3, "MHA"))
    ],
    "companies": [
        _make_company(1),
        _make_company(2),
        _make_company(3),
        _make_company(4, revenue=10),
        _make_company(5, hq_zip=FAR),
        _make_company(6, industry_codes="care"),
    ],
    "contacts": [
        _make_contact(10, has_email=False),
        _make_contact(11, job_title="Plant Mgr"),
        _make_contact(12),
        _make_contact(12),
        _make_contact(13, job_title="Plant Mngr"),
        _make_contact(14, job_title="Cook"),
        _make_contact(20),
        _make_contact(21),
        _make_contact(22, zip=FAR),
        _make_contact(31),
        _make_contact(32),
        _make_contact(41),
        _make_contact(51, zip=FAR),
        _make_contact(61),
    ],
    "profiles": [
        *(_make_profile(n) for n in (10, 11, 13, 14, 32, 41, 51, 61)),
        _make_profile(12, within_california=True),
        _make_profile(21, street="100 Main St"),
        _make_profile(22, direct_phone_do_not_call=True),
        _make_profile(31, street="7 Dock Lane"),
    ],
    "customer_sites": [
        dict(customer_id=1, service_zip=HERE, service_address="100 Main Street")
    ],
    "prospects": [dict(prospect_id=1, zip=HERE, street="7 Dock Ln")],
    "intent_signals": [
        _make_signal(1, 4, 95),
        _make_signal(2, 5, 99),
        _make_signal(3, 1, 79),
    ],
}
