"""Test reports against hand-computed results. All people and companies are synthetic.

The town dataset has twelve eligible contacts. Eleven have a work or headquarters ZIP of ``HERE``.
Two have a work ZIP of ``FAR``, and one of those has its headquarters there as well.

Fuzzy match scores used in these tests:
Against "Plant Manager", "Plant Mngr" scores 87, "Plant Mgr" 82, "Plant Ops" 71 and "Plant Lead" 67.
"100 Main St" scores 85 against "100 Main Street", and "7 Dock Lane" 90 against "7 Dock Ln".
"""

from datetime import date, timedelta

from pytest import approx

from tests import plain
from tests.town import FAR, HERE, TOWN_TABLES

CONTACT = TOWN_TABLES["contacts"][2]
SIGNAL = TOWN_TABLES["intent_signals"][0]
TARGET = TOWN_TABLES["targets"][0]

# Half a degree, or 34.5 miles, north of HERE.
NORTH_ZIP = "03051"
CENTROIDS = [*TOWN_TABLES["zip_centroids"], dict(zip=NORTH_ZIP, lat=42.85, lon=-71.13)]


def make_contact(contact_id, **overrides):
    return (
        CONTACT | dict(contact_id=contact_id, company_id=contact_id // 10) | overrides
    )


def make_contacts_with_titles(titles):
    return [
        make_contact(contact_id, job_title=title)
        for contact_id, title in titles.items()
    ]


def make_branches(*zips):
    return [
        dict(branch_id=n, branch_zip=zip_code) for n, zip_code in enumerate(zips, 1)
    ]


def test_assigns_nearest_branch_and_breaks_ties_by_lowest_id(ask):
    contacts = [
        make_contact(11),
        make_contact(11),
        make_contact(51, zip=NORTH_ZIP),
        make_contact(52, zip=FAR),
        make_contact(41),
    ]
    tables = dict(
        branches=make_branches(NORTH_ZIP, HERE, HERE), zip_centroids=CENTROIDS
    )
    assignments = ask("assign_nearest_branch", contacts=contacts, **tables)
    assert plain.rows(assignments) == [
        (11, 2, 0, 3),
        (51, 1, 0, 3),
        (52, None, None, 0),
    ]


def test_distant_territories_overlap_via_headquarters_zip(ask):
    overlap = ask("territory_overlap", branches=make_branches(HERE, HERE, FAR, None))
    assert plain.rows(overlap) == [
        (1, 2, 11, 11, 11, 1),
        (1, 3, 11, 2, 1, approx(1 / 12)),
        (2, 3, 11, 2, 1, approx(1 / 12)),
    ]


def test_uncovered_markets_exclude_contacts_with_covered_headquarters(ask):
    contacts = [
        *TOWN_TABLES["contacts"],
        make_contact(52, zip=" 90210.0"),
        make_contact(53, zip="99999"),
    ]
    miles = plain.miles((34.09, -118.41), (45.5, -109.5))
    uncovered = ask("uncovered_markets", contacts=contacts)
    assert plain.rows(uncovered) == [(FAR, 2, 1, 3, approx(miles))]


def test_market_penetration_counts_customers_prospects_and_new_contacts(ask):
    assert plain.rows(ask("market_penetration")) == [
        (1, 1, 9, 1, 1, 7, approx(1 / 9)),
        (2, 2, 9, 1, 1, 7, approx(1 / 9)),
        (3, 3, 0, 0, 0, 0, None),
    ]


def test_radius_sweep_counts_contacts_within_each_radius(ask):
    sweep = ask(
        "radius_sweep",
        branches=make_branches(NORTH_ZIP, "99999"),
        zip_centroids=CENTROIDS,
    )
    counts_by_radius = {10: 0, 25: 0, 50: 11, 75: 11, 100: 11}
    assert plain.rows(sweep) == [
        *((1, radius, n_people) for radius, n_people in counts_by_radius.items()),
        *((2, radius, 0) for radius in counts_by_radius),
    ]


def test_title_sweep_drops_contacts_scoring_below_each_threshold(ask):
    titles = {
        11: "Plant Manager",
        12: "Plant Mgr",
        21: "Plant Mngr",
        31: None,
        61: "Plant Manager",
    }
    targets = [
        TARGET,
        dict(TARGET, target_id=2, titles="Cook"),
        dict(target_id=3, titles=" , "),
    ]
    sweep = ask(
        "title_threshold_sweep",
        contacts=make_contacts_with_titles(titles) * 2,
        targets=targets,
    )
    assert plain.rows(sweep) == [
        *((1, threshold, 3, 2) for threshold in range(50, 81, 5)),
        (1, 85, 2, 2),
        *((1, threshold, 1, 1) for threshold in (90, 95, 100)),
        *((2, threshold, 0, 0) for threshold in range(50, 101, 5)),
    ]


def test_contact_matching_customer_and_prospect_counts_for_both_but_is_suppressed_once(
    ask,
):
    prospects = [
        *TOWN_TABLES["prospects"],
        dict(prospect_id=2, zip=HERE, street="100 Main St"),
    ]
    assert plain.rows(ask("address_threshold_sweep", prospects=prospects)) == [
        *((threshold, 1, 2, 10) for threshold in range(50, 86, 5)),
        (90, 0, 2, 10),
        (95, 0, 1, 11),
        (100, 0, 1, 11),
    ]


def test_near_miss_titles_rank_by_count_then_raw_title(ask):
    titles = [
        "Plant Ops",
        "plant lead",
        "plant lead",
        "Plant Lead",
        "Plant Mgr",
        "Cook",
    ]
    contacts = make_contacts_with_titles(dict(enumerate(titles, 10))) * 2
    assert plain.rows(ask("near_miss_titles", contacts=contacts, targets=[TARGET])) == [
        (1, "Plant Lead", 67, 1, 2),
        (1, "Plant Ops", 71, 1, 3),
        (1, "plant lead", 67, 2, 1),
    ]


def test_only_suppressions_scoring_below_90_are_low_confidence(ask):
    expected = [(21, HERE, "100 Main St", "service", "100 Main Street", 85)]
    assert plain.rows(ask("doubtful_suppressions")) == expected


def test_customer_intent_alerts_avoid_join_fan_out(ask):
    signal_values = [
        (99, 85, date(2022, 9, 1)),
        (99, 80, date(2022, 10, 1)),
        (99, 79, date(2022, 10, 2)),
    ]
    signals = [
        dict(
            SIGNAL,
            signal_id=n,
            company_id=company_id,
            signal_score=score,
            signal_date=day,
        )
        for n, (company_id, score, day) in enumerate(
            [*signal_values, (1, 99, date(2022, 9, 1))]
        )
    ]
    sites = [
        *TOWN_TABLES["customer_sites"],
        dict(customer_id=2, billing_zip=HERE, billing_address="100 Main St"),
        dict(customer_id=2, service_zip=HERE, service_address="7 Dock Ln"),
        dict(customer_id=3, service_zip=HERE, service_address="7 Dock Lane"),
    ]
    alerts = ask(
        "customer_intent_alerts", intent_signals=signals * 2, customer_sites=sites * 2
    )
    assert plain.rows(alerts) == [(99, 2, 85, date(2022, 10, 1), 2, 3)]


def test_surge_requires_three_signals_and_half_of_prior_four_week_total(ask):
    monday = date(2022, 8, 1)
    day_offsets = [*range(10), *[28] * 5, *[35] * 4, 84, 84]
    signals = [
        dict(SIGNAL, signal_id=n, signal_date=monday + timedelta(offset))
        for n, offset in enumerate(day_offsets)
    ]
    surges = ask("weekly_intent_surges", intent_signals=signals * 2)
    assert plain.rows(surges, "week_start", "n_signals", "n_prior") == [
        (monday, 7, 0),
        (date(2022, 8, 29), 5, 10),
        (date(2022, 9, 5), 4, 8),
    ]


def test_profile_conflicts_require_both_values_present_and_different(ask):
    matching_fields = dict(
        company_id=1, zip="2134.0", email=" A@Town.example ", job_title="Plant Mgr"
    )
    overrides_by_id = {
        11: {},
        12: dict(company_id=2, job_title=None),
        13: dict(zip=FAR, email=" "),
        14: dict(email="b@town.example", company_id=None),
        15: dict(job_title="Plant Ops", zip=None, person_has_moved="Yes"),
        19: dict(company_id=2),
    }
    profiles = [
        matching_fields | overrides | dict(contact_id=n)
        for n, overrides in overrides_by_id.items()
    ]
    contacts = [make_contact(n, email="a@town.example") for n in range(10, 16)] * 2
    assert plain.rows(
        ask("contact_profile_conflicts", contacts=contacts, profiles=profiles)
    ) == [
        (12, True, False, False, False, None),
        (13, False, True, False, False, None),
        (14, False, False, True, False, None),
        (15, False, False, False, True, "Yes"),
    ]
