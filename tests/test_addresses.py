import random
from itertools import combinations

import pytest

from leadloom import Rules
from leadloom.operators import matchback
from leadloom.operators.addresses import AddressIndex
from leadloom.operators.clusters import address_clusters
from tests import plain

TILE_SIZES = [3, 1_000]


def generate_po_boxes(seed, count):
    """Generate synthetic addresses that share a blocking key. Only a few pairs fuzzy-match."""
    rng = random.Random(seed)
    box_ids = {"".join(rng.choices("0123456789abcdef", k=9)) for _ in range(count)}
    return [f"PO Box {box_id}" for box_id in sorted(box_ids)]


@pytest.fixture(scope="module")
def known():
    po_boxes = [
        (kind, box)
        for kind, seed in (("a", 1), ("b", 2))
        for box in generate_po_boxes(seed, 40)
    ]
    return [*po_boxes, ("a", "100 Main Street"), ("c", "PO Box 1")]


@pytest.fixture(scope="module")
def sought():
    return [
        *generate_po_boxes(3, 60),
        *generate_po_boxes(1, 5),
        "100 Main St",
        "7 Elm Rd",
    ]


def create_addresses_df(spark, addresses):
    duplicated_rows = [("02134", address) for address in addresses] * 2
    return plain.create_df(spark, duplicated_rows, "zip string, address string")


@pytest.mark.parametrize("tile_size", TILE_SIZES)
def test_tile_size_does_not_affect_matches(spark, known, sought, tile_size):
    rows = [(*entry, "02134") for entry in known]
    known_df = plain.create_df(spark, rows, "kind string, address string, zip string")
    index = AddressIndex(known_df, ["kind"], tile_size)
    assert index.has_crowded_blocks == (tile_size == 3)
    expected = sorted(
        (address, known_address, kind, plain.score(address, known_address))
        for address in sought
        for kind, known_address in known
        if plain.addresses_match(address, known_address)
    )
    assert 5 < len({address for address, *_ in expected}) < len(sought)

    matches_df = index.matches(create_addresses_df(spark, sought), 75)
    assert (
        plain.rows(matches_df, "address", "known_address", "kind", "score") == expected
    )

    hits_df = index.hits(create_addresses_df(spark, sought), 75, enough=75)
    assert set(plain.rows(hits_df, "address", "kind")) == {
        (a, kind) for a, _, kind, _ in expected
    }

    max_scores_df = (
        index.hits(create_addresses_df(spark, sought), 75, enough=100)
        .groupBy("address", "kind")
        .max("score")
    )
    expected_max_scores = {
        (a, kind): score for a, _, kind, score in sorted(expected, key=lambda m: m[3])
    }
    assert {
        (a, kind): score for a, kind, score in max_scores_df.collect()
    } == expected_max_scores


@pytest.mark.parametrize("tile_size", TILE_SIZES)
def test_clusters_match_brute_force(spark, tile_size):
    addresses = [
        *generate_po_boxes(4, 150),
        "100 Main St",
        "100 Main Street",
        "101 Main St",
    ]
    edges = [
        pair for pair in combinations(addresses, 2) if plain.addresses_match(*pair)
    ]
    expected_clusters = plain.components(addresses, edges)
    assert sum(len(cluster) > 2 for cluster in expected_clusters) > 1

    clusters_df = address_clusters(
        create_addresses_df(spark, [*addresses, " ", None]), tile_size=tile_size
    )
    expected_rows = sorted(
        (address, min(c), len(c)) for c in expected_clusters for address in c
    )
    assert (
        plain.rows(clusters_df, "address", "cluster_address", "cluster_size")
        == expected_rows
    )


@pytest.fixture
def people(table):
    return table(
        "profiles",
        dict(contact_id=1, zip="2134", street="100 Main St"),
        dict(contact_id=2, zip="10001.0", street="PO Box 12"),
        dict(contact_id=3, zip="02134", street="PO Box 12"),
        dict(contact_id=4, zip="02134-1234", street="100 Main St"),
        dict(contact_id=5, zip="02134", street=" "),
        dict(contact_id=6, street="100 Main St"),
    )


@pytest.fixture
def sites(table):
    service_fields = dict(service_zip="02134", service_address="100 Main Street")
    return table(
        "customer_sites",
        *[
            dict(
                customer_id=1,
                **service_fields,
                billing_zip="10001",
                billing_address="PO Box 12",
            )
        ]
        * 2,
        dict(customer_id=2, service_zip="2134", service_address=" "),
        dict(customer_id=3, service_address="100 Main St", billing_zip="55555"),
    )


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (Rules(), [3, 4, 5, 6]),
        (Rules(billing_key="service_zip"), [2, 4, 5, 6]),
        (Rules(check_billing=False), [2, 3, 4, 5, 6]),
        (Rules(address_threshold=90), [1, 3, 4, 5, 6]),
        (Rules(matchback=False), [1, 2, 3, 4, 5, 6]),
    ],
)
def test_customer_matchback(people, sites, rules, kept):
    assert (
        plain.column(matchback.suppress_customers(people, sites, rules), "contact_id")
        == kept
    )


def test_suppression_is_idempotent_and_preserves_original_values(table, people):
    prospects_df = table(
        "prospects", dict(prospect_id=1, zip=" 2134", street="100 MAIN STREET")
    )
    once_df = matchback.suppress_prospects(people, prospects_df)
    twice_df = matchback.suppress_prospects(once_df, prospects_df)
    assert (
        plain.rows(twice_df)
        == plain.rows(once_df)
        == plain.rows(people.where("contact_id != 1"))
    )


def test_empty_prospects_table_suppresses_nothing(table, people):
    assert matchback.suppress_prospects(people, table("prospects")).count() == 6


def test_suppressing_only_lead_returns_empty_result(people, sites):
    assert matchback.suppress_customers(people.where("contact_id = 1"), sites).isEmpty()


def test_filter_customers_by_zip_preserves_duplicates(people, sites):
    assert plain.column(
        matchback.filter_customers_by_zip(sites, people), "customer_id"
    ) == [1, 1, 2]
