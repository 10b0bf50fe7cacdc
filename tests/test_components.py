import random
from itertools import pairwise

import pytest

from leadloom.operators.clusters import duplicate_contact_clusters
from leadloom.operators.components import connected_components
from tests import plain

_random = random.Random(5)

GRAPHS = {
    "empty": [],
    "chain in id order": list(pairwise(range(2_000))),
    "star around the highest id": [(n, 2**62) for n in range(-500, 500)],
    "sparse": [(_random.randrange(900), _random.randrange(900)) for _ in range(500)]
    + [(-1, -1)],
}


@pytest.mark.parametrize("edges_per_chunk", [40, 100_000])
@pytest.mark.parametrize("graph", GRAPHS)
def test_components_match_union_find(spark, graph, edges_per_chunk):
    edges = random.Random(0).sample(GRAPHS[graph], len(GRAPHS[graph]))
    edges_df = plain.create_df(spark, edges, "a bigint, b bigint")
    components_df = connected_components(edges_df, edges_per_chunk)
    connected_nodes = {node for a, b in edges if a != b for node in (a, b)}
    node_labels = plain.rows(components_df, "node", "component")
    assert len(node_labels) == len(connected_nodes)
    assert plain.group_by_label(node_labels) == plain.components(
        connected_nodes, [e for e in edges if e[0] != e[1]]
    )


def test_contacts_are_clustered_by_email_or_by_name_and_phone(table):
    # The contacts are synthetic test data.
    contacts_df = table(
        "contacts",
        *[dict(contact_id=5, email="a@x.example")] * 2,
        dict(contact_id=2, email=" A@x.example", full_name="Ann Lee", phone="555-0001"),
        dict(
            contact_id=9, email="b@x.example", full_name="ann lee ", phone="(555) 0001"
        ),
        dict(contact_id=1, email="b@x.example"),
        dict(contact_id=3, email="", full_name="Bo Poe", phone="555-0001"),
        dict(contact_id=4, email="", full_name="Cy Day", phone="n/a"),
        dict(contact_id=6, full_name="Cy Day", phone="n/a"),
    )
    assert plain.rows(duplicate_contact_clusters(contacts_df)) == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 3, 1),
        (4, 4, 1),
        (5, 1, 4),
        (6, 6, 1),
        (9, 1, 4),
    ]
