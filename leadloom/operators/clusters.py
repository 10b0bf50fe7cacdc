"""Entity resolution: clustering duplicate contacts and addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    nullif,
)

from leadloom.functions.text import digits, match_key
from leadloom.operators.addresses import BLOCK, PLACE, TILE_SIZE, AddressIndex
from leadloom.operators.components import connected_components
from leadloom.operators.rows import distinct_keys
from leadloom.rules import DEFAULT_RULES
from leadloom.sources.scratch import materialize


def duplicate_contact_clusters(contacts: DataFrame) -> DataFrame:
    """Return each contact with its ``cluster_id`` (the lowest member id) and ``cluster_size``.

    Contacts are linked if they share an email, or both a name and a phone number. Contacts that
    share an identifier are linked to the one with the lowest id rather than pairwise, so even a
    widely shared mailbox adds only one edge per contact.
    """
    phone = nullif(digits("phone"), lit(""))
    identifiers = array(
        concat(lit("@"), match_key("email")),
        concat(phone, lit(" "), match_key("full_name")),
    )
    contact_identifiers = contacts.select(
        "contact_id", explode(identifiers).alias("handle")
    ).dropna()
    shared_identifiers = (
        contact_identifiers.groupBy("handle")
        .agg(F.min("contact_id").alias("a"), F.max("contact_id").alias("last_holder"))
        .where("a < last_holder")
    )
    edges = contact_identifiers.withColumnRenamed("contact_id", "b").join(
        materialize(shared_identifiers), "handle"
    )
    components = connected_components(edges).withColumnRenamed("node", "contact_id")
    clusters = _assign_cluster_ids(components, "contact_id", "cluster_id")
    return (
        distinct_keys(contacts, ["contact_id"])
        .join(clusters, "contact_id", "left")
        .selectExpr(
            "contact_id",
            "coalesce(cluster_id, contact_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def address_clusters(
    places: DataFrame,
    threshold: int = DEFAULT_RULES.address_threshold,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each distinct place with its ``cluster_address`` and ``cluster_size``.

    A cluster is a connected component of matching addresses, identified by its first address in
    code point order.
    """
    index = AddressIndex(places, tile_size=tile_size)
    matches = index.first_tile_matches(index.spellings, threshold)
    edges = matches.selectExpr("id AS a", "known_id AS b")
    nodes = _merge_components(index.spellings.withColumn("component", col("id")), edges)
    if index.has_crowded_blocks:
        nodes = _merge_components(
            nodes, _find_edges_beyond_first_tile(index, nodes, threshold)
        )
    clusters = _assign_cluster_ids(nodes, "address", "cluster_address")
    return clusters.select(*PLACE, "cluster_address", "cluster_size")


def _find_edges_beyond_first_tile(
    index: AddressIndex, nodes: DataFrame, threshold: int
) -> DataFrame:
    """Find edges between components still disconnected after matching a skewed block's first tile.

    Each such edge has an endpoint outside the block's largest component, so only those addresses
    probe the remaining tiles. When one building dominates a block, there are very few of them.
    """
    largest_components = (
        nodes.groupBy(*BLOCK, "component")
        .count()
        .groupBy(*BLOCK)
        .agg(expr("max_by(component, (count, component)) AS component"))
    )
    remaining_nodes = nodes.join(
        largest_components, "component", "left_anti"
    ).withColumnRenamed("component", "a")
    matches = index.later_tile_matches(remaining_nodes, threshold)
    known_components = nodes.selectExpr("id AS known_id", "component AS b")
    return distinct_keys(matches, ["a", "known_id"]).join(known_components, "known_id")


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel nodes so that components connected by ``edges`` share one ``component`` id."""
    component_mapping = connected_components(edges).toDF("component", "merged")
    joined = nodes.join(component_mapping, "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _assign_cluster_ids(
    nodes: DataFrame, member_column: str, cluster_column: str
) -> DataFrame:
    clusters = nodes.groupBy("component").agg(
        F.min(member_column).alias(cluster_column), count("*").alias("cluster_size")
    )
    return nodes.join(materialize(clusters), "component")
