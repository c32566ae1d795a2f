"""Connected components as alternating star joins.

Every round points each node's neighbours at the smallest node it knows, once
for the larger neighbours and once for the smaller ones. The number of rounds
grows with the logarithm of a component's diameter, so long chains need no
round limit. Minima are ``groupBy(min)`` aggregates, which combine on the map
side, and each round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirewatch.session import store_table


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()


def link_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` holds one row per link; self links and NULL ends are ignored.
    Returns (node, component) for the nodes that have a link."""
    a, b = F.col(left), F.col(right)
    edges = store_table(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store_table(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", key: str = "key") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``node``; ``edges`` has (``node``, ``key``): nodes
    sharing a key are connected, each to the smallest node with that key, so a
    hot key costs one link per node. Returns (node, component)."""
    held = store_table(edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct(), "keys")
    first = held.groupBy("k").agg(F.min("n").alias("first"))
    found = link_components(held.join(first, "k").select("n", "first"), "n", "first")
    ids = nodes.select(F.col(node)).distinct()
    return ids.join(found, ids[node] == found["node"], "left").select(
        ids[node], F.coalesce("component", ids[node]).alias("component")
    )
