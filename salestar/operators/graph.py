"""Connected components of large graphs, and groups of customers connected by shared orders.

Components are found with alternating star steps.  Every edge points from the
larger node to the smaller.  The large-star step moves a node's larger
neighbours to the least node it knows; the small-star step does the same for its
smaller neighbours.  The rounds end when the edges no longer change, when each
component is one star around its least node.  A chain of a thousand nodes takes
about a dozen rounds whatever its order.  Each round is two aggregations and two
joins whose rows never outnumber the edges, and its edges are stored so that a
lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestar.plans.storage import new_table_path, write_table


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a table, and a fingerprint that changes when they do."""
    edges = write_table(edges, new_table_path(edges.sparkSession, "component_edges"))
    prints = edges.select(F.xxhash64("node", "least").cast("decimal(20,0)").alias("h"))
    return edges, tuple(prints.agg(F.count("h"), F.sum("h")).first())


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """node and component, the least node of its component, for every node that an edge touches.

    Edges have no direction; repeated edges, loops and edges with a NULL end do
    no harm.  A node whose edges are all loops is its own component.
    """
    known = edges.filter(F.col(source).isNotNull() & F.col(target).isNotNull())
    directed = known.select(F.greatest(source, target).alias("node"), F.least(source, target).alias("least")).distinct()
    stars, seen = _stored(directed)
    while True:
        links = stars.filter("node != least")
        nearest = links.groupBy("node").agg(F.min("least").alias("to"))
        large = links.join(nearest.withColumnRenamed("node", "least"), "least", "left").select(
            "node", F.coalesce("to", "least").alias("least")
        ).distinct()
        large = write_table(large, new_table_path(large.sparkSession, "component_edges"))
        center = large.groupBy("node").agg(F.min("least").alias("to"))
        small = large.join(center, "node").filter("least != to").select(F.col("least").alias("node"), F.col("to").alias("least"))
        stars, now = _stored(small.unionByName(center.withColumnRenamed("to", "least")).distinct())
        if now == seen:
            break
        seen = now
    members = stars.select("node", F.col("least").alias("component"))
    roots = directed.select(F.col("least").alias("node")).unionByName(directed.select("node")).distinct()
    return roots.join(members, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def shared_order_edges(fact: DataFrame) -> DataFrame:
    """(order_id, customer_id) of orders whose lines carry two or more known customers."""
    pairs = (
        fact.filter(F.col("has_customer") & F.col("order_id").isNotNull())
        .select("order_id", "customer_id")
        .distinct()
    )
    shared = pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    return pairs.join(shared.select("order_id"), "order_id", "left_semi")


def connected_groups(edges: DataFrame) -> DataFrame:
    """customer_id, group_id (least customer_id of its group) and group_size.

    Each order links its least customer to the others, so no pairs are formed.
    """
    first = edges.groupBy("order_id").agg(F.min("customer_id").alias("first_customer"))
    labels = connected_components(edges.join(first, "order_id"), "customer_id", "first_customer")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size"
    )
