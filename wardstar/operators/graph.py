"""Iterative graph algorithms implemented with joins and aggregations.

Every iteration is materialized to shared scratch storage, so query plans stay short and a lost
executor costs at most one iteration. A node's neighbours are never collected into a single row.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    zeroifnull,
)

from wardstar.operators.relational import aggregate_for_skew_join, union_all
from wardstar.operators.skew import join_salted
from wardstar.sources.files import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum node (`root`), given undirected edges (`source`, `target`).

    Roots and isolated nodes are omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so that a long chain
    takes a logarithmic number of iterations rather than one per edge.
    """
    links = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("root"),
    )
    links = materialize(
        links.where(col("node") != col("root")).distinct(), "components"
    )
    while not _is_star_forest(links):
        links = materialize(_large_star(links), "components")
        links = materialize(_small_star(links), "components")
    return links


def _min_neighbour(links: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(links, ["node"], F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that node's minimum smaller neighbour, if any."""
    minima = _min_neighbour(links).withColumnRenamed("node", "root")
    return join_salted(links, minima, "root", "node", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    return (
        links.join(_min_neighbour(links), "node")
        .select(
            explode(array("node", "root")).alias("node"), col("lowest").alias("root")
        )
        .where(col("node") != col("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple roots, and no root has a root of its own."""
    endpoints = links.select(posexplode(array("node", "root")).alias("end", "id"))
    node_stats = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.min("end").alias("first_end")
    )
    return node_stats.where((col("first_end") == 0) & (col("links") > 1)).isEmpty()


def resolve_chains(links: DataFrame) -> DataFrame:
    """Return each `node`, the `last` node of its chain and the `steps` to it, given acyclic (`node`, `next`) links.

    A node with a null `next` is the end of its chain. Uses pointer jumping: every iteration doubles
    the distance that a pointer covers, and only unresolved pointers are rewritten.
    """
    pointers = links.select(
        "node",
        coalesce("next", "node").alias("last"),
        col("next").isNotNull().cast("long").alias("steps"),
        col("next").isNull().alias("done"),
    )
    resolved = [pointers.where("done")]
    pending = pointers.where("NOT done")
    has_pending = True
    while has_pending:
        successors = union_all([*resolved, pending]).toDF(
            "last", "ahead", "steps_ahead", "done"
        )
        advanced = (
            pending.drop("done")
            .join(successors, "last")
            .select(
                "node",
                col("ahead").alias("last"),
                expr("steps + steps_ahead").alias("steps"),
                "done",
            )
        )
        advanced, has_pending = _materialize_and_aggregate(
            advanced, "chains", count_if(~col("done"))
        )
        resolved.append(advanced.where("done"))
        pending = advanced.where("NOT done")
    return union_all(resolved).drop("done")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank (`node`, `score`) from nodes (`node`) and edges (`source`, `target`, `weight`).

    Scores start equal and always sum to 1. Any score not propagated along an edge, including that
    of dangling nodes, is redistributed uniformly. This base score is a scalar, so an iteration
    writes only the nodes that have incoming edges.
    """
    node_count = max(nodes.count(), 1)
    out_weights = aggregate_for_skew_join(
        edges, ["source"], F.sum("weight").alias("outgoing")
    )
    share = (damping * col("weight") / col("outgoing")).alias("share")
    transitions = materialize(
        edges.join(out_weights, "source").select("source", "target", share), "page-rank"
    )

    received = nodes.select("node", lit(0.0).alias("received")).limit(0)
    base_score = 1 / node_count
    for _ in range(iterations):
        contribution = (zeroifnull("received") + base_score) * col("share")
        sums = (
            transitions.join(
                received.withColumnRenamed("node", "source"), "source", "left"
            )
            .groupBy(col("target").alias("node"))
            .agg(F.sum(contribution).alias("received"))
        )
        received, total_received = _materialize_and_aggregate(
            sums, "page-rank", zeroifnull(F.sum("received"))
        )
        base_score = (1 - total_received) / node_count
    score = (zeroifnull("received") + base_score).alias("score")
    return nodes.join(received, "node", "left").select("node", score)


def _materialize_and_aggregate(
    rows: DataFrame, label: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize the rows and compute one aggregate over them in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, aggregate.alias("value")), label
    )
    return materialized, observation.get["value"]
