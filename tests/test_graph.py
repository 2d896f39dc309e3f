"""Test the graph algorithms against pure Python reference results."""

import random

import pytest

from tests.support import assert_same_rows, create_df, collect_sorted_rows, sql_rows
from wardstar.analytics.networks import provider_handoff_rank
from wardstar.operators import graph


@pytest.fixture
def writes(monkeypatch):
    """Record the label of each materialized table, as a proxy for the iteration count."""
    labels, materialize = [], graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df, label: labels.append(label) or materialize(df, label),
    )
    return labels


def test_connected_components_on_long_chain_star_and_cycle(spark, writes):
    chain = random.Random(1).sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(20, 80)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (7, 7),
    ]
    components_df = graph.connected_components(
        create_df(spark, "source bigint, target bigint", edges)
    )
    nodes_by_root = {1000: range(1001, 1200), 20: [*range(21, 80), 99], 1: [2, 3]}
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    )
    assert len(writes) < 20


def test_connected_components_is_empty_without_edges(spark):
    assert graph.connected_components(
        create_df(spark, "source bigint, target bigint", [])
    ).isEmpty()


def test_resolve_chains_handles_merging_chains_in_few_iterations(spark, writes):
    links = [
        *((node, node + 1) for node in range(100)),
        (100, None),
        (-1, 50),
        (500, None),
    ]
    resolved_df = graph.resolve_chains(
        create_df(spark, "node bigint, next bigint", links)
    )
    assert collect_sorted_rows(resolved_df) == [
        (-1, 100, 51),
        *((node, 100, 100 - node) for node in range(101)),
        (500, 500, 0),
    ]
    assert len(writes) <= 8


def reference_page_rank(nodes, edges, iterations):
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in nodes
    }
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return scores


def test_page_rank_is_uniform_without_edges(spark):
    edges_df = create_df(spark, "source bigint, target bigint, weight bigint", [])
    assert_same_rows(
        graph.page_rank(spark.range(2).toDF("node"), edges_df, 2, 0.85).collect(),
        [(0, 0.5), (1, 0.5)],
    )


def test_provider_handoff_rank(strained, messy_export):
    nodes = [
        node for (node,) in sql_rows(messy_export, "SELECT provider_id FROM providers")
    ]
    handoffs_sql = """
        SELECT provider_id, following.provider_id, count(*)
        FROM (SELECT *, lead(encounters) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id) following
              FROM encounters SEMI JOIN providers USING (provider_id)
              WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL)
        WHERE following.provider_id <> provider_id AND following.encounter_date <= encounter_date + INTERVAL 720 HOUR
        GROUP BY ALL
    """
    edges = sql_rows(messy_export, handoffs_sql)
    expected = [
        (
            node,
            sum(n for _, target, n in edges if target == node),
            sum(n for source, _, n in edges if source == node),
            score,
        )
        for node, score in reference_page_rank(nodes, edges, 20).items()
    ]
    assert_same_rows(provider_handoff_rank(strained, messy_export).collect(), expected)
