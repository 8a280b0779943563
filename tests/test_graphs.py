"""Tests comparing graph jobs with single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import at, collect_dicts, events, read_table_rows, collect_tuples
from tripline.operators.graph import (
    connected_components,
    compute_earliest_arrivals,
    find_roots,
)
from tripline.operators.pagerank import pagerank
from tripline.plans import networks


def reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_component(labelled_nodes):
    nodes_by_label = defaultdict(set)
    for node, label in labelled_nodes:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def assert_is_pagerank(result_df, outlet_by_node, links):
    nodes = sorted(outlet_by_node)
    adjacency = np.array(
        [[a != b and (outlet_by_node[a], b) in links for b in nodes] for a in nodes]
    )
    out_degree = adjacency.sum(axis=1)
    transition_matrix = np.where(
        out_degree[:, None] > 0,
        adjacency / np.maximum(out_degree, 1)[:, None],
        1 / len(nodes),
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    actual = collect_tuples(result_df)
    assert [row[:3] for row in actual] == list(
        zip(nodes, adjacency.sum(axis=0), out_degree)
    )
    assert [row[3] for row in actual] == pytest.approx(scores, rel=1e-7)


@pytest.mark.parametrize("edges_per_chunk", [1, 40, 10_000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, configure, edges_per_chunk
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_chunk)
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    rng.shuffle(edges)
    labels = collect_tuples(
        connected_components(
            spark.createDataFrame(edges, "a int, b int"), batches_per_chunk=1
        )
    )
    assert group_by_component(labels) == reference_components(edges)
    assert len(labels) == len({node for edge in edges for node in edge})


def test_campaigns_match_connected_components_of_repeated_failures(spark, company_logs):
    logins = {
        row["event_id"]: row for row in read_table_rows(company_logs, "login_events")
    }.values()
    failure_counts = Counter(
        (("source", row["src_ip"]), ("host", row["computer_name"]))
        for row in logins
        if row["success"] is False and None not in (row["src_ip"], row["computer_name"])
    )
    edges = {edge: count for edge, count in failure_counts.items() if count >= 5}
    rows_by_node = {
        (row["node_kind"], row["node"]): row
        for row in collect_dicts(networks.attack_campaigns(spark, company_logs))
    }
    assert group_by_component(
        (node, row["campaign"]) for node, row in rows_by_node.items()
    ) == reference_components(edges)
    for component in reference_components(edges):
        kind_counts = Counter(kind for kind, _ in component)
        total_failures = sum(
            count for (source, _), count in edges.items() if source in component
        )
        assert {tuple(rows_by_node[node].values())[3:] for node in component} == {
            (kind_counts["source"], kind_counts["host"], total_failures)
        }


def test_source_ip_and_host_with_same_value_are_distinct_nodes(spark):
    pairs = [("a:1", ""), ("", "b"), (None, "b")]
    failures = [
        {"src_ip": ip, "computer_name": host, "success": False} for ip, host in pairs
    ] * 5
    rows = collect_tuples(
        networks.find_campaigns(events(spark, "login_events", *failures))
    )
    assert group_by_component((row[:2], row[2]) for row in rows) == {
        frozenset({("source", "a:1"), ("host", "")}),
        frozenset({("source", ""), ("host", "b")}),
    }


def test_find_roots_on_deep_tree(spark, monkeypatch):
    # Lower the broadcast threshold so early iterations shuffle the unresolved nodes and later ones broadcast them.
    monkeypatch.setattr("tripline.operators.graph._FEW_NODES", 100)
    chain = [(n, n - 1 if n else None, n == 71) for n in range(130)] + [
        (500, None, None)
    ]
    roots_df = find_roots(
        spark.createDataFrame(chain, "node int, parent int, parent_marked boolean")
    )
    expected = [(n, 0, n, n >= 71) for n in range(130)] + [(500, 500, 0, False)]
    assert collect_tuples(roots_df, "node", "root", "depth", "below_mark") == expected


def test_earliest_arrival_path_can_differ_from_shortest_path(spark):
    edges = [
        ("a", "c", 50),
        ("a", "b", 10),
        ("b", "c", 20),
        ("c", "d", 30),
        ("a", "tie", 0),
        ("d", "a", 40),
    ]
    arrivals_df = compute_earliest_arrivals(
        spark.createDataFrame(
            [("a", at(0)), ("a", at(99))], "node string, time timestamp"
        ),
        spark.createDataFrame(
            [(node, node) for node in "abcd"], "node string, outlet string"
        ),
        spark.createDataFrame(
            [(a, b, at(s)) for a, b, s in edges],
            "outlet string, node string, time timestamp",
        ),
    )
    assert collect_tuples(arrivals_df) == [
        ("a", at(0), 0),
        ("b", at(10), 1),
        ("c", at(20), 1),
        ("d", at(30), 3),
    ]


def test_pagerank_with_shared_outlets_dangling_nodes_and_cycle(spark):
    outlet_by_node = {
        "a": "nat",
        "b": "nat",
        "c": "nat",
        "d": "d",
        "e": "e",
        "f": None,
        "g": "pair",
        "h": "pair",
        "i": "i",
    }
    links = {
        ("nat", "a"),
        ("nat", "b"),
        ("nat", "d"),
        ("nat", "f"),
        ("d", "e"),
        ("e", "d"),
        ("d", "d"),
    }
    links |= {("pair", "g"), ("i", "i"), ("stranger", "a"), ("d", "unlisted")}
    result_df = pagerank(
        spark.createDataFrame(
            list(outlet_by_node.items()), "node string, outlet string"
        ),
        spark.createDataFrame([*links, *links], "outlet string, node string"),
        links_per_task=2,
    )
    assert_is_pagerank(result_df, outlet_by_node, links)


def test_host_exposure_matches_pagerank_of_internal_logins(spark, company_logs):
    ip_by_host = {
        row["computer_name"]: row["ip_address"]
        for row in read_table_rows(company_logs, "host_inventory")
    }
    logins = read_table_rows(company_logs, "login_events")
    links = {
        (row["src_ip"], row["computer_name"])
        for row in logins
        if row["success"] and row["src_ip"] is not None
    }
    assert_is_pagerank(
        networks.host_exposure_rank(spark, company_logs), ip_by_host, links
    )
