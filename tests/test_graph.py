"""Connected components settle whatever the shape and width of the graph."""

from __future__ import annotations

import random

from fleetlog.operators.graph import component_labels, connected_components


def test_a_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    names = [f"d{i:03d}" for i in order]
    edges = spark.createDataFrame([("n", a, b) for a, b in zip(names, names[1:])], "network_id string, a string, b string")
    rows = connected_components(edges).collect()
    assert {r.device_id for r in rows} == set(names)
    assert {(r.component_id, r.component_size) for r in rows} == {("d000", 300)}


def test_networks_stay_apart_and_odd_edges_are_safe(spark):
    edges = spark.createDataFrame(
        [("n", "a", "b"), ("n", "b", "a"), ("n", "c", "c"), ("m", "b", "c"), ("m", None, "b"), ("n", "a", "b")],
        "network_id string, a string, b string")
    got = {(r.network_id, r.device_id, r.component_id, r.component_size) for r in connected_components(edges).collect()}
    assert got == {("n", "a", "a", 2), ("n", "b", "a", 2), ("n", "c", "c", 1), ("m", "b", "b", 2), ("m", "c", "b", 2)}
    assert component_labels(spark.createDataFrame([], "a long, b long")).collect() == []
