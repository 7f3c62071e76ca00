"""Tests for row numbering, deduplication and connected components against Python references."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recallgap.frames import dedup, graph, ranking
from recallgap.frames.joins import BROADCAST_LIMIT_KEY, can_broadcast
from tests.support import count_rows, make_df, sorted_rows

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with partition coalescing and auto-broadcast off, to mimic a large job."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_global_position_is_contiguous_across_partitions(scattered):
    rows = [(0 if n % 3 else n % 50, f"{n:04}") for n in range(3000)] + [
        (None, "z"),
        (0, None),
    ]
    numbered_df = ranking.add_global_position(
        make_df(scattered, "size int, name string", rows).repartition(7),
        ranking.descending_order("size", "name"),
    )
    rows.sort(
        key=lambda row: (row[0] is not None, -(row[0] or 0), row[1] is None, row[1])
    )
    assert sorted_rows(numbered_df) == [
        (n, *row) for n, row in enumerate(rows, start=1)
    ]


def test_top_without_a_limit_keeps_every_row(spark):
    assert sorted_rows(ranking.top(spark.range(3), None, [F.desc("id")])) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]


KEY_STRATEGY = st.tuples(
    st.sampled_from(["a", "A", "", None]), st.sampled_from(["x", None])
)


@few_examples
@given(
    batch=st.lists(KEY_STRATEGY, max_size=30), known=st.lists(KEY_STRATEGY, max_size=5)
)
@pytest.mark.parametrize("max_bytes", [0, 10**6], ids=["shuffled", "broadcast"])
def test_dedup_keeps_first_row_per_new_key(scattered, max_bytes, batch, known):
    scattered.conf.set(BROADCAST_LIMIT_KEY, max_bytes)
    rows = [(*key, n, None if n % 2 else "filled") for n, key in enumerate(batch)]
    incoming_df = make_df(
        scattered, "k string, v string, n int, extra string", rows
    ).repartition(3)
    deduplicated_df = dedup.anti_join_known(
        dedup.first_per_key(incoming_df, ["k", "v"], ["n"]),
        make_df(scattered, "k string, v string", known),
        ["k", "v"],
    )
    assert count_rows(deduplicated_df) == {
        rows[batch.index(key)]: 1 for key in set(batch) - set(known)
    }


@pytest.mark.parametrize("keys", [["a", "b", "a"], ["a", None]])
def test_require_unique_key_rejects_duplicate_or_null_keys(spark, keys):
    with pytest.raises(ValueError, match="filled and unique"):
        dedup.require_unique_key(
            make_df(spark, "k string", [(key,) for key in keys]), "k"
        )


def test_can_broadcast_uses_byte_size_not_row_count(scattered):
    scattered.conf.set(BROADCAST_LIMIT_KEY, 1000)
    assert can_broadcast(make_df(scattered, "k string", [("a",)] * 10))
    assert not can_broadcast(make_df(scattered, "k string", [("a" * 1000,)]))


def reference_components(edges) -> set[frozenset]:
    component_by_node: dict[int, set] = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(nodes) for nodes in component_by_node.values() if len(nodes) > 1}


def generate_random_edges(num_nodes: int, num_edges: int) -> list[tuple]:
    randrange = random.Random(num_nodes).randrange
    return [(randrange(num_nodes), randrange(num_nodes)) for _ in range(num_edges)]


GRAPHS = {
    "none": [(1, 1)],
    "chain": [(n, n + 1) for n in range(600)],
    "stars": [(n % 2, n) for n in range(1500)],
    "sparse": generate_random_edges(400, 230),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components(scattered, name):
    nodes_by_component: dict[int, list] = {}
    edges_df = make_df(scattered, "a int, b int", GRAPHS[name])
    for node, component in graph.connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_components(GRAPHS[name]))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_long_chain_does_not_blow_up_query_planning(spark):
    components_df = graph.connected_components(
        spark.range(60_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert sorted_rows(components_df.groupBy("component").count(), "count") == [
        (60_001,)
    ]
