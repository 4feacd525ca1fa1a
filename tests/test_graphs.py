import random

from slipwatch.operators.graphs import connected_components, resolve_chains
from slipwatch.sources.literals import create_local_df
from tests.support import collect_sorted_rows


def test_long_and_converging_chains_resolve_to_terminal_nodes(spark):
    successors = {node: node + 1 for node in range(300)} | {-1: 150, 1000: 1001}
    payloads = {300: None, 1001: "end"}
    edges = [
        (node, target, payloads.get(target, "middle"))
        for node, target in successors.items()
    ]
    resolved_df = resolve_chains(
        create_local_df(spark, "node int, target int, payload string", edges)
    )
    expected = [(node, 300, None, 300 - node) for node in range(300)]
    assert collect_sorted_rows(resolved_df) == [
        (-1, 300, None, 151),
        *expected,
        (1000, 1001, "end", 1),
    ]


def test_connected_components_of_path_star_self_loop_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(400)]
    edges += [(1000, leaf) for leaf in range(1001, 1200)] + [(2000, 2000), (1001, 1000)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]

    expected_components = {node: frozenset([node]) for edge in edges for node in edge}
    for node, neighbor in edges:
        merged = expected_components[node] | expected_components[neighbor]
        expected_components.update(dict.fromkeys(merged, merged))

    actual = collect_sorted_rows(
        connected_components(create_local_df(spark, "node int, other int", edges))
    )
    assert [node for node, _ in actual] == sorted(expected_components)
    assert all(component in expected_components[node] for node, component in actual)
    assert len({component for _, component in actual}) == len(
        set(expected_components.values())
    )
