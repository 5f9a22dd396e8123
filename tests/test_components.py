import random

from rxflow.operators.components import connected_components


def _expected(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in root}


def _components(spark, edges, kind="long"):
    rows = connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_and_random_links(spark):
    chain = [(i, i + 1) for i in range(1000, 1130)]
    rng = random.Random(7)
    random_links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges = chain + random_links + [(5, 5), (None, 3), (1001, 1000)]
    assert _components(spark, edges) == _expected(edges)


def test_text_nodes_and_no_edges(spark):
    assert _components(spark, [("b", "a"), ("b", "c")], "string") == {"a": "a", "b": "a", "c": "a"}
    assert _components(spark, []) == {}
