"""The mixture's budgets against a recursive division of the same tree.

The documents are made up: ten words each, so a leaf is off by one document at most.
"""

import random
from collections import Counter

from pyspark.sql import functions as F

from syllabus.llm.mixing import mix_sources

WEIGHTS = {"x": 3.0, "y": 1.0, "z": 2.0, "off": 0.0}


def divided(tree, budget, epochs):
    """What each leaf gets, by path: shares by weight, shortages to siblings first."""
    def weight(name):
        return WEIGHTS[name.rstrip("12")]

    def capacity(node):
        if not isinstance(node, dict):
            return node * epochs
        return sum(capacity(own) for name, own in node.items() if weight(name))

    if not isinstance(tree, dict):
        return {(): min(budget, capacity(tree))}
    shares, left = {name: 0.0 for name in tree}, min(budget, capacity(tree))
    hungry = {name for name in tree if weight(name) and capacity(tree[name])}
    while hungry and left > 1e-9:
        level = left / sum(map(weight, hungry))
        full = {n for n in hungry if shares[n] + level * weight(n) >= capacity(tree[n]) - 1e-9}
        for name in full or hungry:
            given = capacity(tree[name]) - shares[name] if full else level * weight(name)
            shares[name] += given
            left -= given
        hungry = hungry - full if full else set()
    return {(name, *path): n for name, own in tree.items()
            for path, n in divided(own, shares[name], epochs).items()}


def mixed(spark, tree, share, epochs):
    paths = [(a, b, c) for a in tree for b in tree[a] for c in tree[a][b] for _ in range(tree[a][b][c] // 10)]
    docs = spark.createDataFrame([(i, "w " * 10, *p) for i, p in enumerate(paths)],
                                 "doc_id int, text string, a string, b string, c string")
    weigh = lambda name: F.coalesce(*[F.when(F.col(name).startswith(k), v) for k, v in WEIGHTS.items()])
    found = mix_sources(docs, {n: weigh(n) for n in "abc"}, share=share, max_epochs=epochs)
    return len(paths) * 10, Counter({tuple(r)[:3]: 10 * r["count"]
                                     for r in found.groupBy("a", "b", "c").count().collect()})


def test_a_shortage_reaches_the_sibling_of_the_parent(spark):
    tree = {"x1": {"x": {"x": 1000}, "off": {"x": 9000}}, "x2": {"x": {"x": 10_000}}}
    _, found = mixed(spark, tree, 0.5, 1)
    assert found == {("x1", "x", "x"): 1000, ("x2", "x", "x"): 9000}


def test_three_levels_equal_a_recursive_division(spark):
    draw = random.Random(6)
    for epochs, share in ((1, 0.7), (3, 1.2)):
        tree = {a: {b: {c: 10 * draw.choice([1, 5, 40, 200]) for c in draw.sample(["x", "y", "z", "off"], 3)}
                    for b in draw.sample(["x", "y", "z", "off"], 3)} for a in ("x", "y", "z", "off")}
        total, found = mixed(spark, tree, share, epochs)
        expected = divided(tree, share * total, epochs)
        assert all(expected[path] - 10.01 <= found[path] <= expected[path] + 0.01 for path in expected)
        assert set(found) <= set(expected)
