"""Connected components against union by hand, and the number of rounds."""

from __future__ import annotations

import random

import pytest

from sluice.llm import components as module


@pytest.fixture
def rounds(monkeypatch):
    """Counts the tables stored: one at the start and two in each round."""
    held, save = [], module.saved
    monkeypatch.setattr(module, "saved", lambda df: held.append(1) or save(df))
    return lambda: (len(held) - 1) // 2


def test_chain_ends_in_few_rounds(spark, rounds):
    links = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    found = module.components(links)
    assert rounds() <= 20
    assert found.count() == 1001 and found.select("root").distinct().count() == 1


def test_random_graph(spark):
    rng = random.Random(1)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] + [(1, 1), (500, 500)]
    group = {node: node for link in links if link[0] != link[1] for node in link}
    for a, b in links:
        if a != b:
            old, new = group[a], group[b]
            group = {node: new if root == old else root for node, root in group.items()}
    found = {row.node: row.root for row in module.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found.keys() == group.keys()
    assert len({(group[node], root) for node, root in found.items()}) == len(set(group.values())) == len(set(found.values()))


def test_no_links(spark):
    assert module.components(spark.createDataFrame([], "a long, b long")).count() == 0
