"""Connected components of chains, stars and random graphs."""

from __future__ import annotations

import random

from claimsmith.operators import components


def test_components_equal_spreading_the_least_id(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (None, 6)] \
        + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    proper = [x for x in links if x[0] != x[1] and None not in x]
    least = {i: i for x in proper for i in x}
    for _ in least:
        for a, b in proper:
            least[a] = least[b] = min(least[a], least[b])
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, got)) == least and len(got) == len(least)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_sorted_chain_takes_few_rounds(spark, monkeypatch):
    stored, store = [], components._stored
    monkeypatch.setattr(components, "_stored", lambda df: stored.append(1) or store(df))
    got = components.connected_components(spark.range(1000).selectExpr("id as a", "id + 1 as b"))
    assert {r.component for r in got.collect()} == {0} and got.count() == 1001
    assert len(stored) <= 3 * 20  # three tables for each round
    assert "Join" not in got._jdf.queryExecution().toString()
