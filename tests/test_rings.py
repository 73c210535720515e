import random

import pytest

from scoreloom.operators.rings import ring_counts


@pytest.mark.parametrize("hub_links", [3, 12, 1000])
def test_rings_match_following_every_link(spark, hub_links):
    rng = random.Random(7)
    # Made-up graph: node 0 is linked to a third of all nodes, nodes 1 to 3 to many of them.
    pairs = {(0, i) for i in range(4, 70, 2)} | {(h, rng.randrange(4, 100)) for h in (1, 2, 3) for _ in range(20)}
    pairs |= {tuple(sorted(rng.sample(range(100), 2))) for _ in range(60)} | {(0, 1), (200, 201), (5, 5), (300, 300)}
    labels = {n: n % 3 % 2 for n in range(0, 100, 2)}
    got = {r.node: tuple(r)[1:] for r in ring_counts(
        spark.createDataFrame(sorted(pairs), "a long, b long"), spark.createDataFrame(sorted(labels.items()), "node long, y long"),
        hub_links).collect()}
    linked = {}
    for a, b in pairs:
        if a != b:
            linked.setdefault(a, set()).add(b)
            linked.setdefault(b, set()).add(a)
    count = lambda ring: (len(ring), sum(n in labels for n in ring), sum(labels.get(n, 0) for n in ring))
    assert got == {n: count(one) + count(set().union(*[linked[m] for m in one]) - one - {n}) for n, one in linked.items()}
