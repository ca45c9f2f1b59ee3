"""Related products on made-up clicks, against a count of every pair."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from trafficlab.operators.related import related_products


def every_pair(rows, n):
    users = defaultdict(set)
    for uid, pid in rows:
        if uid is not None and pid is not None:
            users[pid].add(uid)
    found = {}
    for pid, own in users.items():
        scored = [(-len(own & other) / len(own | other), -len(own & other), related)
                  for related, other in users.items() if related != pid and len(own & other) >= 2]
        for rank, (similarity, common, related) in enumerate(sorted(scored)[:n], 1):
            found[pid, rank] = (related, -common, pytest.approx(-similarity))
    return found


@pytest.mark.parametrize("crawlers", [0, 1, 3, 12])
def test_related_products_equal_a_count_of_every_pair(spark, crawlers):
    rng = random.Random(crawlers)
    products = [f"p{i:02}" for i in range(60)] + ["é", "", "\U0001d4b3"]
    rows = [(f"u{i}", rng.choice(products[:45])) for i in range(60) for _ in range(rng.randint(1, 5))]
    rows += [(f"crawler{i}", p) for i in range(crawlers) for p in products if rng.random() < 0.8]
    rows += rows[:40] + [(None, "p01"), ("u1", None)]
    got = related_products(spark.createDataFrame(rows, "uid string, pid string"), 4).collect()
    assert {(r.pid, r.rank): (r.related, r.common, r.similarity) for r in got} == every_pair(rows, 4)
    assert len(got) == len({(r.pid, r.rank) for r in got})


def test_no_clicks_no_related_products(spark):
    assert related_products(spark.createDataFrame([], "uid string, pid string")).count() == 0
