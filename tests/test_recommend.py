"""Product suggestions on made-up clicks."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from trafficlab.operators import recommend
from trafficlab.operators.recommend import recommend_products

CLICKS = "uid string, pid string, click_ts timestamp"


@pytest.fixture(scope="module")
def clicks():
    """Users of two tastes, one who has clicked nearly everything, and rows that take no part."""
    rng = random.Random(6)
    day = lambda: dt.datetime(2026, 3, rng.randint(1, 9), 12)
    rows = [(f"{taste}{i}", f"{taste}-{rng.randrange(20)}", day()) for taste in "ab" for i in range(80) for _ in range(8)]
    rows += [("crawler", f"{taste}-{i}", day()) for taste in "ab" for i in range(20) if (taste, i) != ("b", 7)]
    return rows + rows[:50] + [("a1", "unknown", day()), (None, "a-1", day()), ("a2", None, day())]


def suggestions(spark, clicks, products, **given):
    table = spark.createDataFrame([(p,) for p in products], "pid string")
    found = defaultdict(list)
    for r in recommend_products(spark.createDataFrame(clicks, CLICKS), table, **given).orderBy("uid", "rank").collect():
        assert r.rank == len(found[r.uid]) + 1
        found[r.uid].append(r.pid)
    return found


def test_suggestions_follow_taste_and_are_new(spark, clicks):
    products = [f"{taste}-{i}" for taste in "ab" for i in range(20)] + ["never-clicked", "a-1", None]
    found = suggestions(spark, clicks, products, n=5)
    seen = defaultdict(set)
    for uid, pid, _ in clicks:
        seen[uid].add(pid)
    assert set(found) == set(seen) - {None}
    for uid, pids in found.items():
        assert len(set(pids)) == len(pids) == (2 if uid == "crawler" else 5) and not set(pids) & seen[uid]
    assert set(found["crawler"]) == {"b-7", "never-clicked"}
    fitting = [pid[0] == uid[0] for uid, pids in found.items() if uid != "crawler" for pid in pids]
    assert sum(fitting) > 0.9 * len(fitting)


def test_no_clicks_no_suggestions(spark):
    assert suggestions(spark, [], ["a-1"]) == {}
    assert suggestions(spark, [("u", "other", dt.datetime(2026, 3, 1))], ["a-1"]) == {}


def test_one_day_of_clicks_is_enough(spark):
    rows = [("u", "p1", dt.datetime(2026, 3, 1)), ("v", "p1", dt.datetime(2026, 3, 1)), ("v", "p2", dt.datetime(2026, 3, 1))]
    assert suggestions(spark, rows, ["p1", "p2"]) == {"u": ["p2"]}


def test_few_users_are_scored_against_every_product(spark, clicks, monkeypatch):
    products = [f"{taste}-{i}" for taste in "ab" for i in range(20)] + [f"never-clicked-{i}" for i in range(200)]
    whole = suggestions(spark, clicks, products, n=5, regularizations=(3.0,))
    against_all = []
    score_all = recommend.ALSModel.recommendForUserSubset
    monkeypatch.setattr(recommend.ALSModel, "recommendForUserSubset",
                        lambda model, users, n: against_all.append(users.count()) or score_all(model, users, n))
    # The crawler has one clicked product left, so only a look at all products gives it five.
    monkeypatch.setattr(recommend, "LONGEST", 60)
    found = suggestions(spark, clicks, products, n=5, regularizations=(3.0,))
    assert sum(against_all) < 0.1 * len(found)
    assert {uid: pids for uid, pids in found.items() if uid != "crawler"} == {
        uid: pids for uid, pids in whole.items() if uid != "crawler"}
    assert len(found["crawler"]) == 5 and found["crawler"][0] == "b-7"
