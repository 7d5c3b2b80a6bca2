"""Related sets, followed events and session moves against plain Python on small tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from loglens.operators import similarity
from loglens.operators.following import followed_within
from loglens.operators.sessions import session_moves
from loglens.operators.similarity import related_sets


@pytest.mark.parametrize("busiest, block", [(0, 1000), (2, 3), (8, 5)])
def test_related_sets(spark, monkeypatch, busiest, block):
    monkeypatch.setattr(similarity, "BUSIEST", busiest)
    monkeypatch.setattr(similarity, "BLOCK", block)
    pick = random.Random(busiest)
    rows = [(f"s{pick.randrange(60)}", f"m{int(pick.paretovariate(0.7)) % 40}") for _ in range(400)]
    rows += [(f"s{i}", "m1") for i in range(0, 60, 2)] + [("alone", "nobody else"), (None, "m1"), ("s1", None)]
    members = defaultdict(set)
    for name, member in rows:
        if name and member:
            members[name].add(member)
    expected = set()
    for a, mine in members.items():
        others = [(len(mine & theirs) / len(mine | theirs), b, len(mine & theirs)) for b, theirs in members.items()
                  if b != a and mine & theirs]
        for rank, (like, b, shared) in enumerate(sorted(others, key=lambda o: (-o[0], o[1]))[:4], 1):
            expected.add((a, b, shared, like, rank))
    table = spark.createDataFrame(rows, "name string, member string")
    found = related_sets(table.withColumnsRenamed({"name": "video", "member": "size"}), "video", "size", 4)
    assert {tuple(r) for r in found.collect()} == expected
    assert related_sets(table.where("false"), "name", "member", 4).count() == 0


def test_related_sets_rank_few_of_the_pairs(spark, monkeypatch):
    ranked, rank = [], similarity.top_k_per_group

    def counted(rows, *args, **options):
        ranked.append(rows.count())
        return rank(rows, *args, **options)

    monkeypatch.setattr(similarity, "top_k_per_group", counted)
    rows = [(f"s{i:02d}", f"m{j}") for i in range(60) for j in range(12)]
    found = related_sets(spark.createDataFrame(rows, "name string, member string"), "name", "member", 3)
    assert found.where("similarity = 1 AND shared = 12").count() == 60 * 3
    assert max(ranked) <= 60 * 3


@pytest.mark.parametrize("limit", [0, 1, 7, 1000])
def test_followed_within(spark, limit):
    pick = random.Random(limit)
    events = [(pick.choice("ab"), pick.randrange(-50, 200)) for _ in range(150)]
    followers = [(pick.choice("bc"), pick.randrange(-50, 200)) for _ in range(12)]
    found = followed_within(spark.createDataFrame(events, "key string, at long"),
                            spark.createDataFrame(followers, "key string, at long"), "key", "at", limit)
    assert Counter(tuple(r) for r in found.collect()) == Counter(
        (key, at, any(k == key and at <= t <= at + limit for k, t in followers)) for key, at in events)


def test_session_moves(spark):
    pick = random.Random(1)
    rows = [(pick.choice("aab"), pick.randrange(0, 400), pick.choice(["", "x", "y"])) for _ in range(200)]
    rows += [("c", 5, "x")] * 3 + [("d", None, "x"), ("d", 1, None), (None, 1, "x")]
    expected, last = Counter(), {}
    for client, at, page in sorted(r for r in rows if None not in r):
        before = last.get(client)
        if before and at - before[0] <= 5:
            expected[before[1], page] += 1
        else:
            expected[None, page] += 1
            if before:
                expected[before[1], None] += 1
        last[client] = at, page
    for _, page in last.values():
        expected[page, None] += 1
    requests = spark.createDataFrame(rows, "client string, at long, page string")
    found = session_moves(requests, "client", "at", "page", gap_seconds=5, span_seconds=20)
    assert {(r.from_page, r.to_page): r.moves for r in found.collect()} == dict(expected)
