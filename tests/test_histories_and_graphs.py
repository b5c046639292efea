"""As-of joins, document histories, influence and suggestions on small graphs, and product pairs checked by hand."""

import datetime as dt
import random

import numpy as np
import pytest

from weft.operators.documents import apply_operations, document_history
from weft.operators.feeds import influence, suggest_accounts
from weft.operators.joins import asof_join

T = dt.datetime(2025, 3, 1)


def at(s):
    return None if s is None else T + dt.timedelta(seconds=s)


@pytest.mark.parametrize("buckets", [None, 7])
def test_asof_join(spark, buckets):
    draw = random.Random(2)
    # User 1 has a third of all events; user 9 has none, user 8 only later ones; many times are equal.
    events = [(draw.choice([1, 1, 2, 3, 4]), i, draw.randrange(60)) for i in range(300)] + [(8, 400, 99), (None, 401, 1), (2, 402, None)]
    facts = [(i, draw.choice([1, 1, 2, 3, 4, 8, 9]), draw.randrange(60)) for i in range(200)] + [(500, None, 5), (501, 1, None), (502, 1, 7), (502, 1, 7)]
    e = spark.createDataFrame([(u, i, at(s), f"/{i}") for u, i, s in events], "user BIGINT, view BIGINT, seen TIMESTAMP, url STRING")
    f = spark.createDataFrame([(i, u, at(s)) for i, u, s in facts], "id BIGINT, user BIGINT, at TIMESTAMP")
    got = asof_join(f, e, "user", "at", "seen", "view", ["view", "url"], buckets)
    want = []
    for i, u, s in facts:
        before = [(t, v) for w, v, t in events if None not in (u, s, t) and w == u and t <= s]
        v = max(before)[1] if before else None
        want.append((i, u, at(s), v, None if v is None else f"/{v}"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("buckets", [None, 6])
def test_document_history(spark, buckets):
    draw = random.Random(4)
    ops = [(i, draw.choice(["a", "a", "b", "c"]), draw.choice(["index", "update", "update", "delete"]), at(draw.randrange(40)),
            draw.choice([None, "x", "y", ""]), draw.choice([None, 1, 2])) for i in range(120)]
    log = spark.createDataFrame(ops, "op_id BIGINT, doc_id STRING, op STRING, ts TIMESTAMP, name STRING, age INT")
    want, open_, docs = {}, {}, {}
    for i, d, op, ts, name, age in sorted(ops, key=lambda o: (o[3], o[0])):
        if op != "index" and d not in docs:
            continue
        if d in open_:
            want[open_.pop(d)][-1] = ts
        if op == "delete":
            del docs[d]
            continue
        old = docs.get(d, (None, None)) if op == "update" else (None, None)
        docs[d] = tuple(o if v is None else v for v, o in zip((name, age), old))
        want[i], open_[d] = [d, *docs[d], ts, None], i
    got = document_history(log, "doc_id", ["name", "age"], buckets=buckets)
    assert {r[0]: list(r[1:]) for r in got.collect()} == want
    now = apply_operations(log, "doc_id", ["name", "age"]).select("doc_id", "name", "age")
    assert sorted(map(tuple, now.collect())) == sorted((w[0], w[1], w[2]) for w in want.values() if w[-1] is None)


def exact_influence(edges, d=0.85):
    users = sorted({u for e in edges for u in e})
    place, n = {u: i for i, u in enumerate(users)}, len(users)
    m = np.zeros((n, n))
    for a, b in edges:
        m[place[b], place[a]] += 1
    out = m.sum(axis=0)
    m = np.where(out > 0, m / np.maximum(out, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))))


@pytest.mark.parametrize("name", ["random", "star both ways", "ring of five", "chain"])
def test_influence_is_within_the_allowed_error(spark, name):
    draw = random.Random(1)
    edges = {
        "random": {(draw.randrange(40), draw.choice([0, 1, draw.randrange(60)])) for _ in range(150)},
        "star both ways": {(i, 0) for i in range(1, 30)} | {(0, 1)},
        "ring of five": {(i, (i + 1) % 5) for i in range(5)} | {(i, 0) for i in range(5, 25)},
        "chain": {(i, i + 1) for i in range(8)},
    }[name]
    edges = {e for e in edges if e[0] != e[1]}
    rows = spark.createDataFrame([*edges, (3, 3), next(iter(edges))], "follower BIGINT, followee BIGINT")
    got, want = {r.user_id: r for r in influence(rows).collect()}, exact_influence(edges)
    assert set(got) == set(want) and abs(sum(r.influence for r in got.values()) - 1) < 1e-9
    assert max(abs(got[u].influence / want[u] - 1) for u in want) < 0.001
    assert all(r.followers == sum(b == u for _, b in edges) for u, r in got.items())


def test_suggestions_with_blocks_of_followers(spark):
    draw = random.Random(6)
    edges = {(draw.randrange(30), draw.choice([0, 1, draw.randrange(30)])) for _ in range(200)}
    rows = spark.createDataFrame([*edges], "follower BIGINT, followee BIGINT")
    follows = {u: {b for a, b in edges if a == u != b} for u in range(30)}
    want = set()
    for u in follows:
        common = {c: sum(c in follows[v] for v in follows[u]) for c in range(30) if c != u and c not in follows[u]}
        best = sorted((c for c in common if common[c]), key=lambda c: (-common[c], c))[:5]
        want |= {(u, i + 1, c, common[c]) for i, c in enumerate(best)}
    assert {tuple(r) for r in suggest_accounts(rows, block=4).collect()} == want
