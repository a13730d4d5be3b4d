"""Silver jobs without a SQL statement, checked by brute force, tolerance or held-out quality."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np

import rawref
from shoplake import queries as Q


def _events(folder):
    rows = rawref.rows(folder, "silver_events")
    return sorted({(r["user_id"], r["event_type"], r["item_id"], r["event_timestamp"]) for r in rows},
                  key=lambda k: (k[0], k[3]))


def test_user_item_components_match_union_find(spark, sf01):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rawref.rows(sf01, "silver_events"):
        if r["item_id"] is not None:
            a, b = find(("u", r["user_id"])), find(("i", r["item_id"]))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for group in members.values():
        items = [n[1] for n in group if n[0] == "i"]
        users = [n[1] for n in group if n[0] == "u"]
        label = min(items, key=lambda s: s.encode())
        for u in users:
            expected[u] = (label, len(users))
    actual = {r.user_id: (r.component, r.component_users) for r in Q.user_item_components(spark, sf01).collect()}
    assert actual == expected


def test_item_transition_rank_matches_exact_solution(spark, sf01):
    events = [e for e in _events(sf01) if e[2] is not None]
    by_user = defaultdict(list)
    for u, t, i, ts in events:
        by_user[u].append((ts, i.encode(), (t or "").encode() if t is not None else b"", t is not None, i))
    items = sorted({e[2] for e in events})
    idx = {it: k for k, it in enumerate(items)}
    n = len(items)
    w = np.zeros((n, n))
    for seq in by_user.values():
        seq.sort(key=lambda x: (x[0], x[1], x[3], x[2]))
        for a, b in zip(seq, seq[1:]):
            if a[4] != b[4]:
                w[idx[a[4]], idx[b[4]]] += 1
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    m = 0.85 * p.T + 0.15 / n
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = m @ r
    actual = {x.item_id: x.rank for x in Q.item_transition_rank(spark, sf01).collect()}
    assert set(actual) == set(items)
    assert abs(sum(actual.values()) - 1) < 1e-9
    assert max(abs(actual[it] - r[idx[it]]) for it in items) < 1e-9


def test_approx_daily_active_users_within_five_percent(spark, sf01):
    exact = {r.event_date: r.n_users for r in Q.daily_active_users(spark, sf01).collect()}
    approx = {r.event_date: r.n_users_estimate for r in Q.approx_daily_active_users(spark, sf01).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_heavy_items_rules(spark, sf01):
    views = Counter(e[2] for e in _events(sf01) if e[1] == "view_item" and e[2] is not None)
    total = sum(views.values())
    got = {r.item_id: r.estimated_views for r in Q.approx_heavy_items(spark, sf01).collect()}
    must = {i for i, c in views.items() if c >= 0.005 * total}
    assert must <= set(got)
    assert all(views[i] >= 0.004 * total for i in got)
    assert all(abs(got[i] - views[i]) <= 0.02 * views[i] for i in got)


def test_approx_quantiles_rank_error(spark, sf01):
    counts = sorted(Counter(e[0] for e in _events(sf01)).values())
    n = len(counts)
    row = Q.approx_events_per_user_quantiles(spark, sf01).collect()[0]
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [k + 1 for k, c in enumerate(counts) if c == v]
        assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_silver_size_and_repeatability(spark, sf01):
    n = len(rawref.rows(sf01, "silver_events"))
    first = Q.sample_silver(spark, sf01).collect()
    again = Q.sample_silver(spark, sf01).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    assert len(set(map(tuple, first))) == len(first)


def test_sample_does_not_depend_on_partitioning(spark, sf01):
    from shoplake.operators.approx import sample_rows
    from shoplake.sources.tables import read_table
    df = read_table(spark, sf01, "silver_events")
    a = sorted(map(tuple, sample_rows(df.repartition(3)).collect()))
    b = sorted(map(tuple, sample_rows(df.repartition(11)).collect()))
    assert a == b


def _auc(labels, scores):
    pos = [s for lab, s in zip(labels, scores) if lab == 1]
    neg = [s for lab, s in zip(labels, scores) if lab == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_event_type_profile_canonical_law(spark, odd):
    from shoplake.functions.text import canonical_event_type
    rows = Q.event_type_profile(spark, odd).collect()
    assert len({r.event_type for r in rows}) == len(rows)
    for r in rows:
        assert r.canonical == canonical_event_type(r.event_type)
    assert canonical_event_type(" Add-To-Cart​") == canonical_event_type("ａｄｄ_ｔｏ_ｃａｒｔ") == "add_to_cart"
    assert canonical_event_type(None) is None
