"""Jobs whose result SQL cannot state exactly, checked against exact or brute-force answers.

Estimates are held to their stated error bounds against exact DuckDB counts; graph jobs
are compared with a union-find and a breadth-first search in plain Python; the publish
step is checked as a round trip; the classifier by its held-out ranking quality.
"""

from __future__ import annotations

import glob
import math
import os
from collections import defaultdict, deque

import duckdb
import pytest

from sluice import runs
from sluice.plans.calls import _sec

ROOTS = ["sf0.01", "odd"]


@pytest.fixture(params=ROOTS)
def root(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


def _con(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(v):
    return (v is None, v)


def test_approx_distinct_clients_per_host(spark, root):
    exact = {(d, h): (n, k) for d, h, n, k in _con(root).execute(
        "SELECT date, host, count(*), count(DISTINCT ip) FROM http_log GROUP BY ALL").fetchall()}
    got = {(r.date, r.host): (r.requests, r.distinct_clients)
           for r in runs.approx_distinct_clients_per_host(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (n, k) in exact.items():
        assert got[key][0] == n
        assert abs(got[key][1] - k) <= 0.05 * k, (key, got[key], k)


def test_approx_distinct_callers_by_province(spark, root):
    exact = {p: (n, k) for p, n, k in _con(root).execute(
        f"SELECT p.province, count(*), count(DISTINCT c.calling_number) FROM calls c "
        f"JOIN phone_index p ON p.section = {_sec('c.calling_number')} GROUP BY ALL").fetchall()}
    got = {r.province: (r.calls, r.distinct_callers)
           for r in runs.approx_distinct_callers_by_province(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (n, k) in exact.items():
        assert got[key][0] == n
        assert abs(got[key][1] - k) <= 0.05 * k, (key, got[key], k)


def _rank_ok(values: list[int], v, q: float) -> bool:
    """Some rank of ``v`` in the sorted multiset lies within 0.01 n of q n.

    For small n that window can hold no whole rank at all (n = 6, q = 0.95 gives
    5.64 to 5.76), so the window is widened to the whole ranks around it.
    """
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
    return upto > below and below + 1 <= hi and upto >= lo


def test_approx_duration_quantiles_by_province(spark, root):
    exact = {p: [x for x in (vals or []) if x is not None] for p, vals in _con(root).execute(
        f"SELECT p.province, list(c.answerdur) FROM calls c "
        f"JOIN phone_index p ON p.section = {_sec('c.calling_number')} GROUP BY ALL").fetchall()}
    got = {r.province: r for r in runs.approx_duration_quantiles_by_province(spark, root).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        r = got[key]
        assert r.answered == len(values)
        if not values:
            assert r.p50 is None and r.p95 is None
            continue
        assert _rank_ok(values, r.p50, 0.5), (key, r)
        assert _rank_ok(values, r.p95, 0.95), (key, r)


def test_approx_heavy_callers(spark, root):
    con = _con(root)
    total = con.execute("SELECT count(*) FROM calls").fetchone()[0]
    counts = dict(con.execute("SELECT calling_number, count(*) FROM calls "
                              "WHERE calling_number IS NOT NULL GROUP BY 1").fetchall())
    got = {r.calling_number: r.est_calls for r in runs.approx_heavy_callers(spark, root).collect()}
    for number, c in counts.items():
        if c >= 0.01 * total:
            assert number in got, (number, c)
    for number, est in got.items():
        c = counts[number]
        assert c >= 0.009 * total, (number, c)
        assert c - 0.001 * total <= est <= c, (number, est, c)


def test_call_graph_components(spark, root):
    rows = _con(root).execute("SELECT calling_number, called_number FROM calls").fetchall()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        for x in (a, b):
            if x:
                parent.setdefault(x, x)
    for a, b in rows:
        if a and b and a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in parent:
        members[find(x)].append(x)
    want = {x: (min(m), len(m)) for m in members.values() for x in m}
    got = {r.number: (r.component, r.size) for r in runs.call_graph_components(spark, root).collect()}
    assert got == want


def test_fraud_contact_distance(spark, root):
    con = _con(root)

    def node(x):
        return x[-11:] if x else None

    adj = defaultdict(set)
    for a, b in con.execute("SELECT calling_number, called_number FROM calls").fetchall():
        a, b = node(a), node(b)
        if a and b and a != b:
            adj[a].add(b)
            adj[b].add(a)
    seeds = {node(p) for (p,) in con.execute("SELECT phonenum FROM fraud_numbers").fetchall() if node(p)}
    dist = {s: 0 for s in seeds}
    queue = deque(seeds)
    while queue:
        x = queue.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    got = {r.number: r.distance for r in runs.fraud_contact_distance(spark, root).collect()}
    assert got == dist


def test_whitelist_result_publish_round_trip(spark, root, tmp_path):
    out = str(tmp_path / "slots")
    manifest = runs.whitelist_result_publish(spark, root, output_root=out,
                                             publish_root=str(tmp_path / "published")).collect()
    backfill = runs.url_whitelist_backfill(spark, root).where("url IS NOT NULL")
    want = {f"{r.date}-{r.hour}": r.n for r in backfill.groupBy("date", "hour").count()
            .withColumnRenamed("count", "n").collect()}
    assert {m.slot: m.lines for m in manifest} == want
    for m in manifest:
        published = sorted(r.value for r in spark.read.text(m.path).collect())
        written = sorted(r.value for r in spark.read.text(f"{out}/{m.slot}").collect())
        assert published == written


def test_fraud_number_classifier_ranks_held_out_numbers(spark, data_dir):
    scored = runs.fraud_number_classifier(spark, os.path.join(data_dir, "sf0.01"))
    rows = scored.where("held_out").select("label", "score").collect()
    pos = [r.score for r in rows if r.label == 1]
    neg = [r.score for r in rows if r.label == 0]
    assert pos and neg
    assert all(0.0 <= r.score <= 1.0 and not math.isnan(r.score) for r in rows)
    # Probability that a held-out listed number outranks a held-out unlisted one.
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) > 0.6
    assert scored.count() == scored.select("calling_number").distinct().count()
