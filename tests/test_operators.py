"""Operators and column functions against brute-force Python versions on generated rows.

Rows are generated with NULLs, repeats, empty strings and non-ASCII text, so the
multiplicity rules (repeats multiply, NULL matches nothing, a row matching through two
keys pairs once per list row) are checked, not only the happy path.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.hosts import suffix_key
from sluice.operators.aggregates import first_per_group, in_out_degree
from sluice.operators.graph import bfs_distances, connected_components, undirected_edges
from sluice.operators.joins import drop_listed, either_key_join, keep_listed
from sluice.operators.ranking import top_k_per_group

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "", "é"]))


@SETTINGS
@given(facts=st.lists(st.tuples(keys, keys), max_size=12), dim=st.lists(st.tuples(keys, st.integers(0, 3)), max_size=6))
def test_either_key_join_equals_or_join(spark, facts, dim):
    f = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(facts)], "id int, k1 string, k2 string")
    d = spark.createDataFrame(dim, "d string, v int")
    got = Counter((r.id, r.d, r.v) for r in either_key_join(f, d, ["k1", "k2"], "d").collect())
    want = Counter((i, dk, v) for i, (a, b) in enumerate(facts) for dk, v in dim
                   if dk is not None and (dk == a or dk == b))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(keys, keys), max_size=12), listed=st.lists(keys, max_size=5))
def test_drop_and_keep_listed(spark, rows, listed):
    df = spark.createDataFrame(rows, "k1 string, k2 string")
    lst = spark.createDataFrame([(x,) for x in listed], "v string")
    members = {x for x in listed if x is not None}
    dropped = Counter(tuple(r) for r in drop_listed(df, lst, ["k1", "k2"], "v").collect())
    assert dropped == Counter(r for r in rows if r[0] not in members and r[1] not in members)
    kept = Counter(tuple(r) for r in keep_listed(df, lst, F.col("k1"), "v").collect())
    assert kept == Counter(r for r in rows if r[0] in members)


@SETTINGS
@given(edges=st.lists(st.tuples(keys, keys), max_size=15))
def test_in_out_degree(spark, edges):
    df = spark.createDataFrame(edges, "s string, t string")
    got = {r.node: (r.out_count, r.in_count) for r in in_out_degree(df, "s", "t").collect()}
    out, inc = Counter(s for s, _ in edges if s is not None), Counter(t for _, t in edges if t is not None)
    assert got == {n: (c, inc.get(n, 0)) for n, c in out.items()}


def _suffix_key(host: str | None, depth: int) -> str | None:
    if host is None:
        return None
    labels = host.split(".")
    if len(labels) < depth:
        return None
    length = sum(len(x) for x in labels[-depth:]) + depth
    name = host.split(":", 1)[0]
    return name if len(name) <= length else name[-length:]


hosts = st.one_of(st.none(), st.lists(st.sampled_from(["www", "a", "example", "co", "cn", "测试", "x:8080", ""]),
                                       min_size=1, max_size=5).map(".".join))


@SETTINGS
@given(values=st.lists(hosts, max_size=10))
def test_suffix_key_rule(spark, values):
    df = spark.createDataFrame([(h,) for h in values], "host string")
    got = [(r.k2, r.k3) for r in df.select(suffix_key("host", 2).alias("k2"), suffix_key("host", 3).alias("k3"))
           .collect()]
    assert got == [(_suffix_key(h, 2), _suffix_key(h, 3)) for h in values]


def test_suffix_key_examples(spark):
    df = spark.createDataFrame([("www.a.test",), ("a.test:80",), ("test",)], "host string")
    rows = df.select(suffix_key("host", 2).alias("k2"), suffix_key("host", 3).alias("k3")).collect()
    assert [tuple(r) for r in rows] == [(".a.test", "www.a.test"), ("a.test", None), (None, None)]


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.integers(0, 5), keys), max_size=15),
       k=st.integers(1, 3))
def test_top_k_per_group(spark, rows, k):
    df = spark.createDataFrame(rows, "g string, n int, name string")
    order = [F.col("n").desc(), F.col("name").asc_nulls_first()]
    got = Counter(tuple(r) for r in top_k_per_group(df, ["g"], order, k).collect())
    want = Counter()
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2] is not None, r[2] or ""))
        want.update(members[:k])
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["g1", "g2"]), keys, keys), min_size=1, max_size=12))
def test_first_per_group_takes_one_rows_values(spark, rows):
    df = spark.createDataFrame(rows, "g string, x string, y string")
    got = {r.g: (r.x, r.y) for r in first_per_group(df, ["g"], ["x", "y"]).collect()}

    def order(v):
        return (v is not None, v or "")

    for g, pair in got.items():
        members = [(x, y) for gg, x, y in rows if gg == g]
        assert pair in members
        assert pair == min(members, key=lambda p: (order(p[0]), order(p[1])))


def _bfs(adj: dict, seeds: set) -> dict:
    dist = {s: 0 for s in seeds}
    frontier = list(seeds)
    while frontier:
        nxt = []
        for x in frontier:
            for y in adj.get(x, ()):
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    return dist


nodes = st.sampled_from(["a", "b", "c", "d", "e", "f", "g"])


@SETTINGS
@given(pairs=st.lists(st.tuples(nodes, nodes), max_size=14), seeds=st.sets(nodes, min_size=1, max_size=2),
       undirected=st.booleans())
def test_bfs_distances_match_python(spark, pairs, seeds, undirected):
    raw = spark.createDataFrame(pairs, "a string, b string")
    if undirected:
        edges = undirected_edges(raw)
        adj = {}
        for x, y in pairs:
            if x != y:
                adj.setdefault(x, set()).add(y)
                adj.setdefault(y, set()).add(x)
    else:
        edges = raw.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()
        adj = {}
        for x, y in pairs:
            adj.setdefault(x, set()).add(y)
    seed_df = spark.createDataFrame([(s,) for s in seeds], "node string")
    got = {r.node: r.distance for r in bfs_distances(seed_df, edges, undirected=undirected,
                                                     consolidate_every=2).collect()}
    assert got == _bfs(adj, seeds)


def test_graph_operators_with_a_hub(spark):
    # Made-up graph: a hub linked to 60 leaves (most of the edges) and a separate chain x0-x1-...-x5.
    pairs = [("hub", f"leaf{i:02d}") for i in range(60)] + [(f"x{i}", f"x{i + 1}") for i in range(5)]
    edges = undirected_edges(spark.createDataFrame(pairs, "a string, b string"))
    nodes = edges.select(F.col("src").alias("node")).distinct()
    labels = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert {labels[f"leaf{i:02d}"] for i in range(60)} == {"hub"} and labels["hub"] == "hub"
    assert {labels[f"x{i}"] for i in range(6)} == {"x0"}
    seeds = spark.createDataFrame([("leaf00",), ("x5",)], "node string")
    dist = {r.node: r.distance for r in bfs_distances(seeds, edges).collect()}
    assert dist["hub"] == 1 and dist["leaf07"] == 2 and dist["x0"] == 5 and len(dist) == 67
