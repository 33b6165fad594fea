"""Graph operators against brute-force versions on small made-up graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from newsindex.operators.graph import connected_components, pagerank, star_edges
from newsindex.plans.events import load_events
from newsindex.plans.network import conflict_outbreaks, country_pagerank, story_clusters
from newsindex.sources.layouts import EVENTS
from tests.conftest import data_dir


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_connected_components_random(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(1, 120))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)]
    # a long chain, the worst case for plain label propagation
    edges += [(i, i + 1) for i in range(200, 260)]
    nodes += list(range(200, 261))
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id long"),
        spark.createDataFrame(edges, "src long, dst long"))
    assert {r["id"]: r["component"] for r in got.collect()} == brute_components(nodes, edges)


def test_star_edges_connect_groups_without_all_pairs(spark):
    memberships = spark.createDataFrame(
        [("d1", 5), ("d1", 3), ("d1", 9), ("d1", 9), ("d2", 9), ("d2", 12), ("d3", 7)],
        "doc string, event long")
    edges = sorted(tuple(r) for r in star_edges(memberships, "doc", "event").collect())
    assert edges == [(5, 3), (9, 3), (12, 9)]


def test_story_clusters_match_union_find(spark):
    import duckdb
    from newsindex.plans.mentions import MENTIONS_IN_RANGE
    root = data_dir("sf0.01")
    con = duckdb.connect()
    pairs = con.execute(
        f"SELECT DISTINCT event_id, mention_identifier FROM read_parquet('{root}/event_mentions.parquet') "
        f"WHERE {MENTIONS_IN_RANGE} AND mention_type = '1'").fetchall()
    nodes = {e for e, _ in pairs}
    first, edges = {}, []
    for e, d in pairs:
        if d in first:
            edges.append((e, first[d]))
        else:
            first[d] = e
    comp = brute_components(nodes, edges)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r["event_id"]: (r["story_id"], r["story_size"]) for r in story_clusters(spark, root).collect()}
    assert got == {e: (comp[e], sizes[comp[e]]) for e in nodes}


def brute_pagerank(nodes, weights, damping=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), x in weights.items():
        w[idx[a], idx[b]] += x
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(5000):
        has = out > 0
        incoming = (r[has, None] * w[has] / out[has, None]).sum(0)
        nxt = (1 - damping) / n + damping * (incoming + r[~has].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            return dict(zip(nodes, nxt))
        r = nxt
    return dict(zip(nodes, r))


def test_pagerank_small_graph_with_dangling_nodes(spark):
    weights = {("a", "b"): 2.0, ("b", "c"): 1.0, ("c", "a"): 1.0, ("a", "d"): 1.0, ("e", "a"): 3.0}
    nodes = ["a", "b", "c", "d", "e", "f"]  # d and f have no out-edges
    got = pagerank(spark.createDataFrame([(n,) for n in nodes], "id string"),
                   spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()],
                                         "src string, dst string, weight double"))
    ranks = {r["id"]: r["rank"] for r in got.collect()}
    want = brute_pagerank(nodes, weights)
    assert abs(sum(ranks.values()) - 1) < 1e-12
    assert all(abs(ranks[k] - want[k]) < 1e-12 for k in nodes)


def test_country_pagerank_matches_power_iteration(spark):
    import duckdb
    from newsindex.plans.events import EVENTS_IN_RANGE
    root = data_dir("sf0.01")
    rows = duckdb.connect().execute(
        f"SELECT actor1_country, actor2_country FROM read_parquet('{root}/news_events.parquet') "
        f"WHERE {EVENTS_IN_RANGE}").fetchall()
    nodes = sorted({x for r in rows for x in r if x is not None})
    weights = {}
    for a, b in rows:
        if a is not None and b is not None and a != b:
            weights[(a, b)] = weights.get((a, b), 0.0) + 1.0
    want = brute_pagerank(nodes, weights)
    got = {r["country"]: r["rank"] for r in country_pagerank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[k] - want[k]) for k in nodes) < 1e-12


def _outbreaks(rows, max_km=50.0, max_days=3):
    """Smallest event reachable from each, by comparing all pairs."""
    ids, lat, lon, day = (np.array(x) for x in zip(*rows))
    a, b = np.radians(lat), np.radians(lon)
    half = np.sin((a[:, None] - a) / 2) ** 2 + np.cos(a[:, None]) * np.cos(a) * np.sin((b[:, None] - b) / 2) ** 2
    near = (2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1))) <= max_km) & (abs(day[:, None] - day) <= max_days)
    label = ids.copy()
    while True:
        least = np.where(near, label, ids.max()).min(axis=1)
        if (least == label).all():
            return {int(i): (int(x), int((label == x).sum())) for i, x in zip(ids, label)}
        label = least


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_outbreaks_equal_all_pairs(spark, tables):
    root = data_dir(tables)
    rows = load_events(spark, root).where("quad_class = '4'").selectExpr(
        "event_id", "try_cast(trim(action_geo_lat) AS double) lat", "try_cast(trim(action_geo_lon) AS double) lon",
        "CASE WHEN event_day RLIKE '^[0-9]{8}$' THEN datediff(try_to_date(event_day, 'yyyyMMdd'), DATE '1970-01-01') END day").where(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND day IS NOT NULL").distinct().collect()
    for km, days in ((50.0, 3), (400.0, 10)):
        got = conflict_outbreaks(spark, root, max_km=km, max_days=days).collect()
        assert {r["event_id"]: (r["outbreak_id"], r["outbreak_size"]) for r in got} == _outbreaks(rows, km, days)


def test_outbreaks_reach_over_the_poles_and_the_date_line(spark, scratch_dir):
    # Places made up for this test.
    places = [(1, 10.0, 179.9), (2, 10.0, -179.9), (3, 89.9, 0.0), (4, 89.9, 180.0), (5, -89.95, 20.0), (6, -89.95, -100.0), (7, 10.0, 0.0)]
    columns = {c: None for c in EVENTS.columns} | {"quad_class": "4", "event_day": "20210504", "source_file": "events/2021/05/04/1.export.CSV"}
    schema = ", ".join(f"{c} {'long' if c == 'event_id' else 'string'}" for c in columns)
    spark.createDataFrame([tuple((columns | {"event_id": i, "action_geo_lat": str(a), "action_geo_lon": str(b)}).values())
                           for i, a, b in places], schema).write.parquet(f"{scratch_dir}/news_events.parquet")
    got = {r["event_id"]: r["outbreak_id"] for r in conflict_outbreaks(spark, scratch_dir).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7}
