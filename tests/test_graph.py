"""Dependency-graph jobs against plain-Python graph algorithms on the same edges."""

from __future__ import annotations

import collections
import random

import duckdb
import pytest

from tableshift.operators import graph
from tableshift.plans import catalog
from tableshift.session import new_work_dir
from tableshift.sources import tables


def _edges(data_dir, scoped):
    con = duckdb.connect()
    scope = (
        "and a.schema_name in (select schema_name from read_parquet('{d}/schema_registry.parquet') "
        "where active = 1) and b.schema_name in (select schema_name from "
        "read_parquet('{d}/schema_registry.parquet') where active = 1)"
    ).format(d=data_dir) if scoped else ""
    rows = con.execute(f"""
        select distinct d.object_id, d.ref_object_id
        from read_parquet('{data_dir}/object_depends.parquet') d
        join read_parquet('{data_dir}/catalog_objects.parquet') a on a.object_id = d.object_id
        join read_parquet('{data_dir}/catalog_objects.parquet') b on b.object_id = d.ref_object_id
        where d.deptype = 'n' and d.object_id <> d.ref_object_id
          and a.kind in ('view', 'matview') and b.kind in ('view', 'matview') {scope}
    """).fetchall()
    nodes = con.execute(f"""
        select object_id from read_parquet('{data_dir}/catalog_objects.parquet') a
        where kind in ('view', 'matview') {scope.replace('and b.schema_name', 'and a.schema_name') if scoped else ''}
    """).fetchall()
    return [n for (n,) in nodes], rows


def _tarjan(nodes, edges):
    out = collections.defaultdict(list)
    for dep, ref in edges:
        out[ref].append(dep)
    index, low, on, stack, comps, counter = {}, {}, set(), [], [], [0]

    def visit(v):
        work = [(v, iter(out[v]))]
        index[v] = low[v] = counter[0]; counter[0] += 1; stack.append(v); on.add(v)
        while work:
            node, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]; counter[0] += 1; stack.append(w); on.add(w)
                    work.append((w, iter(out[w])))
                    advanced = True
                    break
                if w in on:
                    low[node] = min(low[node], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[node])
            if low[node] == index[node]:
                comp = []
                while True:
                    w = stack.pop(); on.discard(w); comp.append(w)
                    if w == node:
                        break
                comps.append(comp)

    for v in nodes:
        if v not in index:
            visit(v)
    return comps


def test_dependency_cycles_match_tarjan(spark, sf001):
    nodes, edges = _edges(sf001, scoped=False)
    want = {}
    for comp in _tarjan(nodes, edges):
        if len(comp) >= 2:
            for v in comp:
                want[v] = (min(comp), len(comp))
    got = {r.object_id: (r.group_id, r.group_size) for r in catalog.dependency_cycles(spark, sf001).collect()}
    assert got == want


def _longest_depths(nodes, edges):
    preds = collections.defaultdict(set)
    succ = collections.defaultdict(set)
    node_set = set(nodes)
    for dep, ref in edges:
        if dep in node_set and ref in node_set:
            preds[dep].add(ref)
            succ[ref].add(dep)
    depth, pending = {}, {n: len(preds[n]) for n in node_set}
    frontier = [n for n in node_set if pending[n] == 0]
    d = 0
    while frontier:
        nxt = []
        for n in frontier:
            depth[n] = d
            for m in succ[n]:
                pending[m] -= 1
                if pending[m] == 0:
                    nxt.append(m)
        frontier, d = nxt, d + 1
    return depth


def test_view_build_order_matches_peeling(spark, sf001):
    nodes, edges = _edges(sf001, scoped=True)
    depth = _longest_depths(nodes, edges)
    rows = catalog.view_build_order(spark, sf001).collect()
    assert {r.object_id: r.depth for r in rows} == depth
    positions = {r.object_id: r.position for r in rows}
    assert sorted(positions.values()) == list(range(1, len(rows) + 1))
    expected_order = sorted(depth, key=lambda n: (depth[n], n))
    assert [n for n, _ in sorted(positions.items(), key=lambda kv: kv[1])] == expected_order
    for dep, ref in edges:
        if dep in positions and ref in positions:
            assert positions[ref] < positions[dep]


def test_downstream_impact_matches_bfs(spark, sf001):
    con = duckdb.connect()
    edges = con.execute(f"""
        select distinct object_id, ref_object_id from read_parquet('{sf001}/object_depends.parquet')
        where deptype = 'n' and object_id <> ref_object_id""").fetchall()
    out = collections.defaultdict(set)
    for dep, ref in edges:
        out[ref].add(dep)
    seed = catalog.most_read_object(spark.read.parquet(f"{sf001}/object_depends.parquet"))
    dist, frontier, d = {seed: 0}, [seed], 0
    while frontier:
        d += 1
        nxt = []
        for n in frontier:
            for m in out[n]:
                if m not in dist:
                    dist[m] = d
                    nxt.append(m)
        frontier = nxt
    del dist[seed]
    got = {r.object_id: r.distance for r in catalog.downstream_impact(spark, sf001, seed).collect()}
    assert got == dist


@pytest.mark.parametrize("case", ["diamond", "chain", "cycle"])
def test_small_graphs(spark, case):
    # Made-up graphs: an isolated view, a chain of six, a diamond, a repeated edge, a
    # self-edge and a two-node cycle.
    shapes = {
        "diamond": [(2, 1), (3, 1), (4, 2), (4, 3), (4, 3)],
        "chain": [(i + 1, i) for i in range(1, 6)],
        "cycle": [(2, 1), (1, 2), (3, 2), (5, 5)],
    }
    edges = spark.createDataFrame(
        [(d, r, "n") for d, r in shapes[case]], "object_id bigint, ref_object_id bigint, deptype string"
    )
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "id bigint")
    ordered, blocked = graph.build_order(nodes, graph.normal_edges(edges))
    depth = {r.id: r.depth for r in ordered.collect()}
    if case == "diamond":
        assert depth == {1: 0, 2: 1, 3: 1, 4: 2, 5: 0, 6: 0, 7: 0}
    elif case == "chain":
        assert depth == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 0}
    else:
        assert {r.id for r in blocked.collect()} == {1, 2, 3}
        groups = graph.strongly_connected(nodes, graph.normal_edges(edges)).collect()
        assert {(r.id, r.group_id, r.group_size) for r in groups} == {(1, 1, 2), (2, 1, 2)}


@pytest.fixture
def stages(monkeypatch):
    """Counts the stages that graph jobs write."""
    count, write = [0], graph.materialize

    def counted(*args, **kwargs):
        count[0] += 1
        return write(*args, **kwargs)

    monkeypatch.setattr(graph, "materialize", counted)
    return count


def test_long_chains_take_few_rounds(spark, stages):
    # Two chains of 1,000 views that meet, a shortcut, and a chain behind a cycle of three.
    edges = [(i + 1, i) for i in range(1, 1000)] + [(i + 1, i) for i in range(1001, 2000)]
    edges += [(3000, 1000), (3000, 2000), (3001, 3000), (3001, 5), (1500, 400)]
    edges += [(4001, 4000), (4002, 4001), (4000, 4002)] + [(i + 1, i) for i in range(4002, 4100)]
    ids = sorted({i for e in edges for i in e} | {9000})
    nodes = spark.createDataFrame([(i,) for i in ids], "id bigint")
    ordered, blocked = graph.depths(nodes, spark.createDataFrame(edges, "dep bigint, ref bigint"))
    assert {r.id: r.depth for r in ordered.collect()} == _longest_depths(ids, edges)
    assert {r.id for r in blocked.collect()} == set(range(4000, 4101))
    assert stages[0] <= 16


@pytest.mark.parametrize("seed", [1, 3])
def test_random_graphs_match_plain_python(spark, seed):
    draw = random.Random(seed)
    ids = draw.sample(range(1, 500), 60)
    edges = sorted({(draw.choice(ids), draw.choice(ids)) for _ in range(40 + 25 * seed)})
    edges = [(a, b) for a, b in edges if a != b]
    nodes = spark.createDataFrame([(i,) for i in ids], "id bigint")
    frame = spark.createDataFrame(edges, "dep bigint, ref bigint")
    ordered, blocked = graph.depths(nodes, frame)
    depth = _longest_depths(ids, edges)
    assert {r.id: r.depth for r in ordered.collect()} == depth
    assert {r.id for r in blocked.collect()} == set(ids) - set(depth)
    want = {v: (min(c), len(c)) for c in _tarjan(ids, edges) if len(c) > 1 for v in c}
    assert {r.id: (r.group_id, r.group_size) for r in graph.strongly_connected(nodes, frame).collect()} == want


def test_cycles_in_a_row_are_found_together(spark, stages):
    # Fifteen cycles of three, each reading the one before, with a chain of 120 views in front and behind.
    edges = [(3 * c + 1000 + (i + 1) % 3, 3 * c + 1000 + i) for c in range(15) for i in range(3)]
    edges += [(3 * c + 1000, 3 * c + 997) for c in range(1, 15)]
    edges += [(i + 1, i) for i in range(1, 120)] + [(1000, 120), (2000, 1044)] + [(i + 1, i) for i in range(2000, 2120)]
    nodes = spark.createDataFrame([(i,) for i in {i for e in edges for i in e}], "id bigint")
    found = graph.strongly_connected(nodes, spark.createDataFrame(edges, "dep bigint, ref bigint")).collect()
    assert {(r.id, r.group_id, r.group_size) for r in found} == {
        (3 * c + 1000 + i, 3 * c + 1000, 3) for c in range(15) for i in range(3)
    }
    assert stages[0] < 120, stages


def test_long_searches_keep_their_distances(spark):
    edges = [(i + 1, i) for i in range(1, 40)] + [(30, 2), (1, 40)]
    found = graph.reachable_from(spark.createDataFrame(edges, "dep bigint, ref bigint"), 1).collect()
    want = {i: i - 1 if i < 30 else i - 28 for i in range(2, 41)}
    assert {r.id: r.distance for r in found} == want and len(found) == len(want)


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[root(n)].append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_groups_match_union_find(spark):
    # A long chain numbered against its direction, two small groups, a self link, repeated
    # and reversed links, and a node without links.
    chain = [(i, i + 1) for i in range(200, 260)][::-1]
    links = chain + [(5, 7), (7, 5), (7, 9), (9, 9), (11, 12), (12, 11), (11, 12)]
    nodes = sorted({n for pair in links for n in pair} | {42})
    got = graph.connected_groups(
        spark.createDataFrame([(n,) for n in nodes], "id bigint"),
        spark.createDataFrame(links, "a bigint, b bigint"),
    )
    assert {r.id: r.group_id for r in got.collect()} == _union_find(nodes, links)


def test_schema_move_groups_on_small_tables(spark, tmp_path):
    objects = [
        (1, "sales", "v1", "view"), (2, "sales", "t1", "table"), (3, "geo", "v2", "view"),
        (4, "hr", "v3", "view"), (5, "Sales", "v4", "view"), (6, "hr ", "v5", "view"),
        (7, "tmp", "v6", "view"),
    ]
    depends = [
        (1, 2, "n"), (1, 3, "n"), (1, 3, "n"),  # sales reads geo, once after repeats
        (3, 3, "n"),                            # a self edge ties nothing
        (4, 5, "a"),                            # not a normal dependency
        (5, 6, "n"),                            # 'Sales' and 'hr ' differ from 'sales' and 'hr'
        (7, 99, "n"),                           # reads an object missing from the export
    ]
    registry = [
        (1, "db", "sales", 1), (2, "db", "geo", 1), (3, "db", "hr", 0), (4, "db", "Sales", None),
        (5, "db", "fresh", 1),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(objects, "object_id bigint, schema_name string, object_name string, kind string") \
        .write.parquet(f"{folder}/catalog_objects.parquet")
    spark.createDataFrame(depends, "object_id bigint, ref_object_id bigint, deptype string") \
        .write.parquet(f"{folder}/object_depends.parquet")
    spark.createDataFrame(registry, "id int, database_name string, schema_name string, active int") \
        .write.parquet(f"{folder}/schema_registry.parquet")
    rows = {r.schema_name: r for r in catalog.schema_move_groups(spark, folder).collect()}
    assert sorted(rows) == ["Sales", "fresh", "geo", "hr", "hr ", "sales", "tmp"]
    assert (rows["sales"].group_id, rows["geo"].group_id, rows["sales"].group_size) == ("geo", "geo", 2)
    assert rows["sales"].group_in_scope == 2 and rows["sales"].reads_schemas == 1
    assert rows["geo"].read_by_schemas == 1 and rows["geo"].reads_schemas == 0
    assert (rows["Sales"].group_id, rows["hr "].group_id, rows["Sales"].group_in_scope) == ("Sales", "Sales", 0)
    assert rows["hr"].group_size == 1 and not rows["hr"].in_scope
    assert rows["fresh"].in_scope and rows["fresh"].group_size == 1
    assert rows["tmp"].group_size == 1 and rows["tmp"].reads_schemas == 0


def test_views_left_out_are_all_others_and_read_one_another(spark, sf001):
    table = f"{new_work_dir(spark, 'test')}/left_out"
    placed = {r.object_id for r in catalog.view_build_order(spark, sf001, table).collect()}
    left = {r.object_id for r in catalog.views_without_build_order(spark, sf001).collect()}
    assert left == {r.object_id for r in tables.read_table(spark, table).collect()}
    scope = catalog._scoped_views(spark, sf001)
    assert not placed & left and placed | left == {r.id for r in scope.collect()}
    edges = graph.normal_edges(spark.read.parquet(f"{sf001}/object_depends.parquet")).collect()
    assert left and {e.dep for e in edges if e.dep in left and e.ref in left} == left
