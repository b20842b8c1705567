"""Hierarchy depth, reporting cycles and cascading orphans against brute force."""

from collections import defaultdict

from keyaudit.operators import cascade, graph
from keyaudit.spec import ForeignKey, TableSpec

# Made-up staff: two tops, a rehire with two managers, a missing manager, a 2-cycle with
# a report under it, a 3-cycle, a self-manager and a chain hanging off a cycle.
STAFF = [
    (1, None), (2, 1), (3, 1), (4, 2), (5, 4), (5, 3), (6, 99), (7, 6),
    (10, 11), (11, 10), (12, 10), (20, 21), (21, 22), (22, 20), (30, 30),
    (40, None), (41, 40), (42, 41), (42, 20), (None, 1), (43, None),
]


def brute_depth(rows):
    nodes = {s for s, _ in rows if s is not None}
    ups = defaultdict(set)
    for s, m in rows:
        if s is not None and m in nodes:
            ups[s].add(m)
    tops = {n for n in nodes if not ups[n]}
    depth = {t: (0, t) for t in tops}
    frontier = set(tops)
    d = 0
    while frontier:
        d += 1
        found = {}
        for n in nodes - set(depth):
            roots = [depth[m][1] for m in ups[n] if m in frontier]
            if roots:
                found[n] = (d, min(roots))
        depth.update(found)
        frontier = set(found)
    return {n: depth.get(n, (None, None)) for n in nodes}


def brute_cycles(rows):
    nodes = {s for s, _ in rows if s is not None}
    ups = defaultdict(set)
    for s, m in rows:
        if s is not None and m in nodes:
            ups[s].add(m)

    def reach(n):
        seen, todo = set(), [n]
        while todo:
            for m in ups[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        return seen

    reached = {n: reach(n) for n in nodes}
    on = {n for n in nodes if n in reached[n]}
    out = {}
    for n in on:
        group = {m for m in on if m in reached[n] and n in reached[m]} | {n}
        out[n] = (min(group), len(group))
    return out


def test_chain_depth(spark):
    df = spark.createDataFrame(STAFF, "staff_id long, manager_id long")
    got = {r.node: (r.depth, r.root_id) for r in graph.chain_depth(df, "staff_id", "manager_id").collect()}
    assert got == brute_depth(STAFF)


def test_cycles(spark):
    df = spark.createDataFrame(STAFF, "staff_id long, manager_id long")
    got = {r.node: (r.cycle_id, r.cycle_size) for r in graph.strongly_connected(df, "staff_id", "manager_id").collect()}
    assert got == brute_cycles(STAFF)


def test_no_cycles(spark):
    df = spark.createDataFrame([(1, None), (2, 1)], "staff_id long, manager_id long")
    assert graph.strongly_connected(df, "staff_id", "manager_id").count() == 0


def brute_cascade(tables, specs):
    live = {name: [True] * len(rows) for name, (_, rows) in tables.items()}

    def values(name, column, only_live):
        cols, rows = tables[name]
        i = cols.index(column)
        return {r[i] for r, ok in zip(rows, live[name]) if r[i] is not None and (ok or not only_live)}

    def passes(spec, only_live):
        cols, rows = tables[spec.name]
        out = []
        for r in rows:
            ok = True
            for fk in spec.foreign_keys:
                v = r[cols.index(fk.column)]
                ok = ok and v is not None and v in values(fk.parent, fk.parent_column, only_live)
            out.append(ok)
        return out

    direct = {s.name: passes(s, False) for s in specs}
    changed = True
    while changed:
        changed = False
        for s in specs:
            new = [a and b for a, b in zip(live[s.name], passes(s, True))]
            if new != live[s.name]:
                live[s.name], changed = new, True
    return {s.name: (len(direct[s.name]), direct[s.name].count(False), live[s.name].count(False)) for s in specs}


def run_cascade(spark, tables, specs):
    frames = {n: spark.createDataFrame(rows, ", ".join(f"{c} long" for c in cols)) for n, (cols, rows) in tables.items()}
    return {r.tableName: (r.n_rows, r.direct_orphan_rows, r.dead_rows) for r in cascade.cascading_orphans(frames, specs).collect()}


def test_cascade_acyclic(spark):
    tables = {
        "depots": (["depot_id"], [(1,), (2,), (None,)]),
        "routes": (["route_no", "depot"], [(10, 1), (11, 9), (12, None), (10, 2)]),
        "shipments": (["shipment_id", "route_no", "depot"], [(100, 10, 1), (101, 11, 1), (102, 12, 2), (103, 10, 3), (None, 10, 1)]),
        "parcels": (["shipment_id"], [(100,), (101,), (101,), (102,), (104,), (None,)]),
    }
    specs = [
        TableSpec("depots"),
        TableSpec("routes", (), (ForeignKey("depot", "depots", "depot_id"),)),
        TableSpec("shipments", (), (ForeignKey("route_no", "routes", "route_no"), ForeignKey("depot", "depots", "depot_id"))),
        TableSpec("parcels", (), (ForeignKey("shipment_id", "shipments", "shipment_id"),)),
    ]
    assert run_cascade(spark, tables, specs) == brute_cascade(tables, specs)


def test_cascade_with_a_cycle(spark):
    tables = {"staff": (["id", "boss"], [(1, 2), (2, 1), (3, 4), (4, 5), (6, 6), (7, 3)])}
    specs = [TableSpec("staff", (), (ForeignKey("boss", "staff", "id"),))]
    assert run_cascade(spark, tables, specs) == brute_cascade(tables, specs)
