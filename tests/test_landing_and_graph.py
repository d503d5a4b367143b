"""Landing-file classification and connected components on small inputs.

The file bodies below are made up for the tests, including deliberately
broken JSON.
"""

from __future__ import annotations

import datetime as dt

from tidemark.operators.components import connected_components, star_edges


def _files(spark, bodies):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"f{i}", ent, t0 + dt.timedelta(minutes=i), body) for i, (ent, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, entity string, landed_at timestamp, body string")


def test_components_match_union_find(spark):
    members = [(f"n{i}", f"k{i // 3}") for i in range(30)] + [("n2", "k5"), ("n29", "k0"), ("x", "lonely")]
    df = spark.createDataFrame(members, "node string, key string")
    comps = {r.node: r.component for r in connected_components(star_edges(df)).collect()}
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a

    by_key = {}
    for n, k in members:
        by_key.setdefault(k, []).append(n)
    for ns in by_key.values():
        for n in ns[1:]:
            ra, rb = find(ns[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n, _ in members:
        groups.setdefault(find(n), set()).add(n)
    want = {n: min(g) for g in groups.values() if len(g) > 1 for n in g}
    assert comps == want
