"""Linked clusters equal a brute-force union-find over the same rows."""

from __future__ import annotations

from tests.fixtures import golden_tables
from tieout.operators.clusters import connected_labels
from tieout.plans.analytics import linked_transaction_clusters
from tieout.plans.reconcile import Reconciliation


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for node, keys in rows:
        find(node)
        for k in keys:
            if k is not None:
                by_key.setdefault(k, []).append(node)
    for members in by_key.values():
        for other in members[1:]:
            union(members[0], other)
    comps = {}
    for node, _ in rows:
        comps.setdefault(find(node), []).append(node)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


def test_clusters_match_union_find(spark):
    r = Reconciliation(golden_tables(spark), bank="BankA")
    rows = []
    for side, df in (("network", r.network_rows), ("ledger", r.ledger_rows)):
        for x in df.collect():
            keys = [None, None]
            if x.last_four is not None:
                keys = [("p", x.business_date, x.last_four, x.amount, x.local_time),
                        ("r", x.business_date, x.program, x.last_four, x.stan)]
            rows.append(((side, x.file_name, x.line_no), keys))
    want = {n: (f"{m[0]}|{m[1]}|{m[2]}", size) for n, (m, size) in _brute_force(rows).items()}
    got = {(x.side, x.file_name, x.line_no): (x.cluster_id, x.cluster_size)
           for x in linked_transaction_clusters(r).collect()}
    assert got == want
    assert max(size for _, size in got.values()) > 1


def test_a_chain_of_a_hundred_links_is_one_cluster(spark):
    rows = [(i, i // 2, (i + 1) // 2) for i in range(101)]
    nodes = spark.createDataFrame(rows, "id long, a long, b long")
    assert {r.label for r in connected_labels(nodes, "id", ["a", "b"]).collect()} == {0}
