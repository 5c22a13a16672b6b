"""Clusters, approximations, history merges and upserts against brute force."""

import os

import pandas as pd

from brewlayer.functions.text import fold_python
from brewlayer.operators.clusters import connected_components, near_duplicate_ids
from brewlayer.operators.cleaning import clean_records
from brewlayer.plans import bronze, common, gold, history
from brewlayer.sources.parquet import read_partitioned, write_partitioned

from .conftest import data_dir, norm


def test_connected_components_match_union_find(spark):
    # Made-up memberships: a long chain, a star, a hub group and loners.
    members = [(f"n{i}", f"g{i}") for i in range(12)] + [(f"n{i + 1}", f"g{i}") for i in range(11)]
    members += [("s0", "hub")] + [(f"s{i}", "hub") for i in range(1, 30)] + [("x", "solo"), ("y", "solo2")]
    df = spark.createDataFrame(members, "node string, group string")
    got = {r.node: r.component for r in connected_components(df, "node", "group").collect()}
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a
    by_group = {}
    for n, g in members:
        by_group.setdefault(g, []).append(n)
    for nodes in by_group.values():
        for other in nodes[1:]:
            ra, rb = find(nodes[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n, _ in members:
        comps.setdefault(find(n), set()).add(n)
    want = {n: min(c) for c in comps.values() for n in c}
    assert got == want


def test_near_duplicates_match_brute_force(spark):
    root = data_dir("odd")
    key, raw = common.snapshot_raw(spark, root)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in near_duplicate_ids(raw).collect()}
    rows = [r for r in raw.collect() if r.id is not None]
    import re

    def place(x):
        return None if x is None else fold_python(x).strip(" ").lower()
    keys = {}
    for r in rows:
        nk = None if r.name is None else re.sub("[^a-z0-9]", "", fold_python(r.name).lower())
        ck, co = place(r.city), place(r.country)
        if nk and ck and co is not None:
            keys.setdefault(("n", nk, ck, co), set()).add(r.id)
        if r.phone is not None:
            keys.setdefault(("p", r.phone), set()).add(r.id)
    adj = {}
    for ids in keys.values():
        for a in ids:
            adj.setdefault(a, set()).update(ids)
    want, seen = {}, set()
    for start in adj:
        if start in seen:
            continue
        comp, todo = set(), [start]
        while todo:
            a = todo.pop()
            if a not in comp:
                comp.add(a)
                todo.extend(adj[a] - comp)
        seen |= comp
        if len(comp) >= 2:
            for a in comp:
                want[a] = (min(comp), len(comp))
    assert got == want


def test_approx_distinct_ids_within_tolerance(spark):
    root = data_dir("sf0.01")
    got = {r.state: r.approx_ids for r in gold.approx_distinct_ids_by_state(spark, root).collect()}
    recs = pd.read_parquet(os.path.join(root, "brewery_records.parquet"))
    recs = recs[recs.id.notna()]
    recs["s"] = recs.state.map(lambda x: None if x is None else fold_python(x).strip(" ").lower())
    exact = recs.groupby(recs.s.fillna("\0")).id.nunique()
    ok = sum(abs(got.get(None if k == "\0" else k, 0) - v) <= 0.05 * v for k, v in exact.items())
    assert ok >= 0.95 * len(exact)


def test_latency_quantiles_within_rank_tolerance(spark):
    root = data_dir("odd")
    got = {r.run_id: r for r in bronze.approx_page_latency_quantiles(spark, root).collect()}
    log = pd.read_parquet(os.path.join(root, "api_pages.parquet")).drop_duplicates("request_id")
    for run, g in log[log.elapsed_ms.notna()].groupby("run_id"):
        values = sorted(g.elapsed_ms)
        n = len(values)
        assert got[run].n == n
        for q, v in ((0.5, got[run].p50), (0.9, got[run].p90), (0.99, got[run].p99)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


def test_upsert_is_idempotent_and_equals_a_rebuild(spark, tmp_path):
    root = data_dir("odd")
    path = str(tmp_path / "silver")
    _, previous = common.snapshot_raw(spark, root, rank=2)
    _, newest = common.snapshot_raw(spark, root, rank=1)
    write_partitioned(clean_records(previous), path)
    history.upsert_silver(path, clean_records(newest))
    once = sorted((norm(tuple(r)) for r in read_partitioned(spark, path).collect()), key=repr)
    stats = history.upsert_silver(path, clean_records(newest))
    twice = sorted((norm(tuple(r)) for r in read_partitioned(spark, path).collect()), key=repr)
    rebuilt = str(tmp_path / "rebuilt")
    write_partitioned(clean_records(newest), rebuilt)
    want = sorted((norm(tuple(r)) for r in read_partitioned(spark, rebuilt).collect()), key=repr)
    assert once == twice == want
    assert stats["partitions_rewritten"] == 0
