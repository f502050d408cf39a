"""Graph and learning jobs against brute-force versions and held-out accuracy."""

import json
import re

import pyarrow.parquet as pq
import pytest

from keyflow.plans import graphs

HANDLE = re.compile(r"@([A-Za-z0-9_]+)")


def _posts(root):
    for v in pq.read_table(f"{root}/post_log.parquet", columns=["value"]).column("value").to_pylist():
        yield json.loads(v.decode("utf-8"))


def _brute_pagerank(root, d=0.85, iters=500):
    edges, nodes = set(), set()
    for p in _posts(root):
        user, text = p.get("User") or {}, p.get("Text")
        name = user.get("ScreenName")
        if name is None or text is None:
            continue
        src = name.lower()
        nodes.add(src)
        for h in HANDLE.findall(text):
            dst = h.lower()
            nodes.add(dst)
            if dst != src:
                edges.add((src, dst))
    n = len(nodes)
    out = {v: 0 for v in nodes}
    for s, _ in edges:
        out[s] += 1
    rank = {v: 1 / n for v in nodes}
    for _ in range(iters):
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for s, t in edges:
            new[t] += d * rank[s] / out[s]
        rank = new
    indeg = {v: 0 for v in nodes}
    for _, t in edges:
        indeg[t] += 1
    return rank, indeg, out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mention_rank_matches_power_iteration(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rank, indeg, out = _brute_pagerank(root)
    got = {r["handle"]: r for r in graphs.mention_rank(spark, root).collect()}
    assert set(got) == set(rank)
    assert abs(sum(r["rank"] for r in got.values()) - 1) < 1e-9
    for v, r in got.items():
        assert abs(r["rank"] - rank[v]) < 1e-9
        assert r["in_degree"] == indeg[v] and r["out_degree"] == out[v]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_communities_match_union_find(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in _posts(root):
        tags = sorted({e.get("Text") for e in (p.get("HashtagEntities") or []) if e and e.get("Text") is not None})
        for t in tags:
            parent.setdefault(t, t)
        for t in tags[1:]:
            a, b = find(tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for t in parent:
        members.setdefault(find(t), []).append(t)
    expected = {t: (min(ms, key=lambda s: s.encode("utf-8")), len(ms)) for ms in members.values() for t in ms}
    got = {r["tag"]: (r["community"], r["community_size"]) for r in graphs.hashtag_communities(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_language_classifier_beats_threshold(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    rows = graphs.post_language_classifier(spark, root).collect()
    assert rows
    ids = [r["post_id"] for r in rows]
    assert len(ids) == len(set(ids)) and all(i % 5 == 0 for i in ids)
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)
    accuracy = sum(r["lang"] == r["predicted_lang"] for r in rows) / len(rows)
    assert accuracy >= 0.75


def test_recommendations_exclude_used_tags(spark, data_root):
    root = f"{data_root}/sf0.01"
    used = set()
    for p in _posts(root):
        name = (p.get("User") or {}).get("Name")
        for e in p.get("HashtagEntities") or []:
            if name is not None and e and e.get("Text") is not None:
                used.add((name, e["Text"]))
    rows = graphs.hashtag_recommendation(spark, root, 5).collect()
    assert rows
    assert not any((r["user_name"], r["tag"]) in used for r in rows)
    per_user = {}
    for r in rows:
        per_user.setdefault(r["user_name"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in per_user.values())


def test_recommendations_widen_for_heavy_users(spark):
    """A user who has used nearly every item still gets every item left unused,
    found by widening requests; every user is covered and nothing used is
    recommended. Usage counts are made up."""
    from pyspark.sql import functions as F

    from keyflow.operators.learning import recommend_unused

    rows = [("heavy", f"t{i}", 3) for i in range(28)]
    rows += [(f"u{j}", f"t{(j * 7 + i) % 30}", 1 + i % 2) for j in range(12) for i in range(4)]
    usage = spark.createDataFrame(rows, "user string, item string, n long")
    got = {(r["user"], r["item"], r["rank"]) for r in recommend_unused(usage, 3).collect()}
    users = {r[0] for r in rows}
    assert {u for u, _, _ in got} == users
    heavy = sorted((r for r in got if r[0] == "heavy"), key=lambda r: r[2])
    assert {r[1] for r in heavy} <= {"t28", "t29"} and len(heavy) == 2
    used = {(u, t) for u, t, _ in rows}
    assert not any((u, t) in used for u, t, _ in got)
