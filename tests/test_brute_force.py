"""Queries without a single SQL statement, checked against plain-Python
brute-force versions computed from the reference SQL's rows: k-means
segments (30 full rounds, no early stop) and FP-Growth itemsets and rules
(level-wise counting over every basket)."""

from __future__ import annotations

import math
import os
from itertools import combinations

import numpy as np
import pytest

from basketlens import jobs
from basketlens.operators import baskets, segments
from tests.compare import duck_rows

FOLDERS = ["sf0.001", "odd"]


def _tables(data_root: str, folder: str) -> dict[str, str]:
    return {"purchase_lines": os.path.join(data_root, folder, "purchase_lines.parquet")}


def _lloyd(ids: list[str], points: np.ndarray, k: int = 3, rounds: int = 30) -> dict[str, int]:
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    k = min(k, len(ids))
    cents = points[order[:k]].copy()
    for r in range(rounds):
        dist = np.sqrt(((points[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2))
        assign = dist.argmin(axis=1)
        if r == rounds - 1:
            break
        for c in range(k):
            members = points[assign == c]
            if len(members):
                cents[c] = members.mean(axis=0)
    return {ids[i]: int(assign[i]) + 1 for i in range(len(ids))}


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_segments_match_lloyd(spark, data_root, folder):
    cols, rows = duck_rows(segments.MINMAX_FEATURES_SQL, _tables(data_root, folder))
    ids = [r[cols.index("customer_id")] for r in rows]
    points = np.array([[float(r[cols.index(f)]) for f in segments.FEATURES] for r in rows])
    want = _lloyd(ids, points)
    got = {r["customer_id"]: r["cluster"] for r in jobs.customer_segments(spark, os.path.join(data_root, folder)).collect()}
    assert got == want


def _baskets(data_root: str, folder: str) -> list[frozenset]:
    _, rows = duck_rows(baskets.MULTI_ITEM_BASKETS_SQL, _tables(data_root, folder))
    return [frozenset(items) for _, items in rows]


def _frequent(bs: list[frozenset], min_support: float = 0.02) -> dict[frozenset, int]:
    need = math.ceil(min_support * len(bs))
    counts: dict[frozenset, int] = {}
    for b in bs:
        for item in b:
            key = frozenset([item])
            counts[key] = counts.get(key, 0) + 1
    level = {s: c for s, c in counts.items() if c >= need}
    found = dict(level)
    size = 1
    while level:
        size += 1
        items = sorted({i for s in level for i in s})
        candidates = [
            frozenset(c)
            for c in combinations(items, size)
            if all(frozenset(sub) in level for sub in combinations(c, size - 1))
        ]
        level = {}
        for cand in candidates:
            n = sum(1 for b in bs if cand <= b)
            if n >= need:
                level[cand] = n
        found.update(level)
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_itemsets_match_level_wise_count(spark, data_root, folder):
    want = _frequent(_baskets(data_root, folder))
    got = {frozenset(r["items"]): r["freq"] for r in jobs.frequent_itemsets(spark, os.path.join(data_root, folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_association_rules_match_frequent_sets(spark, data_root, folder):
    bs = _baskets(data_root, folder)
    freq = _frequent(bs)
    n = len(bs)
    want = {}
    for itemset, count in freq.items():
        if len(itemset) < 2:
            continue
        for c in itemset:
            ante = itemset - {c}
            conf = count / freq[ante]
            if conf >= 0.1:
                want[(tuple(sorted(ante)), c)] = (conf, conf / (freq[frozenset([c])] / n), count / n)
    got = {
        (tuple(r["antecedent"]), r["consequent"][0]): (r["confidence"], r["lift"], r["support"])
        for r in jobs.association_rules(spark, os.path.join(data_root, folder)).collect()
    }
    assert set(got) == set(want)
    for key, values in want.items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[key], values)), key


@pytest.mark.parametrize("folder", FOLDERS)
def test_segment_labels_match_brute_force(spark, data_root, folder):
    tables = _tables(data_root, folder)
    cols, rows = duck_rows(segments.MINMAX_FEATURES_SQL, tables)
    ids = [r[cols.index("customer_id")] for r in rows]
    clusters = _lloyd(ids, np.array([[float(r[cols.index(f)]) for f in segments.FEATURES] for r in rows]))
    fcols, frows = duck_rows(segments.CUSTOMER_FEATURES_SQL, tables)
    members: dict[int, list[tuple[float, float]]] = {}
    for r in frows:
        cid = clusters[r[fcols.index("customer_id")]]
        members.setdefault(cid, []).append((float(r[fcols.index("total_volume")]), float(r[fcols.index("category_diversity")])))
    want = {}
    for cid, vals in members.items():
        volume = np.array([v for v, _ in vals])
        diversity = np.mean([d for _, d in vals])
        if diversity >= 2 and volume.mean() >= np.percentile(volume, 66):
            want[cid] = "high_value"
        elif diversity >= 2:
            want[cid] = "cross_sell"
        else:
            want[cid] = "occasional"
    got = {r["cluster"]: r["interpretation"] for r in jobs.segment_labels(spark, os.path.join(data_root, folder)).collect()}
    assert got == want
