"""Queries on customers, products and stores over time, against plain-Python
versions that follow their definitions directly, on whole small tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata
from collections import Counter, defaultdict, deque

import duckdb
import numpy as np
import pytest

from basketlens import jobs
from basketlens.operators import variants, visits
from basketlens.operators.baskets import PRODUCT_COOCCURRENCE_SQL
from basketlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from basketlens.operators.profit import PROFIT_REPORT_SQL
from tests.compare import assert_same_rows, duck_rows

FOLDERS = ["sf0.001", "odd"]
LINES = "transaction_id string, datetime timestamp_ntz, customer_id string, product_id string, category string, store string, quantity double, source_name string, line_no long"


def tables(data_root: str, folder: str, *names: str) -> dict[str, str]:
    return {n: os.path.join(data_root, folder, f"{n}.parquet") for n in ("purchase_lines", *names)}


def clean(data_root: str, folder: str) -> list[dict]:
    cols, rows = duck_rows(CLEAN_TRANSACTIONS_SQL, tables(data_root, folder))
    return [dict(zip(cols, r)) for r in rows]


@pytest.mark.parametrize("folder", FOLDERS)
def test_returns_take_the_oldest_units(spark, data_root, folder):
    lines = {(r["source_name"], r["line_no"]): r for r in clean(data_root, folder)}
    goods = defaultdict(list)
    for key, r in lines.items():
        goods[r["customer_id"], r["product_id"]].append((r["datetime"], r["quantity"] < 0, *key, round(r["quantity"] * 1000)))
    want = set()
    for events in goods.values():
        stock: deque = deque()
        for when, is_return, source, line, units in sorted(events):
            if units > 0:
                stock.append([units, source, line, when])
            left, position = -units, 0
            while left > 0:
                position += 1
                if not stock:
                    want.add((source, line, position, None, None, left / 1000, None))
                    break
                taken = min(left, stock[0][0])
                want.add((source, line, position, *stock[0][1:3], taken / 1000, (when.date() - stock[0][3].date()).days))
                left, stock[0][0] = left - taken, stock[0][0] - taken
                if not stock[0][0]:
                    stock.popleft()
    got = [tuple(r) for r in jobs.return_matches(spark, os.path.join(data_root, folder)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_returns_split_over_purchases(spark):
    """Purchases and returns made up for this test, all of one customer and product."""
    units = [3.0, -1.0, 0.5, -4.0, 2.0, 0.0, -1.5, -1.0]
    rows = [("T", dt.datetime(2025, 1, 1 + i), "C", "P", "c", "s", q, "f", i) for i, q in enumerate(units)]
    from basketlens.operators.returns import match_returns

    got = [tuple(r)[1:3] + tuple(r)[4:] for r in match_returns(spark.createDataFrame(rows, LINES)).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 1, 0, 1.0, 1), (3, 1, 0, 2.0, 3), (3, 2, 2, 0.5, 1), (3, 3, None, 1.5, None), (6, 1, 4, 1.5, 2), (7, 1, 4, 0.5, 3), (7, 2, None, 0.5, None)], key=str
    )
    assert match_returns(spark.createDataFrame([], LINES)).count() == 0


def fold(text: str) -> str:
    return " ".join("".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c)).split())


def one_edit(a: str, b: str) -> bool:
    if a == b or min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return a == b
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    changed = a[at : at + (len(a) >= len(b))] + b[at : at + (len(b) >= len(a))]
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :] and not any(c.isdigit() for c in changed)


def standards(lines: Counter) -> dict[str, tuple[int, str]]:
    group = {t: t for t in lines}
    for a in lines:
        for b in lines:
            if group[a] != group[b] and one_edit(fold(a), fold(b)):
                group = {t: group[a] if g == group[b] else g for t, g in group.items()}
    best = {g: min((-lines[t], t) for t in lines if group[t] == g)[1] for g in set(group.values())}
    return {t: (lines[t], best[group[t]]) for t in lines}


@pytest.mark.parametrize("folder", FOLDERS)
def test_name_variants(spark, data_root, folder):
    lines, want = clean(data_root, folder), set()
    for field in ("category", "store"):
        want |= {(field, t, *v) for t, v in standards(Counter(r[field] for r in lines)).items()}
    assert {tuple(r) for r in jobs.name_variants(spark, os.path.join(data_root, folder)).collect()} == want


def test_chains_of_variants_share_a_standard(spark):
    names = ["panadería", "PANADERIA ", "panaderia", "panadera", "pandera", "panderas", "lote 10", "lote 11", "lotes 11", "tea", "ten", "aaaaa", "aaaaaa", "aaaa"]
    rows = [("T", None, "C", "P", name, "s", 1.0, "f", i) for i, name in enumerate(names) for _ in range(1 + i % 3)]
    got = {r.text: (r.lines, r.standard) for r in variants.name_variants(spark.createDataFrame(rows, LINES), ("category",)).collect()}
    assert got == standards(Counter(r[4] for r in rows))
    assert got["panderas"][1] == got["panadería"][1] and got["lote 10"][1] != got["lote 11"][1] == got["lotes 11"][1]
    assert variants.name_variants(spark.createDataFrame([], LINES)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_outlook_is_about_as_good_as_a_plain_forecast(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = jobs.customer_outlook(spark, base).collect()
    lines = [r for r in clean(data_root, folder) if r["customer_id"] != "C0000000000"]
    first_line: dict = {}
    for r in lines:
        key = r["customer_id"], r["transaction_id"]
        first_line[key] = min(first_line.get(key, r["datetime"]), r["datetime"])
    last = max(r["datetime"] for r in lines).date()
    total = Counter(c for c, _ in first_line)
    tested = Counter(c for (c, _), t in first_line.items() if t.date() > last - dt.timedelta(days=28))
    assert {r.customer_id: (r.baskets, r.test_baskets) for r in rows} == {c: (n, tested[c]) for c, n in total.items()}
    assert all((r.test_forecast is None) == (r.baskets == r.test_baskets) for r in rows)
    assert all(math.isfinite(f) and f >= 0 for r in rows for f in (r.next_forecast, r.test_forecast or 0.0))
    error = jobs.customer_outlook_error(spark, base).first()
    length = (last - min(r["datetime"] for r in lines).date()).days + 1 - 28
    known = [r for r in rows if r.test_forecast is not None]
    plain = math.sqrt(np.mean([(28 * (r.baskets - r.test_baskets) / length - r.test_baskets) ** 2 for r in known]))
    assert error.plain_rmse == pytest.approx(plain) and error.rmse <= plain + 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_next_visit_times(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    segments = jobs.customer_segments(spark, base).select("customer_id", "cluster").toPandas()
    con = duckdb.connect()
    con.register("segments", segments)
    con.sql(f"CREATE VIEW purchase_lines AS SELECT * FROM read_parquet('{base}/purchase_lines.parquet')")
    want = con.sql(visits.NEXT_VISIT_TIMES_SQL)
    assert_same_rows(jobs.next_visit_times(spark, base), want.columns, want.fetchall())


def all_divisions(series: np.ndarray) -> list[tuple[int, int]]:
    """The best of every possible division, tried one by one."""
    n = len(series)
    price = 3 * math.log(n) * (np.mean(np.diff(series) ** 2) / 2 if n > 1 else 0.0)
    tried = []
    for cuts in range(2 ** (n - 1)):
        ends = [i + 1 for i in range(n - 1) if cuts >> i & 1] + [n]
        runs = list(zip([0, *ends[:-1]], ends))
        tried.append((sum(np.sum((series[a:b] - series[a:b].mean()) ** 2) + price for a, b in runs), len(runs), [b - a for a, b in runs], runs))
    low = min(t[0] for t in tried)
    return min((t[1:] for t in tried if t[0] <= low + 1e-9 * max(1, low)), key=lambda t: t[:2])[2]


def test_runs_are_the_cheapest_division():
    rng = np.random.default_rng(6)
    series = [rng.integers(0, 3, n).astype(float) for n in range(1, 11) for _ in range(4)]
    series += [np.repeat([2.0, 9.0, 4.0], 4) + rng.normal(0, 0.3, 12) for _ in range(3)] + [np.full(6, 3.0), np.array([0.0, 0, 5, 5, 5])]
    for s in series:
        assert visits.cheapest_runs(s) == all_divisions(s), s
    assert visits.cheapest_runs(series[40]) == [(0, 4), (4, 8), (8, 12)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_traffic_shifts_cover_all_whole_weeks(spark, data_root, folder):
    lines = clean(data_root, folder)
    days = [r["datetime"].date() for r in lines]
    first = min(days) + dt.timedelta(days=-(min(days).weekday() + 1) % 7)
    weeks = ((max(days) - first).days + 1) // 7
    baskets = defaultdict(set)
    for r in lines:
        week = (r["datetime"].date() - first).days // 7
        if 0 <= week < weeks:
            baskets[r["store"], week].add(r["transaction_id"])
    want = {}
    for store in {s for s, _ in baskets}:
        series, before = np.array([float(len(baskets[store, w])) if (store, w) in baskets else 0.0 for w in range(weeks)]), None
        for a, b in visits.cheapest_runs(series):
            mean = series[a:b].mean()
            want[store, first + dt.timedelta(days=7 * a)] = (b - a, mean, None if before is None else mean - before)
            before = mean
    got = {(r.store, r.start_week): (r.weeks, r.mean_transactions, r.change) for r in jobs.traffic_shifts(spark, os.path.join(data_root, folder)).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:2] == pytest.approx(row[:2]) and (row[2] is None) == (got[key][2] is None or math.isnan(got[key][2])), key


@pytest.mark.parametrize("folder", FOLDERS)
def test_influence_solves_the_walk(spark, data_root, folder):
    _, pairs = duck_rows(f"SELECT product_id, other_id, score FROM ({PRODUCT_COOCCURRENCE_SQL})", tables(data_root, folder))
    products = sorted({r["product_id"] for r in clean(data_root, folder)})
    place = {p: i for i, p in enumerate(products)}
    step = np.zeros((len(products), len(products)))
    for a, b, score in pairs:
        step[place[a], place[b]] = score
    partners, total = (step > 0).sum(axis=1), step.sum(axis=1)
    walk = np.where(total[:, None] > 0, 0.85 * step / np.maximum(total, 1)[:, None] + 0.15 / len(products), 1 / len(products))
    shares = np.linalg.solve(walk.T - np.eye(len(products)) + 1, np.ones(len(products)))
    got = {r.product_id: (r.partners, r.influence) for r in jobs.product_influence(spark, os.path.join(data_root, folder)).collect()}
    assert got.keys() == place.keys()
    for p, i in place.items():
        assert got[p][0] == partners[i] and got[p][1] == pytest.approx(shares[i], rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_profit_report(spark, data_root, folder):
    cols, rows = duck_rows(PROFIT_REPORT_SQL, tables(data_root, folder, "product_prices"))
    assert_same_rows(jobs.profit_report(spark, os.path.join(data_root, folder)), cols, rows, abs_=1e-6)


def test_latent_recommendations_are_new_and_better_than_chance(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    bought = {(r["customer_id"], r["product_id"]) for r in clean(data_root, "sf0.001")}
    customers, products = {c for c, _ in bought}, {p for _, p in bought}
    got = defaultdict(list)
    for r in jobs.latent_factor_recommendations(spark, base).orderBy("customer_id", "rank").collect():
        got[r.customer_id].append((r.rank, r.recommended_id))
    own = Counter(c for c, _ in bought)
    for c in customers:
        assert [k for k, _ in got[c]] == list(range(1, 1 + min(5, len(products) - own[c])))
        assert not {(c, p) for _, p in got[c]} & bought
    figures = jobs.latent_factor_backtest(spark, base).first()
    assert figures.precision > figures.new_products / figures.customers / len(products)
