"""The replenishment plan against a plain-Python version, on whole small tables
and on a few lines made up here."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from basketlens import jobs
from basketlens.operators import planning
from tests.test_customers_over_time import FOLDERS, clean

WEEK = dt.timedelta(days=7)


def pinball(demand: float, stock: float) -> float:
    return max(0.95 * (demand - stock), 0.05 * (stock - demand))


def plan(lines: list[tuple[str, str, dt.date, float]]) -> dict[tuple, tuple]:
    """Demand, proposal and plain proposal by store, product and week."""
    days = [day for _, _, day, _ in lines]
    first = min(days) + dt.timedelta(days=(6 - min(days).weekday()) % 7)  # the first Sunday
    weeks = [first + i * WEEK for i in range((max(days) - first).days // 7 + 1) if first + i * WEEK + dt.timedelta(days=6) <= max(days)]
    sales: dict[tuple, dict] = defaultdict(lambda: defaultdict(float))
    for store, product, day, quantity in lines:
        sunday = day - dt.timedelta(days=(day.weekday() + 1) % 7)
        if sunday in weeks:
            sales[store, product][sunday] += max(quantity, 0)

    def stock(sold, past, rank):
        return sorted((sold.get(w, 0.0) for w in past), reverse=True)[max(0, len(past) // 20 + rank)] if past else 0.0

    def best_rank(past):
        before, tried = past[:-13], past[-13:]
        cost = {r: sum(pinball(s.get(w, 0.0), stock(s, before, r)) for s in sales.values() for w in tried) for r in (-1, 0, 1, 2)}
        return min(cost, key=lambda r: (round(cost[r], 6), abs(r)))

    want, coming = {}, weeks[-1] + WEEK
    ranks = {len(past): best_rank(past) for past in (weeks[:-4], weeks)}
    for pair, sold in sales.items():
        if min(sold) < weeks[-4]:
            for week in [*weeks[-4:], coming]:
                past = weeks if week == coming else weeks[:-4]
                want[*pair, week] = None if week == coming else sold.get(week, 0.0), stock(sold, past, ranks[len(past)]), stock(sold, past, 0)
    return want


@pytest.mark.parametrize("folder", FOLDERS)
def test_plan_and_its_loss(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = plan([(r["store"], r["product_id"], r["datetime"].date(), r["quantity"]) for r in clean(data_root, folder)])
    got = {(r.store, r.product_id, r.week): (r.demand, r.proposed) for r in jobs.replenishment_plan(spark, base).collect()}
    assert got.keys() == want.keys()
    for key, (demand, proposed, _) in want.items():
        assert got[key] == (pytest.approx(demand), pytest.approx(proposed))
    known = [x for x in want.values() if x[0] is not None]
    loss = jobs.replenishment_loss(spark, base).first()
    assert loss.proposals == len(known)
    assert loss.loss == pytest.approx(sum(pinball(d, p) for d, p, _ in known))
    assert loss.plain_loss == pytest.approx(sum(pinball(d, p) for d, _, p in known))
    assert loss.loss <= 1.02 * loss.plain_loss


def test_returns_and_partial_weeks_are_no_demand(spark):
    sunday = dt.date(2025, 1, 5)
    lines = [("A", "p", sunday + i * WEEK, 2.0) for i in range(30)] + [("A", "p", sunday + 29 * WEEK, -5.0)]
    lines += [("A", "p", sunday - dt.timedelta(days=1), 90.0), ("A", "p", sunday + 30 * WEEK, 90.0)]  # in weeks that are cut off
    lines += [("B", "back", sunday, -1.0), ("B", "new", sunday + 28 * WEEK, 3.0)]
    tx = spark.createDataFrame([(s, p, dt.datetime.combine(d, dt.time(12)), q) for s, p, d, q in lines], "store string, product_id string, datetime timestamp_ntz, quantity double")
    rows = planning.replenishment_plan(tx).orderBy("store", "week").collect()
    assert [(r.store, r.product_id, r.week, r.demand, r.proposed) for r in rows] == [
        (s, p, sunday + i * WEEK, None if i == 30 else d, d) for s, p, d in (("A", "p", 2.0), ("B", "back", 0.0)) for i in range(26, 31)
    ]
    assert planning.replenishment_plan(tx.limit(0)).count() == 0 and planning.replenishment_loss(tx.limit(0)).first().loss == 0.0
