"""Candidate scoring gives the same rows however finely it is cut into blocks."""

from __future__ import annotations

import os

import pytest

from basketlens import jobs
from basketlens.operators import recommend
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("task_reach", [2_000, recommend.TASK_REACH])
def test_candidate_scores_paths(spark, data_root, folder, task_reach):
    base = os.path.join(data_root, folder)
    cols, rows = duck_rows(
        recommend.CANDIDATE_SCORES_SQL, {"purchase_lines": os.path.join(base, "purchase_lines.parquet")}
    )
    tx = jobs.clean_lines(spark, base)
    got = recommend.candidate_scores(tx, task_reach=task_reach)
    assert_same_rows(got, cols, rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("task_reach", [2_000, recommend.TASK_REACH])
def test_customer_recommendations_paths(spark, data_root, folder, task_reach):
    base = os.path.join(data_root, folder)
    cols, rows = duck_rows(
        recommend.CUSTOMER_RECOMMENDATIONS_SQL, {"purchase_lines": os.path.join(base, "purchase_lines.parquet")}
    )
    tx = jobs.clean_lines(spark, base)
    got = recommend.customer_recommendations(tx, task_reach=task_reach)
    assert_same_rows(got, cols, rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_products_that_cannot_be_among_the_best_are_not_summed(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(recommend, "FIRST_SUMMED", (8, 20))
    summed, sum_reach = [], recommend._summed_reach
    monkeypatch.setattr(recommend, "_summed_reach", lambda bought, *rest: summed.append(bought.count()) or sum_reach(bought, *rest))
    base = os.path.join(data_root, folder)
    cols, rows = duck_rows(
        recommend.CUSTOMER_RECOMMENDATIONS_SQL, {"purchase_lines": os.path.join(base, "purchase_lines.parquet")}
    )
    assert_same_rows(recommend.customer_recommendations(jobs.clean_lines(spark, base)), cols, rows)
    assert len(summed) == 3 and summed[2] < summed[0]


def test_scores_are_summed_without_a_row_for_each_partner(spark):
    bought = spark.createDataFrame([(1, 10), (1, 11), (2, 12)], "customer long, product long")
    counts = [(10, 12, 3), (11, 12, 4), (11, 13, 7), (12, 10, 3), (12, 11, 4), (13, 11, 7), (10, 11, 5), (11, 10, 5)]
    pairs = spark.createDataFrame(counts, "product long, other long, score long")
    summed = recommend._summed_reach(bought, pairs, recommend.TASK_REACH)
    assert "Join" not in summed._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in summed.collect()} == {(1, 12, 7), (1, 13, 7), (2, 10, 3), (2, 11, 4)}
    best = recommend._summed_reach(bought, pairs, recommend.TASK_REACH, 1)
    assert {(1, 12, 7), (2, 11, 4)} <= {tuple(r) for r in best.collect()}


def test_partners_are_ranked_before_they_get_their_ids(spark, data_root):
    ranked = jobs.per_source_recommendations(spark, os.path.join(data_root, "sf0.001"))
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and not any("_id#" in line or "source_name#" in line for line in windows)
