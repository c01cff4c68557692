"""Approximate counts stay near the exact ones, and odd times are not times."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketlens import jobs
from basketlens.functions.columns import parse_datetime


def assert_near(got, want, key, pairs):
    joined = got.join(want.withColumnsRenamed({c: f"exact_{c}" for c in want.columns if c != key}), key)
    assert joined.count() == got.count() == want.count()
    for approximate, exact in pairs:
        off = joined.select((F.abs(F.col(approximate) / F.col(f"exact_{exact}") - 1)).alias("off"))
        most, far, rows = off.agg(F.max("off"), F.count_if(F.col("off") > 0.05), F.count("*")).first()
        assert most <= 0.15 and far <= 0.05 * rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approximate_counts(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    counts = ("frequency", "distinct_products", "category_diversity")
    assert_near(jobs.customer_features_approx(spark, base), jobs.customer_features(spark, base), "customer_id", zip(counts, counts))
    assert_near(jobs.daily_transactions_approx(spark, base), jobs.daily_transactions(spark, base), "day", [("approx_transactions", "transactions")])


def test_only_real_times_parse(spark):
    texts = {
        " 2025-01-01T10:00:59 ": "2025-01-01 10:00:59", "2025-01-01 10:05": "2025-01-01 10:05:00", "2024-02-29": "2024-02-29 00:00:00",
        "2025-01-01 10:00:60": None, "2025-01-01 24:00": None, "2025-02-29": None, "2025-1-1": None, "2025-01-01 10": None, "now": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "raw string").select("raw", parse_datetime("raw").cast("string").alias("t"))
    assert {r.raw: r.t for r in rows.collect()} == texts
