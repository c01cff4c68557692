"""Product influence counts the pairs of products once."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketlens.operators.influence import product_influence


def test_pairs_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)
    count = F.udf(lambda score: read.add(1) or score, "long").asNondeterministic()
    tx = spark.createDataFrame([("a",), ("b",), ("c",)], "product_id string")
    pairs = spark.createDataFrame([("a", "b", 2), ("b", "a", 2)], "product_id string, other_id string, score long")
    shares = {r.product_id: r.influence for r in product_influence(tx, pairs.withColumn("score", count("score"))).collect()}
    assert read.value == 2
    assert shares["a"] == shares["b"] > shares["c"] and abs(sum(shares.values()) - 1) < 1e-6
