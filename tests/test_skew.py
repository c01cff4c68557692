"""The salted join returns the same rows as a plain join, with and without
hot keys, on small tables built here."""

from __future__ import annotations

from basketlens.operators import baskets, skew


def _sorted(df, cols):
    return sorted(df.select(cols).collect(), key=str)


def test_hot_product_rows_match_plain_join(spark):
    # One product bought by 40 of 50 customers, a few cold products, a null
    # customer and a product with no partners.
    bought = [(f"c{i}", "hot") for i in range(40)]
    bought += [(f"c{i}", f"p{i % 3}") for i in range(50)]
    bought += [(None, "hot"), ("c7", "lonely")]
    pairs = [("hot", "p0", 5), ("hot", "p1", 2), ("p0", "hot", 5), ("p1", "hot", 2), ("p2", "p0", 1)]
    left = spark.createDataFrame(bought, "customer_id string, product_id string")
    right = spark.createDataFrame(pairs, "product_id string, other string, score long")
    got = skew.salted_join(left, right, "product_id", "customer_id", partitions=4)
    want = left.join(right, "product_id")
    cols = ["customer_id", "product_id", "other", "score"]
    assert _sorted(got, cols) == _sorted(want, cols)
    assert got.count() == 40 * 2 + 2 + 17 + 17 + 16
    hot_rows = got.where("product_id = 'hot'").groupBy("other").count().collect()
    assert {r["other"]: r["count"] for r in hot_rows} == {"p0": 41, "p1": 41}


def test_no_hot_keys_is_a_plain_join(spark):
    left = spark.createDataFrame([(k, v) for k in range(10) for v in range(2)], "k int, v int")
    right = spark.createDataFrame([(k, k * 10) for k in range(0, 12, 2)], "k int, w int")
    got = skew.salted_join(left, right, "k", "v", partitions=4)
    assert _sorted(got, ["k", "v", "w"]) == _sorted(left.join(right, "k"), ["k", "v", "w"])


def test_one_large_basket_pair_counts(spark):
    # A single basket holding most lines, beside small baskets with repeated
    # lines and one single-item basket.
    big = [("b0", "c0", f"p{j}") for j in range(30)]
    small = [("b1", "c1", "p0"), ("b1", "c1", "p1"), ("b1", "c1", "p1"), ("b2", "c2", "p0"), ("b3", "c3", "p5")]
    tx = spark.createDataFrame(big + small, "transaction_id string, customer_id string, product_id string")
    got = {(r["product_id"], r["other_id"]): r["score"] for r in baskets.pair_counts(tx).collect()}
    want: dict[tuple[str, str], int] = {}
    for basket in ({f"p{j}" for j in range(30)}, {"p0", "p1"}, {"p0"}, {"p5"}):
        for a in basket:
            for b in basket:
                if a != b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_pairs_are_counted_in_one_order(spark, monkeypatch):
    rows = [("s", f"b{i % 3}", f"p{i}") for i in range(9)]
    tx = spark.createDataFrame(rows, "source_name string, transaction_id string, product_id string")
    counted, both_ways = [], baskets._both_ways
    monkeypatch.setattr(baskets, "_both_ways", lambda pairs: counted.append(pairs.count()) or both_ways(pairs))
    want = {(a, b, 1) for _, x, a in rows for _, y, b in rows if x == y and a != b}
    for pairs in (baskets.pair_counts(tx), baskets.product_cooccurrence(tx), baskets.product_cooccurrence(tx, ["source_name"])):
        found = [(r.product_id, r.other_id, r.score) for r in pairs.collect()]
        assert set(found) == want and len(found) == len(want)
    assert counted == [len(want) / 2] * 3


def test_pairs_are_counted_without_sorting_them(spark):
    tx = spark.createDataFrame([("b0", "p0"), ("b0", "p1")], "transaction_id string, product_id string")
    pairs = baskets.product_cooccurrence(tx)
    assert "SortAggregate" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in pairs.collect()} == {("p0", "p1", 1, "b0"), ("p1", "p0", 1, "b0")}
