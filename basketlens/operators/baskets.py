"""Baskets, product co-occurrence and frequent itemsets.

Co-occurrence is a self-join of the distinct (basket, product) pairs on the
basket id: it never gathers a basket into one row, so a very large basket is a
skewed join partition that adaptive execution can split, and the pair counts
are partially aggregated before their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.io import stored
from basketlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL
from basketlens.operators.skew import salted_join


def baskets(tx: DataFrame, item_col: str = "product_id") -> DataFrame:
    """The sorted distinct items of each basket."""
    return tx.groupBy("transaction_id").agg(F.sort_array(F.collect_set(item_col)).alias("items"))


def multi_item_baskets(tx: DataFrame, item_col: str = "product_id", min_items: int = 2) -> DataFrame:
    """Baskets holding at least ``min_items`` distinct items."""
    return baskets(tx, item_col).where(F.size("items") >= min_items)


def basket_items(tx: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct (group..., basket, product) rows: quantities and repeated
    lines no longer matter after this step."""
    return tx.select(*group_cols, "transaction_id", "product_id").distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair of products in both orders.  Counts are alike in both, so only one
    is counted, which halves the rows to shuffle."""
    orders = F.array(F.struct("product_id", "other_id"), F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id")))
    rest = [c for c in pairs.columns if c not in ("product_id", "other_id")]
    groups = rest[: pairs.columns.index("product_id")]
    return pairs.select(*groups, F.inline(orders), *rest[len(groups) :])


def numbered_ids(ids: DataFrame, columns: Sequence[str], number: str) -> DataFrame:
    """Each distinct id with a 64-bit number; the numbers sort as the ids do."""
    ordered = ids.select(*columns).distinct().repartitionByRange(*columns).sortWithinPartitions(*columns)
    return stored(ordered.withColumn(number, F.monotonically_increasing_id()))


class PairCounts(NamedTuple):
    """Pairs of products counted by number, and the tables with the ids behind the numbers."""

    pairs: DataFrame  # (group,) product, other, score, first_basket; product < other
    products: DataFrame  # product_id, product
    baskets: DataFrame  # transaction_id, basket
    groups: DataFrame | None  # group columns, group


def counted_pairs(tx: DataFrame, group_cols: Sequence[str] = ()) -> PairCounts:
    """For each pair of different products, the number of baskets holding both and
    the first of these, within each group when ``group_cols`` is given.

    Numbers stand for the ids: they are shorter to shuffle, and the smallest one is
    kept in a hash table, while a smallest text would have all pairs sorted.  The
    basket self-join is salted, so one very large basket is paired over several
    tasks instead of one.
    """
    items = stored(basket_items(tx, group_cols))
    products = numbered_ids(items, ["product_id"], "product")
    tickets = numbered_ids(items, ["transaction_id"], "basket")
    groups = numbered_ids(items, group_cols, "group") if group_cols else None
    keys = ["group", "basket"] if group_cols else ["basket"]
    items = items.join(F.broadcast(products), "product_id").join(tickets, "transaction_id")
    if groups is not None:
        items = items.join(groups, list(group_cols))
    items = stored(items.select(*keys, "product"))
    pairs = (
        salted_join(items, items.withColumnRenamed("product", "other"), keys, "product")
        .where(F.col("product") < F.col("other"))
        .groupBy(*keys[:-1], "product", "other")
        .agg(F.count(F.lit(1)).alias("score"), F.min("basket").alias("first_basket"))
    )
    return PairCounts(pairs, products, tickets, groups)


def named_pairs(counts: PairCounts, group_cols: Sequence[str] = (), basket_ids: bool = True) -> DataFrame:
    """Counted pairs in both orders under their ids.  Without ``basket_ids``,
    ``first_transaction_id`` is a number that sorts as the id does."""
    others = counts.products.select(F.col("product_id").alias("other_id"), F.col("product").alias("other"))
    pairs = counts.pairs.join(F.broadcast(counts.products), "product").join(F.broadcast(others), "other")
    first = F.col("first_basket")
    if basket_ids:
        pairs = pairs.join(counts.baskets.withColumnRenamed("basket", "first_basket"), "first_basket")
        first = F.col("transaction_id")
    if counts.groups is not None:
        pairs = pairs.join(counts.groups, "group")
    return _both_ways(pairs.select(*group_cols, "product_id", "other_id", "score", first.alias("first_transaction_id")))


def product_cooccurrence(tx: DataFrame, group_cols: Sequence[str] = (), basket_ids: bool = True) -> DataFrame:
    """For each ordered pair of different products, the number of baskets
    holding both and the smallest shared basket id.  Counted within each
    group when ``group_cols`` is given (a basket split over two groups counts
    in each).  See ``named_pairs`` for ``basket_ids``."""
    return named_pairs(counted_pairs(tx, group_cols), group_cols, basket_ids)


def category_cooccurrence(tx: DataFrame) -> DataFrame:
    """For each ordered pair of different categories, the number of baskets
    holding both and the smallest shared basket id."""
    items = tx.select("transaction_id", "category").distinct()
    other = items.withColumnRenamed("category", "other_category")
    return (
        salted_join(items, other, ["transaction_id"], "category")
        .where(F.col("category") != F.col("other_category"))
        .groupBy("category", "other_category")
        .agg(F.count(F.lit(1)).alias("score"), F.min("transaction_id").alias("first_transaction_id"))
    )


def pair_counts(tx: DataFrame) -> DataFrame:
    """For each ordered pair of different products, the number of baskets
    holding both (``product_cooccurrence`` without the tie-break column)."""
    return product_cooccurrence(tx, basket_ids=False).drop("first_transaction_id")


def _fp_growth(tx: DataFrame, min_support: float, min_confidence: float, item_col: str):
    from pyspark.ml.fpm import FPGrowth

    data = multi_item_baskets(tx, item_col)
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(data)


def itemsets_and_rules(
    tx: DataFrame, min_support: float = 0.02, min_confidence: float = 0.1, item_col: str = "product_id"
) -> tuple[DataFrame, DataFrame]:
    """Frequent item sets and the association rules among them, mined once with
    Spark's parallel FP-Growth."""
    model = _fp_growth(tx, min_support, min_confidence, item_col)
    sets = model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("long").alias("freq"))
    rules = model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"),
        "consequent",
        *(F.col(c).cast("double").alias(c) for c in ("confidence", "lift", "support")),
    )
    return sets, rules


def frequent_itemsets(tx: DataFrame, min_support: float = 0.02, item_col: str = "product_id") -> DataFrame:
    """Item sets found in at least ``min_support`` of the multi-item baskets
    (single-item baskets are outside every count), with their basket count;
    ``items`` is sorted."""
    return itemsets_and_rules(tx, min_support, item_col=item_col)[0]


def association_rules(
    tx: DataFrame, min_support: float = 0.02, min_confidence: float = 0.1, item_col: str = "product_id"
) -> DataFrame:
    """Single-consequent rules from the frequent itemsets with confidence of
    at least ``min_confidence``, with lift and support."""
    return itemsets_and_rules(tx, min_support, min_confidence, item_col)[1]


# --- reference SQL ------------------------------------------------------------
# Baskets and pair counts as plain SQL over ``purchase_lines`` (DuckDB
# dialect); the tests compare the DataFrame operators with them.

BASKETS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT transaction_id, list(DISTINCT product_id ORDER BY product_id) AS items
FROM clean GROUP BY transaction_id
"""

MULTI_ITEM_BASKETS_SQL = f"SELECT * FROM ({BASKETS_SQL}) WHERE len(items) >= 2"

PRODUCT_COOCCURRENCE_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
items AS (SELECT DISTINCT transaction_id, product_id FROM clean)
SELECT a.product_id, b.product_id AS other_id, count(*) AS score,
       min(a.transaction_id) AS first_transaction_id
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id
"""

CATEGORY_COOCCURRENCE_SQL = f"""
WITH items AS (SELECT DISTINCT transaction_id, category FROM ({CLEAN_TRANSACTIONS_SQL}))
SELECT a.category, b.category AS other_category, count(*) AS score, min(a.transaction_id) AS first_transaction_id
FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.category <> b.category
GROUP BY a.category, b.category
"""
