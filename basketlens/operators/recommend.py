"""Co-occurrence recommender.

* Product recommendations: the partners a product shares most baskets with.
* Customer recommendations: products a customer never bought, scored by their
  summed co-occurrence with the products the customer did buy.

Both are equi-joins plus a grouped sum and a per-key top-k.  The top-k is a
``row_number`` filter, which Spark executes as a group limit before the
shuffle, so at most k rows per key and partition are exchanged.  No per-key
candidate cap is applied: a candidate is left out only where a bound on its score
shows that it cannot be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.io import stored
from basketlens.operators.baskets import (
    PRODUCT_COOCCURRENCE_SQL,
    PairCounts,
    counted_pairs,
    numbered_ids,
)
from basketlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL

ITEM_TYPE = "array<struct<label:string,score:bigint>>"


def customer_products(tx: DataFrame) -> DataFrame:
    """The distinct products each customer has bought."""
    return tx.select("customer_id", "product_id").distinct()


# Rows of bought products and their partners that one task sums up.
TASK_REACH = 200_000_000
# Pairs of products that one task holds in memory at most.
TASK_PAIRS = 8_000_000
# A bought product looked up in one more block costs as much as this many pairs sent.
LOOKUP_COST = 50
# Starting a task for fewer rows than these takes longer than summing them.
LEAST_ROWS = 1_000
# Rows of one batch of results.
BATCH_ROWS = 500_000
# Products summed before the others when only the best are asked for: so many at
# first, then, for customers they do not settle, the next number.
FIRST_SUMMED = (200, 1_600)


def _grid(bought: DataFrame, pairs: DataFrame, task_reach: int) -> tuple[int, int]:
    """Blocks of customers and of candidates, so that each task sums about
    ``task_reach`` rows, holds few enough pairs, and little is repeated."""
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    partners = pairs.groupBy("product").agg(F.count(F.lit(1)).alias("partners"))
    size = buyers.join(partners, "product").agg(
        F.sum("buyers").alias("buyers"),
        F.sum("partners").alias("partners"),
        F.sum(F.col("buyers") * F.col("partners")).alias("reach"),
    ).first()
    if not size["reach"]:
        return 1, 1
    useful = ceil((size["buyers"] + size["partners"]) / LEAST_ROWS)
    tasks = max(2 * bought.sparkSession.sparkContext.defaultParallelism, min(useful, ceil(size["reach"] / task_reach)))
    cheapest = round(sqrt(tasks * size["partners"] / size["buyers"] / LOOKUP_COST))
    candidate_blocks = max(1, min(tasks, cheapest), ceil(size["partners"] / min(TASK_PAIRS, task_reach)))
    return ceil(tasks / candidate_blocks), candidate_blocks


def _summed_reach(bought: DataFrame, pairs: DataFrame, task_reach: int, n: int | None = None) -> DataFrame:
    """Sum the pair counts over each customer's products and drop the products
    the customer bought: (customer, product) and (product, other, score) in,
    (customer, other, score) out.  With ``n``, only rows that can be among the n
    best of a customer are returned."""
    customer_blocks, candidate_blocks = _grid(bought, pairs, task_reach)
    tasks = customer_blocks * candidate_blocks
    first = F.pmod(F.xxhash64("customer"), F.lit(customer_blocks)).cast("int") * candidate_blocks
    candidate_block = F.pmod(F.xxhash64("other"), F.lit(candidate_blocks)).cast("int")
    partners = (
        pairs.groupBy("product", candidate_block.alias("column")).agg(F.collect_list(F.struct("other", "score")).alias("partner"))
        .select(
            F.explode(F.sequence("column", F.lit(tasks - 1), F.lit(candidate_blocks))).alias("block"),
            F.lit(None).cast("long").alias("customer"), "product",
            F.col("partner.other").alias("ids"), F.col("partner.score").alias("scores"),
        )
    )
    buyers = bought.groupBy("customer").agg(F.collect_list("product").alias("ids")).select(
        F.explode(F.sequence(first, first + candidate_blocks - 1)).alias("block"),
        "customer", F.lit(None).cast("long").alias("product"), "ids", F.lit(None).cast("array<bigint>").alias("scores"),
    )
    # One partition is one block: first its pairs, then its customers.
    blocks = partners.unionByName(buyers).repartitionById(tasks, "block").sortWithinPartitions("customer")
    return blocks.drop("block").mapInArrow(lambda batches: _sum_block(batches, n), "customer long, other long, score long")


def _sum_block(batches: Iterator[pa.RecordBatch], n: int | None) -> Iterator[pa.RecordBatch]:
    """Sum one block: rows of products with their partners, then rows of customers
    with their products."""
    products, lengths, others, scores = [], [], [], []
    table, found, rows = None, [], 0
    for batch in batches:
        pairs = batch.filter(batch["customer"].is_null())
        products.append(pairs["product"].to_numpy(zero_copy_only=False))
        lengths.append(pairs["ids"].value_lengths().to_numpy(zero_copy_only=False))
        others.append(pairs["ids"].flatten().to_numpy())
        scores.append(pairs["scores"].flatten().to_numpy())
        buyers = batch.filter(batch["customer"].is_valid())
        if not buyers.num_rows:
            continue
        if table is None:
            keys = np.concatenate(products).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int64)
            candidates, places = np.unique(np.concatenate(others), return_inverse=True)
            counts, order = np.concatenate(scores), np.argsort(keys)
            table, products, lengths, others, scores = keys[order], [], [], [], []
            if not len(table) or not len(candidates):
                return
        bought = buyers["ids"].flatten().to_numpy()
        limits = np.concatenate([[0], np.cumsum(buyers["ids"].value_lengths().to_numpy())])
        at = np.minimum(np.searchsorted(table, bought), len(table) - 1)
        known, row = table[at] == bought, order[at]
        own = np.minimum(np.searchsorted(candidates, bought), len(candidates) - 1)
        is_own = candidates[own] == bought
        for customer, low, high in zip(buyers["customer"].to_pylist(), limits[:-1], limits[1:]):
            used = row[low:high][known[low:high]]
            if not len(used):
                continue
            total = np.zeros(len(candidates), np.int64)
            for start, end in zip(ends[used].tolist(), ends[used + 1].tolist()):
                total[places[start:end]] += counts[start:end]
            total[own[low:high][is_own[low:high]]] = 0
            best = np.flatnonzero(total)
            if n is not None and len(best) > n:
                least = np.partition(total[best], -n)[-n]
                best = best[total[best] >= least]
                best = best[np.lexsort((best, -total[best]))[:n]]
            found.append((np.full(len(best), customer), candidates[best], total[best]))
            rows += len(best)
            if rows >= BATCH_ROWS:
                yield _result(found)
                found, rows = [], 0
    if found:
        yield _result(found)


def _result(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["customer", "other", "score"])


def _numbered_tables(tx: DataFrame, counts: PairCounts | None, only: DataFrame | None = None):
    """What ``_summed_reach`` sums for all customers, or for those in ``only``: bought
    products and pairs, with the tables that hold the ids of customers and products."""
    counts = counts or counted_pairs(tx)
    products = counts.products
    bought = customer_products(tx)
    if only is not None:
        bought = bought.join(only, "customer_id", "left_semi")
    bought = stored(bought)
    customers = numbered_ids(bought, ["customer_id"], "customer")
    bought = stored(bought.join(customers, "customer_id").join(F.broadcast(products), "product_id").select("customer", "product"))
    both = F.array(F.struct("product", "other"), F.struct(F.col("other").alias("product"), F.col("product").alias("other")))
    pairs = counts.pairs.select(F.inline(both), "score")
    itself = products.select("product", F.col("product").alias("other"), F.lit(0).cast("long").alias("score"))
    others = products.select(F.col("product_id").alias("other_id"), F.col("product").alias("other"))
    return bought, stored(pairs.unionByName(itself)), customers, F.broadcast(others)


def _best_scores(bought: DataFrame, pairs: DataFrame, n: int, task_reach: int) -> DataFrame:
    """The n highest sums of each customer, as ``_summed_reach`` gives them, with
    their ``rank``; ties by product.

    The products bought together with others most often are summed first.  Each
    bought product adds at most its highest count among the remaining products to
    any of them.  Where that comes to less than a customer's n-th best score, the
    remaining products cannot be among the best and are not summed.
    """
    order = Window.partitionBy("customer").orderBy(F.desc("score"), F.asc("other"))

    def best(buyers: DataFrame, candidates: DataFrame) -> DataFrame:
        ranked = _summed_reach(buyers, candidates, task_reach, n).withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= n)

    weights = stored(pairs.groupBy("other").agg(F.sum("score").alias("weight")))
    products, settled_rows = weights.count(), []
    for first in FIRST_SUMMED:
        if products <= 2 * first:
            break
        head = F.broadcast(weights.orderBy(F.desc("weight"), "other").limit(first).select("other"))
        ranked = stored(best(bought, pairs.join(head, "other", "left_semi")))
        most = pairs.join(head, "other", "left_anti").groupBy("product").agg(F.max("score").alias("most"))
        bounds = bought.join(most, "product", "left").groupBy("customer").agg(F.coalesce(F.sum("most"), F.lit(0)).alias("bound"))
        last = ranked.where(F.col("rank") == n).select("customer", "score")
        settled = stored(last.join(bounds, "customer").where("score > bound").select("customer"))
        settled_rows.append(ranked.join(settled, "customer", "left_semi"))
        bought = stored(bought.join(settled, "customer", "left_anti"))
    found = best(bought, pairs)
    for rows in settled_rows:
        found = found.unionByName(rows)
    return found


def candidate_scores(tx: DataFrame, counts: PairCounts | None = None, task_reach: int = TASK_REACH) -> DataFrame:
    """Score every product a customer never bought by its summed
    co-occurrence with the distinct products the customer did buy.

    This is a sparse product of the customer-product and product-product
    tables, and its cost is the reach: every bought product times its number
    of partners.  The result is cut into blocks of customers by blocks of
    candidates.  One task adds up the arrays of one block, so the reach is
    never shuffled and never made into rows.  Only the two tables are, each repeated once for every block
    it takes part in.  A product bought by very many customers, or a customer
    with very many products, is spread over blocks like any other.

    Ids are numbered while scores are summed and put back into the result.
    """
    bought, pairs, customers, others = _numbered_tables(tx, counts)
    return (
        _summed_reach(bought, pairs, task_reach).join(others, "other").join(customers, "customer")
        .select("customer_id", F.col("other_id").alias("product_id"), "score")
    )


def product_recommendations(counts: PairCounts, n: int = 5, group_cols: Sequence[str] = ()) -> DataFrame:
    """The n partners of each product with the highest pair count; ties by
    the smallest shared basket id, then partner id.

    Numbers sort as the ids do, so pairs are ranked by number, and only the best
    ones get their ids."""
    groups = ["group"] if group_cols else []
    both = F.array(F.struct("product", "other"), F.struct(F.col("other").alias("product"), F.col("product").alias("other")))
    w = Window.partitionBy(*groups, "product").orderBy(F.desc("score"), F.asc("first_basket"), F.asc("other"))
    best = (
        counts.pairs.select(*groups, F.inline(both), "score", "first_basket")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
    )
    others = counts.products.select(F.col("product_id").alias("recommended_id"), F.col("product").alias("other"))
    named = best.join(F.broadcast(counts.products), "product").join(F.broadcast(others), "other")
    if counts.groups is not None:
        named = named.join(counts.groups, "group")
    return named.select(
        *group_cols, "product_id", F.col("rank").cast("int").alias("rank"), "recommended_id", F.col("score").cast("long").alias("score")
    )


def customer_recommendations(
    tx: DataFrame,
    n: int = 5,
    counts: PairCounts | None = None,
    task_reach: int = TASK_REACH,
    only: DataFrame | None = None,
) -> DataFrame:
    """The n best unbought products of each customer, or of the customers in
    ``only`` (one column, ``customer_id``); ties by product id.

    Candidates (see ``candidate_scores``) are ranked by number where they were
    summed; only the best are joined to the ids of customers and products.  Products
    that cannot be among a customer's best are not summed (see ``_best_scores``).
    """
    bought, pairs, customers, others = _numbered_tables(tx, counts, only)
    return _best_scores(bought, pairs, n, task_reach).join(others, "other").join(customers, "customer").select(
        "customer_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("other_id").alias("recommended_id"),
        "score",
    )


def _lists(ranked: DataFrame, id_col: str) -> DataFrame:
    """One row per id with its ranked (label, score) list; at most n items
    per id, so the collected list is bounded."""
    packed = ranked.groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct("rank", "recommended_id", "score"))).alias("_ranked")
    )
    return packed.select(
        F.col(id_col).alias("id"),
        F.transform(
            "_ranked", lambda r: F.struct(r["recommended_id"].alias("label"), r["score"].alias("score"))
        ).alias("items"),
    )


def empty_items() -> F.Column:
    return F.array().cast(ITEM_TYPE)


def recommendation_lists(tx: DataFrame, n: int = 5, only: DataFrame | None = None) -> DataFrame:
    """One ordered list per customer and per product of the clean lines, with
    an empty list (never null) for those without recommendations.  Customers
    outside ``only``, when given, are neither scored nor listed."""
    counts = counted_pairs(tx)
    counts = counts._replace(pairs=stored(counts.pairs))
    prod_lists = _lists(product_recommendations(counts, n), "product_id")
    cust_lists = _lists(customer_recommendations(tx, n, counts, only=only), "customer_id")

    def complete(kind: str, id_col: str, lists: DataFrame) -> DataFrame:
        ids = tx.select(F.col(id_col).alias("id")).distinct()
        if only is not None and kind == "customer":
            ids = ids.join(only.select(F.col("customer_id").alias("id")), "id", "left_semi")
        return ids.join(lists, "id", "left").select(
            F.lit(kind).alias("kind"), "id", F.coalesce("items", empty_items()).alias("items")
        )

    return complete("customer", "customer_id", cust_lists).unionByName(
        complete("product", "product_id", prod_lists)
    )


def requested_customers(requests: DataFrame) -> DataFrame:
    """The distinct customers that lookup requests ask for."""
    asked = requests.where(F.lower(F.trim("kind")) == "customer")
    return asked.select(F.col("subject_id").alias("customer_id")).distinct()


def recommendation_lookup(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Answer each request with the list held for (kind, subject id).

    ``kind`` is trimmed and lower-cased; the subject id matches exactly.  An
    unknown id or kind gives an empty list.
    """
    req = requests.select(
        "request_id", F.lower(F.trim("kind")).alias("kind"), "subject_id"
    )
    lists = lists.select(F.col("kind").alias("_kind"), F.col("id").alias("_id"), "items")
    joined = req.join(
        lists, (req["kind"] == lists["_kind"]) & (req["subject_id"] == lists["_id"]), "left"
    )
    return joined.select(
        "request_id", "kind", "subject_id", F.coalesce("items", empty_items()).alias("items")
    )


def per_source_recommendations(tx: DataFrame, n: int = 5) -> DataFrame:
    """Product recommendations computed inside each source file alone."""
    return product_recommendations(counted_pairs(tx, ("source_name",)), n, ("source_name",))


# --- reference SQL ------------------------------------------------------------
# The recommender as plain SQL over ``purchase_lines`` (DuckDB dialect); the
# tests compare the DataFrame operators with it.

CUSTOMER_PRODUCTS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL})
SELECT DISTINCT customer_id, product_id FROM clean
"""

CANDIDATE_SCORES_SQL = f"""
WITH bought AS ({CUSTOMER_PRODUCTS_SQL}),
cooc AS ({PRODUCT_COOCCURRENCE_SQL}),
summed AS (
  SELECT b.customer_id, c.other_id AS product_id, CAST(sum(c.score) AS BIGINT) AS score
  FROM bought b JOIN cooc c ON b.product_id = c.product_id
  GROUP BY b.customer_id, c.other_id
)
SELECT s.* FROM summed s
WHERE s.score > 0 AND NOT EXISTS (
  SELECT 1 FROM bought b WHERE b.customer_id = s.customer_id AND b.product_id = s.product_id)
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH cooc AS ({PRODUCT_COOCCURRENCE_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY score DESC, first_transaction_id, other_id) AS rank
  FROM cooc)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_id AS recommended_id, score
FROM ranked WHERE rank <= 5
"""

CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH scores AS ({CANDIDATE_SCORES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank
  FROM scores)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id AS recommended_id, score
FROM ranked WHERE rank <= 5
"""
