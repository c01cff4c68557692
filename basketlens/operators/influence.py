"""How central products are among all that is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import beside
from basketlens.io import stored

#: Chance of going on to a partner rather than to any product.
FOLLOW = 0.85
#: Largest relative change of any product's share at which the walk has settled.
SETTLED = 1e-7
MAX_ROUNDS = 200


def product_influence(tx: DataFrame, pairs: DataFrame, follow: float = FOLLOW) -> DataFrame:
    """The share of steps that an endless walk over the products spends at each.

    The walk mostly goes on to a product bought together with the present one,
    more often to those that share more baskets with it.  Otherwise, and always
    from a product without partners, it goes to any product.  Shares start equal
    and are passed along until none changes any more.

    ``pairs`` has ``product_id``, ``other_id`` and ``score`` in both directions.
    Pairs are counted once and stay with the tasks that read them.  Shares are stored
    after each round, so that Spark knows how few they are and sends them to the pairs.
    """
    pairs = stored(pairs.select("product_id", "other_id", "score"))
    products = tx.select("product_id").distinct()
    totals = pairs.groupBy("product_id").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("partners"))
    ranks = stored(products.join(totals, "product_id", "left").select("product_id", F.coalesce("partners", F.lit(0)).cast("long").alias("partners"), "total"))
    n = ranks.count()
    steps = pairs.join(totals, "product_id").select("product_id", "other_id", (F.col("score") / F.col("total")).alias("chance"))
    steps = stored(steps)
    ranks = ranks.select("product_id", "partners", F.lit(1 / max(1, n)).alias("influence"))
    for _ in range(MAX_ROUNDS if n else 0):
        received = (
            steps.join(ranks, "product_id").groupBy(F.col("other_id").alias("product_id")).agg(F.sum(F.col("influence") * F.col("chance")).alias("received"))
        )
        free = ranks.agg((F.lit(1.0) - follow * F.coalesce(F.sum(F.when(F.col("partners") > 0, F.col("influence"))), F.lit(0.0))).alias("free"))
        moved = beside(ranks.join(received, "product_id", "left"), free).select(
            "product_id", "partners", F.col("influence").alias("before"),
            (F.col("free") / n + follow * F.coalesce("received", F.lit(0.0))).alias("influence"),
        )
        moved = stored(moved)
        change = moved.agg(F.max(F.abs(F.col("influence") / F.col("before") - 1))).first()[0]
        ranks = moved.drop("before")
        if change < SETTLED:
            break
    return ranks
