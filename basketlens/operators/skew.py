"""Equi-joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a product bought by a
third of all customers, or one basket holding a third of all lines, would run
as a single task.  ``salted_join`` spreads such hot keys over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread_partitions(spark: SparkSession) -> int:
    """Partitions for a join or aggregation that should spread well: several
    per core, and never fewer than the configured shuffle partitions."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, 4 * spark.sparkContext.defaultParallelism)


def salted_join(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], spread: str, partitions: int | None = None
) -> DataFrame:
    """Inner join of ``left`` and ``right`` on ``key`` (one column or several)
    with the same rows as a plain join, balanced when some keys are hot on the
    left side.

    A key is hot when it has more left rows than an even share of one
    partition (``rows / partitions``), so there can be no more hot keys than
    partitions, and that small list is broadcast.  The left rows of a hot key
    are spread over ``ceil(rows / share)`` salts chosen by a hash of the
    ``spread`` column (stable when a lost task is recomputed), and the right
    rows of that key are repeated once per salt.  Other keys keep salt 0.
    """
    keys = [key] if isinstance(key, str) else list(key)
    n = partitions or spread_partitions(left.sparkSession)
    sizes = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    total = sizes.agg(F.sum("rows").alias("total")).first()["total"] or 0
    share = max(1, -(-total // n))
    hot = F.broadcast(
        sizes.where(F.col("rows") > share).select(
            *keys, F.least(F.ceil(F.col("rows") / F.lit(share)), F.lit(n)).cast("int").alias("salts")
        )
    )
    salts = F.coalesce(F.col("salts"), F.lit(1))
    salted_left = left.join(hot, keys, "left").withColumn("salt", F.pmod(F.xxhash64(spread), salts).cast("int"))
    salted_right = right.join(hot, keys, "left").withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return salted_left.drop("salts").join(salted_right.drop("salts"), [*keys, "salt"]).drop("salt")
