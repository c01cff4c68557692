"""Exact quantiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.io import cut_lineage


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Quantiles of ``value`` per group, linear between order statistics.

    Equal values are counted before the shuffle, and the counts are dealt by
    range, so one large group is sorted by many tasks.  Each range counts from the
    total of the group's earlier ranges.  Nulls are left out.
    """
    groups = list(group_cols)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts.repartitionByRange(*groups, value).withColumn("range", F.spark_partition_id()))
    ranges = counts.groupBy(*groups, "range").agg(F.sum("n").alias("rows"))
    whole = Window.partitionBy(*groups)
    ranges = ranges.select(
        *groups, "range", F.sum("rows").over(whole).alias("total"),
        (F.sum("rows").over(whole.orderBy("range")) - F.col("rows")).alias("earlier"),
    )
    within = F.sum("n").over(Window.partitionBy(*groups, "range").orderBy(value)) - F.col("n")
    ranked = counts.withColumn("within", within).join(ranges, [*groups, "range"])
    ranked = ranked.withColumn("before", F.col("earlier") + F.col("within"))

    def at(index: F.Column) -> F.Column:
        """The value at a position, from 0, of the sorted group."""
        return F.max(F.when(F.col("before") <= index, F.col(value).cast("double")))

    results = []
    for name, q in quantiles.items():
        position = F.lit(q) * (F.col("total") - 1)
        low, high = at(F.floor(position)), at(F.ceil(position))
        results.append((low + (high - low) * F.max(position - F.floor(position))).alias(name))
    return ranked.groupBy(*groups).agg(*results)
