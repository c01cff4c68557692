"""Tracing returned goods to the purchases they undo."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GOODS = ("customer_id", "product_id")


def match_returns(ledger: DataFrame) -> DataFrame:
    """The purchase lines that each return takes its units from, oldest first.

    ``ledger`` holds every clean line once.  Think of a customer's purchases of
    one product as laid end to end: each covers a stretch of units, and returns
    use these units up from the left.  How far they have got after each return
    follows from running sums, since a return never reaches beyond what was
    bought before it.  Cutting the line of units wherever a purchase or a return
    ends leaves one piece for every purchase and return that meet.  Units that a
    return finds nowhere get a row without a purchase.

    Units are whole thousandths until the end, so that no rounding adds up.
    Goods that were never returned are dropped before anything is sorted.
    """
    lines = ledger.select(
        *GOODS, "datetime", "source_name", "line_no", F.round(F.col("quantity") * 1000).cast("long").alias("units")
    ).where("units != 0")
    lines = lines.join(lines.where("units < 0").select(*GOODS).distinct(), list(GOODS), "left_semi")

    is_return = F.col("units") < 0
    events = Window.partitionBy(*GOODS).orderBy("datetime", is_return, "source_name", "line_no")
    so_far = events.rowsBetween(Window.unboundedPreceding, 0)
    sums = lines.select(
        "*",
        F.sum(F.greatest("units", F.lit(0))).over(so_far).alias("bought"),
        F.sum(F.greatest(-F.col("units"), F.lit(0))).over(so_far).alias("returned"),
    )
    lacking = F.min(F.when(is_return, F.col("bought") - F.col("returned"))).over(so_far)
    used = sums.withColumn("used", F.col("returned") + F.least(F.lit(0), lacking))
    taken = F.col("used") - F.coalesce(F.lag("used").over(events), F.lit(0))
    matched = used.select(
        *GOODS, is_return.alias("is_return"), F.when(is_return, F.col("used")).otherwise(F.col("bought")).alias("end"),
        F.when(is_return, taken).alias("taken"), F.abs("units").alias("units"),
        F.struct("source_name", "line_no", F.to_date("datetime").alias("day")).alias("line"),
    )

    pieces = _pieces(matched.where(~F.col("is_return") | (F.col("taken") > 0)))
    nothing = matched.where(F.col("is_return") & (F.col("units") > F.col("taken"))).select(
        F.col("line").alias("return"), F.lit(None).cast(matched.schema["line"].dataType).alias("purchase"),
        F.lit(None).cast("long").alias("end"), (F.col("units") - F.col("taken")).alias("units"),
    )
    position = Window.partitionBy("return.source_name", "return.line_no").orderBy(F.asc_nulls_last("end"))
    return pieces.unionByName(nothing).select(
        F.col("return.source_name").alias("return_source"), F.col("return.line_no").alias("return_line"),
        F.row_number().over(position).alias("position"),
        F.col("purchase.source_name").alias("purchase_source"), F.col("purchase.line_no").alias("purchase_line"),
        (F.col("units") / 1000).alias("units"), F.datediff("return.day", "purchase.day").alias("days"),
    )


def _pieces(ends: DataFrame) -> DataFrame:
    """Cut the line of units at every end; a piece belongs to the next purchase
    and the next return that end at or after its own end."""
    backwards = Window.partitionBy(*GOODS).orderBy(F.desc("end"))
    from_here = backwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def covering(kind: Column) -> Column:
        return F.last(F.when(kind, F.col("line")), ignorenulls=True).over(from_here)

    cut = ends.select(
        covering(F.col("is_return")).alias("return"), covering(~F.col("is_return")).alias("purchase"), "end",
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("units"),
    )
    return cut.where(F.col("return").isNotNull() & (F.col("units") > 0))
