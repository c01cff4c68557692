"""What stores earn: sales valued at the prices and costs of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL


def price_periods(prices: DataFrame) -> DataFrame:
    """For each product, the days from which and until which (excluded) a price
    and cost apply.  Of several entries for a day the last one counts; entries
    without a usable price and cost are ignored."""

    def usable(c: str) -> F.Column:
        return F.col(c).isNotNull() & (F.col(c) >= 0) & (F.col(c) < float("inf"))  # NaN sorts above infinity

    latest = prices.where(usable("price") & usable("cost")).groupBy("product_id", "valid_from").agg(
        F.max_by(F.struct("price", "cost"), "price_id").alias("entry")
    )
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return latest.select("product_id", "valid_from", following.alias("valid_until"), "entry.price", "entry.cost")


def profit_report(tx: DataFrame, prices: DataFrame) -> DataFrame:
    """Units, revenue, cost, profit and margin per month, store and category.

    Sales are first summed by day, store, category and product, so that each sum
    is valued once, however many lines it has.  Units sold before the first
    price of their product are ``unpriced_units`` and add no revenue or cost.
    """
    day = F.to_date("datetime")
    sold = tx.groupBy("store", "category", "product_id", day.alias("day")).agg(F.sum("quantity").alias("units"))
    applies = (F.col("day") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until")))
    periods = price_periods(prices).withColumnRenamed("product_id", "priced_id")
    valued = sold.join(periods, (F.col("product_id") == F.col("priced_id")) & applies, "left")

    def total(value: F.Column) -> F.Column:
        return F.round(F.coalesce(F.sum(value), F.lit(0.0)), 5)

    sums = valued.groupBy(F.trunc("day", "month").alias("month"), "store", "category").agg(
        total(F.col("units")).alias("units"),
        total(F.col("units") * F.col("price")).alias("revenue"),
        total(F.col("units") * F.col("cost")).alias("cost"),
        total(F.when(F.col("priced_id").isNull(), F.col("units"))).alias("unpriced_units"),
    )
    profit = F.col("revenue") - F.col("cost")
    return sums.select(
        "month", "store", "category", "units", "revenue", "cost", profit.alias("profit"),
        F.try_divide(profit, "revenue").alias("margin"), "unpriced_units",
    )


# --- reference SQL ------------------------------------------------------------
# Each line valued by itself (DuckDB dialect), over ``purchase_lines`` and
# ``product_prices``.

PROFIT_REPORT_SQL = f"""
WITH lines AS MATERIALIZED (SELECT row_number() OVER () AS id, *, CAST(datetime AS DATE) AS day FROM ({CLEAN_TRANSACTIONS_SQL})),
entries AS (SELECT * FROM product_prices WHERE price >= 0 AND cost >= 0 AND isfinite(price) AND isfinite(cost)),
valued AS (
  SELECT l.id, arg_max(struct_pack(p := e.price, c := e.cost), (e.valid_from, e.price_id)) AS entry
  FROM lines l JOIN entries e ON e.product_id = l.product_id AND e.valid_from <= l.day GROUP BY l.id),
sums AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, store, category, round(sum(quantity), 5) AS units,
         round(coalesce(sum(quantity * entry.p), 0), 5) AS revenue, round(coalesce(sum(quantity * entry.c), 0), 5) AS cost,
         round(coalesce(sum(quantity) FILTER (entry IS NULL), 0), 5) AS unpriced_units
  FROM lines LEFT JOIN valued USING (id) GROUP BY ALL)
SELECT month, store, category, units, revenue, cost, revenue - cost AS profit,
       CASE WHEN revenue <> 0 THEN (revenue - cost) / revenue END AS margin, unpriced_units
FROM sums
"""
