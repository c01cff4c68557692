"""Reports per store: headline figures, rush hours and returned goods.

Each is one or two grouped aggregations over the clean lines, with partial
sums before the shuffle.  Store names are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL


def store_kpis(tx: DataFrame) -> DataFrame:
    """Total units and distinct baskets, customers and products of each store."""
    return tx.groupBy("store").agg(
        F.sum("quantity").cast("double").alias("total_units"),
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("product_id").alias("total_products"),
    )


def returns_report(tx: DataFrame) -> DataFrame:
    """Returned goods per product and store, beside the units sold there."""
    returned = F.col("quantity") < 0
    return tx.groupBy("product_id", "store").agg(
        F.count_if(returned).alias("return_lines"),
        F.count_distinct(F.when(returned, F.col("transaction_id"))).alias("return_transactions"),
        F.sum(F.when(returned, -F.col("quantity")).otherwise(0.0)).alias("returned_units"),
        F.sum(F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(0.0)).alias("sold_units"),
    ).where("return_lines > 0")


def store_rush_hours(tx: DataFrame) -> DataFrame:
    """Baskets per store, weekday (1 is Sunday) and hour: the mean over the days
    the store was open on that weekday, and the busiest such day.

    A basket counts once in each store, day and hour it has a line in.
    """
    hours = tx.select("store", F.to_date("datetime").alias("day"), F.hour("datetime").alias("hour"), "transaction_id")
    per_day = hours.groupBy("store", "day", "hour").agg(F.count_distinct("transaction_id").alias("n"))
    per_day = per_day.withColumn("weekday", F.dayofweek("day"))
    open_days = per_day.groupBy("store", "weekday").agg(F.count_distinct("day").alias("open_days"))
    peak = F.max_by(F.col("day"), F.struct("n", -F.unix_date("day")))
    per_hour = per_day.groupBy("store", "weekday", "hour").agg(F.sum("n").alias("total"), F.max("n").alias("peak_transactions"), peak.alias("peak_day"))
    return per_hour.join(open_days, ["store", "weekday"]).select(
        "store", "weekday", "hour", "open_days", (F.col("total") / F.col("open_days")).alias("avg_transactions"), "peak_transactions", "peak_day"
    )


# --- reference SQL ------------------------------------------------------------
# The same results as plain SQL over ``purchase_lines`` (DuckDB dialect).

STORE_KPIS_SQL = f"""
SELECT store, CAST(sum(quantity) AS DOUBLE) AS total_units, count(DISTINCT transaction_id) AS total_transactions,
       count(DISTINCT customer_id) AS total_customers, count(DISTINCT product_id) AS total_products
FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY store
"""

RETURNS_REPORT_SQL = f"""
SELECT product_id, store, count(*) FILTER (quantity < 0) AS return_lines,
       count(DISTINCT transaction_id) FILTER (quantity < 0) AS return_transactions,
       CAST(-sum(quantity) FILTER (quantity < 0) AS DOUBLE) AS returned_units,
       CAST(coalesce(sum(quantity) FILTER (quantity > 0), 0) AS DOUBLE) AS sold_units
FROM ({CLEAN_TRANSACTIONS_SQL}) GROUP BY product_id, store HAVING min(quantity) < 0
"""

STORE_RUSH_HOURS_SQL = f"""
WITH lines AS (
  SELECT store, CAST(datetime AS DATE) AS day, dayofweek(datetime) + 1 AS weekday, hour(datetime) AS hour, transaction_id
  FROM ({CLEAN_TRANSACTIONS_SQL})
), days AS (SELECT store, weekday, count(DISTINCT day) AS open_days FROM lines GROUP BY ALL),
per_day AS (SELECT store, weekday, hour, day, count(DISTINCT transaction_id) AS n FROM lines GROUP BY ALL)
SELECT store, CAST(weekday AS INT) AS weekday, CAST(hour AS INT) AS hour, any_value(open_days) AS open_days,
       sum(n) / any_value(open_days) AS avg_transactions, max(n) AS peak_transactions,
       first(day ORDER BY n DESC, day) AS peak_day
FROM per_day JOIN days USING (store, weekday) GROUP BY store, weekday, hour
"""
