"""Headline figures, time series, rankings and distributions.

Every result is one declarative aggregation over the clean lines, so Spark
runs a partial (map-side) aggregation before the shuffle and the shuffle only
carries one row per group and partition.  Rankings are ``orderBy`` + ``limit``
(a single top-k operator) or a ``row_number`` filter, which Spark turns into a
per-partition group limit before the exchange.  All text keys are compared as
exact text, and every ranking has a total order so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import day_text, one_row, week_key, week_us_key
from basketlens.functions.quantiles import exact_quantiles
from basketlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL, WEEK_KEY_SQL, WEEK_US_KEY_SQL


def _day(tx: DataFrame) -> DataFrame:
    return tx.withColumn("day", F.to_date("datetime"))


def kpis(tx: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Total units and distinct baskets, customers and products, in one row (of
    each group, if given)."""
    return tx.groupBy(*group_cols).agg(
        F.sum("quantity").cast("double").alias("total_units"),
        F.count_distinct("transaction_id").alias("total_transactions"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("product_id").alias("total_products"),
    )


def kpis_approx(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Headline figures with HyperLogLog++ distinct counts (exact unit sum).

    Each estimate needs only a fixed-size sketch per partition, so the final
    merge is independent of the number of distinct values.
    """
    return tx.agg(
        F.sum("quantity").cast("double").alias("total_units"),
        F.approx_count_distinct("transaction_id", rsd).alias("approx_transactions"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.approx_count_distinct("product_id", rsd).alias("approx_products"),
    )


def per_source_kpis(tx: DataFrame) -> DataFrame:
    """The headline figures of each source file, counted within that file."""
    return kpis(tx, ("source_name",))


def source_profile(tx: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per source file: clean line count and first and last purchase day."""
    return tx.groupBy(*group_cols, "source_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        day_text(F.min("datetime")).alias("date_min"),
        day_text(F.max("datetime")).alias("date_max"),
    )


def dataset_profile(tx: DataFrame, name: str) -> DataFrame:
    """The same profile for a whole dataset given one name."""
    return tx.agg(
        F.count(F.lit(1)).alias("row_count"),
        day_text(F.min("datetime")).alias("date_min"),
        day_text(F.max("datetime")).alias("date_max"),
    ).select(F.lit(name).alias("source_name"), "row_count", "date_min", "date_max")


def daily_transactions(tx: DataFrame) -> DataFrame:
    """Distinct baskets per purchase day, ascending, without gap filling."""
    return (
        _day(tx)
        .groupBy("day")
        .agg(F.count_distinct("transaction_id").alias("transactions"))
        .orderBy("day")
    )


def daily_transactions_approx(tx: DataFrame, log_registers: int = 12) -> DataFrame:
    """Approximate distinct baskets per purchase day, from a sketch per day that
    is exact for small counts and within about 2% beyond."""
    baskets = F.hll_sketch_estimate(F.hll_sketch_agg("transaction_id", log_registers))
    return _day(tx).groupBy("day").agg(baskets.alias("approx_transactions")).orderBy("day")


def daily_units(tx: DataFrame) -> DataFrame:
    """Units per purchase day, ascending, without gap filling."""
    return _day(tx).groupBy("day").agg(F.sum("quantity").cast("double").alias("units")).orderBy("day")


def weekly_units(tx: DataFrame) -> DataFrame:
    """Units per Sunday-start week, weeks numbered from 00 in each year."""
    return (
        tx.groupBy(week_key(F.to_date("datetime")).alias("week"))
        .agg(F.sum("quantity").cast("double").alias("units"))
        .orderBy("week")
    )


def weekly_units_us(tx: DataFrame) -> DataFrame:
    """Units per Sunday-start week where week 01 holds 1 January."""
    return (
        tx.groupBy(week_us_key(F.to_date("datetime")).alias("week_us"))
        .agg(F.sum("quantity").cast("double").alias("units"))
        .orderBy("week_us")
    )


def category_volume(tx: DataFrame) -> DataFrame:
    """Units per category, largest first, every category listed."""
    return (
        tx.groupBy("category")
        .agg(F.sum("quantity").cast("double").alias("units"))
        .orderBy(F.desc("units"), F.asc("category"))
    )


def category_customer_units(tx: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Units per (category, customer) pair that has a purchase."""
    return tx.groupBy(*group_cols, "category", "customer_id").agg(F.sum("quantity").cast("double").alias("units"))


def category_boxplot(tx: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact five-number summary, per category, of units per buying customer.

    Quartiles interpolate linearly between order statistics.
    """
    quantiles = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}
    return exact_quantiles(category_customer_units(tx, group_cols), [*group_cols, "category"], "units", quantiles)


def category_boxplot_approx(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-category five-number summary with bounded-memory quantile sketches.

    ``percentile_approx`` returns sample values whose rank error is at most
    n / accuracy; min and max stay exact.
    """
    return (
        category_customer_units(tx)
        .groupBy("category")
        .agg(
            F.min("units").alias("min"),
            F.percentile_approx("units", [0.25, 0.5, 0.75], accuracy).alias("_q"),
            F.max("units").alias("max"),
        )
        .select(
            "category",
            F.col("min").cast("double").alias("min"),
            F.col("_q")[0].cast("double").alias("q1"),
            F.col("_q")[1].cast("double").alias("median"),
            F.col("_q")[2].cast("double").alias("q3"),
            F.col("max").cast("double").alias("max"),
        )
    )


def top_products(tx: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the most units, ties by product id."""
    return (
        tx.groupBy("product_id")
        .agg(F.sum("quantity").cast("double").alias("units"))
        .orderBy(F.desc("units"), F.asc("product_id"))
        .limit(n)
    )


def top_customers(tx: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the most distinct baskets, ties by customer id."""
    return (
        tx.groupBy("customer_id")
        .agg(F.count_distinct("transaction_id").alias("transactions"))
        .orderBy(F.desc("transactions"), F.asc("customer_id"))
        .limit(n)
    )


def per_source_top_products(tx: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the most units within each source file."""
    units = tx.groupBy("source_name", "product_id").agg(F.sum("quantity").cast("double").alias("units"))
    w = Window.partitionBy("source_name").orderBy(F.desc("units"), F.asc("product_id"))
    return (
        units.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("source_name", F.col("rank").cast("int").alias("rank"), "product_id", "units")
    )


def headline_leaders(tx: DataFrame) -> DataFrame:
    """One row: top product and category by units, peak day by baskets.

    Each leader is a min over a (negated measure, key) struct, a single
    aggregation with no sort; the three one-row results are put side by side.
    """

    def leader(key: str, measure: F.Column, name: str) -> DataFrame:
        per_key = tx.groupBy(key).agg(measure.alias("m"))
        # Highest measure first; ties go to the smallest key.
        return per_key.agg(
            F.min_by(F.col(key), F.struct(-F.col("m"), F.col(key))).alias(name)
        )

    product = leader("product_id", F.sum("quantity"), "top_product")
    category = leader("category", F.sum("quantity"), "top_category")
    day = (
        _day(tx)
        .groupBy("day")
        .agg(F.count_distinct("transaction_id").alias("m"))
        .agg(F.min_by(F.col("day"), F.struct(-F.col("m"), F.col("day"))).alias("peak_day"))
    )
    return one_row(product, category, day)


# --- reference SQL ------------------------------------------------------------
# The same results as plain SQL over a ``purchase_lines`` table (DuckDB
# dialect), built on the reference cleaning SQL; the tests compare each
# DataFrame operator with its SQL row for row.

_CLEAN = f"WITH clean AS ({CLEAN_TRANSACTIONS_SQL}), dated AS (SELECT *, CAST(datetime AS DATE) AS day FROM clean)"

KPIS_SQL = f"""{_CLEAN}
SELECT CAST(sum(quantity) AS DOUBLE) AS total_units, count(DISTINCT transaction_id) AS total_transactions,
       count(DISTINCT customer_id) AS total_customers, count(DISTINCT product_id) AS total_products
FROM clean
"""

PER_SOURCE_KPIS_SQL = f"""{_CLEAN}
SELECT source_name, CAST(sum(quantity) AS DOUBLE) AS total_units,
       count(DISTINCT transaction_id) AS total_transactions,
       count(DISTINCT customer_id) AS total_customers, count(DISTINCT product_id) AS total_products
FROM clean GROUP BY source_name
"""

SOURCE_PROFILE_SQL = f"""{_CLEAN}
SELECT source_name, count(*) AS row_count, strftime(min(day), '%Y-%m-%d') AS date_min,
       strftime(max(day), '%Y-%m-%d') AS date_max
FROM dated GROUP BY source_name
"""

DAILY_TRANSACTIONS_SQL = f"""{_CLEAN}
SELECT day, count(DISTINCT transaction_id) AS transactions FROM dated GROUP BY day ORDER BY day
"""

DAILY_UNITS_SQL = f"""{_CLEAN}
SELECT day, CAST(sum(quantity) AS DOUBLE) AS units FROM dated GROUP BY day ORDER BY day
"""

WEEKLY_UNITS_SQL = f"""{_CLEAN}
SELECT {WEEK_KEY_SQL} AS week, CAST(sum(quantity) AS DOUBLE) AS units FROM dated GROUP BY 1 ORDER BY 1
"""

WEEKLY_UNITS_US_SQL = f"""{_CLEAN}
SELECT {WEEK_US_KEY_SQL} AS week_us, CAST(sum(quantity) AS DOUBLE) AS units FROM dated GROUP BY 1 ORDER BY 1
"""

CATEGORY_VOLUME_SQL = f"""{_CLEAN}
SELECT category, CAST(sum(quantity) AS DOUBLE) AS units FROM clean GROUP BY category
ORDER BY units DESC, category
"""

CATEGORY_CUSTOMER_UNITS_SQL = f"""{_CLEAN}
SELECT category, customer_id, CAST(sum(quantity) AS DOUBLE) AS units FROM clean GROUP BY category, customer_id
"""

CATEGORY_BOXPLOT_SQL = f"""{_CLEAN},
pairs AS (SELECT category, customer_id, sum(quantity) AS units FROM clean GROUP BY category, customer_id)
SELECT category, CAST(min(units) AS DOUBLE) AS min, quantile_cont(units, 0.25) AS q1,
       quantile_cont(units, 0.5) AS median, quantile_cont(units, 0.75) AS q3,
       CAST(max(units) AS DOUBLE) AS max
FROM pairs GROUP BY category
"""

TOP_PRODUCTS_SQL = f"""{_CLEAN}
SELECT product_id, CAST(sum(quantity) AS DOUBLE) AS units FROM clean GROUP BY product_id
ORDER BY units DESC, product_id LIMIT 10
"""

TOP_CUSTOMERS_SQL = f"""{_CLEAN}
SELECT customer_id, count(DISTINCT transaction_id) AS transactions FROM clean GROUP BY customer_id
ORDER BY transactions DESC, customer_id LIMIT 10
"""

PER_SOURCE_TOP_PRODUCTS_SQL = f"""{_CLEAN},
units AS (SELECT source_name, product_id, CAST(sum(quantity) AS DOUBLE) AS units
          FROM clean GROUP BY source_name, product_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY units DESC, product_id) AS rank
           FROM units)
SELECT source_name, CAST(rank AS INTEGER) AS rank, product_id, units FROM ranked WHERE rank <= 10
"""

HEADLINE_LEADERS_SQL = f"""{_CLEAN}
SELECT
  (SELECT product_id FROM clean GROUP BY product_id ORDER BY sum(quantity) DESC, product_id LIMIT 1)
    AS top_product,
  (SELECT category FROM clean GROUP BY category ORDER BY sum(quantity) DESC, category LIMIT 1)
    AS top_category,
  (SELECT day FROM dated GROUP BY day ORDER BY count(DISTINCT transaction_id) DESC, day LIMIT 1)
    AS peak_day
"""
