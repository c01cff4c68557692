"""Stock and staff planning: how products rotate, how many visits to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import beside
from basketlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL

FORECAST_DAYS = 28

#: Stock is to cover demand in all but one of so many weeks.
COVERED_WEEKS = 20
#: What a unit too few and a unit left over cost.
SHORT, OVER = 1 - 1 / COVERED_WEEKS, 1 / COVERED_WEEKS
TEST_WEEKS = 4
#: Weeks before a forecast that show how much to keep, and the choices: ranks of a
#: product's weekly demands, counted from the one that the past alone asks for.
TUNING_WEEKS, RANKS = 13, (-1, 0, 1, 2)


def stock_rotation(tx: DataFrame) -> DataFrame:
    """How fast and evenly each product sells in each store.

    Means and deviations cover all weeks (Sunday to Saturday) of the table; weeks
    without sales count as 0.  Products are ranked by units within their store,
    with the share of the store's units that they and all before them hold.
    """
    week = F.floor((F.unix_date(F.to_date("datetime")) + 4) / 7)  # day 0 was a Thursday
    weeks = tx.agg((F.max(week) - F.min(week) + 1).alias("weeks"))
    weekly = tx.groupBy("store", "product_id", week.alias("week")).agg(F.sum("quantity").alias("u"))
    products = weekly.groupBy("store", "product_id").agg(
        F.round(F.sum("u"), 3).alias("units"), F.count("u").alias("sold"), F.avg("u").alias("mean"), F.var_pop("u").alias("variance")
    )
    idle = F.col("weeks") - F.col("sold")
    squares = F.col("sold") * (F.col("variance") + F.col("mean") * F.col("mean") * idle / F.col("weeks"))
    ranked = Window.partitionBy("store").orderBy(F.desc("units"), "product_id")
    so_far = F.sum("units").over(ranked.rowsBetween(Window.unboundedPreceding, 0))
    in_store = F.round(F.sum("units").over(Window.partitionBy("store")), 3)
    return beside(products, weeks).select(
        "store", "product_id", "units",
        (F.col("units") / F.col("weeks")).alias("weekly_mean"),
        F.coalesce(F.sqrt(F.try_divide(squares, F.col("weeks") - 1)), F.lit(0.0)).alias("weekly_deviation"),
        F.row_number().over(ranked).cast("long").alias("rank"),
        F.try_divide(so_far, in_store).alias("cumulative_share"),
    )


def store_traffic_forecast(tx: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Baskets to expect per store and day: the mean of the same weekday so far.

    The last ``days`` days are forecast from the days before them, beside the
    baskets that came; the next ``days`` from the whole table.  A store needs a
    line before the tested days.
    """
    visits = tx.groupBy("store", F.to_date("datetime").alias("day")).agg(F.count_distinct("transaction_id").alias("n"))
    period = tx.agg(F.to_date(F.min("datetime")).alias("first"), F.to_date(F.max("datetime")).alias("last"))
    period = period.withColumn("trained", F.date_sub("last", days))
    past = F.when(F.col("day") <= F.col("trained"), F.col("n"))
    visits = beside(visits, period)
    stores = visits.groupBy("store", *period.columns).agg(F.sum(past).alias("store_past")).where("store_past > 0")
    weekdays = visits.groupBy("store", F.dayofweek("day").alias("weekday")).agg(F.sum(past).alias("past"), F.sum("n").alias("all"))
    calendar = stores.withColumn("day", F.explode(F.sequence(F.date_sub("last", days - 1), F.date_add("last", days))))
    rows = (
        calendar.withColumn("weekday", F.dayofweek("day"))
        .join(weekdays, ["store", "weekday"], "left")
        .join(visits.select("store", "day", "n"), ["store", "day"], "left")
    )
    same_days = _same_weekdays("trained")
    any_day = F.col("store_past") / (F.datediff("trained", "first") + 1)
    tested = F.when(same_days > 0, F.coalesce("past", F.lit(0)) / same_days).otherwise(any_day)
    coming = F.coalesce("all", F.lit(0)) / _same_weekdays("last")
    known = F.col("day") <= F.col("last")
    return rows.select(
        "store", "day",
        F.when(known, F.coalesce("n", F.lit(0))).cast("long").alias("transactions"),
        F.when(known, tested).otherwise(coming).alias("forecast"),
    )


def _same_weekdays(until: str) -> Column:
    """How many days from ``first`` to ``until`` fall on the weekday of ``day``."""
    return F.floor(F.datediff(until, "day") / 7) - F.floor((F.datediff("first", "day") - 1) / 7)


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Root mean squared error of each store's forecast on the days already known."""
    gap = F.col("forecast") - F.col("transactions")
    known = forecast.where(F.col("transactions").isNotNull())
    return known.groupBy("store").agg(F.count(gap).alias("days"), F.avg("transactions").alias("avg_transactions"), F.sqrt(F.avg(gap * gap)).alias("rmse"))


def replenishment_plan(tx: DataFrame) -> DataFrame:
    """Units of each product that each store should hold for a week, so that they
    cover demand in 19 of 20 weeks.

    Weeks run from Sunday to Saturday, and only whole ones count.  The last
    ``TEST_WEEKS`` are planned from the weeks before them, beside the ``demand``
    that came; the week after them from all.  Returned goods are no demand.
    Products that a store sold only since the tested weeks began are left out.
    """
    return _planned_weeks(tx).drop("plain")


def replenishment_loss(tx: DataFrame) -> DataFrame:
    """What the tested weeks' proposals would have cost, at ``SHORT`` for each unit
    missing and ``OVER`` for each left over, beside a plain proposal: the smallest
    demand of the past that 95% of its weeks do not exceed."""
    def loss(stock: str) -> Column:
        return F.coalesce(F.sum(_loss(F.col("demand"), F.col(stock))), F.lit(0.0))

    known = _planned_weeks(tx).where("demand is not null")
    return known.agg(F.count(F.lit(1)).alias("proposals"), loss("proposed").alias("loss"), loss("plain").alias("plain_loss"))


def _planned_weeks(tx: DataFrame) -> DataFrame:
    """The plan, with the ``plain`` proposal for each week.

    A product's weekly demands are kept in one array, no longer than the table has
    weeks.  Which of them to hold is chosen once for all products: the rank that
    would have cost least over the ``TUNING_WEEKS`` before the forecast.
    """
    day = F.unix_date(F.to_date("datetime"))
    period = tx.agg(F.ceil((F.min(day) + 4) / 7).alias("first"), F.floor((F.max(day) + 5) / 7).alias("coming"))
    weekly = tx.groupBy("store", "product_id", F.floor((day + 4) / 7).alias("week")).agg(F.sum(F.greatest("quantity", F.lit(0.0))).alias("units"))
    weekly = beside(weekly, period).where("week >= first and week < coming")
    goods = weekly.groupBy("store", "product_id", "first", "coming").agg(F.collect_list(F.struct("week", "units")).alias("sales"))

    tested, coming = F.col("coming") - TEST_WEEKS, F.col("coming")
    tried = goods.select(_tuning_losses(tested).alias("tested"), _tuning_losses(coming).alias("coming"))
    ranks = tried.agg(_cheapest("tested").alias("tested_rank"), _cheapest("coming").alias("coming_rank"))
    planned = beside(goods.where(F.exists("sales", lambda s: s["week"] < tested)), ranks).select(
        "store", "product_id", "sales", "coming",
        _stock(tested, F.col("tested_rank")).alias("tested_stock"), _stock(coming, F.col("coming_rank")).alias("coming_stock"),
        _stock(tested, F.lit(0)).alias("tested_plain"), _stock(coming, F.lit(0)).alias("coming_plain"),
        F.explode(F.sequence(tested, coming)).alias("planned"),
    )
    sold = F.get(F.filter("sales", lambda s: s["week"] == F.col("planned")), F.lit(0))["units"]
    known = F.col("planned") < coming
    return planned.select(
        "store", "product_id", F.date_from_unix_date((F.col("planned") * 7 - 4).cast("int")).alias("week"),
        F.when(known, F.coalesce(sold, F.lit(0.0))).alias("demand"),
        F.when(known, F.col("tested_stock")).otherwise(F.col("coming_stock")).alias("proposed"),
        F.when(known, F.col("tested_plain")).otherwise(F.col("coming_plain")).alias("plain"),
    )


def _loss(demand: Column, stock: Column) -> Column:
    return F.greatest(SHORT * (demand - stock), OVER * (stock - demand))


def _stock(until: Column, rank: Column) -> Column:
    """The largest weekly demand before ``until`` but for one in ``COVERED_WEEKS``
    and ``rank`` more; 0 if there were fewer weeks with sales."""
    past = F.transform(F.filter("sales", lambda s: s["week"] < until), lambda s: s["units"])
    place = F.greatest(F.floor((until - F.col("first")) / COVERED_WEEKS) + rank, F.lit(0))
    return F.coalesce(F.get(F.sort_array(past, asc=False), place.cast("int")), F.lit(0.0))


def _tuning_losses(until: Column) -> Column:
    """The loss of each of ``RANKS`` over the ``TUNING_WEEKS`` before ``until``."""
    start = until - TUNING_WEEKS
    stocks = F.transform(F.array(*map(F.lit, RANKS)), lambda rank: _stock(start, rank))
    sales = F.filter("sales", lambda s: (s["week"] >= start) & (s["week"] < until))
    idle = TUNING_WEEKS - F.size(sales)
    return F.transform(stocks, lambda stock: F.aggregate(sales, idle * OVER * stock, lambda sum_, s: sum_ + _loss(s["units"], stock)))


def _cheapest(losses: str) -> Column:
    """The rank with the smallest sum; of equal ones that nearest to 0."""
    sums = [F.struct(F.round(F.sum(F.get(losses, F.lit(i))), 6), F.lit(abs(rank)), F.lit(rank).alias("rank")) for i, rank in enumerate(RANKS)]
    return F.array_min(F.array(*sums))["rank"]


# --- reference SQL ------------------------------------------------------------
# The same results as plain SQL over ``purchase_lines`` (DuckDB dialect), with
# every idle week and day written out.

STOCK_ROTATION_SQL = f"""
WITH lines AS MATERIALIZED (
  SELECT store, product_id, quantity, CAST(datetime AS DATE) - CAST(dayofweek(datetime) AS INT) AS week
  FROM ({CLEAN_TRANSACTIONS_SQL})),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week FROM lines),
goods AS (SELECT DISTINCT store, product_id FROM lines),
sold AS (SELECT store, product_id, week, sum(quantity) AS u FROM lines GROUP BY ALL),
filled AS (SELECT store, product_id, coalesce(u, 0) AS u FROM goods CROSS JOIN weeks LEFT JOIN sold USING (store, product_id, week)),
products AS (
  SELECT store, product_id, round(sum(u), 3) AS units, count(*) AS weeks, coalesce(stddev_samp(u), 0) AS weekly_deviation
  FROM filled GROUP BY ALL)
SELECT store, product_id, units, units / weeks AS weekly_mean, weekly_deviation,
       row_number() OVER ranked AS rank,
       sum(units) OVER ranked / nullif(round(sum(units) OVER (PARTITION BY store), 3), 0) AS cumulative_share
FROM products WINDOW ranked AS (PARTITION BY store ORDER BY units DESC, product_id)
"""

STORE_TRAFFIC_FORECAST_SQL = f"""
WITH lines AS MATERIALIZED (SELECT store, transaction_id, CAST(datetime AS DATE) AS day FROM ({CLEAN_TRANSACTIONS_SQL})),
bounds AS (SELECT min(day) AS a, max(day) AS z FROM lines),
calendar AS (SELECT CAST(unnest(generate_series(a, z + {FORECAST_DAYS}, INTERVAL 1 DAY)) AS DATE) AS day, z FROM bounds),
visits AS (SELECT store, day, count(DISTINCT transaction_id) AS n FROM lines GROUP BY ALL),
stores AS (SELECT DISTINCT store FROM lines, bounds WHERE day <= z - {FORECAST_DAYS}),
filled AS (
  SELECT store, day, z, CASE WHEN day <= z THEN coalesce(n, 0) END AS n
  FROM stores CROSS JOIN calendar LEFT JOIN visits USING (store, day))
SELECT f.store, f.day, f.n AS transactions,
       coalesce(avg(p.n) FILTER (dayofweek(p.day) = dayofweek(f.day)), avg(p.n)) AS forecast
FROM filled f JOIN filled p ON p.store = f.store AND p.day <= CASE WHEN f.day <= f.z THEN f.z - {FORECAST_DAYS} ELSE f.z END
WHERE f.day > f.z - {FORECAST_DAYS}
GROUP BY f.store, f.day, f.n
"""
