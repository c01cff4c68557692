"""When customers come back, and when stores became busier or quieter."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import beside
from basketlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL


def next_visit_times(tx: DataFrame, segments: DataFrame) -> DataFrame:
    """For each segment and number of days: how many visits were still without a
    next one, how many got it on that day, and the share still without after it.

    A visit is a day with a purchase.  The wait after a customer's last visit is
    open: it counts for as long as it has lasted by the end of the data, so
    customers who have not come back yet do not bias the result.
    """
    days = tx.select("customer_id", F.to_date("datetime").alias("day")).distinct()
    next_day = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    waits = beside(days.withColumn("next_day", next_day), tx.agg(F.to_date(F.max("datetime")).alias("last")))
    waits = waits.join(segments.select("customer_id", "cluster"), "customer_id").select(
        "cluster", F.datediff(F.coalesce("next_day", "last"), "day").alias("days"), F.col("next_day").isNotNull().alias("ended")
    )
    # From here on there is one row for each segment and number of days.
    lengths = waits.groupBy("cluster", "days").agg(F.count(F.lit(1)).alias("waits"), F.count(F.when(F.col("ended"), 1)).alias("returned"))
    longer = Window.partitionBy("cluster").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.partitionBy("cluster").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    known = lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0")
    left = F.coalesce(F.log(1 - F.col("returned") / F.col("at_risk")), F.lit(-math.inf))
    return known.select("cluster", "days", "at_risk", "returned", F.exp(F.sum(left).over(shorter)).alias("still_away"))


# --- level shifts ---------------------------------------------------------------

#: Cost of each run, in units of the variance between weeks times ln(weeks).
RUN_COST = 3.0
#: Divisions whose costs differ by less, relatively, count as equal.
EQUAL = 1e-9


def cheapest_runs(series: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into runs ``(first, end)`` of steady level.

    The cost is the squared distance of all values from their run's mean, and a
    fixed price for each run.  The best division of every tail of the series
    follows from those of the shorter tails.  Of equal divisions, the one with
    the fewest runs wins, then the one with the shorter first differing run.
    """
    n = len(series)
    noise = float(np.mean(np.diff(series) ** 2)) / 2 if n > 1 else 0.0
    price = RUN_COST * noise * math.log(n)
    level = series - series.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (level, level * level))
    cost, runs, cut = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        total = sums[ends] - sums[i]
        spread = np.maximum(squares[ends] - squares[i] - total * total / (ends - i), 0)
        whole = spread + price + cost[ends]
        equal = np.flatnonzero(whole <= whole.min() + EQUAL * max(1.0, abs(whole.min())))
        best = equal[np.argmin(runs[ends[equal]])]  # the first of the fewest runs is the shortest
        cost[i], runs[i], cut[i] = whole[best], runs[ends[best]] + 1, ends[best]
    found, at = [], 0
    while at < n:
        found.append((at, int(cut[at])))
        at = int(cut[at])
    return found


def traffic_shifts(tx: DataFrame) -> DataFrame:
    """The runs of weeks in which each store's number of baskets kept its level.

    Only whole weeks (Sunday to Saturday) count; a week without baskets counts
    as 0.  Baskets are counted by Spark; a store's series, one number for each
    week, is then cut in one piece.
    """
    day = F.to_date("datetime")
    sunday = F.date_sub(day, F.dayofweek(day) - 1)
    first, last = F.min(day), F.max(day)
    weeks = tx.agg(
        F.date_add(first, F.pmod(8 - F.dayofweek(first), F.lit(7)).cast("int")).alias("first_week"),
        F.date_sub(last, F.pmod(F.dayofweek(last), F.lit(7)) + 6).alias("last_week"),
    )
    counts = tx.groupBy("store", sunday.alias("week")).agg(F.count_distinct("transaction_id").alias("n"))
    counts = beside(counts, weeks).where(F.col("week").between(F.col("first_week"), F.col("last_week")))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        begin = rows["first_week"].iloc[0]
        series = np.zeros((rows["last_week"].iloc[0] - begin).days // 7 + 1)
        series[[(w - begin).days // 7 for w in rows["week"]]] = rows["n"]
        runs = cheapest_runs(series)
        means = [float(series[a:b].mean()) for a, b in runs]
        return pd.DataFrame({
            "store": rows["store"].iloc[0], "start_week": [begin + pd.Timedelta(days=7 * a).to_pytimedelta() for a, _ in runs],
            "weeks": [b - a for a, b in runs], "mean_transactions": means,
            "change": [None, *(b - a for a, b in zip(means, means[1:]))],
        })

    return counts.groupBy("store").applyInPandas(cut, "store string, start_week date, weeks long, mean_transactions double, change double")


# --- reference SQL ------------------------------------------------------------
# Waits compared with each other directly (DuckDB dialect); ``segments`` holds
# ``customer_id`` and ``cluster``.

NEXT_VISIT_TIMES_SQL = f"""
WITH visits AS (SELECT DISTINCT customer_id, CAST(datetime AS DATE) AS day FROM ({CLEAN_TRANSACTIONS_SQL})),
waits AS (
  SELECT cluster, v.day, min(n.day) AS next_day, coalesce(min(n.day), (SELECT max(day) FROM visits)) - v.day AS days
  FROM visits v JOIN segments USING (customer_id) LEFT JOIN visits n ON n.customer_id = v.customer_id AND n.day > v.day
  GROUP BY cluster, v.customer_id, v.day),
ends AS (SELECT DISTINCT cluster, days FROM waits WHERE next_day IS NOT NULL),
steps AS (
  SELECT e.cluster, e.days, count(*) AS at_risk, count(*) FILTER (w.days = e.days AND next_day IS NOT NULL) AS returned
  FROM ends e JOIN waits w ON w.cluster = e.cluster AND w.days >= e.days GROUP BY ALL)
SELECT cluster, CAST(days AS INT) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY cluster ORDER BY days) AS still_away
FROM steps
"""
