"""How many baskets each loyalty customer can be expected to buy."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import beside

COUNTER_SALES = "C0000000000"
DAYS = 28
#: Days after which the seasons repeat, in whole weeks.
YEAR = 364
#: Baskets that the share of a season must outweigh before it counts in full.
SEASON_PRIOR = 100


def expected_baskets(counts: dict[int, int], rounds: int = 300, rates: int = 80) -> dict[int, float]:
    """What customers with each number of baskets can expect in as long a time again.

    Baskets come at random, at a rate of each customer's own.  How the rates are
    spread is not assumed: a weight for each of a range of rates is fitted so
    that the given numbers of customers by baskets become likeliest.  Customers
    without any basket are not known, so the chance of having none is taken out.
    """
    baskets = np.array(sorted(counts), float)
    customers = np.array([counts[int(n)] for n in baskets], float)
    rate = np.geomspace(0.05, 2 * baskets.max(), rates)
    factorial = np.array([math.lgamma(n + 1) for n in baskets])
    chance = np.exp(baskets[:, None] * np.log(rate) - rate - factorial[:, None] - np.log(-np.expm1(-rate)))
    weight = np.full(rates, 1 / rates)
    for _ in range(rounds):
        likely = chance * weight
        likely /= likely.sum(axis=1, keepdims=True)
        weight = customers @ likely / customers.sum()
    return dict(zip(baskets.astype(int).tolist(), (likely @ rate).tolist()))


def customer_outlook(tx: DataFrame) -> DataFrame:
    """Baskets each customer will buy in the next ``DAYS`` days, and what the
    same method would have said of the last ``DAYS`` days.

    A forecast is the rate to expect of a customer with so many baskets, given
    how the rates of all customers are spread, times the season: how busy the
    same days were a year before.  Counter sales have no customer and are left
    out.  A customer new in the tested days has no forecast for them.

    Only the number of customers by baskets and of baskets by day reach the
    driver, both of which stay small however many customers there are.
    """
    own = tx.where(F.col("customer_id") != COUNTER_SALES)
    baskets = own.groupBy("customer_id", "transaction_id").agg(F.to_date(F.min("datetime")).alias("day"))
    daily = [(r.day, r.n) for r in baskets.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()]
    first, last = min(daily, default=(date.min,))[0], own.agg(F.to_date(F.max("datetime"))).first()[0]
    tested = F.col("day") > F.date_sub(F.lit(last), DAYS)
    customers = baskets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("baskets"), F.count(F.when(tested, 1)).alias("test_baskets")
    ).withColumn("earlier", F.col("baskets") - F.col("test_baskets"))

    by_day = {(day - first).days: n for day, n in daily}
    length = (last - first).days + 1 if daily else 0
    return (
        customers.join(_forecasts(customers, "earlier", "test_forecast", by_day, length - DAYS), "earlier", "left")
        .join(_forecasts(customers, "baskets", "next_forecast", by_day, length), "baskets")
        .select("customer_id", "baskets", "test_baskets", "test_forecast", "next_forecast")
    )


def _forecasts(customers: DataFrame, baskets: str, name: str, by_day: dict[int, int], length: int) -> DataFrame:
    """The forecast for the ``DAYS`` days after the first ``length`` ones, for each
    number of baskets bought until then."""
    counts = {r[0]: r[1] for r in customers.where(F.col(baskets) > 0).groupBy(baskets).agg(F.count(F.lit(1))).collect()}
    share = DAYS / length * _season(by_day, length) if length > 0 else 0.0
    rows = [(n, share * expected) for n, expected in expected_baskets(counts).items()] if counts else []
    return customers.sparkSession.createDataFrame(rows, f"{baskets} long, {name} double")


def _season(days: dict[int, int], length: int) -> float:
    """How busy the ``DAYS`` days after ``length`` were a year before, against the
    mean of the year that began with them.  Without a whole year before, 1."""
    start = length - YEAR
    if start < 0:
        return 1.0
    there = sum(days.get(d, 0) for d in range(start, start + DAYS))
    usual = sum(days.get(d, 0) for d in range(start, length)) * DAYS / YEAR
    return (there + SEASON_PRIOR) / (usual + SEASON_PRIOR)


def outlook_error(outlook: DataFrame, tx: DataFrame) -> DataFrame:
    """Root mean squared error of the tested forecasts, beside that of a plain
    one: the customer's baskets so far, spread evenly over all days."""
    own = tx.where(F.col("customer_id") != COUNTER_SALES)
    length = own.agg((F.datediff(F.to_date(F.max("datetime")), F.to_date(F.min("datetime"))) + 1 - DAYS).alias("length"))
    plain = DAYS * (F.col("baskets") - F.col("test_baskets")) / F.col("length")

    def error(forecast: Column) -> Column:
        return F.sqrt(F.avg((forecast - F.col("test_baskets")) ** 2))

    return beside(outlook.where("test_forecast is not null"), length).agg(
        F.count(F.lit(1)).alias("customers"), error(F.col("test_forecast")).alias("rmse"), error(plain).alias("plain_rmse")
    )
