"""How many units of each product a shop will sell on each day of the coming month.

Demand is taken apart into four figures, each from as many sales as can tell it:

  the month's total    last year's same month, times the growth of the last three months over
                       the same three a year earlier
  a weekday's share    from the last 52 weeks
  a product's share    from its whole history, a sale counting half as much for every year of age

A product sells too little in a month to show a trend of its own, but all products together
show the season. Sales count from the time when they were received: the growth compares what is
known of the last months now with what was known of the earlier ones a year ago.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweetledger.operators.ordering import materialize
from sweetledger.operators.sales import sale_day, utc_start_of

TREND_DAYS, WEEKDAY_DAYS, HALF_LIFE_DAYS = 91, 364, 365


def demand_forecast(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """(product_id, day, units) for every product known and every day from ``as_of`` to its month's end.

    Only rows received before ``as_of`` count, each ``sale_id`` once, and returns as 0. Without
    sales a year ago the month's total is the last three months' daily mean for each day. No
    sales give no rows.
    """
    year_ago = as_of.replace(year=as_of.year - 1, day=min(as_of.day, 28))
    today, last_year = F.lit(as_of), F.lit(year_ago)
    known = sales.filter(F.col("received_at") < F.lit(utc_start_of(as_of)))
    once = known.select("sale_id", "product_id", "sold_at", "received_at", F.greatest("qty", F.lit(0)).alias("units")).dropDuplicates(["sale_id"])
    known_then = F.when(F.col("received_at") < F.lit(utc_start_of(year_ago)), F.col("units"))
    # A row for each product and day; everything else is read from these.
    daily = materialize(
        once.groupBy("product_id", sale_day().alias("day")).agg(F.sum("units").alias("units"), F.coalesce(F.sum(known_then), F.lit(0)).alias("known_then"))
    )

    def within(end, days: int):
        return (F.col("day") < end) & (F.col("day") >= F.date_sub(end, days))

    recent, before = F.sum(F.when(within(today, TREND_DAYS), F.col("units"))), F.sum(F.when(within(last_year, TREND_DAYS), F.col("known_then")))
    same_month = F.sum(F.when((F.col("day") >= last_year) & (F.col("day") <= F.last_day(last_year)), F.col("units")))
    days_left = F.datediff(F.last_day(today), today) + 1
    age_weight = F.pow(F.lit(0.5), F.datediff(today, F.col("day")) / F.lit(HALF_LIFE_DAYS))
    totals = daily.agg(
        F.when((before > 0) & (same_month > 0), same_month * recent / before).otherwise(recent / TREND_DAYS * days_left).alias("month_units"),
        F.sum(F.col("units") * age_weight).alias("all_weights"),
    )
    weekdays = daily.filter(within(today, WEEKDAY_DAYS)).groupBy(F.weekday("day").alias("weekday")).agg(F.sum("units").alias("weekday_units"))

    # The month's days, and each one's share by its weekday. One row holds them all.
    days = daily.sparkSession.range(1).select(F.explode(F.sequence(today, F.last_day(today))).alias("day"))
    days = days.join(weekdays, F.weekday("day") == F.col("weekday"), "left").select("day", F.coalesce("weekday_units", F.lit(0)).alias("w"))
    calendar = days.agg(F.collect_list(F.struct("day", "w")).alias("days"), F.sum("w").alias("sum_w"))
    products = daily.groupBy("product_id").agg(F.sum(F.col("units") * age_weight).alias("weight"))
    spread = products.crossJoin(F.broadcast(totals.crossJoin(calendar))).withColumn("d", F.explode("days"))
    units = F.col("month_units") * F.try_divide("weight", "all_weights") * F.try_divide(F.col("d.w").cast("double"), "sum_w")
    return spread.select("product_id", F.col("d.day").alias("day"), F.coalesce(units, F.lit(0.0)).alias("units"))
