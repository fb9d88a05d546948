"""The demand forecast on rows made up for it, and against a naive one on the sales log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sweetledger.operators.demand import demand_forecast

AS_OF = dt.date(2025, 12, 1)
SCHEMA = "sale_id long, product_id long, sold_at timestamp, received_at timestamp, qty long"


def row(n, product, day, qty, received=None):
    at = dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)
    return (n, product, at, received or at, qty)


def test_season_growth_weekdays_and_shares(spark):
    # Two years: product 1 sells three times as much as product 2, nothing on Sundays, twice as much in December, and doubles in the second year.
    rows, n = [], 0
    for i in range(730):
        day = dt.date(2023, 12, 2) + dt.timedelta(i)
        if day.weekday() == 6 or day >= AS_OF:
            continue
        units = (2 if day.month == 12 else 1) * (2 if day >= dt.date(2024, 12, 1) else 1)
        for product, times in ((1, 3), (2, 1)):
            n += 1
            rows += [row(n, product, day, units * times)] * (1 + n % 2)  # every other sale was delivered twice
    rows.append(row(n + 1, 3, dt.date(2025, 11, 3), -5))
    rows.append(row(n + 2, 4, dt.date(2025, 11, 3), 999, received=dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)))
    found = {(r.product_id, r.day): r.units for r in demand_forecast(spark.createDataFrame(rows, SCHEMA), AS_OF).collect()}
    assert len(found) == 3 * 31  # product 4 was not yet known
    assert all(units == 0 for (product, day), units in found.items() if product == 3 or day.weekday() == 6)
    # Last December sold 4 x 4 units a day, and the growth since is twofold.
    month = sum(found.values())
    assert month == pytest.approx(4 * 4 * 26 * 2, rel=0.02)
    assert found[1, dt.date(2025, 12, 2)] == pytest.approx(3 * found[2, dt.date(2025, 12, 2)])


def test_short_histories_and_none(spark):
    log = spark.createDataFrame([row(1, 7, dt.date(2025, 11, 28), 91)], SCHEMA)
    found = demand_forecast(log, AS_OF).collect()
    assert len(found) == 31 and sum(r.units for r in found) == pytest.approx(31)
    assert demand_forecast(log.limit(0), AS_OF).count() == 0


def test_closer_than_the_last_four_weeks_mean(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.1/daily_sales.parquet").dropDuplicates(["sale_id"])
    day, units = F.to_date("sold_at"), F.sum(F.greatest("qty", F.lit(0)))
    sold = log.filter(day >= F.lit(AS_OF)).groupBy("product_id", day.alias("day")).agg(units.alias("sold"))
    recent = log.filter((F.col("received_at") < F.lit(AS_OF)) & (day >= F.date_sub(F.lit(AS_OF), 28))).groupBy("product_id").agg((units / 28).alias("naive"))
    both = demand_forecast(log, AS_OF).join(sold, ["product_id", "day"], "left").join(recent, "product_id", "left").na.fill(0)
    for key, most in (("day", 0.6), ("product_id", 0.8)):
        totals = both.groupBy(key).agg(*[F.sum(c).alias(c) for c in ("units", "naive", "sold")])
        errors = totals.agg(F.sum(F.abs(F.col("units") - F.col("sold"))), F.sum(F.abs(F.col("naive") - F.col("sold")))).first()
        assert errors[0] <= most * errors[1]
