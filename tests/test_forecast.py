"""Trip forecasts: better than the last week, and blind to what is reported later."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tally.plans import forecast

from .conftest import tables_dir


def test_later_reports_change_no_prediction(spark):
    trips = spark.read.parquet(f"{tables_dir('odd')}/trips.parquet")
    late = F.col("trip_date") >= "2022-10-01"
    other = trips.where(~late | (F.dayofmonth("trip_date") > 9)).withColumn("trips", F.when(late, F.lit(7)).otherwise(F.col("trips")))
    predictions = lambda df: {(r.base, r.trip_date): r.prediction for r in forecast.trip_forecast(df).collect()}
    assert predictions(trips) == predictions(other) == predictions(trips.where(~late))


def test_window_follows_a_base_that_changed(spark):
    def reports(base, trips):  # a report a day up to October 2022
        return (f"SELECT '{base}' AS base, date_add(date'2021-01-01', CAST(id AS int)) AS trip_date, 1 AS vehicles, "
                f"CAST({trips} AS int) AS trips, timestamp_ntz'2023-01-01' AS reported_at FROM range(638)")
    grown = "IF(id < 430, 10, 500)"  # many more trips from March 2022 on
    noisy = "100 + (id * 37 % 11) * 10 + IF(id % 7 = 2, 300, 0)"  # Sundays are busy
    rows = spark.sql(f"{reports('grown', grown)} UNION ALL {reports('noisy', noisy)}")
    rows = rows.unionByName(spark.sql("SELECT 'new' AS base, date'2022-09-30' AS trip_date, 1 AS vehicles, 5 AS trips, "
                                      "timestamp_ntz'2023-01-01' AS reported_at"))
    got = {(r.base, r.trip_date.isoweekday() == 7): r.prediction for r in forecast.trip_forecast(rows).collect()}
    assert got["grown", True] == got["grown", False] == 500 and got["new", True] == 5
    assert got["noisy", True] > got["noisy", False] + 200
    assert forecast.trip_forecast(rows.limit(0)).isEmpty()
