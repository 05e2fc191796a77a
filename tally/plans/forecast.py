"""Daily trip forecasts per dispatch base."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.trips import latest_trip_reports
from tally.sources.tables import read_table

FORECAST_START, FORECAST_DAYS = datetime.date(2022, 10, 1), 92
#: How many days back a forecast may look: lately, half a year, a year, or at everything.
WINDOWS = (56, 182, 365, 100_000)


def _weekly_levels(reports: DataFrame, start: datetime.date, windows: tuple[int, ...]) -> DataFrame:
    """``(base, window, levels)``: typical trips from Sunday to Saturday over the days of a window before ``start``.

    Typical is the median, which a corrupt report does not move; a weekday without reports gets that of all days.
    """
    age = F.date_diff(F.lit(start), "trip_date")
    seen = reports.where(age > 0).withColumn("window", F.explode(F.array(*map(F.lit, windows)))).where(age <= F.col("window"))
    all_days = F.median("trips")
    return seen.groupBy("base", "window").agg(F.array(*[
        F.coalesce(F.median(F.when(F.dayofweek("trip_date") == day, F.col("trips"))), all_days) for day in range(1, 8)
    ]).alias("levels"))


def _level(day: str) -> Column:
    return F.greatest(F.get("levels", F.dayofweek(day) - 1), F.lit(0.0))


def trip_forecast(
    trips: DataFrame, start: datetime.date = FORECAST_START, days: int = FORECAST_DAYS, windows: tuple[int, ...] = WINDOWS,
) -> DataFrame:
    """``(base, trip_date, trips, prediction)`` for every base reported before ``start`` and each of ``days`` days from then.

    A base's forecast repeats its typical week. How far back that week is taken from is chosen per base: the window with the
    least median error when the two spans of ``days`` days before ``start`` are forecast in the same way, each from what was
    reported of the days before it. ``trips`` is what was reported in the end, or null; no forecast depends on it.
    """
    reports = latest_trip_reports(trips).where(F.col("trips").isNotNull()).select("base", "trip_date", "trips").checkpoint()
    tried = None
    for back in (days, 2 * days):
        begin = start - datetime.timedelta(back)
        actual = reports.where(F.date_diff("trip_date", F.lit(begin)).between(0, days - 1))
        missed = actual.join(_weekly_levels(reports, begin, windows), "base").select(
            "base", "window", F.abs(F.col("trips") - _level("trip_date")).alias("error"))
        tried = missed if tried is None else tried.unionByName(missed)
    errors = tried.groupBy("base", "window").agg(F.median("error").alias("error"))
    # Without a trial, as for a new base, the longest window counts.
    order = F.struct(F.coalesce("error", F.lit(float("inf"))), -F.col("window"))
    chosen = _weekly_levels(reports, start, windows).join(errors, ["base", "window"], "left").groupBy("base").agg(
        F.min_by("levels", order).alias("levels"))
    last = start + datetime.timedelta(days - 1)
    calendar = chosen.withColumn("trip_date", F.explode(F.sequence(F.lit(start), F.lit(last))))
    return calendar.join(reports, ["base", "trip_date"], "left").select(
        "base", "trip_date", "trips", _level("trip_date").alias("prediction"))


def run_trip_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the last quarter of 2022."""
    return trip_forecast(read_table(spark, tables_dir, "trips"))
