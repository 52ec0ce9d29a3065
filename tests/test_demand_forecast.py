"""The trip forecast: exact on regular demand, better than repeating last week on held-out days."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans import trips
from quarry.sources.tables import load

COLUMNS = "trip_id long, from_station_id int, starttime string"


def test_regular_weeks_go_on(spark):
    # Station 1 starts four trips on weekdays and two at weekends, station 2 half as many; each is delivered twice.
    rows, first = [], dt.date(2019, 4, 1)
    for day in (first + dt.timedelta(i) for i in range(70)):
        for station, n in ((1, 4), (2, 2)):
            rows += [(len(rows) + i, station, f"{day:%m/%d/%Y} 08:00") for i in range(n if day.weekday() < 5 else n // 2)]
    rows += [(-1, None, "04/01/2019 08:00"), (-2, 1, "not a time"), (-3, 1, None)]
    got = trips.demand_forecast(spark.createDataFrame(rows * 2, COLUMNS)).collect()
    assert len(got) == 14
    for r in got:
        assert dt.date(2019, 6, 10) <= r["day"] <= dt.date(2019, 6, 16)
        assert r["expected_trips"] == pytest.approx((4 if r["station_id"] == 1 else 2) / (1 if r["day"].weekday() < 5 else 2))


def test_short_and_empty_histories(spark):
    assert trips.demand_forecast(spark.createDataFrame([], COLUMNS)).collect() == []
    got = trips.demand_forecast(spark.createDataFrame([(1, 5, "04/01/2019 08:00")], COLUMNS)).collect()
    assert [(r["station_id"], r["expected_trips"]) for r in got] == [(5, 1.0)] * 7


def test_beats_repeating_last_week(spark):
    table = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), trips.TABLE)
    day, last = trips.start_date(), dt.date(2019, 10, 3)
    counted = table.dropDuplicates(["trip_id"]).groupBy("from_station_id", day.alias("day")).count().collect()
    actual = Counter({(r[0], r[1]): r[2] for r in counted})
    forecast = trips.demand_forecast(table.where(day <= F.lit(last))).collect()
    assert {r["day"] for r in forecast} == {last + dt.timedelta(i) for i in range(1, 8)}
    error = sum((r["expected_trips"] - actual[r["station_id"], r["day"]]) ** 2 for r in forecast)
    repeated = sum((actual[r["station_id"], r["day"] - dt.timedelta(7)] - actual[r["station_id"], r["day"]]) ** 2 for r in forecast)
    assert error < 0.7 * repeated
