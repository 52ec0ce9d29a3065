"""Looking back along keys whose rows span many slices, and the check of object-store settings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.sequences import last_before
from quarry.plans import trips
from quarry.sources.object_store import require_store_settings


def test_last_value_before_each_row(spark):
    draw = random.Random(3)
    # One busy key, some small ones and a null key; two thirds of the values are null.
    rows = [(key, t, draw.choice([None, None, t])) for key, n in (("a", 3000), ("b", 5), ("c", 1), (None, 7)) for t in range(n)]
    want, seen = {}, {}
    for key, t, value in rows:
        want[key, t] = seen.get(key)
        seen[key] = value if value is not None else seen.get(key)
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "k string, t int, v int").repartition(6)
    got = last_before(table, ["k"], ["t"], F.col("v"), "earlier").collect()
    assert len(got) == len(rows)
    assert {(r.k, r.t): r.earlier for r in got} == want


def test_last_value_of_an_empty_table(spark):
    table = spark.createDataFrame([], "k string, t int")
    assert last_before(table, ["k"], ["t"], F.col("t"), "earlier").collect() == []


def test_object_store_needs_its_settings(spark, fresh):
    require_store_settings(spark, fresh, "hdfs://host/folder")
    with pytest.raises(RuntimeError, match="fs.s3a.endpoint"):
        require_store_settings(spark, fresh, "s3a://bucket/folder")


def test_a_missing_end_station_is_no_move(spark):
    rows = [(1, 7, "01/01/2019 08:00", 10, 20), (2, 7, "01/01/2019 09:00", 20, None), (3, 7, "01/01/2019 10:00", 30, 30), (4, 7, "01/01/2019 11:00", 40, 40)]
    df = spark.createDataFrame(rows, "trip_id long, bikeid int, starttime string, from_station_id int, to_station_id int")
    assert [tuple(r) for r in trips.bike_relocations(df).collect()] == [(30, 40, 1, 1)]
