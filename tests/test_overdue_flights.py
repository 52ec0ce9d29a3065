"""Overdue flights from two growing logs, against a plain loop over the whole logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.streaming.flights import first_landings, flights_overdue_alerts

DAY = dt.datetime(2000, 3, 1)
DEPARTURES = "date string, delay int, distance int, origin string, destination string"
ARRIVALS = "date string, delay int, origin string, destination string"


def clock(minute: int) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minute)


def plain_overdue(departures, arrivals, grace=60):
    found = []
    for d in {*departures}:
        late = d[1] or 0
        due = d[0] + 25 + d[2] // 8
        until = due + late + grace
        fits = [a for a in arrivals if a[2:] == d[3:] and abs(due - (a[0] - (late if a[1] is None else a[1]))) <= 15]
        if until < max((a[0] for a in arrivals), default=0) and not any(a[0] <= until for a in fits):
            found.append((d[3], d[4], clock(d[0]), d[1], d[2], clock(until)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("ahead", ["departures", "arrivals", "neither"])
def test_each_overdue_flight_is_reported_once(spark, fresh, ahead):
    r = random.Random(7)
    routes = [("A", "B"), ("B", "A"), ("A", "C")]
    departures = sorted(((r.randrange(3000), r.choice([None, 0, 5, -3, 90]), r.choice([80, 90, 900]), *r.choice(routes)) for _ in range(150)), key=lambda d: d[0])
    departures += departures[-3:]
    arrivals = [(d[0] + 25 + d[2] // 8 + (d[1] or 0) + r.choice([0, 5, 70]), r.choice([d[1], None, 0]), *d[3:]) for d in departures if r.random() < 0.7]
    arrivals = sorted(arrivals, key=lambda a: a[0])
    cuts = {"departures": (2000, 800), "arrivals": (800, 2000), "neither": (1500, 1500)}[ahead]
    seen = []
    for turn in range(2):
        for name, rows, schema, cut in (("flight_delays", departures, DEPARTURES, cuts[0]), ("flight_arrivals", arrivals, ARRIVALS, cuts[1])):
            new = [(f"{clock(x[0]):%m%d%H%M}", *x[1:]) for x in rows if (x[0] >= cut) == bool(turn)]
            new += [("02300000", *new[0][1:])]
            spark.createDataFrame(new, schema).write.mode("append").parquet(f"{fresh}/{name}.parquet")
        got = flights_overdue_alerts(spark, fresh, sink=f"{fresh}/sink", checkpoint=f"{fresh}/checkpoint")
        seen.append(sorted(map(tuple, got.collect()), key=repr))
        read = [[x for x in rows if turn or x[0] < cut] for rows, cut in ((departures, cuts[0]), (arrivals, cuts[1]))]
        assert seen[-1] == plain_overdue(*read)
    assert seen[0] and {*seen[0]} < {*seen[1]}
    again = flights_overdue_alerts(spark, fresh, sink=f"{fresh}/sink", checkpoint=f"{fresh}/checkpoint")
    assert sorted(map(tuple, again.collect()), key=repr) == seen[1]


def test_landings_are_listed_by_span_not_by_minute(spark):
    at = F.timestamp_add("MINUTE", (F.col("id") % 600).cast("int"), F.lit(DAY).cast("timestamp_ntz"))
    arrived = spark.range(1800).select(F.lit("A").alias("origin"), F.lit("B").alias("destination"), at.alias("clock"), F.lit(0).alias("delay"))
    spans = first_landings(arrived).collect()
    assert len(spans) == 12  # ten hours, and the flights due shortly before and after them
    assert max(len(s["landings"]) for s in spans) == 90
    assert {x["landed"] for s in spans for x in s["landings"]} == {clock(m) for m in range(600)}


def test_repeated_flights_and_flights_without_a_route(spark, fresh):
    first = [("03010000", None, 80, "A", "B"), ("03010005", 5, 80, "B", "A"), ("03010005", 0, 80, "A", "C")]
    later = [first[1], first[2], ("03010005", 0, 80, None, "B"), ("03010005", 0, 80, None, "B")]
    landed = [[("03010035", None, "A", "B"), ("03010040", None, "B", "A"), ("03010900", 0, "C", "A")], [("03011000", None, None, "B")]]
    reports = []
    for departures, arrivals in zip((first, later), landed):
        spark.createDataFrame(departures, DEPARTURES).write.mode("append").parquet(f"{fresh}/flight_delays.parquet")
        spark.createDataFrame(arrivals, ARRIVALS).write.mode("append").parquet(f"{fresh}/flight_arrivals.parquet")
        got = flights_overdue_alerts(spark, fresh, sink=f"{fresh}/sink", checkpoint=f"{fresh}/checkpoint")
        reports.append(sorted((tuple(r)[:3] for r in got.collect()), key=repr))
    assert reports == [[("A", "C", clock(5))], [("A", "C", clock(5)), (None, "B", clock(5))]]


def test_only_the_first_landing_of_a_minute_is_listed(spark):
    rows = [("A", "B", clock(30 + late), late) for late in (9, 3, 3, 7)] + [("A", "B", clock(31), 0), (None, "B", clock(30), 0)]
    arrived = spark.createDataFrame(rows, "origin string, destination string, clock timestamp_ntz, delay int")
    spans = first_landings(arrived)
    # Each arrival is shuffled once, by what departures are joined on.
    assert spans._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    listed = {s["origin"]: [x["landed"] for x in s["landings"]] for s in spans.collect()}
    assert listed == {"A": [clock(33), clock(31)], None: [clock(30)]}
