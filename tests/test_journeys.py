"""Matching the two flight logs and searching for journeys, against plain loops."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.plans import journeys

DAY = dt.datetime(2000, 3, 1)
DEPARTURES = "date string, delay int, distance int, origin string, destination string"
ARRIVALS = "date string, delay int, origin string, destination string"


def clock(minute: int) -> dt.datetime:
    return DAY + dt.timedelta(minutes=minute)


def text(minute: int) -> str:
    return clock(minute).strftime("%m%d%H%M")


def plain_matches(departures, arrivals):
    """One pair at a time, the best first."""

    def null_last(v):
        return v is None, v or 0

    departures, arrivals = sorted({*departures}, key=repr), sorted({*arrivals}, key=repr)
    pairs = []
    for d in departures:
        for a in arrivals:
            late = d[1] or 0
            came = late if a[1] is None else a[1]
            apart = abs((d[0] + 25 + d[2] // 8) - (a[0] - came))
            if d[3:] == a[2:] and apart <= 15:
                pairs.append((apart, abs(late - came), d[0], null_last(d[1]), d[2], a[0], null_last(a[1]), d, a))
    matched, used = [], set()
    for *_, d, a in sorted(pairs, key=lambda p: p[:7]):
        if ("d", d) not in used and ("a", a) not in used:
            used |= {("d", d), ("a", a)}
            matched.append((d[3], d[4], clock(d[0]), d[1], d[2], clock(a[0]), a[1]))
    alone = [(d[3], d[4], clock(d[0]), d[1], d[2], None, None) for d in departures if ("d", d) not in used]
    return matched + alone + [(a[2], a[3], None, None, None, clock(a[0]), a[1]) for a in arrivals if ("a", a) not in used]


def test_matches_equal_taking_one_pair_at_a_time(spark):
    r = random.Random(1)
    routes = [("A", "B"), ("B", "A"), ("A", "C")]
    departures = [(r.randrange(300), r.choice([None, 0, 5, -3, 40]), r.choice([80, 90]), *r.choice(routes)) for _ in range(250)]
    arrivals = [(r.randrange(30, 400), r.choice([None, 0, 5, -3, 40]), *r.choice(routes)) for _ in range(250)]
    rows = [(text(d[0]), *d[1:]) for d in [*departures, departures[0]]] + [("02300000", 1, 80, "A", "B"), ("x", None, 80, "A", "B")]
    left = spark.createDataFrame(rows, DEPARTURES)
    right = spark.createDataFrame([(text(a[0]), *a[1:]) for a in [*arrivals, arrivals[0]]], ARRIVALS)
    got = journeys.match_arrivals(left, right).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_matches(departures, arrivals), key=repr)


def test_crowded_routes_are_matched_minute_by_minute(spark):
    r = random.Random(3)
    departures = [*{(r.randrange(12), r.choice([None, *range(-4, 9)]), r.choice([80, 90]), "A", "B") for _ in range(150)}]
    arrivals = [*{(r.randrange(30, 60), r.choice([None, *range(-4, 9)]) if r.random() < 0.5 else 1, "A", "B") for _ in range(150)}]
    left = spark.createDataFrame([(text(d[0]), *d[1:]) for d in departures], DEPARTURES)
    right = spark.createDataFrame([(text(a[0]), *a[1:]) for a in arrivals], ARRIVALS)
    got = journeys.match_arrivals(left, right).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_matches(departures, arrivals), key=repr)

    # A flight every minute: each has 31 arrivals within the tolerance, but is only compared with its own.
    every = spark.range(500).select(F.col("id").alias("minute"), (F.col("id") % 7).cast("int").alias("delay"), F.lit("A").alias("origin"), F.lit("B").alias("destination"))
    at = F.timestamp_add("MINUTE", F.col("minute"), F.lit(DAY).cast("timestamp_ntz"))
    departed = every.withColumns({"clock": at, "distance": F.lit(80)}).drop("minute")
    arrived = every.withColumn("minute", F.col("minute") + 35 + F.col("delay")).withColumn("clock", at).drop("minute")
    pairs = journeys.punctual_pairs(departed, arrived).collect()
    assert len(pairs) == 500 and all(p["departure"] and p["arrival"] for p in pairs)


def test_arrivals_without_a_delay_are_found_however_late_the_flight(spark):
    late = [0, 7, 350, 800, 3000]
    departures = [(100 * i, n, 80, "A", "B") for i, n in enumerate(late)] + [(0, 5, 80, None, "B")] * 2
    arrivals = [(100 * i + 35 + n, None, "A", "B") for i, n in enumerate(late)] + [(100 * i + 35 + n + 1, n + 1, "A", "B") for i, n in enumerate(late)]
    left = spark.createDataFrame([(text(d[0]), *d[1:]) for d in departures], DEPARTURES)
    right = spark.createDataFrame([(text(a[0]), *a[1:]) for a in arrivals], ARRIVALS)
    got = journeys.match_arrivals(left, right).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(plain_matches(departures, arrivals), key=repr)


def test_flights_are_shuffled_once_to_be_paired(spark):
    departed = spark.createDataFrame([("A", "B", clock(0), 0, 80)], "origin string, destination string, clock timestamp_ntz, delay int, distance int")
    plan = journeys.punctual_pairs(departed, departed.drop("distance"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # all flights, and the arrivals without a delay


def test_matches_without_arrivals(spark):
    left = spark.createDataFrame([("03010600", None, 80, "A", "B")], DEPARTURES)
    right = spark.createDataFrame([], ARRIVALS)
    assert [tuple(r) for r in journeys.match_arrivals(left, right).collect()] == [("A", "B", clock(360), None, 80, None, None)]
    assert journeys.match_arrivals(left.limit(0), right).collect() == []


def test_journeys_are_the_soonest_and_can_be_flown(spark):
    r = random.Random(2)
    flights = [(*r.sample("ABCDEFGH", 2), t := r.randrange(2000), t + r.randrange(-5, 300)) for _ in range(400)] + [("X", "Y", 10, 50)]
    df = spark.createDataFrame([(o, d, clock(t), clock(e)) for o, d, t, e in flights], "origin string, destination string, takeoff timestamp_ntz, landing timestamp_ntz")
    soonest = {"A": 100}
    for o, d, t, e in sorted(flights, key=lambda f: f[2]):  # in order of take-off: nothing caught later helps an earlier flight
        if e > t and o in soonest and t >= soonest[o] + (30 if o != "A" else 0):
            soonest[d] = min(e, soonest.get(d, e))
    found = journeys.earliest_arrivals(df, "A", F.lit(clock(100)).cast("timestamp_ntz")).collect()
    assert {x["airport"]: x["arrives_at"] for x in found} == {a: clock(t) for a, t in soonest.items()}
    flown = {(o, d, clock(t), clock(e)) for o, d, t, e in flights}
    for row in found:
        legs = row["legs"]
        assert {*map(tuple, legs)} <= flown
        if row["airport"] == "A":
            assert legs == []
            continue
        assert legs[0]["origin"] == "A" and legs[0]["takeoff"] >= clock(100)
        assert (legs[-1]["destination"], legs[-1]["landing"]) == (row["airport"], row["arrives_at"])
        for one, other in zip(legs, legs[1:]):
            assert one["destination"] == other["origin"] and other["takeoff"] >= one["landing"] + dt.timedelta(minutes=30)
