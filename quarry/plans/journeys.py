"""Whole flights from two logs that share no key, and the journeys that can be made of them.

Departures carry their planned time, arrivals their actual one, both as ``MMddHHmm`` without a year. A departure
and an arrival belong together if the times at which they were due to land are close.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import month_day_time
from quarry.session import ensure_checkpoint_dir

#: Minutes by which the due times of a departure and its arrival may differ.
TOLERANCE = 15
#: Pairs are looked for in these steps of minutes between the due times, the closest first.
STEPS = [(0, 0), (1, 3), (4, TOLERANCE)]
#: Flights of a route that are due in the same span of so many minutes are brought together.
SPAN_MINUTES = 6 * 60
ROUTE = ["origin", "destination"]
FLOWN = ["departure.clock as departure", "departure.delay as departure_delay", "departure.distance", "arrival.clock as arrival", "arrival.delay as arrival_delay"]


def minutes(clock: Column) -> Column:
    """A wall-clock time as minutes since 1970."""
    return F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), clock)


def timed(flights: DataFrame, year: int) -> DataFrame:
    """Flights with a real date, their time as ``clock``."""
    return flights.withColumn("clock", month_day_time("date", year)).where("clock is not null").drop("date")


def due_minute(departed: DataFrame) -> Column:
    """When a departure is due to land: 25 minutes and one for every 8 miles after its planned time."""
    return minutes(departed["clock"]) + 25 + F.floor(departed["distance"] / 8)


def most_alike(departures: Column, arrivals: Column) -> Column:
    """``departure, arrival`` of two arrays of flights due in the same minute: the pair whose delays are most alike,
    then the best of what is left, until none is. Arrivals without a delay are left out."""

    def pair(d: Column, a: Column) -> Column:
        return F.struct(F.abs(F.coalesce(d["delay"], F.lit(0)) - a["delay"]).alias("delays_apart"), d.alias("departure"), a.alias("arrival"))

    def take(taken: Column, p: Column) -> Column:
        used = F.exists(taken, lambda t: t["departure"].eqNullSafe(p["departure"]) | t["arrival"].eqNullSafe(p["arrival"]))
        return F.when(used, taken).otherwise(F.array_append(taken, p))

    known = F.filter(arrivals, lambda a: a["delay"].isNotNull())
    pairs = F.array_sort(F.flatten(F.transform(departures, lambda d: F.transform(known, lambda a: pair(d, a)))))
    none = F.slice(F.array(pair(F.get(departures, F.lit(-1)), F.get(arrivals, F.lit(-1)))), 1, 0)
    return F.aggregate(pairs, none, take)


def punctual_pairs(departed: DataFrame, arrived: DataFrame) -> DataFrame:
    """``origin, destination, departure, arrival``: all different flights, those due in the same minute paired.

    No other flight fits these better, so they are matched within their route and minute, whatever else is due nearby.
    Not so in minutes with a departure that also fits an arrival without a delay, which may have been due at any time.
    Their flights stand alone here, as do those without a counterpart.
    """
    group = [*ROUTE, "span"]
    late = F.coalesce("delay", F.lit(0))
    flights = departed.withColumn("departs", F.lit(True)).unionByName(arrived.withColumn("departs", F.lit(False)), allowMissingColumns=True)
    due = F.when(F.col("departs"), due_minute(flights)).otherwise(minutes(F.col("clock")) - late)
    # One shuffle by span serves both the look at arrivals without a delay and the grouping by minute.
    flights = flights.select(*ROUTE, F.floor(due / SPAN_MINUTES).alias("span"), "departs", "clock", "delay", "distance").repartition(*group)
    landed = minutes(F.col("clock"))
    near = F.explode(F.array(*(F.floor(landed / SPAN_MINUTES) + beside for beside in (-1, 0, 1)))).alias("span")
    undelayed = arrived.where("delay is null").select(*ROUTE, near, landed.alias("landed")).groupBy(*group).agg(F.collect_set("landed").alias("undelayed"))
    # They are few beside the flights of a part, which need no sorting this way.
    flights = flights.join(undelayed.hint("shuffle_hash"), group, "left").withColumn("due", due)
    # A flight so late that it lands beyond the spans beside its own may fit one too.
    beyond = F.abs(F.floor((F.col("due") + late) / SPAN_MINUTES) - F.col("span")) > 1
    fits_undelayed = F.col("departs") & (beyond | F.array_contains("undelayed", F.col("due") + late))
    departure = F.when(F.col("departs"), F.struct("clock", F.col("delay").isNull().alias("undelayed"), "delay", "distance"))
    arrival = F.when(~F.col("departs"), F.struct("clock", F.col("delay").isNull().alias("undelayed"), "delay"))
    sides = flights.groupBy(*group, "due").agg(F.collect_set(departure).alias("departures"), F.collect_set(arrival).alias("arrivals"), F.bool_or(fits_undelayed).alias("open"))
    whole = ~F.coalesce("open", F.lit(False)) & F.col("origin").isNotNull() & F.col("destination").isNotNull() & F.col("due").isNotNull()
    pairs = most_alike(F.when(whole, F.col("departures")).otherwise(F.slice("departures", 1, 0)), F.col("arrivals"))
    sides = sides.withColumn("pairs", F.transform(pairs, lambda p: F.struct(p["departure"].alias("departure"), p["arrival"].alias("arrival"))))
    nobody = {side: F.get(f"{side}s", F.lit(-1)).alias(side) for side in ("departure", "arrival")}
    left = F.transform(F.array_except("departures", "pairs.departure"), lambda d: F.struct(d.alias("departure"), nobody["arrival"]))
    right = F.transform(F.array_except("arrivals", "pairs.arrival"), lambda a: F.struct(nobody["departure"], a.alias("arrival")))
    return sides.select(*ROUTE, F.inline(F.concat("pairs", left, right)))


def fitting_pairs(departed: DataFrame, arrived: DataFrame, nearest: int, farthest: int) -> DataFrame:
    """``departure_no, arrival_no, rank`` of departures and arrivals of a route that may be one flight, their due times
    ``nearest`` to ``farthest`` minutes apart.

    An arrival without a delay is taken to be as late as the departure. So each departure is looked up twice: when it
    was due, among arrivals with a delay, and when it should have landed, among those without. Times are cut
    into buckets, and a departure goes to the one or two buckets that ``farthest`` reaches.
    """
    width = 2 * farthest + 1
    late = F.coalesce(departed["delay"], F.lit(0))
    looked_up = F.explode(F.array(F.struct(F.lit(True).alias("known"), due_minute(departed).alias("at")), F.struct(F.lit(False).alias("known"), (due_minute(departed) + late).alias("at"))))
    left = departed.select(*ROUTE, "departure_no", late.alias("late"), F.struct("clock", F.col("delay").isNull(), "delay", "distance").alias("departure"), looked_up.alias("due"))
    near = F.array_distinct(F.array(*(F.floor((F.col("due.at") + d) / width) for d in (-farthest, farthest))))
    left = left.withColumns({"known": F.col("due.known"), "bucket": F.explode(near)})
    at = minutes(F.col("clock")) - F.coalesce("delay", F.lit(0))
    right = arrived.select(*ROUTE, "arrival_no", F.col("delay").isNotNull().alias("known"), at.alias("at"), F.floor(at / width).alias("bucket"), "delay", F.struct("clock", F.col("delay").isNull(), "delay").alias("arrival"))
    apart = F.abs(F.col("due.at") - F.col("at"))
    pairs = left.join(right, [*ROUTE, "known", "bucket"]).where(apart.between(nearest, farthest))
    rank = F.struct(apart.alias("apart"), F.abs(F.col("late") - F.coalesce("delay", "late")).alias("delays_apart"), "departure", "arrival")
    return pairs.select("departure_no", "arrival_no", rank.alias("rank"))


def best_pairs(pairs: DataFrame) -> DataFrame:
    """``departure_no, arrival_no``: the pair of lowest rank, then the lowest of what is left, until none is.

    A pair that is the best of both its sides is taken whatever else is. Each round takes all of these at once and
    drops the other pairs of what was taken, which gives the same result as taking one pair at a time.
    """
    sides = ["departure_no", "arrival_no"]
    pairs = pairs.checkpoint()
    taken = []
    while not pairs.isEmpty():
        best = [pairs.groupBy(side).agg(F.min(F.struct("rank", *sides)).alias("best")).select(*(F.col(f"best.{s}").alias(s) for s in sides)) for side in sides]
        taken.append(best[0].join(best[1], sides).checkpoint())
        for side in sides:
            pairs = pairs.join(taken[-1].select(side), side, "left_anti")
        pairs = pairs.checkpoint()
    matched = pairs.select(*sides)
    for found in taken:
        matched = matched.union(found.select(*sides))
    return matched


def closest_pairs(departed: DataFrame, arrived: DataFrame) -> DataFrame:
    """``departure_no, arrival_no`` of the flights matched, those due closest to each other first.

    Closer pairs come before all others, so each step only looks at what the steps before it have left. On a busy route
    that is little, while the flights due within the whole tolerance of each other would be very many.
    """
    found = []
    for nearest, farthest in STEPS:
        found.append(best_pairs(fitting_pairs(departed, arrived, nearest, farthest)))
        departed = departed.join(found[-1], "departure_no", "left_anti")
        arrived = arrived.join(found[-1], "arrival_no", "left_anti")
    return reduce(DataFrame.union, found)


def match_arrivals(departures: DataFrame, arrivals: DataFrame, year: int = 2000) -> DataFrame:
    """Each departure beside its arrival, and those of either log without a counterpart.

    Flights of a route fit if their due times differ by at most 15 minutes. The closest two are matched first, then
    those whose delays are most alike, then the earliest. Nothing is matched twice; repeated rows count once, and rows
    without a real date are left out.
    """
    ensure_checkpoint_dir(departures.sparkSession)
    departed = timed(departures.select(*ROUTE, "date", "delay", "distance"), year)
    arrived = timed(arrivals.select(*ROUTE, "date", "delay"), year)
    flights = punctual_pairs(departed, arrived).selectExpr(*ROUTE, *FLOWN).checkpoint()
    number = F.monotonically_increasing_id()
    departed = flights.where("arrival is null").select(*ROUTE, F.col("departure").alias("clock"), F.col("departure_delay").alias("delay"), "distance", number.alias("departure_no")).checkpoint()
    arrived = flights.where("departure is null").select(*ROUTE, F.col("arrival").alias("clock"), F.col("arrival_delay").alias("delay"), number.alias("arrival_no")).checkpoint()
    matched = closest_pairs(departed, arrived)
    left = departed.select(*ROUTE, "departure_no", F.col("clock").alias("departure"), F.col("delay").alias("departure_delay"), "distance").join(matched, "departure_no", "left")
    right = arrived.select(F.col("origin").alias("_from"), F.col("destination").alias("_to"), "arrival_no", F.col("clock").alias("arrival"), F.col("delay").alias("arrival_delay"))
    both = left.join(right, "arrival_no", "full")
    route = F.coalesce("origin", "_from").alias("origin"), F.coalesce("destination", "_to").alias("destination")
    rest = both.select(*route, "departure", "departure_delay", "distance", "arrival", "arrival_delay")
    return flights.where("departure is not null and arrival is not null").union(rest)


def earliest_arrivals(flights: DataFrame, source: str, start: Column, layover: int = 30) -> DataFrame:
    """``airport, arrives_at, legs``: how soon each airport is reached from ``source``, leaving at ``start`` or later.

    ``flights`` holds ``origin, destination, takeoff, landing``. Between two flights lie at least ``layover`` minutes.
    Each round takes the flights that can be caught from the airports reached sooner in the last one, and keeps the
    earliest landing at each airport: being somewhere sooner never makes a connection impossible. It ends when nothing
    is reached sooner.
    """
    spark = flights.sparkSession
    ensure_checkpoint_dir(spark)
    leg = "struct<origin:string,destination:string,takeoff:timestamp_ntz,landing:timestamp_ntz>"
    flights = flights.select("origin", "destination", "takeoff", "landing").where((F.col("landing") > F.col("takeoff")) & (F.col("takeoff") >= start)).checkpoint()
    reached = spark.range(1).select(F.lit(source).alias("airport"), start.alias("arrives_at"), start.alias("ready"), F.array().cast(f"array<{leg}>").alias("legs"), F.lit(True).alias("sooner")).checkpoint()
    while not reached.where("sooner").isEmpty():
        ready = reached.where("sooner").select(F.col("airport").alias("origin"), "ready")
        # One row per airport: the flights stay where they are.
        caught = flights.join(F.broadcast(ready), "origin").where("takeoff >= ready")
        best = caught.groupBy(F.col("destination").alias("airport")).agg(F.min(F.struct("landing", "takeoff", "origin")).alias("best"))
        before = reached.select(F.col("airport").alias("_origin"), F.col("legs").alias("_legs"))
        best = best.join(before, F.col("best.origin") == F.col("_origin"))
        last = F.struct("best.origin", F.col("airport").alias("destination"), "best.takeoff", "best.landing")
        found = best.select("airport", F.col("best.landing").alias("_at"), F.concat("_legs", F.array(last)).alias("_new"))
        both = reached.join(found, "airport", "full")
        sooner = F.col("_at").isNotNull() & (F.col("arrives_at").isNull() | (F.col("_at") < F.col("arrives_at")))
        later = F.timestamp_add("MINUTE", F.lit(layover), F.col("_at"))
        reached = both.select(
            "airport",
            F.when(sooner, F.col("_at")).otherwise(F.col("arrives_at")).alias("arrives_at"),
            F.when(sooner, later).otherwise(F.col("ready")).alias("ready"),
            F.when(sooner, F.col("_new")).otherwise(F.col("legs")).alias("legs"),
            sooner.alias("sooner"),
        ).checkpoint()
    return reached.select("airport", "arrives_at", "legs")
