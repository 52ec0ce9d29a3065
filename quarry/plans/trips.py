"""Bike trips: schema modes of the raw CSV, destination rankings, daily counts and station flows.

Trip files are re-delivered now and then, so the raw table holds exact copies; reports count rows as
delivered unless they say otherwise, and ``dedup`` removes the copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quarry.functions.geography import great_circle_km
from quarry.functions.parsing import parse_date, parse_timestamp
from quarry.operators.models import materialize
from quarry.operators.sequences import last_before
from quarry.operators.summaries import approx_distinct, distinct_rows
from quarry.sources import files
from quarry.sources.catalog import sql_over_view, sql_text
from quarry.sources.tables import load

TABLE = "bike_trips"

# The 12 columns of a trip export, in file order.
TRIPS_SCHEMA = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("starttime", StringType()),
        StructField("stoptime", StringType()),
        StructField("bikeid", IntegerType()),
        StructField("tripduration", IntegerType()),
        StructField("from_station_id", IntegerType()),
        StructField("from_station_name", StringType()),
        StructField("to_station_id", IntegerType()),
        StructField("to_station_name", StringType()),
        StructField("usertype", StringType()),
        StructField("gender", StringType()),
        StructField("birthyear", IntegerType()),
    ]
)

# The same schema as DDL text.
TRIPS_DDL = (
    "trip_id BIGINT, starttime STRING, stoptime STRING, bikeid INT, tripduration INT, "
    "from_station_id INT, from_station_name STRING, to_station_id INT, to_station_name STRING, "
    "usertype STRING, gender STRING, birthyear INT"
)

TRIP_TIME_FORMAT = "MM/dd/yyyy HH:mm"


# ---------------------------------------------------------------- transforms


def schema_modes(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a trips CSV by inference, by ``StructType`` and by DDL; one row per mode with its schema
    text, row count and column count. The counts are distributed aggregates, unioned lazily."""
    reads = {
        "inferred": files.scan_csv_inferred(spark, csv_path),
        "struct": files.scan_csv(spark, csv_path, schema=TRIPS_SCHEMA),
        "ddl": files.scan_csv(spark, csv_path, schema=TRIPS_DDL),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(mode).alias("mode"),
            F.lit(df.schema.simpleString()).alias("schema"),
            "n_rows",
            F.lit(len(df.columns)).alias("n_columns"),
        )
        for mode, df in reads.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def top_destinations(trips: DataFrame, gender: str = "Female", k: int | None = None) -> DataFrame:
    """End stations by trips of one gender, most first, then by name; through a SQL view."""
    limit = "" if k is None else f" LIMIT {int(k)}"
    return sql_over_view(
        trips.select("gender", "to_station_name"),
        "trips_by_gender",
        "SELECT gender, to_station_name, count(*) AS count FROM trips_by_gender "
        f"WHERE gender = {sql_text(gender)} GROUP BY gender, to_station_name "
        f"ORDER BY count DESC, to_station_name ASC{limit}",
    )


def _valid_start() -> Column:
    return parse_timestamp("starttime", TRIP_TIME_FORMAT).isNotNull()


def start_date() -> Column:
    """Calendar date of ``starttime`` taken from its text once the whole text reads as a time
    (so no session time zone or daylight-saving gap can move it); NULL otherwise."""
    return F.when(_valid_start(), F.try_to_date(F.substring("starttime", 1, 10), "MM/dd/yyyy"))


def start_hour() -> Column:
    """Hour 0-23 of ``starttime`` taken from its text once the whole text reads as a time."""
    return F.when(_valid_start(), F.substring("starttime", 12, 2).try_cast("int"))


def daily_counts(trips: DataFrame) -> DataFrame:
    """Trips and summed duration per start date (unreadable start times form the NULL group)."""
    day = start_date().alias("trip_date")
    return trips.groupBy(day).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("tripduration").alias("total_duration")
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per user type and hour of day of the start time (unreadable start
    times form the NULL hour)."""
    hour = start_hour().alias("hour")
    return trips.groupBy("usertype", hour).agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("tripduration").alias("avg_duration")
    )


def duration_by_usertype(trips: DataFrame) -> DataFrame:
    """Per user type: trips, mean and longest duration in seconds."""
    return trips.groupBy("usertype").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("tripduration").alias("avg_duration"),
        F.max("tripduration").alias("max_duration"),
    )


def dedup(trips: DataFrame) -> DataFrame:
    """One row per distinct trip row."""
    return distinct_rows(trips)


def _sortable(time: str) -> Column:
    """Trip time text with the year first, which sorts by time in any session time zone; NULL if it isn't a time."""
    parts = (F.substring(time, start, length) for start, length in ((7, 4), (1, 2), (4, 2), (12, 5)))
    return F.when(parse_timestamp(time, TRIP_TIME_FORMAT).isNotNull(), F.concat(*parts))


def station_stock(trips: DataFrame) -> DataFrame:
    """Per station and day: bikes taken and brought, and the bikes needed at midnight so that none taken is missing.

    Copies of a trip count once. Within a minute bikes are taken before any is brought. Bikes are first counted
    by minute, so the running counts see at most 1,440 rows for a station's day.
    """
    once = trips.dropDuplicates(["trip_id"])
    taken = once.select(F.col("from_station_id").alias("station_id"), _sortable("starttime").alias("at"), F.lit(1).alias("out"), F.lit(0).alias("in"))
    brought = once.select(F.col("to_station_id").alias("station_id"), _sortable("stoptime").alias("at"), F.lit(0).alias("out"), F.lit(1).alias("in"))
    minutes = taken.union(brought).where("at is not null").groupBy("station_id", "at").agg(F.sum("out").alias("out"), F.sum("in").alias("in"))
    day = F.to_date(F.substring("at", 1, 8), "yyyyMMdd")
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    missing = F.sum("out").over(so_far) - F.sum("in").over(so_far) + F.col("in")
    return minutes.withColumn("day", day).withColumn("missing", missing).groupBy("station_id", "day").agg(
        F.sum("out").alias("n_out"), F.sum("in").alias("n_in"), F.greatest(F.max("missing"), F.lit(0)).alias("bikes_needed")
    )


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Station pairs between which bikes were moved: a bike starts a trip elsewhere than its last one ended.

    Copies of a trip count once; trips without a readable start time are left out, and after a trip
    without an end station nothing is known.
    """
    ridden = trips.select("trip_id", "bikeid", _sortable("starttime").alias("started"), "from_station_id", "to_station_id")
    ridden = ridden.where("started is not null").dropDuplicates(["trip_id"])
    moves = last_before(ridden, ["bikeid"], ["started", "trip_id"], F.struct("to_station_id"), "left_at")
    moves = moves.withColumn("left_at", F.col("left_at.to_station_id")).where("left_at != from_station_id").withColumnRenamed("from_station_id", "found_at")
    per_bike = moves.groupBy("left_at", "found_at", "bikeid").agg(F.count(F.lit(1)).alias("n"))
    return per_bike.groupBy("left_at", "found_at").agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_bikes"))


def next_days_trips(per_day: dict[dt.date, int], days: int = 7) -> list[tuple[dt.date, float]]:
    """Trips to expect on each of the ``days`` after the last date of ``per_day``.

    The level is that of the last two weeks, carried on by half of their growth over the two before (in
    logarithms, which keeps a short spurt from running away), and each weekday gets its share of a year's trips.
    """
    if not per_day:
        return []
    last = max(per_day)
    ago = {(last - day).days: n for day, n in per_day.items()}
    recent, before = (sum(n for age, n in ago.items() if first <= age < first + 14) for first in (0, 14))
    growth = (recent / before) ** 0.5 if before else 1.0
    level = recent / min(14, max(ago) + 1) * growth
    whole_weeks = min(52, (max(ago) + 1) // 7)
    if not whole_weeks:
        return [(last + dt.timedelta(i), level) for i in range(1, days + 1)]
    weekdays = [sum(n for age, n in ago.items() if age % 7 == w and age < 7 * whole_weeks) for w in range(7)]
    return [(last + dt.timedelta(i), level * 7 * weekdays[-i % 7] / sum(weekdays)) for i in range(1, days + 1)]


def demand_forecast(trips: DataFrame, days: int = 7) -> DataFrame:
    """``station_id, day, expected_trips``: trips to start at each station on each day after the last one in the table.

    What all stations together can expect is shared out by each one's part in the last year's trips, as most
    stations have too few to show a trend of their own. Copies of a trip count once; trips without a station or
    a readable start time are left out, and so are stations without a trip in the last year.
    """
    started = trips.select("trip_id", F.col("from_station_id").alias("station_id"), start_date().alias("day")).where("station_id is not null and day is not null")
    daily = materialize(started.distinct().groupBy("station_id", "day").agg(F.count(F.lit(1)).alias("n")))
    per_day = {r["day"]: r["n"] for r in daily.groupBy("day").agg(F.sum("n").alias("n")).collect()}  # one row a date
    expected = next_days_trips(per_day, days)
    year_ago = max(per_day, default=dt.date(1970, 1, 1)) - dt.timedelta(364)
    year = sum(n for day, n in per_day.items() if day > year_ago)
    stations = daily.where(F.col("day") > F.lit(year_ago)).groupBy("station_id").agg((F.sum("n") / F.lit(max(1, year))).alias("share"))
    coming = F.array(*(F.struct(F.lit(day).alias("day"), F.lit(n).alias("n")) for day, n in expected)).cast("array<struct<day:date,n:double>>")
    return stations.select("station_id", "share", F.inline(coming)).select("station_id", "day", (F.col("share") * F.col("n")).alias("expected_trips"))


def distinct_bikes(trips: DataFrame) -> DataFrame:
    """Approximate distinct bikes leaving each station (HyperLogLog++, about 2 % error)."""
    return trips.groupBy("from_station_id").agg(approx_distinct("bikeid").alias("approx_bikes"))


def station_flows(trips: DataFrame) -> DataFrame:
    """Trips per (from, to) station pair, flagged when the trip returns to its start."""
    return trips.groupBy("from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("n_trips"),
        (F.col("from_station_id") == F.col("to_station_id")).alias("round_trip"),
    )


def bike_service(trips: DataFrame, placements: DataFrame, interval: float = 25.0) -> DataFrame:
    """Per bike and month with trips: how far it was ridden, in all so far too, and how often a service fell due.

    A trip is as long as the great circle between its stations, each where it stood on that day. Trips with a station
    not yet placed add no length and are counted in ``n_unmeasured``. A service is due every ``interval`` km.
    Copies of a trip count once; trips without a real start are left out.
    """
    day = F.to_date(parse_timestamp("starttime", TRIP_TIME_FORMAT))
    ridden = trips.select("trip_id", "bikeid", day.alias("day"), "from_station_id", "to_station_id").where("day is not null").distinct()
    # A station's places, each with the day on which the next one took over; of several on a day the last entered.
    placed = placements.select("station_id", parse_date("since").alias("since"), "placement_id", "latitude", "longitude").dropna()
    placed = placed.groupBy("station_id", "since").agg(F.max(F.struct("placement_id", "latitude", "longitude")).alias("place"))
    until = F.lead("since").over(Window.partitionBy("station_id").orderBy("since"))
    placed = placed.withColumn("until", F.coalesce(until, F.lit("9999-12-31").cast("date")))
    for end in ("from", "to"):
        place = placed.select(F.col("station_id").alias(f"{end}_station_id"), "since", "until", F.col("place").alias(end))
        there = (ridden[f"{end}_station_id"] == place[f"{end}_station_id"]) & (F.col("day") >= F.col("since")) & (F.col("day") < F.col("until"))
        ridden = ridden.join(place, there, "left").drop(place[f"{end}_station_id"], "since", "until")
    km = great_circle_km(*(F.col(f"{end}.{c}") for end in ("from", "to") for c in ("latitude", "longitude")))
    monthly = ridden.groupBy("bikeid", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_if(km.isNull()).alias("n_unmeasured"), F.coalesce(F.sum(km), F.lit(0.0)).alias("km")
    )
    by_bike = Window.partitionBy("bikeid").orderBy("month")
    total = monthly.withColumn("km_total", F.sum("km").over(by_bike))
    services = F.floor(F.col("km_total") / interval)
    return total.withColumn("n_services", services - F.coalesce(F.lag(services).over(by_bike), F.lit(0)))


# ---------------------------------------------------------------- jobs


def trips_top_destinations(spark: SparkSession, root: str, gender: str = "Female") -> DataFrame:
    """End stations by trips of one gender, most first, then by name; through a SQL view."""
    return top_destinations(load(spark, root, TABLE), gender)


def trips_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips and summed duration per start date (unreadable start times form the NULL group)."""
    return daily_counts(load(spark, root, TABLE))


def trips_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean duration per user type and hour of day of the start time (unreadable start times
    form the NULL hour).
    """
    return hourly_profile(load(spark, root, TABLE))


def trips_duration_by_usertype(spark: SparkSession, root: str) -> DataFrame:
    """Per user type: trips, mean and longest duration in seconds."""
    return duration_by_usertype(load(spark, root, TABLE))


def trips_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct trip row."""
    return dedup(load(spark, root, TABLE))


def trips_station_stock(spark: SparkSession, root: str) -> DataFrame:
    """How many bikes each station must hold at the start of each day so that no rider finds it empty."""
    return station_stock(load(spark, root, TABLE))


def trips_bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Between which stations the operator moves bikes."""
    return bike_relocations(load(spark, root, TABLE))


def trips_bike_service(spark: SparkSession, root: str, interval: float = 25.0) -> DataFrame:
    """How far each bike has been ridden, month by month, and when it is due for service."""
    return bike_service(load(spark, root, TABLE), load(spark, root, "station_placements"), interval)


def trips_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How many trips will start at each station on each of the next seven days, to plan staff and bikes."""
    return demand_forecast(load(spark, root, TABLE))


def trips_distinct_bikes_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct bikes leaving each station (HyperLogLog++, about 2 % error)."""
    return distinct_bikes(load(spark, root, TABLE))


def trips_station_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips per (from, to) station pair, flagged when the trip returns to its start."""
    return station_flows(load(spark, root, TABLE))


TRIPS_TOP_DESTINATIONS_SQL = """
SELECT gender, to_station_name, count(*) AS count FROM bike_trips
WHERE gender = 'Female' GROUP BY gender, to_station_name
ORDER BY count DESC, to_station_name
"""

TRIPS_DAILY_COUNTS_SQL = """
SELECT CAST(try_strptime(starttime, '%m/%d/%Y %H:%M') AS DATE) AS trip_date,
       count(*) AS n_trips, CAST(sum(tripduration) AS BIGINT) AS total_duration
FROM bike_trips GROUP BY 1
"""

TRIPS_DURATION_BY_USERTYPE_SQL = """
SELECT usertype, count(*) AS n_trips, avg(tripduration) AS avg_duration, max(tripduration) AS max_duration
FROM bike_trips GROUP BY usertype
"""

TRIPS_DEDUP_SQL = "SELECT DISTINCT * FROM bike_trips"

TRIPS_STATION_FLOWS_SQL = """
SELECT from_station_id, to_station_id, count(*) AS n_trips, from_station_id = to_station_id AS round_trip
FROM bike_trips GROUP BY from_station_id, to_station_id
"""

TRIPS_HOURLY_PROFILE_SQL = """
SELECT usertype, CAST(hour(try_strptime(starttime, '%m/%d/%Y %H:%M')) AS INTEGER) AS hour,
       count(*) AS n_trips, avg(tripduration) AS avg_duration
FROM bike_trips GROUP BY 1, 2
"""

TRIPS_BIKE_RELOCATIONS_SQL = """
WITH t AS (SELECT DISTINCT trip_id, bikeid, try_strptime(starttime, '%m/%d/%Y %H:%M') AS started, from_station_id, to_station_id
           FROM bike_trips),
m AS (SELECT bikeid, from_station_id AS found_at,
             lag(to_station_id) OVER (PARTITION BY bikeid ORDER BY started, trip_id) AS left_at
      FROM t WHERE started IS NOT NULL)
SELECT left_at, found_at, count(*) AS n_moves, count(DISTINCT bikeid) AS n_bikes
FROM m WHERE left_at <> found_at GROUP BY left_at, found_at
"""

TRIPS_STATION_STOCK_SQL = """
WITH t AS (SELECT DISTINCT trip_id, from_station_id, to_station_id, try_strptime(starttime, '%m/%d/%Y %H:%M') AS started,
                  try_strptime(stoptime, '%m/%d/%Y %H:%M') AS stopped FROM bike_trips),
e AS (SELECT from_station_id AS station_id, started AS clock, 0 AS brought FROM t WHERE started IS NOT NULL
      UNION ALL SELECT to_station_id, stopped, 1 FROM t WHERE stopped IS NOT NULL),
r AS (SELECT *, sum(1 - 2 * brought) OVER (PARTITION BY station_id, CAST(clock AS DATE) ORDER BY clock, brought
                                          ROWS UNBOUNDED PRECEDING) AS missing FROM e)
SELECT station_id, CAST(clock AS DATE) AS day, count(*) FILTER (WHERE brought = 0) AS n_out,
       count(*) FILTER (WHERE brought = 1) AS n_in, CAST(greatest(max(missing), 0) AS BIGINT) AS bikes_needed
FROM r GROUP BY 1, 2
"""
