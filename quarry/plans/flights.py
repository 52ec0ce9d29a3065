"""Flight departures: top-k reports in SQL and DataFrame form, exports, date handling, route graphs.

``date`` is ``MMddHHmm`` text with no year. It is never inferred as a number (that would drop the
leading zero) and is only turned into a time where a report needs one. Distances and delays are
compared and sorted as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.functions.parsing import month_day_text, month_day_time
from quarry.operators import graph, models
from quarry.operators.summaries import approx_quantiles, distinct_rows, top_k
from quarry.plans import journeys
from quarry.session import fresh_dir
from quarry.sources import files
from quarry.sources.catalog import catalog_columns, publish_view, sql_over_view, sql_text
from quarry.sources.tables import load

TABLE = "flight_delays"

# The typed schema of a departure record.
FLIGHTS_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("delay", IntegerType()),
        StructField("distance", IntegerType()),
        StructField("origin", StringType()),
        StructField("destination", StringType()),
    ]
)

# A departure counts as delayed when it leaves more than this many minutes late.
DELAYED_MINUTES = 15


def _two_digit(text: Column, lo: int, hi: int) -> Column:
    """The integer of a two-character slice when it is two digits within [lo, hi], else NULL."""
    value = text.try_cast("int")
    return F.when(text.rlike(r"^[0-9]{2}$") & value.between(lo, hi), value)


# ---------------------------------------------------------------- transforms


def long_haul(flights: DataFrame, above: int = 1000, k: int | None = 10) -> DataFrame:
    """Flights longer than ``above`` miles, longest first (then origin, destination); first ``k``."""
    order = [F.col("distance").desc(), F.col("origin").asc(), F.col("destination").asc()]
    return top_k(flights.where(F.col("distance") > above).select("distance", "origin", "destination"), order, k)


def long_haul_sql(flights: DataFrame, above: int = 1000, k: int | None = 10, view: str = "flights") -> DataFrame:
    """``long_haul`` written as SQL over a session view."""
    limit = "" if k is None else f" LIMIT {int(k)}"
    return sql_over_view(
        flights,
        view,
        f"SELECT distance, origin, destination FROM {view} WHERE distance > {int(above)} "
        f"ORDER BY distance DESC, origin, destination{limit}",
    )


def route_delays(
    flights: DataFrame, origin: str = "SFO", destination: str = "ORD", above: int = 120, k: int | None = 10
) -> DataFrame:
    """Departures on one route delayed more than ``above`` minutes, worst first, then date text."""
    rows = flights.where(
        (F.col("origin") == origin) & (F.col("destination") == destination) & (F.col("delay") > above)
    ).select("date", "delay", "origin", "destination")
    return top_k(rows, [F.col("delay").desc(), F.col("date").asc()], k)


def route_delays_sql(
    flights: DataFrame,
    origin: str = "SFO",
    destination: str = "ORD",
    above: int = 120,
    k: int | None = 10,
    view: str = "flights",
) -> DataFrame:
    """``route_delays`` written as SQL over a session view."""
    limit = "" if k is None else f" LIMIT {int(k)}"
    return sql_over_view(
        flights,
        view,
        f"SELECT date, delay, origin, destination FROM {view} "
        f"WHERE origin = {sql_text(origin)} AND destination = {sql_text(destination)} AND delay > {int(above)} "
        f"ORDER BY delay DESC, date{limit}",
    )


def in_window(flights: DataFrame, origin: str = "ORD", start: str = "0301", end: str = "0315") -> DataFrame:
    """Departures from ``origin`` whose month-day (first four characters) lies in [start, end].

    Besides the exact test on the first four characters, the whole ``date`` text is bounded by
    ``start`` and by the text just above ``end`` (its last character raised by one): a range the
    Parquet scan can check against row-group statistics, implied by the exact test.
    """
    date = F.col("date")
    exact = F.substring(date, 1, 4).between(start, end)
    bounds = date >= start
    if end:
        bounds = bounds & (date < end[:-1] + chr(ord(end[-1]) + 1))
    return flights.where((F.col("origin") == origin) & bounds & exact)


def from_origin(flights: DataFrame, origin: str = "ORD") -> DataFrame:
    """One origin's departures with ``date`` shown as ``MM-dd HH:mm`` (a time in 1970; invalid is NULL)."""
    return flights.where(F.col("origin") == origin).withColumn("date", month_day_text("date"))


def typed_dates(flights: DataFrame, year: int = 2000) -> DataFrame:
    """``date`` as a ``timestamp_ntz`` in the given year; impossible dates are NULL."""
    return flights.withColumn("date", month_day_time("date", year))


def delay_by_origin_month(flights: DataFrame) -> DataFrame:
    """Per (origin, month of date): departures and mean delay."""
    month = _two_digit(F.substring("date", 1, 2), 1, 12).alias("month")
    return flights.groupBy("origin", month).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("delay").alias("avg_delay")
    )


def route_counts(flights: DataFrame) -> DataFrame:
    """Per route: departures, mean delay, and departures delayed more than 15 minutes."""
    return flights.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("delay").alias("avg_delay"),
        F.count(F.when(F.col("delay") > DELAYED_MINUTES, 1)).alias("n_delayed"),
    )


def delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per origin: non-NULL delays and their approximate median and 90th percentile."""
    p50, p90 = approx_quantiles("delay", [0.5, 0.9], accuracy)
    return flights.groupBy("origin").agg(
        F.count("delay").alias("n_delays"), p50.alias("p50_delay"), p90.alias("p90_delay")
    )


def busiest_hours(flights: DataFrame) -> DataFrame:
    """Departures per (origin, hour of day from the date text)."""
    hour = _two_digit(F.substring("date", 5, 2), 0, 23).alias("hour")
    return flights.groupBy("origin", hour).agg(F.count(F.lit(1)).alias("n_flights"))


def delay_classifier(flights: DataFrame) -> DataFrame:
    """Probability that a departure leaves more than 15 minutes late, from its route, distance, hour
    and month. Every departure with a known delay is scored; ``split`` marks held-out rows."""
    unknown = F.lit("unknown")
    rows = flights.where(F.col("delay").isNotNull()).select(
        "date",
        "origin",
        "destination",
        "distance",
        "delay",
        F.coalesce(_two_digit(F.substring("date", 5, 2), 0, 23).cast("string"), unknown).alias("hour"),
        F.coalesce(_two_digit(F.substring("date", 1, 2), 1, 12).cast("string"), unknown).alias("month"),
        (F.col("delay") > DELAYED_MINUTES).cast("double").alias("label"),
    )
    split = models.materialize(
        models.with_split(
            rows.withColumn("distance_miles", F.col("distance").cast("double")),
            ["date", "origin", "destination", "delay"],
        )
    )
    model = models.fit_classifier(split, "label", ["origin", "destination", "hour", "month"], ["distance_miles"])
    return model.transform(split).select(
        "date",
        "origin",
        "destination",
        "distance",
        "delay",
        (F.col("label") == 1.0).alias("delayed"),
        models.positive_probability().alias("p_delayed"),
        (F.col("prediction") == 1.0).alias("predicted_delayed"),
        "split",
    )


def route_delay_trend(flights: DataFrame) -> DataFrame:
    """Per route and month: departures, mean delay, and the change from the route's previous month
    with departures. The window runs over the (at most twelve) monthly rows of each route, after
    the aggregation, never over raw departures."""
    month = _two_digit(F.substring("date", 1, 2), 1, 12)
    monthly = (
        flights.where(month.isNotNull())
        .groupBy("origin", "destination", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n_flights"), F.avg("delay").alias("avg_delay"))
    )
    previous = F.lag("avg_delay").over(Window.partitionBy("origin", "destination").orderBy("month"))
    return monthly.withColumn("prev_avg_delay", previous).withColumn(
        "delay_change", F.col("avg_delay") - F.col("prev_avg_delay")
    )


def routes(flights: DataFrame) -> DataFrame:
    """Distinct (src, dst) airport pairs flown, as graph edges."""
    return flights.select(F.col("origin").alias("src"), F.col("destination").alias("dst")).distinct()


def airport_delay_propagation(departures: DataFrame, arrivals: DataFrame, year: int = 2000) -> DataFrame:
    """Per airport and hour with departures: their number and mean delay, beside those of the flights that
    arrived there in the hour before. Times are ``MMddHHmm`` of ``year``; rows without a real one are left out."""

    def by_hour(flights: DataFrame, airport: str, number: str, mean: str) -> DataFrame:
        hour = month_day_time(F.concat(F.substring("date", 1, 6), F.lit("00")), year)
        timed = flights.where(month_day_time("date", year).isNotNull())
        return timed.groupBy(F.col(airport).alias("airport"), hour.alias("hour_start")).agg(F.count(F.lit(1)).alias(number), F.avg("delay").alias(mean))

    left = by_hour(departures, "origin", "n_departures", "avg_departure_delay")
    came = by_hour(arrivals, "destination", "n_arrivals", "avg_arrival_delay")
    came = came.withColumn("hour_start", F.col("hour_start") + F.expr("INTERVAL 1 HOUR"))
    return left.join(came, ["airport", "hour_start"], "left").fillna(0, ["n_arrivals"])


# ---------------------------------------------------------------- jobs


def flights_table(spark: SparkSession, root: str) -> DataFrame:
    """The departures table under ``root``, as stored."""
    return load(spark, root, TABLE)


def flights_long_haul(spark: SparkSession, root: str, above: int = 1000, k: int = 10) -> DataFrame:
    """``long_haul`` written as SQL over a session view."""
    return long_haul_sql(flights_table(spark, root), above, k)


def flights_route_delays(
    spark: SparkSession, root: str, origin: str = "SFO", destination: str = "ORD", above: int = 120, k: int = 10
) -> DataFrame:
    """``route_delays`` written as SQL over a session view."""
    return route_delays_sql(flights_table(spark, root), origin, destination, above, k)


def flights_in_window(
    spark: SparkSession, root: str, origin: str = "ORD", start: str = "0301", end: str = "0315"
) -> DataFrame:
    """Departures from ``origin`` whose month-day (first four characters) lies in [start, end]."""
    return in_window(flights_table(spark, root), origin, start, end)


def flights_window_view(
    spark: SparkSession,
    root: str,
    name: str = "ord_march_window",
    origin: str = "ORD",
    start: str = "0301",
    end: str = "0315",
) -> DataFrame:
    """``flights_in_window`` registered as session view ``name``, read back by name."""
    return publish_view(flights_in_window(spark, root, origin, start, end), name)


def flights_catalog_columns(spark: SparkSession, root: str, view: str = "flights") -> DataFrame:
    """Columns of the flights view as listed by the session catalog."""
    flights_table(spark, root).createOrReplaceTempView(view)
    return catalog_columns(spark, view)


def flights_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the typed table as JSON Lines, LZ4 JSON Lines and Parquet (three concurrent jobs); count
    each read-back."""
    base = out or fresh_dir(spark, "flights-export")
    typed = files.bind_by_position(flights_table(spark, root), FLIGHTS_SCHEMA)
    read_backs = files.write_all(
        {
            "json": lambda: files.sink_json(typed, f"{base}/json"),
            "json_lz4": lambda: files.sink_json_lz4(typed, f"{base}/json_lz4"),
            "parquet": lambda: files.sink_parquet(typed, f"{base}/parquet"),
        }
    )
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(fmt).alias("format"), "n_rows")
        for fmt, df in read_backs.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def flights_from_origin(spark: SparkSession, root: str, origin: str = "ORD") -> DataFrame:
    """One origin's departures with ``date`` shown as ``MM-dd HH:mm`` (a time in 1970; invalid is NULL)."""
    return from_origin(flights_table(spark, root), origin)


def flights_typed_dates(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    """``date`` as a ``timestamp_ntz`` in the given year; impossible dates are NULL."""
    return typed_dates(flights_table(spark, root), year)


def flights_origin_extract(spark: SparkSession, root: str, origin: str = "ORD", out: str | None = None) -> DataFrame:
    """One origin's departures with readable dates, saved as Parquet and read back."""
    rows = from_origin(flights_table(spark, root), origin)
    return files.sink_parquet(rows, out or fresh_dir(spark, "flights-origin"))


def read_flights_as_text(spark: SparkSession, csv_path: str) -> DataFrame:
    """A header CSV of flights with every column read as text (header names kept)."""
    return files.scan_csv_strings(spark, csv_path)


def flights_delay_by_origin_month(spark: SparkSession, root: str) -> DataFrame:
    """Per (origin, month of date): departures and mean delay."""
    return delay_by_origin_month(flights_table(spark, root))


def flights_route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per route: departures, mean delay, and departures delayed more than 15 minutes."""
    return route_counts(flights_table(spark, root))


def flights_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per origin: non-NULL delays and their approximate median and 90th percentile."""
    return delay_quantiles(flights_table(spark, root))


def flights_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct row (NULLs equal). Repeats are merged on the map side first."""
    return distinct_rows(flights_table(spark, root))


def flights_airport_delay_propagation(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    """Whether an airport's departures run late after late arrivals, by hour."""
    return airport_delay_propagation(load(spark, root, "flight_delays"), load(spark, root, "flight_arrivals"), year)


def flights_match_arrivals(spark: SparkSession, root: str, year: int = 2000) -> DataFrame:
    """Each departure beside its arrival, and those of either log without a counterpart."""
    return journeys.match_arrivals(load(spark, root, "flight_delays"), load(spark, root, "flight_arrivals"), year)


def flights_earliest_arrival(
    spark: SparkSession, root: str, source: str = "SFO", start: str = "03010600", layover: int = 30, year: int = 2000
) -> DataFrame:
    """How soon each airport can be reached from ``source``, leaving at ``start``, on flights that can be caught."""
    whole = flights_match_arrivals(spark, root, year).where("departure is not null and arrival is not null")
    takeoff = F.timestamp_add("MINUTE", F.coalesce("departure_delay", F.lit(0)), F.col("departure"))
    flown = whole.select("origin", "destination", takeoff.alias("takeoff"), F.col("arrival").alias("landing"))
    return journeys.earliest_arrivals(flown, source, month_day_time(F.lit(start), year), layover)


def flights_busiest_hours(spark: SparkSession, root: str) -> DataFrame:
    """Departures per (origin, hour of day from the date text)."""
    return busiest_hours(flights_table(spark, root))


def flights_airport_pagerank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over the distinct routes flown (self-routes ignored)."""
    edges = routes(flights_table(spark, root))
    ranks = graph.pagerank(edges, damping=damping)
    return ranks.select(F.col("node").alias("airport"), "pagerank")


def flights_route_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per route and month: departures, mean delay, and the change from the route's previous month with
    departures. The window runs over the (at most twelve) monthly rows of each route, after the
    aggregation, never over raw departures.
    """
    return route_delay_trend(flights_table(spark, root))


def flights_delay_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a departure leaves more than 15 minutes late, from its route, distance, hour
    and month. Every departure with a known delay is scored; ``split`` marks held-out rows.
    """
    return delay_classifier(flights_table(spark, root))


def flights_hops_from_origin(spark: SparkSession, root: str, source: str = "SFO") -> DataFrame:
    """Fewest flights from ``source`` to every reachable airport."""
    hops = graph.hops_from(routes(flights_table(spark, root)), source)
    return hops.select(F.col("node").alias("airport"), F.col("hops").cast("int").alias("hops"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

FLIGHTS_LONG_HAUL_SQL = """
SELECT distance, origin, destination FROM flight_delays WHERE distance > 1000
ORDER BY distance DESC, origin, destination LIMIT 10
"""

FLIGHTS_ROUTE_DELAYS_SQL = """
SELECT date, delay, origin, destination FROM flight_delays
WHERE origin = 'SFO' AND destination = 'ORD' AND delay > 120
ORDER BY delay DESC, date LIMIT 10
"""

FLIGHTS_IN_WINDOW_SQL = """
SELECT * FROM flight_delays WHERE origin = 'ORD' AND substr(date, 1, 4) BETWEEN '0301' AND '0315'
"""

FLIGHTS_WINDOW_VIEW_SQL = FLIGHTS_IN_WINDOW_SQL

# MMddHHmm read as a time in a given year; invalid text or impossible dates give NULL.
_MDHM_1970 = (
    "CASE WHEN regexp_matches(date, '^[0-9]{8}$') "
    "THEN try_strptime('1970' || date, '%Y%m%d%H%M') END"
)

FLIGHTS_FROM_ORIGIN_SQL = f"""
SELECT strftime({_MDHM_1970}, '%m-%d %H:%M') AS date, delay, distance, origin, destination
FROM flight_delays WHERE origin = 'ORD'
"""

FLIGHTS_ORIGIN_EXTRACT_SQL = FLIGHTS_FROM_ORIGIN_SQL

FLIGHTS_TYPED_DATES_SQL = """
SELECT CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime('2000' || date, '%Y%m%d%H%M') END AS date,
       delay, distance, origin, destination
FROM flight_delays
"""

FLIGHTS_DELAY_BY_ORIGIN_MONTH_SQL = """
SELECT origin,
       CASE WHEN regexp_matches(substr(date, 1, 2), '^[0-9]{2}$') AND CAST(substr(date, 1, 2) AS INTEGER) BETWEEN 1 AND 12
            THEN CAST(substr(date, 1, 2) AS INTEGER) END AS month,
       count(*) AS n_flights, avg(delay) AS avg_delay
FROM flight_delays GROUP BY 1, 2
"""

FLIGHTS_ROUTE_COUNTS_SQL = """
SELECT origin, destination, count(*) AS n_flights, avg(delay) AS avg_delay,
       count(*) FILTER (WHERE delay > 15) AS n_delayed
FROM flight_delays GROUP BY origin, destination
"""

FLIGHTS_DEDUP_SQL = "SELECT DISTINCT * FROM flight_delays"

FLIGHTS_BUSIEST_HOURS_SQL = """
SELECT origin,
       CASE WHEN regexp_matches(substr(date, 5, 2), '^[0-9]{2}$') AND CAST(substr(date, 5, 2) AS INTEGER) BETWEEN 0 AND 23
            THEN CAST(substr(date, 5, 2) AS INTEGER) END AS hour,
       count(*) AS n_flights
FROM flight_delays GROUP BY 1, 2
"""

# Breadth-first search over the distinct routes, as a recursive query bounded by the airport count.
FLIGHTS_HOPS_FROM_ORIGIN_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT origin AS src, destination AS dst FROM flight_delays),
n AS (SELECT count(*) AS k FROM (SELECT origin FROM flight_delays UNION SELECT destination FROM flight_delays)),
walk(airport, hops) AS (
  SELECT 'SFO', 0
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.airport, n WHERE w.hops < n.k
)
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY airport
"""

FLIGHTS_ROUTE_DELAY_TREND_SQL = """
WITH m AS (
  SELECT origin, destination, CAST(substr(date, 1, 2) AS INTEGER) AS month, count(*) AS n_flights,
         avg(delay) AS avg_delay
  FROM flight_delays
  WHERE regexp_matches(substr(date, 1, 2), '^[0-9]{2}$') AND CAST(substr(date, 1, 2) AS INTEGER) BETWEEN 1 AND 12
  GROUP BY 1, 2, 3)
SELECT *, lag(avg_delay) OVER (PARTITION BY origin, destination ORDER BY month) AS prev_avg_delay,
       avg_delay - lag(avg_delay) OVER (PARTITION BY origin, destination ORDER BY month) AS delay_change
FROM m
"""

FLIGHTS_AIRPORT_DELAY_PROPAGATION_SQL = """
WITH d AS (SELECT origin AS airport, delay, CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime('2000' || date, '%Y%m%d%H%M') END AS clock
           FROM flight_delays),
a AS (SELECT destination AS airport, delay, CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN try_strptime('2000' || date, '%Y%m%d%H%M') END AS clock
      FROM flight_arrivals),
dh AS (SELECT airport, date_trunc('hour', clock) AS hour_start, count(*) AS n, avg(delay) AS mean FROM d WHERE clock IS NOT NULL GROUP BY ALL),
ah AS (SELECT airport, date_trunc('hour', clock) + INTERVAL 1 HOUR AS hour_start, count(*) AS n, avg(delay) AS mean
       FROM a WHERE clock IS NOT NULL GROUP BY ALL)
SELECT dh.airport, dh.hour_start, dh.n AS n_departures, dh.mean AS avg_departure_delay, coalesce(ah.n, 0) AS n_arrivals,
       ah.mean AS avg_arrival_delay
FROM dh LEFT JOIN ah ON dh.airport = ah.airport AND dh.hour_start = ah.hour_start
"""
