"""Flights that are overdue, reported while the logs of departures and arrivals are still coming in.

One stream reads both logs. After each batch it writes what it reported and what later batches need: departures that
are still open and recent arrivals. That depends only on the batch and on what the batch before it left, so a batch
that is run again after a crash writes the same once more, and one copy of each batch counts.

Spark's own outer join of two streams would drop a departure that is read after the arrivals of its time; here
either log may run ahead of the other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import month_day_time
from quarry.operators.state import file_system
from quarry.plans.flights import FLIGHTS_SCHEMA
from quarry.plans.journeys import ROUTE, TOLERANCE, due_minute, minutes
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import table_path
from quarry.streaming.devices import job_dirs, run_available

#: An arrival is kept until departures so many minutes after its due time are read.
KEPT_MINUTES = 24 * 60
#: Landings are looked up by spans of so many minutes.
SPAN_MINUTES = 60
FLIGHT = [*ROUTE, "clock", "delay", "distance"]
RESULT = "origin string, destination string, departure timestamp_ntz, departure_delay int, distance int, overdue_at timestamp_ntz"


def first_landings(arrived: DataFrame) -> DataFrame:
    """``origin, destination, span, landings``: the first landing of each minute, listed by span of time.

    An arrival with a delay fits a flight by the time at which it was due; one without, by the time at which it landed.
    ``landings`` holds those that fit any flight due in the span: at most one for each of its minutes and of the
    ``TOLERANCE`` around it, however busy the route.
    """
    at = minutes(F.col("clock")) - F.coalesce("delay", F.lit(0))
    spans = F.array_distinct(F.array(*(F.floor((F.col("at") + d) / SPAN_MINUTES) for d in (-TOLERANCE, TOLERANCE))))
    landings = arrived.select(*ROUTE, at.alias("at"), F.col("clock").alias("landed")).withColumn("span", F.explode(spans))
    listed = landings.groupBy(*ROUTE, "span").agg(F.array_sort(F.collect_set(F.struct("at", "landed"))).alias("landings"))
    first = F.filter("landings", lambda x, i: (i == 0) | (x["at"] != F.get("landings", i - 1)["at"]))
    return listed.withColumn("landings", first)


def with_landing(departed: DataFrame, arrived: DataFrame, known: bool) -> DataFrame:
    """``departed`` with ``landed``: the first landing that fits each departure, NULL if there is none.

    Only arrivals with a delay are looked at if ``known``, else only those without.
    """
    landings = first_landings(arrived.where(F.col("delay").isNotNull() == known))
    at = due_minute(departed) if known else due_minute(departed) + F.coalesce(departed["delay"], F.lit(0))
    found = departed.withColumn("span", F.floor(at / SPAN_MINUTES)).join(landings, [*ROUTE, "span"], "left").withColumn("_at", at)
    fitting = F.filter("landings", lambda x: F.abs(x["at"] - F.col("_at")) <= TOLERANCE)
    return found.select(*departed.columns, F.array_min(F.transform(fitting, lambda x: x["landed"])).alias("landed"))


class BatchResults:
    """What each batch wrote under ``root``: ``batch=<id>/copy=<name>/kind=<kind>``, only complete copies counting."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.partitionBy("kind").parquet(f"{self.root}/batch={batch_id}/copy={uuid.uuid4().hex}")

    def read(self, kind: str, batch: str = "*") -> DataFrame | None:
        """The rows of one kind that a batch wrote, or all batches; None if there are none."""
        fs, path = file_system(self.spark, f"{self.root}/batch={batch}/copy=*/_SUCCESS")
        done = {}
        for status in fs.globStatus(path) or []:
            copy = status.getPath().getParent()
            done.setdefault(copy.getParent().getName(), copy.toString())
        fs, path = file_system(self.spark, f"{self.root}/batch={batch}/copy=*/kind={kind}")
        folders = [s.getPath() for s in fs.globStatus(path) or []]
        folders = [f.toString() for f in folders if f.getParent().toString() in done.values()]
        return self.spark.read.parquet(*folders) if folders else None


def overdue_alerts(
    spark: SparkSession,
    departures: DataFrame,
    arrivals: DataFrame,
    sink: str,
    checkpoint: str,
    grace: int = 60,
    year: int = 2000,
) -> DataFrame:
    """Process what has arrived of both streams; return all flights reported as overdue so far, each once.

    A flight is overdue if no fitting arrival landed up to ``grace`` minutes after its due landing time plus its delay.
    It is reported as soon as an arrival later than that is read; landing after that doesn't withdraw the report.
    Both streams bring their rows in order of ``date`` from batch to batch, in any order within one. Equal departures
    count once; rows without a real date or distance are left out. ``sink`` and ``checkpoint`` belong together.
    """
    ensure_checkpoint_dir(spark)
    results = BatchResults(spark, sink)
    clock = month_day_time("date", year).alias("clock")
    both = departures.select(F.lit("departure").alias("kind"), *ROUTE, clock, "delay", "distance").where("distance is not null")
    both = both.union(arrivals.select(F.lit("arrival"), *ROUTE, clock, "delay", F.lit(None).cast("int"))).where("clock is not null")

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("settled", F.lit(False))
        for kind in ("departure", "arrival", "latest_departure", "latest_arrival"):
            kept = results.read(kind, str(batch_id - 1))
            if kept is not None:
                rows = rows.union(kept.select(F.lit(kind), *FLIGHT, "settled"))
        rows = rows.checkpoint()
        latest = rows.agg(*(F.max(F.when(F.col("kind").endswith(kind), F.col("clock"))).cast("string").alias(kind) for kind in ("departure", "arrival"))).first()
        last_departure, last_arrival = (F.lit(latest[kind]).cast("timestamp_ntz") for kind in ("departure", "arrival"))

        arrived = rows.where("kind = 'arrival'")
        wait = 25 + F.floor(F.col("distance") / 8) + F.coalesce("delay", F.lit(0)) + grace
        overdue_at = F.timestamp_add("MINUTE", wait, F.col("clock"))
        # A settled departure is only kept while equal rows may follow.
        awaited = F.col("clock") >= last_departure
        landed = F.coalesce(F.col("landed") <= overdue_at, F.lit(False))
        departed = rows.where("kind = 'departure'").select(*FLIGHT, "settled")
        for known in (True, False):
            # Most flights have landed and are done with here, before the next shuffle.
            looked_up = with_landing(departed, arrived, known).where(~landed | awaited)
            departed = looked_up.withColumn("settled", F.col("settled") | landed).drop("landed")
        # Equal departures become one, settled if any of them is.
        departed = departed.groupBy(*FLIGHT).agg(F.max("settled").alias("settled")).withColumn("overdue_at", overdue_at)
        overdue = ~F.col("settled") & F.coalesce(F.col("overdue_at") < last_arrival, F.lit(False))
        departed = departed.withColumns({"overdue": overdue, "settled": F.col("settled") | overdue})
        stays = ~F.col("settled") | awaited
        kinds = F.array_compact(F.array(F.when(F.col("overdue"), F.lit("overdue")), F.when(stays, F.lit("departure"))))
        out = departed.select(F.explode(kinds).alias("kind"), *FLIGHT, "settled", "overdue_at")

        never = F.lit(None).cast("timestamp_ntz").alias("overdue_at")
        due = minutes(F.col("clock")) - F.coalesce("delay", F.lit(0))
        recent = F.coalesce(due + KEPT_MINUTES >= minutes(last_departure), F.lit(True))
        marks = F.inline(F.array(*(F.struct(F.lit(f"latest_{kind}").alias("kind"), at.alias("clock")) for kind, at in (("departure", last_departure), ("arrival", last_arrival)))))
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("origin", "string"), ("destination", "string"), ("delay", "int"), ("distance", "int"))]
        read = spark.range(1).select(marks, *nothing, F.lit(True).alias("settled"), never)
        out = out.unionByName(arrived.where(recent).select("*", never)).unionByName(read.where("clock is not null"))
        results.write(out, batch_id)

    run_available(both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update).trigger(availableNow=True).start())
    found = results.read("overdue")
    if found is None:
        return spark.createDataFrame([], RESULT)
    return found.select(*ROUTE, F.col("clock").alias("departure"), F.col("delay").alias("departure_delay"), "distance", "overdue_at")


def flights_overdue_alerts(
    spark: SparkSession, root: str, grace: int = 60, year: int = 2000, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Flights that haven't arrived although their latest arrival time has passed, from the logs as they grow.

    Both tables under ``root`` are folders to which files are added in order of date.
    """
    sink, checkpoint = job_dirs(spark, "flights-overdue", sink, checkpoint)
    departures = spark.readStream.schema(FLIGHTS_SCHEMA).parquet(table_path(root, "flight_delays"))
    arrivals = spark.readStream.schema("date string, delay int, origin string, destination string").parquet(table_path(root, "flight_arrivals"))
    return overdue_alerts(spark, departures, arrivals, sink, checkpoint, grace, year)
