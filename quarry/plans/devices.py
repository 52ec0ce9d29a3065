"""IoT device readings: feed ingestion under the declared schema and fleet-wide sensor reports.

Readings arrive as JSON Lines with 18 fields; absent fields read as NULL. Country fields are NULL
together in a few rows, which then form one NULL group in every per-country report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from quarry.functions.parsing import round_half_up
from quarry.operators import models
from quarry.operators.sequences import last_before
from quarry.operators.state import StateTable
from quarry.operators.summaries import approx_distinct, column_ranges, top_k
from quarry.session import fresh_dir
from quarry.sources import files
from quarry.sources.tables import load

TABLE = "device_readings"
# Sketches of this size estimate counts to within 1 % or so.
SKETCH_BITS = 14

# The declared 18-field schema of a reading.
DEVICE_SCHEMA = StructType(
    [
        StructField("device_id", LongType()),
        StructField("device_name", StringType()),
        StructField("ip", StringType()),
        StructField("cca2", StringType()),
        StructField("cca3", StringType()),
        StructField("cn", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("scale", StringType()),
        StructField("temp", IntegerType()),
        StructField("humidity", IntegerType()),
        StructField("battery_level", IntegerType()),
        StructField("c02_level", IntegerType()),
        StructField("lcd", StringType()),
        StructField("timestamp", LongType()),
        StructField("event_type", StringType()),
        StructField("event_value", IntegerType()),
        StructField("event_unit", StringType()),
    ]
)

# ---------------------------------------------------------------- transforms


def read_devices_json(spark: SparkSession, path: str) -> DataFrame:
    """The JSON Lines feed bound by field name to the declared schema (no inference)."""
    return files.scan_json(spark, path, DEVICE_SCHEMA)


def low_battery(readings: DataFrame, below: int = 20) -> DataFrame:
    """Readings with a battery level strictly under ``below``; NULL levels never qualify."""
    return readings.where(F.col("battery_level") < below)


def co2_offenders(readings: DataFrame, above: int = 1000, k: int | None = None) -> DataFrame:
    """Countries (cca3) whose summed CO2 readings exceed ``above``, largest first, then cca3."""
    totals = readings.groupBy("cca3").agg(F.sum("c02_level").alias("total_co2_emissions"))
    over = totals.where(F.col("total_co2_emissions") > above)
    return top_k(over, [F.col("total_co2_emissions").desc(), F.col("cca3").asc_nulls_last()], k)


def sensor_ranges(readings: DataFrame) -> DataFrame:
    """One row: minimum and maximum of temperature, battery level, CO2 and humidity."""
    return column_ranges(
        readings,
        {"temperature": "temp", "battery_level": "battery_level", "c02_level": "c02_level", "humidity": "humidity"},
    )


def country_averages(readings: DataFrame, k: int | None = None) -> DataFrame:
    """Mean temp, CO2 and humidity per country name, rounded half up to 2 places, sorted on the
    rounded values descending, then cn."""
    agg = readings.groupBy("cn").agg(
        round_half_up(F.avg("temp")).alias("avg_temperature"),
        round_half_up(F.avg("c02_level")).alias("avg_c02_level"),
        round_half_up(F.avg("humidity")).alias("avg_humidity"),
    )
    order = [
        F.col("avg_temperature").desc_nulls_last(),
        F.col("avg_c02_level").desc_nulls_last(),
        F.col("avg_humidity").desc_nulls_last(),
        F.col("cn").asc_nulls_last(),
    ]
    return top_k(agg, order, k)


def preview(readings: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` readings, for a look at the feed (reads only as many splits as it needs)."""
    return readings.limit(n)


def distinct_devices(readings: DataFrame) -> DataFrame:
    """Approximate distinct devices per country (cca3)."""
    return readings.groupBy("cca3").agg(approx_distinct("device_id").alias("approx_devices"))


def battery_trend(readings: DataFrame) -> DataFrame:
    """Per device, over readings with a battery level: their count, the first and last reading time,
    the battery level at each (ties at one time go to the fuller level first, the emptier last) and
    the drop between them. Time and level are ordered as one number, which Spark aggregates without sorting."""
    with_level = readings.where(F.col("battery_level").isNotNull())
    order = F.col("timestamp").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") - F.col("battery_level")
    return with_level.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.min_by("battery_level", order).alias("first_battery"),
        F.max_by("battery_level", order).alias("last_battery"),
    ).withColumn("battery_drop", F.col("first_battery") - F.col("last_battery"))


def alert_episodes(readings: DataFrame) -> DataFrame:
    """The unbroken runs of moments in which a device showed red: when each started and ended, its moments,
    peak CO2 level, and the device's next moment, at which the alert had cleared.

    Readings of a device with the same timestamp are one moment, red if any of them is. A run is told by the
    last moment that wasn't red before it; the moment that clears the run has the same one before it.
    """
    moments = readings.groupBy("device_id", "timestamp").agg(
        F.bool_or(F.col("lcd") == "red").alias("red"), F.max("c02_level").alias("peak")
    ).withColumn("red", F.coalesce("red", F.lit(False)))
    red, time = F.col("red"), F.col("timestamp")
    runs = last_before(moments, ["device_id"], ["timestamp"], F.when(~red, time), "calm_at")
    return runs.groupBy("device_id", "calm_at").agg(
        F.min(F.when(red, time)).alias("started"),
        F.max(F.when(red, time)).alias("ended"),
        F.count_if(red).alias("n_moments"),
        F.max(F.when(red, F.col("peak"))).alias("peak_c02_level"),
        F.max(F.when(~red, time)).alias("cleared"),
    ).where("n_moments > 0").drop("calm_at")


def anomaly_clusters(readings: DataFrame, k: int = 5, quantile: float = 0.99, factor: float = 3.0) -> DataFrame:
    """Flag devices whose readings sit unusually far from the fleet's typical sensor patterns.

    Readings with all four sensors (temp, humidity, CO2, battery) are standardised and clustered
    with k-means. A reading is unusual when its distance to its cluster centre is above the
    fleet-wide ``quantile`` of distances (one approximate-percentile aggregate). A device is flagged
    when at least two of its readings are unusual and their share is over ``factor`` times the
    fleet's share.
    """
    sensors = ["temp", "humidity", "c02_level", "battery_level"]
    complete = readings.where(F.greatest(*[F.col(c).isNull() for c in sensors]) == F.lit(False)).select(
        "device_id", *[F.col(c).cast("double").alias(c) for c in sensors]
    )
    scored = models.kmeans_distances(models.materialize(complete), sensors, k=k)
    threshold = scored.agg(F.percentile_approx("distance", quantile, 10000)).first()[0]
    if threshold is None:
        threshold = 0.0
    unusual = (F.col("distance") > F.lit(threshold)).cast("int")
    per_device = scored.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(unusual).alias("n_unusual"),
        F.max("distance").alias("max_distance"),
        F.mode("cluster").alias("cluster"),
    )
    share = F.col("n_unusual") / F.col("n_readings")
    return per_device.select(
        "device_id",
        F.col("cluster").cast("int").alias("cluster"),
        "n_readings",
        F.col("n_unusual").cast("long").alias("n_unusual"),
        share.alias("unusual_share"),
        "max_distance",
        ((F.col("n_unusual") >= 2) & (share > F.lit(factor * (1.0 - quantile)))).alias("unusual"),
    )


# ---------------------------------------------------------------- jobs


def add_daily_devices(readings: DataFrame, table: StateTable) -> None:
    """Merge a delivery of readings into the stored sketches of devices, one for each UTC day."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86_400_000).cast("int")).alias("day")
    sketches = readings.groupBy(day).agg(F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices"))
    stored = table.read()
    if stored is not None:
        days = sketches.select("day")
        both = sketches.unionByName(stored.select("day", "devices").join(days, "day", "left_semi"))
        sketches = both.groupBy("day").agg(F.hll_union_agg("devices").alias("devices"))
    table.replace(sketches)


def active_between(daily: DataFrame) -> DataFrame:
    """Per pair of days with readings: about how many devices reported from the first to the last, from daily sketches alone.

    For each first day the sketches of the days after it are merged one by one, so that a range costs one merge.
    """
    start = daily.agg(F.min("day")).first()[0]
    if start is None:
        return daily.select(F.col("day").alias("first_day"), F.col("day").alias("last_day"), F.lit(0).cast("long").alias("approx_devices"))
    ranges = daily.withColumn("first_day", F.explode(F.sequence(F.lit(start), "day"))).join(daily.select(F.col("day").alias("first_day")), "first_day")
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("devices").over(so_far)
    return ranges.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(merged).alias("approx_devices"))


def devices_active_between(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many different devices reported in any range of days, from stored daily sketches.

    With the same ``out`` later deliveries are merged into the days that are there.
    """
    table = StateTable(spark, out or fresh_dir(spark, "devices-daily"), ["day"], part=F.date_format("day", "yyyy-MM"))
    add_daily_devices(load(spark, root, TABLE), table)
    stored = table.read()
    return active_between(stored if stored is not None else spark.createDataFrame([], "day date, devices binary"))


def devices_low_battery(spark: SparkSession, root: str, below: int = 20) -> DataFrame:
    """Readings with a battery level strictly under ``below``; NULL levels never qualify."""
    return low_battery(load(spark, root, TABLE), below)


def devices_co2_offenders(spark: SparkSession, root: str, above: int = 1000) -> DataFrame:
    """Countries (cca3) whose summed CO2 readings exceed ``above``, largest first, then cca3."""
    return co2_offenders(load(spark, root, TABLE), above)


def devices_sensor_ranges(spark: SparkSession, root: str) -> DataFrame:
    """One row: minimum and maximum of temperature, battery level, CO2 and humidity."""
    return sensor_ranges(load(spark, root, TABLE))


def devices_country_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean temp, CO2 and humidity per country name, rounded half up to 2 places, sorted on the rounded
    values descending, then cn.
    """
    return country_averages(load(spark, root, TABLE))


def devices_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Any ``n`` readings, for a look at the feed (reads only as many splits as it needs)."""
    return preview(load(spark, root, TABLE), n)


def devices_battery_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per device: battery level at its first and last reading and the drop between them."""
    return battery_trend(load(spark, root, TABLE))


def devices_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """The periods during which each device kept showing red."""
    return alert_episodes(load(spark, root, TABLE))


def devices_anomaly_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Flag devices whose readings sit unusually far from the fleet's typical sensor patterns."""
    return anomaly_clusters(load(spark, root, TABLE))


def devices_distinct_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices per country (cca3)."""
    return distinct_devices(load(spark, root, TABLE))


DEVICES_LOW_BATTERY_SQL = "SELECT * FROM device_readings WHERE battery_level < 20"

DEVICES_CO2_OFFENDERS_SQL = """
SELECT cca3, CAST(sum(c02_level) AS BIGINT) AS total_co2_emissions FROM device_readings
GROUP BY cca3 HAVING sum(c02_level) > 1000 ORDER BY total_co2_emissions DESC, cca3 NULLS LAST
"""

DEVICES_SENSOR_RANGES_SQL = """
SELECT min(temp) AS min_temperature, max(temp) AS max_temperature,
       min(battery_level) AS min_battery_level, max(battery_level) AS max_battery_level,
       min(c02_level) AS min_c02_level, max(c02_level) AS max_c02_level,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM device_readings
"""

# Means are rounded half away from zero on their shortest decimal text, as a DECIMAL round does.
DEVICES_COUNTRY_AVERAGES_SQL = """
SELECT cn,
       CAST(round(CAST(CAST(avg(temp) AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_temperature,
       CAST(round(CAST(CAST(avg(c02_level) AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_c02_level,
       CAST(round(CAST(CAST(avg(humidity) AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_humidity
FROM device_readings GROUP BY cn
ORDER BY avg_temperature DESC NULLS LAST, avg_c02_level DESC NULLS LAST, avg_humidity DESC NULLS LAST,
         cn NULLS LAST
"""

DEVICES_BATTERY_TREND_SQL = """
WITH r AS (
  SELECT device_id, timestamp, battery_level,
         row_number() OVER (PARTITION BY device_id ORDER BY timestamp, battery_level DESC) AS from_first,
         row_number() OVER (PARTITION BY device_id ORDER BY timestamp DESC, battery_level) AS from_last
  FROM device_readings WHERE battery_level IS NOT NULL)
SELECT device_id, count(*) AS n_readings, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       max(battery_level) FILTER (WHERE from_first = 1) AS first_battery,
       max(battery_level) FILTER (WHERE from_last = 1) AS last_battery,
       max(battery_level) FILTER (WHERE from_first = 1) - max(battery_level) FILTER (WHERE from_last = 1) AS battery_drop
FROM r GROUP BY device_id
"""

DEVICES_ALERT_EPISODES_SQL = """
WITH moments AS (
  SELECT device_id, timestamp, coalesce(bool_or(lcd = 'red'), false) AS red, max(c02_level) AS peak
  FROM device_readings GROUP BY device_id, timestamp),
numbered AS (
  SELECT *, lead(timestamp) OVER (PARTITION BY device_id ORDER BY timestamp) AS following,
         row_number() OVER (PARTITION BY device_id ORDER BY timestamp)
         - row_number() OVER (PARTITION BY device_id, red ORDER BY timestamp) AS run
  FROM moments)
SELECT device_id, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS n_moments, max(peak) AS peak_c02_level,
       CASE WHEN count(following) = count(*) THEN max(following) END AS cleared
FROM numbered WHERE red GROUP BY device_id, run
"""
