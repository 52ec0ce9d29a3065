"""Surface weather observations: decode fixed-width records, then monthly and per-station reports.

Raw input is one text line per record (table ``weather_lines``, column ``value``). Decoding is one
projection (``quarry.functions.fixed_width``); every report below reads only the slices it needs,
because Catalyst prunes the unused field expressions before the scan. Reports that aggregate
shuffle only their partial aggregates, so a station holding a large share of the lines does not
skew a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.fixed_width import WEATHER_LAYOUT, WEATHER_RECORD_LENGTH, decode_fixed_width
from quarry.operators import models
from quarry.operators.summaries import approx_quantiles, top_k
from quarry.session import ensure_checkpoint_dir, fresh_dir
from quarry.sources import files
from quarry.sources.object_store import require_store_settings
from quarry.sources.tables import load, table_path

TABLE = "weather_lines"

# Plausible air temperatures in degrees Celsius; readings outside (including the 999.9 placeholder)
# are treated as invalid by the "valid" reports.
VALID_LOW = -90.0
VALID_HIGH = 60.0
EARTH_KM = 6371.0

# ---------------------------------------------------------------- transforms


def decode(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """19 typed columns per raw line; placeholders (all nines) are kept as decoded numbers."""
    return decode_fixed_width(lines, WEATHER_LAYOUT, keep=keep)


def valid_temperatures(decoded: DataFrame, lo: float = VALID_LOW, hi: float = VALID_HIGH) -> DataFrame:
    """Rows whose AirTemperature lies in [lo, hi]; NULL and placeholder readings drop out."""
    return decoded.where(F.col("AirTemperature").between(lo, hi))


def monthly_means(decoded: DataFrame) -> DataFrame:
    """Mean AirTemperature per (Year, Month) of ObservationDate; an unreadable date is the NULL group."""
    return decoded.groupBy(
        F.year("ObservationDate").alias("Year"), F.month("ObservationDate").alias("Month")
    ).agg(F.avg("AirTemperature").alias("AvgTemperature"))


def first_months(monthly: DataFrame, n: int = 12) -> DataFrame:
    """The first ``n`` monthly rows by Year, then Month, NULLs first (spills into the next year)."""
    return top_k(monthly, [F.col("Year").asc_nulls_first(), F.col("Month").asc_nulls_first()], n)


def year_report(monthly: DataFrame, year: int = 1950) -> DataFrame:
    """The monthly rows of one year, by Month."""
    return top_k(monthly.where(F.col("Year") == year), [F.col("Month").asc()], 12)


def monthly_spread(monthly: DataFrame) -> DataFrame:
    """Per calendar month, the sample standard deviation of its monthly means across years."""
    return (
        monthly.where(F.col("Month").isNotNull())
        .groupBy("Month")
        .agg(F.stddev_samp("AvgTemperature").alias("StddevTemperature"))
    )


def quality_counts(lines: DataFrame) -> DataFrame:
    """Per Year: lines, placeholder temperatures, unreadable temperatures, lines cut short."""
    decoded = decode(lines, keep=("value",))
    temp = F.col("AirTemperature")
    return decoded.groupBy(F.year("ObservationDate").alias("Year")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(temp == 999.9, 1)).alias("n_temp_missing"),
        F.count(F.when(temp.isNull(), 1)).alias("n_temp_unreadable"),
        F.count(F.when(F.length("value") < WEATHER_RECORD_LENGTH, 1)).alias("n_short"),
    )


def station_coverage(decoded: DataFrame) -> DataFrame:
    """Per station: lines, first and last readable date, and distinct dates."""
    d = F.col("ObservationDate")
    return decoded.groupBy("WeatherStation").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.countDistinct(d).alias("n_days"),
    )


def station_monthly_means(decoded: DataFrame) -> DataFrame:
    """Per station, year and month: valid readings with a date, their count and mean."""
    valid = valid_temperatures(decoded).where(F.col("ObservationDate").isNotNull())
    return valid.groupBy(
        "WeatherStation",
        F.year("ObservationDate").alias("Year"),
        F.month("ObservationDate").alias("Month"),
    ).agg(F.count(F.lit(1)).alias("n_obs"), F.avg("AirTemperature").alias("avg_temperature"))


def station_extremes(decoded: DataFrame) -> DataFrame:
    """Per station and year: valid readings, the highest and lowest valid temperature, and the
    earliest date each was reached. Readings are first reduced to one row a day, so the dates are picked from
    few rows and without a join back to the readings."""
    valid = valid_temperatures(decoded).where(F.col("ObservationDate").isNotNull())
    temp, date = F.col("AirTemperature"), F.col("ObservationDate")
    days = valid.groupBy("WeatherStation", date).agg(F.count(F.lit(1)).alias("n"), F.max(temp).alias("high"), F.min(temp).alias("low"))
    return days.groupBy("WeatherStation", F.year(date).alias("Year")).agg(
        F.sum("n").alias("n_obs"),
        F.max("high").alias("max_temperature"),
        F.min_by(date, F.struct(-F.col("high"), date)).alias("max_date"),
        F.min("low").alias("min_temperature"),
        F.min_by(date, F.struct(F.col("low"), date)).alias("min_date"),
    )


def daily_summary(lines: DataFrame) -> DataFrame:
    """Per station and day: records, temperature range and mean, mean dew point, pressure and visibility.

    Repeated lines count once; lines cut short or without a date are left out. Readings that are placeholders
    or implausible don't count, and a measure without any is NULL.
    """
    whole = dedup_lines(lines.where(F.length("value") >= WEATHER_RECORD_LENGTH))
    temp = F.when(F.col("AirTemperature").between(VALID_LOW, VALID_HIGH), F.col("AirTemperature"))

    def known(name: str, placeholder: float) -> Column:
        value = F.col(name).cast("double")
        return F.when(value != placeholder, value)

    return decode(whole).where("ObservationDate is not null").groupBy("WeatherStation", "WBAN", "ObservationDate").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(temp).alias("min_temperature"),
        F.max(temp).alias("max_temperature"),
        F.avg(temp).alias("mean_temperature"),
        F.avg(known("DewPoint", 9999) / 10).alias("mean_dew_point"),
        F.avg(known("AtmosphericPressure", 9999.9)).alias("mean_pressure"),
        F.avg(known("VisibilityDistance", 999999)).alias("mean_visibility"),
    ).withColumn("Year", F.year("ObservationDate"))


def station_breaks(lines: DataFrame, limit: float = 12) -> DataFrame:
    """Per station, the month from which its temperatures differ most from those before (standard normal homogeneity test).

    Monthly means are compared with the station's usual ones for that calendar month, and these differences are measured
    in their standard deviations. For every month the two stretches before and from it on get a score, which is high
    if both are long and far from usual. ``shift`` is how many degrees the later stretch is warmer; ``is_break`` tells
    whether the highest score is above ``limit``. Repeated lines count once; lines cut short, rows without a date
    and implausible temperatures are left out, and so are stations whose months don't differ.
    """
    whole = dedup_lines(lines.where(F.length("value") >= WEATHER_RECORD_LENGTH))
    station = ["WeatherStation", "WBAN"]
    month = F.trunc("ObservationDate", "month").alias("month")
    monthly = valid_temperatures(decode(whole)).where("ObservationDate is not null").groupBy(*station, month).agg(F.avg("AirTemperature").alias("mean"))
    # From here on a station has a row a month.
    usual = F.avg("mean").over(Window.partitionBy(*station, F.month("month")))
    unusual = monthly.withColumn("unusual", F.col("mean") - usual)
    all_months = Window.partitionBy(*station)
    before = all_months.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    onwards = all_months.orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    sides = unusual.select(
        *station, "month", F.stddev_pop("unusual").over(all_months).alias("spread"),
        F.count("unusual").over(before).alias("n_before"), F.avg("unusual").over(before).alias("before"),
        F.count("unusual").over(onwards).alias("n_after"), F.avg("unusual").over(onwards).alias("after"),
    ).where("spread >= 1e-9 and n_before > 0")
    score = (F.col("n_before") * F.col("before") ** 2 + F.col("n_after") * F.col("after") ** 2) / F.col("spread") ** 2
    scored = sides.withColumn("score", score).withColumn("statistic", F.max("score").over(all_months))
    first = F.min(F.struct("month", (F.col("after") - F.col("before")).alias("shift"), "statistic")).alias("first")
    found = scored.where("score >= statistic - 1e-9").groupBy(*station).agg(first)
    return found.select(*station, F.col("first.month").alias("break_month"), "first.shift", "first.statistic", (F.col("first.statistic") > limit).alias("is_break"))


def neighbor_check(lines: DataFrame, km: float = 300) -> DataFrame:
    """Each station's daily mean temperature beside the mean of the stations within ``km``, to find faulty sensors.

    Stations are placed in space in cubes with edges of ``km`` and compared with those in the 27 cubes around
    them, so neither the poles nor the date line are special and no station meets all others.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    station = ["WeatherStation", "WBAN"]
    used = valid_temperatures(decode(dedup_lines(lines.where(F.length("value") >= WEATHER_RECORD_LENGTH)))).where(
        F.col("ObservationDate").isNotNull() & F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180)
    )
    sums = [F.sum(c).alias(c) for c in ("AirTemperature", "Latitude", "Longitude")]
    daily = used.groupBy(*station, "ObservationDate").agg(F.count(F.lit(1)).alias("n"), *sums)
    daily = daily.withColumn("mean_temperature", F.col("AirTemperature") / F.col("n")).checkpoint()

    where = daily.groupBy(*station).agg(*(F.radians(F.sum(c) / F.sum("n")).alias(c) for c in ("Latitude", "Longitude")))
    lat, lon = F.col("Latitude"), F.col("Longitude")
    xyz = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    placed = where.select(F.struct(*station).alias("id"), lat, lon, *(F.floor(EARTH_KM * v / km).alias(c) for c, v in zip("xyz", xyz)))
    around = placed.select(F.col("id").alias("other"), lat.alias("lat"), lon.alias("lon"), *"xyz")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    half_chord = F.sin((lat - F.col("lat")) / 2) ** 2 + F.cos(lat) * F.cos("lat") * F.sin((lon - F.col("lon")) / 2) ** 2
    near = 2 * EARTH_KM * F.asin(F.least(F.sqrt(half_chord), F.lit(1.0))) <= km
    pairs = placed.join(around, list("xyz")).where(near & (F.col("id") != F.col("other"))).select("id", "other")

    means = daily.select(F.struct(*station).alias("id"), "ObservationDate", "mean_temperature")
    theirs = pairs.join(means.withColumnRenamed("id", "other"), "other").groupBy("id", "ObservationDate").agg(
        F.count(F.lit(1)).alias("n_neighbors"), F.avg("mean_temperature").alias("neighbor_temperature")
    )
    return means.join(theirs, ["id", "ObservationDate"]).select(
        "id.*", "ObservationDate", "mean_temperature", "n_neighbors", "neighbor_temperature"
    )


def station_gaps(decoded: DataFrame) -> DataFrame:
    """Per station: days with a record, and the longest run of missing days between two recorded
    days with its first missing day (earliest run on ties; 0 and NULL when there is none).

    Dates are first reduced to one row per (station, day), so the window that compares each day with
    the previous one runs over at most one row per calendar day of a station, never over raw lines.
    """
    days = decoded.where(F.col("ObservationDate").isNotNull()).select("WeatherStation", "ObservationDate").distinct()
    previous = F.lag("ObservationDate").over(Window.partitionBy("WeatherStation").orderBy("ObservationDate"))
    gaps = days.withColumn("prev_date", previous).withColumn(
        "missing", F.coalesce(F.datediff("ObservationDate", "prev_date") - 1, F.lit(0))
    )
    # the recorded day before the longest run (largest gap, earliest on ties)
    before_longest = F.min_by("prev_date", F.struct(-F.col("missing"), F.col("prev_date")))
    return gaps.groupBy("WeatherStation").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("missing").alias("longest_gap_days"),
        before_longest.alias("before_gap"),
    ).select(
        "WeatherStation",
        "n_days",
        F.col("longest_gap_days").cast("int").alias("longest_gap_days"),
        F.when(F.col("longest_gap_days") > 0, F.date_add("before_gap", 1)).alias("gap_start"),
    )


def temperature_quantiles(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per calendar month seen: count of valid temperatures and their approximate 10th/50th/90th
    percentiles (NULL for a month without a valid reading)."""
    temp = F.col("AirTemperature")
    valid = F.when(temp.between(VALID_LOW, VALID_HIGH), temp)
    p10, p50, p90 = approx_quantiles(valid, [0.1, 0.5, 0.9], accuracy)
    dated = decoded.where(F.col("ObservationDate").isNotNull())
    return dated.groupBy(F.month("ObservationDate").alias("Month")).agg(
        F.count(valid).alias("n_obs"), p10.alias("p10"), p50.alias("p50"), p90.alias("p90")
    )


def temperature_model(decoded: DataFrame) -> DataFrame:
    """Predict valid air temperatures from station position, elevation, month and hour of day.

    Rows need a valid temperature, a date and a position. Each gets ``predicted_temperature``;
    ``split`` marks the held-out rows the linear model never saw.
    """
    rows = (
        valid_temperatures(decoded)
        .where(
            F.col("ObservationDate").isNotNull()
            & F.col("Latitude").isNotNull()
            & F.col("Longitude").isNotNull()
            & F.col("Elevation").isNotNull()
            # All nines stand for an unknown position.
            & F.col("Latitude").between(-90, 90)
            & F.col("Longitude").between(-180, 180)
            & (F.col("Elevation") != 9999)
        )
        .select(
            "WeatherStation",
            "ObservationDate",
            "ObservationHour",
            "AirTemperature",
            "Latitude",
            "Longitude",
            F.col("Elevation").cast("double").alias("elevation_m"),
            F.month("ObservationDate").cast("string").alias("month"),
            F.coalesce(F.floor(F.col("ObservationHour") / 100).cast("string"), F.lit("unknown")).alias("hour"),
        )
    )
    split = models.materialize(models.with_split(rows, ["WeatherStation", "ObservationDate", "ObservationHour"]))
    model = models.fit_regression(split, "AirTemperature", ["month", "hour"], ["Latitude", "Longitude", "elevation_m"])
    return model.transform(split).select(
        "WeatherStation",
        "ObservationDate",
        "ObservationHour",
        "AirTemperature",
        F.col("prediction").alias("predicted_temperature"),
        "split",
    )


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line text."""
    return lines.select("value").distinct()


# ---------------------------------------------------------------- jobs over a folder of tables


def weather_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded weather records."""
    return decode(load(spark, root, TABLE))


def weather_monthly_avg(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Monthly means, placeholders included, saved as Parquet and read back."""
    monthly = monthly_means(weather_decode(spark, root))
    return files.sink_parquet(monthly, out or fresh_dir(spark, "weather-monthly"))


def weather_monthly_avg_valid(
    spark: SparkSession, root: str, lo: float = VALID_LOW, hi: float = VALID_HIGH, out: str | None = None
) -> DataFrame:
    """Monthly means over plausible readings only, saved as Parquet and read back."""
    monthly = monthly_means(valid_temperatures(weather_decode(spark, root), lo, hi))
    return files.sink_parquet(monthly, out or fresh_dir(spark, "weather-monthly-valid"))


def weather_first_months(spark: SparkSession, root: str, n: int = 12, out: str | None = None) -> DataFrame:
    """The first ``n`` monthly means, written as CSV with a header and read back."""
    report = first_months(monthly_means(weather_decode(spark, root)), n)
    back = files.sink_csv(report, out or fresh_dir(spark, "weather-first-months"))
    return first_months(back, n)


def weather_year_report(spark: SparkSession, root: str, year: int = 1950, out: str | None = None) -> DataFrame:
    """One year's monthly means by month, written as CSV with a header and read back."""
    report = year_report(monthly_means(weather_decode(spark, root)), year)
    back = files.sink_csv(report, out or fresh_dir(spark, "weather-year"))
    return year_report(back, year)


def _spread_job(spark: SparkSession, monthly: DataFrame, out: str | None, purpose: str) -> DataFrame:
    base = out or fresh_dir(spark, purpose)
    saved = files.sink_parquet(monthly_spread(monthly), f"{base}/parquet")
    files.sink_csv(top_k(saved, [F.col("Month")], 12), f"{base}/csv")
    return saved


def weather_monthly_stddev(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Spread across years of each month's mean (placeholders included); saved as Parquet and CSV."""
    return _spread_job(spark, monthly_means(weather_decode(spark, root)), out, "weather-stddev")


def weather_monthly_stddev_valid(
    spark: SparkSession, root: str, lo: float = VALID_LOW, hi: float = VALID_HIGH, out: str | None = None
) -> DataFrame:
    """As ``weather_monthly_stddev`` over plausible readings only."""
    monthly = monthly_means(valid_temperatures(weather_decode(spark, root), lo, hi))
    return _spread_job(spark, monthly, out, "weather-stddev-valid")


def weather_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write decoded weather as CSV, LZ4 CSV, single-file CSV and Parquet; count each read-back.

    The lines are decoded once, into the Parquet folder; the three CSV folders are then written
    concurrently from that Parquet copy rather than by decoding the raw text three more times.
    One task writes the single file; it reads the compact Parquet copy itself, without a shuffle.
    Records are single lines, so none of their fields holds a line break.
    """
    base = out or fresh_dir(spark, "weather-export")
    parquet = files.sink_parquet(weather_decode(spark, root), f"{base}/parquet")
    read_backs = files.write_all(
        {
            "csv": lambda: files.sink_csv(parquet, f"{base}/csv", line_breaks=False),
            "csv_lz4": lambda: files.sink_csv_lz4(parquet, f"{base}/csv_lz4", line_breaks=False),
            "csv_single": lambda: files.sink_csv_single(parquet, f"{base}/csv_single", line_breaks=False, stored=True),
        }
    )
    read_backs["parquet"] = parquet
    counts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(fmt).alias("format"), "n_rows")
        for fmt, df in read_backs.items()
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def weather_dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct record lines."""
    return dedup_lines(load(spark, root, TABLE))


def weather_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per year: placeholder, unreadable and short-line counts."""
    return quality_counts(load(spark, root, TABLE))


def weather_station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station: line count and date span."""
    return station_coverage(weather_decode(spark, root))


def weather_station_monthly_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month: count and mean of plausible readings."""
    return station_monthly_means(weather_decode(spark, root))


def weather_station_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year: hottest and coldest plausible readings and when they occurred."""
    return station_extremes(weather_decode(spark, root))


def weather_daily_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The daily climate table of all stations, stored by year in ``out`` (replaced) and read back."""
    daily = daily_summary(load(spark, root, TABLE)).repartition("Year", "WeatherStation")
    return files.sink_parquet(daily, out or fresh_dir(spark, "weather-daily"), partition_by=("Year",))


def weather_neighbor_check(spark: SparkSession, root: str, km: float = 300) -> DataFrame:
    """Each station's daily mean temperature beside that of the stations around it."""
    return neighbor_check(load(spark, root, TABLE), km)


def weather_station_breaks(spark: SparkSession, root: str, limit: float = 12) -> DataFrame:
    """When each weather station was probably moved or its sensor replaced."""
    return station_breaks(load(spark, root, TABLE), limit)


def weather_station_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per station: recorded days and the longest run of missing days between recorded days."""
    return station_gaps(weather_decode(spark, root))


def weather_temperature_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month: approximate temperature percentiles."""
    return temperature_quantiles(weather_decode(spark, root))


def weather_temperature_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out and fitted temperature predictions."""
    return temperature_model(weather_decode(spark, root))


def read_lines_as_csv(spark: SparkSession, path: str) -> DataFrame:
    """Record lines through a header-less CSV reader: ``_c0`` holds each line up to its first comma.

    Kept for files already split that way; ``decode`` over ``spark.read.text`` is the safe reader.
    """
    return files.scan_csv_headerless(spark, path).select("_c0")


def object_store_roundtrip(spark: SparkSession, lines_uri: str, out_uri: str, lines_format: str = "text") -> DataFrame:
    """Read raw lines from a store location, write decoded Parquet to another, return the read-back.

    For ``s3a://`` locations the session must carry ``quarry.sources.object_store.s3a_settings``.
    """
    require_store_settings(spark, lines_uri, out_uri)
    if lines_format == "text":
        lines = files.scan_text(spark, lines_uri)
    else:
        lines = spark.read.format(lines_format).load(lines_uri).select("value")
    return files.sink_parquet(decode(lines), out_uri)


def weather_object_store_io(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode the record lines at ``root`` and round-trip them through a store location."""
    return object_store_roundtrip(spark, table_path(root, TABLE), out or fresh_dir(spark, "weather-store"), lines_format="parquet")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

# The decoded record, field by field from the documented positions. Numbers must be integer text
# (sign and leading zeros allowed); coordinates, temperature and pressure carry implied decimals.
WEATHER_DECODE_SQL = r"""
SELECT
  substr(value, 5, 6) AS WeatherStation,
  substr(value, 11, 5) AS WBAN,
  CASE WHEN regexp_matches(substr(value, 16, 8), '^[0-9]{8}$')
       THEN CAST(try_strptime(substr(value, 16, 8), '%Y%m%d') AS DATE) END AS ObservationDate,
  CASE WHEN regexp_matches(substr(value, 24, 4), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 24, 4) AS INTEGER) END AS ObservationHour,
  CASE WHEN regexp_matches(substr(value, 29, 6), '^\s*[+-]?[0-9]+\s*$') THEN CAST(TRY_CAST(substr(value, 29, 6) AS FLOAT) AS DOUBLE) / 1000 END AS Latitude,
  CASE WHEN regexp_matches(substr(value, 35, 7), '^\s*[+-]?[0-9]+\s*$') THEN CAST(TRY_CAST(substr(value, 35, 7) AS FLOAT) AS DOUBLE) / 1000 END AS Longitude,
  CASE WHEN regexp_matches(substr(value, 47, 5), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 47, 5) AS INTEGER) END AS Elevation,
  CASE WHEN regexp_matches(substr(value, 61, 3), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 61, 3) AS INTEGER) END AS WindDirection,
  CASE WHEN regexp_matches(substr(value, 64, 1), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 64, 1) AS INTEGER) END AS WDQualityCode,
  CASE WHEN regexp_matches(substr(value, 71, 5), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 71, 5) AS INTEGER) END AS SkyCeilingHeight,
  CASE WHEN regexp_matches(substr(value, 76, 1), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 76, 1) AS INTEGER) END AS SCQualityCode,
  CASE WHEN regexp_matches(substr(value, 79, 6), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 79, 6) AS INTEGER) END AS VisibilityDistance,
  CASE WHEN regexp_matches(substr(value, 86, 1), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 86, 1) AS INTEGER) END AS VDQualityCode,
  CASE WHEN regexp_matches(substr(value, 88, 5), '^\s*[+-]?[0-9]+\s*$') THEN CAST(TRY_CAST(substr(value, 88, 5) AS FLOAT) AS DOUBLE) / 10 END AS AirTemperature,
  CASE WHEN regexp_matches(substr(value, 93, 1), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 93, 1) AS INTEGER) END AS ATQualityCode,
  CASE WHEN regexp_matches(substr(value, 94, 5), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 94, 5) AS FLOAT) END AS DewPoint,
  CASE WHEN regexp_matches(substr(value, 99, 1), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 99, 1) AS INTEGER) END AS DPQualityCode,
  CASE WHEN regexp_matches(substr(value, 100, 5), '^\s*[+-]?[0-9]+\s*$') THEN CAST(TRY_CAST(substr(value, 100, 5) AS FLOAT) AS DOUBLE) / 10 END AS AtmosphericPressure,
  CASE WHEN regexp_matches(substr(value, 105, 1), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(substr(value, 105, 1) AS INTEGER) END AS APQualityCode
FROM weather_lines
"""

WEATHER_MONTHLY_AVG_SQL = f"""
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, CAST(month(ObservationDate) AS INTEGER) AS Month,
       avg(AirTemperature) AS AvgTemperature
FROM ({WEATHER_DECODE_SQL}) d GROUP BY 1, 2
"""

WEATHER_FIRST_MONTHS_SQL = f"""
SELECT * FROM ({WEATHER_MONTHLY_AVG_SQL}) m ORDER BY Year NULLS FIRST, Month NULLS FIRST LIMIT 12
"""

WEATHER_YEAR_REPORT_SQL = f"SELECT * FROM ({WEATHER_MONTHLY_AVG_SQL}) m WHERE Year = 1950 ORDER BY Month"

WEATHER_MONTHLY_AVG_VALID_SQL = f"""
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, CAST(month(ObservationDate) AS INTEGER) AS Month,
       avg(AirTemperature) AS AvgTemperature
FROM ({WEATHER_DECODE_SQL}) d WHERE AirTemperature BETWEEN -90 AND 60 GROUP BY 1, 2
"""

WEATHER_MONTHLY_STDDEV_SQL = f"""
SELECT Month, stddev_samp(AvgTemperature) AS StddevTemperature
FROM ({WEATHER_MONTHLY_AVG_SQL}) m WHERE Month IS NOT NULL GROUP BY Month
"""

WEATHER_MONTHLY_STDDEV_VALID_SQL = f"""
SELECT Month, stddev_samp(AvgTemperature) AS StddevTemperature
FROM ({WEATHER_MONTHLY_AVG_VALID_SQL}) m WHERE Month IS NOT NULL GROUP BY Month
"""

WEATHER_DEDUP_LINES_SQL = "SELECT DISTINCT value FROM weather_lines"

WEATHER_QUALITY_COUNTS_SQL = f"""
SELECT CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS n_lines,
       count(*) FILTER (WHERE AirTemperature = 999.9) AS n_temp_missing,
       count(*) FILTER (WHERE AirTemperature IS NULL) AS n_temp_unreadable,
       count(*) FILTER (WHERE length(line) < 105) AS n_short
FROM (SELECT *, value AS line FROM ({WEATHER_DECODE_SQL.replace("FROM weather_lines", ", value FROM weather_lines")}) x) d
GROUP BY 1
"""

WEATHER_STATION_COVERAGE_SQL = f"""
SELECT WeatherStation, count(*) AS n_lines, min(ObservationDate) AS first_date, max(ObservationDate) AS last_date,
       count(DISTINCT ObservationDate) AS n_days
FROM ({WEATHER_DECODE_SQL}) d GROUP BY WeatherStation
"""

WEATHER_STATION_MONTHLY_AVG_SQL = f"""
SELECT WeatherStation, CAST(year(ObservationDate) AS INTEGER) AS Year, CAST(month(ObservationDate) AS INTEGER) AS Month,
       count(*) AS n_obs, avg(AirTemperature) AS avg_temperature
FROM ({WEATHER_DECODE_SQL}) d
WHERE AirTemperature BETWEEN -90 AND 60 AND ObservationDate IS NOT NULL
GROUP BY 1, 2, 3
"""

WEATHER_STATION_EXTREMES_SQL = f"""
SELECT WeatherStation, CAST(year(ObservationDate) AS INTEGER) AS Year, count(*) AS n_obs,
       max(AirTemperature) AS max_temperature,
       min(ObservationDate) FILTER (WHERE AirTemperature = hi) AS max_date,
       min(AirTemperature) AS min_temperature,
       min(ObservationDate) FILTER (WHERE AirTemperature = lo) AS min_date
FROM (
  SELECT *, max(AirTemperature) OVER (PARTITION BY WeatherStation, year(ObservationDate)) AS hi,
            min(AirTemperature) OVER (PARTITION BY WeatherStation, year(ObservationDate)) AS lo
  FROM ({WEATHER_DECODE_SQL}) d
  WHERE AirTemperature BETWEEN -90 AND 60 AND ObservationDate IS NOT NULL) v
GROUP BY 1, 2
"""

WEATHER_STATION_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT WeatherStation, ObservationDate FROM ({WEATHER_DECODE_SQL}) d
              WHERE ObservationDate IS NOT NULL),
g AS (SELECT WeatherStation, ObservationDate,
             coalesce(date_diff('day', lag(ObservationDate) OVER (PARTITION BY WeatherStation ORDER BY ObservationDate),
                                ObservationDate) - 1, 0) AS missing
      FROM days),
r AS (SELECT WeatherStation, count(*) AS n_days, CAST(max(missing) AS INTEGER) AS longest_gap_days FROM g GROUP BY 1)
SELECT r.WeatherStation, r.n_days, r.longest_gap_days,
       CASE WHEN r.longest_gap_days > 0 THEN
         (SELECT min(CAST(g.ObservationDate - INTERVAL (g.missing) DAY AS DATE)) FROM g
          WHERE g.WeatherStation = r.WeatherStation AND g.missing = r.longest_gap_days) END AS gap_start
FROM r
"""

WEATHER_DAILY_SUMMARY_SQL = f"""
SELECT WeatherStation, WBAN, ObservationDate, count(*) AS n_records,
       min(AirTemperature) FILTER (WHERE AirTemperature BETWEEN -90 AND 60) AS min_temperature,
       max(AirTemperature) FILTER (WHERE AirTemperature BETWEEN -90 AND 60) AS max_temperature,
       avg(AirTemperature) FILTER (WHERE AirTemperature BETWEEN -90 AND 60) AS mean_temperature,
       avg(CAST(DewPoint AS DOUBLE) / 10) FILTER (WHERE DewPoint <> 9999) AS mean_dew_point,
       avg(AtmosphericPressure) FILTER (WHERE AtmosphericPressure <> 9999.9) AS mean_pressure,
       avg(VisibilityDistance) FILTER (WHERE VisibilityDistance <> 999999) AS mean_visibility,
       CAST(year(ObservationDate) AS INTEGER) AS Year
FROM ({WEATHER_DECODE_SQL.replace("FROM weather_lines", "FROM (SELECT DISTINCT value FROM weather_lines WHERE length(value) >= 105) w")}) d
WHERE ObservationDate IS NOT NULL GROUP BY WeatherStation, WBAN, ObservationDate
"""

WEATHER_STATION_BREAKS_SQL = f"""
WITH months AS (
  SELECT WeatherStation, WBAN, CAST(date_trunc('month', ObservationDate) AS DATE) AS month, avg(AirTemperature) AS mean
  FROM ({WEATHER_DECODE_SQL.replace("FROM weather_lines", "FROM (SELECT DISTINCT value FROM weather_lines WHERE length(value) >= 105) w")}) d
  WHERE ObservationDate IS NOT NULL AND AirTemperature BETWEEN -90 AND 60 GROUP BY ALL),
a AS (SELECT WeatherStation, WBAN, month, mean - avg(mean) OVER (PARTITION BY WeatherStation, WBAN, month(month)) AS unusual FROM months),
t AS (
  SELECT m.WeatherStation, m.WBAN, m.month AS break_month, avg(a.unusual) FILTER (WHERE a.month >= m.month) - avg(a.unusual) FILTER (WHERE a.month < m.month) AS shift,
         (count(*) FILTER (WHERE a.month < m.month) * avg(a.unusual) FILTER (WHERE a.month < m.month) ** 2
          + count(*) FILTER (WHERE a.month >= m.month) * avg(a.unusual) FILTER (WHERE a.month >= m.month) ** 2) / var_pop(a.unusual) AS score
  FROM a m JOIN a ON a.WeatherStation IS NOT DISTINCT FROM m.WeatherStation AND a.WBAN IS NOT DISTINCT FROM m.WBAN
  GROUP BY ALL HAVING stddev_pop(a.unusual) >= 1e-9 AND count(*) FILTER (WHERE a.month < m.month) > 0),
b AS (SELECT *, max(score) OVER (PARTITION BY WeatherStation, WBAN) AS statistic FROM t)
SELECT WeatherStation, WBAN, break_month, shift, statistic, statistic > 12 AS is_break
FROM b WHERE score >= statistic - 1e-9 QUALIFY row_number() OVER (PARTITION BY WeatherStation, WBAN ORDER BY break_month) = 1
"""

WEATHER_NEIGHBOR_CHECK_SQL = f"""
WITH used AS (
  SELECT * FROM ({WEATHER_DECODE_SQL.replace("FROM weather_lines", "FROM (SELECT DISTINCT value FROM weather_lines WHERE length(value) >= 105) w")}) d
  WHERE ObservationDate IS NOT NULL AND AirTemperature BETWEEN -90 AND 60
    AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180),
station AS (SELECT WeatherStation, WBAN, radians(avg(Latitude)) AS lat, radians(avg(Longitude)) AS lon FROM used GROUP BY ALL),
daily AS (SELECT WeatherStation, WBAN, ObservationDate, avg(AirTemperature) AS mean_temperature FROM used GROUP BY ALL),
near AS (
  SELECT a.WeatherStation, a.WBAN, b.WeatherStation AS other, b.WBAN AS other_wban FROM station a JOIN station b
  ON (a.WeatherStation <> b.WeatherStation OR a.WBAN <> b.WBAN)
  AND 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 300)
SELECT d.WeatherStation, d.WBAN, d.ObservationDate, d.mean_temperature, count(*) AS n_neighbors,
       avg(o.mean_temperature) AS neighbor_temperature
FROM daily d JOIN near n USING (WeatherStation, WBAN)
JOIN daily o ON o.WeatherStation = n.other AND o.WBAN = n.other_wban AND o.ObservationDate = d.ObservationDate
GROUP BY ALL
"""
