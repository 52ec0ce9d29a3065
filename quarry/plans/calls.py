"""Fire-department dispatches: preparation of the raw 28-column export and the reports built on it.

One row is one unit sent to a call, so a call number repeats; exact copies of rows also occur.
Preparation replaces the text ``CallDate`` with a real date (strictly ``MM/dd/yyyy``, anything else
NULL, the row kept) and appends its ``Year``. Reports for one year first keep raw rows whose date
text ends in ``/<year>`` -- a string predicate the Parquet scan can evaluate -- and then apply the
exact year test on the parsed date, so the parse runs only on that year's rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quarry.functions.parsing import hour_of_12h_clock, parse_date
from quarry.operators import models
from quarry.operators.sequences import last_before
from quarry.operators.summaries import (
    approx_distinct,
    approx_quantiles,
    distinct_rows,
    least_squares,
    pearson,
    top_k,
    top_per_group,
)
from quarry.session import fresh_dir
from quarry.sources import files
from quarry.sources.catalog import save_table
from quarry.sources.tables import load

TABLE = "fire_calls"
CALL_DATE_FORMAT = "MM/dd/yyyy"

# The declared 28-column schema of the dispatch export, in file order.
CALLS_SCHEMA = StructType(
    [
        StructField("CallNumber", LongType()),
        StructField("UnitID", StringType()),
        StructField("IncidentNumber", LongType()),
        StructField("CallType", StringType()),
        StructField("CallDate", StringType()),
        StructField("WatchDate", StringType()),
        StructField("CallFinalDisposition", StringType()),
        StructField("AvailableDtTm", StringType()),
        StructField("Address", StringType()),
        StructField("City", StringType()),
        StructField("Zipcode", IntegerType()),
        StructField("Battalion", StringType()),
        StructField("StationArea", StringType()),
        StructField("Box", StringType()),
        StructField("OriginalPriority", StringType()),
        StructField("Priority", StringType()),
        StructField("FinalPriority", IntegerType()),
        StructField("ALSUnit", BooleanType()),
        StructField("CallTypeGroup", StringType()),
        StructField("NumAlarms", IntegerType()),
        StructField("UnitType", StringType()),
        StructField("UnitSequenceInCallDispatch", IntegerType()),
        StructField("FirePreventionDistrict", StringType()),
        StructField("SupervisorDistrict", StringType()),
        StructField("Neighborhood", StringType()),
        StructField("Location", StringType()),
        StructField("RowID", StringType()),
        StructField("Delay", FloatType()),
    ]
)

# ---------------------------------------------------------------- transforms


def subtotals(prepared: DataFrame) -> DataFrame:
    """Dispatches by year, neighbourhood and type, with every subtotal and the grand total.

    ``by_year``, ``by_neighborhood`` and ``by_type`` tell which columns a row is counted by; NULL in such a column is a
    value of its own. The rows are counted once by all three, and only those counts are summed up.
    """
    keys = {"Year": "by_year", "Neighborhood": "by_neighborhood", "CallType": "by_type"}
    counted = prepared.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    chosen = [(F.grouping(key) == 0).alias(name) for key, name in keys.items()]
    return counted.cube(*keys).agg(*chosen, F.sum("n").alias("count"))


def prepare(raw: DataFrame) -> DataFrame:
    """``CallDate`` as a date (strict ``MM/dd/yyyy``, else NULL) and ``Year`` appended last."""
    parsed = parse_date("CallDate", CALL_DATE_FORMAT)
    return raw.withColumn("CallDate", parsed).withColumn("Year", F.year("CallDate"))


def calls_of_year(raw: DataFrame, year: int) -> DataFrame:
    """Prepared calls of one calendar year; the text pre-filter reaches the scan."""
    return prepare(raw.where(F.col("CallDate").endswith(f"/{year:04d}"))).where(F.col("Year") == year)


def by_type(prepared: DataFrame) -> DataFrame:
    """Dispatch rows per CallType, most first, then CallType."""
    agg = prepared.groupBy("CallType").agg(F.count(F.lit(1)).alias("count"))
    return top_k(agg, [F.col("count").desc(), F.col("CallType").asc_nulls_last()], None)


def by_month(prepared: DataFrame) -> DataFrame:
    """Rows per month of CallDate, busiest first, then Month."""
    agg = prepared.groupBy(F.month("CallDate").alias("Month")).agg(F.count(F.lit(1)).alias("count"))
    return top_k(agg, [F.col("count").desc(), F.col("Month").asc_nulls_last()], None)


def by_neighborhood(prepared: DataFrame) -> DataFrame:
    """Rows per Neighborhood, busiest first, then name with NULL last."""
    agg = prepared.groupBy("Neighborhood").agg(F.count(F.lit(1)).alias("count"))
    return top_k(agg, [F.col("count").desc(), F.col("Neighborhood").asc_nulls_last()], None)


def slowest_response(prepared: DataFrame) -> DataFrame:
    """Mean Delay per Neighborhood as a double, worst first (NULL means last), then name."""
    agg = prepared.groupBy("Neighborhood").agg(F.avg("Delay").alias("AvgResponseTime"))
    return top_k(agg, [F.col("AvgResponseTime").desc_nulls_last(), F.col("Neighborhood").asc_nulls_last()], None)


def by_week(prepared: DataFrame) -> DataFrame:
    """Rows per ISO week of CallDate, busiest first, then week."""
    agg = prepared.groupBy(F.weekofyear("CallDate").alias("WeekOfYear")).agg(F.count(F.lit(1)).alias("count"))
    return top_k(agg, [F.col("count").desc(), F.col("WeekOfYear").asc_nulls_last()], None)


def by_year(prepared: DataFrame) -> DataFrame:
    """Rows per Year; unreadable dates form the NULL group."""
    return prepared.groupBy("Year").agg(F.count(F.lit(1)).alias("count"))


def top_types_per_year(prepared: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent call types of each year (ties by CallType), numbered from 1."""
    counts = (
        prepared.where(F.col("Year").isNotNull())
        .groupBy("Year", "CallType")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_per_group(counts, ["Year"], [F.col("count").desc(), F.col("CallType").asc_nulls_last()], k)
    return ranked.select("Year", F.col("rank").cast("int").alias("rank"), "CallType", "count")


def zip_alarm_corr(raw: DataFrame) -> DataFrame:
    """Per Neighborhood, Pearson correlation of Zipcode and NumAlarms; undefined groups left out."""
    pairs = raw.na.drop(subset=["Zipcode", "NumAlarms"])
    corr = pearson(F.col("Zipcode").cast("double"), F.col("NumAlarms").cast("double"))
    return (
        pairs.groupBy("Neighborhood")
        .agg(corr.alias("Zipcode_NumAlarms_Correlation"))
        .where(F.col("Zipcode_NumAlarms_Correlation").isNotNull())
        .select("Neighborhood", F.least(F.greatest("Zipcode_NumAlarms_Correlation", F.lit(-1.0)), F.lit(1.0))
                .alias("Zipcode_NumAlarms_Correlation"))
    )


def bad_dates(raw: DataFrame) -> DataFrame:
    """Rows whose CallDate is NULL or not a real ``MM/dd/yyyy`` date, unchanged, with a reason."""
    return raw.where(parse_date("CallDate", CALL_DATE_FORMAT).isNull()).withColumn(
        "reason", F.lit("bad_call_date")
    )


def units_per_call(raw: DataFrame) -> DataFrame:
    """How many calls had 1, 2, 3, ... distinct units; two aggregations, no per-call collection."""
    per_call = raw.groupBy("CallNumber").agg(F.countDistinct("UnitID").alias("n_units"))
    return per_call.groupBy("n_units").agg(F.count(F.lit(1)).alias("n_calls"))


def unit_teams(raw: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """``units, n_units, n_calls``: sets of two or more units that were sent together to at least two calls and to at
    least ``min_share`` of all calls, whoever else came.

    Found by FP-growth, which counts exactly and spreads the search over the units.
    """
    calls = raw.groupBy("CallNumber").agg(F.collect_set("UnitID").alias("items"))
    calls = models.materialize(calls)
    n_calls = calls.count()
    if not n_calls:
        return calls.select(F.col("items").alias("units"), F.size("items").alias("n_units"), F.lit(0).cast("long").alias("n_calls"))
    # The share is taken as written: in binary, 0.0005 of 20,000 calls could come out just above 10.
    least = max(2, math.ceil(Fraction(str(min_share)) * n_calls))
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / n_calls)).fit(calls).freqItemsets
    teams = found.where((F.size("items") > 1) & (F.col("freq") >= least))
    return teams.select(F.array_sort("items").alias("units"), F.size("items").alias("n_units"), F.col("freq").alias("n_calls"))


def repeat_addresses(prepared: DataFrame, days: int = 30) -> DataFrame:
    """Addresses with a call at most ``days`` after the one before it: all their calls, the repeats among them
    and the latest repeat.

    The units sent to a call count once, at its earliest readable date. Of several calls on one date, all but
    the first are repeats.
    """
    calls = prepared.where("Address is not null and CallDate is not null").groupBy("Address", "CallNumber").agg(F.min("CallDate").alias("date"))
    by_date = calls.groupBy("Address", "date").agg(F.count(F.lit(1)).alias("n"))
    by_date = last_before(by_date, ["Address"], ["date"], F.col("date"), "before")
    soon = F.coalesce(F.datediff("date", "before") <= days, F.lit(False)).cast("long")
    repeats = by_date.withColumn("repeats", F.col("n") - 1 + soon)
    return repeats.groupBy("Address").agg(
        F.sum("n").alias("n_calls"),
        F.sum("repeats").alias("n_repeats"),
        F.max(F.when(F.col("repeats") > 0, F.col("date"))).alias("last_repeat"),
    ).where("n_repeats > 0")


def hourly_by_type(raw: DataFrame) -> DataFrame:
    """Rows per (CallType, hour of AvailableDtTm on a 12-hour clock with AM/PM)."""
    return raw.groupBy("CallType", hour_of_12h_clock("AvailableDtTm").alias("hour")).agg(
        F.count(F.lit(1)).alias("count")
    )


def delay_alarm_fit(raw: DataFrame) -> DataFrame:
    """Per UnitType, the least-squares line of Delay against NumAlarms."""
    n, slope, intercept = least_squares(F.col("Delay").cast("double"), F.col("NumAlarms").cast("double"))
    return raw.groupBy("UnitType").agg(n.alias("n"), slope.alias("slope"), intercept.alias("intercept"))


def delay_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per CallType: non-NULL delays and their approximate median and 90th percentile."""
    p50, p90 = approx_quantiles("Delay", [0.5, 0.9], accuracy)
    return raw.groupBy("CallType").agg(
        F.count("Delay").alias("n_delays"), p50.alias("p50_delay"), p90.alias("p90_delay")
    )


def response_by_unit_type(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UnitType and Year (rows with a readable date): dispatches with a known Delay and their
    approximate median and 90th-percentile Delay, to compare unit types over the years."""
    p50, p90 = approx_quantiles("Delay", [0.5, 0.9], accuracy)
    return (
        prepared.where(F.col("Year").isNotNull())
        .groupBy("UnitType", "Year")
        .agg(F.count("Delay").alias("n_delays"), p50.alias("p50_delay"), p90.alias("p90_delay"))
    )


def response_model(raw: DataFrame) -> DataFrame:
    """Predict each dispatch's Delay from call type, unit type, neighbourhood, hour and weekday.

    Exact copies are dropped first (they are re-deliveries, and would leak between the training and
    held-out rows). Delays have a heavy tail (a few huge values), so the linear model is fitted to
    ``log(1 + delay)`` (negative delays count as 0) and its prediction mapped back: predictions track
    typical delays instead of being pulled towards the outliers. Every dispatch with a known Delay
    gets ``predicted_delay``; ``split`` marks the held-out rows that the model never saw.
    """
    unknown = F.lit("unknown")
    rows = raw.where(F.col("Delay").isNotNull()).select(
        "RowID",
        F.coalesce("CallType", unknown).alias("CallType"),
        F.coalesce("UnitType", unknown).alias("UnitType"),
        F.coalesce("Neighborhood", unknown).alias("Neighborhood"),
        F.coalesce(hour_of_12h_clock("AvailableDtTm").cast("string"), unknown).alias("hour"),
        F.coalesce(F.dayofweek(parse_date("CallDate", CALL_DATE_FORMAT)).cast("string"), unknown).alias("weekday"),
        F.col("Delay").cast("double").alias("Delay"),
        F.log1p(F.greatest(F.col("Delay").cast("double"), F.lit(0.0))).alias("log_delay"),
    ).distinct()
    split = models.materialize(models.with_split(rows, ["RowID"]))
    model = models.fit_regression(
        split, "log_delay", ["CallType", "UnitType", "Neighborhood", "hour", "weekday"], [], reg_param=0.1
    )
    return model.transform(split).select(
        "RowID", "CallType", "UnitType", "Neighborhood", "hour", "weekday", "Delay",
        F.expm1("prediction").alias("predicted_delay"), "split",
    )


def distinct_calls(raw: DataFrame) -> DataFrame:
    """Approximate distinct call numbers per Neighborhood."""
    return raw.groupBy("Neighborhood").agg(approx_distinct("CallNumber").alias("approx_calls"))


# ---------------------------------------------------------------- jobs


def raw_calls(spark: SparkSession, root: str) -> DataFrame:
    """The dispatch table under ``root`` under the declared 28-column schema, dates still text."""
    return files.bind_by_position(load(spark, root, TABLE), CALLS_SCHEMA)


def calls_prepare(spark: SparkSession, root: str) -> DataFrame:
    """``CallDate`` as a date (strict ``MM/dd/yyyy``, else NULL) and ``Year`` appended last."""
    return prepare(raw_calls(spark, root))


def calls_by_type(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    """Dispatch rows per CallType, most first, then CallType."""
    return by_type(calls_of_year(raw_calls(spark, root), year))


def calls_by_month(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    """Rows per month of CallDate, busiest first, then Month."""
    return by_month(calls_of_year(raw_calls(spark, root), year))


def calls_by_neighborhood(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    """Rows per Neighborhood, busiest first, then name with NULL last."""
    return by_neighborhood(calls_of_year(raw_calls(spark, root), year))


def calls_slowest_response(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    """Mean Delay per Neighborhood as a double, worst first (NULL means last), then name."""
    return slowest_response(calls_of_year(raw_calls(spark, root), year))


def calls_by_week(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    """Rows per ISO week of CallDate, busiest first, then week."""
    return by_week(calls_of_year(raw_calls(spark, root), year))


def calls_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Rows per Year; unreadable dates form the NULL group."""
    return by_year(calls_prepare(spark, root))


def calls_top_types_per_year(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent call types of each year (ties by CallType), numbered from 1."""
    return top_types_per_year(calls_prepare(spark, root), k)


def calls_zip_alarm_corr(spark: SparkSession, root: str) -> DataFrame:
    """Per Neighborhood, Pearson correlation of Zipcode and NumAlarms; undefined groups left out."""
    return zip_alarm_corr(raw_calls(spark, root))


def calls_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Prepared calls written as Parquet (replacing the folder) and read back."""
    return files.sink_parquet(calls_prepare(spark, root), out or fresh_dir(spark, "calls-archive"))


def calls_catalog_table(spark: SparkSession, root: str, name: str = "fire_calls_prepared") -> DataFrame:
    """Prepared calls saved as catalog table ``name`` (replaced if present) and read by name.

    The catalog manages its files. Only where the table's folder holds files of a table that this catalog doesn't know
    (another session's, say), they go to a new folder instead.
    """
    prepared = calls_prepare(spark, root)
    try:
        return save_table(prepared, name, mode="overwrite")
    except AnalysisException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        return save_table(prepared, name, mode="overwrite", path=fresh_dir(spark, "calls-catalog"))


def calls_unit_teams(spark: SparkSession, root: str, min_share: float = 0.0005) -> DataFrame:
    """Which units are usually sent out together."""
    return unit_teams(load(spark, root, TABLE), min_share)


def calls_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Dispatches by year, neighbourhood and type, with every subtotal and the grand total."""
    return subtotals(calls_prepare(spark, root))


def calls_date_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write good rows as the prepared table and bad-date rows to a quarantine folder; return the
    quarantine read back."""
    base = out or fresh_dir(spark, "calls-quarantine")
    raw = raw_calls(spark, root)
    files.sink_parquet(prepare(raw).where(F.col("CallDate").isNotNull()), f"{base}/prepared")
    return files.sink_parquet(bad_dates(raw), f"{base}/quarantine")


def calls_dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct row (NULLs equal). Repeats are merged on the map side first."""
    return distinct_rows(raw_calls(spark, root))


def calls_units_per_call(spark: SparkSession, root: str) -> DataFrame:
    """How many calls had 1, 2, 3, ... distinct units; two aggregations, no per-call collection."""
    return units_per_call(raw_calls(spark, root))


def calls_repeat_addresses(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Addresses that call again within ``days``, for prevention visits."""
    return repeat_addresses(calls_prepare(spark, root), days)


def calls_hourly_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (CallType, hour of AvailableDtTm on a 12-hour clock with AM/PM)."""
    return hourly_by_type(raw_calls(spark, root))


def calls_delay_alarm_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per UnitType, the least-squares line of Delay against NumAlarms."""
    return delay_alarm_fit(raw_calls(spark, root))


def calls_delay_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per CallType: non-NULL delays and their approximate median and 90th percentile."""
    return delay_quantiles(raw_calls(spark, root))


def calls_response_by_unit_type(spark: SparkSession, root: str) -> DataFrame:
    """Per unit type and year: approximate median and 90th-percentile response delay."""
    return response_by_unit_type(calls_prepare(spark, root))


def calls_response_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict each dispatch's Delay from call type, unit type, neighbourhood, hour and weekday."""
    return response_model(raw_calls(spark, root))


def calls_distinct_calls_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct call numbers per Neighborhood."""
    return distinct_calls(raw_calls(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

# Prepared calls: strict MM/dd/yyyy call dates, anything else NULL, and the year appended.
def _prepared_sql() -> str:
    cols = ", ".join(f.name if f.name != "CallDate" else "d AS CallDate" for f in CALLS_SCHEMA.fields)
    return (
        f"SELECT {cols}, CAST(year(d) AS INTEGER) AS Year FROM (SELECT *, "
        "CASE WHEN regexp_matches(CallDate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') "
        "THEN CAST(try_strptime(CallDate, '%m/%d/%Y') AS DATE) END AS d FROM fire_calls) t"
    )


CALLS_PREPARE_SQL = _prepared_sql()

CALLS_SUBTOTALS_SQL = f"""
SELECT Year, Neighborhood, CallType, grouping(Year) = 0 AS by_year, grouping(Neighborhood) = 0 AS by_neighborhood,
       grouping(CallType) = 0 AS by_type, count(*) AS count
FROM ({CALLS_PREPARE_SQL}) p GROUP BY CUBE (Year, Neighborhood, CallType)
"""

CALLS_BY_TYPE_SQL = f"""
SELECT CallType, count(*) AS count FROM ({CALLS_PREPARE_SQL}) p WHERE Year = 2018
GROUP BY CallType ORDER BY count DESC, CallType
"""

CALLS_BY_MONTH_SQL = f"""
SELECT CAST(month(CallDate) AS INTEGER) AS Month, count(*) AS count FROM ({CALLS_PREPARE_SQL}) p
WHERE Year = 2018 GROUP BY 1 ORDER BY count DESC, Month
"""

CALLS_BY_NEIGHBORHOOD_SQL = f"""
SELECT Neighborhood, count(*) AS count FROM ({CALLS_PREPARE_SQL}) p WHERE Year = 2018
GROUP BY Neighborhood ORDER BY count DESC, Neighborhood NULLS LAST
"""

CALLS_SLOWEST_RESPONSE_SQL = f"""
SELECT Neighborhood, avg(CAST(Delay AS DOUBLE)) AS AvgResponseTime FROM ({CALLS_PREPARE_SQL}) p
WHERE Year = 2018 GROUP BY Neighborhood ORDER BY AvgResponseTime DESC NULLS LAST, Neighborhood NULLS LAST
"""

CALLS_BY_WEEK_SQL = f"""
SELECT CAST(weekofyear(CallDate) AS INTEGER) AS WeekOfYear, count(*) AS count FROM ({CALLS_PREPARE_SQL}) p
WHERE Year = 2018 GROUP BY 1 ORDER BY count DESC, WeekOfYear
"""

CALLS_BY_YEAR_SQL = f"SELECT Year, count(*) AS count FROM ({CALLS_PREPARE_SQL}) p GROUP BY Year"

CALLS_TOP_TYPES_PER_YEAR_SQL = f"""
SELECT Year, CAST(rank AS INTEGER) AS rank, CallType, count FROM (
  SELECT Year, CallType, count(*) AS count,
         row_number() OVER (PARTITION BY Year ORDER BY count(*) DESC, CallType NULLS LAST) AS rank
  FROM ({CALLS_PREPARE_SQL}) p WHERE Year IS NOT NULL GROUP BY Year, CallType) t
WHERE rank <= 3
"""

CALLS_ZIP_ALARM_CORR_SQL = """
SELECT Neighborhood, c AS Zipcode_NumAlarms_Correlation FROM (
  SELECT Neighborhood,
         CASE WHEN var_pop(Zipcode) > 0 AND var_pop(NumAlarms) > 0 AND count(*) >= 2
              THEN greatest(-1.0, least(1.0, corr(CAST(Zipcode AS DOUBLE), CAST(NumAlarms AS DOUBLE)))) END AS c
  FROM fire_calls WHERE Zipcode IS NOT NULL AND NumAlarms IS NOT NULL GROUP BY Neighborhood) t
WHERE c IS NOT NULL AND NOT isnan(c)
"""

CALLS_DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM fire_calls"

CALLS_DATE_QUARANTINE_SQL = """
SELECT *, 'bad_call_date' AS reason FROM fire_calls
WHERE NOT coalesce(regexp_matches(CallDate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
                   AND try_strptime(CallDate, '%m/%d/%Y') IS NOT NULL, false)
"""

CALLS_UNITS_PER_CALL_SQL = """
SELECT n_units, count(*) AS n_calls FROM (
  SELECT CallNumber, count(DISTINCT UnitID) AS n_units FROM fire_calls GROUP BY CallNumber) t
GROUP BY n_units
"""

CALLS_HOURLY_BY_TYPE_SQL = """
SELECT CallType, CAST(hour(try_strptime(AvailableDtTm, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS hour,
       count(*) AS count
FROM fire_calls GROUP BY 1, 2
"""

CALLS_DELAY_ALARM_FIT_SQL = """
SELECT UnitType, count(*) FILTER (WHERE Delay IS NOT NULL AND NumAlarms IS NOT NULL) AS n,
       CASE WHEN var_pop(NumAlarms) FILTER (WHERE Delay IS NOT NULL) > 0
            THEN regr_slope(Delay, NumAlarms) END AS slope,
       CASE WHEN var_pop(NumAlarms) FILTER (WHERE Delay IS NOT NULL) > 0
            THEN regr_intercept(Delay, NumAlarms)
            ELSE avg(CAST(Delay AS DOUBLE)) FILTER (WHERE NumAlarms IS NOT NULL) END AS intercept
FROM fire_calls GROUP BY UnitType
"""

CALLS_REPEAT_ADDRESSES_SQL = f"""
WITH c AS (SELECT Address, CallNumber, min(CallDate) AS d FROM ({CALLS_PREPARE_SQL}) p
           WHERE Address IS NOT NULL GROUP BY Address, CallNumber HAVING min(CallDate) IS NOT NULL),
o AS (SELECT Address, d, d - lag(d) OVER (PARTITION BY Address ORDER BY d) <= 30 AS again FROM c)
SELECT Address, count(*) AS n_calls, count(*) FILTER (WHERE again) AS n_repeats, max(d) FILTER (WHERE again) AS last_repeat
FROM o GROUP BY Address HAVING count(*) FILTER (WHERE again) > 0
"""
