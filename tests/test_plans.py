"""Physical plans: filters and projections reach the scans, top-k stays a top-k, no Python in the
hot path, aggregates are partial before their shuffle."""

from __future__ import annotations

import pytest

from quarry.plans import calls, candy, devices, flights, staff, trips, weather


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    """Show the scans' pushed filters in full rather than cut at 100 characters."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_reports_push_a_string_predicate_into_the_scan(spark, sf001):
    plan = plan_text(calls.calls_by_type(spark, sf001))
    assert "StringEndsWith(CallDate,/2018)" in plan


def test_window_bounds_reach_the_scan(spark, sf001):
    plan = plan_text(flights.flights_in_window(spark, sf001))
    assert "EqualTo(origin,ORD)" in plan
    assert "GreaterThanOrEqual(date,0301)" in plan and "LessThan(date,0316)" in plan


def test_top_k_is_take_ordered(spark, sf001):
    for df in (
        flights.flights_route_delays(spark, sf001),
        flights.flights_long_haul(spark, sf001),
        flights.long_haul(flights.flights_table(spark, sf001)),
        staff.top_salaries(spark.read.parquet(f"{sf001}/salaries.parquet")),
    ):
        assert "TakeOrderedAndProject" in plan_text(df)


def test_decoder_reads_only_the_line_and_prunes_fields(spark, sf001):
    plan = plan_text(weather.monthly_means(weather.weather_decode(spark, sf001)))
    assert "ReadSchema: struct<value:string>" in plan
    # only the date and temperature slices survive column pruning
    assert "substring(value#" in plan and ", 88, 5)" in plan and ", 16, 8)" in plan
    assert ", 100, 5)" not in plan


@pytest.mark.parametrize(
    "job",
    [
        candy.candy_totals,
        trips.trips_daily_counts,
        devices.devices_country_averages,
        calls.calls_hourly_by_type,
        calls.calls_zip_alarm_corr,
        flights.flights_from_origin,
        flights.flights_typed_dates,
        weather.weather_station_coverage,
        staff.staff_current_salary_by_title,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    plan = plan_text(calls.calls_units_per_call(spark, sf001))
    assert "partial_count(distinct UnitID" in plan
    plan = plan_text(weather.weather_station_coverage(spark, sf001))
    assert "partial_count" in plan and "partial_min" in plan
