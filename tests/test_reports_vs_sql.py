"""Every report with a reference SQL statement, against DuckDB, on the regular and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys in every dataset.
"""

from __future__ import annotations

import pytest

from quarry.plans import calls, candy, devices, flights, staff, trips, weather

from .compare import assert_same

# (job, reference SQL, whether the job's row order is part of its result)
CASES = {
    "candy_state_totals": (candy.candy_state_totals, candy.CANDY_STATE_TOTALS_SQL, True),
    "candy_totals": (candy.candy_totals, candy.CANDY_TOTALS_SQL, True),
    "candy_color_share": (candy.candy_color_share, candy.CANDY_COLOR_SHARE_SQL, False),
    "trips_top_destinations": (trips.trips_top_destinations, trips.TRIPS_TOP_DESTINATIONS_SQL, True),
    "trips_daily_counts": (trips.trips_daily_counts, trips.TRIPS_DAILY_COUNTS_SQL, False),
    "trips_duration_by_usertype": (trips.trips_duration_by_usertype, trips.TRIPS_DURATION_BY_USERTYPE_SQL, False),
    "trips_dedup": (trips.trips_dedup, trips.TRIPS_DEDUP_SQL, False),
    "trips_station_flows": (trips.trips_station_flows, trips.TRIPS_STATION_FLOWS_SQL, False),
    "devices_low_battery": (devices.devices_low_battery, devices.DEVICES_LOW_BATTERY_SQL, False),
    "devices_co2_offenders": (devices.devices_co2_offenders, devices.DEVICES_CO2_OFFENDERS_SQL, True),
    "devices_sensor_ranges": (devices.devices_sensor_ranges, devices.DEVICES_SENSOR_RANGES_SQL, False),
    "devices_country_averages": (devices.devices_country_averages, devices.DEVICES_COUNTRY_AVERAGES_SQL, True),
    "calls_subtotals": (calls.calls_subtotals, calls.CALLS_SUBTOTALS_SQL, False),
    "staff_title_survival": (staff.staff_title_survival, staff.STAFF_TITLE_SURVIVAL_SQL, False),
    "staff_pay_gap": (staff.staff_pay_gap, staff.STAFF_PAY_GAP_SQL, False),
    "weather_station_breaks": (weather.weather_station_breaks, weather.WEATHER_STATION_BREAKS_SQL, False),
    "calls_prepare": (calls.calls_prepare, calls.CALLS_PREPARE_SQL, False),
    "calls_by_type": (calls.calls_by_type, calls.CALLS_BY_TYPE_SQL, True),
    "calls_by_month": (calls.calls_by_month, calls.CALLS_BY_MONTH_SQL, True),
    "calls_by_neighborhood": (calls.calls_by_neighborhood, calls.CALLS_BY_NEIGHBORHOOD_SQL, True),
    "calls_slowest_response": (calls.calls_slowest_response, calls.CALLS_SLOWEST_RESPONSE_SQL, True),
    "calls_by_week": (calls.calls_by_week, calls.CALLS_BY_WEEK_SQL, True),
    "calls_by_year": (calls.calls_by_year, calls.CALLS_BY_YEAR_SQL, False),
    "calls_top_types_per_year": (calls.calls_top_types_per_year, calls.CALLS_TOP_TYPES_PER_YEAR_SQL, False),
    "calls_zip_alarm_corr": (calls.calls_zip_alarm_corr, calls.CALLS_ZIP_ALARM_CORR_SQL, False),
    "calls_dedup_rows": (calls.calls_dedup_rows, calls.CALLS_DEDUP_ROWS_SQL, False),
    "calls_units_per_call": (calls.calls_units_per_call, calls.CALLS_UNITS_PER_CALL_SQL, False),
    "calls_hourly_by_type": (calls.calls_hourly_by_type, calls.CALLS_HOURLY_BY_TYPE_SQL, False),
    "calls_delay_alarm_fit": (calls.calls_delay_alarm_fit, calls.CALLS_DELAY_ALARM_FIT_SQL, False),
    "calls_date_quarantine": (calls.calls_date_quarantine, calls.CALLS_DATE_QUARANTINE_SQL, False),
    "calls_archive": (calls.calls_archive, calls.CALLS_PREPARE_SQL, False),
    "flights_long_haul": (flights.flights_long_haul, flights.FLIGHTS_LONG_HAUL_SQL, True),
    "flights_route_delays": (flights.flights_route_delays, flights.FLIGHTS_ROUTE_DELAYS_SQL, True),
    "flights_in_window": (flights.flights_in_window, flights.FLIGHTS_IN_WINDOW_SQL, False),
    "flights_window_view": (flights.flights_window_view, flights.FLIGHTS_WINDOW_VIEW_SQL, False),
    "flights_from_origin": (flights.flights_from_origin, flights.FLIGHTS_FROM_ORIGIN_SQL, False),
    "flights_origin_extract": (flights.flights_origin_extract, flights.FLIGHTS_ORIGIN_EXTRACT_SQL, False),
    "flights_typed_dates": (flights.flights_typed_dates, flights.FLIGHTS_TYPED_DATES_SQL, False),
    "flights_delay_by_origin_month": (
        flights.flights_delay_by_origin_month,
        flights.FLIGHTS_DELAY_BY_ORIGIN_MONTH_SQL,
        False,
    ),
    "flights_route_counts": (flights.flights_route_counts, flights.FLIGHTS_ROUTE_COUNTS_SQL, False),
    "flights_dedup": (flights.flights_dedup, flights.FLIGHTS_DEDUP_SQL, False),
    "flights_busiest_hours": (flights.flights_busiest_hours, flights.FLIGHTS_BUSIEST_HOURS_SQL, False),
    "flights_hops_from_origin": (flights.flights_hops_from_origin, flights.FLIGHTS_HOPS_FROM_ORIGIN_SQL, False),
    "staff_table_profile": (staff.staff_table_profile, staff.STAFF_TABLE_PROFILE_SQL, True),
    "staff_top_salaries": (staff.staff_top_salaries, staff.STAFF_TOP_SALARIES_SQL, True),
    "staff_title_status": (staff.staff_title_status, staff.STAFF_TITLE_STATUS_SQL, False),
    "staff_status_counts": (staff.staff_status_counts, staff.STAFF_STATUS_COUNTS_SQL, False),
    "staff_publish_leavers": (staff.staff_publish_leavers, staff.STAFF_PUBLISH_LEAVERS_SQL, False),
    "staff_current_salary_by_title": (
        staff.staff_current_salary_by_title,
        staff.STAFF_CURRENT_SALARY_BY_TITLE_SQL,
        False,
    ),
    "staff_salary_by_year": (staff.staff_salary_by_year, staff.STAFF_SALARY_BY_YEAR_SQL, False),
    "staff_headcount_by_hire_year": (staff.staff_headcount_by_hire_year, staff.STAFF_HEADCOUNT_BY_HIRE_YEAR_SQL, False),
    "staff_leaver_last_salary": (staff.staff_leaver_last_salary, staff.STAFF_LEAVER_LAST_SALARY_SQL, False),
    "weather_decode": (weather.weather_decode, weather.WEATHER_DECODE_SQL, False),
    "weather_monthly_avg": (weather.weather_monthly_avg, weather.WEATHER_MONTHLY_AVG_SQL, False),
    "weather_first_months": (weather.weather_first_months, weather.WEATHER_FIRST_MONTHS_SQL, False),
    "weather_year_report": (weather.weather_year_report, weather.WEATHER_YEAR_REPORT_SQL, False),
    "weather_monthly_avg_valid": (weather.weather_monthly_avg_valid, weather.WEATHER_MONTHLY_AVG_VALID_SQL, False),
    "weather_monthly_stddev": (weather.weather_monthly_stddev, weather.WEATHER_MONTHLY_STDDEV_SQL, False),
    "weather_monthly_stddev_valid": (
        weather.weather_monthly_stddev_valid,
        weather.WEATHER_MONTHLY_STDDEV_VALID_SQL,
        False,
    ),
    "weather_dedup_lines": (weather.weather_dedup_lines, weather.WEATHER_DEDUP_LINES_SQL, False),
    "weather_quality_counts": (weather.weather_quality_counts, weather.WEATHER_QUALITY_COUNTS_SQL, False),
    "weather_station_coverage": (weather.weather_station_coverage, weather.WEATHER_STATION_COVERAGE_SQL, False),
    "weather_station_monthly_avg": (
        weather.weather_station_monthly_avg,
        weather.WEATHER_STATION_MONTHLY_AVG_SQL,
        False,
    ),
    "weather_object_store_io": (weather.weather_object_store_io, weather.WEATHER_DECODE_SQL, False),
    "flights_route_delay_trend": (flights.flights_route_delay_trend, flights.FLIGHTS_ROUTE_DELAY_TREND_SQL, False),
    "weather_station_extremes": (weather.weather_station_extremes, weather.WEATHER_STATION_EXTREMES_SQL, False),
    "trips_hourly_profile": (trips.trips_hourly_profile, trips.TRIPS_HOURLY_PROFILE_SQL, False),
    "weather_station_gaps": (weather.weather_station_gaps, weather.WEATHER_STATION_GAPS_SQL, False),
    "devices_alert_episodes": (devices.devices_alert_episodes, devices.DEVICES_ALERT_EPISODES_SQL, False),
    "calls_repeat_addresses": (calls.calls_repeat_addresses, calls.CALLS_REPEAT_ADDRESSES_SQL, False),
    "trips_bike_relocations": (trips.trips_bike_relocations, trips.TRIPS_BIKE_RELOCATIONS_SQL, False),
    "weather_daily_summary": (weather.weather_daily_summary, weather.WEATHER_DAILY_SUMMARY_SQL, False),
    "staff_pay_title_history": (staff.staff_pay_title_history, staff.STAFF_PAY_TITLE_HISTORY_SQL, False),
    "trips_station_stock": (trips.trips_station_stock, trips.TRIPS_STATION_STOCK_SQL, False),
    "weather_neighbor_check": (weather.weather_neighbor_check, weather.WEATHER_NEIGHBOR_CHECK_SQL, False),
    "flights_airport_delay_propagation": (flights.flights_airport_delay_propagation, flights.FLIGHTS_AIRPORT_DELAY_PROPAGATION_SQL, False),
    "devices_battery_trend": (devices.devices_battery_trend, devices.DEVICES_BATTERY_TREND_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    job, sql, ordered = CASES[name]
    assert_same(job(spark, folder), folder, sql, ordered=ordered)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_sql_and_dataframe_forms_agree(spark, request, tables):
    table = flights.flights_table(spark, request.getfixturevalue(tables))
    assert flights.long_haul(table).collect() == flights.long_haul_sql(table).collect()
    assert flights.route_delays(table).collect() == flights.route_delays_sql(table).collect()
    assert flights.long_haul(table, above=500, k=None).count() == flights.long_haul_sql(table, above=500, k=None).count()


@pytest.fixture
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_without_ansi(spark, odd, ansi_off, name):
    job, sql, ordered = CASES[name]
    assert_same(job(spark, odd), odd, sql, ordered=ordered)
